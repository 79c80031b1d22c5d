"""Token ids as ORC files that readers can split by stripe and search by document.

Each file holds the documents of one id range in ascending order, one row with
the array of its token ids.  ORC run-length encodes the integers and keeps
minimum and maximum ids per file, stripe and row group, which prune reads of an
id range; Bloom filters on the document id prune lookups of single documents.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.session import cut_lineage, ship_by_value

ship_by_value(__name__)

#: Token ids remembered in each Python worker, with the pieces of text that they encode.
REMEMBERED_IDS = 3_000_000
#: Bytes of text encoded at once: many, since each different piece in them is looked up once.
SLICE_BYTES = 6_000_000
#: Letters up to here are letters in every version of Unicode in use.
LAST_OLD_LETTER = 0x4FF
#: Kinds of characters.  SOLID is any other that is not white space; nothing is known of UNSURE ones.
UNSURE, LETTER, DIGIT, MARK, APOSTROPHE, SOLID, SPACE, BREAK = range(8)


def token_ids(text: Column | str, tokenizer_json: str, end_id: int | None = None) -> Column:
    """Token ids of a whole text (`array<int>`), closed by `end_id` if given.

    `tokenizer_json` is the content of a `tokenizers` file of a byte-level model
    that splits text before single spaces.  A null text counts as empty.
    """
    return batch_column(lambda: _encoder(tokenizer_json, end_id), "array<int>", text, slice_bytes=SLICE_BYTES)


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of the character that ends with two given bytes (256 * first + second), and of the one that starts with a byte."""
    ascii_kinds = np.full(128, UNSURE, np.uint8)
    for kind, characters in ((LETTER, string.ascii_letters), (DIGIT, string.digits), (MARK, string.punctuation), (APOSTROPHE, "'"), (SPACE, " "), (BREAK, "\t\n\r")):
        ascii_kinds[[ord(c) for c in characters]] = kind
    ends = np.full((256, 256), SOLID, np.uint8)
    ends[:, :128] = ascii_kinds
    for code in range(0x80, 0x800):
        first, second = chr(code).encode()
        ends[first, second] = UNSURE if chr(code).isspace() else LETTER if code <= LAST_OLD_LETTER and chr(code).isalpha() else SOLID
    for code in filter(str.isspace, map(chr, range(0x800, 0x10000))):
        ends[tuple(code.encode()[1:])] = UNSURE
    starts = np.full(256, UNSURE, np.uint8)
    starts[:128] = ascii_kinds
    starts[0xC3:0xF5] = SOLID
    starts[0xE1:0xE4] = UNSURE  # white space is among the characters that start so
    return ends.ravel(), starts


def _cuts_between(kinds_of_words: bool) -> np.ndarray:
    """Whether texts can be cut between two kinds, as no token reaches across: always before white space that ends a word."""
    cuts = np.zeros((8, 8), bool)
    cuts[LETTER : SOLID + 1, SPACE] = True
    if kinds_of_words:
        cuts[LETTER : SOLID + 1, BREAK] = True
        cuts[LETTER, [DIGIT, MARK, APOSTROPHE]] = cuts[DIGIT, [LETTER, MARK, APOSTROPHE]] = cuts[MARK, [LETTER, DIGIT]] = True
    return cuts.ravel()


def _encoder(tokenizer_json: str, end_id: int | None) -> Callable[[pa.Array], pa.Array]:
    """Encodes texts piece by piece: each different piece is given to the tokenizer once and then looked up."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    any_added = "|".join(map(re.escape, added))
    rule = tokenizer.pre_tokenizer
    # This rule makes words of letters alone, of digits alone and of marks alone, with a space before them.
    by_kind = isinstance(rule, pre_tokenizers.ByteLevel) and rule.use_regex and not rule.add_prefix_space and tokenizer.normalizer is None
    by_kind = by_kind and all(set(t) & set(string.punctuation) for t in added)
    # Words of letters need no search for words, so they go to the model together.  Its tokens for
    # a space tell where the next one begins, and a line break stands before words without a space.
    plain = tokenizer.from_str(tokenizer_json)
    plain.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split("\n", "isolated"),
            pre_tokenizers.Split(" ", "merged_with_next"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    space, line_break = (plain.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in " \n")
    vocabulary = plain.get_vocab()
    line_break = vocabulary[line_break]
    begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
    begins_word[[line_break, *(i for token, i in vocabulary.items() if token.startswith(space))]] = True
    del vocabulary
    ends_with, starts_with = _kinds()
    cuts_between = _cuts_between(by_kind)
    word = re.compile(f" ?[{''.join(filter(str.isalpha, map(chr, range(LAST_OLD_LETTER + 1))))}]+")
    # Numbers of known pieces; the ids of piece i are ids[ends[i] : ends[i + 1]].
    known: dict[str, int] = {}
    ids, ends = np.zeros(0, np.int32), np.zeros(1, np.int32)

    def learn(pieces: list[str]) -> None:
        nonlocal ids, ends
        spaced, bare, others = [], [], []
        for piece in pieces:
            (others if not by_kind or not word.fullmatch(piece) else spaced if piece[0] == " " else bare).append(piece)
        found, sizes = [ids], [ends[-1:]]
        for words, mark in (spaced, ""), (bare, "\n"):
            for at in range(0, len(words), 1000):
                text = mark + mark.join(words[at : at + 1000])
                new = np.array(plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
                sizes.append(np.diff(np.flatnonzero(begins_word[new]), append=len(new)) - len(mark))
                found.append(new[new != line_break])
        for piece in others:
            found.append(np.array(tokenizer.encode(piece, add_special_tokens=False).ids, np.int32))
            sizes.append([len(found[-1])])
        known.update(zip(spaced + bare + others, range(len(known), len(known) + len(pieces))))
        ids = np.concatenate(found)
        ends = np.concatenate([ends[:-1], np.cumsum(np.concatenate(sizes), dtype=np.int32)])

    def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pieces of the texts in order, and the number of the first piece of each text, with the number of all at the end."""
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        if len(data):
            after = starts_with[data]
            before = np.full(len(data), UNSURE, np.uint8)  # of the character before each byte
            before[1:] = ends_with[data[:-1].astype(np.uint16) | np.concatenate([[0], data[:-2]]).astype(np.uint16) << 8]
            inner = cuts_between[before << 3 | after]
            if by_kind:
                # A line break that is all the white space there is stands alone.
                alone = np.flatnonzero(after[:-1] == BREAK)
                alone = alone[(inner[alone] | first[alone]) & (after[alone + 1] >= LETTER) & (after[alone + 1] <= SOLID)]
                inner[alone + 1] = True
            first[:-1] |= inner
        if any_added:
            # Added tokens are found before anything else, so texts with one stay whole.
            for i in np.flatnonzero(pc.match_substring_regex(texts, any_added).to_numpy(zero_copy_only=False)):
                first[bounds[i] + 1 : bounds[i + 1]] = False
        starts = np.flatnonzero(first).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data)))
        return pieces, np.searchsorted(starts, bounds)

    def batch(texts: pa.Array) -> pa.Array:
        nonlocal ids, ends
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        pieces, first_piece = cut(texts.cast(pa.string()).fill_null(""))
        pieces = pieces.dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(ids) > REMEMBERED_IDS:
            known.clear()
            ids, ends = ids[:0], ends[:1]
        numbers = np.fromiter(map(known.get, different, repeat(-1)), np.int32, len(different))
        new = np.flatnonzero(numbers < 0)
        unknown = [different[i] for i in new.tolist()]
        learn(unknown)
        numbers[new] = list(map(known.__getitem__, unknown))
        rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)).take(pa.array(numbers[pieces.indices.to_numpy()]))
        offsets, values = rows.offsets.to_numpy()[first_piece], rows.values.to_numpy()
        if end_id is not None:
            values = np.insert(values, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets.astype("i4")), pa.array(values))

    return batch


def write_token_files(
    documents: DataFrame, path: str, tokenizer_json: str, id: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Write `id` and `ids` of all documents to new ORC files under `path`, in ascending id order."""
    (
        documents.select(F.col(id), F.col(text).alias("_text"))
        .repartitionByRange(id)
        .sortWithinPartitions(id)
        .select(id, token_ids("_text", tokenizer_json, end_id).alias("ids"))
        .write.option("orc.bloom.filter.columns", id)
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(64 << 20))
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows that write_token_files wrote; filters on the document id skip files and stripes."""
    return spark.read.orc(path)


def ids_checksum(ids: Column | str) -> Column:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return batch_column(_checksums, "bigint", ids)


def _checksums() -> Callable[[pa.Array], pa.Array]:
    def batch(lists: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")
        offsets = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], type=pa.int64())

    return batch


def token_positions(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """Where each document starts in the stream of all ids: `id`, `start`, `n_tokens`, `ids_crc32`.

    Running sums are taken within each file and shifted by the totals of the
    files before it, of which there is one row each.
    """
    rows = cut_lineage(
        read_token_files(spark, path).select(
        id,
        F.size("ids").cast("bigint").alias("n_tokens"),
        ids_checksum("ids").alias("ids_crc32"),
        F.col("_metadata.file_name").alias("_file"),
        )
    )
    # Spark numbers the part files in the order of the id ranges.
    totals = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_total"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_file", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_file").orderBy(id, "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(offsets, "_file")
        .select(id, (F.col("_offset") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
    )
