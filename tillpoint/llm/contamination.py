"""Finding benchmark items in documents, also when reworded.

Items are cut into passages, weighted by TF-IDF, and a randomised singular value
decomposition gives the few directions in which passages differ most.  Windows of
every document are placed in the same space; those whose cosine with a passage is
high are then compared word by word: the longest common subsequence must cover
most of the passage, and the answer, if one is given, must be there too.

The cosine says little about a passage whose words are common in the documents,
as those of a widespread leak are.  So places that have a few of its words in a
row, exactly, are compared as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.session import ship_by_value

ship_by_value(__name__)


#: Items that are searched for at once, which bounds what every task holds.
ITEMS_PER_BLOCK = 5000
PASSAGE_WORDS, STEP_WORDS = 48, 16
#: Steps whose words are looked up at once, which bounds the memory for their vectors.
STEPS_AT_ONCE = 500
#: Size of the table in which words of places are looked up; small ones stay in the processor's cache.
LOOKUP_BYTES = 2_000_000
#: Windows of two and of four steps, for short and for long passages.
WINDOW_STEPS = (2, 4)
RANK, POWER_ITERATIONS = 128, 2
#: Words in a row that mark a place as a possible copy; of shorter passages, all words.
RUN_WORDS = 8
MIN_COSINE, MIN_COVERED = 0.5, 0.8
#: A window must reach at least this share of a passage's length in the passage's direction.
MIN_REACH = 0.5


@dataclass(frozen=True)
class Passages:
    """Passages of some items, and the space in which windows are compared with them."""

    items: list[int]
    words: list[list[str]]
    answers: list[list[str]]
    #: The words by their numbers in the vocabulary, a row per passage, filled up with -1.
    word_ids: np.ndarray
    #: Rows of `word_vectors`, whose last one is zero, for other words.
    vocabulary: dict[str, int]
    word_vectors: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    #: By number of words: sorted hashes of runs, with the passage and place of each.
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """One row per document and item found in it: `id`, `item` and `covered`.

    `covered` is the share of the item's passage that the document has in the
    same order, at least MIN_COVERED.  `answer` names a column of `benchmark`
    with words that must be there too; without it, the share alone decides.
    Items and documents without words match nothing, nor does an empty benchmark.
    Repeated documents each give their rows; repeated items count once.  Long texts
    are searched in full, and take memory in proportion to their length.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
    items = items.dropna(subset=["item", "text"])
    blocks = -(-items.count() // ITEMS_PER_BLOCK) or 1
    found = None
    for block in range(blocks):
        passages = _index(documents.select(F.col(text).alias("text")), items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block))
        if not passages:
            continue
        hits = batch_column(_searcher(passages), "array<struct<item: bigint, covered: double>>", text)
        one = documents.select(F.col(id), F.explode(hits).alias("hit")).select(id, F.col("hit.item").alias(item), "hit.covered")
        found = one if found is None else found.union(one)
    if found is not None:
        return found
    return documents.select(id, F.lit(None).cast("bigint").alias(item), F.lit(None).cast("double").alias("covered")).limit(0)


def _index(documents: DataFrame, items: DataFrame) -> Passages | None:
    """What a search for the items needs; nothing if none of them has words."""
    rows = items.orderBy("item", "text").collect()
    found = [(r["item"], _words(r["text"]), _words(r["answer"])) for r in rows]
    numbers, words, answers = [], [], []
    for number, all_words, answer in found:
        # The last passage reaches back, so that none is a short remainder.
        starts = [*range(0, max(1, len(all_words) - PASSAGE_WORDS), PASSAGE_WORDS), max(0, len(all_words) - PASSAGE_WORDS)]
        for at in dict.fromkeys(starts):
            passage = all_words[at : at + PASSAGE_WORDS]
            if passage:
                numbers.append(number)
                words.append(passage)
                answers.append(answer)
    if not words:
        return None
    vocabulary = {w: i for i, w in enumerate(sorted({w for p in words for w in p}))}

    # Document frequencies come from all documents.
    present = documents.select(batch_column(lambda: _present(vocabulary), "array<int>", "text").alias("words"))
    counts = present.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    total = documents.count()
    n = np.zeros(len(vocabulary))
    n[[r["word"] for r in counts]] = [r["n"] for r in counts]
    # No word weighs nothing: what many documents and passages share may be a widespread leak.
    weights = np.log((total + 1) / (n + 1)) + 0.1

    table = documents.sparkSession.createDataFrame([([vocabulary[w] for w in p],) for p in words], "words array<int>")
    basis = _main_directions(table.repartition(min(8, max(1, len(words) // 100))), weights)
    word_vectors = (weights[:, None] * basis).astype(np.float32)
    latent = np.array([word_vectors[[vocabulary[w] for w in p]].sum(0) for p in words], np.float32).reshape(-1, basis.shape[1])
    lengths = np.maximum(np.linalg.norm(latent, axis=1), 1e-9).astype(np.float32)
    runs = _runs([np.array([vocabulary[w] for w in p]) for p in words])
    word_ids = np.array([[vocabulary[w] for w in p] + [-1] * (PASSAGE_WORDS - len(p)) for p in words])
    word_vectors = np.append(word_vectors, np.zeros_like(word_vectors[:1]), axis=0)
    return Passages(numbers, words, answers, word_ids, vocabulary, word_vectors, latent / lengths[:, None], lengths, runs)


def _run_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` words in a row, by their first word."""
    hashes = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for k in range(size):
        hashes = (hashes + ids[k : k + len(hashes)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _runs(passages: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of RUN_WORDS that follow each other in a passage, the last one reaching back to fit."""
    by_size: dict[int, list[tuple[int, int, int]]] = {}
    for which, ids in enumerate(passages):
        size = min(RUN_WORDS, len(ids))
        hashes = _run_hashes(ids, size)
        for at in {*range(0, len(hashes), size), len(hashes) - 1}:
            by_size.setdefault(size, []).append((int(hashes[at]), which, at))
    return {
        size: (np.array([h for h, _, _ in found], np.uint64), np.array([w for _, w, _ in found]), np.array([a for _, _, a in found]))
        for size, found in ((size, sorted(found)) for size, found in by_size.items())
    }


def _present(vocabulary: dict[str, int]) -> Callable[[pa.Array], pa.Array]:
    known = vocabulary.keys()
    return lambda texts: pa.array([[vocabulary[w] for w in known & set(_words(t))] for t in texts.to_pylist()], type=pa.list_(pa.int32()))


def _main_directions(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Randomised SVD: an orthonormal basis (words x rank) of the main right singular vectors.

    The TF-IDF matrix stays in Spark's partitions, a row per passage.  Each step
    multiplies a narrow random matrix by it and its transpose; every partition
    adds up its share, and the driver sums these and makes them orthonormal.
    """
    rank = min(RANK, len(weights)) or 1
    basis = np.random.default_rng(0).standard_normal((len(weights), rank))
    for _ in range(POWER_ITERATIONS + 1):

        def share(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for words in batch.column(0).to_pylist():
                    which, times = np.unique(np.array(words, np.int64), return_counts=True)
                    row = times * weights[which]
                    total[which] += np.outer(row, row @ basis[which])
            yield pa.record_batch([pa.array([total.tobytes()], type=pa.binary())], ["total"])

        shares = passages.mapInArrow(share, "total binary").collect()
        basis, _ = np.linalg.qr(sum(np.frombuffer(r["total"]).reshape(basis.shape) for r in shares))
    return basis


def _searcher(passages: Passages) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    result = pa.list_(pa.struct([("item", pa.int64()), ("covered", pa.float64())]))

    def search(texts: pa.Array) -> pa.Array:
        documents = [_words(t) for t in texts.to_pylist()]
        hits: list[dict[int, float]] = [{} for _ in documents]
        ids = _word_ids(documents, passages)
        for at, start, end, which in chain(copied_runs(documents, ids, passages), candidate_windows(documents, ids, passages)):
            item = passages.items[which]
            if item in hits[at]:
                continue
            region = documents[at][max(0, start - STEP_WORDS) : end + STEP_WORDS]
            passage, answer = passages.words[which], passages.answers[which]
            there = set(region)
            if sum(map(there.__contains__, passage)) < MIN_COVERED * len(passage):
                continue
            covered = common_words(passage, region) / len(passage)
            if covered >= MIN_COVERED and common_words(answer, region) >= MIN_COVERED * len(answer):
                hits[at][item] = covered
        return pa.array([[{"item": i, "covered": c} for i, c in h.items()] for h in hits], type=result)

    return lambda: search


def _word_ids(documents: list[list[str]], passages: Passages) -> np.ndarray:
    """Vocabulary numbers of all words of the documents, -1 for others."""
    return np.fromiter(map(passages.vocabulary.get, chain.from_iterable(documents), repeat(-1)), np.int64, sum(map(len, documents)))


def copied_runs(documents: list[list[str]], ids: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(document, first word, end, passage) for each place where a passage would lie that shares a run of words."""
    ends = np.cumsum([len(d) for d in documents])
    known = np.concatenate([[0], np.cumsum(ids >= 0)])
    for size, (hashes, which, offset) in passages.runs.items():
        begins = np.flatnonzero(known[size:] - known[:-size] == size)
        found = _run_hashes(ids, size)[begins]
        low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
        seen = set()
        for i in np.flatnonzero(high > low):
            document = int(np.searchsorted(ends, begins[i], "right"))
            first = int(begins[i] - ends[document]) + len(documents[document])
            for run in range(low[i], high[i]):
                place = document, max(0, first - int(offset[run])), int(which[run])
                if place not in seen:
                    seen.add(place)
                    yield place[0], place[1], place[1] + len(passages.words[place[2]]), place[2]


def _shared_words(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, place: np.ndarray, which: np.ndarray, passages: Passages) -> np.ndarray:
    """How many words of a passage are in a place, for pairs of these; places are given by start and end in `ids`."""
    shared = np.zeros(len(which), np.int64)
    if not len(which):
        return shared
    at_once = max(1, LOOKUP_BYTES // (len(passages.vocabulary) + 1))
    there = np.zeros((min(at_once, len(which)), len(passages.vocabulary) + 1), bool)
    offsets = np.arange((ends - starts).max())
    for at in range(0, len(which), at_once):
        some = slice(at, at + at_once)
        places, row = np.unique(place[some], return_inverse=True)
        rows = np.arange(len(places))[:, None]
        words = ids[np.minimum(starts[places, None] + offsets, ends[places, None] - 1)]
        there[rows, words] = True
        there[:, -1] = False  # words outside the vocabulary
        shared[some] = there[row[:, None], passages.word_ids[which[some]]].sum(1)
        there[rows, words] = False
    return shared


def candidate_windows(documents: list[list[str]], ids: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(document, first word, end, passage) for each window whose cosine with a passage is high, and that has enough of its words."""
    sizes = np.array([len(d) for d in documents], np.int64)
    steps = -(-sizes // STEP_WORDS)
    if not steps.sum() or not passages.items:
        return
    first_word, first_step = np.cumsum(sizes) - sizes, np.cumsum(steps) - steps
    # A row of words for each step, filled up with -1.
    words = np.full((steps.sum(), STEP_WORDS), -1)
    words.ravel()[np.arange(len(ids)) + np.repeat(first_step * STEP_WORDS - first_word, sizes)] = ids
    sums = np.zeros((len(words) + max(WINDOW_STEPS), passages.word_vectors.shape[1]), np.float32)
    for at in range(0, len(words), STEPS_AT_ONCE):
        some = words[at : at + STEPS_AT_ONCE]
        for column in some.T:
            sums[at : at + len(some)] += passages.word_vectors[column]
    needed = MIN_COVERED * np.array([len(p) for p in passages.words])
    step_owner = np.concatenate([np.repeat(np.arange(len(documents)), steps), np.full(max(WINDOW_STEPS), -1)])
    for width in WINDOW_STEPS:
        windows = sums[: len(sums) - width].copy()
        for k in range(1, width):
            same = step_owner[k : len(sums) - width + k] == step_owner[: len(windows)]
            windows[same] += sums[k : len(sums) - width + k][same]
        lengths = np.linalg.norm(windows, axis=1)
        # A window that is shorter than any passage needs is none's.
        kept = np.flatnonzero(lengths >= MIN_REACH * passages.lengths.min())
        for at in range(0, len(kept), 4096):
            some = kept[at : at + 4096]
            products = windows[some] @ passages.directions.T
            close = (products >= MIN_COSINE * lengths[some, None]) & (products >= MIN_REACH * passages.lengths)
            window, which = np.divmod(np.flatnonzero(close), len(passages.items))
            document = step_owner[some]
            start = (some - first_step[document]) * STEP_WORDS
            end = start + width * STEP_WORDS
            first, last = np.maximum(0, start - STEP_WORDS), np.minimum(end + STEP_WORDS, sizes[document])
            shared = _shared_words(ids, first_word[document] + first, first_word[document] + last, window, which, passages)
            enough = shared >= needed[which]
            window = window[enough]
            yield from zip(document[window].tolist(), start[window].tolist(), end[window].tolist(), which[enough].tolist())


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence of two word lists, by bits of one integer."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        matches = row & places.get(word, 0)
        if matches:
            row = ((row + matches) | (row - matches)) & full
    return len(a) - row.bit_count()
