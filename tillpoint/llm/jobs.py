"""Runnable jobs: each takes (spark, data_dir) and reads `<data_dir>/<table>.parquet`."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.codes import code_hex, encode_vectors
from tillpoint.llm.contamination import find_contamination
from tillpoint.llm.language import detect_language, learn_languages
from tillpoint.llm.lines import dedup_lines
from tillpoint.llm.pieces import joined_pieces, sampled_pieces
from tillpoint.llm.secrets import BASE_KINDS, secret_spans
from tillpoint.llm.shards import range_shards
from tillpoint.llm.simhash import fingerprint_hex, near_duplicates
from tillpoint.llm.token_files import token_positions, write_token_files
from tillpoint.llm.vectors import scaled_integers, top_products
from tillpoint.operators.lookups import broadcast_if_small
from tillpoint.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of its 3-word shingles."""
    groups = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", fingerprint_hex("fingerprint").alias("fingerprint"), "component_id")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files; return each document's place and checksum in them."""
    path = new_run_dir(spark, "token-files")
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        write_token_files(_table(spark, data_dir, "documents"), path, f.read(), end_id=0)
    return token_positions(spark, path)


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("spans"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_span_text(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"),
    )


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by a model that two thirds of them trained."""
    documents = _table(spark, data_dir, "documents")
    model = learn_languages(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), detect_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner products, for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", scaled_integers("embedding").alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def sampled_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the text restored from it."""
    return sample_pieces(_table(spark, data_dir, "documents"))


def sample_pieces(documents: DataFrame) -> DataFrame:
    """`doc_id`, piece `ids`, their number `n_pieces`, and `text` as decoded from them."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = documents.select("doc_id", sampled_pieces("text", "doc_id", model).alias("ids"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), joined_pieces("ids", model).alias("text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have, exactly or but for one word."""
    return dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they cover."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-part code of every vector, its error, and the total error of its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", scaled_integers("embedding").alias("vector"))
    codes, codebooks = encode_vectors(vectors, parts=16, entries=64, rounds=2)
    path = new_run_dir(spark, "vector-codes")
    codes.select("row.vec_id", "row.label", code_hex("code").alias("code"), "error").write.parquet(path)
    codes = spark.read.parquet(path)
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal size in bytes, with equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")
    )
    dealt = range_shards(documents, key="hash", size="size", shards=16)
    return dealt.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
