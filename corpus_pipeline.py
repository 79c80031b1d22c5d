"""Preparing a document collection for training, stage by stage.

Each stage takes the documents that the one before kept and is written out before
the next one reads them, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.contamination import find_contamination
from tillpoint.llm.jobs import sample_pieces
from tillpoint.llm.language import UNDETERMINED, detect_language, learn_languages
from tillpoint.llm.lines import dedup_lines
from tillpoint.llm.simhash import near_duplicates
from tillpoint.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is missing."""
    model = learn_languages(docs)
    found = docs.select(F.struct("*").alias("row"), detect_language("text", model).alias("found"))
    return found.where(F.col("found.lang") != UNDETERMINED).select(
        *[F.coalesce("row.lang", "found.lang").alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that earlier ones repeat, and documents of which nothing is left."""
    return dedup_lines(docs).where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs, shingle_words=3, max_distance=3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a segmentation of each document, with the text restored from it."""
    return sample_pieces(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; stages are written to the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
