"""Keeping a member table current from the change feed read as a stream.

Each micro batch

1. appends its events to a durable event log (partitioned by member bucket
   and batch id, so a replayed batch rewrites the same files);
2. recomputes every member the batch touches from the base member row plus
   all of that member's logged events, using the same rules as the batch job
   (`tillpoint.plans.changes.apply_member_updates`), so late, out-of-order and
   repeated events settle exactly as if the feed had been applied in order;
3. rewrites only the member-table buckets that hold those members.

Deleted members stay in the table as non-live rows, so a bucket never becomes
empty and stale rows never survive a rewrite.  The rewritten buckets are
materialised in the checkpoint folder before they replace the old ones.
Stream progress is kept in the checkpoint location, so a stopped job resumes
where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.plans.changes import FIELDS, apply_member_updates
from tillpoint.session import cut_lineage, is_missing_path
from tillpoint.sources.tables import stream_parquet

BUCKETS = 16


def _bucket(col: str = "member_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int").alias("bucket")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return False


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def start_state(spark: SparkSession, members: DataFrame, state_dir: str) -> None:
    """Write the base snapshot and the initial member table (once)."""
    base_dir, table_dir = f"{state_dir}/base", f"{state_dir}/members"
    if _exists(spark, table_dir):
        return
    base = members.select("member_id", *FIELDS, _bucket())
    _overwrite_partitions(base, base_dir, "bucket")
    table = spark.read.parquet(base_dir).select(
        "member_id", *FIELDS, F.lit(None).cast("long").alias("last_change_id"), F.lit(True).alias("live"), "bucket"
    )
    _overwrite_partitions(cut_lineage(table), table_dir, "bucket")


def _apply_batch(spark: SparkSession, state_dir: str):
    base_dir, table_dir, events_dir = f"{state_dir}/base", f"{state_dir}/members", f"{state_dir}/events"

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = batch.withColumn("batch_id", F.lit(batch_id)).withColumn("bucket", _bucket())
        _overwrite_partitions(events, events_dir, "bucket", "batch_id")
        touched = cut_lineage(batch.select("member_id").distinct().withColumn("bucket", _bucket()))
        buckets = touched.select("bucket").distinct()
        logged = spark.read.parquet(events_dir).join(buckets, "bucket", "left_semi").join(
            touched, ["member_id", "bucket"], "left_semi"
        )
        base = spark.read.parquet(base_dir).join(buckets, "bucket", "left_semi").join(
            touched, ["member_id", "bucket"], "left_semi"
        )
        current = apply_member_updates(base.drop("bucket"), logged.drop("batch_id", "bucket").dropDuplicates())
        live = current.withColumn("live", F.lit(True))
        gone = touched.join(current.select("member_id"), "member_id", "left_anti").select(
            "member_id",
            *[F.lit(None).cast("string").alias(f) for f in FIELDS],
            F.lit(None).cast("long").alias("last_change_id"),
            F.lit(False).alias("live"),
        )
        untouched = (
            spark.read.parquet(table_dir)
            .join(buckets, "bucket", "left_semi")
            .join(touched, ["member_id", "bucket"], "left_anti")
        )
        rewritten = untouched.unionByName(live.unionByName(gone).withColumn("bucket", _bucket()))
        _overwrite_partitions(cut_lineage(rewritten), table_dir, "bucket")

    return apply


def run_member_updates(
    spark: SparkSession,
    members: DataFrame,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Apply everything available in `source_dir` to the member table kept in `state_dir`."""
    start_state(spark, members, state_dir)
    schema = spark.read.parquet(source_dir).schema
    source = stream_parquet(spark, source_dir, schema, files_per_batch)
    query = (
        source.writeStream.foreachBatch(_apply_batch(spark, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_members(spark, state_dir)


def current_members(spark: SparkSession, state_dir: str) -> DataFrame:
    table = spark.read.parquet(f"{state_dir}/members")
    return table.where("live").select("member_id", *FIELDS, "last_change_id")
