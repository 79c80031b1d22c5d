"""Daily counts and approved revenue from the purchase log read as a stream.

The log arrives in recorded_at order; purchased_at is the event time.  A row
is on time when it was recorded at most 48 hours after the purchase.  The lag
test is applied to every row, so the result does not depend on how the
stream is cut into batches; the 48-hour watermark then only bounds state:
because rows arrive in recorded_at order, the watermark (latest event time
seen minus 48 hours) never passes an on-time row, and days and de-duplication
keys older than it are dropped from state.

Exact re-sends (same purchase_id and recorded_at) count once.  Each micro
batch appends the days it changed, tagged with its batch id, to a Parquet
folder; readers keep each day's row from the latest batch.  A replayed batch
appends the very same rows again, so replays change nothing.  Progress lives
in the checkpoint folder; a restarted query resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.rules import is_approved, micros_between, ntz_as_event_time, to_cents
from tillpoint.session import state_on_disk
from tillpoint.sources.tables import stream_parquet

LATE_LIMIT_MICROS = 48 * 3_600_000_000


def daily_revenue_stream(spark: SparkSession, source: DataFrame) -> DataFrame:
    """The streaming aggregate: one row per purchase day with its running figures."""
    on_time = (
        source.where(micros_between("purchased_at", "recorded_at") <= LATE_LIMIT_MICROS)
        .withColumn("event_time", ntz_as_event_time("purchased_at"))
        .withWatermark("event_time", "48 hours")
        .dropDuplicates(["purchase_id", "recorded_at", "event_time"])
    )
    approved_cents = F.when(is_approved("status"), to_cents("list_price")).otherwise(F.lit(0))
    return on_time.groupBy(F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(approved_cents).cast("long").alias("approved_cents"),
    )


def _writer(out_dir: str):
    def write_days(batch: DataFrame, batch_id: int) -> None:
        # Window starts are instants whose UTC reading is the local day start.
        day_number = F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int")
        rows = batch.select(
            F.date_add(F.lit("1970-01-01").cast("date"), day_number).alias("purchase_date"),
            "n_rows",
            "approved_cents",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        rows.write.mode("append").parquet(out_dir)

    return write_days


def run_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Process everything available in `source_dir` (resuming from `checkpoint_dir`) and return the days."""
    schema = spark.read.parquet(source_dir).schema
    source = stream_parquet(spark, source_dir, schema, files_per_batch)
    days = (
        daily_revenue_stream(spark, source)
        .writeStream.outputMode("update")
        .foreachBatch(_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = days.start()
    query.awaitTermination()
    return read_days(spark, out_dir)


def read_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each day's figures from the latest batch that changed it."""
    days = spark.read.schema("purchase_date date, n_rows long, approved_cents long, batch_id long").parquet(out_dir)
    latest = days.groupBy("purchase_date").agg(F.max_by(F.struct("n_rows", "approved_cents"), "batch_id").alias("v"))
    return latest.select("purchase_date", "v.n_rows", "v.approved_cents")
