"""Monthly revenue kept up to date one recorded day at a time, corrections included.

A batch is the set of purchase rows recorded on one calendar day, oldest day
first.  When a batch holds a new version of a purchase, that version's
contribution replaces the previous version's: the batch adds the new
version's (count, cents) to its month and subtracts the previous version's
from that version's month.  The monthly table after a batch is therefore the
sum of all deltas up to that day.

Pending batches are processed together in one distributed job rather than a
driver loop: every version's delta is tagged with its batch day, and running
sums per month over batch days give the monthly table as it stands after each
batch.  What is persisted:

* `monthly_versions`: one row per (batch_date, month) whose figures that
  batch changed, holding the month's figures after the batch; the monthly
  table after batch d is the latest row per month with batch_date <= d;
* `processed_batches`: the batch dates done.  A restart skips them and
  continues from the last persisted figures.  Both are append-only: a batch
  re-run after an interruption appends the very same figures again, and
  readers keep one row per (batch_date, month), so re-running changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import is_approved, month_start, to_cents
from tillpoint.session import is_missing_path

VERSIONS_SCHEMA = "month date, n_purchases long, revenue_cents long, batch_date date"
LEDGER_SCHEMA = "batch_date date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def version_deltas(purchases: DataFrame) -> DataFrame:
    """(batch_date, month, d_count, d_cents): each version's change to the monthly figures."""
    versions = purchases.select("purchase_id", "recorded_at", "purchased_at", "status", "list_price").dropDuplicates(
        ["purchase_id", "recorded_at"]
    )
    w = Window.partitionBy("purchase_id").orderBy("recorded_at")
    ok = is_approved("status")
    v = versions.select(
        "purchase_id",
        "recorded_at",
        F.to_date("recorded_at").alias("batch_date"),
        month_start("purchased_at").alias("month"),
        F.when(ok, 1).otherwise(0).cast("long").alias("n"),
        F.when(ok, to_cents("list_price")).otherwise(0).cast("long").alias("c"),
    )
    v = v.withColumn("prev", F.lag(F.struct("month", "n", "c")).over(w))
    add = v.select("batch_date", "month", F.col("n").alias("d_count"), F.col("c").alias("d_cents"))
    remove = v.where(F.col("prev").isNotNull()).select(
        "batch_date",
        F.col("prev.month").alias("month"),
        (-F.col("prev.n")).alias("d_count"),
        (-F.col("prev.c")).alias("d_cents"),
    )
    return add.unionByName(remove).groupBy("batch_date", "month").agg(
        F.sum("d_count").alias("d_count"), F.sum("d_cents").alias("d_cents")
    )


def monthly_after_batches(versions: DataFrame, upto=None) -> DataFrame:
    """The monthly table as it stands after the last batch (or after batch `upto`)."""
    versions = versions.dropDuplicates(["batch_date", "month"])
    if upto is not None:
        versions = versions.where(F.col("batch_date") <= F.lit(upto))
    latest = versions.groupBy("month").agg(
        F.max_by(F.struct("n_purchases", "revenue_cents"), "batch_date").alias("v")
    )
    return latest.select("month", "v.n_purchases", "v.revenue_cents").where(F.col("n_purchases") > 0)


def run_incremental(
    spark: SparkSession, purchases: DataFrame, state_dir: str, max_batches: int | None = None
) -> DataFrame:
    """Process pending recorded days (oldest first, at most `max_batches`); return the monthly table."""
    versions_dir, ledger_dir = f"{state_dir}/monthly_versions", f"{state_dir}/processed_batches"
    done = _read(spark, ledger_dir, LEDGER_SCHEMA)
    last_done = done.agg(F.max("batch_date")).first()[0]
    days = purchases.select(F.to_date("recorded_at").alias("batch_date")).distinct()
    if last_done is not None:
        days = days.where(F.col("batch_date") > F.lit(last_done))
    # One row per calendar day with data: a small, bounded list.
    pending = [r.batch_date for r in days.orderBy("batch_date").collect()]
    if max_batches is not None:
        pending = pending[:max_batches]
    history = _read(spark, versions_dir, VERSIONS_SCHEMA)
    if pending:
        lo, hi = pending[0], pending[-1]
        deltas = version_deltas(purchases).where(F.col("batch_date").between(F.lit(lo), F.lit(hi)))
        base = monthly_after_batches(history, last_done) if last_done else None
        start = (
            base.select("month", F.col("n_purchases").alias("b_count"), F.col("revenue_cents").alias("b_cents"))
            if base is not None
            else spark.createDataFrame([], "month date, b_count long, b_cents long")
        )
        running = Window.partitionBy("month").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
        after = (
            deltas.join(start, "month", "left")
            .withColumn("n_purchases", F.coalesce("b_count", F.lit(0)) + F.sum("d_count").over(running))
            .withColumn("revenue_cents", F.coalesce("b_cents", F.lit(0)) + F.sum("d_cents").over(running))
            .select("month", "n_purchases", "revenue_cents", "batch_date")
        )
        after.write.mode("append").parquet(versions_dir)
        spark.createDataFrame([(d,) for d in pending], LEDGER_SCHEMA).write.mode("append").parquet(ledger_dir)
        history = _read(spark, versions_dir, VERSIONS_SCHEMA)
    return monthly_after_batches(history)
