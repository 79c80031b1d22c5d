"""Alerts on online purchases made soon after the buyer's contact details changed.

Someone who takes over an account often changes its email, phone or address
first and then buys.  Purchases and member changes are read as one stream, so
neither can slip past the other between batches.

* A streaming aggregate keeps the first version of each purchase and one copy of
  each change, and hands on what a batch adds or repeats.
* Each batch lands these rows by month, finds the purchases that they concern (new
  ones, and earlier ones that a late change now reaches), and counts the changes
  before each of them anew.
* Alerts are appended with the batch they come from; the newest one of a purchase
  counts.  A batch that is run again overwrites its own rows only.

Purchases and changes meet by member and day: a change is entered under each day
that it reaches, so one busy account is many small groups.  The aggregate keeps
a row per purchase and change, which RocksDB holds on the executors' disks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.rules import MICROS_PER_HOUR, micros_between, to_cents
from tillpoint.session import is_missing_path, state_on_disk
from tillpoint.sources.tables import stream_parquet

#: How long after a change a purchase is suspicious.
REACH_DAYS = 3

PURCHASES = "purchase_id long, member_id long, purchased_at timestamp_ntz, recorded_at timestamp_ntz, online_order boolean, list_price double"
UPDATES = "change_id long, member_id long, op string, changed_at timestamp_ntz, email string, phone string, address string"
LANDED = "id long, member_id long, at timestamp_ntz, price_cents long, day date, month date, batch_id long"
ALERTS = "purchase_id long, member_id long, purchased_at timestamp_ntz, price_cents long, last_changed_at timestamp_ntz, n_changes long, batch_id long"


def first_events(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """The first version of each purchase, and each change of contact details once: is_purchase, id, event."""
    bought = purchases.select(
        F.lit(True).alias("is_purchase"), F.col("purchase_id").alias("id"), "recorded_at", "member_id",
        F.col("purchased_at").alias("at"), to_cents("list_price").alias("price_cents"), F.coalesce("online_order", F.lit(False)).alias("online"),
    )
    changed = updates.where("op = 'update' and coalesce(email, phone, address) is not null").select(
        F.lit(False).alias("is_purchase"), F.col("change_id").alias("id"), F.col("changed_at").alias("recorded_at"), "member_id",
        F.col("changed_at").alias("at"), F.lit(None).cast("long").alias("price_cents"), F.lit(False).alias("online"),
    )
    event = F.struct("member_id", "at", "price_cents", "online")
    return bought.unionByName(changed).groupBy("is_purchase", "id").agg(F.min_by(event, "recorded_at").alias("event"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _land(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a batch's rows to partitions of its own, in place of those from an earlier try."""
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path)


def _reached(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases beside each change that is recent enough: the purchase's columns, change_id, changed_at."""
    changes = changes.select("member_id", "day", "month", F.col("id").alias("change_id"), F.col("at").alias("changed_at"))
    passed = micros_between("changed_at", "at")
    return purchases.join(changes, ["member_id", "day", "month"]).where(passed.between(0, REACH_DAYS * 24 * MICROS_PER_HOUR))


def _process(state_dir: str):
    bought_dir, changed_dir, alerts_dir = (f"{state_dir}/{name}" for name in ("purchases", "changes", "alerts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select("is_purchase", "id", "event.*").where("member_id is not null")
        first_day, month = F.to_date("at"), F.trunc("day", "month").alias("month")
        bought = events.where("is_purchase and online").withColumn("day", first_day)
        reach = F.explode(F.sequence(first_day, F.date_add(first_day, REACH_DAYS)))
        changed = events.where("not is_purchase").withColumn("day", reach)
        for rows, path in ((bought, bought_dir), (changed, changed_dir)):
            _land(rows.select("id", "member_id", "at", "price_cents", "day", month), path, batch_id, "month")
        purchases, changes = _read(spark, bought_dir, LANDED), _read(spark, changed_dir, LANDED)
        new = F.col("batch_id") == batch_id
        columns = ["id", "member_id", "at", "price_cents", "day", "month"]
        # A purchase is landed again when another version of it arrives, always with the same values.
        concerned = purchases.where(new).select(*columns).unionByName(_reached(purchases, changes.where(new)).select(*columns)).distinct()
        alerts = _reached(concerned, changes).groupBy("id", "member_id", "at", "price_cents").agg(
            F.max("changed_at").alias("last_changed_at"), F.countDistinct("change_id").alias("n_changes")
        )
        _land(alerts.withColumnsRenamed({"id": "purchase_id", "at": "purchased_at"}), alerts_dir, batch_id)

    return process


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per suspicious purchase: its newest alert."""
    columns = ["member_id", "purchased_at", "price_cents", "last_changed_at", "n_changes"]
    newest = F.max_by(F.struct(*columns), "batch_id").alias("alert")
    return _read(spark, f"{state_dir}/alerts", ALERTS).groupBy("purchase_id").agg(newest).select("purchase_id", "alert.*")


def run_takeover_alerts(
    spark: SparkSession, purchases_dir: str, updates_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Process what has arrived in the two folders since the last run; return all alerts."""
    purchases = stream_parquet(spark, purchases_dir, PURCHASES, files_per_batch)
    events = first_events(purchases, stream_parquet(spark, updates_dir, UPDATES, files_per_batch))
    alerts = (
        events.writeStream.outputMode("update")
        .foreachBatch(_process(state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = alerts.start()
    query.awaitTermination()
    return current_alerts(spark, state_dir)
