"""A revenue journal: every change of a purchase's worth, booked when it became known.

The purchase log holds each version of a purchase.  Reports over current rows
change past months whenever a correction arrives; the journal doesn't.  It books
the difference in the month in which the correction was recorded, so months that
are closed stay as they were, and all entries together are today's revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import is_approved, month_start, to_cents
from tillpoint.operators.catalog import create_table
from tillpoint.operators.current import approved_current
from tillpoint.plans.uploads import struct_of

JOURNAL_COLUMNS = [
    ("purchase_id", "BIGINT"), ("recorded_at", "TIMESTAMP_NTZ"), ("sales_month", "DATE"), ("booked_month", "DATE"), ("amount_cents", "BIGINT"),
]


def new_entries(purchases: DataFrame, journal: DataFrame) -> DataFrame:
    """The entries that the purchase log calls for and the journal lacks.

    A version is worth its price if it is approved and nothing otherwise; an entry
    is the difference from the version before.  What the journal holds for a
    purchase adds up to the worth last booked, so the journal alone says where to go
    on.  A version recorded before the purchase's last entry is not booked any more:
    it is out of date already.
    """
    booked = journal.groupBy("purchase_id").agg(
        F.max("recorded_at").alias("booked_until"), F.sum("amount_cents").alias("booked_cents"), F.min("sales_month").alias("booked_sales_month")
    )
    worth = F.when(is_approved("status"), to_cents("list_price")).otherwise(0)
    versions = purchases.select("purchase_id", "recorded_at", "purchased_at", F.coalesce(worth, F.lit(0)).alias("worth")).join(booked, "purchase_id", "left")
    # Re-sent copies of a version lie side by side and differ by nothing.
    in_order = Window.partitionBy("purchase_id").orderBy("recorded_at")
    steps = versions.where("booked_until is null or recorded_at > booked_until").select(
        "purchase_id",
        "recorded_at",
        F.coalesce("booked_sales_month", month_start(F.first("purchased_at").over(in_order))).alias("sales_month"),
        month_start("recorded_at").alias("booked_month"),
        (F.col("worth") - F.coalesce(F.lag("worth").over(in_order), "booked_cents", F.lit(0))).alias("amount_cents"),
    )
    return steps.where("amount_cents <> 0")


def post_journal(spark: SparkSession, purchases: DataFrame, table: str) -> DataFrame:
    """Append what is missing to the journal `table`, creating it if need be; return the journal.

    Entries are only ever added.  Posting the same purchases again adds none, also
    after a run that stopped.  Fails if the journal doesn't add up to the current
    approved revenue.
    """
    create_table(spark, table, struct_of(JOURNAL_COLUMNS))
    new_entries(purchases, spark.table(table)).write.insertInto(table)
    journal = spark.table(table)
    booked = journal.agg(F.coalesce(F.sum("amount_cents"), F.lit(0))).first()[0]
    revenue = approved_current(purchases).agg(F.coalesce(F.sum("cents"), F.lit(0))).first()[0]
    if booked != revenue:
        raise RuntimeError(f"the journal adds up to {booked} cents, current approved purchases to {revenue}")
    return journal


def journal_by_month(journal: DataFrame) -> DataFrame:
    """Entries and their sum per month of sale and month of booking."""
    return journal.groupBy("sales_month", "booked_month").agg(F.count("*").alias("n_entries"), F.sum("amount_cents").alias("amount_cents"))
