"""Purchase log maintenance: versions, re-sends, validity rules, profiles, exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import MICROS_PER_DAY, folded, micros_between, status_label, to_cents
from tillpoint.operators.current import PURCHASE_COLUMNS, current_rows, current_with_counts
from tillpoint.operators.lookups import with_postcode_state


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per transaction: its latest version, with version and copy counts."""
    return current_with_counts(purchases)


def purchase_corrections(purchases: DataFrame) -> DataFrame:
    """Transactions whose latest version changed status or price against the earliest."""
    versions = purchases.select("purchase_id", "recorded_at", "status", "list_price").dropDuplicates(
        ["purchase_id", "recorded_at"]
    )
    per = versions.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("recorded_at", "status", "list_price"), "recorded_at").alias("_first"),
        F.max_by(F.struct("recorded_at", "status", "list_price"), "recorded_at").alias("_last"),
    )
    changed = (folded("_first.status") != folded("_last.status")) | (
        F.col("_first.list_price") != F.col("_last.list_price")
    )
    return per.where((F.col("_n") >= 2) & changed).select(
        "purchase_id",
        F.col("_first.recorded_at").alias("first_recorded_at"),
        F.col("_last.recorded_at").alias("last_recorded_at"),
        status_label("_first.status").alias("first_status"),
        status_label("_last.status").alias("last_status"),
        to_cents("_first.list_price").alias("first_price_cents"),
        to_cents("_last.list_price").alias("last_price_cents"),
    )


def resent_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Full rows delivered more than once (nulls compare equal), with their copy counts."""
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("purchase_id", "recorded_at", "copies")
    )


def purchase_quality_issues(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Each (purchase_id, recorded_at, rule) broken by some stored purchase row."""
    known = members.select(F.col("member_id").alias("_known_id"))  # unique in members
    p = purchases.join(known, F.col("member_id") == F.col("_known_id"), "left")
    rules = {
        "member_missing": F.col("member_id").isNull(),
        "member_unknown": F.col("member_id").isNotNull() & F.col("_known_id").isNull(),
        "status_noncanonical": ~F.col("status").isin("Approved", "Cancelled"),
        "brand_missing": F.col("brand").isNull(),
        "cost_missing": F.col("standard_cost").isNull(),
        "cost_above_price": F.col("standard_cost") > F.col("list_price"),
        "late": micros_between("purchased_at", "recorded_at") > MICROS_PER_DAY,
    }
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()])
    return (
        p.select("purchase_id", "recorded_at", F.explode(F.array_compact(flags)).alias("rule"))
        .dropDuplicates()
    )


def profile_purchase_columns(purchases: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, and min/max written as text.

    Each column is counted by value on its own, and the rest follows from its
    values.  So a task holds values of one column at a time, and columns with few
    values are hardly shuffled.
    """

    def profile(column: str) -> DataFrame:
        values = purchases.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_nulls"),
            F.count("value").alias("n_distinct"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(column).alias("column_name"), "*")

    return reduce(DataFrame.union, [profile(c) for c in purchases.columns])


def enrich_purchases(purchases: DataFrame, members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Current transactions (all statuses) with buyer attributes and the buyer's postcode state."""
    buyers = with_postcode_state(
        members.select(
            "member_id", "wealth_segment", "job_industry", "gender", "birth_date", "postcode",
            F.lit(True).alias("member_known"),
        ),
        postal_areas,
    ).drop("postcode")
    cur = current_rows(purchases).select(
        "purchase_id", "member_id", "purchased_at", "status", "brand", "list_price", "standard_cost"
    )
    return cur.join(buyers, "member_id", "left").select(
        "purchase_id",
        "member_id",
        "purchased_at",
        "status",
        "brand",
        "list_price",
        "standard_cost",
        "wealth_segment",
        "job_industry",
        "gender",
        "birth_date",
        "postcode_state",
        F.coalesce("member_known", F.lit(False)).alias("member_known"),
    )


def purchases_as_of(purchases: DataFrame, as_of) -> DataFrame:
    """The purchase log as known at `as_of`: latest version recorded by then, and later versions."""
    t = F.lit(as_of).cast("timestamp_ntz")
    known = F.col("recorded_at") <= t
    per = purchases.groupBy("purchase_id").agg(
        F.max_by(F.struct("recorded_at", "status", "list_price"), F.when(known, F.col("recorded_at"))).alias("_v"),
        F.countDistinct(F.when(~known, F.col("recorded_at"))).cast("int").alias("later_versions"),
    )
    return per.where(F.col("_v").isNotNull()).select(
        "purchase_id",
        F.col("_v.recorded_at").alias("recorded_at"),
        F.col("_v.status").alias("status"),
        F.col("_v.list_price").alias("list_price"),
        "later_versions",
    )


def export_purchases_by_month(purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write current purchases to `out_dir` partitioned by year_month (replacing its content).

    Rows are range-partitioned on (year_month, purchase_id), so a large month is
    written by several tasks and each task writes to few month folders.
    Returns one row per written partition, read back from the written files.
    """
    cur = current_rows(purchases).withColumn("year_month", F.date_format("purchased_at", "yyyy-MM"))
    (
        cur.repartitionByRange("year_month", "purchase_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year_month")
        .parquet(out_dir)
    )
    written = purchases.sparkSession.read.schema(cur.schema).parquet(out_dir)
    return written.groupBy(F.col("year_month").cast("string").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("purchase_id").alias("min_purchase_id"),
        F.max("purchase_id").alias("max_purchase_id"),
    )
