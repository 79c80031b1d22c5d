"""Reducing the purchase log to its current rows.

The log holds every version of a transaction and occasional exact re-sends.
The current row of a purchase is the one with the greatest recorded_at; rows
equal in purchase_id and recorded_at are identical copies.

Plan: one hash exchange on purchase_id, then a sort within it.  The
`row_number() == 1` filter lets Spark insert a partial group limit before the
exchange, so superseded versions and copies are mostly dropped map-side.
purchase_id is near-unique, so this exchange never skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import is_approved, to_cents

PURCHASE_COLUMNS = (
    "purchase_id",
    "member_id",
    "product_id",
    "purchased_at",
    "recorded_at",
    "online_order",
    "status",
    "brand",
    "product_line",
    "product_class",
    "product_size",
    "list_price",
    "standard_cost",
)


def current_rows(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: its latest recorded version, columns unchanged."""
    w = Window.partitionBy("purchase_id").orderBy(F.col("recorded_at").desc())
    return purchases.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_with_counts(purchases: DataFrame) -> DataFrame:
    """Current rows plus n_versions (distinct recorded_at) and n_copies (input rows).

    Rows are first hash-partitioned on purchase_id; both the copy count per
    (purchase_id, recorded_at) and the window per purchase_id then reuse that
    partitioning, so the whole reduction costs a single exchange.
    """
    per_version = (
        purchases.repartition("purchase_id")
        .groupBy("purchase_id", "recorded_at")
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            *[F.first(c).alias(c) for c in PURCHASE_COLUMNS if c not in ("purchase_id", "recorded_at")],
        )
    )
    by_purchase = Window.partitionBy("purchase_id")
    latest = by_purchase.orderBy(F.col("recorded_at").desc())
    out = (
        per_version.withColumn("n_versions", F.count(F.lit(1)).over(by_purchase).cast("int"))
        .withColumn("n_copies", F.sum("_copies").over(by_purchase).cast("int"))
        .withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
    )
    return out.select(*PURCHASE_COLUMNS, "n_versions", "n_copies")


def approved_current(purchases: DataFrame) -> DataFrame:
    """Current rows whose status is approved, with their value in cents."""
    return current_rows(purchases).where(is_approved("status")).withColumn("cents", to_cents("list_price"))
