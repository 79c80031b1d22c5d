"""Sales reports over the purchase log.

Unless a report says otherwise it works on current approved transactions (see
`tillpoint.operators.current`).  Reports that need member attributes first
aggregate purchases per member (map-side combined), then join the much smaller
per-member result to members, so the heavily skewed walk-in account never
dominates a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import (
    WALK_IN_MEMBER_ID,
    brand_label,
    canonical_gender,
    channel,
    folded,
    is_approved,
    is_cancelled,
    micros_between,
    month_start,
    to_cents,
)
from tillpoint.operators.current import approved_current, current_rows
from tillpoint.operators.lookups import with_state_code
from tillpoint.operators.ordered import equal_groups, global_positions


def segment_purchase_totals(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Transactions and value per wealth segment, every stored purchase row counted."""
    per_member = (
        purchases.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(to_cents("list_price")).alias("cents"))
    )
    return (
        per_member.join(members.select("member_id", "wealth_segment"), "member_id")
        .groupBy("wealth_segment")
        .agg(
            F.sum("n").cast("long").alias("n_transactions"),
            F.sum("cents").cast("long").alias("total_cents"),
        )
    )


def brand_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue, margin and distinct buyers per brand label (null brand is its own row)."""
    cur = approved_current(purchases).withColumn("brand", brand_label("brand"))
    margin = F.when(F.col("standard_cost").isNotNull(), F.col("cents") - to_cents("standard_cost"))
    return cur.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("cents").cast("long").alias("revenue_cents"),
        F.coalesce(F.sum(margin), F.lit(0)).cast("long").alias("margin_cents"),
        F.countDistinct("member_id").alias("n_buyers"),
    )


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Monthly count, revenue, distinct buyers and online share."""
    cur = approved_current(purchases).withColumn("month", month_start("purchased_at"))
    known = F.count("online_order")
    return cur.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("cents").cast("long").alias("revenue_cents"),
        F.countDistinct("member_id").alias("n_buyers"),
        F.when(known > 0, F.sum(F.when(F.col("online_order"), 1).otherwise(0)) / known)
        .cast("double")
        .alias("online_share"),
    )


def industry_monthly_revenue(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly revenue per buyer job industry (null and n/a are Unknown)."""
    per_member_month = (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id", month_start("purchased_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"))
    )
    industry = F.when(
        F.col("job_industry").isNull() | (F.col("job_industry") == "n/a"), F.lit("Unknown")
    ).otherwise(F.col("job_industry"))
    return (
        per_member_month.join(members.select("member_id", industry.alias("job_industry")), "member_id")
        .groupBy("job_industry", "month")
        .agg(F.sum("n").cast("long").alias("n_purchases"), F.sum("cents").cast("long").alias("revenue_cents"))
    )


def members_without_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members with no purchase row at all (any version, any status)."""
    buyers = purchases.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    return members.join(buyers, "member_id", "left_anti").select("member_id", "created_at", "wealth_segment")


def offline_only_members(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members who buy but never ordered online."""
    per_member = (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.sum(F.when(F.col("online_order"), 1).otherwise(0)).alias("_online"),
            F.sum(F.when(F.col("online_order").isNull(), 1).otherwise(0)).cast("long").alias("n_unknown_channel"),
        )
        .where(F.col("_online") == 0)
        .drop("_online")
    )
    return per_member.join(members.select("member_id"), "member_id", "left_semi")


def member_revenue(purchases: DataFrame) -> DataFrame:
    """(member_id, revenue_cents, n_purchases) over current approved transactions."""
    return (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.sum("cents").cast("long").alias("revenue_cents"), F.count(F.lit(1)).alias("n_purchases"))
    )


REVENUE_DECILES = 10


def revenue_concentration_deciles(purchases: DataFrame, groups: int = REVENUE_DECILES) -> DataFrame:
    """How concentrated revenue is: buying members in ten equal groups by lifetime revenue.

    Members with current approved transactions (the shared walk-in account
    left out) are sorted by revenue descending, ties by member_id, and split
    into `groups` groups whose sizes differ by at most one, larger groups
    first; decile 1 holds the highest spenders.  Per decile: members, revenue,
    its share of all revenue and the cumulative share up to it.  The sort is
    range-partitioned (`global_positions`), so no single task sorts every
    member; only the ten result rows meet in one window.
    """
    per_member = member_revenue(purchases).where(F.col("member_id") != WALK_IN_MEMBER_ID)
    ranked = global_positions(
        per_member.select("member_id", "revenue_cents"), [F.col("revenue_cents").desc(), F.col("member_id")]
    )
    n = F.lit(ranked.count())
    per_decile = (
        ranked.select(equal_groups(F.col("pos"), n, groups).alias("decile"), "revenue_cents")
        .groupBy("decile")
        .agg(F.count(F.lit(1)).alias("n_members"), F.sum("revenue_cents").cast("long").alias("revenue_cents"))
    )
    total = F.sum("revenue_cents").over(Window.partitionBy())
    upto = F.sum("revenue_cents").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return per_decile.select(
        "decile",
        "n_members",
        "revenue_cents",
        (F.col("revenue_cents") / total).cast("double").alias("revenue_share"),
        (upto / total).cast("double").alias("cumulative_share"),
    )


def top_members_by_revenue(purchases: DataFrame, members: DataFrame, k: int = 100) -> DataFrame:
    """The k highest-revenue members (walk-in account left out), ties by member_id."""
    ranked = (
        member_revenue(purchases)
        .where(F.col("member_id") != WALK_IN_MEMBER_ID)
        .join(members.select("member_id", "first_name", "last_name"), "member_id")
        .orderBy(F.col("revenue_cents").desc(), F.col("member_id").asc())
        .limit(k)
    )
    # At most k rows remain, so a single ordered window over them is cheap.
    w = Window.orderBy(F.col("revenue_cents").desc(), F.col("member_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "member_id",
        "first_name",
        "last_name",
        "revenue_cents",
        "n_purchases",
    )


def member_purchase_summary(purchases: DataFrame) -> DataFrame:
    """Per-member first/last purchase, count, revenue, distinct brands and online count."""
    return (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.min("purchased_at").alias("first_purchase_at"),
            F.max("purchased_at").alias("last_purchase_at"),
            F.count(F.lit(1)).alias("n_purchases"),
            F.sum("cents").cast("long").alias("revenue_cents"),
            F.countDistinct(folded("brand")).alias("n_brands"),
            F.sum(F.when(F.col("online_order"), 1).otherwise(0)).cast("long").alias("online_purchases"),
        )
    )


def revenue_rollup_brand_line(purchases: DataFrame) -> DataFrame:
    """Revenue by brand and product line with brand subtotals and a grand total."""
    cur = approved_current(purchases).withColumn("brand", brand_label("brand"))
    out = cur.rollup("brand", "product_line").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("cents").cast("long").alias("revenue_cents"),
        F.grouping("brand").alias("_gb"),
        F.grouping("product_line").alias("_gl"),
    )
    return out.select(
        "brand",
        "product_line",
        (F.col("_gb") == 1).alias("brand_total"),
        (F.col("_gl") == 1).alias("product_line_total"),
        "n_purchases",
        "revenue_cents",
    )


def revenue_cube_gender_segment(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Revenue for every grouping of buyer gender and wealth segment, with subtotals."""
    per_member = member_revenue(purchases)
    joined = per_member.join(
        members.select("member_id", canonical_gender("gender").alias("gender"), "wealth_segment"), "member_id"
    )
    out = joined.cube("gender", "wealth_segment").agg(
        F.sum("n_purchases").cast("long").alias("n_purchases"),
        F.sum("revenue_cents").cast("long").alias("revenue_cents"),
        F.count(F.lit(1)).alias("n_buyers"),
        F.grouping("gender").alias("_gg"),
        F.grouping("wealth_segment").alias("_gs"),
    )
    return out.select(
        "gender",
        "wealth_segment",
        (F.col("_gg") == 1).alias("gender_total"),
        (F.col("_gs") == 1).alias("segment_total"),
        "n_purchases",
        "revenue_cents",
        "n_buyers",
    )


def repeat_buyer_rate_by_segment(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Share of buying members per wealth segment who bought at least twice."""
    joined = member_revenue(purchases).join(members.select("member_id", "wealth_segment"), "member_id")
    return (
        joined.groupBy("wealth_segment")
        .agg(
            F.count(F.lit(1)).alias("n_buyers"),
            F.sum(F.when(F.col("n_purchases") >= 2, 1).otherwise(0)).cast("long").alias("n_repeat"),
        )
        .withColumn("repeat_rate", (F.col("n_repeat") / F.col("n_buyers")).cast("double"))
    )


def state_revenue(purchases: DataFrame, members: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Revenue and buyers per buyer state code, with each state's share of the total."""
    buyers = member_revenue(purchases).join(members.select("member_id", "state"), "member_id")
    coded = with_state_code(buyers, postal_areas).withColumn(
        "state_code", F.coalesce("state_code", F.lit("Unknown"))
    )
    per_state = coded.groupBy("state_code").agg(
        F.sum("n_purchases").cast("long").alias("n_purchases"),
        F.sum("revenue_cents").cast("long").alias("revenue_cents"),
        F.count(F.lit(1)).alias("n_buyers"),
    )
    # One row per state: the grand total is a tiny single-partition window.
    total = F.sum("revenue_cents").over(Window.partitionBy())
    return per_state.withColumn("revenue_share", (F.col("revenue_cents") / total).cast("double"))


def class_size_margin(purchases: DataFrame) -> DataFrame:
    """Margin rate per product class and size (rows with a known cost)."""
    cur = approved_current(purchases).where(F.col("standard_cost").isNotNull())
    out = cur.groupBy("product_class", "product_size").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("cents").cast("long").alias("revenue_cents"),
        F.sum(to_cents("standard_cost")).cast("long").alias("cost_cents"),
    )
    rate = F.when(
        F.col("revenue_cents") != 0,
        (F.col("revenue_cents") - F.col("cost_cents")) / F.col("revenue_cents"),
    )
    return out.withColumn("margin_rate", rate.cast("double"))


def median_price_by_brand(purchases: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of list_price per brand."""
    cur = approved_current(purchases).where(F.col("brand").isNotNull()).withColumn("brand", brand_label("brand"))
    return cur.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.percentile("list_price", 0.25).alias("p25"),
        F.percentile("list_price", 0.5).alias("p50"),
        F.percentile("list_price", 0.75).alias("p75"),
    )


def channel_by_brand(purchases: DataFrame) -> DataFrame:
    """Online, in-store and unknown-channel counts side by side per brand."""
    cur = approved_current(purchases).withColumn("brand", brand_label("brand"))
    pivoted = (
        cur.withColumn("_channel", channel("online_order"))
        .groupBy("brand")
        .pivot("_channel", ["online", "store", "unknown"])
        .agg(F.count(F.lit(1)))
    )
    filled = pivoted.select(
        "brand",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(a) for c, a in
          (("online", "online"), ("store", "in_store"), ("unknown", "unknown"))],
    )
    return filled.withColumn("total", F.col("online") + F.col("in_store") + F.col("unknown"))


def late_arrival_daily(purchases: DataFrame) -> DataFrame:
    """Per purchase day: rows, late rows (over 24 hours), late share and the largest lag."""
    lag_us = micros_between("purchased_at", "recorded_at")
    return (
        purchases.select(F.to_date("purchased_at").alias("purchase_date"), lag_us.alias("_lag"))
        .groupBy("purchase_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(F.col("_lag") > 24 * 3_600_000_000, 1).otherwise(0)).cast("long").alias("n_late"),
            (F.max("_lag") / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
        )
        .withColumn("late_share", (F.col("n_late") / F.col("n_rows")).cast("double"))
        .select("purchase_date", "n_rows", "n_late", "late_share", "max_lag_hours")
    )


def cancellation_rate_by_brand(purchases: DataFrame) -> DataFrame:
    """Share of current transactions cancelled, per brand and channel (all statuses)."""
    cur = current_rows(purchases).select(
        brand_label("brand").alias("brand"), channel("online_order").alias("channel"), "status"
    )
    return (
        cur.groupBy("brand", "channel")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.sum(F.when(is_cancelled("status"), 1).otherwise(0)).cast("long").alias("n_cancelled"),
        )
        .withColumn("cancel_rate", (F.col("n_cancelled") / F.col("n_purchases")).cast("double"))
    )


def brand_monthly_share(purchases: DataFrame) -> DataFrame:
    """Each brand's share and rank of monthly revenue, with change on the previous month."""
    per = (
        approved_current(purchases)
        .where(F.col("brand").isNotNull())
        .groupBy(month_start("purchased_at").alias("month"), brand_label("brand").alias("brand"))
        .agg(F.sum("cents").cast("long").alias("revenue_cents"))
    )
    by_month = Window.partitionBy("month")
    prev = per.select(
        F.add_months("month", 1).alias("month"), "brand", F.col("revenue_cents").alias("_prev_cents")
    )
    return (
        per.withColumn("share", (F.col("revenue_cents") / F.sum("revenue_cents").over(by_month)).cast("double"))
        .withColumn("rank_in_month", F.rank().over(by_month.orderBy(F.col("revenue_cents").desc())).cast("int"))
        .join(prev, ["month", "brand"], "left")
        .withColumn("change_cents", (F.col("revenue_cents") - F.col("_prev_cents")).cast("long"))
        .select("month", "brand", "revenue_cents", "share", "rank_in_month", "change_cents")
    )


def orphan_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Current transactions whose buyer is missing or unknown, per buyer id."""
    per_buyer = (
        current_rows(purchases)
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.min("purchased_at").alias("first_purchased_at"),
            F.max("purchased_at").alias("last_purchased_at"),
            F.sum(F.when(is_approved("status"), 1).otherwise(0)).cast("long").alias("approved"),
        )
    )
    return per_buyer.join(members.select("member_id"), "member_id", "left_anti")


def member_lifetime_margin(purchases: DataFrame, members: DataFrame, as_of=None) -> DataFrame:
    """Lifetime revenue and margin per member, with tenure in days (members without purchases at zero)."""
    from tillpoint.functions.rules import REPORT_DATE

    on = F.lit(as_of or REPORT_DATE)
    margin = F.when(F.col("standard_cost").isNotNull(), F.col("cents") - to_cents("standard_cost"))
    per_member = (
        approved_current(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.sum("cents").alias("_rev"),
            F.sum(margin).alias("_margin"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return members.select("member_id", "created_at").join(per_member, "member_id", "left").select(
        "member_id",
        F.coalesce("_rev", F.lit(0)).cast("long").alias("revenue_cents"),
        F.coalesce("_margin", F.lit(0)).cast("long").alias("margin_cents"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_purchases"),
        F.datediff(on, F.to_date("created_at")).cast("int").alias("tenure_days"),
    )
