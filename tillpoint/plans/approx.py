"""Approximate and sampled reports: sketches, heavy hitters and per-segment samples.

* distinct buyers per month use a theta sketch per month: exact while a month
  has fewer distinct buyers than the sketch's nominal entries, and within about
  one percent above that;
* price quantiles use Spark's percentile approximation, which returns values
  present in the data with a rank error of about n / accuracy;
* heavy hitters use Misra-Gries summaries: each partition keeps at most k
  counters (vectorised over Arrow batches), and summaries are merged by summing
  per member.  Each count is under-estimated by at most N / (k + 1) overall;
* the sample keeps a row when a seeded 64-bit hash of its purchase_id falls
  below the fraction, so it is independent per row and the same seed gives the
  same rows whatever the partitioning.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.rules import brand_label, month_start
from tillpoint.operators.current import approved_current, current_rows
from tillpoint.session import cut_lineage, ship_by_value

ship_by_value(__name__)

THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 1_000


def approx_distinct_buyers_monthly(purchases: DataFrame) -> DataFrame:
    cur = approved_current(purchases).where(F.col("member_id").isNotNull())
    return cur.groupBy(month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.theta_sketch_estimate(F.theta_sketch_agg("member_id", THETA_LG_ENTRIES)).cast("long").alias("approx_buyers"),
    )


def approx_price_quantiles(purchases: DataFrame) -> DataFrame:
    cur = approved_current(purchases).where(F.col("brand").isNotNull()).withColumn("brand", brand_label("brand"))
    q = F.percentile_approx("list_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return cur.groupBy("brand").agg(F.count(F.lit(1)).alias("n_purchases"), q.alias("_q")).select(
        "brand", "n_purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def _misra_gries(batches, k: int):
    """Summarise one partition: at most k (member_id, count) counters plus the row total."""
    counters = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        ids = pdf["member_id"].dropna().astype("int64")
        total += len(ids)
        counters = counters.add(ids.value_counts(), fill_value=0)
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters - cut
            counters = counters[counters > 0]
    out = pd.DataFrame({"member_id": counters.index.astype("int64"), "count": counters.values.astype("int64")})
    out["rows"] = 0
    yield pd.concat([out, pd.DataFrame({"member_id": [None], "count": [0], "rows": [total]})], ignore_index=True)


def heavy_hitter_members(purchases: DataFrame, share: float = 0.01, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Members holding at least `share` of all non-null purchase rows, in one pass.

    Keeps members whose merged estimate reaches share - 1/(k+1) of N: every
    member at or above `share` is kept, and (for k >= 2/share) none below half
    of it.
    """
    summaries = purchases.select("member_id").mapInPandas(
        lambda it: _misra_gries(it, k), "member_id long, count long, rows long"
    )
    # At most k rows per partition survive; materialise them once, then read N off them.
    merged = cut_lineage(
        summaries.groupBy("member_id").agg(F.sum("count").alias("est"), F.sum("rows").alias("rows"))
    )
    n = merged.agg(F.sum("rows")).first()[0] or 0
    threshold = n * (share - 1.0 / (k + 1))
    return merged.where(F.col("member_id").isNotNull() & (F.col("est") >= F.lit(threshold))).select(
        "member_id", F.col("est").cast("long").alias("est_rows")
    )


def sample_purchases_by_segment(
    purchases: DataFrame, members: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Independent seeded sample of current purchases joined to their buyer's segment."""
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64(F.col("purchase_id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    sampled = current_rows(purchases).where(keep).select("purchase_id", "member_id", "list_price")
    return sampled.join(members.select("member_id", "wealth_segment"), "member_id").select(
        "purchase_id", "member_id", "wealth_segment", "list_price"
    )
