"""Order-dependent computations that stay balanced when one key is huge.

A plain `Window.partitionBy(key).orderBy(...)` sends every row of a key to one
task.  The shared walk-in account alone holds a large share of all purchases,
so running positions, running sums, values carried forward (the last non-null
value so far) and previous- or next-row lookups are computed in two levels
instead:

1. a local window per (key, bucket), where the bucket is an ordered slice of
   the key's rows (for purchases: the hour);
2. one small summary row per (key, bucket), taken from the bucket's last
   windowed row: its row count, sums, first and last values and last non-null
   carried values; a window over these summaries per key yields the offsets
   and carry-ins to add.

The big side is exchanged once, on (key, bucket); the summaries are small and
are joined back on the same keys, so the big side is not shuffled again.

`global_positions` numbers rows of a whole DataFrame in a total order without
moving everything into one partition: a range-partitioned sort, a per-partition
row index, and per-partition offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import cut_lineage


def within_key_prefix(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    sums: dict[str, Column] | None = None,
    previous: Sequence[str] = (),
    carries: dict[str, Column] | None = None,
    following: Sequence[str] = (),
) -> DataFrame:
    """Add per-key running position, running sums, carried values and neighbour values.

    `order` must be a total order within a key, and `bucket` must be
    non-decreasing along it.  Adds `seq` (1-based position within the key),
    `cum_<name>` for each entry of `sums` (this row included), `prev_<col>`
    for each column of `previous` (null on a key's first row), `next_<col>`
    for each column of `following` (null on a key's last row), and for each
    entry of `carries` the last non-null value of its expression so far:
    `last_<name>` with this row included and `last_before_<name>` without it.
    Rows without a key or bucket are left out.
    """
    sums = sums or {}
    carries = carries or {}
    # Columns are added in a few wide selects rather than one withColumn each,
    # which keeps the plan (and its analysis time) small.
    b = df.select("*", bucket.alias("_bucket"), *[col.alias(f"_cval_{name}") for name, col in carries.items()])
    # The join below would drop these rows, but on one of its sides only after the
    # exchange.  With the filter here both sides read the same exchange.
    b = b.where(F.col(key).isNotNull() & F.col("_bucket").isNotNull())
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    bucket_wide = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = b.select(
        "*",
        F.row_number().over(local).alias("_lseq"),
        F.count(F.lit(1)).over(bucket_wide).alias("_bucket_n"),
        *[F.sum(col).over(running).alias(f"_lsum_{name}") for name, col in sums.items()],
        *[F.lag(col).over(local).alias(f"_lprev_{col}") for col in previous],
        *[F.lead(col).over(local).alias(f"_lnext_{col}") for col in following],
        *[F.first(col).over(bucket_wide).alias(f"_bfirst_{col}") for col in following],
        *[F.last(f"_cval_{name}", ignorenulls=True).over(running).alias(f"_lcar_{name}") for name in carries],
        *[F.last(f"_cval_{name}", ignorenulls=True).over(earlier).alias(f"_lcarb_{name}") for name in carries],
    )

    # The last row of each bucket already holds the bucket's count, totals,
    # last values and carried values, so the summary is a filter of the
    # windowed rows: no aggregation (and no extra sort) of the big side.
    last_cols = list(dict.fromkeys([*order, *previous]))
    summary = b.where(F.col("_lseq") == F.col("_bucket_n")).select(
        key,
        "_bucket",
        F.col("_bucket_n").alias("_n"),
        *[F.col(f"_lsum_{name}").alias(f"_tsum_{name}") for name in sums],
        F.struct(*[F.col(c) for c in last_cols]).alias("_last"),
        *([F.struct(*[F.col(f"_bfirst_{c}").alias(c) for c in following]).alias("_first")] if following else []),
        *[F.col(f"_lcar_{name}").alias(f"_tcar_{name}") for name in carries],
    )
    # One summary row per (key, bucket): a hot key has as many as it has
    # buckets, so these windows stay small.
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ordered_buckets = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_tsum_{name}").over(before).alias(f"_off_{name}") for name in sums],
        F.lag("_last").over(ordered_buckets).alias("_prev_last"),
        *([F.lead("_first").over(ordered_buckets).alias("_next_first")] if following else []),
        *[F.last(f"_tcar_{name}", ignorenulls=True).over(before).alias(f"_in_{name}") for name in carries],
    )
    out = b.join(summary, [key, "_bucket"])
    first_in_bucket = F.col("_lseq") == 1
    last_in_bucket = F.col("_lseq") == F.col("_bucket_n")
    added = {"seq": F.col("_lseq") + F.col("_off_n")}
    for name in sums:
        added[f"cum_{name}"] = F.col(f"_lsum_{name}") + F.coalesce(F.col(f"_off_{name}"), F.lit(0))
    for col in previous:
        added[f"prev_{col}"] = F.when(first_in_bucket, F.col("_prev_last").getField(col)).otherwise(
            F.col(f"_lprev_{col}")
        )
    for col in following:
        added[f"next_{col}"] = F.when(last_in_bucket, F.col("_next_first").getField(col)).otherwise(
            F.col(f"_lnext_{col}")
        )
    for name in carries:
        added[f"last_{name}"] = F.coalesce(F.col(f"_lcar_{name}"), F.col(f"_in_{name}"))
        added[f"last_before_{name}"] = F.coalesce(F.col(f"_lcarb_{name}"), F.col(f"_in_{name}"))
    kept = [F.col(quote_name(c)) for c in df.columns if c not in added]
    return out.select(*kept, *[col.alias(name) for name, col in added.items()])


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add `pos`, the 0-based position of each row in the total order `order`.

    The sorted, indexed rows are checkpointed so the range boundaries are
    fixed before offsets are computed from them.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    indexed = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    # One row per partition: a bounded, tiny table.
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = indexed.join(F.broadcast(offsets), "_part")
    return out.withColumn("pos", F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_local", "_offset")


def equal_groups(pos: Column, n: Column, groups: int) -> Column:
    """1-based group of a 0-based position when n rows split into `groups` near-equal groups.

    Group sizes differ by at most one and the larger groups come first.
    """
    q = F.floor(n / groups)
    r = n - q * groups
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - big) / F.greatest(q, F.lit(1))))
        + 1
    ).cast("int")
