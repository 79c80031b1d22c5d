"""Dealing records into shards of nearly equal size, by ranges of a key.

A sample of the keys, in which large records are more likely, gives boundaries
that cut all keys into ranges of similar size.  Ranges that still have too many
records are cut again by a sample of their own, so that no key, however frequent,
makes one task large.  Running totals over the ranges then say exactly where each
shard begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.lookups import broadcast_if_small
from tillpoint.session import new_run_dir

#: Ranges that one range is cut into, and sampled keys for each of them.
RANGES, SAMPLES = 128, 32
#: Ranges with more records are cut again.
MOST_RECORDS = 2_000_000
#: Records of one key stay together if they are at most this share of a shard.
TOGETHER = 0.02


def range_shards(records: DataFrame, key: Column | str, size: Column | str, shards: int = 16) -> DataFrame:
    """The shard of every record: `row`, which holds its columns, `shard` and `slot`.

    Shards are numbered from 0 along the order of `key`, and their total `size`, a
    whole number of 1 or more, differs by little more than one record.  `slot`
    counts the records of a shard from 0, without gaps.  Records of one key are in
    one shard, unless they take up a large part of it.  Null keys come first, and
    repeated rows count each time.
    """
    spark = records.sparkSession
    path = new_run_dir(spark, "records-to-shard")
    row = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    # The number tells records of one key apart, and is written out so that it never changes.
    place = F.struct(_column(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    records.select(row.alias("row"), place.alias("place"), _column(size).cast("bigint").alias("size")).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("range", F.lit(0).cast("bigint"))

    ranged, sizes = _cut(stored, stored.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("total")))
    while not (overfull := sizes.where(F.col("n") > MOST_RECORDS)).isEmpty():
        ranged, sizes = _cut(ranged, overfull)

    # One row for each range: their number is that of records divided by about a million, or RANGES.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")])
    total = sizes.agg(F.sum("total")).first()[0] or 0
    within = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    path = new_run_dir(spark, "sharded-records")
    placed = ranged.select("*", F.count("*").over(within).alias("nth"), F.sum("size").over(within).alias("upto")).join(broadcast_if_small(starts), "range")
    offset = F.col("total_before") + F.col("upto") - F.col("size")
    # Keys are wrapped, so that null keys equal each other.
    placed.select(
        "row", F.struct("place.key").alias("key"), "size",
        (F.col("n_before") + F.col("nth") - 1).alias("position"),
        F.floor(offset / F.lit(max(total, 1)) * shards).cast("int").alias("shard"),
    ).write.parquet(path)
    return _with_slots(_keys_together(spark.read.parquet(path), total / shards))


def _column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _cut(records: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut the ranges in `large` at quantiles of a sample of their keys; gives the records and the new ranges' sizes."""
    rates = large.select("range", (F.lit(float(RANGES * SAMPLES)) / F.col("total")).alias("rate"))
    # A number from 0 to 1 that follows from the record, so that a repeated task draws the same sample.
    drawn = F.pmod(F.xxhash64("place.number", "range"), F.lit(1 << 31)) / float(1 << 31)
    sample = records.select("range", "place", "size").join(F.broadcast(rates), "range").where(drawn < F.col("size") * F.col("rate"))
    sorted_ = sample.groupBy("range").agg(F.array_sort(F.collect_list("place")).alias("sample"))
    quantile = lambda i: F.col("sample")[F.floor(i * F.size("sample") / RANGES).cast("int")]
    bounds = sorted_.select("range", F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(RANGES - 1)), quantile)).alias("bounds"))
    # Written once: the sample is read by every task, and must be the same for each.
    path = new_run_dir(records.sparkSession, "range-bounds")
    bounds.write.parquet(path)
    bounds = records.sparkSession.read.parquet(path)
    part = F.coalesce(F.size(F.filter("bounds", lambda b: b <= F.col("place"))), F.lit(0))
    cut = records.join(broadcast_if_small(bounds), "range", "left").withColumn("range", F.col("range") * RANGES + part).drop("bounds")
    return cut, cut.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("total"))


def _keys_together(placed: DataFrame, shard_size: float) -> DataFrame:
    """Move records whose key began in an earlier shard there, unless they are too many."""
    # A row for each shard; at most one key less than there are shards is in several.
    ends = placed.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    split = ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("key")).groupBy("key").count().where("count > 1")
    sizes = placed.join(F.broadcast(split), "key", "left_semi").groupBy("key").agg(F.sum("size").alias("all"), F.min("shard").alias("first"))
    moved = sizes.where(F.col("all") <= TOGETHER * shard_size).select("key", "first")
    return placed.join(F.broadcast(moved), "key", "left").withColumn("shard", F.coalesce("first", "shard"))


def _with_slots(placed: DataFrame) -> DataFrame:
    firsts = placed.groupBy(F.col("shard").alias("s")).agg(F.min("position").alias("begin"))
    return placed.join(F.broadcast(firsts), F.col("shard") == F.col("s")).select("row", "shard", (F.col("position") - F.col("begin")).alias("slot"))
