"""Allowing and blocking web addresses by rules and by a list of addresses.

A blocked Bloom filter of the listed addresses has one 64-bit word per block, so
a look-up needs one row of it.  It is broadcast, and its number of blocks is
bounded.  Addresses that pass go on to an exact join with the list, which removes
the false positives; all others, most of a crawl, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that say where a visitor came from, not what the page is.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)"
#: Blocks of the Bloom filter, so at most as many rows of 16 bytes to broadcast.
BLOCKS = 1 << 18
BITS_PER_URL = 5
#: Parts into which each listed address is dealt, so that one frequent address isn't one task.
PARTS = 16


def url_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://` or for null."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    The scheme, a leading `www.`, default ports, the fragment, tracking
    parameters and a closing slash are dropped.  Null without `://` or for null.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    return F.when(F.contains(url, F.lit("://")), F.concat(host, path, F.regexp_replace(query, r"[?&]$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """`struct<rule, verdict>` of the longest rule that fits, else null.

    A rule is a host with a path, such as `example.com/shop/`, and its verdict.
    It fits its host and all subdomains where the path starts with the rule's.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _block_and_bits(address: Column) -> tuple[Column, Column]:
    bits = F.xxhash64(address, F.lit("bits"))
    word = F.lit(0).cast("bigint")
    for i in range(BITS_PER_URL):
        at = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), at))
    return F.pmod(F.xxhash64(address), F.lit(BLOCKS)), word


def bloom_filter(addresses: DataFrame, address: str = "address") -> DataFrame:
    """A blocked Bloom filter: at most BLOCKS rows of `block` and `word`."""
    block, bits = _block_and_bits(F.col(address))
    rows = addresses.where(F.col(address).isNotNull()).select(block.alias("block"), bits.alias("word"))
    return rows.groupBy("block").agg(F.bit_or("word").alias("word"))


def filter_urls(
    pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str]], id: str = "page_id", url: str = "url"
) -> DataFrame:
    """Judge every page: `id`, `host`, `path`, `rule` and `verdict` (`allow` or `block`).

    The longest fitting rule decides.  Without one, a page is blocked if its
    canonical address is in `blocked` (column `address`, canonical too).
    Repeated pages are judged one by one; a null address is allowed.
    """
    host, path = url_host(url), url_path(url)
    judged = pages.select(
        F.col(id).alias("_id"),
        host.alias("host"),
        path.alias("path"),
        matching_rule(host, path, rules).alias("found"),
        canonical_url(F.col(url)).alias("address"),
    )
    block, bits = _block_and_bits(F.col("address"))
    looked_up = judged.withColumns({"block": F.when(F.col("found").isNull(), block), "bits": bits}).join(
        F.broadcast(bloom_filter(blocked)), "block", "left"
    )
    possible = F.coalesce(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    listed = blocked.select("address").dropna().distinct()
    listed = listed.select("address", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit(True).alias("listed"))
    part = F.pmod(F.xxhash64("_id", "path"), F.lit(PARTS)).cast("int")
    hits = looked_up.where(possible).withColumn("part", part).join(listed, ["address", "part"], "left")
    columns = ["_id", "host", "path", "found", "listed"]
    result = hits.select(columns).union(looked_up.where(~possible).withColumn("listed", F.lit(False)).select(columns))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return result.select(
        F.col("_id").alias(id), "host", "path", "found.rule", F.coalesce("found.verdict", by_list).alias("verdict")
    )
