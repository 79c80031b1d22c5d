"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if more than half
of the document's word shingles have it set in their hash.  Documents link when
their fingerprints differ in few bits.

Pairs of fingerprints are found by pigeonring filtering.  The 64 bits form a
ring of d + 1 segments, for at most d differing bits.  If two fingerprints link,
then from some segment on, every chain of k consecutive segments differs in at
most k * d / (d + 1) bits: none in the first, one in the first two, and so on.
The first two segments make an equality join: one side has them as they are, the
other also with each set bit cleared.  Longer chains are checked on the pairs
that meet, the full ring last.

Where very many fingerprints meet, as those of a large group of near copies do,
pairs would grow with the square of their number.  These fingerprints are linked
through the values around them instead, a bounded number for each.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.llm.components import smallest_reachable
from tillpoint.session import cut_lineage, ship_by_value

ship_by_value(__name__)

BITS = 64
#: Fingerprints that may meet in one place of the ring before they are linked through values.
CROWD = 500


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; words end at ASCII white space.  Repeated shingles count
    each time, a text with fewer words is one shingle, and a null text or one
    without words has fingerprint 0.  Shingles are hashed with XXH64, seed 42.
    """
    return batch_column(lambda: _hasher(shingle_words), "bigint", text)


def _hasher(size: int) -> Callable[[pa.Array], pa.Array]:
    from xxhash import xxh64_intdigest

    def fingerprint(text: str | None) -> int:
        words = text.encode().lower().split() if text else []
        if not words:
            return 0
        shingles = map(b" ".join, zip(*[words[i:] for i in range(size)])) if len(words) >= size else [b" ".join(words)]
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 4096):  # bounds the memory for a very long text
            ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
        return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

    return lambda texts: pa.array([fingerprint(t) for t in texts.to_pylist()], type=pa.int64())


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _rotated(value: Column, bits: int) -> Column:
    """`value` with its lowest `bits` bits moved to the top."""
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, BITS - bits)) if bits else value


def _low(bits: int) -> int:
    """A mask of the lowest bits, as a signed 64-bit integer."""
    return -1 if bits >= BITS else (1 << bits) - 1


def links_through_values(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within `max_distance` bits do.

    Two such fingerprints have a value between them, within half the distance of one
    and the rest of the other.  So all fingerprints around a value link to the
    smallest node among those closest to it, which is within the distance of each.
    """

    def around(bits: int) -> Column:
        masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]
        # One text instead of thousands of literals.
        masks = F.split(F.lit(",".join(str(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks)), ",").cast("array<bigint>")
        return F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("value")

    close = prints.select("node", around(max_distance // 2)).groupBy("value").agg(F.min("node").alias("a"))
    far = prints.select(F.col("node").alias("b"), around(max_distance - max_distance // 2))
    return far.join(close, "value").where("a <> b").select("a", "b").distinct()


def similar_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links between distinct fingerprints that differ in 1 to `max_distance` bits.

    `prints` has one row per fingerprint: `fingerprint` and `node`, a name for
    it.  Returns `a` and `b`, the nodes of each link, once each.  Where more than
    CROWD fingerprints meet, not every pair has a link of its own, but its nodes are
    connected by others.
    """
    parts = max_distance + 1
    starts = [BITS * i // parts for i in range(parts + 1)]
    plain, cleared = [], []
    for i in range(parts):
        ring = _rotated(F.col("fingerprint"), starts[i])
        widths = [starts[(i + k) % parts + 1] - starts[(i + k) % parts] for k in range(parts)]
        ends = [sum(widths[: k + 1]) for k in range(parts)]
        pair_end = ends[1] if parts > 1 else BITS
        key = ring.bitwiseAND(F.lit(_low(pair_end)))
        plain.append(F.struct(F.lit(i).alias("part"), key.alias("key"), ring.alias("ring")))
        for bit in range(ends[0], pair_end if parts > 1 else ends[0]):
            flag = F.lit(1 << bit if bit < BITS - 1 else -(1 << bit))
            has = key.bitwiseAND(flag) != 0
            cleared.append(F.when(has, F.struct(F.lit(i).alias("part"), key.bitwiseXOR(flag).alias("key"), ring.alias("ring"))))
    whole = prints.select("node", F.explode(F.array(*plain)).alias("s")).select("node", "s.*")
    # Equal first segments meet once on each side; the cleared ones have a null for each bit that is not set.
    varied = prints.select("node", F.explode(F.array_compact(F.array(*plain, *cleared))).alias("s")).select("node", "s.*")
    crowds = cut_lineage(whole.groupBy("part", "key").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("part", "key"))
    through_values = None
    if not crowds.isEmpty():
        crowded = prints.join(varied.join(crowds, ["part", "key"], "left_semi").select("node").distinct(), "node", "left_semi")
        through_values = links_through_values(cut_lineage(crowded), max_distance)
        whole = whole.join(crowds, ["part", "key"], "left_anti")
    x, y = whole.alias("x"), varied.alias("y")
    differ = F.col("x.ring").bitwiseXOR(F.col("y.ring"))
    condition = (F.col("x.part") == F.col("y.part")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node"))
    for k in range(3, parts + 1):
        # The chain of k segments is shortest from the narrowest segment on; its own widths depend on the part.
        for i in range(parts):
            width = sum(starts[(i + j) % parts + 1] - starts[(i + j) % parts] for j in range(k))
            within = F.bit_count(differ.bitwiseAND(F.lit(_low(width)))) <= k * max_distance // parts
            condition &= within if BITS % parts == 0 or k == parts else (F.col("x.part") != i) | within
            if BITS % parts == 0 or k == parts:
                break
    if parts <= 2:
        condition &= F.bit_count(differ) <= max_distance
    a, b = F.col("x.node"), F.col("y.node")
    pairs = x.join(y, condition).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    return pairs if through_values is None else pairs.union(through_values)


def near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: `id`, its `fingerprint` and `component_id`.

    `component_id` is the smallest id reachable over links between fingerprints
    that differ in at most `max_distance` bits, the document itself included.
    Copies share a fingerprint and are linked through it, never pair by pair.
    """
    prints = cut_lineage(documents.select(F.col(id).alias("_id"), simhash(text, shingle_words).alias("fingerprint")))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("_id").alias("node")))
    roots = smallest_reachable(similar_fingerprints(nodes, max_distance))
    groups = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("_id").alias(id), "fingerprint", "component_id")
