"""Exact search for the vectors with the highest inner products.

Candidates are grouped into buckets by their length (norm).  A query's score to
beat, divided by its own length, is the least length that a candidate needs, so
whole buckets are skipped.  Within a bucket, the score to beat gives a local
cosine threshold.  If it is high, candidates are pruned on the query's largest
coordinates, in which a similar direction leaves little room; otherwise by their
length alone.  The products of those left are computed in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.session import cut_lineage, ship_by_value

ship_by_value(__name__)

#: Ratio of the greatest to the least length in a bucket.
BUCKET_RATIO = 1.05
#: Rows that meet in one task: candidates of a block and queries of a group.
BLOCK_ROWS, GROUP_ROWS = 4096, 2048
#: The longest vectors give every query a first score to beat.
SEEDS = 512
#: From this cosine on, coordinates are compared before products.
COORDINATE_COSINE, COORDINATES = 0.7, 3
#: Sums of products below this are exact in floating point.
EXACT = 2.0**53


def scaled_integers(vector: Column | str, scale: int = 256) -> Column:
    """`floor(scale * x)` of each component; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The `k` highest inner products of each query: `query_id`, `rank`, `id` and `score`.

    `vector` holds arrays of integers.  Queries are the rows where `is_query` is
    true; candidates are all rows but those with the query's id.  Equal scores
    rank by id.  Null vectors take no part, and vectors of another dimension are
    no candidates.  Rows that repeat an id count as one: each other id takes one
    rank at most, with the highest product of any of their vectors.
    """
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x.cast("double")))
    valid = vectors.select(F.col(id).alias("id"), F.col(vector).alias("v"), is_query.alias("is_query")).dropna(subset=["id", "v"])
    valid = cut_lineage(
        valid.withColumn("norm", norm).withColumn("bucket", F.floor(F.log(F.greatest("norm", F.lit(1e-300))) / math.log(BUCKET_RATIO)))
    )
    # One row per bucket: their number is bounded by the range of lengths, not by the data.
    buckets = valid.groupBy("bucket").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).orderBy(F.desc("bucket")).collect()
    n_queries = valid.where("is_query").count()
    if not buckets or not n_queries:
        return vectors.sparkSession.createDataFrame([], _result_type(vectors, id))
    blocks, starts = 0, []
    for b in buckets:
        starts.append((b["bucket"], blocks, -(-b["n"] // BLOCK_ROWS), b["longest"]))
        blocks += starts[-1][2]
    layout = F.array(*[F.struct(*[F.lit(x).alias(c) for x, c in zip(s, ("bucket", "first", "blocks", "longest"))]) for s in starts])
    groups = -(-n_queries // GROUP_ROWS)

    seeds = valid.orderBy(F.desc("norm"), "id").limit(SEEDS).select("id", "v").collect()
    to_beat = _score_to_beat(list({s["id"]: s["v"] for s in seeds}.items()), k)
    queries = valid.where("is_query").select("id", "v", "norm", to_beat("id", "v").alias("to_beat"))
    reachable = F.filter(layout, lambda b: F.col("norm") * b["longest"] * (1 + 1e-9) >= F.col("to_beat"))
    asked = (
        queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
        .withColumn("b", F.explode(reachable))
        .withColumn("block", F.explode(F.sequence(F.col("b.first"), F.col("b.first") + F.col("b.blocks") - 1)))
        .select("block", "group", "id", "v", "norm", "to_beat")
    )
    place = F.filter(layout, lambda b: b["bucket"] == F.col("bucket"))[0]
    dealt = (
        valid.withColumn("b", place)
        .withColumn("block", F.col("b.first") + F.pmod(F.xxhash64("id"), F.col("b.blocks")).cast("int"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
        .select("block", "group", "id", "v", "norm")
    )
    found = (
        asked.groupBy("block", "group")
        .cogroup(dealt.groupBy("block", "group"))
        .applyInArrow(lambda q, c: best_in_block(q, c, k), "query_id bigint, id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")


def _result_type(vectors: DataFrame, id: str) -> str:
    return f"query_id bigint, rank int, `{id}` bigint, score bigint"


def _score_to_beat(seeds: list[tuple[int, list[int]]], k: int):
    """For a query's id and vector, the k-th best score among the seeds, or minus infinity."""

    def make():
        by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(v) for _, v in seeds}:
            same = [(i, v) for i, v in seeds if len(v) == size]
            by_size[size] = np.array([i for i, _ in same]), np.array([v for _, v in same], np.float64).reshape(-1, size)

        def score(ids: pa.Array, vectors: pa.Array) -> pa.Array:
            out = []
            for i, v in zip(ids.to_pylist(), vectors):
                v = np.asarray(v.values, np.float64)
                known, matrix = by_size.get(len(v), (np.zeros(0), np.zeros((0, len(v)))))
                products = (matrix @ v)[known != i]
                out.append(float(np.partition(products, -k)[-k]) if len(products) >= k else -math.inf)
            return pa.array(out, type=pa.float64())

        return score

    return lambda *columns: batch_column(make, "double", *columns)


def best_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """For queries that may have a winner in a block, its k best candidates of at least the score to beat."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    sizes = {len(v) for v in queries["v"]} if len(candidates) else set()
    for size in sizes:
        q_ids, q, q_norms, to_beat = _matrix(queries, size, "to_beat")
        ids, c, norms, _ = _matrix(candidates, size)
        if not len(ids):
            continue
        longest_first = np.lexsort((ids, -norms))
        ids, c, norms = ids[longest_first], c[longest_first], norms[longest_first]
        repeated = len(np.unique(ids)) < len(ids)
        exact = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(size, 1) < EXACT
        products_of = c.astype(np.float64) if exact else c
        directions = c / np.maximum(norms, 1e-300)[:, None]
        for i, query in enumerate(q):
            least = to_beat[i] - 1e-9 * abs(to_beat[i])
            # Length pruning: shorter candidates can't reach the score in any direction.
            n = len(ids) if least <= 0 else int(np.searchsorted(-norms, -least / max(q_norms[i], 1e-300) * (1 - 1e-9), "right"))
            cosine = least / max(q_norms[i] * norms[0], 1e-300)
            kept = np.arange(n)
            if COORDINATE_COSINE <= cosine <= 1:
                unit = query / q_norms[i]
                for at in np.argsort(-np.abs(unit))[:COORDINATES]:
                    room = math.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[at] ** 2))) + 1e-6
                    # With at least this cosine, a coordinate lies around its share of the query's.
                    low = cosine * unit[at] - room if unit[at] > -cosine else -1.0
                    high = cosine * unit[at] + room if unit[at] < cosine else 1.0
                    value = directions[kept, at]
                    kept = kept[(value >= min(low, unit[at])) & (value <= max(high, unit[at]))]
            scores = (products_of[kept] if len(kept) < len(ids) else products_of) @ (query.astype(np.float64) if exact else query)
            own = ids[kept] != q_ids[i]
            scores, near = scores[own].astype(np.int64), ids[kept][own]
            if repeated:
                best_first = np.lexsort((-scores, near))
                best = best_first[np.unique(near[best_first], return_index=True)[1]]
                scores, near = scores[best], near[best]
            if len(scores) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                scores, near = scores[enough], near[enough]
            order = np.lexsort((near, -scores))[:k]
            found.append((np.full(len(order), q_ids[i]), near[order], scores[order]))
    columns = [np.concatenate([f[j] for f in found]) if found else np.zeros(0, np.int64) for j in range(3)]
    return pa.table([pa.array(c, type=pa.int64()) for c in columns], names=["query_id", "id", "score"])


def _matrix(rows: pa.Table, size: int, extra: str | None = None):
    """Ids, vectors and lengths of the rows with vectors of one size, and another column."""
    rows = rows.combine_chunks()
    lists = rows["v"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    same = np.diff(lists.offsets.to_numpy()) == size
    vectors = lists.filter(pa.array(same)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    pick = lambda name: rows[name].to_numpy()[same]
    return pick("id"), vectors, pick("norm"), pick(extra) if extra else None
