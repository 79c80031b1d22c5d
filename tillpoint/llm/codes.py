"""Compressing vectors to short codes, one per part of the vector, with pivots that save distances.

Every part has a codebook; a vector's code names the nearest entry for each part.
Codebooks are learnt in rounds: assign all parts, then replace each entry by the
mean of its parts.  Distances from the parts to a few fixed pivots are computed
once and kept.  In every round the distances from the entries to the same pivots
then bound how far each entry is from a part at least.  The entry with the lowest
bound is compared first, in whole numbers, and only those whose bound is no
greater than its distance are compared after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.columns import batch_column
from tillpoint.session import new_run_dir, ship_by_value

ship_by_value(__name__)

#: Pivots of each part, and vectors that are compared at once.
PIVOTS, ROWS = 4, 4096
#: Components must be smaller, or squared distances might not fit in 64 bits.
LARGEST = 1 << 26

#: Entries of each part: an array of part, entry and component.
Codebooks = np.ndarray


def encode_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "vector", parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that explain them.

    `vector` holds arrays of integers, which are cut into `parts` equal parts.
    Each codebook starts with the vectors of the smallest ids, at most `entries`.
    Returns rows of `row`, which holds the other columns, `code`, an array of entry
    numbers from 0, and `error`, the squared distance between the vector and its
    entries.  Equal distances go to the lower entry; an entry without parts stays
    as it is, and means are rounded down.

    Null vectors take no part, nor do those of another dimension than the first.
    Rows without an id get a code but start no entry; repeated rows count each time.
    Without any vector the codebooks are empty.
    """
    spark = vectors.sparkSession
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector])
    rows = vectors.select(rest.alias("row"), F.col(f"`{vector}`").cast("array<int>").alias("v")).where("v is not null")
    first = [r["v"] for r in rows.where(F.col("row").getField(id).isNotNull()).orderBy(F.col("row").getField(id), "v").limit(entries).collect()]
    if not first:
        return rows.limit(0).select("row", F.array().cast("array<int>").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    codebooks = np.array([v for v in first if len(v) == size], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    pivots = np.stack([_spread(book) for book in codebooks])

    path = new_run_dir(spark, "pivot-distances")
    measured = batch_column(lambda: _measure(pivots), "array<float>", "v")
    rows.where(F.size("v") == size).withColumn("to_pivots", measured).write.parquet(path)
    rows = spark.read.parquet(path)
    for _ in range(rounds):
        codebooks = _means(rows, codebooks, pivots)
    found = batch_column(lambda: _encode(codebooks, pivots), "struct<code: array<int>, error: bigint>", "v", "to_pivots")
    return rows.select("row", found.alias("found")).select("row", "found.*"), codebooks


def _spread(book: np.ndarray) -> np.ndarray:
    """Entries of a codebook that lie far from each other."""
    chosen, nearest = [0], np.full(len(book), np.inf)
    while len(chosen) < min(PIVOTS, len(book)):
        nearest = np.minimum(nearest, _distances(book, book[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return book[chosen]


def _distances(parts: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((parts[:, None] - others[None]) ** 2).sum(2))


def _parts_of(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as an array of part, vector and component."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if np.abs(flat).max(initial=0) >= LARGEST:
        raise ValueError(f"a component is not below {LARGEST}")
    return flat.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _measure(pivots: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    def measure(vectors: pa.Array) -> pa.Array:
        found = [_distances(part, own) for part, own in zip(_parts_of(vectors, len(pivots)), pivots)]
        flat = np.stack(found, 1).astype(np.float32).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * pivots[..., 0].size), pa.array(flat))

    return measure


def _nearest(vectors: pa.Array, to_pivots: pa.Array, codebooks: Codebooks, pivots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By part and some rows at a time: the part's number, its components, nearest entries and squared distances."""
    known = to_pivots.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(pivots), -1)
    for number, (part, book, own) in enumerate(zip(_parts_of(vectors, len(pivots)), codebooks, pivots)):
        book_to_pivots = _distances(book, own)
        for at in range(0, len(part), ROWS):
            rows, near = part[at : at + ROWS], known[at : at + ROWS, number].astype(np.float64)
            bound = np.zeros((len(rows), len(book)))
            for pivot in range(len(own)):
                gap = np.abs(near[:, pivot, None] - book_to_pivots[None, :, pivot])
                # Distances are rounded, by a ten-millionth at most.
                np.maximum(bound, gap - 1e-6 * (near[:, pivot, None] + book_to_pivots[None, :, pivot]), out=bound)
            first = bound.argmin(1)
            least = ((rows - book[first]) ** 2).sum(1)
            row, entry = np.nonzero(bound <= np.sqrt(least)[:, None])
            distances = np.full(bound.shape, np.iinfo(np.int64).max)
            distances[np.arange(len(rows)), first] = least
            distances[row, entry] = ((rows[row] - book[entry]) ** 2).sum(1)
            best = distances.argmin(1)
            yield number, rows, best, distances[np.arange(len(rows)), best]


def _encode(codebooks: Codebooks, pivots: np.ndarray) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def encode(vectors: pa.Array, to_pivots: pa.Array) -> pa.Array:
        codes: list[list[np.ndarray]] = [[] for _ in pivots]
        errors: list[list[np.ndarray]] = [[] for _ in pivots]
        for number, _, best, distances in _nearest(vectors, to_pivots, codebooks, pivots):
            codes[number].append(best)
            errors[number].append(distances)
        code = np.stack([np.concatenate(c) for c in codes], 1) if len(vectors) else np.zeros((0, len(pivots)))
        error = np.sum([np.concatenate(e) for e in errors], 0) if len(vectors) else np.zeros(0)
        offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots))
        lists = pa.ListArray.from_arrays(offsets, pa.array(code.ravel().astype(np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(error.astype(np.int64))], names=["code", "error"])

    return encode


def _means(rows: DataFrame, codebooks: Codebooks, pivots: np.ndarray) -> Codebooks:
    """The codebooks with each entry replaced by the mean of the parts it is nearest to."""
    size = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row for each entry and task, however many vectors the task has.
        count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for number, parts, best, _ in _nearest(batch["v"], batch["to_pivots"], codebooks, pivots):
                count[number] += np.bincount(best, minlength=len(count[number]))
                np.add.at(total[number], best, parts)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["part", "entry", "n", *[f"c{i}" for i in range(size)]]
    found = rows.select("v", "to_pivots").mapInArrow(sums, ", ".join(f"{n} bigint" for n in names))
    # Codebooks are as large as `entries` vectors, whatever the number of rows.
    means = codebooks.copy()
    for r in found.groupBy("part", "entry").agg(*[F.sum(F.col(n).cast("decimal(38, 0)")).alias(n) for n in names[2:]]).collect():
        means[r["part"], r["entry"]] = [int(r[n]) // int(r["n"]) for n in names[3:]]
    return means


def code_hex(code: Column | str) -> Column:
    """A code as two lower-case hex digits for each part."""
    return F.array_join(F.transform(code, lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
