"""Periodic runs, vector codes and shards, against brute force. All rows here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import shards
from tillpoint.llm.codes import code_hex, encode_vectors
from tillpoint.llm.runs import word_runs
from tillpoint.llm.shards import range_shards


def _runs(words, least=12):
    """All runs by comparing every two words; of several periods of a stretch, the smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts(seed=7):
    draw = random.Random(seed)
    texts = [None, "", " \n", "one", "a " * 40, "a b c " * 2, "x\ty\x0bz " * 5, "a b " * 12, "a " * 8 + ("b" + " a" * 8 + " ") * 9]
    for _ in range(120):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 6, 60]))}" for _ in range(draw.choice([11, 12, 40, 200]))]
        start, period = draw.randrange(len(words)), draw.randint(1, 30)
        words = [words[start + (i - start) % period] if i >= start + period else w for i, w in enumerate(words)]
        texts.append(" ".join(words))
    return [*texts, texts[4]]


def test_runs_are_those_of_brute_force(spark):
    texts = _texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "runs int, text string").repartition(3)
    found = {r["runs"]: r["found"] for r in rows.select("runs", word_runs("text").alias("found")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = _runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == expected, text
        repeated = {w for start, length, period in expected for w in range(start + period, start + length)}
        left = b" ".join(w for at, w in enumerate(words) if at not in repeated).decode()
        assert found[i]["text"] == (None if text is None else left)
    assert rows.limit(0).select(word_runs("text")).collect() == []


def test_runs_of_a_very_long_text(spark):
    text = "again " * 200_000 + "stop " + "again " * 200_000
    found = spark.createDataFrame([(text,)], "text string").select(word_runs("text").alias("f")).first()["f"]
    assert [tuple(r) for r in found["runs"]] == [(0, 200_000, 1), (200_001, 200_000, 1)] and found["text"] == "again stop again"


def _codes(rows, parts, entries, rounds):
    vectors = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = vectors[sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:entries]].copy()
    for final in [False] * rounds + [True]:
        distances = ((vectors[:, None] - books[None]) ** 2).sum(3)
        best = distances.argmin(1)
        if final:
            return best, distances.min(1).sum(1), books
        for part in range(parts):
            for entry in range(len(books)):
                if (mine := vectors[best[:, part] == entry, part]).size:
                    books[entry, part] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("n, spread", [(700, 5), (400, 300), (9, 40)])
def test_codes_are_those_of_brute_force(spark, n, spread):
    draw = random.Random(n)
    rows = [(i // 2, [draw.randint(-spread, spread) for _ in range(8)]) for i in range(n)]  # every id twice
    rows += rows[:5]
    odd = [(1, None)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id bigint, vector array<bigint>, code string").repartition(4)
    found, books = encode_vectors(table, parts=4, entries=16, rounds=2)
    best, error, expected = _codes(rows, 4, 16, 2)
    assert (books == expected.transpose(1, 0, 2)).all()
    got = sorted((r["row"]["vec_id"], r["code"], r["error"]) for r in found.collect())
    assert got == sorted((i, b.tolist(), e) for (i, _), b, e in zip(rows, best, error))


def test_codes_without_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id bigint, vector array<bigint>")
    found, books = encode_vectors(table)
    assert found.select("row.vec_id", code_hex("code"), "error").collect() == [] and books.size == 0


def _dealt(records, n):
    rows = range_shards(records, "key", "size", n).select("row.*", "shard", "slot").collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    for members in by_shard.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    return rows, by_shard


@pytest.mark.parametrize("most", [2_000_000, 300])
def test_shards_are_even_and_in_key_order(spark, monkeypatch, most):
    monkeypatch.setattr(shards, "MOST_RECORDS", most)
    # A third of the records share a key, some have none, and a few are large.
    records = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, 500).when(F.col("id") % 50 != 1, F.col("id") % 2003).alias("key"),
        F.when(F.col("id") % 1000 == 7, 400).otherwise(1 + F.col("id") % 9).alias("size"),
        F.col("id").alias("place"),
    )
    rows, by_shard = _dealt(records, 8)
    sizes = [sum(r["size"] for r in by_shard[s]) for s in range(8)]
    assert sorted(r["place"] for r in rows) == list(range(9000))
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 8 + 400
    keys = [[-1 if r["key"] is None else r["key"] for r in by_shard[s]] for s in range(8)]
    assert all(max(a) <= min(b) for a, b in zip(keys, keys[1:]))
    assert len({s for s, k in enumerate(keys) if 500 in k}) > 2
    assert all(sum(key in k for k in keys) == 1 for key in range(2003) if key != 500 and any(key in k for k in keys))


def test_shards_of_few_records(spark):
    few = spark.createDataFrame([(None, 1), ("a", 1), ("a", 1)], "key string, size bigint")
    assert len(_dealt(few, 16)[0]) == 3
    assert range_shards(few.limit(0), "key", "size").collect() == []
