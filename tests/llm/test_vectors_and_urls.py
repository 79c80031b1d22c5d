"""Vector search and URL judgement, against brute force on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tillpoint.llm.urls import canonical_url, filter_urls
from tillpoint.llm.vectors import scaled_integers, top_products


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 6)) * rng.choice([0.1, 1, 5], (400, 1))).tolist()
    vectors[3] = vectors[4] = vectors[5]
    rows = list(enumerate(vectors)) + [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, e array<double>").select("vec_id", scaled_integers("e").alias("vector"))
    found = top_products(table, F.col("vec_id") % 50 == 0).collect()
    m = np.floor(256 * np.array([*vectors, [0.0] * 6])).astype(int)
    ids = np.array([*range(400), 403])
    expected = set()
    for q in range(0, 400, 50):
        scores = m @ m[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected |= {(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_take_one_rank(spark):
    rows = [(0, [2, 1]), (0, [2, 1]), (0, [1, 3]), *[(i, [i, 1]) for i in range(1, 9)], (8, [8, 1]), (7, [1, 9])]
    found = top_products(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 7, 28), (2, 8, 17), (3, 6, 13), (4, 5, 11), (5, 4, 9)]


def test_urls_by_rule_and_list(spark):
    urls = ["http://A.net/x", "https://www.bad.org/p/?utm_source=y#z", "http://bad.org/q", None, "no scheme", "http://bad.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("http://bad.org/p/",), (None,)], "url string").select(canonical_url(F.col("url")).alias("address"))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, listed, [("net/", "block")]).collect()}
    assert found == {
        0: ("a.net", "/x", "net/", "block"),
        1: ("www.bad.org", "/p/", None, "block"),
        2: ("bad.org", "/q", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("bad.org", "/p", None, "block"),
    }
