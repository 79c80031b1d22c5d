"""Identity groups against union-find, approximate reports against exact answers."""

import math
import re
from itertools import takewhile

import pandas as pd
import pytest

from tillpoint import jobs
from tillpoint.plans import approx, identity


def _norm_phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if d.startswith("99"):
        d = "0" + d[2:]
    return d or None


def _norm_email(e):
    if e is None:
        return None
    return e.strip().lower() or None


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_identity_clusters_match_union_find(spark, data_dir):
    m = pd.read_parquet(f"{data_dir}/members.parquet", columns=["member_id", "email", "phone"])
    parent = {i: i for i in m.member_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in m.itertuples(index=False):
        for key in (("e", _norm_email(r.email)), ("p", _norm_phone(r.phone))):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(r.member_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r.member_id
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.member_id: (r.person_id, r.group_size) for r in jobs.member_identity_clusters(spark, data_dir).collect()}
    assert got == want


def test_chain_of_links_forms_one_person(spark):
    # Made-up contact details: 1-2 share an email, 2-3 a phone, 3-4 an email.
    rows = [
        (1, "a@x.example", None),
        (2, " A@X.example", "+99 400 000"),
        (3, "c@x.example", "0400000"),
        (4, "C@x.example ", None),
        (5, None, None),
    ]
    members = spark.createDataFrame(rows, "member_id long, email string, phone string")
    got = {r.member_id: (r.person_id, r.group_size) for r in identity.member_identity_clusters(members).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1)}


def test_long_chain_settles_in_few_rounds(spark):
    # Made-up contact details: member i shares a phone with member i + 1, and
    # ids are shuffled along the chain so the smallest id sits in the middle.
    n = 96
    ids = [(i * 37) % n + 1 for i in range(n)]
    rows = []
    for pos, mid in enumerate(ids):
        email = f"m{pos}@chain.example"
        phone = f"04{pos:06d}" if pos % 2 == 0 else f"04{pos - 1:06d}"
        rows.append((mid, email if pos % 2 == 0 else f"m{pos + 1}@chain.example", phone))
    rows += [(1000 + i, "shared@hot.example", None) for i in range(200)]
    members = spark.createDataFrame(rows, "member_id long, email string, phone string")
    got = {r.member_id: (r.person_id, r.group_size) for r in identity.member_identity_clusters(members, max_rounds=16).collect()}
    assert {got[m] for m in ids} == {(1, n)}
    assert {got[1000 + i] for i in range(200)} == {(1000, 200)}


def _current_approved(data_dir):
    p = pd.read_parquet(f"{data_dir}/purchases.parquet")
    p = p.sort_values("recorded_at").groupby("purchase_id").tail(1)
    return p[p.status.str.strip().str.lower() == "approved"]


def test_approx_distinct_buyers_within_bounds(spark, data_dir):
    cur = _current_approved(data_dir).dropna(subset=["member_id"])
    cur["month"] = cur.purchased_at.dt.to_period("M").dt.to_timestamp().dt.date
    exact = cur.groupby("month").member_id.nunique().to_dict()
    got = {r.month: r.approx_buyers for r in jobs.approx_distinct_buyers_monthly(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, data_dir):
    cur = _current_approved(data_dir).dropna(subset=["brand"])
    cur["label"] = cur.brand.str.strip().map(lambda b: b[:1].upper() + b[1:].lower())
    got = {r.brand: r for r in jobs.approx_price_quantiles(spark, data_dir).collect()}
    for brand, g in cur.groupby("label"):
        prices = sorted(g.list_price)
        n = len(prices)
        for q, value in ((0.5, got[brand].p50), (0.9, got[brand].p90)):
            assert value in prices
            lo = prices.index(value) + 1
            hi = n - prices[::-1].index(value)
            tol = max(0.01 * n, 1)
            assert lo - tol <= q * n <= hi + tol


def test_heavy_hitters_bounds(spark, data_dir):
    p = pd.read_parquet(f"{data_dir}/purchases.parquet", columns=["member_id"]).dropna()
    n = len(p)
    counts = p.member_id.astype("int64").value_counts()
    got = {r.member_id: r.est_rows for r in jobs.heavy_hitter_members(spark, data_dir).collect()}
    for member, c in counts.items():
        if c >= 0.01 * n:
            assert member in got
        if c < 0.005 * n:
            assert member not in got
    for member, est in got.items():
        assert abs(est - counts[member]) <= 0.005 * n
    assert 1000000 in got


def test_misra_gries_with_few_counters_keeps_guarantee(spark):
    rows = [(1,)] * 500 + [(2,)] * 200 + [(i,) for i in range(10, 310)]
    df = spark.createDataFrame(rows, "member_id long").repartition(3)
    got = {r.member_id: r.est_rows for r in approx.heavy_hitter_members(df, share=0.1, k=30).collect()}
    n = len(rows)
    assert set(got) >= {1, 2}
    assert abs(got[1] - 500) <= n / 31 and abs(got[2] - 200) <= n / 31


def test_sample_is_seeded_and_near_one_percent(spark, data_dir):
    a = {r.purchase_id for r in jobs.sample_purchases_by_segment(spark, data_dir, seed=7).collect()}
    b = {r.purchase_id for r in jobs.sample_purchases_by_segment(spark, data_dir, seed=7).collect()}
    c = {r.purchase_id for r in jobs.sample_purchases_by_segment(spark, data_dir, seed=8).collect()}
    assert a == b and a != c
    total = spark.read.parquet(f"{data_dir}/purchases.parquet").select("purchase_id").distinct().count()
    assert abs(len(a) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 5


def test_similar_names_segment_filter_matches_all_pairs(spark):
    import random

    rng = random.Random(11)
    letters = "abcdeéø"
    base = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(25)]
    rows = []
    for i in range(160):
        first = rng.choice(base)
        if rng.random() < 0.5:
            # Made-up misspelling: up to three random edits of a shared name.
            chars = list(first)
            for _ in range(rng.randrange(0, 4)):
                op = rng.randrange(3)
                pos = rng.randrange(len(chars) + 1)
                if op == 0:
                    chars.insert(pos, rng.choice(letters))
                elif chars and op == 1:
                    del chars[min(pos, len(chars) - 1)]
                elif chars:
                    chars[min(pos, len(chars) - 1)] = rng.choice(letters)
            first = "".join(chars)
        rows.append((i, first or None, rng.choice(["", "x", "xy"]), dt_date(rng), "0001"))
    members = spark.createDataFrame(rows, "member_id long, first_name string, last_name string, birth_date date, postcode string")

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    named = [(r[0], f"{r[1].strip().lower()} {r[2].strip().lower()}", r[3]) for r in rows if r[1] is not None]
    want = {
        (a[0], b[0], lev(a[1], b[1]))
        for a in named for b in named
        if a[0] < b[0] and a[2] == b[2] and lev(a[1], b[1]) <= 2
    }
    got = {(r.member_id_a, r.member_id_b, r.distance) for r in identity.similar_name_members(members).collect()}
    assert got == want


def test_similar_names_never_broadcast_name_segments(spark, sf_tiny):
    members = spark.read.parquet(f"{sf_tiny}/members.parquet")
    plan = identity.similar_name_members(members)._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [re.search(r"[A-Z]", line).start() if re.search(r"[A-Z]", line) else 0 for line in plan]
    below_broadcast = [
        plan[j]
        for i, line in enumerate(plan) if "BroadcastExchange" in line
        for j in takewhile(lambda j: depths[j] > depths[i], range(i + 1, len(plan)))
    ]
    assert any("Generate" in line for line in plan)
    # Names brought together after the comparison may be broadcast; what the comparison reads may not.
    assert not any("Generate" in line for line in below_broadcast)


def dt_date(rng):
    import datetime

    return datetime.date(1990, 1, 1 + rng.randrange(2))
