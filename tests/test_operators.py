"""Operators checked against brute-force Python on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillpoint.functions.rules import age_band, brand_label, to_cents, whole_years_between
from tillpoint.operators.current import current_rows, current_with_counts
from tillpoint.operators.ordered import equal_groups, global_positions, within_key_prefix

T0 = dt.datetime(2024, 1, 1)


def _purchase(pid, rec_min, status="Approved", price=10.0, member=1):
    return (pid, member, 1, T0, T0 + dt.timedelta(minutes=rec_min), None, status, "b", None, None, None, price, None)


PURCHASE_SCHEMA = (
    "purchase_id long, member_id long, product_id long, purchased_at timestamp_ntz, recorded_at timestamp_ntz, "
    "online_order boolean, status string, brand string, product_line string, product_class string, "
    "product_size string, list_price double, standard_cost double"
)


def test_current_rows_keeps_latest_version_and_drops_copies(spark):
    rows = [
        _purchase(1, 0, "Approved", 10.0),
        _purchase(1, 5, "Cancelled", 9.0),
        _purchase(1, 5, "Cancelled", 9.0),  # exact re-send
        _purchase(2, 1),
        _purchase(2, 1),
        _purchase(3, 2, "approved ", 7.5, member=None),
    ]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    got = {r.purchase_id: r for r in current_with_counts(df).collect()}
    assert got[1].status == "Cancelled" and got[1].n_versions == 2 and got[1].n_copies == 3
    assert got[2].n_versions == 1 and got[2].n_copies == 2
    assert got[3].member_id is None and got[3].n_copies == 1
    assert sorted(r.purchase_id for r in current_rows(df).collect()) == [1, 2, 3]


def test_within_key_prefix_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for pid in range(400):
        # Member 0 is hot: most rows, spread over many days.
        member = 0 if rng.random() < 0.6 else rng.randrange(1, 6)
        ts = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        rows.append((pid, member, ts, rng.randrange(1, 500)))
    df = spark.createDataFrame(rows, "pid long, member long, ts timestamp_ntz, cents long")
    out = within_key_prefix(
        df, key="member", order=("ts", "pid"), bucket=F.to_date("ts"), sums={"c": F.col("cents")}, previous=("ts",)
    ).collect()
    got = {r.pid: (r.seq, r.cum_c, r.prev_ts) for r in out}
    expect = {}
    by_member = {}
    for r in rows:
        by_member.setdefault(r[1], []).append(r)
    for member_rows in by_member.values():
        member_rows.sort(key=lambda r: (r[2], r[0]))
        total, prev = 0, None
        for i, r in enumerate(member_rows, 1):
            total += r[3]
            expect[r[0]] = (i, total, prev)
            prev = r[2]
    assert got == expect


def test_within_key_prefix_carries_and_next_rows_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for pid in range(500):
        # Member 0 is hot and spread over many days; most values are null.
        member = 0 if rng.random() < 0.6 else rng.randrange(1, 8)
        ts = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30))
        tag = rng.choice(["a", "b", "c"]) if rng.random() < 0.15 else None
        rows.append((pid, member, ts, tag))
    df = spark.createDataFrame(rows, "pid long, member long, ts timestamp_ntz, tag string")
    out = within_key_prefix(
        df,
        key="member",
        order=("ts", "pid"),
        bucket=F.to_date("ts"),
        carries={"tag": F.col("tag")},
        following=("pid",),
    ).collect()
    got = {r.pid: (r.last_tag, r.last_before_tag, r.next_pid) for r in out}
    expect = {}
    by_member = {}
    for r in rows:
        by_member.setdefault(r[1], []).append(r)
    for member_rows in by_member.values():
        member_rows.sort(key=lambda r: (r[2], r[0]))
        carried = None
        for i, r in enumerate(member_rows):
            before = carried
            if r[3] is not None:
                carried = r[3]
            nxt = member_rows[i + 1][0] if i + 1 < len(member_rows) else None
            expect[r[0]] = (carried, before, nxt)
    assert got == expect


def test_global_positions_and_equal_groups(spark):
    rng = random.Random(3)
    values = [(i, rng.randrange(0, 20)) for i in range(101)]
    df = spark.createDataFrame(values, "id long, v long")
    n = len(values)
    pos = global_positions(df, [F.col("v").desc(), F.col("id")], partitions=7)
    got = {r.id: (r.pos, r.g) for r in pos.select("id", "pos", equal_groups(F.col("pos"), F.lit(n), 5).alias("g")).collect()}
    order = sorted(values, key=lambda r: (-r[1], r[0]))
    sizes = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    bounds = []
    for g, size in enumerate(sizes, 1):
        bounds += [g] * size
    expect = {r[0]: (i, bounds[i]) for i, r in enumerate(order)}
    assert got == expect


def test_money_brand_and_age_rules(spark):
    df = spark.createDataFrame(
        [(0.125, " bRASSway ", dt.date(2000, 7, 1)), (1729.0, None, dt.date(2000, 7, 2)), (0.005, "x", None)],
        "p double, b string, d date",
    )
    out = df.select(
        to_cents("p").alias("c"),
        brand_label("b").alias("b"),
        whole_years_between("d", F.lit(dt.date(2026, 7, 1))).alias("age"),
        age_band("d", F.lit(dt.date(2026, 7, 1))).alias("band"),
    ).collect()
    assert [r.c for r in out] == [13, 172900, 1]
    assert [r.b for r in out] == ["Brassway", None, "X"]
    assert [r.age for r in out] == [26, 25, None]
    assert [r.band for r in out] == ["20_29", "20_29", "unknown"]


def test_job_titles_are_case_folded(spark):
    from tillpoint.plans.membership import job_title_counts

    rows = [("Senior  Maßschneider", "a"), (" senior MASSSCHNEIDER", "b"), ("ﬁtter", "n/a"), ("FITTER", None), (" ", "a"), (None, "a")]
    got = job_title_counts(spark.createDataFrame(rows, "job_title string, job_industry string")).collect()
    assert sorted(tuple(r) for r in got) == [("fitter", 2, False, 0), ("senior massschneider", 2, True, 2)]
