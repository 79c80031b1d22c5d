"""Change-feed jobs against a sequential replay of the feed."""

import datetime as dt

import pandas as pd
import pytest

import changes_reference as ref
from compare import diff_rows
from tillpoint.plans import changes


def _missing(v):
    return v is None or v is pd.NaT or (isinstance(v, float) and v != v)


def _records(pdf):
    return [{k: (None if _missing(v) else v) for k, v in r.items()} for r in pdf.to_dict("records")]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def feed(request, spark):
    d = request.getfixturevalue(request.param)
    members = spark.read.parquet(f"{d}/members.parquet")
    updates = spark.read.parquet(f"{d}/member_updates.parquet")
    state, history = ref.replay(_records(members.toPandas()), _records(updates.toPandas()))
    return members, updates, state, history


def test_apply_member_updates_matches_replay(feed):
    members, updates, state, _ = feed
    want = pd.DataFrame([dict(member_id=k, **v) for k, v in state.items()])
    got = changes.apply_member_updates(members, updates).toPandas()
    assert diff_rows(got, want[got.columns]) == ""


def test_member_history_matches_replay(feed):
    members, updates, _, history = feed
    got = changes.member_history(members, updates).toPandas()
    assert diff_rows(got, pd.DataFrame(history)[got.columns]) == ""


def test_delete_then_insert_recreates_with_insert_values(spark):
    t = dt.datetime(2025, 1, 1)
    members = spark.createDataFrame(
        [(1, "Ann", "Lee", "a@x.example", None, "1 Road", "0001", "NR", "Mass Customer", None, t)],
        "member_id long, first_name string, last_name string, email string, phone string, address string, "
        "postcode string, state string, wealth_segment string, job_title string, created_at timestamp_ntz",
    )
    schema = (
        "change_id long, member_id long, op string, changed_at timestamp_ntz, first_name string, last_name string, "
        "email string, phone string, address string, postcode string, state string, wealth_segment string, "
        "job_title string"
    )
    ev = [
        (3, 1, "insert", t + dt.timedelta(days=3), "Anna", None, None, None, None, None, None, "Affluent Customer", None),
        (2, 1, "delete", t + dt.timedelta(days=2), *[None] * 9),
        (2, 1, "delete", t + dt.timedelta(days=2), *[None] * 9),
        (4, 2, "update", t + dt.timedelta(days=1), "Ghost", *[None] * 8),
    ]
    updates = spark.createDataFrame(ev, schema)
    rows = changes.apply_member_updates(members, updates).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.first_name, r.last_name, r.wealth_segment, r.last_change_id) == ("Anna", None, "Affluent Customer", 3)
    hist = sorted(changes.member_history(members, updates).collect(), key=lambda r: r.version)
    assert [(h.version, h.wealth_segment, h.valid_to is None) for h in hist] == [
        (1, "Mass Customer", False), (2, "Affluent Customer", True)
    ]


def test_segment_migration_from_replayed_history(spark, feed):
    members, updates, _, history = feed
    h = pd.DataFrame(history).sort_values(["member_id", "version"])
    moves = {}
    for _, g in h.groupby("member_id"):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None and prev.valid_to == r.valid_from and prev.wealth_segment != r.wealth_segment:
                key = (r.valid_from.date().replace(day=1), prev.wealth_segment, r.wealth_segment)
                n, ids = moves.get(key, (0, set()))
                moves[key] = (n + 1, ids | {r.member_id})
            prev = r
    want = pd.DataFrame([(*k, n, len(ids)) for k, (n, ids) in moves.items()],
                        columns=["month", "from_segment", "to_segment", "n_moves", "n_members"])
    got = changes.member_segment_migration(changes.member_history(members, updates)).toPandas()
    assert diff_rows(got, want) == ""


def _busy_member_feed(spark, seed=7, n_events=600):
    """Made-up feed: one member with hundreds of events over many days, plus a few quiet ones."""
    import random

    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    members = spark.createDataFrame(
        [
            (1, "Ann", "Lee", None, None, "1 Road", "0001", "NR", "Mass Customer", None, t0),
            (2, "Bo", "Kim", None, None, "2 Lane", "0002", "SV", "Affluent Customer", None, t0),
        ],
        "member_id long, first_name string, last_name string, email string, phone string, address string, "
        "postcode string, state string, wealth_segment string, job_title string, created_at timestamp_ntz",
    )
    segments = ["Mass Customer", "Affluent Customer", "High Net Worth", None, None]
    rows = []
    for cid in range(1, n_events + 1):
        member = 1 if rnd.random() < 0.85 else rnd.choice([2, 3])
        op = rnd.choices(["update", "insert", "delete"], [0.7, 0.15, 0.15])[0]
        # Several events share a day, and some share the exact time.
        at = t0 + dt.timedelta(days=rnd.randrange(60), hours=rnd.choice([0, 0, 5]))
        vals = [None] * 9
        if op != "delete":
            vals[4] = rnd.choice([None, "1 Road", "9 Hill"])
            vals[5] = rnd.choice([None, None, "0001", "0007"])
            vals[7] = rnd.choice(segments)
            vals[0] = rnd.choice([None, "Ann", "Anna"])
        rows.append((cid, member, op, at, *vals))
    rows += rows[:20]  # re-delivered events
    schema = (
        "change_id long, member_id long, op string, changed_at timestamp_ntz, first_name string, last_name string, "
        "email string, phone string, address string, postcode string, state string, wealth_segment string, "
        "job_title string"
    )
    return members, spark.createDataFrame(rows, schema)


def test_history_of_a_very_busy_member_matches_replay(spark):
    members, updates = _busy_member_feed(spark)
    state, history = ref.replay(_records(members.toPandas()), _records(updates.toPandas()))
    got = changes.member_history(members, updates).toPandas()
    assert len(got) > 50
    assert diff_rows(got, pd.DataFrame(history)[got.columns]) == ""
    want_state = pd.DataFrame([dict(member_id=k, **v) for k, v in state.items()])
    got_state = changes.apply_member_updates(members, updates).toPandas()
    assert diff_rows(got_state, want_state[got_state.columns]) == ""
