"""Quarterly segment upgrade rate against a brute force over the replayed history."""

import datetime as dt

import pandas as pd
import pytest

import changes_reference as ref
from compare import diff_rows
from tillpoint.plans import changes

RANK = {name: i for i, name in enumerate(changes.SEGMENT_ORDER, start=1)}


def _records(pdf):
    def missing(v):
        return v is None or v is pd.NaT or (isinstance(v, float) and v != v)

    return [{k: (None if missing(v) else v) for k, v in r.items()} for r in pdf.to_dict("records")]


def _quarter(t):
    return dt.datetime(t.year, 3 * ((t.month - 1) // 3) + 1, 1)


def _add_quarter(q):
    return dt.datetime(q.year + (q.month + 2) // 12, (q.month + 2) % 12 + 1, 1)


def _brute_force(history):
    """Walk every quarter start and every member version by hand."""
    if not history:
        return pd.DataFrame(columns=["quarter", "wealth_segment", "n_members", "n_upgraded", "upgrade_rate"])
    last_end = max(_add_quarter(_quarter(h["valid_from"])) for h in history)
    q = min(_quarter(h["valid_from"]) for h in history)
    by_member = {}
    for h in history:
        by_member.setdefault(h["member_id"], []).append(h)
    counts = {}
    while q < last_end:
        nq = _add_quarter(q)
        for versions in by_member.values():
            for v in versions:
                end = v["valid_to"] if v["valid_to"] is not None else last_end
                rank = RANK.get(v["wealth_segment"])
                if rank is None or not (v["valid_from"] <= q < end):
                    continue
                up = any(
                    q < w["valid_from"] < nq and RANK.get(w["wealth_segment"], 0) > rank for w in versions
                )
                n, u = counts.get((q.date(), v["wealth_segment"]), (0, 0))
                counts[(q.date(), v["wealth_segment"])] = (n + 1, u + int(up))
        q = nq
    return pd.DataFrame(
        [(k[0], k[1], n, u, u / n) for k, (n, u) in counts.items()],
        columns=["quarter", "wealth_segment", "n_members", "n_upgraded", "upgrade_rate"],
    )


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_upgrade_rate_matches_brute_force(spark, folder, request):
    d = request.getfixturevalue(folder)
    members = spark.read.parquet(f"{d}/members.parquet")
    updates = spark.read.parquet(f"{d}/member_updates.parquet")
    _, history = ref.replay(_records(members.toPandas()), _records(updates.toPandas()))
    want = _brute_force(history)
    got = changes.segment_upgrade_rate(changes.member_history(members, updates)).toPandas()
    assert len(got) > 0
    assert diff_rows(got, want) == ""


def test_quarter_boundaries_and_unranked_segments(spark):
    t = dt.datetime
    rows = [
        (1, 1, "Mass Customer", t(2020, 1, 15), t(2020, 5, 1)),
        (1, 2, "Affluent Customer", t(2020, 5, 1), None),
        (2, 1, "High Net Worth", t(2020, 1, 1), t(2020, 4, 1)),
        (2, 2, "Mass Customer", t(2020, 4, 1), None),
        (3, 1, "Unknown", t(2020, 2, 1), None),
    ]
    history = spark.createDataFrame(
        rows, "member_id long, version int, wealth_segment string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    got = sorted(tuple(r) for r in changes.segment_upgrade_rate(history).collect())
    assert got == [
        (dt.date(2020, 1, 1), "High Net Worth", 1, 0, 0.0),
        (dt.date(2020, 4, 1), "Mass Customer", 2, 1, 0.5),
    ]
