"""Name search and SQL scripts return the right rows."""

import pytest

from tillpoint import jobs
from tillpoint.plans.membership import find_members_by_name
from tillpoint.sources.tables import read_table
from test_persons import _current_approved

NAMES = [
    (1, "  Mária", "Smith"), (2, "Anna", "MÄRZ"), (3, "Mats", "Maier"), (4, "Ømar", None), (5, None, None), (6, "Straße", "Emma"), (7, "", "Łuk"),
]


@pytest.mark.parametrize("q, want", [
    ("ma", {1: "first", 2: "last", 3: "both"}),
    (" MÁ ", {1: "first", 2: "last", 3: "both"}),
    ("strass", {6: "first"}),
    ("o", {}),
    ("ø", {4: "first"}),
    ("", {1: "both", 2: "both", 3: "both", 4: "first", 6: "both", 7: "both"}),
])
def test_names_match_whatever_their_case_and_accents(spark, q, want):
    members = spark.createDataFrame(NAMES, "member_id long, first_name string, last_name string")
    rows = find_members_by_name(members, q).collect()
    assert {r.member_id: r.matched_on for r in rows} == want and len(rows) == len(want)
    stored = {i: (first, last) for i, first, last in NAMES}
    assert all((r.first_name, r.last_name) == stored[r.member_id] for r in rows)


def test_script_reports_revenue_by_segment(spark, sf_tiny):
    segment = {m.member_id: m.wealth_segment for m in read_table(spark, sf_tiny, "members").collect()}
    want = {}
    for p in _current_approved(read_table(spark, sf_tiny, "purchases").collect()):
        if p.member_id in segment:
            n, buyers, cents = want.get(segment[p.member_id], (0, set(), 0))
            want[segment[p.member_id]] = n + 1, buyers | {p.member_id}, cents + round(p.list_price * 100)
    rows = jobs.run_sql_script(spark, sf_tiny).collect()
    assert {r.wealth_segment: (r.n_purchases, r.n_buyers, r.revenue_cents) for r in rows} == {s: (n, len(b), c) for s, (n, b, c) in want.items()}
