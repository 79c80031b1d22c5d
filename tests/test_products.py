"""Recommendations of members with very many products, and purchases against the member versions then in force."""

import datetime as dt

import pytest

from compare import diff_rows, duck_query
from tillpoint import jobs
from tillpoint.plans import products
from tillpoint.plans.reference_sql import RECOMMEND_PRODUCTS_SQL
from tillpoint.sources.tables import read_table


def test_members_in_slices_get_the_same_recommendations(spark, sf_small, monkeypatch):
    monkeypatch.setattr(products, "PRODUCTS_PER_SLICE", 7)
    purchases = read_table(spark, sf_small, "purchases")
    assert products.bought_products(purchases).where("slices > 1").count() > 100
    got = products.recommend_products(purchases).toPandas()
    assert diff_rows(got, duck_query(RECOMMEND_PRODUCTS_SQL, sf_small)) == ""


def _expected_versions(purchases, history):
    """Every purchase's version by comparing it with all versions of its member."""
    by_member = {}
    for v in history:
        by_member.setdefault(v.member_id, []).append(v)
    current = {}
    for p in purchases:
        if p.purchase_id not in current or p.recorded_at > current[p.purchase_id].recorded_at:
            current[p.purchase_id] = p
    expected = {}
    for p in current.values():
        valid = [
            v.version for v in by_member.get(p.member_id, [])
            if v.valid_from <= p.purchased_at and (v.valid_to is None or v.valid_to > p.purchased_at)
        ]
        assert len(valid) <= 1
        expected[p.purchase_id] = valid[0] if valid else None
    return expected


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_facts_point_to_the_version_in_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = jobs.build_sales_star(spark, data_dir)
    history = jobs.member_history(spark, data_dir).collect()
    expected = _expected_versions(read_table(spark, data_dir, "purchases").collect(), history)
    got = facts.collect()
    assert len(got) == len(expected)
    assert {f.purchase_id: f.member_version for f in got} == expected
    assert len({v for v in expected.values() if v}) > 1


def test_versions_at_the_borders(spark):
    day = lambda n, hour=0: dt.datetime(2025, 1, n, hour)
    # Member 1 changes on the 5th and is away from the 10th to the 12th; member 2's only change is older than its registration.
    history = spark.createDataFrame(
        [(1, 1, day(1), day(5)), (1, 2, day(5), day(10)), (1, 3, day(12), None), (2, 1, day(9), day(3)), (2, 2, day(3), None)],
        "member_id long, version int, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    at = {1: (1, day(5)), 2: (1, day(4, 23)), 3: (1, day(10)), 4: (1, day(30)), 5: (2, day(20)), 6: (2, day(2)), 7: (3, day(9)), 8: (None, day(9))}
    rows = [(i, m, 1, t, t, "Approved", 1.005, None) for i, (m, t) in at.items()]
    purchases = spark.createDataFrame(
        rows, "purchase_id long, member_id long, product_id long, purchased_at timestamp_ntz, recorded_at timestamp_ntz, "
        "status string, list_price double, standard_cost double",
    )
    facts = products.purchase_facts(purchases, history)
    assert {f.purchase_id: f.member_version for f in facts.collect()} == {1: 2, 2: 1, 3: None, 4: 3, 5: 2, 6: None, 7: None, 8: None}
    products.check_references(facts, history, member_id="member_id", member_version="version")
    with pytest.raises(ValueError, match="lacks"):
        products.check_references(facts, history.where("version < 3"), member_id="member_id", member_version="version")
