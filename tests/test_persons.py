"""Merging a person's records and erasing deleted members, against loops over the rows."""

import pytest

from tillpoint import jobs
from tillpoint.plans import persons
from tillpoint.sources.tables import read_table


def _current_approved(purchases):
    current = {}
    for p in purchases:
        if p.purchase_id not in current or p.recorded_at > current[p.purchase_id].recorded_at:
            current[p.purchase_id] = p
    return [p for p in current.values() if (p.status or "").strip().lower() == "approved"]


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_merged_members(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    members = {m.member_id: m for m in read_table(spark, data_dir, "members").collect()}
    person_of = {r.member_id: r.person_id for r in jobs.member_identity_clusters(spark, data_dir).collect()}
    groups = {}
    for member_id, person_id in person_of.items():
        groups.setdefault(person_id, []).append(members[member_id])
    totals = {}
    for p in _current_approved(read_table(spark, data_dir, "purchases").collect()):
        if p.member_id in person_of:
            n, cents = totals.get(person_of[p.member_id], (0, 0))
            totals[person_of[p.member_id]] = n + 1, cents + round(p.list_price * 100)
    got = {r.person_id: r for r in jobs.merge_duplicate_members(spark, data_dir).collect()}
    assert set(got) == set(groups) and any(len(g) > 1 for g in groups.values())
    for person_id, records in groups.items():
        newest_first = sorted(records, key=lambda m: (m.created_at, m.member_id), reverse=True)
        row = got[person_id]
        for field in persons.PERSON_FIELDS:
            given = [m[field] for m in newest_first if m[field] is not None and str(m[field]).strip(" ")]
            assert row[field] == (given[0] if given else None)
        assert (row.n_records, row.first_created_at) == (len(records), min(m.created_at for m in records))
        assert (row.n_purchases, row.revenue_cents) == totals.get(person_id, (0, 0))


def test_purchases_by_person(spark):
    purchases = spark.createDataFrame([(1, 10), (2, 11), (3, 99), (4, None)], "purchase_id long, member_id long")
    of_members = spark.createDataFrame([(10, 10), (11, 10)], "member_id long, person_id long")
    moved = persons.purchases_of_persons(purchases, of_members)
    assert sorted(moved.collect()) == [(1, 10), (2, 10), (3, None), (4, None)] and moved.columns == ["purchase_id", "person_id"]


def test_purchases_of_a_busy_member_are_spread(spark, monkeypatch):
    monkeypatch.setattr(persons, "broadcast_if_small", lambda df: df.hint("merge"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        purchases = spark.range(1000).selectExpr("id as purchase_id", "10L as member_id")
        of_members = spark.createDataFrame([(10, 7)], "member_id long, person_id long")
        sizes = persons.purchases_of_persons(purchases, of_members).where("person_id = 7").rdd.mapPartitions(lambda rows: [len(list(rows))]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 1000 and max(sizes) < 1000


def test_erased_members(spark, sf_tiny):
    current = {r.member_id for r in jobs.apply_member_updates(spark, sf_tiny).collect()}
    deleted = {}
    for u in read_table(spark, sf_tiny, "member_updates").where("op = 'delete'").collect():
        if u.member_id not in current:
            deleted[u.member_id] = max(u.changed_at, deleted.get(u.member_id, u.changed_at))
    tables = {
        "n_purchase_rows": read_table(spark, sf_tiny, "purchases"),
        "n_upload_rows": jobs.import_member_uploads(spark, sf_tiny),
        "n_uploaded_purchases": jobs.import_purchase_uploads(spark, sf_tiny),
    }
    buyers = {name: [r.member_id for r in t.select("member_id").collect()] for name, t in tables.items()}
    report = jobs.erase_deleted_members(spark, sf_tiny).collect()
    assert {r.member_id: r.deleted_at for r in report} == deleted and deleted
    for r in report:
        assert all(r[name] == ids.count(r.member_id) for name, ids in buyers.items())


def test_erasure_keeps_purchases_and_is_checked(spark):
    purchases = spark.createDataFrame([(1, 10, 5.0), (2, 11, 6.0), (3, None, 7.0)], "purchase_id long, member_id long, list_price double")
    erased = spark.createDataFrame([(10,)], "member_id long")
    left = persons.without_buyers(purchases, erased)
    assert sorted(left.collect()) == [(1, None, 5.0), (2, 11, 6.0), (3, None, 7.0)] and left.columns == purchases.columns
    assert sorted(r.purchase_id for r in persons.without_members(purchases, erased).collect()) == [2, 3]
    persons.check_erased(erased, purchases=left)
    with pytest.raises(RuntimeError, match="purchases"):
        persons.check_erased(erased, purchases=purchases)
