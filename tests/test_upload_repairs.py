"""Repeated deliveries, repairs of rejected files and merges into the purchase log. The small files here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillpoint import jobs
from tillpoint.operators.catalog import open_database
from tillpoint.plans import upload_repairs, uploads
from tillpoint.session import cut_lineage
from tillpoint.sources.tables import read_table
from upload_reference import analyse


def _lines(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(3)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_redelivered_files(spark, request, folder):
    """The files of the table with copies: two of one file, one with a changed line, and one for another target."""
    delivered = read_table(spark, request.getfixturevalue(folder), "upload_lines").select("file_name", "line_no", "line")
    name = delivered.where("file_name like 'members%'").agg(F.min("file_name")).first()[0]
    copy = lambda to: delivered.where(F.col("file_name") == name).withColumn("file_name", F.lit(to))
    changed = copy(name.replace(".", "x.")).withColumn("line", F.when(F.col("line_no") == 3, F.concat("line", F.lit(" "))).otherwise(F.col("line")))
    lines = delivered.union(copy(name.replace(".", " (1)."))).union(copy(name.replace(".", " (2)."))).union(changed).union(copy("purchases_1.csv"))
    lines = cut_lineage(lines.repartition(5))
    rows = lines.collect()
    content, count = {}, {}
    for r in rows:
        content.setdefault(r.file_name, set()).add((r.line_no, r.line))
        count[r.file_name] = count.get(r.file_name, 0) + 1
    alike = {}
    for name, text in content.items():
        alike.setdefault((name.split("_")[0], frozenset(text)), []).append(name)
    accepted = {r.file_name: r.accepted for r in uploads.upload_file_report(lines).collect()}
    expected = set()
    for names in alike.values():
        original, *others = sorted(names, key=lambda n: (len(n), n))
        expected |= {(n, original, count[n], accepted.get(n, False)) for n in others}
    assert {tuple(r) for r in upload_repairs.redelivered_files(lines).collect()} == expected and len(expected) == 2


def test_imports_skip_listed_files(spark):
    text = ["purchase_id,member_id", "1,2"]
    lines = _lines(spark, {"purchases_20250101_b1.csv": text, "purchases_20250101_b1 (1).csv": text, "purchases_20250102_b2.csv": ["purchase_id", "3"]})
    table = f"{open_database(spark, 'skips')}.purchases_import"
    uploads.import_uploads(spark, lines, "purchases", table, skip=upload_repairs.redelivered_files(lines))
    assert sorted((r.file_name, r.purchase_id) for r in spark.table(table).collect()) == [("purchases_20250101_b1.csv", 1), ("purchases_20250102_b2.csv", 3)]


def test_repairs(spark):
    files = {
        "members_20250101_b1.csv": ["member_id,birth_date,address,property_valuation", '1,31.12.1990,"a ""b"", c", N/A ', "2,1991-01-01,d,3"],
        "members_20250101_b2.csv": ["member_id,birth_date", "n/a,1990-01-01", "2,01.02.1990", "3,30.02.1990"],
        "purchases_20250101_b3.csv": ["purchase_id,member_id,list_price", "1,n/a,2.50", "2,7,n/a"],
        "purchases_20250101_b4.csv": ["purchase_id,list_price", "1,n/a", "2"],
        "purchases_20250101_b5.csv": ["purchase_id,list_price", "9,1.00"],
    }
    lines, database = _lines(spark, files), open_database(spark, "repairs")
    for _ in range(2):  # the second run finds everything loaded
        report = {r.file_name[-6:-4]: tuple(r)[1:] for r in jobs.repair_uploads_into(spark, lines, database).collect()}
        assert report == {"b1": ("bad_value", 1, 1, True), "b2": ("bad_value", 3, 1, False), "b3": ("bad_value", 2, 2, True), "b4": ("bad_value", 2, 1, False)}
        members = spark.table(f"{database}.members_import").orderBy("line_no").collect()
        assert [(r.member_id, r.birth_date, r.address, r.property_valuation) for r in members] == [
            (1, dt.date(1990, 12, 31), 'a "b", c', None), (2, dt.date(1991, 1, 1), "d", 3)
        ]
        bought = spark.table(f"{database}.purchases_import").orderBy("line_no").collect()
        assert [(r.purchase_id, r.member_id, r.list_price and float(r.list_price)) for r in bought] == [(1, None, 2.5), (2, 7, None)]
        log = spark.table(f"{database}.repaired_values").collect()
        assert {(r.column_name, r.old_value, r.new_value) for r in log if "b1" in r.file_name} == {("birth_date", "31.12.1990", "1990-12-31"), ("property_valuation", " N/A ", None)}
        assert len(log) == 6


def test_repairs_of_rejected_files(spark, sf_small):
    first = analyse([tuple(r) for r in read_table(spark, sf_small, "upload_lines").select("file_name", "line_no", "line").collect()])
    got = {r.file_name: r for r in jobs.repair_rejected_uploads(spark, sf_small).collect()}
    rejected = {name: f for name, f in first.items() if not f["report"]["accepted"]}
    assert set(got) == set(rejected) and any(r.accepted_now for r in got.values())
    for name, f in rejected.items():
        still_bad = 0
        for line in f["data"]:
            if line["reason"] == "field_count":
                still_bad += 1
            elif line["reason"]:
                repaired = []
                for column, value in zip(f["header"], line["fields"]):
                    if value and value.strip().lower() == "n/a" and column in upload_repairs.NULLABLE_NUMBERS and column != f"{f['target'][:-1]}_id":
                        value = None
                    if value and column == "birth_date" and value[2:3] == ".":
                        value = dt.datetime.strptime(value, "%d.%m.%Y").date().isoformat()
                    repaired.append(value)
                text = ",".join('"' + (v or "").replace('"', '""') + '"' for v in repaired)
                again = analyse([("members_x", 1, ",".join(f["header"])), ("members_x", 2, text)])["members_x"]["data"]
                still_bad += again[0]["reason"] is not None
        assert got[name].n_bad_lines - got[name].n_repaired_lines == still_bad
        assert got[name].accepted_now == (still_bad == 0 and f["report"]["reason"] in ("bad_value", "field_count"))


def test_merged_uploads(spark, sf_tiny):
    versions = {}
    for p in read_table(spark, sf_tiny, "purchases").collect():
        versions.setdefault(p.purchase_id, []).append(((p.recorded_at, True, "log", 0), p.member_id, p.status, round(p.list_price * 100)))
    imported = jobs.import_purchase_uploads(spark, sf_tiny)
    for u in imported.where("purchase_id is not null").collect():
        recorded = dt.datetime.strptime(u.file_name.split("_")[1], "%Y%m%d")
        cents = None if u.list_price is None else int(u.list_price * 100)
        versions.setdefault(u.purchase_id, []).append(((recorded, False, u.file_name, u.line_no), u.member_id, u.status, cents))
    expected = {}
    for purchase_id, found in versions.items():
        (recorded, _, source, _), *values = max(found, key=lambda v: v[0])
        expected[purchase_id] = (recorded, source, *values)
    merged = jobs.merge_purchase_uploads(spark, sf_tiny)
    rows = merged.collect()
    assert len(rows) == len(expected)
    assert {r.purchase_id: (r.recorded_at, r.source, r.member_id, r.status, r.price_cents) for r in rows} == expected
    again = upload_repairs.merge_purchase_uploads(merged, imported)
    assert merged.exceptAll(again).isEmpty() and again.exceptAll(merged).isEmpty()
