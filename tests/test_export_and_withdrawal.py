"""Exported upload files and withdrawn ones, against loops over the rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import upload_reference as ref
from tillpoint import jobs
from tillpoint.operators.catalog import open_database, quote
from tillpoint.plans import upload_export, uploads
from tillpoint.sources.tables import read_table


def _field(value):
    if value is None:
        return ""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return f"{value:.2f}"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    text = str(value).replace("\r\n", " ").replace("\r", " ").replace("\n", " ")
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_exported_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    current = {}
    for p in read_table(spark, data_dir, "purchases").collect():
        if p.purchase_id not in current or p.recorded_at > current[p.purchase_id].recorded_at:
            current[p.purchase_id] = p
    members = {m.member_id: m for m in read_table(spark, data_dir, "members").collect()}
    want = {}
    for target, rows in (("members", members), ("purchases", current)):
        names = [name for name, _ in uploads.KNOWN_COLUMNS[target]]
        for i, key in enumerate(sorted(rows)):
            file_name = f"{target}_20260701_b{i // 10000 + 1:07d}.csv"
            want[file_name, 1] = ",".join(names)
            want[file_name, i % 10000 + 2] = ",".join(_field(rows[key][name]) for name in names)
    got = jobs.export_upload_files(spark, data_dir).collect()
    assert {(r.file_name, r.line_no): r.line for r in got} == want and len(got) == len(want)


def test_awkward_texts_come_back_and_old_files_go(spark):
    """The texts are made up: commas, quotes and line breaks within them."""
    columns = ", ".join(f"{name} {kind}" for name, kind in uploads.KNOWN_COLUMNS["members"])
    person = lambda i, name: (i, name, None, "F", dt.date(1990, 1, i), *[None] * 8)
    names = ['Ann "Annie", B.', " two\r\nlines ", "", "Zoë ", '"']
    table = f"{quote(open_database(spark, 'exports'))}.files"
    export = lambda rows, size: upload_export.export_files(
        spark, upload_export.upload_lines_of(spark.createDataFrame(rows, columns), "members", "20260701", size),
        jobs.new_run_dir(spark, "export"), table,
    )
    lines = export([person(i + 1, name) for i, name in enumerate(names)], 2)
    assert lines.select("file_name").distinct().count() == 3
    back = {r.member_id: r.first_name for r in uploads.member_upload_rows(spark, lines).collect()}
    assert back == {1: names[0], 2: " two lines ", 3: None, 4: names[3], 5: '"'}
    again = export([person(1, "Ann")], 2)
    assert [(r.file_name, r.line_no) for r in again.orderBy("line_no").collect()] == [("members_20260701_b0000001.csv", n) for n in (1, 2)]


def test_exported_rows_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(key):
        seen.add(1)
        return key

    columns = [f"cast(null as {kind}) as {name}" for name, kind in uploads.KNOWN_COLUMNS["members"][1:]]
    rows = spark.range(50).select(F.udf(count, "long")("id").alias("member_id"), *map(F.expr, columns))
    assert upload_export.upload_lines_of(rows, "members", "20260701").count() == 51
    assert seen.value == 50


def _merged(records, members):
    state = {k: {f: m[f] for f in ref.MEMBER_FIELDS} for k, m in members.items()}
    for name, line_no, header, values in sorted(records, key=lambda r: (ref._delivery_key(r[0]), r[1])):
        if values.get("member_id") is not None:
            row = state.setdefault(values["member_id"], dict.fromkeys(ref.MEMBER_FIELDS))
            row.update({f: values.get(f) for f in ref.MEMBER_FIELDS if f in header})
    return state


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("oldest", [False, True])
def test_withdrawn_file(spark, request, folder, oldest):
    data_dir = request.getfixturevalue(folder)
    lines = list(pd.read_parquet(f"{data_dir}/upload_lines.parquet").itertuples(index=False, name=None))
    records = ref.member_upload_records(lines)
    members = {m.member_id: m.asDict() for m in read_table(spark, data_dir, "members").collect()}
    accepted = sorted({r[0] for r in records}, key=ref._delivery_key)
    chosen = accepted[0 if oldest else -1]
    text = lambda name: sorted(line[1:] for line in lines if line[0] == name)
    gone = {name for name in accepted if text(name) == text(chosen)}
    before, after = _merged(records, members), _merged([r for r in records if r[0] not in gone], members)
    touched = {r[3].get("member_id") for r in records if r[0] in gone} - {None}
    got = {r.member_id: r.asDict() for r in jobs.withdraw_member_upload(spark, data_dir, chosen if oldest else None).collect()}
    assert got.keys() == touched and touched
    for member_id, row in got.items():
        record = after.get(member_id)
        assert row["outcome"] == ("removed" if record is None else "same" if record == before[member_id] else "changed")
        assert {f: row[f] for f in ref.MEMBER_FIELDS} == (record or dict.fromkeys(ref.MEMBER_FIELDS))


def test_withdrawn_files_stay_out(spark, sf_small):
    lines, members = read_table(spark, sf_small, "upload_lines"), read_table(spark, sf_small, "members")
    database = open_database(spark, "uploads")
    table = uploads.import_uploads(spark, lines, "members", f"{quote(database)}.members_import")
    rows = spark.table(table).count()
    jobs.withdraw_upload_from(spark, lines, members, table, database)
    withdrawn = spark.table(f"{quote(database)}.withdrawn_files")
    left = spark.table(table)
    assert 0 < left.count() < rows and left.join(withdrawn, "file_name", "left_semi").isEmpty()
    again = uploads.import_uploads(spark, lines, "members", f"{quote(database)}.second_import", skip=withdrawn)
    assert spark.table(again).count() == left.count()
