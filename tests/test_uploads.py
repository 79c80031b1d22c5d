"""Upload jobs against a plain-Python reference and small files built here."""

import datetime as dt

import pandas as pd
import pytest

import upload_reference as ref
from compare import diff_rows
from tillpoint import jobs
from tillpoint.operators.catalog import open_database, quote
from tillpoint.plans import uploads


def _lines(spark, data_dir):
    pdf = pd.read_parquet(f"{data_dir}/upload_lines.parquet")
    return list(pdf.itertuples(index=False, name=None))


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_file_report_matches_reference(spark, data_dir):
    want = pd.DataFrame([f["report"] for f in ref.analyse(_lines(spark, data_dir)).values()])
    got = jobs.upload_file_report(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_quarantine_matches_reference(spark, data_dir):
    rows = [
        dict(file_name=name, line_no=d["line_no"], line=d["raw"], reason=d["reason"], column_name=d["column"])
        for name, f in ref.analyse(_lines(spark, data_dir)).items()
        for d in f["data"]
        if d["reason"]
    ]
    got = jobs.quarantine_upload_lines(spark, data_dir).toPandas()
    assert diff_rows(got, pd.DataFrame(rows, columns=got.columns)) == ""


def test_read_upload_files_matches_reference(spark, data_dir):
    rows = [
        (name, d["line_no"], f["header"][i], i + 1, v)
        for name, f in ref.analyse(_lines(spark, data_dir)).items()
        for d in f["data"]
        if d["reason"] != "field_count"
        for i, v in enumerate(d["fields"])
    ]
    got = jobs.read_upload_files(spark, data_dir).toPandas()
    want = pd.DataFrame(rows, columns=["file_name", "line_no", "column_name", "position", "value"])
    assert diff_rows(got, want) == ""


@pytest.mark.parametrize(
    "target,job,columns",
    [
        ("members", jobs.import_member_uploads, uploads.MEMBER_IMPORT_COLUMNS[2:]),
        ("purchases", jobs.import_purchase_uploads, uploads.PURCHASE_IMPORT_COLUMNS[2:]),
    ],
)
def test_imports_match_reference(spark, data_dir, target, job, columns):
    want = ref.imported_rows(_lines(spark, data_dir), target, columns)
    got = job(spark, data_dir).toPandas()
    assert diff_rows(got, pd.DataFrame(want, columns=got.columns)) == ""


def test_resume_and_overwrite_equal_plain_import(spark, sf_small):
    plain = jobs.import_member_uploads(spark, sf_small).toPandas()
    assert diff_rows(jobs.resume_member_import(spark, sf_small).toPandas(), plain) == ""
    assert diff_rows(jobs.reimport_uploads_overwrite(spark, sf_small).toPandas(), plain) == ""


def _upload(spark, files):
    """Upload lines for small files made up for the test: {name: [line, ...]}."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parsing_edge_cases(spark):
    lines = _upload(
        spark,
        {
            "members_20250101_b1.csv": [
                "\ufeffMember_Id , First_Name,ADDRESS\r",
                '1,"Zoë ""Z"" Ångström","12 Long Road, Unit 3"\r',
                "2,,\r",
                "",
                "3,Ann\r",
            ],
        },
    )
    fields = {(r.line_no, r.column_name): r.value for r in uploads.read_upload_files(lines).collect()}
    assert fields[(2, "first_name")] == 'Zoë "Z" Ångström'
    assert fields[(2, "address")] == "12 Long Road, Unit 3"
    assert fields[(3, "first_name")] is None and (5, "member_id") not in fields
    report = uploads.upload_file_report(lines).first()
    assert (report.n_data_lines, report.n_bad_lines, report.first_bad_line, report.reason) == (3, 1, 5, "field_count")


def test_header_problems_reject_file(spark):
    lines = _upload(
        spark,
        {
            "members_20250101_b1.csv": ["id,ID", "1,2"],
            "members_20250102_b2.csv": ["member_id,Member_ID", "1,2"],
            "purchases_20250103_b3.csv": ["purchase_id,list_price,online_order", "1,1.005,TRUE", "2,3.50,maybe"],
        },
    )
    got = {r.file_name: r.reason for r in uploads.upload_file_report(lines).collect()}
    assert got == {
        "members_20250101_b1.csv": "missing_key",
        "members_20250102_b2.csv": "duplicate_column",
        "purchases_20250103_b3.csv": "bad_value",
    }
    bad = {r.line_no: r.column_name for r in uploads.quarantine_upload_lines(lines).collect()}
    assert bad == {2: "list_price", 3: "online_order"}


def test_import_adds_columns_and_matches_by_name(spark):
    lines = _upload(
        spark,
        {
            "members_20250101_b1.csv": ["member_id,last_name,birth_date", "1,Ng,1990-01-31"],
            "members_20250801_b2.csv": ["LAST_NAME,member_id,loyalty_tier", "Roe,2,Gold"],
        },
    )
    database = open_database(spark, "test")
    table = uploads.import_uploads(spark, lines, "members", f"{quote(database)}.m")
    rows = {r.member_id: r for r in spark.table(table).collect()}
    assert rows[1].last_name == "Ng" and rows[1].birth_date == dt.date(1990, 1, 31) and rows[1].loyalty_tier is None
    assert rows[2].last_name == "Roe" and rows[2].loyalty_tier == "Gold" and rows[2].birth_date is None
    added = uploads.add_upload_columns(spark, lines, open_database(spark, "test"))
    got = {(r.file_name, r.column_name, r.data_type) for r in added.collect()}
    assert got == {
        ("members_20250101_b1.csv", "last_name", "STRING"),
        ("members_20250101_b1.csv", "birth_date", "DATE"),
        ("members_20250801_b2.csv", "loyalty_tier", "STRING"),
    }


def test_resume_after_stop_loads_each_file_once(spark):
    files = {f"members_2025010{i}_b{i}.csv": ["member_id,last_name", f"{i},N{i}", f"{i + 10},M{i}"] for i in range(1, 6)}
    lines = _upload(spark, files)
    database = open_database(spark, "test")
    table, ledger = f"{quote(database)}.m", f"{quote(database)}.ledger"
    assert uploads.resume_import(spark, lines, table, ledger, files_per_commit=2, stop_after_commits=1) == 2
    assert uploads.resume_import(spark, lines, table, ledger, files_per_commit=1, stop_after_commits=2) == 2
    assert uploads.resume_import(spark, lines, table, ledger) == 1
    assert uploads.resume_import(spark, lines, table, ledger) == 0
    assert sorted(r.member_id for r in spark.table(table).collect()) == [1, 2, 3, 4, 5, 11, 12, 13, 14, 15]
