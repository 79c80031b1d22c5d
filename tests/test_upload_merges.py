"""Upload jobs that compare or merge with the member table, against plain-Python versions."""

import datetime as dt

import pandas as pd
import pytest

import upload_reference as ref
from compare import diff_rows
from tillpoint import jobs


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _lines(data_dir):
    return list(pd.read_parquet(f"{data_dir}/upload_lines.parquet").itertuples(index=False, name=None))


def _members(data_dir):
    m = pd.read_parquet(f"{data_dir}/members.parquet")
    out = {}
    for r in m.to_dict("records"):
        out[r["member_id"]] = {k: (None if (v is None or v is pd.NaT or (isinstance(v, float) and v != v)) else v)
                               for k, v in r.items()}
    return out


def test_infer_upload_columns(spark, data_dir):
    want = pd.DataFrame(
        [dict(target=t, column_name=c, data_type=ty, n_values=nv, n_nulls=nn)
         for (t, c), (ty, nv, nn) in ref.inferred_columns(_lines(data_dir)).items()]
    )
    got = jobs.infer_upload_columns(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_add_upload_columns(spark, data_dir):
    want = pd.DataFrame(ref.added_columns(_lines(data_dir)), columns=["target", "file_name", "column_name", "data_type"])
    got = jobs.add_upload_columns(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_create_tables(spark, data_dir):
    got = jobs.create_tables(spark, data_dir).toPandas()
    want = pd.DataFrame(
        [("members", "member_id", "BIGINT", 1), ("purchases", "purchase_id", "BIGINT", 1),
         ("purchases", "member_id", "BIGINT", 2)],
        columns=["table_name", "column_name", "data_type", "position"],
    )
    assert diff_rows(got, want) == ""


def test_new_member_uploads(spark, data_dir):
    members = _members(data_dir)
    per = {}
    for name, line_no, header, vals in ref.member_upload_records(_lines(data_dir)):
        mid = vals.get("member_id")
        if mid is None:
            continue
        n, first = per.get(mid, (0, name))
        per[mid] = (n + 1, min(first, name))
    want = pd.DataFrame([(k, k in members, n, f) for k, (n, f) in per.items()],
                        columns=["member_id", "in_table", "n_upload_rows", "first_file"])
    got = jobs.new_member_uploads(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_upsert_member_uploads(spark, data_dir):
    members = _members(data_dir)
    state = {k: dict({f: v[f] for f in ref.MEMBER_FIELDS}, source="table") for k, v in members.items()}
    records = ref.member_upload_records(_lines(data_dir))
    records.sort(key=lambda r: (ref._delivery_key(r[0]), r[1]))
    for name, line_no, header, vals in records:
        mid = vals.get("member_id")
        if mid is None:
            continue
        row = state.setdefault(mid, dict({f: None for f in ref.MEMBER_FIELDS}, source=None))
        for f in ref.MEMBER_FIELDS:
            if f in header:
                row[f] = vals.get(f)
        row["source"] = name
    want = pd.DataFrame([dict(member_id=k, **v) for k, v in state.items()])
    got = jobs.upsert_member_uploads(spark, data_dir).toPandas()
    assert diff_rows(got, want[got.columns]) == ""


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dt.date, pd.Timestamp)):
        return v.strftime("%Y-%m-%d")
    return str(v)


def _same(a, b, field):
    if a is None or b is None:
        return a is None and b is None
    if field == "birth_date":
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a).strip().lower() == str(b).strip().lower()


def test_upload_changes_vs_table(spark, data_dir):
    members = _members(data_dir)
    rows = []
    for name, line_no, header, vals in ref.member_upload_records(_lines(data_dir)):
        stored = members.get(vals.get("member_id"))
        if stored is None:
            continue
        for f in ref.MEMBER_FIELDS:
            if f in header and not _same(stored[f], vals.get(f), f):
                rows.append((name, line_no, vals["member_id"], f, _text(stored[f]), _text(vals.get(f))))
    want = pd.DataFrame(rows, columns=["file_name", "line_no", "member_id", "field", "table_value", "upload_value"])
    got = jobs.upload_changes_vs_table(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_import_and_report(spark, data_dir):
    lines = _lines(data_dir)
    member_rows = ref.imported_rows(lines, "members", ["member_id", "wealth_segment"])
    purchase_rows = ref.imported_rows(lines, "purchases", ["member_id", "list_price"])
    per = {}
    for _, _, mid, price in purchase_rows:
        if mid is not None:
            n, c = per.get(mid, (0, 0))
            per[mid] = (n + 1, c + price * 100)
    out = {}
    for _, _, mid, seg in member_rows:
        if seg is None or mid not in per:
            continue
        n, c = out.get(seg, (0, 0))
        out[seg] = (n + per[mid][0], c + per[mid][1])
    want = pd.DataFrame([(s, n, int(c)) for s, (n, c) in out.items()],
                        columns=["wealth_segment", "n_transactions", "total_cents"])
    got = jobs.import_and_report(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_upload_delivery_delay(spark, data_dir):
    rows = ref.imported_rows(_lines(data_dir), "purchases", ["purchased_at"])
    per = {}
    for name, _, ts in rows:
        file_date = dt.datetime.strptime(ref._delivery_key(name)[0], "%Y%m%d").date()
        delay = (file_date - ts.date()).days
        per.setdefault((name, file_date), []).append(delay)
    want = pd.DataFrame(
        [(n, d, len(v), min(v), max(v), sum(v) / len(v), sum(x < 0 for x in v)) for (n, d), v in per.items()],
        columns=["file_name", "file_date", "n_rows", "min_delay_days", "max_delay_days", "avg_delay_days",
                 "n_dated_after_file"],
    )
    got = jobs.upload_delivery_delay(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_upload_member_conflicts(spark, data_dir):
    seen = {}
    for name, line_no, header, vals in ref.member_upload_records(_lines(data_dir)):
        mid = vals.get("member_id")
        if mid is None:
            continue
        day = dt.datetime.strptime(name.split("_")[1], "%Y%m%d").date()
        for f in ref.MEMBER_FIELDS:
            if f in header:
                files, values = seen.setdefault((mid, day, f), (set(), set()))
                files.add(name)
                values.add(_text(vals.get(f)))
    want = pd.DataFrame(
        [(m, d, f, len(fs), len(vs)) for (m, d, f), (fs, vs) in seen.items() if len(fs) >= 2 and len(vs) >= 2],
        columns=["member_id", "delivery_date", "field", "n_files", "n_values"],
    )
    got = jobs.upload_member_conflicts(spark, data_dir).toPandas()
    assert diff_rows(got, want) == ""


def test_upload_member_conflicts_on_same_day_files(spark):
    # Made-up upload files: two files of 2025-01-01 disagree on member 1's email,
    # a re-sent copy repeats the first file, and a file of the next day differs again.
    files = {
        "members_20250101_b0000001.csv": ["member_id,first_name,email", "1,Ann,ann@x.example", "2,Bo,bo@x.example"],
        "members_20250101_b0000002.csv": ["Member_Id,email,phone", "1,ANN@x.example,0400", "2,bo@x.example,"],
        "members_20250101_b0000001 (1).csv": ["member_id,first_name,email", "1,Ann,ann@x.example", "2,Bo,bo@x.example"],
        "members_20250102_b0000003.csv": ["member_id,email", "1,other@x.example"],
    }
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    from tillpoint.plans import uploads

    got = [tuple(r) for r in uploads.upload_member_conflicts(spark, lines).collect()]
    assert got == [(1, dt.date(2025, 1, 1), "email", 3, 2)]
