"""Streaming and incremental jobs: several batches, stops and restarts, compared with batch results."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from compare import diff_rows
from tillpoint.operators.catalog import open_database, quote
from tillpoint.plans import changes, uploads
from tillpoint.streaming import daily_revenue, incremental, member_updates, upload_import


def _scratch():
    return tempfile.mkdtemp(prefix="tillpoint-stream-")


def _split(pdf: pd.DataFrame, folder: str, parts: int, start: int = 0) -> list[str]:
    """Write consecutive slices of `pdf` as numbered Parquet files; return their paths."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // parts)
    paths = []
    for i in range(parts):
        chunk = pdf.iloc[i * size : (i + 1) * size]
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def _expected_days(pdf: pd.DataFrame) -> pd.DataFrame:
    p = pdf.drop_duplicates(["purchase_id", "recorded_at"])
    lag = (p.recorded_at - p.purchased_at).dt.total_seconds()
    p = p[lag <= 48 * 3600].copy()
    p["purchase_date"] = p.purchased_at.dt.date
    ok = p.status.str.strip().str.lower() == "approved"
    p["cents"] = (p.list_price * 100).round().astype("int64").where(ok, 0)
    return p.groupby("purchase_date").agg(n_rows=("purchase_id", "size"), approved_cents=("cents", "sum")).reset_index()


def test_daily_revenue_stream_survives_restart(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/purchases.parquet").sort_values("recorded_at", kind="stable")
    head, tail = pdf.iloc[: len(pdf) // 2], pdf.iloc[len(pdf) // 2 :]
    work = _scratch()
    source = f"{work}/source"
    _split(head, source, 3)
    daily_revenue.run_daily_revenue(spark, source, f"{work}/days", f"{work}/ck")
    _split(tail, source, 3, start=3)
    got = daily_revenue.run_daily_revenue(spark, source, f"{work}/days", f"{work}/ck").toPandas()
    assert diff_rows(got, _expected_days(pdf)) == ""


def test_daily_revenue_same_for_any_batching(spark, sf_tiny):
    pdf = pd.read_parquet(f"{sf_tiny}/purchases.parquet").sort_values("recorded_at", kind="stable")
    results = []
    for parts in (1, 7):
        work = _scratch()
        _split(pdf, f"{work}/source", parts)
        results.append(daily_revenue.run_daily_revenue(spark, f"{work}/source", f"{work}/days", f"{work}/ck").toPandas())
    assert diff_rows(results[0], results[1]) == ""
    assert diff_rows(results[0], _expected_days(pdf)) == ""


def test_member_update_stream_equals_batch_merge(spark, odd_dir):
    members = spark.read.parquet(f"{odd_dir}/members.parquet")
    updates_pdf = pd.read_parquet(f"{odd_dir}/member_updates.parquet").sort_values("change_id", kind="stable")
    work = _scratch()
    source = f"{work}/source"
    _split(updates_pdf.iloc[:400], source, 2)
    member_updates.run_member_updates(spark, members, source, f"{work}/state", f"{work}/ck")
    _split(updates_pdf.iloc[400:], source, 3, start=2)
    got = member_updates.run_member_updates(spark, members, source, f"{work}/state", f"{work}/ck").toPandas()
    want = changes.apply_member_updates(members, spark.read.parquet(f"{odd_dir}/member_updates.parquet")).toPandas()
    assert diff_rows(got, want) == ""


def test_upload_stream_equals_batch_import(spark, sf_small):
    lines_pdf = pd.read_parquet(f"{sf_small}/upload_lines.parquet")
    # Deliver the lines interleaved across files and split so that files span batches.
    lines_pdf = lines_pdf.sort_values(["line_no", "file_name"], kind="stable")
    work = _scratch()
    source = f"{work}/source"
    table = f"{quote(open_database(spark, 'test'))}.purchases_import"
    _split(lines_pdf.iloc[: len(lines_pdf) // 3], source, 2)
    upload_import.run_upload_import(spark, source, f"{work}/state", f"{work}/ck", table, drain=False)
    _split(lines_pdf.iloc[len(lines_pdf) // 3 :], source, 3, start=2)
    got = upload_import.run_upload_import(spark, source, f"{work}/state", f"{work}/ck", table).toPandas()
    again = upload_import.run_upload_import(spark, source, f"{work}/state", f"{work}/ck", table).toPandas()
    lines = spark.read.parquet(f"{sf_small}/upload_lines.parquet")
    batch_table = f"{quote(open_database(spark, 'test'))}.purchases_batch"
    uploads.import_uploads(spark, lines, "purchases", batch_table)
    want = uploads.ordered_columns(spark.table(batch_table), uploads.PURCHASE_IMPORT_COLUMNS).toPandas()
    assert diff_rows(got, want[got.columns]) == ""
    assert diff_rows(again, want[got.columns]) == ""


def test_incremental_monthly_revenue_with_stops(spark, odd_dir):
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    state = f"{_scratch()}/state"
    incremental.run_incremental(spark, purchases, state, max_batches=100)
    incremental.run_incremental(spark, purchases, state, max_batches=250)
    got = incremental.run_incremental(spark, purchases, state).toPandas()
    again = incremental.run_incremental(spark, purchases, state).toPandas()
    pdf = purchases.toPandas().sort_values("recorded_at").groupby("purchase_id").tail(1)
    pdf = pdf[pdf.status.str.strip().str.lower() == "approved"].copy()
    pdf["month"] = pdf.purchased_at.dt.to_period("M").dt.to_timestamp().dt.date
    pdf["cents"] = (pdf.list_price * 100).round().astype("int64")
    want = pdf.groupby("month").agg(n_purchases=("purchase_id", "size"), revenue_cents=("cents", "sum")).reset_index()
    assert diff_rows(got, want) == ""
    assert diff_rows(again, want) == ""


def test_incremental_state_after_each_batch(spark):
    # Made-up log: purchase 1 is approved on Jan 10, price-corrected on Jan 11 and cancelled on
    # Jan 12; purchase 2 is recorded on Feb 1.
    rows = [
        (1, "2025-01-10 10:00:00", "2025-01-10 11:00:00", "Approved", 10.0),
        (1, "2025-01-10 10:00:00", "2025-01-11 09:00:00", "Approved", 9.0),
        (2, "2025-02-01 10:00:00", "2025-02-01 10:05:00", "Approved", 5.0),
        (1, "2025-01-10 10:00:00", "2025-01-12 09:00:00", "Cancelled", 9.0),
    ]
    df = spark.createDataFrame(rows, "purchase_id long, purchased_at string, recorded_at string, status string, list_price double")
    df = df.select(
        "purchase_id", F.col("purchased_at").cast("timestamp_ntz").alias("purchased_at"),
        F.col("recorded_at").cast("timestamp_ntz").alias("recorded_at"), "status", "list_price",
    )
    state = f"{_scratch()}/state"
    after = [sorted(tuple(r) for r in incremental.run_incremental(spark, df, state, max_batches=1).collect())
             for _ in range(4)]
    import datetime as dt
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert after == [[(jan, 1, 1000)], [(jan, 1, 900)], [], [(feb, 1, 500)]]
