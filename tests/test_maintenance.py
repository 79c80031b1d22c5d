"""Purchase-log upkeep jobs without reference SQL: profile, export round trip, as-of views."""

import datetime as dt
import tempfile

import pandas as pd

from compare import diff_rows
from tillpoint.operators.current import PURCHASE_COLUMNS
from tillpoint.plans import changes, quality


def _text(v) -> str:
    if not isinstance(v, pd.Timestamp) and hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, pd.Timestamp):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        frac = f"{v.microsecond:06d}".rstrip("0")
        return base + ("." + frac if frac else "")
    if isinstance(v, float):
        return repr(v)
    return str(v)


def test_profile_matches_pandas(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/purchases.parquet", dtype_backend="numpy_nullable")
    rows = []
    for c in pdf.columns:
        s = pdf[c].dropna()
        rows.append(
            dict(
                column_name=c,
                n_rows=len(pdf),
                n_nulls=int(pdf[c].isna().sum()),
                n_distinct=int(s.nunique()),
                min_value=_text(s.min()) if len(s) else None,
                max_value=_text(s.max()) if len(s) else None,
            )
        )
    got = quality.profile_purchase_columns(spark.read.parquet(f"{odd_dir}/purchases.parquet")).toPandas()
    assert diff_rows(got, pd.DataFrame(rows)) == ""


def test_export_overwrites_and_reads_back_current_rows(spark, sf_small):
    purchases = spark.read.parquet(f"{sf_small}/purchases.parquet")
    out = tempfile.mkdtemp(prefix="tillpoint-export-") + "/by_month"
    quality.export_purchases_by_month(purchases, out)
    report = quality.export_purchases_by_month(purchases, out).toPandas()
    back = spark.read.parquet(out).drop("year_month").toPandas()
    want = quality.current_purchases(purchases).drop("n_versions", "n_copies").toPandas()
    assert diff_rows(back[list(PURCHASE_COLUMNS)], want) == ""
    assert report.n_rows.sum() == len(want)


def test_purchases_as_of_counts_later_versions(spark):
    t = dt.datetime(2025, 12, 30)
    rows = [
        (1, t, t, "Approved", 10.0),
        (1, t, dt.datetime(2026, 2, 1), "Cancelled", 10.0),
        (1, t, dt.datetime(2026, 3, 1), "Cancelled", 9.0),
        (2, t, dt.datetime(2026, 1, 5), "Approved", 5.0),
    ]
    df = spark.createDataFrame(
        rows, "purchase_id long, purchased_at timestamp_ntz, recorded_at timestamp_ntz, status string, list_price double"
    )
    got = [tuple(r) for r in quality.purchases_as_of(df, "2026-01-01 00:00:00").collect()]
    assert got == [(1, t, "Approved", 10.0, 2)]


def test_members_as_of_picks_valid_version(spark, odd_dir):
    members = spark.read.parquet(f"{odd_dir}/members.parquet")
    updates = spark.read.parquet(f"{odd_dir}/member_updates.parquet")
    history = changes.member_history(members, updates).toPandas()
    at = pd.Timestamp("2026-01-01 00:00:00")
    valid = history[(history.valid_from <= at) & (history.valid_to.isna() | (history.valid_to > at))]
    got = changes.members_as_of(changes.member_history(members, updates), "2026-01-01 00:00:00").toPandas()
    assert diff_rows(got, valid[got.columns]) == ""
    assert got.member_id.is_unique
