"""Streams over folders of many small files: few batches, and nothing lost to the order of the files."""

import os
import tempfile

import pandas as pd
import pytest

from compare import diff_rows
from test_streaming import _expected_days, _split
from tillpoint import jobs
from tillpoint.session import shared_dir

PARTS = 6


def _folder_of_parts(source: str, *tables: str) -> str:
    """A data folder with the given tables of `source` cut into files, the last rows in the oldest file."""
    folder = tempfile.mkdtemp(prefix="tillpoint-parts-")
    for table in tables:
        rows = pd.read_parquet(f"{source}/{table}.parquet", dtype_backend="numpy_nullable")
        if table == "purchases":
            rows = rows.sort_values("recorded_at", kind="stable")
        for i, path in enumerate(_split(rows, f"{folder}/{table}.parquet", PARTS)):
            os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    os.symlink(f"{source}/members.parquet", f"{folder}/members.parquet")
    return folder


def _batches(spark, job, folder: str) -> tuple[pd.DataFrame, int]:
    """The job's result, and how many batches with data it took."""
    root = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    result = job(spark, folder).toPandas()
    (run,) = [name for name in set(os.listdir(root)) - before if name.startswith("stream_")]
    return result, len([name for name in os.listdir(f"{root}/{run}/checkpoint/sources/0") if name.isdigit()])


def test_daily_revenue_of_files_in_any_order(spark, sf_tiny):
    got, batches = _batches(spark, jobs.stream_daily_revenue, _folder_of_parts(sf_tiny, "purchases"))
    assert batches == 1
    assert diff_rows(got, _expected_days(pd.read_parquet(f"{sf_tiny}/purchases.parquet"))) == ""


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.stream_account_takeover_alerts, ["purchases", "member_updates"]),
        (jobs.stream_apply_member_updates, ["member_updates"]),
        (jobs.stream_import_purchase_uploads, ["upload_lines"]),
    ],
)
def test_small_files_share_a_batch(spark, sf_tiny, job, tables):
    assert _batches(spark, job, _folder_of_parts(sf_tiny, *tables))[1] == 1
