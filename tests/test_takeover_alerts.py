"""Takeover alerts are the same however the streams are cut, stopped and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, duck_query
from tillpoint.plans.reference_sql import STREAM_ACCOUNT_TAKEOVER_ALERTS_SQL
from tillpoint.sources.tables import read_table
from tillpoint.streaming.takeover_alerts import run_takeover_alerts


@pytest.mark.parametrize("first", ["purchases", "member_updates"])
def test_alerts_over_several_runs(spark, sf_small, tmp_path, first):
    """One stream runs ahead of the other, and the last batch is run twice."""
    purchases = read_table(spark, sf_small, "purchases")
    middle = purchases.select(F.percentile_approx(F.col("recorded_at").cast("timestamp"), 0.5)).first()[0]
    earlier = F.col("recorded_at").cast("timestamp") <= F.lit(middle)
    updates = read_table(spark, sf_small, "member_updates")
    parts = {"purchases": [purchases.where(earlier), purchases.where(~earlier)], "member_updates": [updates.where("change_id % 2 = 1"), updates.where("change_id % 2 = 0")]}
    second = next(name for name in parts if name != first)
    for name in parts:
        (tmp_path / name).mkdir()

    def run():
        return run_takeover_alerts(spark, *[str(tmp_path / name) for name in parts], str(tmp_path / "state"), str(tmp_path / "checkpoint"))

    for name, part in ((first, 0), (first, 1), (second, 0), (second, 1)):
        parts[name][part].coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        alerts = run()
    want = duck_query(STREAM_ACCOUNT_TAKEOVER_ALERTS_SQL, sf_small)
    assert len(want) and diff_rows(alerts.toPandas(), want) == ""
    commits = tmp_path / "checkpoint" / "commits"
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    # As if the job had stopped just before it noted the batch as done.
    for name in (last, f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    assert diff_rows(run().toPandas(), want) == ""
