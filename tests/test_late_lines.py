"""Upload lines that arrive late, and fields that are awkward to parse; all files here are made up."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillpoint.session import new_run_dir
from tillpoint.sources.uploads import split_fields
from tillpoint.streaming import upload_import
from tillpoint.streaming.upload_import import run_upload_import

HEADER = "purchase_id,member_id,product_id,list_price"


def test_fields_may_be_empty_first_or_quoted_and_long(spark):
    long = "x," * 60_000
    lines = spark.createDataFrame([(",a,b",), (f'"{long}","say ""hi""",',)], "line string")
    fields = [r["f"] for r in lines.select(split_fields(F.col("line")).alias("f")).collect()]
    assert fields == [[None, "a", "b"], [long, 'say "hi"', None]]


@pytest.mark.parametrize("late, expected", [("3,1,1,5.00", {1, 2, 3}), ("3,1", {2})])
def test_late_lines_settle_a_file_again(spark, late, expected):
    """A file whose lines are interrupted by another file ends up whole, or out of the table if it turns bad."""
    name, other = "purchases_20250101_b0000001.csv", "purchases_20250101_b0000002.csv"
    deliveries = [[(name, 1, HEADER), (name, 2, "1,1,1,5.00")], [(other, 1, HEADER), (other, 2, "2,1,1,5.00")]]
    rest = [(name, 3, "3,1,1,5.00" if late.count(",") == 3 else late)]
    run = _importer(spark)
    for rows in deliveries:
        run(rows)
    assert run(rest) == expected


def _importer(spark):
    """A function that delivers lines, runs the import over them and gives the purchases in its table."""
    base, table = new_run_dir(spark, "late"), f"late_{uuid.uuid4().hex[:8]}"

    def run(rows):
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.mode("append").parquet(f"{base}/in")
        found = run_upload_import(spark, os.path.join(base, "in"), f"{base}/state", f"{base}/offsets", table)
        return {r["purchase_id"] for r in found.select("purchase_id").collect()}

    return run


def test_a_file_with_missing_line_numbers_is_loaded(spark):
    run, name = _importer(spark), "purchases_20250101_b0000001.csv"
    assert run([(name, 1, HEADER), (name, 2, "1,1,1,5.00"), (name, 4, "2,1,1,5.00")]) == {1, 2}
    assert run([(name, 7, "3,1,1,5.00")]) == {1, 2, 3}


def test_a_load_without_its_ledger_entry_is_undone(spark, monkeypatch):
    """The job stops after loading a file; a line that arrives later then makes the file bad."""
    run, name = _importer(spark), "purchases_20250101_b0000001.csv"
    write = upload_import._overwrite_partitions

    def stop(df, path, *columns):
        if path.endswith("ledger"):
            raise RuntimeError("stopped")
        write(df, path, *columns)

    monkeypatch.setattr(upload_import, "_overwrite_partitions", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        run([(name, 1, HEADER), (name, 2, "1,1,1,5.00")])
    monkeypatch.undo()
    assert run([(name, 3, "2,1")]) == set()
