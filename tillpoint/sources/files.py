"""Reading external files to import: CSV (text columns) or typed formats such as Parquet.

CSV is read with its header, every column as text and FAILFAST parsing, so
rows with too many or too few fields fail the read instead of being padded.
Type inference is left to `tillpoint.operators.catalog.infer_columns`, which
is stricter than Spark's CSV inference (it never turns 00123 into a number or
12:30 into a timestamp).  Typed formats keep their own types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillpoint.operators import catalog

# A doubled quote inside a quoted field stands for one quote (RFC 4180), not a backslash escape.
CSV_DEFAULTS = {"header": "true", "mode": "FAILFAST", "encoding": "UTF-8", "multiLine": "false", "escape": '"'}


def csv_header(spark: SparkSession, path: str, **options) -> list[str]:
    """Column names from the first line of a CSV source, exactly as written (trimmed)."""
    opts = {**CSV_DEFAULTS, **options, "header": "false", "mode": "PERMISSIVE"}
    first = spark.read.options(**opts).csv(path).limit(1).collect()
    if not first:
        return []
    return [("" if v is None else v).strip() for v in first[0]]


def read_source(spark: SparkSession, path: str, format: str = "csv", **options) -> DataFrame:
    """A lazy DataFrame over an external source; CSV columns are all text.

    Raises ValueError when a CSV header names a column twice (ignoring case).
    """
    if format != "csv":
        return spark.read.format(format).options(**options).load(path)
    names = csv_header(spark, path, **options)
    lowered = [n.lower() for n in names]
    duplicates = sorted({n for n in lowered if lowered.count(n) > 1})
    if duplicates:
        raise ValueError(f"duplicate columns in {path}: {duplicates}")
    if not names:
        raise ValueError(f"{path} has no header line")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.options(**{**CSV_DEFAULTS, **options}).schema(schema).csv(path)


def import_file(
    spark: SparkSession,
    table: str,
    path: str,
    format: str = "csv",
    mode: str = "append",
    declared: T.StructType | None = None,
    **options,
) -> list[str]:
    """Read a source, then create or extend `table` for it and load its rows; return added columns."""
    source = read_source(spark, path, format, **options)
    return catalog.import_table(spark, table, source, mode=mode, declared=declared, text_source=format == "csv")
