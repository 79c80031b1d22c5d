"""Writing tables as CSV upload files: what the upload imports read, written by the same rules.

Rows are numbered across the whole table in the order of its key and dealt to files
of equal length.  Each file is written by one task, under a folder of its own for
each run; a catalog table says which folder is the valid one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.rules import to_cents
from tillpoint.operators.catalog import table_exists
from tillpoint.operators.lookups import BROADCAST_ROW_LIMIT
from tillpoint.operators.ordered import global_positions
from tillpoint.plans.uploads import KNOWN_COLUMNS, upload_file_report
from tillpoint.session import cut_lineage, ship_by_value
from tillpoint.sources.uploads import KEY_COLUMNS

ship_by_value(__name__)

LINES_PER_FILE = 10_000


def _text_of(name: str, declared: str, actual: T.DataType) -> Column:
    """A value as upload files write it; null becomes an empty field."""
    if declared.startswith("DECIMAL"):
        text = (to_cents(name).cast("decimal(20, 0)") / 100).cast("decimal(20, 2)").cast("string")
    elif declared == "TIMESTAMP_NTZ":
        text = F.date_format(name, "yyyy-MM-dd HH:mm:ss")
    elif declared == "DATE":
        text = F.date_format(name, "yyyy-MM-dd")
    else:
        text = F.col(name).cast("string")
    if isinstance(actual, T.StringType):
        text = F.regexp_replace(text, "\r\n|\r|\n", " ")
        text = F.when(text.rlike('[,"]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
    return F.coalesce(text, F.lit(""))


def upload_lines_of(rows: DataFrame, target: str, date: str, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """The rows as lines of upload files for `target`: file_name, line_no, line.

    `date` (yyyyMMdd) goes into the file names.  Line 1 of each file is the header.
    A line break within a text becomes a space, since a line is a row.
    """
    columns, key = KNOWN_COLUMNS[target], KEY_COLUMNS[target]
    line = F.concat_ws(",", *[_text_of(name, declared, rows.schema[name].dataType) for name, declared in columns])
    # Sorting reads its input twice, first for the bounds of the ranges.
    placed = global_positions(cut_lineage(rows.select(key, line.alias("line"))), [F.col(key)])
    number = F.floor(F.col("pos") / lines_per_file)
    data = placed.select(number.alias("number"), (F.col("pos") % lines_per_file + 2).alias("line_no"), "line")
    header = F.lit(",".join(name for name, _ in columns))
    heads = data.where("line_no = 2").select("number", F.lit(1).cast("long").alias("line_no"), header.alias("line"))
    file_name = F.format_string(f"{target}_{date}_b%07d.csv", F.col("number") + 1)
    return data.unionByName(heads).select(file_name.alias("file_name"), "line_no", "line")


def write_files(lines: DataFrame, folder: str) -> int:
    """Write each file of `lines` as UTF-8 text under its name in `folder`; return how many there are.

    A file appears under its name only when it is whole, so a task that is run again
    or twice at once does no harm.
    """

    def write(group: pd.DataFrame) -> pd.DataFrame:
        import uuid

        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        name = group["file_name"].iloc[0]
        text = "\n".join(group.sort_values("line_no")["line"]) + "\n"
        unfinished = f"{root}/_{name}.{uuid.uuid4().hex}"
        system.create_dir(root, recursive=True)
        with system.open_output_stream(unfinished) as out:
            out.write(text.encode())
        system.move(unfinished, f"{root}/{name}")
        return pd.DataFrame({"file_name": [name]})

    return lines.groupBy("file_name").applyInPandas(write, "file_name string").count()


def read_files(spark: SparkSession, table: str) -> DataFrame:
    """The lines of the exported files that `table` points to: file_name, line_no, line."""
    files = spark.table(table).select(F.col("_metadata.file_name").alias("file_name"), "value")
    # Each file ends with a line break, after which there is no line.
    lines = F.split(F.expr("substring(value, 1, length(value) - 1)"), "\n")
    return files.select("file_name", F.posexplode(lines).alias("at", "line")).select(
        "file_name", (F.col("at") + 1).cast("long").alias("line_no"), "line"
    )


def export_files(spark: SparkSession, lines: DataFrame, folder: str, table: str) -> DataFrame:
    """Write the lines as files in the new `folder` and point `table` to them; return the files' lines.

    The table leaves the files of an earlier run for the new ones in one step, once
    the import's own check accepts each of them.
    """
    few_files = write_files(lines, folder) <= BROADCAST_ROW_LIMIT
    staged = f"{table}_staged"
    _point_to(spark, staged, folder)
    refused = upload_file_report(read_files(spark, staged), few_files).where("not accepted")
    if not refused.isEmpty():
        raise RuntimeError(f"exported files that an import would refuse: {refused.limit(20).collect()}")
    _point_to(spark, table, folder)
    return read_files(spark, table)


def _point_to(spark: SparkSession, table: str, folder: str) -> None:
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} (value STRING) USING text OPTIONS (wholetext 'true') LOCATION '{folder}'")
