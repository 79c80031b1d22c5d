"""Importing purchase upload files continuously as their lines arrive.

Lines of one file may arrive over several micro batches.  Each batch

1. lands its lines durably (partitioned by file and batch id, so a replayed
   batch rewrites the same files) and records per-file arrival figures;
2. looks at the files with lines that aren't settled yet: a file is taken for
   complete when its line numbers run 1..n without a gap and no line of it
   arrived in this batch.  Nothing marks a file's end, so when the stream has been
   drained every file is judged by the lines it has, gaps or not;
3. validates each of these files exactly like the batch import
   (`tillpoint.plans.uploads`), loads accepted files into the import table by
   overwriting their file partitions, and records every settled file,
   accepted or rejected, in a ledger.

The ledger also says how many lines a file had when it was settled.  If more
arrive later, the file is settled again from all its lines: its rows are
overwritten, or removed if it is now rejected.  A load interrupted before its
ledger entry is simply redone: it overwrites the same partition, or removes it,
whatever the ledger says.  So the final table holds each accepted file exactly
once however the job is stopped and restarted.  Stream offsets live in the checkpoint location.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.catalog import add_columns, aligned_to_table, create_table, table_exists
from tillpoint.plans import uploads
from tillpoint.session import is_missing_path
from tillpoint.sources.tables import stream_parquet
from tillpoint.sources.uploads import target_of


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


LEDGER_SCHEMA = "file_name string, accepted boolean, reason string, lines long, settle_id string"
ARRIVAL_SCHEMA = "file_name string, lines long, batch_id long"
LANDED_SCHEMA = "line_no long, line string, file_name string, batch_id long"


def settle_complete_files(
    spark: SparkSession, state_dir: str, table: str, settle_id: str, just_arrived: DataFrame | None
) -> int:
    """Validate and load every complete, unsettled file; return how many were settled.

    `just_arrived` names the files of the latest batch, which wait for more lines;
    without it the stream is drained, and all files are settled.
    """
    landing, ledger_dir = f"{state_dir}/landing", f"{state_dir}/ledger"
    arrivals = _read(spark, f"{state_dir}/arrivals", ARRIVAL_SCHEMA)
    ledger = _read(spark, ledger_dir, LEDGER_SCHEMA)
    arrived = arrivals.groupBy("file_name").agg(F.sum("lines").alias("lines"))
    open_files = arrived.join(ledger.select("file_name", "lines"), ["file_name", "lines"], "left_anti")
    if just_arrived is not None:
        open_files = open_files.join(just_arrived, "file_name", "left_anti")
    # Only the names of files still in flight reach the driver (a short list of
    # partition values); filtering the landing folder on them prunes it to those
    # files' partitions however large the folder grows.
    names = [r.file_name for r in open_files.collect()]
    if not names:
        return 0
    lines = (
        _read(spark, landing, LANDED_SCHEMA)
        .where(F.col("file_name").isin(names))
        .dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", "line")
    )
    complete = names
    if just_arrived is not None:
        shape = lines.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n"), F.max("line_no").alias("top"), F.min("line_no").alias("low")
        )
        complete = [r.file_name for r in shape.where((F.col("n") == F.col("top")) & (F.col("low") == 1)).collect()]
        if not complete:
            return 0
        lines = lines.where(F.col("file_name").isin(complete))
    report = uploads.upload_file_report(lines).where(F.col("target") == "purchases")
    accepted = report.where("accepted").select("file_name", "target")
    if accepted.limit(1).count():
        wide, columns = uploads.upload_rows(lines, "purchases", accepted)
        schema = uploads.target_types(lines, "purchases", wide, columns)
        add_columns(spark, table, schema)
        aligned, _ = aligned_to_table(spark, wide, table)
        aligned.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
    outcome = spark.createDataFrame([(n,) for n in complete], "file_name string").join(
        report.select("file_name", "accepted", "reason"), "file_name", "left"
    )
    outcome = outcome.join(arrived, "file_name").select(
        "file_name",
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.coalesce("reason", F.lit("not_a_purchase_file")).alias("reason"),
        "lines",
        F.lit(settle_id).alias("settle_id"),
    )
    # The table itself says what an earlier run loaded, also if it stopped before its ledger entry.
    loaded_before = spark.table(table).where(F.col("file_name").isin(complete)).select("file_name").distinct()
    for row in outcome.where("not accepted").join(loaded_before, "file_name", "left_semi").collect():
        name = row.file_name.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (file_name = '{name}')")
    _overwrite_partitions(outcome, ledger_dir, "settle_id")
    return len(complete)


def _process(spark: SparkSession, state_dir: str, table: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(target_of(F.col("file_name")) == "purchases")
        landed = batch.select("line_no", "line", "file_name", F.lit(batch_id).cast("long").alias("batch_id"))
        _overwrite_partitions(landed, f"{state_dir}/landing", "file_name", "batch_id")
        arrived = batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        _overwrite_partitions(arrived.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{state_dir}/arrivals",
                              "batch_id")
        settle_complete_files(spark, state_dir, table, f"batch-{batch_id}", arrived.select("file_name"))

    return process


def ensure_import_table(spark: SparkSession, table: str) -> None:
    if not table_exists(spark, table):
        create_table(
            spark,
            table,
            uploads.struct_of([("line_no", "BIGINT"), ("purchase_id", "BIGINT"), ("member_id", "BIGINT"),
                             ("file_name", "STRING")]),
            partition_by=["file_name"],
        )


def run_upload_import(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    table: str,
    files_per_batch: int | None = 1,
    drain: bool = True,
) -> DataFrame:
    """Import purchase upload lines available in `source_dir`; with `drain`, settle all complete files at the end."""
    ensure_import_table(spark, table)
    schema = "file_name string, line_no long, line string"
    source = stream_parquet(spark, source_dir, schema, files_per_batch)
    query = (
        source.writeStream.foreachBatch(_process(spark, state_dir, table))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if drain:
        settle_complete_files(spark, state_dir, table, f"drain-{uuid.uuid4().hex[:12]}", None)
    return uploads.ordered_columns(spark.table(table), uploads.PURCHASE_IMPORT_COLUMNS)
