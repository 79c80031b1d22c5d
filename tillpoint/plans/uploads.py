"""Importing the raw CSV upload files into catalog tables.

Upload files arrive as lines in a table (see `tillpoint.sources.uploads`).
The jobs here validate each file, set bad lines aside, work out column types,
declare and extend the target tables, and load accepted files by header name.

Scale notes: every step is a scan of the lines plus aggregations keyed by file
(map-side combined, so one huge file costs one partial aggregate per task) and a
join of lines to the one-row-per-file header table.  Lists brought to the
driver are metadata only: distinct header names and file names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.typing import convert, decide_type, profile_aggs
from tillpoint.operators.catalog import (
    add_columns,
    aligned_to_table,
    create_table,
    describe_columns,
    load_rows,
    quote,
    replace_rows,
    table_exists,
)
from tillpoint.operators.ordered import global_positions
from tillpoint.session import cut_lineage
from tillpoint.sources.uploads import (
    KEY_COLUMNS,
    checked_lines,
    field_of,
    field_rows,
    file_date_of,
    headers,
    parsed_data_lines,
    target_of,
)

# Key columns each target table is declared with before any import.
DECLARED_KEYS = {
    "members": [("member_id", "BIGINT")],
    "purchases": [("purchase_id", "BIGINT"), ("member_id", "BIGINT")],
}

# Types of the columns each target knows; other columns get an inferred type.
KNOWN_COLUMNS = {
    "members": [
        ("member_id", "BIGINT"),
        ("first_name", "STRING"),
        ("last_name", "STRING"),
        ("gender", "STRING"),
        ("birth_date", "DATE"),
        ("job_title", "STRING"),
        ("wealth_segment", "STRING"),
        ("email", "STRING"),
        ("phone", "STRING"),
        ("address", "STRING"),
        ("postcode", "STRING"),
        ("state", "STRING"),
        ("property_valuation", "BIGINT"),
    ],
    "purchases": [
        ("purchase_id", "BIGINT"),
        ("member_id", "BIGINT"),
        ("product_id", "BIGINT"),
        ("purchased_at", "TIMESTAMP_NTZ"),
        ("online_order", "BOOLEAN"),
        ("status", "STRING"),
        ("brand", "STRING"),
        ("list_price", "DECIMAL(18,2)"),
        ("standard_cost", "DECIMAL(18,2)"),
    ],
}

SOURCE_COLUMNS = [("file_name", "STRING"), ("line_no", "BIGINT")]


def struct_of(cols) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t.lower())) for n, t in cols])


def _delivery_order(file_col: str = "file_name") -> Column:
    return F.struct(file_date_of(F.col(file_col)).alias("d"), F.col(file_col).alias("f"))


# --- reading and validating --------------------------------------------------

def read_upload_files(lines: DataFrame) -> DataFrame:
    """One row per field of each well-formed data line."""
    return field_rows(lines).select("file_name", "line_no", "column_name", "position", "value")


def upload_file_report(lines: DataFrame, few_files: bool = False) -> DataFrame:
    """Per file: data and bad line counts, first bad line, whether it is accepted and why not.

    `few_files` says that the headers of all files fit in memory.
    """
    checked = checked_lines(lines, few_files)
    # The first bad line and its reason travel as one number, line_no * 2 plus 1 for
    # a bad value, so every aggregate here is a fixed-width hash aggregate.
    coded = F.when(
        F.col("reason").isNotNull(),
        F.col("line_no") * 2 + F.when(F.col("reason") == "bad_value", 1).otherwise(0),
    )
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("n_bad_lines"),
        F.min(coded).alias("_first_bad"),
    ).select(
        "file_name",
        "n_data_lines",
        "n_bad_lines",
        F.floor(F.col("_first_bad") / 2).cast("long").alias("first_bad_line"),
        F.when(F.col("_first_bad").isNull(), F.lit(None))
        .when(F.col("_first_bad") % 2 == 1, F.lit("bad_value"))
        .otherwise(F.lit("field_count"))
        .alias("_line_reason"),
    )
    head = headers(lines)
    key = F.when(F.col("target") == "members", F.lit(KEY_COLUMNS["members"])).when(
        F.col("target") == "purchases", F.lit(KEY_COLUMNS["purchases"])
    )
    joined = head.join(per_file, "file_name", "left").select(
        "file_name",
        "target",
        F.coalesce("n_data_lines", F.lit(0)).cast("long").alias("n_data_lines"),
        F.coalesce("n_bad_lines", F.lit(0)).cast("long").alias("n_bad_lines"),
        "first_bad_line",
        F.coalesce(F.array_contains("header", key), F.lit(False)).alias("_has_key"),
        "duplicate_column",
        "_line_reason",
    )
    reason = (
        F.when(~F.col("_has_key"), F.lit("missing_key"))
        .when(F.col("duplicate_column"), F.lit("duplicate_column"))
        .otherwise(F.col("_line_reason"))
    )
    return joined.select(
        "file_name",
        "target",
        "n_data_lines",
        "n_bad_lines",
        "first_bad_line",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def quarantine_upload_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line with its original text, reason and first failing column."""
    return (
        checked_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", F.col("raw_line").alias("line"), "reason", "column_name")
    )


def infer_upload_columns(lines: DataFrame) -> DataFrame:
    """Per target and header column over all files: the type its values need, with counts."""
    fields = field_rows(lines)
    profiled = fields.groupBy("target", "column_name").agg(*profile_aggs(F.col("value"), ""))
    return profiled.select(
        "target", "column_name", decide_type("").alias("data_type"), "n_values", "n_nulls"
    )


def accepted_files(lines: DataFrame, target: str | None = None) -> DataFrame:
    """(file_name, target) of the files the report accepts."""
    report = upload_file_report(lines).where("accepted")
    if target:
        report = report.where(F.col("target") == target)
    return report.select("file_name", "target")


# --- declaring and extending tables -----------------------------------------

def create_upload_tables(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Declare one empty table per target named by the upload files, with its key columns."""
    targets = [
        r.target for r in lines.select(target_of(F.col("file_name")).alias("target")).distinct().collect()
        if r.target in DECLARED_KEYS
    ]
    out = None
    for target in sorted(targets):
        table = f"{quote(database)}.{target}"
        create_table(spark, table, struct_of(DECLARED_KEYS[target]))
        d = describe_columns(spark, table)
        out = d if out is None else out.unionByName(d)
    if out is None:
        return spark.createDataFrame([], "table_name string, column_name string, data_type string, position int")
    return out


def first_seen_columns(lines: DataFrame, initial: dict[str, list[str]]) -> DataFrame:
    """Per target, each header column not in `initial`, with the first accepted file carrying it.

    Files are taken in delivery order: the yyyyMMdd date in the name, then the name.
    """
    head = headers(lines).join(accepted_files(lines), ["file_name", "target"], "left_semi")
    cols = head.select("target", "file_name", F.explode("header").alias("column_name"))
    declared = [F.lit(f"{t}|{c}") for t, cs in initial.items() for c in cs]
    cols = cols.where(~F.concat_ws("|", "target", "column_name").isin(*declared)) if declared else cols
    return cols.groupBy("target", "column_name").agg(
        F.min_by("file_name", _delivery_order()).alias("file_name")
    )


def add_upload_columns(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Columns each accepted file adds to its target when files are imported in delivery order.

    The type of each added column follows the inference rule over the values of
    the file that first carries it.  The declared tables are altered to match.
    """
    initial = {t: [c for c, _ in cols] for t, cols in DECLARED_KEYS.items()}
    firsts = first_seen_columns(lines, initial)
    values = field_rows(lines).join(firsts, ["target", "file_name", "column_name"], "left_semi")
    typed = values.groupBy("target", "file_name", "column_name").agg(*profile_aggs(F.col("value"), ""))
    added = typed.select("target", "file_name", "column_name", decide_type("").alias("data_type"))
    added = added.join(firsts, ["target", "file_name", "column_name"], "right").select(
        "target", "file_name", "column_name", F.coalesce("data_type", F.lit("STRING")).alias("data_type")
    )
    create_upload_tables(spark, lines, database)
    listing = added.orderBy("target", _delivery_order(), "column_name").collect()
    for target in {r.target for r in listing}:
        if target not in DECLARED_KEYS:
            continue
        fields = [T.StructField(r.column_name, T._parse_datatype_string(r.data_type.lower()))
                  for r in listing if r.target == target]
        add_columns(spark, f"{quote(database)}.{target}", T.StructType(fields))
    return added


# --- loading -----------------------------------------------------------------

def _header_columns(lines: DataFrame, files: DataFrame) -> list[tuple[str, str]]:
    """Distinct (target, column) of the given files' headers, in delivery order of first sight."""
    head = headers(lines).join(files, ["file_name", "target"], "left_semi")
    cols = head.select("target", "file_name", F.posexplode("header").alias("pos", "column_name"))
    firsts = cols.groupBy("target", "column_name").agg(
        F.min(F.struct(file_date_of(F.col("file_name")), F.col("file_name"), F.col("pos"))).alias("o")
    )
    return [(r.target, r.column_name) for r in firsts.orderBy("target", "o").collect()]


def upload_rows(lines: DataFrame, target: str, files: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Data lines of accepted `target` files as text columns by header name.

    Returns the DataFrame (file_name, line_no, one column per header name) and
    the header names in the order they are first seen.
    """
    # The accepted-file list is one row per file: materialise it once rather than
    # re-validating every line for each use below.
    files = cut_lineage(files if files is not None else accepted_files(lines, target))
    columns = [c for t, c in _header_columns(lines, files) if t == target]
    data = parsed_data_lines(lines).join(files, ["file_name", "target"], "left_semi")
    wide = data.select("file_name", "line_no", *[field_of(c).alias(c) for c in columns])
    # The parsed rows feed type inference, the value check and the write: parse once.
    return cut_lineage(wide), columns


def target_types(lines: DataFrame, target: str, wide: DataFrame, columns: list[str]) -> T.StructType:
    known = dict(KNOWN_COLUMNS[target])
    unknown = [c for c in columns if c not in known]
    inferred = {}
    if unknown:
        prof = wide.agg(*[a for i, c in enumerate(unknown) for a in profile_aggs(F.col(quote(c)), f"c{i}_")])
        row = prof.select(*[decide_type(f"c{i}_").alias(f"c{i}") for i in range(len(unknown))]).first()
        inferred = {c: row[f"c{i}"] for i, c in enumerate(unknown)}
    cols = [(c, known.get(c) or inferred[c]) for c in columns]
    return struct_of(cols)


def import_uploads(
    spark: SparkSession, lines: DataFrame, target: str, table: str, mode: str = "append", skip: DataFrame | None = None
) -> str:
    """Import all accepted `target` files into `table`, creating and extending it as needed.

    `skip` lists files to leave out by `file_name`, such as repeated deliveries.
    """
    files = accepted_files(lines, target)
    if skip is not None:
        files = files.join(skip.select("file_name"), "file_name", "left_anti")
    wide, columns = upload_rows(lines, target, files)
    schema = target_types(lines, target, wide, columns)
    key = KEY_COLUMNS[target]
    if not table_exists(spark, table):
        create_table(spark, table, struct_of(SOURCE_COLUMNS + [(key, "BIGINT")]))
    add_columns(spark, table, schema)
    load_rows(spark, wide, table, mode=mode)
    return table


MEMBER_IMPORT_COLUMNS = ["file_name", "line_no"] + [c for c, _ in KNOWN_COLUMNS["members"]] + ["loyalty_tier"]
PURCHASE_IMPORT_COLUMNS = ["file_name", "line_no"] + [c for c, _ in KNOWN_COLUMNS["purchases"]] + ["channel"]


def ordered_columns(df: DataFrame, preferred: list[str]) -> DataFrame:
    """`df` with the preferred columns first (missing ones as null strings), then any others."""
    have = set(df.columns)
    cols = [F.col(quote(c)) if c in have else F.lit(None).cast("string").alias(c) for c in preferred]
    cols += [F.col(quote(c)) for c in df.columns if c not in preferred]
    return df.select(*cols)


def member_upload_rows(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The rows a member import produces, typed, without writing a table."""
    wide, columns = upload_rows(lines, "members")
    schema = target_types(lines, "members", wide, columns)
    typed = wide.select(
        "file_name",
        "line_no",
        *[_typed(F.col(quote(f.name)), f.dataType).alias(f.name) for f in schema.fields],
    )
    return ordered_columns(typed, MEMBER_IMPORT_COLUMNS)


def _typed(v: Column, dt: T.DataType) -> Column:
    return convert(v, dt.simpleString())


def resume_import(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    ledger: str,
    files_per_commit: int | None = None,
    stop_after_commits: int | None = None,
    target: str = "members",
) -> int:
    """Import accepted `target` files not yet recorded in `ledger`; return how many were loaded.

    `table` is partitioned by file_name and each commit overwrites exactly the
    partitions of its files, so a commit interrupted before its files were
    recorded is simply redone on restart.  Files are taken in delivery order,
    `files_per_commit` at a time; `stop_after_commits` ends the run early (as a
    stopped job would).
    """
    key = KEY_COLUMNS[target]
    if not table_exists(spark, table):
        create_table(
            spark, table, struct_of([("line_no", "BIGINT"), (key, "BIGINT"), ("file_name", "STRING")]),
            partition_by=["file_name"],
        )
    if not table_exists(spark, ledger):
        create_table(spark, ledger, struct_of([("file_name", "STRING"), ("loaded_at", "TIMESTAMP")]))
    done = spark.table(ledger).select("file_name")
    pending = accepted_files(lines, target).join(done, "file_name", "left_anti")
    # Commit numbers are assigned in Spark (position in delivery order divided
    # by the batch size); only the number of commits reaches the driver.
    ranked = global_positions(pending.select("file_name", "target"), [_delivery_order()])
    if files_per_commit:
        ranked = ranked.withColumn("commit_no", F.floor(F.col("pos") / files_per_commit))
    else:
        ranked = ranked.withColumn("commit_no", F.lit(0).cast("long"))
    n_files, last_commit = ranked.agg(F.count(F.lit(1)), F.max("commit_no")).first()
    if not n_files:
        return 0
    loaded = 0
    for i in range(int(last_commit) + 1):
        if stop_after_commits is not None and i >= stop_after_commits:
            break
        # `ranked` is materialised, so this selection is cheap to evaluate twice.
        files = ranked.where(F.col("commit_no") == i).select("file_name", "target")
        wide, columns = upload_rows(lines, target, files)
        add_columns(spark, table, target_types(lines, target, wide, columns))
        aligned_rows(spark, wide, table).write.option("partitionOverwriteMode", "dynamic").insertInto(
            table, overwrite=True
        )
        files.select("file_name", F.current_timestamp().alias("loaded_at")).write.insertInto(ledger)
        loaded += min(files_per_commit, n_files - i * files_per_commit) if files_per_commit else n_files
    return loaded


def aligned_rows(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """`df` cast to `table`'s columns in table order (values already validated)."""
    aligned, _ = aligned_to_table(spark, df, table)
    return aligned


def reimport_uploads_overwrite(spark: SparkSession, lines: DataFrame, table: str) -> str:
    """Replace the member import table's rows with those of all accepted files, keeping its columns."""
    wide, columns = upload_rows(lines, "members")
    schema = target_types(lines, "members", wide, columns)
    key = KEY_COLUMNS["members"]
    if not table_exists(spark, table):
        create_table(spark, table, struct_of(SOURCE_COLUMNS + [(key, "BIGINT")]))
    add_columns(spark, table, schema)
    replace_rows(spark, wide, table)
    return table


def import_and_report(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Import both upload file sets, then report transactions and value per uploaded member segment."""
    members = import_uploads(spark, lines, "members", f"{quote(database)}.members_import")
    purchases = import_uploads(spark, lines, "purchases", f"{quote(database)}.purchases_import")
    per_member = (
        spark.table(purchases)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("list_price") * 100).alias("cents"))
    )
    rows = spark.table(members).where(F.col("wealth_segment").isNotNull()).select("member_id", "wealth_segment")
    return (
        rows.join(per_member, "member_id")
        .groupBy("wealth_segment")
        .agg(F.sum("n").cast("long").alias("n_transactions"), F.sum("cents").cast("long").alias("total_cents"))
    )


# --- comparing uploads with the member table ----------------------------------

def new_member_uploads(spark: SparkSession, lines: DataFrame, members: DataFrame) -> DataFrame:
    """Uploaded member ids split into new ones and ones already in the member table."""
    rows = member_upload_rows(spark, lines).where(F.col("member_id").isNotNull())
    per_id = rows.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_upload_rows"), F.min("file_name").alias("first_file")
    )
    known = members.select("member_id", F.lit(True).alias("_known"))
    return per_id.join(known, "member_id", "left").select(
        "member_id", F.coalesce("_known", F.lit(False)).alias("in_table"), "n_upload_rows", "first_file"
    )


UPSERT_COLUMNS = [
    "first_name", "last_name", "gender", "birth_date", "email", "phone", "postcode", "state", "wealth_segment",
]


def _rows_with_presence(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Member upload rows with the header of their file, which tells the columns it carries."""
    return rows.join(headers(lines).select("file_name", "header"), "file_name")


def upsert_member_uploads(spark: SparkSession, lines: DataFrame, members: DataFrame) -> DataFrame:
    """Members merged with all accepted upload rows."""
    return merge_member_rows(member_upload_rows(spark, lines), lines, members)


def merge_member_rows(rows: DataFrame, lines: DataFrame, members: DataFrame) -> DataFrame:
    """Members merged with imported rows: later files win, columns absent from a file keep their value.

    `lines` are the upload files' lines, of which only the headers are read.
    """
    rows = _rows_with_presence(rows, lines).where(F.col("member_id").isNotNull())
    order = F.struct(file_date_of(F.col("file_name")), F.col("file_name"), F.col("line_no"))
    aggs = [F.max_by("file_name", order).alias("source")]
    for c in UPSERT_COLUMNS:
        present = F.array_contains("header", F.lit(c))
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), F.when(present, order)).alias(f"_u_{c}"))
    updates = rows.groupBy("member_id").agg(*aggs)
    base = members.select("member_id", *UPSERT_COLUMNS, F.lit(True).alias("_in_table"))
    merged = base.join(updates, "member_id", "full")
    out = [F.col("member_id")]
    for c in UPSERT_COLUMNS:
        upd = F.col(f"_u_{c}")
        out.append(F.when(upd.isNotNull(), upd["v"].cast(members.schema[c].dataType)).otherwise(F.col(c)).alias(c))
    out.append(F.coalesce(F.col("source"), F.lit("table")).alias("source"))
    return merged.select(*out)


def upload_changes_vs_table(spark: SparkSession, lines: DataFrame, members: DataFrame) -> DataFrame:
    """For uploaded rows of known members, each compared field whose value differs from the table."""
    rows = _rows_with_presence(member_upload_rows(spark, lines), lines).where(F.col("member_id").isNotNull())
    stored = members.select("member_id", *[F.col(c).alias(f"_t_{c}") for c in UPSERT_COLUMNS])
    joined = rows.join(stored, "member_id")

    def text(col: Column, c: str) -> Column:
        return F.date_format(col, "yyyy-MM-dd") if c == "birth_date" else col.cast("string")

    def differs(a: Column, b: Column, c: str) -> Column:
        if c == "birth_date":
            return ~a.eqNullSafe(b)
        return ~F.lower(F.trim(a)).eqNullSafe(F.lower(F.trim(b)))

    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                (F.array_contains("header", F.lit(c)) & differs(F.col(f"_t_{c}"), F.col(c), c)).alias("changed"),
                text(F.col(f"_t_{c}"), c).alias("table_value"),
                text(F.col(c), c).alias("upload_value"),
            )
            for c in UPSERT_COLUMNS
        ]
    )
    exploded = joined.select("file_name", "line_no", "member_id", F.explode(entries).alias("e"))
    return exploded.where("e.changed").select(
        "file_name", "line_no", "member_id", "e.field", "e.table_value", "e.upload_value"
    )


def upload_member_conflicts(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Member ids delivered in two or more files of one day whose values for a field disagree.

    These are the fields the upsert merges; when two files of the same
    delivery day (the yyyyMMdd date in the name) disagree, the merge result
    depends only on the order of their names.  For each field, only files
    whose header carries it take part; values are compared as imported, and
    an empty field (null) counts as one value among the others.  A re-sent copy
    of a file repeats its values, so it never disagrees with the original.
    One row per (member_id, delivery_date, field) with the number of files and
    of distinct values.
    """
    rows = _rows_with_presence(member_upload_rows(spark, lines), lines).where(F.col("member_id").isNotNull())
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.array_contains("header", F.lit(c)).alias("present"),
                F.col(c).cast("string").alias("value"),
            )
            for c in UPSERT_COLUMNS
        ]
    )
    exploded = rows.select(
        "member_id",
        F.to_date(file_date_of(F.col("file_name")), "yyyyMMdd").alias("delivery_date"),
        "file_name",
        F.explode(entries).alias("e"),
    ).where("e.present")
    per_field = exploded.groupBy("member_id", "delivery_date", F.col("e.field").alias("field")).agg(
        F.countDistinct("file_name").alias("n_files"),
        F.countDistinct(F.struct(F.col("e.value").alias("v"))).alias("n_values"),
    )
    return per_field.where((F.col("n_files") >= 2) & (F.col("n_values") >= 2))


def upload_delivery_delay(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per accepted purchase file: how many days its purchases lag behind the file's date.

    The delay of a row is the file date (yyyyMMdd in the name) minus the
    purchase date; a negative delay means a purchase dated after its file.
    """
    wide, columns = upload_rows(lines, "purchases")
    if "purchased_at" not in columns:
        return spark.createDataFrame(
            [], "file_name string, file_date date, n_rows long, min_delay_days int, "
                "max_delay_days int, avg_delay_days double, n_dated_after_file long"
        )
    dated = wide.select(
        "file_name",
        F.to_date(file_date_of(F.col("file_name")), "yyyyMMdd").alias("file_date"),
        F.to_date(convert(F.col("purchased_at"), "TIMESTAMP_NTZ")).alias("purchase_date"),
    ).withColumn("delay", F.datediff("file_date", "purchase_date"))
    return dated.groupBy("file_name", "file_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("delay").cast("int").alias("min_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.avg("delay").alias("avg_delay_days"),
        F.sum(F.when(F.col("delay") < 0, 1).otherwise(0)).cast("long").alias("n_dated_after_file"),
    )
