"""Second looks at upload files: repeated deliveries, withdrawals, repairs, and merging into the purchase log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.rules import folded, to_cents
from tillpoint.operators.current import current_rows
from tillpoint.plans.uploads import accepted_files, upload_file_report
from tillpoint.session import cut_lineage
from tillpoint.sources.uploads import KEY_COLUMNS, checked_lines, file_date_of, target_of

# --- repeated deliveries -----------------------------------------------------------

def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files with exactly the lines of another file of the same target: file_name, original_file, n_lines, accepted.

    The original is the file with the shortest name, then the smallest.  Each line
    is reduced to a hash of its number and text; their sum says whether files may be
    equal, whatever order their lines are in.  Files that may be are then compared
    line by line.
    """
    # A line that is there twice counts once in the sums.  No shuffle moves a line's text.
    hashes = [F.xxhash64(F.lit(seed), "line_no", "line") for seed in (1, 2)]
    distinct = lines.select("file_name", *[h.alias(f"h{i}") for i, h in enumerate(hashes)]).groupBy("file_name", "h0", "h1").agg(F.count("*").alias("copies"))
    files = distinct.groupBy("file_name").agg(
        F.sum("copies").alias("n_lines"), F.count("*").alias("n_distinct"), *[F.sum(F.col(h).cast("decimal(38, 0)")).alias(h) for h in ("h0", "h1")]
    )
    files = cut_lineage(files.withColumn("target", target_of(F.col("file_name"))))
    alike = ["target", "n_distinct", "h0", "h1"]
    originals = files.groupBy(*alike).agg(F.count("*").alias("n"), F.min_by("file_name", F.struct(F.length("file_name"), F.col("file_name"))).alias("original_file"))
    likely = cut_lineage(
        files.join(originals.where("n > 1"), alike).where("file_name <> original_file").select("file_name", "original_file", "n_lines", "n_distinct")
    )
    mine = lines.join(likely.select("file_name", "original_file"), "file_name").distinct()
    theirs = lines.join(likely.select(F.col("original_file").alias("file_name")).distinct(), "file_name", "left_semi").distinct()
    theirs = theirs.select(F.col("file_name").alias("original_file"), "line_no", "line")
    same = mine.join(theirs, ["original_file", "line_no", "line"]).groupBy("file_name").agg(F.count("*").alias("n_same"))
    accepted = upload_file_report(lines).select("file_name", "accepted")
    return likely.join(same, "file_name").where("n_same = n_distinct").join(accepted, "file_name", "left").select(
        "file_name", "original_file", "n_lines", F.coalesce("accepted", F.lit(False)).alias("accepted")
    )


# --- withdrawals ------------------------------------------------------------------

def files_to_withdraw(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """(file_name): an accepted member file, by default the newest, and the files that repeat it under other names.

    The newest file has the latest date in its name; among those, the greatest name counts.
    There is none if no accepted member file has that name.
    """
    accepted = cut_lineage(accepted_files(lines, "members").select("file_name"))
    newest = accepted.orderBy(F.desc(file_date_of(F.col("file_name"))), F.desc("file_name")).limit(1)
    chosen = newest if file_name is None else accepted.where(F.col("file_name") == file_name)
    repeated = redelivered_files(lines).select("file_name", "original_file")
    originals = accepted.join(repeated, "file_name", "left").select("file_name", F.coalesce("original_file", "file_name").alias("original_file"))
    return originals.join(originals.join(chosen, "file_name", "left_semi").select("original_file"), "original_file", "left_semi").select("file_name")


def members_in_files(imported: DataFrame, files: DataFrame) -> DataFrame:
    """The distinct member ids in the imported rows of the files."""
    return imported.join(files, "file_name", "left_semi").where("member_id is not null").select("member_id").distinct()


def withdrawal_report(before: DataFrame, restored: DataFrame) -> DataFrame:
    """For each member of `before`, whether the restored table lacks it, changed it or has it as it was, and its record there."""
    record = [c for c in restored.columns if c != "member_id"]
    old = before.select("member_id", F.struct(*[c for c in record if c != "source"]).alias("old"))
    new = restored.select("member_id", F.struct(*[c for c in record if c != "source"]).alias("new"), *record)
    outcome = F.when(F.col("new").isNull(), "removed").when(F.col("old") == F.col("new"), "same").otherwise("changed")
    return old.join(new, "member_id", "left").select("member_id", outcome.alias("outcome"), *record)


# --- repairs ----------------------------------------------------------------------

#: Columns in which `n/a` stands for a missing value.
NULLABLE_NUMBERS = ("member_id", "product_id", "property_valuation", "list_price", "standard_cost")


def _repaired(target: Column, name: Column, value: Column) -> Column:
    """The value without its known fault; other values as they are."""
    own_key = F.when(target == "members", KEY_COLUMNS["members"]).when(target == "purchases", KEY_COLUMNS["purchases"])
    missing = name.isin(*NULLABLE_NUMBERS) & ~name.eqNullSafe(own_key) & (folded(value) == "n/a")
    date = F.when((name == "birth_date") & value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(value, "dd.MM.yyyy"))
    return F.when(missing, None).when(date.isNotNull(), F.date_format(date, "yyyy-MM-dd")).otherwise(value)


def _as_csv(fields: Column) -> Column:
    quoted = lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.array_join(F.transform(fields, lambda f: F.when(f.isNull(), "").when(f.rlike('[,"\r]'), quoted(f)).otherwise(f)), ",")


def repair_lines(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of the given files with known value faults repaired, and a log of the repairs.

    `n/a` in a number column becomes an empty field, unless the column is the
    file's key, and a date like 31.12.1990 in birth_date becomes 1990-12-31.
    Lines with nothing to repair keep their text.  The log has a row per value:
    file_name, line_no, column_name, old_value, new_value.
    """
    lines = lines.join(files.select("file_name"), "file_name", "left_semi").select("file_name", "line_no", "line")
    bad = checked_lines(lines).where("reason = 'bad_value'")
    fields = F.transform(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("old")), lambda f: F.struct(
        f["name"].alias("name"), f["old"].alias("old"), _repaired(F.col("target"), f["name"], f["old"]).alias("new")
    ))
    differs = lambda f: ~f["old"].eqNullSafe(f["new"])
    changed = cut_lineage(bad.select("file_name", "line_no", "raw_line", fields.alias("f")).where(F.exists("f", differs)))
    log = changed.select("file_name", "line_no", F.explode(F.filter("f", differs)).alias("f")).select(
        "file_name", "line_no", F.col("f.name").alias("column_name"), F.col("f.old").alias("old_value"), F.col("f.new").alias("new_value")
    )
    new = changed.select("file_name", "line_no", F.col("raw_line").alias("line"), _as_csv(F.transform("f", lambda f: f["new"])).alias("new_line")).distinct()
    repaired = lines.join(new, ["file_name", "line_no", "line"], "left")
    return repaired.select("file_name", "line_no", F.coalesce("new_line", "line").alias("line")), log


def repair_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per rejected file: why and with how many bad lines, how many were repaired, and whether it is accepted now."""
    after = after.select("file_name", F.col("n_bad_lines").alias("still_bad"), F.col("accepted").alias("accepted_now"))
    return before.where("not accepted").join(after, "file_name").select(
        "file_name", "reason", "n_bad_lines", (F.col("n_bad_lines") - F.col("still_bad")).alias("n_repaired_lines"), "accepted_now"
    )


# --- merging uploads into the purchase log --------------------------------------------

MERGED_COLUMNS = (
    "purchase_id", "member_id", "product_id", "purchased_at", "recorded_at", "online_order", "status", "brand", "price_cents", "cost_cents", "source",
)
#: Source of rows that come from the purchase log itself.
LOG = "log"


def _merged_form(rows: DataFrame) -> DataFrame:
    have = set(rows.columns)
    types = {"member_id": "long", "product_id": "long", "purchased_at": "timestamp_ntz", "online_order": "boolean", "status": "string", "brand": "string"}
    stored = [F.col(c) if c in have else F.lit(None).cast(t).alias(c) for c, t in types.items()]
    cents = [(to_cents(c) if c in have else F.lit(None).cast("long")).alias(n) for c, n in (("list_price", "price_cents"), ("standard_cost", "cost_cents"))]
    return rows.select("purchase_id", *stored, "recorded_at", *cents, "source", "line_no")


def log_versions(purchases: DataFrame) -> DataFrame:
    """The current rows of the purchase log in the form of the merged table."""
    rows = current_rows(purchases).withColumns({"source": F.lit(LOG), "line_no": F.lit(None).cast("long")})
    return _merged_form(rows).select(*MERGED_COLUMNS)


def merge_purchase_uploads(merged: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per purchase from a merged table and uploaded rows: the version recorded last.

    An uploaded row counts as recorded at midnight of its file's date.  At equal
    times the log wins, then the greater file name, then the later line.  That order
    doesn't depend on what was merged before, so merging the same files again
    changes nothing.
    """
    recorded = F.to_timestamp_ntz(file_date_of(F.col("file_name")), F.lit("yyyyMMdd"))
    incoming = _merged_form(uploads.withColumns({"recorded_at": recorded, "source": F.col("file_name")}))
    versions = merged.select(*MERGED_COLUMNS).withColumn("line_no", F.lit(None).cast("long")).unionByName(incoming)
    order = [F.desc("recorded_at"), F.desc(F.col("source") == LOG), F.desc("source"), F.desc_nulls_last("line_no")]
    ranked = versions.where("purchase_id is not null").withColumn("_rn", F.row_number().over(Window.partitionBy("purchase_id").orderBy(*order)))
    return ranked.where("_rn = 1").select(*MERGED_COLUMNS)
