"""Parsing raw CSV upload files stored one physical line per row.

Input: (file_name, line_no, line).  Each file is comma-separated with a header
on line 1.  Per file a leading byte-order mark and every trailing carriage
return are stripped and empty lines are skipped.  A field in double quotes may
hold commas, and a doubled quote inside it stands for one quote; an empty field
is null.  The target table of a file is the part of its name before the first
underscore (`members_20240519_b0000001.csv` -> members).

Parsing is a pure per-row projection (a regular expression extracts the
fields), so it runs in parallel over however many lines there are.  The only
exchange is the join of data lines to their file's header, and the header
table holds one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field after its comma: either a double-quoted run (quotes doubled inside) or plain text.
# Possessive repeats keep a long quoted field from exhausting the matcher's stack.
FIELD_RE = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

KEY_COLUMNS = {"members": "member_id", "purchases": "purchase_id"}

# Columns whose text must convert for a line to be good, and the check applied.
INTEGER_COLUMNS = ("member_id", "purchase_id", "product_id", "property_valuation")
MONEY_COLUMNS = ("list_price", "standard_cost")
# At most 16 digits before the point, which is what the tables' DECIMAL(18,2) holds.
MONEY_RE = r"^-?0*[0-9]{1,16}(\.[0-9]{1,2})?$"


def target_of(file_name: Column) -> Column:
    return F.substring_index(file_name, "_", 1)


def file_date_of(file_name: Column) -> Column:
    """The yyyyMMdd delivery date carried in the file name."""
    return F.regexp_extract(file_name, r"_([0-9]{8})_", 1)


def split_fields(text: Column) -> Column:
    """CSV fields of one line as an array of strings (empty fields as null)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_RE), 1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
    return F.when(value == "", F.lit(None)).otherwise(value)


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """Lines with BOM and trailing carriage returns removed; empty lines dropped.

    Keeps the original text as `raw_line`.
    """
    text = F.regexp_replace(F.col("line"), "\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return (
        lines.select("file_name", "line_no", F.col("line").alias("raw_line"), text.alias("text"))
        .where(F.col("text") != "")
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: target, cleaned header names, and whether a name repeats."""
    head = cleaned_lines(lines.where(F.col("line_no") == 1))
    names = F.transform(split_fields(F.col("text")), lambda n: F.lower(F.trim(F.coalesce(n, F.lit("")))))
    return head.select(
        "file_name",
        target_of(F.col("file_name")).alias("target"),
        names.alias("header"),
    ).withColumn("duplicate_column", F.size(F.array_distinct("header")) < F.size("header"))


def parsed_data_lines(lines: DataFrame, few_files: bool = False) -> DataFrame:
    """Data lines (after the header, non-empty) with their fields and their file's header.

    Columns: file_name, line_no, raw_line, target, header, duplicate_column,
    fields, field_count_ok.  With `few_files`, the headers go to where the lines
    are, so that no line is moved.
    """
    data = cleaned_lines(lines.where(F.col("line_no") > 1)).withColumn("fields", split_fields(F.col("text")))
    # One header row per file; small next to the lines, so the planner may broadcast it.
    head = headers(lines)
    joined = data.join(F.broadcast(head) if few_files else head, "file_name")
    return joined.select(
        "file_name",
        "line_no",
        "raw_line",
        "target",
        "header",
        "duplicate_column",
        "fields",
        (F.size("fields") == F.size("header")).alias("field_count_ok"),
    )


def value_ok(column_name: Column, value: Column) -> Column:
    """Whether a field value converts for its column (nulls always do)."""
    integer = value.rlike(r"^-?[0-9]+$") & value.try_cast("bigint").isNotNull()
    date = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    ts = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & F.try_to_timestamp(
        value, F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    money = value.rlike(MONEY_RE)
    boolean = F.lower(value).isin("true", "false")
    check = (
        F.when(column_name.isin(*INTEGER_COLUMNS), integer)
        .when(column_name == "birth_date", date)
        .when(column_name == "purchased_at", ts)
        .when(column_name.isin(*MONEY_COLUMNS), money)
        .when(column_name == "online_order", boolean)
        .otherwise(F.lit(True))
    )
    return value.isNull() | check


def checked_lines(lines: DataFrame, few_files: bool = False) -> DataFrame:
    """Data lines with the outcome of their check: reason (null when good) and first failing column."""
    parsed = parsed_data_lines(lines, few_files)
    zipped = F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))
    failing = F.filter(zipped, lambda p: ~value_ok(p["name"], p["value"]))
    first_bad_column = F.get(failing, 0)["name"]
    return parsed.withColumn(
        "reason",
        F.when(~F.col("field_count_ok"), F.lit("field_count")).when(F.size(failing) > 0, F.lit("bad_value")),
    ).withColumn("column_name", F.when(F.col("reason") == "bad_value", first_bad_column))


def field_rows(lines: DataFrame) -> DataFrame:
    """One row per field of each well-formed data line: file_name, line_no, column_name, position, value."""
    parsed = parsed_data_lines(lines).where("field_count_ok")
    exploded = parsed.select(
        "file_name",
        "line_no",
        "target",
        "header",
        F.posexplode("fields").alias("pos", "value"),
    )
    return exploded.select(
        "file_name",
        "line_no",
        "target",
        F.element_at("header", F.col("pos") + 1).alias("column_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        "value",
    )


def field_of(name: str) -> Column:
    """The value of header column `name` on a parsed line (null when the file lacks it)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.get(F.col("fields"), (pos - 1).cast("int"))
