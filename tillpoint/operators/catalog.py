"""Catalog tables: declare, extend, load, replace, and run SQL scripts on them.

These are the import steps as Spark catalog operations:

* `create_table`   declare an empty Parquet table with at least one column;
* `add_columns`    add the columns a table lacks (names match case-insensitively);
* `load_rows`      cast a DataFrame to the table's types, matching columns by
                   name, refuse values that do not fit, then insert;
* `replace_rows`   swap a table's rows for new ones by writing a fresh folder
                   and pointing the table at it in one metadata change;
* `run_script`     run a list of statements, or one BEGIN ... END block, and
                   return the result of the last statement;
* `import_table`   work out the types a source needs, check its values, create
                   or extend the table, and load it.

Tables live in a database whose folder sits under the shared working folder, so
every executor can write it and reruns can find it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.typing import convert, decide_type, profile_aggs
from tillpoint.session import new_run_dir


class LoadError(ValueError):
    """Raised when rows cannot be loaded without losing or changing values."""


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def open_database(spark: SparkSession, label: str = "tillpoint", location: str | None = None) -> str:
    """Create a uniquely named database in its own folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    path = location or new_run_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{path}'")
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(
    spark: SparkSession, table: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> list[str]:
    """Declare an empty Parquet table; return the columns it has.

    Declaring an existing table with the same columns changes nothing; one whose
    columns lack a declared name or have another type is an error.  So is an empty
    column list, before any SQL runs.
    """
    if schema is None or len(schema.fields) == 0:
        raise ValueError(f"table {table} needs at least one column")
    lowered = [f.name.lower() for f in schema.fields]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"duplicate column names for {table}: {[f.name for f in schema.fields]}")
    if table_exists(spark, table):
        existing = [f.name.lower() for f in spark.table(table).schema.fields]
        types = {f.name.lower(): f.dataType for f in spark.table(table).schema.fields}
        other = [f.name for f in schema.fields if types.get(f.name.lower()) != f.dataType]
        if other:
            raise ValueError(f"table {table} exists with other columns or types for {other}: {types}")
        return existing
    parts = f" PARTITIONED BY ({', '.join(quote(p) for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet{parts}")
    return lowered


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """(table_name, column_name, data_type, position) of a table, names in lower case."""
    short = table.split(".")[-1].lower()
    rows = [
        (short, f.name.lower(), f.dataType.simpleString().upper(), i + 1)
        for i, f in enumerate(spark.table(table).schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int"
    )


def add_columns(spark: SparkSession, table: str, schema: T.StructType) -> list[str]:
    """Add the fields of `schema` that `table` lacks; return the names added (safe to repeat)."""
    have = {f.name.lower() for f in spark.table(table).schema.fields}
    new = [f for f in schema.fields if f.name.lower() not in have]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(T.StructType(new))})")
        spark.catalog.refreshTable(table)
    return [f.name for f in new]


def aligned_to_table(spark: SparkSession, df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """`df` cast to the table's schema in table order, plus a one-row count of refused values."""
    return aligned_to_schema(df, spark.table(table).schema)


def aligned_to_schema(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """`df` cast to a schema in its order, plus a one-row count of refused values per column.

    Columns match by name, case-insensitively; columns missing from `df` load as
    null.  A non-null value counts as refused if it doesn't convert, or if the
    converted value is another one, such as a rounded or cut-off number.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols, refused = [], []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        v = F.col(quote(src))
        src_type = df.schema[src].dataType
        if src_type == f.dataType:
            cols.append(v.alias(f.name))
            continue
        from_text = isinstance(src_type, T.StringType)
        out = convert(v, f.dataType.simpleString()) if from_text else v.try_cast(f.dataType)
        cols.append(out.alias(f.name))
        bad = out.isNull()
        if isinstance(f.dataType, T.DecimalType) and from_text:
            bad = bad | (v.try_cast("decimal(38,18)") != out)
        elif not from_text and not isinstance(f.dataType, T.StringType):
            # Casting back shows whether anything was lost.
            bad = bad | ~out.try_cast(src_type).eqNullSafe(v)
        refused.append(F.count(F.when(v.isNotNull() & bad, 1)).alias(f.name))
    return df.select(*cols), df.agg(*refused) if refused else None


def refuse_misfits(refused: DataFrame | None, table: str) -> None:
    """Raise LoadError if the count of refused values isn't zero for every column."""
    counts = refused.first().asDict() if refused is not None else {}
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise LoadError(f"values that do not fit table {table}: {bad}")


def load_rows(spark: SparkSession, df: DataFrame, table: str, mode: str = "append") -> None:
    """Insert `df` into `table` by column name; refuse the whole load if a value does not fit."""
    aligned, refused = aligned_to_table(spark, df, table)
    refuse_misfits(refused, table)
    aligned.write.insertInto(table, overwrite=(mode == "overwrite"))


def replace_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace all rows of `table` with `df`, keeping its schema.

    The rows are written to a new folder first; the table then points at it in
    a single catalog change, so readers see either the old or the new rows.
    """
    aligned, _ = aligned_to_table(spark, df, table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    root = location.rstrip("/").rsplit("/version=", 1)[0]
    new_location = f"{root}/version={uuid.uuid4().hex[:12]}"
    aligned.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)


def run_script(spark: SparkSession, script: str | Iterable[str], args: dict | None = None) -> DataFrame:
    """Run SQL statements in order and return the result of the last one.

    `script` is a list of statements, or one string holding a single statement
    or a `BEGIN ... END` compound block (Spark SQL scripting).  Statements are
    never split on semicolons, so literals containing ';' are safe.
    """
    statements = [script] if isinstance(script, str) else list(script)
    if not statements:
        raise ValueError("empty script")
    result = None
    for statement in statements:
        result = spark.sql(statement, args=args) if args else spark.sql(statement)
    return result


def infer_columns(df: DataFrame) -> T.StructType:
    """The types that the columns of `df` need: text columns by their values, in one pass; others keep their type."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    decided = {}
    if text:
        profile = df.agg(*[a for i, name in enumerate(text) for a in profile_aggs(F.col(quote(name)), f"c{i}_")])
        row = profile.select(*[decide_type(f"c{i}_").alias(f"c{i}") for i in range(len(text))]).first()
        decided = {name: _parse_type(row[f"c{i}"]) for i, name in enumerate(text)}
    return T.StructType([T.StructField(f.name, decided.get(f.name, f.dataType)) for f in df.schema.fields])


def _parse_type(name: str) -> T.DataType:
    return T._parse_datatype_string(name.lower())


def import_table(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    mode: str = "append",
    declared: T.StructType | None = None,
    text_source: bool = True,
) -> list[str]:
    """Create or extend `table` for `source` and load it; return the columns added.

    Existing columns keep their type and declared types come next.  Other new
    columns get the type their values need if the source is text, such as CSV,
    and the source's own type otherwise.  All values are checked before the table
    is created or altered, so a refused import changes nothing.
    """
    lowered = [c.lower() for c in source.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"duplicate column names in source: {source.columns}")
    existing = spark.table(table).schema.fields if table_exists(spark, table) else []
    known = {f.name.lower() for f in existing}
    declared_types = {f.name.lower(): f.dataType for f in (declared.fields if declared else [])}
    new = source.select(*[quote(c) for c in source.columns if c.lower() not in known])
    to_infer = new.select(*[quote(c) for c in new.columns if c.lower() not in declared_types])
    inferred = {f.name: f.dataType for f in (infer_columns(to_infer) if text_source else to_infer.schema).fields}
    fields = [T.StructField(c, declared_types.get(c.lower()) or inferred[c]) for c in new.columns]

    aligned, refused = aligned_to_schema(source, T.StructType([*existing, *fields]))
    refuse_misfits(refused, table)
    if not existing:
        create_table(spark, table, T.StructType(fields))
    elif fields:
        add_columns(spark, table, T.StructType(fields))
    aligned.select(*map(quote, spark.table(table).columns)).write.insertInto(table, overwrite=(mode == "overwrite"))
    return [f.name for f in fields]
