"""Table declaration, CSV import, type inference, loading and scripts, on small files written here."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tillpoint.operators import catalog
from tillpoint.operators.catalog import LoadError, open_database, quote
from tillpoint.sources.files import import_file, read_source


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tillpoint-csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def db(spark):
    return quote(open_database(spark, "test"))


INFERENCE_CASES = [
    (["1", "2"], "BIGINT"),
    (["1", "3000000000"], "BIGINT"),
    # Too long for BIGINT and no value has a point, so no numeric type fits.
    (["12345678901234567890"], "STRING"),
    (["12345678901234567890.5", "1"], "DECIMAL(38,1)"),
    (["00123"], "STRING"),
    (["10.50"], "DECIMAL(18,2)"),
    (['"10,50"'], "STRING"),
    (["1d"], "STRING"),
    (["true", "FALSE"], "BOOLEAN"),
    (["2024-01-31"], "DATE"),
    (["31.01.2024"], "STRING"),
    (["2024-01-31 10:00:00"], "TIMESTAMP_NTZ"),
    (["12:30"], "STRING"),
    (["1", "n/a"], "STRING"),
    (["", ""], "STRING"),
    (["1.5e3", "2"], "DOUBLE"),
    (["2024-02-30"], "STRING"),
]


@pytest.mark.parametrize("values,expected", INFERENCE_CASES)
def test_inferred_types(spark, values, expected):
    path = _csv("v\n" + "\n".join(values) + "\n")
    schema = catalog.infer_columns(read_source(spark, path))
    assert schema["v"].dataType.simpleString().upper() == expected


def test_declared_table_needs_columns(spark, db):
    with pytest.raises(ValueError):
        catalog.create_table(spark, f"{db}.empty", T.StructType([]))
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert catalog.create_table(spark, f"{db}.t", schema) == ["id"]
    assert catalog.create_table(spark, f"{db}.t", schema) == ["id"]


def test_quoted_commas_and_unicode_preserved(spark, db):
    path = _csv('id,name\n1,"Zoë, the ""first"""\n2,Ørsted\n')
    import_file(spark, f"{db}.c", path)
    rows = {r.id: r.name for r in spark.table(f"{db}.c").collect()}
    assert rows == {1: 'Zoë, the "first"', 2: "Ørsted"}


@pytest.mark.parametrize("body", ["id,name\n1,a,extra\n", "id,name\n1\n"])
def test_wrong_field_count_fails(spark, db, body):
    with pytest.raises(Exception):
        import_file(spark, f"{db}.bad", _csv(body))


def test_duplicate_header_rejected(spark, db):
    with pytest.raises(ValueError):
        import_file(spark, f"{db}.dup", _csv("id,ID\n1,2\n"))


def test_header_without_rows_gives_string_table(spark, db):
    import_file(spark, f"{db}.h", _csv("a,b\n"))
    t = spark.table(f"{db}.h")
    assert t.count() == 0 and [f.dataType for f in t.schema.fields] == [T.StringType(), T.StringType()]


def test_new_column_added_and_old_rows_null(spark, db):
    table = f"{db}.grow"
    assert import_file(spark, table, _csv("id,name\n2,b\n4,d\n")) == ["id", "name"]
    assert import_file(spark, table, _csv("name,id,segment\na,1,X\n")) == ["segment"]
    rows = {r.id: (r.name, r.segment) for r in spark.table(table).collect()}
    assert rows == {1: ("a", "X"), 2: ("b", None), 4: ("d", None)}
    assert catalog.add_columns(spark, table, spark.table(table).schema) == []


def test_values_that_do_not_fit_fail_and_leave_table(spark, db):
    table = f"{db}.strict"
    catalog.create_table(
        spark, table, T.StructType([T.StructField("id", T.LongType()), T.StructField("p", T.DecimalType(18, 2))])
    )
    import_file(spark, table, _csv("id,p\n1,1.50\n"))
    for body in ("id,p\nabc,1.00\n", "id,p\n2,1.005\n"):
        with pytest.raises(LoadError):
            import_file(spark, table, _csv(body))
    assert [(r.id, r.p) for r in spark.table(table).collect()] == [(1, Decimal("1.50"))]


def test_typed_sources_keep_their_types(spark, db):
    path = tempfile.mkdtemp() + "/typed"
    typed = "phone string, price double, code int, tags array<string>, day date, at timestamp_ntz"
    rows = [("0123", 1.0, 7, ["a"], dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 5)), ("99", 2.0, None, None, None, None)]
    source = spark.createDataFrame(rows, typed)
    source.write.parquet(path)
    import_file(spark, f"{db}.typed", path, format="parquet")
    table = spark.table(f"{db}.typed")
    assert [f.dataType for f in table.schema.fields] == [f.dataType for f in source.schema.fields]
    assert sorted(table.collect(), key=str) == sorted(source.collect(), key=str)


@pytest.mark.parametrize("value, source, target", [(1.7, "double", "bigint"), (300, "int", "tinyint"), (1.005, "double", "decimal(18,2)"),
                                                   ("1.7", "string", "bigint"), (dt.datetime(2024, 1, 1, 5), "timestamp_ntz", "date")])
def test_values_that_would_change_are_refused(spark, db, value, source, target):
    table = f"{db}.t_{abs(hash((source, target)))}"
    catalog.create_table(spark, table, T._parse_datatype_string(f"v {target}"))
    with pytest.raises(LoadError):
        catalog.load_rows(spark, spark.createDataFrame([(value,)], f"v {source}"), table)
    whole = {"double": 2.0, "int": 100, "string": "2", "timestamp_ntz": dt.datetime(2024, 1, 1)}[source]
    catalog.load_rows(spark, spark.createDataFrame([(whole,), (None,)], f"v {source}"), table)
    assert spark.table(table).count() == 2


def test_refused_imports_change_nothing(spark, db):
    import_file(spark, f"{db}.firm", _csv("id\n1\n"))
    with pytest.raises(LoadError):
        import_file(spark, f"{db}.firm", _csv("id,extra\nx,2\n"))
    assert spark.table(f"{db}.firm").columns == ["id"] and spark.table(f"{db}.firm").count() == 1
    declared = T._parse_datatype_string("id int")
    with pytest.raises(LoadError):
        import_file(spark, f"{db}.never", _csv("id\nx\n"), declared=declared)
    assert not spark.catalog.tableExists(f"{db}.never")
    with pytest.raises(ValueError, match="other columns or types"):
        catalog.create_table(spark, f"{db}.firm", declared)


def test_append_and_overwrite(spark, db):
    table = f"{db}.modes"
    path = _csv("id,d\n1,2024-01-31\n2,2024-02-01\n")
    import_file(spark, table, path)
    import_file(spark, table, path)
    assert spark.table(table).count() == 4
    import_file(spark, table, path, mode="overwrite")
    rows = sorted((r.id, r.d) for r in spark.table(table).collect())
    assert rows == [(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 1))]


def test_declared_types_win(spark, db):
    declared = T.StructType([T.StructField("code", T.StringType())])
    import_file(spark, f"{db}.codes", _csv("code,n\n0123,1\n"), declared=declared)
    r = spark.table(f"{db}.codes").first()
    assert r.code == "0123" and r.n == 1


def test_script_block_with_semicolon_literal(spark, db):
    out = catalog.run_script(
        spark,
        "BEGIN DECLARE x INT DEFAULT 2; SELECT 'a;b' AS s, x * :k AS v; END",
        args={"k": 21},
    ).first()
    assert (out.s, out.v) == ("a;b", 42)
    listed = catalog.run_script(spark, ["SELECT 1 AS a", "SELECT 'x;y' AS b"]).first()
    assert listed.b == "x;y"


def test_script_errors_reach_caller(spark, db):
    catalog.create_table(spark, f"{db}.s", T.StructType([T.StructField("id", T.LongType())]))
    with pytest.raises(AnalysisException):
        catalog.run_script(spark, [f"SELECT missing_column FROM {db}.s"])
