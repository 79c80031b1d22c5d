"""Column type inference for imported text values.

A column gets the first type that fits every non-null value:

    BOOLEAN        true or false, any case
    BIGINT         optional minus, digits without a redundant leading zero, fits 64 bits
    DECIMAL(p,s)   digits with an optional point and fraction digits, some value
                   having a point; s is the most fraction digits seen, p is 18 when
                   the most integer digits plus s fit in 18, else 38
    DOUBLE         decimal numbers where some value carries an exponent
    DATE           yyyy-MM-dd, a real calendar date
    TIMESTAMP_NTZ  yyyy-MM-dd HH:mm:ss, a real time
    STRING         anything else, and columns with no values at all

Local number and date formats (10,50 or 31.01.2024) are never guessed; they
stay text.  The rule is evaluated as one aggregation: each candidate becomes a
`bool_and` over the values, so a whole source is profiled in a single pass and
only one small row per column reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOLEAN_RE = r"^(?i)(true|false)$"
BIGINT_RE = r"^-?(0|[1-9][0-9]*)$"
DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?$"
DOUBLE_RE = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _all(pred: Column) -> Column:
    """True when `pred` holds for every row it is evaluated on (null rows pass)."""
    return F.coalesce(F.bool_and(F.coalesce(pred, F.lit(True))), F.lit(True))


def _any(pred: Column) -> Column:
    return F.coalesce(F.bool_or(F.coalesce(pred, F.lit(False))), F.lit(False))


def profile_aggs(v: Column, prefix: str) -> list[Column]:
    """Aggregates over the text values `v` from which `decide_type` picks a type."""
    present = v.isNotNull()
    int_part = F.regexp_extract(v, r"^-?([0-9]+)", 1)
    frac_part = F.regexp_extract(v, r"\.([0-9]+)$", 1)
    return [
        F.count(v).alias(f"{prefix}n_values"),
        F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("long").alias(f"{prefix}n_nulls"),
        _all(F.when(present, v.rlike(BOOLEAN_RE))).alias(f"{prefix}is_bool"),
        _all(F.when(present, v.rlike(BIGINT_RE) & v.try_cast("bigint").isNotNull())).alias(f"{prefix}is_bigint"),
        _all(F.when(present, v.rlike(DECIMAL_RE))).alias(f"{prefix}is_decimal"),
        _any(F.when(present, v.contains("."))).alias(f"{prefix}has_point"),
        F.max(F.when(present & v.rlike(DECIMAL_RE), F.length(int_part))).alias(f"{prefix}int_digits"),
        F.max(F.when(present & v.rlike(DECIMAL_RE), F.length(frac_part))).alias(f"{prefix}frac_digits"),
        _all(F.when(present, v.rlike(DOUBLE_RE))).alias(f"{prefix}is_double"),
        _any(F.when(present, v.rlike("[eE]"))).alias(f"{prefix}has_exponent"),
        _all(F.when(present, v.rlike(DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())).alias(
            f"{prefix}is_date"
        ),
        _all(
            F.when(
                present, v.rlike(TIMESTAMP_RE) & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
            )
        ).alias(f"{prefix}is_timestamp"),
    ]


def decide_type(prefix: str = "") -> Column:
    """SQL type name chosen from the aggregates of `profile_aggs`."""

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    scale = F.coalesce(c("frac_digits"), F.lit(0))
    digits = F.coalesce(c("int_digits"), F.lit(0)) + scale
    decimal = F.concat(
        F.lit("DECIMAL("), F.when(digits <= 18, F.lit("18")).otherwise(F.lit("38")), F.lit(","),
        scale.cast("string"), F.lit(")"),
    )
    return (
        F.when(c("n_values") == 0, F.lit("STRING"))
        .when(c("is_bool"), F.lit("BOOLEAN"))
        .when(c("is_bigint"), F.lit("BIGINT"))
        .when(c("is_decimal") & c("has_point") & (digits <= 38), decimal)
        .when(c("is_double") & c("has_exponent"), F.lit("DOUBLE"))
        .when(c("is_date"), F.lit("DATE"))
        .when(c("is_timestamp"), F.lit("TIMESTAMP_NTZ"))
        .otherwise(F.lit("STRING"))
    )


def convert(v: Column, data_type: str) -> Column:
    """Text value to `data_type`; null when it does not convert."""
    t = data_type.upper()
    if t == "STRING":
        return v
    if t == "BOOLEAN":
        return F.when(F.lower(v) == "true", True).when(F.lower(v) == "false", False)
    if t == "DATE":
        return F.when(v.rlike(DATE_RE), F.try_to_date(v, "yyyy-MM-dd"))
    if t in ("TIMESTAMP_NTZ", "TIMESTAMP"):
        fmt = F.lit("yyyy-MM-dd HH:mm:ss")
        valid = v.rlike(TIMESTAMP_RE) & F.try_to_timestamp(v, fmt).isNotNull()
        return F.when(valid, F.to_timestamp_ntz(v, fmt))
    return v.try_cast(t.lower())
