"""Column rules shared by the reports: money, status, brand, gender, dates.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting day that ages, tenures and recencies are measured against.
REPORT_DATE = _dt.date(2026, 7, 1)

# Shared walk-in account used at the till for shoppers without a card.
WALK_IN_MEMBER_ID = 1000000

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_cents(col: str | Column) -> Column:
    """Amount in whole cents: the value times 100, rounded half up."""
    return F.round(_c(col) * F.lit(100), 0).cast("long")


def folded(col: str | Column) -> Column:
    """Trimmed and lower-cased text, for comparisons that ignore case and padding."""
    return F.lower(F.trim(_c(col)))


def is_approved(col: str | Column = "status") -> Column:
    return folded(col) == F.lit("approved")


def is_cancelled(col: str | Column = "status") -> Column:
    return folded(col) == F.lit("cancelled")


def capitalized(col: str | Column) -> Column:
    """Trimmed text with its first letter upper case and the rest lower case."""
    t = F.trim(_c(col))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def brand_label(col: str | Column = "brand") -> Column:
    """Brand names vary in case and padding; one label per brand."""
    return capitalized(col)


def status_label(col: str | Column = "status") -> Column:
    return capitalized(col)


def canonical_gender(col: str | Column = "gender") -> Column:
    """Female for female/f/femal, Male for male/m, Unknown otherwise."""
    g = folded(col)
    return (
        F.when(g.isin("female", "f", "femal"), F.lit("Female"))
        .when(g.isin("male", "m"), F.lit("Male"))
        .otherwise(F.lit("Unknown"))
    )


def month_start(col: str | Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(_c(col)), "month")


def channel(col: str | Column = "online_order") -> Column:
    c = _c(col)
    return F.when(c, F.lit("online")).when(~c, F.lit("store")).otherwise(F.lit("unknown"))


def whole_years_between(birth: str | Column, on: str | Column) -> Column:
    """Completed years from `birth` to `on` (a birthday on `on` counts)."""
    b, d = _c(birth), _c(on)
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(birth: str | Column, on: str | Column) -> Column:
    """Ten-year age bands; unknown for a missing, future or implausible birth date."""
    b, d = _c(birth), _c(on)
    age = whole_years_between(b, d)
    return (
        F.when(b.isNull() | (b > d) | (age > 110), F.lit("unknown"))
        .when(age < 20, F.lit("under_20"))
        .when(age < 30, F.lit("20_29"))
        .when(age < 40, F.lit("30_39"))
        .when(age < 50, F.lit("40_49"))
        .when(age < 60, F.lit("50_59"))
        .when(age < 70, F.lit("60_69"))
        .otherwise(F.lit("70_plus"))
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end minus start in microseconds of wall-clock time (both TIMESTAMP_NTZ).

    Computed on the local values themselves, so the session time zone and its
    daylight-saving changes never shift the result.
    """
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value, zone-independent."""
    return micros_between(F.lit(EPOCH_NTZ).cast("timestamp_ntz"), _c(col))


def hour_number(col: str | Column) -> Column:
    """Hours from 1970-01-01 00:00:00 to the hour of a TIMESTAMP_NTZ value, zone-independent."""
    return F.floor(ntz_micros(col) / F.lit(MICROS_PER_HOUR))


def ntz_as_event_time(col: str | Column) -> Column:
    """A TIMESTAMP instant whose UTC reading equals the TIMESTAMP_NTZ value.

    Structured Streaming watermarks need TIMESTAMP; this keeps day windows
    aligned with the local calendar dates whatever the session time zone.
    """
    return F.timestamp_micros(ntz_micros(col))


def tidy_spaces(col: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space; empty becomes null."""
    t = F.trim(F.regexp_replace(_c(col), r"\s+", " "))
    return F.when(t == "", F.lit(None)).otherwise(t)


def normalized_email(col: str | Column = "email") -> Column:
    e = F.lower(F.trim(_c(col)))
    return F.when(e == "", F.lit(None)).otherwise(e)


def normalized_phone(col: str | Column = "phone") -> Column:
    """Digits only, with the international prefix 99 written as a leading 0."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    local = F.when(digits.startswith("99"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(
        digits
    )
    return F.when(local == "", F.lit(None)).otherwise(local)
