"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the station software writes when a field carries no value.
BLANK_TEXTS = ("", "null")

# Attempt times are written as 14 digits: year, month, day, hour, minute, second.
TIME_PATTERN = "yyyyMMddHHmmss"

# A decimal number; a plain cast would also take NaN, Infinity and type suffixes.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL, '' or exactly 'null'; no trimming and no case folding."""
    c = col_of(c)
    return c.isNull() | c.isin(*BLANK_TEXTS)


def parse_time(c: str | Column) -> Column:
    """Parse a strict ``yyyyMMddHHmmss`` UTC text into a timestamp, NULL if it is not one.

    The UTC offset is appended and parsed explicitly, so the instant does not
    depend on the session time zone.
    """
    c = col_of(c)
    strict = c.rlike("^[0-9]{14}$")
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(TIME_PATTERN + "xx"))
    return F.when(strict, parsed)


def epoch_seconds(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp."""
    return F.unix_seconds(col_of(ts))


def parse_duration(c: str | Column) -> Column:
    """Duration text as a double, NULL where the text is not a decimal number."""
    return F.when(col_of(c).rlike(DECIMAL_PATTERN), col_of(c).try_cast("double"))


def fixture_id(reader_ip: str | Column = "reader_ip", jig: str | Column = "jig") -> Column:
    """Reader address and jig joined with '_', NULLs skipped; never NULL."""
    return F.concat_ws("_", col_of(reader_ip), col_of(jig))


def utc_date_int(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp as a ``yyyyMMdd`` integer."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts)), "yyyyMMdd").cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts)))


def utc_hour(ts: str | Column) -> Column:
    """The hour of day (0-23) of a timestamp, in UTC."""
    return F.hour(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts)))


def ratio_2dp(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator rounded half-up to 2 places, 0 when the divisor is 0 or NULL.

    Durations are decimal texts, so their sums are taken back to 9 decimal
    places before dividing: 41.76 + 41.75 is 83.51, whose half is 41.755 and
    rounds up, although the floating-point sum falls just below it. The
    denominator is a count; as a narrow decimal it leaves the quotient enough
    places to be rounded only once.
    """
    q = F.try_divide(col_of(numerator).cast("decimal(28,9)"), col_of(denominator).cast("decimal(18,0)"))
    return F.coalesce(F.round(q, 2).cast("double"), F.lit(0.0))


def null_safe_equal_all(left, right, columns) -> Column:
    """Null-safe equality over several columns of two aliased frames."""
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def utc_epoch(when: str | datetime) -> int:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` UTC text (or a datetime, naive taken as UTC)."""
    if isinstance(when, str):
        when = datetime.strptime(when, "%Y-%m-%d %H:%M:%S")
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return int(when.timestamp())
