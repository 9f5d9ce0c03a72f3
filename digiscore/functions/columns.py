"""Column expressions shared by the jobs: text parsing, flags and safe arithmetic.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as delivered in text columns, after trimming white space:
# digits with an optional fraction and exponent, or a spelled-out NaN/infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_NUMBER_PATTERN = r"^[+-]?([Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)$"

# The only accepted timestamp layout: UTC text yyyy-MM-ddTHH:mm:ssZ.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

BLANK_PATTERN = r"^\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null text or text that is empty after trimming white space."""
    c = col_of(c)
    return c.isNull() | F.regexp_like(c, F.lit(BLANK_PATTERN))


def parse_number(c: str | Column) -> Column:
    """Decimal text to double; null for anything that is not a number.

    '1e6', '-250', ' 1' and 'NaN' are numbers; '15 000', '12,500.00', 'abc',
    'n/a', empty and null are not.
    """
    t = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    ok = F.regexp_like(t, F.lit(NUMBER_PATTERN)) | F.regexp_like(t, F.lit(SPECIAL_NUMBER_PATTERN))
    return F.when(ok, t.try_cast("double"))


def parse_utc_timestamp(c: str | Column) -> Column:
    """UTC text yyyy-MM-ddTHH:mm:ssZ to a timestamp; null unless it names a real instant."""
    c = col_of(c)
    ok = F.regexp_like(c, F.lit(TIMESTAMP_PATTERN))
    return F.when(ok, F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01 of a yyyy-MM-dd date."""
    return F.unix_date(F.to_date(col_of(day)))


def flag_in(c: str | Column, values: Iterable[str]) -> Column:
    """1 when the text equals one of the values exactly, else 0 (null gives 0)."""
    return F.when(col_of(c).isin(*values), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den is positive, else 0.0."""
    num, den = col_of(num), col_of(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def zero_fill(c: str | Column) -> Column:
    """Null and NaN become 0.0; the value as a double otherwise."""
    return F.nanvl(F.coalesce(col_of(c).cast("double"), F.lit(0.0)), F.lit(0.0))
