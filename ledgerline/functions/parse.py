"""Strict parsers from delivered text to typed values.

A value that does not have the expected shape, or is out of range for the
target type, becomes NULL instead of failing the job. Surrounding spaces are
ignored; other whitespace is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def parse_int(c: str | Column) -> Column:
    """32-bit integer from optionally signed digits; anything else is NULL."""
    t = F.trim(_col(c))
    return _guarded(t, INTEGER_TEXT, t.try_cast("int"))


def parse_long(c: str | Column) -> Column:
    """64-bit integer from optionally signed digits; anything else is NULL."""
    t = F.trim(_col(c))
    return _guarded(t, INTEGER_TEXT, t.try_cast("bigint"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Decimal rounded half-up to ``scale``; NULL when malformed or too large."""
    t = F.trim(_col(c))
    return _guarded(t, DECIMAL_TEXT, t.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: str | Column) -> Column:
    """Double from a plain decimal number (no exponent); else NULL."""
    t = F.trim(_col(c))
    return _guarded(t, DECIMAL_TEXT, t.try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd``; impossible dates are NULL.

    The shape is checked first, so the lenient built-in cast only ever sees
    exact ``yyyy-MM-dd`` text, where it agrees with a strict parser and is
    much cheaper than a pattern-based one.
    """
    t = F.trim(_col(c))
    return _guarded(t, DATE_TEXT, t.try_cast("date"))


def parse_timestamp(c: str | Column, date_only: bool = True) -> Column:
    """Timestamp in the session time zone from ``yyyy-MM-dd[ HH:mm:ss]``.

    The date and time may be separated by a space or ``T``. With
    ``date_only=False`` a bare date is rejected. As for dates, the shape
    check makes the built-in cast exact; impossible dates or times are NULL.
    """
    t = F.trim(_col(c))
    return _guarded(t, TIMESTAMP_TEXT if date_only else DATETIME_TEXT, t.try_cast("timestamp"))
