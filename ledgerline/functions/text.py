"""Text standardisation and masking of personal identifiers.

PAN here is the ten-character tax identifier: five letters, four digits and
one letter. Masks keep the leading three and trailing one characters of a PAN
and the last four digits of a ten-digit phone number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tax id shape, checked on the trimmed upper-cased value (whole string).
PAN_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]\z"
# Values the PAN mask rewrites: three letters, six letters or digits, one letter.
PAN_MASKABLE = r"^([A-Z]{3})[A-Z0-9]{6}([A-Z])\z"
# Values the phone mask rewrites: exactly ten digits.
PHONE_MASKABLE = r"^[0-9]{6}([0-9]{4})\z"
# Characters an email address keeps after lower-casing.
EMAIL_DROPPED = r"[^a-z0-9._@-]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_upper(c: str | Column) -> Column:
    """Strip surrounding spaces (not tabs) and upper-case."""
    return F.upper(F.trim(_col(c)))


def title_case(c: str | Column) -> Column:
    """Strip surrounding spaces, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.trim(_col(c)))


def clean_email(c: str | Column) -> Column:
    """Trim, lower-case and delete characters outside ``a-z 0-9 . _ @ -``."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), EMAIL_DROPPED, "")


def digits_only(c: str | Column) -> Column:
    """Delete every character that is not an ASCII digit."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def is_valid_pan(c: str | Column) -> Column:
    """1 when the value is a well-formed PAN, else 0 (NULL gives 0)."""
    return F.when(_col(c).rlike(PAN_PATTERN), F.lit(1)).otherwise(F.lit(0))


def mask_pan(c: str | Column) -> Column:
    """``ABCDE1234F`` becomes ``ABC******F``; other values are left as they are."""
    return F.regexp_replace(_col(c), PAN_MASKABLE, "$1******$2")


def mask_phone(c: str | Column) -> Column:
    """A ten-digit number keeps its last four digits; other values are left as they are."""
    return F.regexp_replace(_col(c), PHONE_MASKABLE, "******$1")


def _stars(c: Column) -> Column:
    return F.regexp_replace(c, "(?s).", "*")


def strict_mask_pan(c: str | Column) -> Column:
    """As :func:`mask_pan`, but a value the mask cannot parse is hidden completely."""
    v = _col(c)
    return F.when(v.rlike(PAN_MASKABLE), mask_pan(v)).otherwise(_stars(v))


def strict_mask_phone(c: str | Column) -> Column:
    """As :func:`mask_phone`, but a value that is not ten digits is hidden completely."""
    v = _col(c)
    return F.when(v.rlike(PHONE_MASKABLE), mask_phone(v)).otherwise(_stars(v))
