"""Column functions: parsing, text standardisation, masking and classification.

Every function returns a Spark ``Column`` built from built-in expressions, so
it runs inside whole-stage code generation with no Python on the executors.
"""

from ledgerline.functions.classify import bands, completed_years, flag, keyword_class, value_map
from ledgerline.functions.numeric import mean_half_up
from ledgerline.functions.parse import (
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    parse_long,
    parse_timestamp,
)
from ledgerline.functions.text import (
    clean_email,
    digits_only,
    is_valid_pan,
    mask_pan,
    mask_phone,
    strict_mask_pan,
    strict_mask_phone,
    title_case,
    trim_upper,
)

__all__ = [
    "bands",
    "clean_email",
    "completed_years",
    "digits_only",
    "flag",
    "is_valid_pan",
    "keyword_class",
    "mask_pan",
    "mask_phone",
    "mean_half_up",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_int",
    "parse_long",
    "parse_timestamp",
    "strict_mask_pan",
    "strict_mask_phone",
    "title_case",
    "trim_upper",
    "value_map",
]
