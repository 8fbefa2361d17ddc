"""Rule-table classifiers: ordered bands, value maps and keyword classes.

Rules are data (lists of tuples), compiled into one ``CASE WHEN`` chain where
the first matching rule wins and NULL input falls through to the default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bands(c: str | Column, edges: Sequence[tuple[str, float, str]], default: str) -> Column:
    """Ordered numeric bands.

    ``edges`` holds ``(operator, bound, label)`` with operator ``"<"`` or
    ``"<="``; the first satisfied edge gives the label, else ``default``.
    """
    v = _col(c)
    out = None
    for op, bound, label in edges:
        cond = v <= F.lit(bound) if op == "<=" else v < F.lit(bound)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def value_map(c: str | Column, mapping: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """Map each listed value to its label; anything else (or NULL) to ``default``."""
    v = _col(c)
    out = None
    for values, label in mapping:
        cond = v.isin(list(values))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def keyword_class(c: str | Column, rules: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """First rule with a keyword contained in the value (case-sensitive) wins."""
    v = _col(c)
    out = None
    for words, label in rules:
        cond = None
        for w in words:
            hit = v.contains(w)
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def flag(cond: Column) -> Column:
    """1 when the condition is true, else 0 (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def completed_years(c: str | Column, as_of: str | dt.date) -> Column:
    """Whole years from a date to ``as_of``; negative for future dates.

    Month-end dates have their anniversary on the month-end of the
    anniversary month, which is how ``months_between`` counts whole months.
    """
    ref = F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")
    return F.floor(F.months_between(ref, _col(c)) / F.lit(12))
