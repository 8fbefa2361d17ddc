"""Exact decimal arithmetic helpers for aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int, total_scale: int = 0) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is an integer or a decimal with ``total_scale`` places. Integer
    quotient and remainder in 38-digit decimals, so the result never depends
    on floating-point rounding. NULL when ``count`` is 0 or NULL.
    """
    d38 = "decimal(38,0)"
    units = (total * F.lit(10**total_scale)).cast(d38) if total_scale else total.cast(d38)
    shift = scale - total_scale
    if shift >= 0:
        q = (units * F.lit(10**shift).cast("decimal(20,0)")).cast(d38)
        den = F.when(count > 0, count).cast(d38)
    else:
        q = units
        den = (F.when(count > 0, count).cast(d38) * F.lit(10 ** (-shift)).cast("decimal(20,0)")).cast(d38)
    rem = q % den
    base = ((q - rem) / den).cast(d38)
    adj = F.when(F.abs(rem) * 2 >= den, F.signum(q).cast(d38)).otherwise(F.lit(0).cast(d38))
    return ((base + adj) / F.lit(10**scale).cast("decimal(20,0)")).cast(f"decimal(38,{scale})")
