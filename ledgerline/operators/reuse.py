"""Share one computed input between several branches of a plan.

When a DataFrame feeds two branches (say, row-level windows and per-group
totals that are joined back), column pruning makes the branches differ and
Spark computes the whole upstream twice. ``shared`` materialises the input
once into the session's checkpoint folder; both branches read it, and the
lineage is cut there, so a lost executor recomputes from the checkpoint
rather than from the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def shared(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once to the checkpoint folder and return the stored copy."""
    return df.checkpoint(eager=True)
