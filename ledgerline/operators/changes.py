"""Keyed change handling: deduplication, latest state, version history, diffs.

All operators are plain groupings and per-key windows. A per-key window
holds the deliveries of one key (or, for histories, one row per key and
delivery time), so its size is bounded by how often a key is delivered, not
by data volume. Rows with a NULL key can be numerous; callers pick their one
row with :func:`first_by_aggregation`, which reduces map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in (*order, *rest)]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending, NULL lowest), then by the other columns.

    One shuffle on the keys and one sort; every key's deliveries meet in one
    window partition.
    """
    return _pick(df, keys, order, descending=False)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest). SCD type 1."""
    return _pick(df, keys, order, descending=True)


def first_by_aggregation(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """As :func:`first_per_key`, as a grouping with map-side partial aggregation (for hot keys)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    return df.groupBy(*keys).agg(F.min(packed).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)


def same_values(cols: Sequence[str], left: str | None = None, right_prefix: str = "_prev_") -> Column:
    """True when every column equals its ``_prev_`` twin, NULL equal to NULL."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).eqNullSafe(F.col(f"{right_prefix}{c}"))
    return out


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    tie_break: Sequence[str],
    every_row_new: bool = False,
) -> DataFrame:
    """SCD type 2 history: one row per version with ``valid_from``, ``valid_to``, ``is_current``.

    Rows are first reduced to one per key and ``sequence`` value (the
    greatest by ``tie_break``). Ordered by ``sequence``, a row opens a new
    version when its ``tracked`` values differ from the previous row's (NULL
    equal to NULL); otherwise it is a redelivery and refreshes the version's
    columns. Each version carries the columns of its latest row. With
    ``every_row_new`` each reduced row is its own version. Late rows are
    placed by ``sequence``, so the result does not depend on arrival order.
    """
    # one shuffle on the entity key; every later window and grouping is on (key, ...)
    reduced = latest_per_key(df.repartition(*[F.col(k) for k in keys]), [*keys, sequence], list(tie_break))
    w = Window.partitionBy(*keys).orderBy(sequence)
    if every_row_new:
        versions = reduced.withColumn("valid_from", F.col(sequence))
    else:
        prev = [F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked]
        flagged = reduced.select("*", *prev, F.row_number().over(w).alias("_pos"))
        opens = (F.col("_pos") == 1) | ~same_values(tracked)
        flagged = flagged.withColumn("_opens", F.when(opens, 1).otherwise(0))
        numbered = flagged.withColumn(
            "_version", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        data_cols = [c for c in df.columns if c not in keys]
        latest = F.max(F.struct(F.col(sequence).alias("_seq"), *[F.col(c) for c in data_cols]))
        versions = (
            numbered.groupBy(*keys, "_version")
            .agg(F.min(sequence).alias("valid_from"), latest.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in data_cols], "valid_from")
        )
    wv = Window.partitionBy(*keys).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(wv)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def valid_at(history: DataFrame, instant: Column | str) -> DataFrame:
    """The versions valid at ``instant``: ``valid_from <= T < valid_to`` (open end when NULL)."""
    t = F.lit(instant).cast("timestamp") if isinstance(instant, str) else instant
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Row-level change feed between two keyed snapshots.

    ``insert`` for keys only after, ``delete`` for keys only before, and an
    ``update_preimage`` / ``update_postimage`` pair for keys whose compared
    columns differ (NULL equal to NULL). Output columns: ``change_type``, the
    keys, then ``compared``. One full outer join on the keys.
    """
    b = before.select(*keys, *[F.col(c).alias(f"_prev_{c}") for c in compared], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *compared, F.lit(True).alias("_in_a"))
    j = b.join(a, list(keys), "full_outer")
    in_b = F.col("_in_b").isNotNull()
    in_a = F.col("_in_a").isNotNull()
    changed = in_a & in_b & ~same_values(compared)
    before_img = F.struct(*[F.col(f"_prev_{c}").alias(c) for c in compared])
    after_img = F.struct(*[F.col(c).alias(c) for c in compared])
    events = F.array_compact(
        F.array(
            F.when(in_a & ~in_b, F.struct(F.lit("insert").alias("change_type"), after_img.alias("img"))),
            F.when(in_b & ~in_a, F.struct(F.lit("delete").alias("change_type"), before_img.alias("img"))),
            F.when(changed, F.struct(F.lit("update_preimage").alias("change_type"), before_img.alias("img"))),
            F.when(changed, F.struct(F.lit("update_postimage").alias("change_type"), after_img.alias("img"))),
        )
    )
    return (
        j.select(*keys, F.explode(events).alias("_e"))
        .select(F.col("_e.change_type").alias("change_type"), *keys, *[F.col(f"_e.img.{c}").alias(c) for c in compared])
    )
