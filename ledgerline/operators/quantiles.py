"""Exact nearest-rank quantiles and ranks, distributed even for huge groups.

Values are first reduced to ``(group, value, count)``. The reduced rows are
range-partitioned on ``(group, value)``, which splits a large group across
many tasks; each task computes local cumulative counts, and a small table of
per-partition totals supplies the counts of everything before it. The
partitioned data is checkpointed to the shared checkpoint folder so both
passes see the same partition assignment and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import null_safe_join


def cumulative_counts(
    df: DataFrame, groups: Sequence[str], value: str, weight: str | None = None, descending: bool = False
) -> DataFrame:
    """Distinct ``(groups, value)`` with ``n`` (rows with that value), ``cum`` (rows ordered up
    to and including it, ascending unless ``descending``) and ``total`` (rows in the group)."""
    w = F.col(weight) if weight else F.lit(1)
    counts = df.groupBy(*groups, value).agg(F.sum(w).cast("bigint").alias("n"))
    order_col = F.col(value).desc() if descending else F.col(value).asc()
    parts = counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = counts.repartitionByRange(int(parts), *[F.col(g) for g in groups], order_col)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    # one row per partition and group: a group spans at most as many rows as there are partitions,
    # so the windows over this table stay small even without group columns
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("n").alias("_pn"))
    gw = Window.partitionBy(*groups)
    offsets = totals.select(
        "_pid",
        *groups,
        F.coalesce(
            F.sum("_pn").over(gw.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_pn").over(gw).alias("total"),
    )
    local_w = Window.partitionBy("_pid", *groups).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_loc", F.sum("n").over(local_w))
    joined = null_safe_join(local, offsets, ["_pid", *groups])
    return joined.select(*groups, value, "n", (F.col("_off") + F.col("_loc")).alias("cum"), "total")


def nearest_rank(
    df: DataFrame, groups: Sequence[str], value: str, fractions: dict[str, float], weight: str | None = None
) -> DataFrame:
    """Per group, for each named fraction q: the smallest value v with at least ``q * n`` rows ``<= v``.

    Also returns ``rows``, the group size.
    """
    cum = cumulative_counts(df, groups, value, weight)
    picks = [
        F.min(F.when(F.col("cum") >= F.col("total") * F.lit(q), F.col(value))).alias(name)
        for name, q in fractions.items()
    ]
    return cum.groupBy(*groups).agg(F.max("total").alias("rows"), *picks)


def rank_desc(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct ``(groups, value)`` with ``rank``: 1 plus the rows with a strictly larger value."""
    cum = cumulative_counts(df, groups, value, descending=True)
    return cum.select(*groups, value, (F.col("cum") - F.col("n") + 1).alias("rank"), F.col("total"))


