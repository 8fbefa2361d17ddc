"""Named data-quality rules that warn or drop, with violation counts.

A rule is a SQL predicate; a row violates it when the predicate is false or
NULL. ``warn`` rules only count violations, ``drop`` rules also remove the
row. Counts are collected with ``DataFrame.observe`` while the data flows, so
enforcing rules costs no extra pass; :func:`rule_report` computes the same
counts as a table in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "warn"

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def enforce(df: DataFrame, rules: Sequence[Rule], observation: Observation | str | None = None) -> DataFrame:
    """Drop rows failing any ``drop`` rule; with an ``observation``, count each rule's violations in it."""
    observed = df
    if observation is not None and rules:
        observed = df.observe(
            observation, F.count(F.lit(1)).alias("rows"), *[F.count_if(~r.passes()).alias(r.name) for r in rules]
        )
    keep = None
    for r in rules:
        if r.action == "drop":
            keep = r.passes() if keep is None else keep & r.passes()
    return observed if keep is None else observed.filter(keep)


def rule_report(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: dataset, rule, action, passed and failed row counts."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~r.passes()).alias(f"_f{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                (F.col("_rows") - F.col(f"_f{i}")).alias("passed"),
                F.col(f"_f{i}").cast("bigint").alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return agg.select(F.inline(entries))
