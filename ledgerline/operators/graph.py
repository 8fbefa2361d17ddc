"""Connected components: contract links inside each partition, then turn what is left into stars.

Every partition first replaces its own links by stars (each node linked to the
smallest one it is linked with there). If the links fit one partition, that is
the answer. Otherwise links between partitions are rewritten in two steps that
are repeated until nothing changes: each node's larger neighbours are linked to
its smallest one, then its smaller neighbours are. Chains shorten by about half
in every round. A node with very many links is reduced map-side like any other
group. Rounds are checkpointed to the shared checkpoint folder; the driver only
sees counts and a checksum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task contracts at a time.
TASK_LINKS = 500_000


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict = {}

    def root(x):
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for u, v in zip(batch["u"].tolist(), batch["v"].tolist(), strict=True):
            u, v = root(u), root(v)
            parent[max(u, v)] = min(u, v)
    yield pd.DataFrame({"u": list(parent), "v": [root(x) for x in parent]}, dtype=None if parent else "object")


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every node in ``links``; ``component`` is the smallest node it is linked with."""
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u IS NOT NULL")
    pairs = pairs.checkpoint(eager=True)
    tasks = max(1, math.ceil(pairs.count() / TASK_LINKS))
    pairs = pairs.coalesce(tasks).mapInPandas(_contract, pairs.schema)
    before = None
    while tasks > 1:
        pairs = pairs.checkpoint(eager=True)
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        upward = both.filter("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = upward.groupBy("u").agg(F.min("v").alias("m"))
        stars = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = upward.join(least, "u").select(F.explode(stars)).select("col.*").distinct().checkpoint(eager=True)
        now = pairs.filter("u != v").agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, component)`` where nodes that share a ``key`` belong together; ``component`` is the smallest of them."""
    rows = edges.select(node, key).distinct()
    first = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(node).alias("_first"))
    links = rows.join(first, key, "left").select(node, F.coalesce("_first", node).alias("_first"))
    return linked_components(links, node, "_first").withColumnRenamed("node", node)
