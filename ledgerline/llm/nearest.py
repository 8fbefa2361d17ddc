"""Exact nearest neighbours by inner product, as a join of vector blocks.

Queries and candidates are cut into blocks; each pair of blocks is one task. It
multiplies 8-bit versions of the vectors, which gives every product within a
known error. Only pairs that could still be among the nearest are computed
again from the original numbers. Each task returns its best per query, and
those are merged.

Defined results for odd rows: vectors that are NULL, zero, or hold NULL or
non-finite numbers take no part; rows with the same id count once, with their
smallest vector; only vectors of the query's length are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 2_048
CANDIDATE_ROWS = 16_384


def _int8(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as whole numbers up to 127, their scale, and the lengths of what is represented and of what is lost."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale)
    shown = whole * scale
    return whole.astype(np.int8), scale[:, 0], np.linalg.norm(shown, axis=1), np.linalg.norm(vectors - shown, axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query in one tile, as query ids, candidate ids and exact scores."""
    q, q_scale, q_shown, q_lost = _int8(queries)
    c, c_scale, c_shown, c_lost = _int8(vectors)
    exact = np.float32 if queries.shape[1] <= 1_000 else np.float64  # products of whole numbers stay exact
    columns = c.astype(exact).T
    found = []
    for a in range(0, len(q), 256):
        b = min(a + 256, len(q))
        product = (q[a:b].astype(exact) @ columns).astype(np.float64) * q_scale[a:b, None] * c_scale
        error = q_shown[a:b, None] * c_lost + q_lost[a:b, None] * (c_shown + c_lost)
        error += 1e-9 * (1 + np.abs(product))
        own = query_ids[a:b, None] == ids
        low = np.where(own, -np.inf, product - error)
        kth = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(b - a, -np.inf)
        row, column = np.nonzero((product + error >= kth[:, None]) & ~own)
        score = np.einsum("ij,ij->i", queries[a + row], vectors[column])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < k
        found.append((query_ids[a + row[best]], ids[column[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products for each row of ``vectors`` that is a query.

    ``vectors`` has ``vec_id`` and ``embedding``; ties go to the smaller id.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(
        finite & F.exists(numbers, lambda x: x != 0))
    rows = usable.groupBy("vec_id").agg(F.min(numbers).alias("v")).withColumns(
        {"is_query": F.coalesce(is_query, F.lit(False)), "size": F.size("v")})
    n, n_queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    high = max(1, math.ceil(n_queries / QUERY_ROWS))
    wide = max(1, math.ceil(n / CANDIDATE_ROWS))
    block = F.xxhash64("vec_id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ("size", "vec_id", "v")
    asked = rows.filter("is_query").select(
        *columns, F.lit(True).alias("asks"), F.pmod(block, F.lit(high)).cast("int").alias("y"), every(wide).alias("x"))
    offered = rows.select(
        *columns, F.lit(False).alias("asks"), every(high).alias("y"), F.pmod(block, F.lit(wide)).cast("int").alias("x"))

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        if not asks.any() or asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, values = rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy())
        query_id, vec_id, score = nearest_in_tile(ids[asks], values[asks], ids[~asks], values[~asks], k)
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    best = asked.select(*columns, "asks", "y", "x").union(offered.select(*columns, "asks", "y", "x")).groupBy(
        "size", "y", "x").applyInPandas(tile, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
