"""Exact groups of nearly equal embeddings, by comparing cover trees of vector blocks.

A cover tree keeps nested sets of centres. Each level halves the distance within
which every vector has a centre. Two trees are compared level by level: a pair of
nodes whose vectors must all be too far apart is dropped, one whose vectors must
all be close enough is linked as a whole, and only what is left is looked at on the
next level. So a group of many near copies is counted without listing its pairs.

The upper part of the tree is shared: a few centres per label, taken from a bounded
sample, deal the vectors to cells, and cells too far apart never meet. Large cells
are cut into blocks, and each pair of blocks is one task.

Defined results for odd rows: vectors without a label, and those that are NULL, zero,
or hold NULL or non-finite numbers, are returned without links; only vectors of one
length are compared; rows that share an id count once, with their smallest vector;
rows without an id are left out. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import linked_components
from ledgerline.session import run_dir

BLOCK_ROWS = 2_048
#: Most centres of the shared upper part, and rows of the sample that they are taken from.
TOP_CENTRES, SAMPLE_ROWS = 1_024, 16_384
#: Distances of centres on the unit sphere, level by level; below the last one every vector stands alone.
RADII = [2.0 / 2**level for level in range(8)]
#: Rounding errors of distances stay below this; closer decisions are left to the exact cosine.
SLACK = 1e-6


class Level(NamedTuple):
    """Nodes of one level: their centres' rows, each row's node, each node's parent, farthest row and number of rows."""

    centre: np.ndarray
    node: np.ndarray
    parent: np.ndarray
    reach: np.ndarray
    rows: np.ndarray


def unit_length(vectors: pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length 1."""
    rows = np.stack(vectors.to_numpy())
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of ``a`` and ``b``, which have length 1."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(apart: np.ndarray, radius: float, centres: list[int]) -> list[int]:
    """``centres`` and as many more rows as it takes to have one within ``radius`` of every row, none of them closer to another."""
    found = list(centres)
    left = (apart[found] > radius).all(axis=0) if found else np.ones(len(apart), dtype=bool)
    while left.any():
        found.append(int(left.argmax()))
        left &= apart[found[-1]] > radius
    return found


def cover_tree(unit: np.ndarray) -> list[Level]:
    """Levels of the cover tree over the rows of ``unit``, the root first and single rows last."""
    apart = distances(unit, unit)
    every = np.arange(len(unit))
    nested = [[0]]
    for radius in RADII[1:]:
        nested.append(cover(apart, radius, nested[-1]))
    nested.append([*nested[-1], *np.setdiff1d(every, nested[-1])])
    parents = [apart[np.ix_(above, own)].argmin(axis=0) for above, own in zip(nested, nested[1:])]
    node = np.argsort(nested[-1])
    levels = []
    for own, parent in zip(reversed(nested), [*reversed(parents), np.zeros(1, dtype=int)]):
        centre = np.asarray(own)
        reach = np.zeros(len(own))
        np.maximum.at(reach, node, apart[centre[node], every])
        if len(own) == len(unit):
            reach[:] = 0
        levels.append(Level(centre, node, parent, reach, np.bincount(node, minlength=len(own))))
        node = parent[node]
    return levels[::-1]


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest of the numbers below ``n`` that each is linked with, over any number of the links ``a`` to ``b``."""
    least = np.arange(n)
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        for end in (a, b):
            np.minimum.at(least, least[end], low)
            np.minimum.at(least, end, low)
        least = least[least]
    return least


def compare_blocks(a: np.ndarray, b: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one is linked with, and the smallest row it is linked with over any number of links.

    ``a`` and ``b`` are two blocks whose rows are numbered one after the other; only pairs between them count.
    Without ``b``, the rows of ``a`` are compared with each other, and each one is linked with itself too.
    """
    first = a / np.linalg.norm(a, axis=1, keepdims=True)
    second = first if b is None else b / np.linalg.norm(b, axis=1, keepdims=True)
    left = cover_tree(first)
    right = left if b is None else cover_tree(second)
    shift = 0 if b is None else len(a)
    limit = np.sqrt(2 - 2 * cosine)
    open_pairs = np.ones((1, 1), dtype=bool)
    links_a, links_b = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    ends = []
    for depth, (p, q) in enumerate(zip(left, right)):
        open_pairs = open_pairs[np.ix_(p.parent, q.parent)]
        links_a, links_b = links_a[p.parent], links_b[q.parent]
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        asked = open_pairs[np.ix_(rows, columns)]
        x, y = first[p.centre[rows]], second[q.centre[columns]]
        if depth == len(left) - 1:
            linked = asked & (x @ y.T >= cosine)
        else:
            apart, reach = distances(x, y), p.reach[rows, None] + q.reach[columns]
            linked = asked & (apart + reach <= limit - SLACK)
            open_pairs[np.ix_(rows, columns)] = asked & ~linked & (apart - reach <= limit + SLACK)
        links_a[rows] += linked @ q.rows[columns]
        links_b[columns] += linked.T @ p.rows[rows]
        i, j = np.nonzero(linked)
        ends.append((p.centre[rows[i]], q.centre[columns[j]] + shift))
        for level, nodes, offset in ((p, np.unique(rows[i]), 0), (q, np.unique(columns[j]), shift)):
            below = np.flatnonzero(np.isin(level.node, nodes))
            ends.append((below + offset, level.centre[level.node[below]] + offset))
    linked_rows = least_linked(shift + len(second), *(np.concatenate(x) for x in zip(*ends)))
    own, other = links_a[left[-1].node], links_b[right[-1].node]
    return own if b is None else np.concatenate([own, other]), linked_rows


class Cells(NamedTuple):
    """The shared upper part of the tree: centres of each label and vector length with more rows than a block."""

    centres: dict[tuple[int, int], np.ndarray]
    first: dict[tuple[int, int], int]

    def assign(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each vector, and its distance from the cell's centre; -1 where the label fits one block."""
        cell, apart = np.full(len(batch), -1), np.zeros(len(batch))
        for key, rows in batch.groupby(["label", "size"]).indices.items():
            if key in self.centres:
                away = distances(unit_length(batch["v"].iloc[rows]), self.centres[key])
                cell[rows], apart[rows] = away.argmin(axis=1) + self.first[key], away.min(axis=1)
        return cell, apart


def top_cells(rows: DataFrame) -> Cells:
    """Centres for cells of about ``BLOCK_ROWS`` rows, or larger ones where that would take more than ``TOP_CENTRES``."""
    large = rows.groupBy("label", "size").count().filter(F.col("count") > BLOCK_ROWS).collect()
    sizes = {(r["label"], r["size"]): r["count"] for r in large}
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("label", "size", "v").limit(SAMPLE_ROWS).toPandas()
    drawn = dict(list(sample.groupby(["label", "size"])["v"]))
    total = sum(sizes.values())
    centres, first, n = {}, {}, 0
    for key, count in sorted(sizes.items()):
        centres[key] = np.eye(1, key[1])
        if key in drawn:
            wanted = max(1, min(count // BLOCK_ROWS, TOP_CENTRES * count // total))
            unit, found = unit_length(drawn[key]), [0]
            apart = distances(unit, unit)
            for radius in RADII[1:]:
                found = cover(apart, radius, found)[:wanted]
            centres[key] = unit[found]
        first[key], n = n, n + len(centres[key])
    return Cells(centres, first)


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector of ``vectors`` (``vec_id, embedding, label``).

    Vectors with equal labels are linked when their cosine is ``cosine`` or more. ``component_id`` is the smallest id
    that can be reached over links; the vector that bears it is kept.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(
        numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(numbers, lambda x: x != 0)
    path = run_dir(spark, "vector_links")
    vectors.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(
        F.min(F.when(usable, F.struct(F.col("label").cast("bigint").alias("label"), numbers.alias("v")))).alias("row"),
    ).select("vec_id", "row.label", F.size("row.v").alias("size"), "row.v").write.parquet(f"{path}/rows")
    every = spark.read.parquet(f"{path}/rows")
    rows = every.filter("v IS NOT NULL")
    cells = top_cells(rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, apart = cells.assign(batch)
            yield pd.DataFrame({"cell": cell, "apart": apart})[cell >= 0].groupby("cell", as_index=False).agg(
                n=("apart", "size"), reach=("apart", "max"))

    measured = rows.mapInPandas(measure, "cell bigint, n bigint, reach double").groupBy("cell").agg(
        F.sum("n").alias("n"), F.max("reach").alias("reach")).toPandas()
    n_cells = sum(map(len, cells.centres.values()))
    reach, blocks = np.zeros(n_cells), np.zeros(n_cells, dtype=np.int64)
    reach[measured["cell"]], blocks[measured["cell"]] = measured["reach"], -(-measured["n"] // BLOCK_ROWS)
    start = np.cumsum(blocks) - blocks
    limit = np.sqrt(2 - 2 * cosine) + SLACK
    partners: list[np.ndarray] = []
    for key, centres in cells.centres.items():
        own = np.arange(len(centres)) + cells.first[key]
        meet = distances(centres, centres) <= limit + reach[own, None] + reach[own]
        np.fill_diagonal(meet, True)
        partners += [own[m] for m in meet]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, _ = cells.assign(batch)
            columns = batch[["label", "size", "vec_id", "v"]]
            yield columns[cell < 0].assign(x=0, y=0, own=0)
            for c in np.unique(cell[cell >= 0]):
                rows = np.flatnonzero(cell == c)
                block = start[c] + batch["draw"].to_numpy()[rows] % blocks[c]
                for other in partners[c]:
                    for met in range(start[other], start[other] + blocks[other]):
                        yield columns.iloc[rows].assign(x=np.minimum(block, met), y=np.maximum(block, met), own=block)

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        x, y = key[2:]
        part = pd.concat([part[part["own"] == x], part[part["own"] == y]]) if x != y else part
        values, n = np.stack(part["v"].to_numpy()), int((part["own"] == x).sum())
        if n == 0 or (x != y and n == len(part)):
            return pd.DataFrame({"vec_id": [], "n": [], "other": []})
        links, least = compare_blocks(values[:n], None if x == y else values[n:], cosine)
        ids = part["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "n": links, "other": ids[least]})[links > 0]

    schema = "label bigint, size int, vec_id bigint, v array<double>, x bigint, y bigint, own bigint"
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("draw")
    rows.select("label", "size", "vec_id", "v", draw).mapInPandas(deal, schema).groupBy("label", "size", "x", "y").applyInPandas(
        compare, "vec_id bigint, n bigint, other bigint").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    classes = linked_components(links.filter("vec_id != other"), "vec_id", "other").select(
        F.col("node").alias("vec_id"), "component")
    counted = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id").join(counted, "vec_id", "left").join(classes, "vec_id", "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
