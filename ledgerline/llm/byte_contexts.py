"""Byte models compiled to tables: the cost in bits of each next byte after each known context.

A model gives a probability for every byte after any context of up to three
bytes. ``compile_models`` writes down those of all contexts that occur, so that
scoring a text needs two array look-ups per byte, whatever the model. Contexts
that were never seen use the longest shorter one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes before the start of a text.
START = b"\n\n\n"
#: Costs are stored in these parts of a bit.
UNIT = 1024


def _grams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte strings that end at each byte of the texts, as numbers, and where each text begins."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = np.frombuffer(b"".join(START + r for r in raw), dtype=np.uint8).astype(np.uint32)
    if len(joined) < 4:
        return np.zeros(0, dtype=np.uint32), np.zeros(len(raw), dtype=np.int64)
    grams = (joined[:-3] << 24) | (joined[1:-2] << 16) | (joined[2:-1] << 8) | joined[3:]
    sizes = np.asarray([len(r) for r in raw])
    starts = np.cumsum(sizes + 3) - sizes - 3
    own = np.ones(len(grams), dtype=bool)  # not those that end in the bytes put before a text
    for k in range(3):
        at = starts[1:] - 1 - k
        own[at[at >= 0]] = False
    return grams[own], np.cumsum(sizes) - sizes


def count_grams(docs: DataFrame, group: str) -> DataFrame:
    """``grp, gram, n``: how often each four-byte string occurs in the texts of each group."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby(group):
                grams, n = np.unique(_grams(rows["text"].tolist())[0], return_counts=True)
                yield pd.DataFrame({"grp": name, "gram": grams.astype(np.int64), "n": n})

    counted = docs.select(F.col(group).cast("string").alias(group), "text").mapInPandas(
        count, "grp string, gram bigint, n bigint")
    return counted.groupBy("grp", "gram").agg(F.sum("n").alias("n"))


@dataclass
class ByteModels:
    """Compiled models. ``node`` maps three bytes to a context, ``cost[context, byte, model]`` is in ``1/UNIT`` bits."""

    names: list[str]
    context: np.ndarray  # of the longest kind that occur, sorted
    cost: np.ndarray
    shorter: np.ndarray  # context number for each two bytes

    def __post_init__(self) -> None:
        self.node: np.ndarray | None = None

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each four-byte string under each model, in ``1/UNIT`` bits."""
        if self.node is None:
            self.node = np.tile(self.shorter, 256)
            self.node[self.context] = np.arange(len(self.context), dtype=np.uint32)
        return self.cost.reshape(-1, len(self.names))[self.node[grams >> 8].astype(np.int64) * 256 + (grams & 255)]

    def bits(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Code length of each text under each model, in bits, and the texts' sizes in bytes."""
        total = np.zeros((len(texts), len(self.names)))
        sizes = np.asarray([len((t or "").encode("utf-8", "surrogatepass")) for t in texts])
        first = 0
        while first < len(texts):  # a few MB at a time
            last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), 1 << 21)))
            grams, starts = _grams(texts[first:last])
            full = np.flatnonzero(sizes[first:last] > 0)
            if len(full):
                total[first + full] = np.add.reduceat(self.costs(grams), starts[full], axis=0, dtype=np.int64) / UNIT
            first = last
        return total, sizes


#: Probabilities of each byte after the contexts of one length, from how often it follows them, after how many different
#: bytes before the context it does (for the longest contexts: how often again), and its probability one byte shorter.
Estimate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def in_units(probabilities: np.ndarray) -> np.ndarray:
    bits = -np.log2(np.maximum(probabilities, 1e-12))
    return np.minimum(np.rint(bits * UNIT), 65_535).astype(np.uint16)


def compile_models(counts: dict[str, tuple[np.ndarray, np.ndarray]], estimate: Estimate, most_contexts: int) -> ByteModels:
    """Models from ``{name: (grams, n)}``; at most ``most_contexts`` three-byte contexts, the commonest, have a row."""
    names = sorted(counts)
    every = np.concatenate([np.asarray(counts[k][0], dtype=np.int64) for k in names])
    weight = np.concatenate([np.asarray(counts[k][1], dtype=np.float64) for k in names])
    contexts, at = np.unique(every >> 8, return_inverse=True)
    if len(contexts) > most_contexts:
        common = np.argsort(-np.bincount(at, weights=weight), kind="stable")[:most_contexts]
        contexts = np.sort(contexts[common])
    pairs = np.unique(every >> 8 & 0xFFFF)
    costs = []
    for name in names:
        grams, n = (np.asarray(x, dtype=np.int64) for x in counts[name])
        below = np.full((1, 256), 1 / 256, dtype=np.float32)
        rows = np.zeros(1, dtype=np.int64)
        for order, kept in ((0, np.zeros(1, dtype=np.int64)), (1, np.arange(256)), (2, pairs), (3, contexts)):
            mask = (1 << 8 * order) - 1
            place = np.searchsorted(kept, grams >> 8 & mask)
            place[place == len(kept)] = 0
            known = kept[place] == (grams >> 8 & mask)
            table = np.bincount(place[known] * 256 + (grams[known] & 255), n[known], len(kept) * 256)
            table = table.astype(np.float32).reshape(-1, 256)
            if order < 3:
                longer = np.unique(grams & ((mask << 16) | 0xFFFF))
                place = np.minimum(np.searchsorted(kept, longer >> 8 & mask), len(kept) - 1)
                before = np.bincount(place * 256 + (longer & 255), None, len(kept) * 256)
                before = before.astype(np.float32).reshape(-1, 256)
            else:
                before = table
            parent = below[np.searchsorted(rows, kept & (mask >> 8))] if order else below
            below, rows = estimate(table, before, parent).astype(np.float32), kept
            if order == 2:
                two = below
        costs.append(np.concatenate([in_units(below), in_units(two)]))
    shorter = np.zeros(1 << 16, dtype=np.uint32)
    one = len(contexts)
    # two bytes that never occur together as a context: the row of the commonest end byte stands for the shorter context
    ends = {int(p) & 255: i for i, p in reversed(list(enumerate(pairs)))}
    shorter[:] = np.asarray([one + ends.get(b & 255, 0) for b in range(1 << 16)], dtype=np.uint32)
    shorter[pairs] = one + np.arange(len(pairs), dtype=np.uint32)
    return ByteModels(names, contexts, np.stack(costs, axis=-1), shorter)


@dataclass
class SparseModel(ByteModels):
    """A model with a cost for each counted four-byte string; ``cost`` and ``shorter`` serve all others.

    A byte that was never seen after its three-byte context costs what it does after two bytes, and the context's
    ``escape`` on top. Both lists of keys are sorted and end in a number that no string has.
    """

    gram: np.ndarray
    gram_cost: np.ndarray
    longest: np.ndarray
    escape: np.ndarray

    def after_two(self, grams: np.ndarray) -> np.ndarray:
        """Cost of the last byte after the two before it."""
        row = self.shorter[grams >> 8 & 0xFFFF].astype(np.int64)
        return self.cost.reshape(-1)[row * 256 + (grams & 255)].astype(np.int64)

    def distinct_costs(self, grams: np.ndarray) -> np.ndarray:
        """As ``costs``, for different strings in order."""
        place = np.searchsorted(self.longest, grams >> 8)
        unseen = self.after_two(grams) + np.where(self.longest[place] == grams >> 8, self.escape[place], 0)
        place = np.searchsorted(self.gram, grams)
        return np.where(self.gram[place] == grams, self.gram_cost[place], unseen)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(grams, return_inverse=True)
        return self.distinct_costs(distinct.astype(np.int64))[at][:, None]


#: From the counts of the strings, the number of each one's three-byte context and its last byte's probability after two
#: bytes: its probability after three, and by what each context multiplies that after two bytes for those it has not seen.
LongestContexts = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def sparse_model(name: str, gram: np.ndarray, n: np.ndarray, estimate: Estimate, longest_contexts: LongestContexts) -> SparseModel:
    """The model of texts in which the four-byte strings ``gram`` occur ``n`` times each."""
    order = np.argsort(gram)
    gram, n = np.asarray(gram, dtype=np.int64)[order], np.asarray(n, dtype=np.int64)[order]
    short = compile_models({name: (gram, n)}, estimate, 1)  # only its costs after two bytes are used
    longest, at = np.unique(gram >> 8, return_inverse=True)
    model = SparseModel(
        short.names, short.context, short.cost, short.shorter, np.append(gram, 1 << 32), np.zeros(0), np.append(longest, 1 << 24),
        np.zeros(0))
    seen, factor = longest_contexts(n, at, np.exp2(-model.after_two(gram) / UNIT))
    model.gram_cost = np.append(in_units(seen), np.uint16(0))
    model.escape = np.append(np.rint(-np.log2(np.maximum(factor, 1e-12)) * UNIT).astype(np.int32), np.int32(0))
    return model
