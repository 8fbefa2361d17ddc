"""Identify the language of whole texts by prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes predicts the
next byte. A byte that a context has not seen costs an escape, and the shorter
context decides among the bytes that are left. The statistics are frozen after
training, so every code length is exact and known beforehand; the language
whose tree codes a text in the fewest bits is its language.

Defined results for odd rows: a text that is NULL or has no letter is ``und``
with score 0; repeated rows get the same answer; ties go to the first name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_contexts import ByteModels, SparseModel, count_grams, sparse_model

UNKNOWN = "und"


def escape_estimate(seen: np.ndarray, _: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Escape with probability distinct / (total + distinct); the shorter context then shares it among unseen bytes."""
    total = seen.sum(axis=1, keepdims=True)
    distinct = (seen > 0).sum(axis=1, keepdims=True)
    rest = np.where(seen > 0, 0.0, shorter)
    left = rest.sum(axis=1, keepdims=True)
    escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
    escaped = np.where(left > 0, escape * rest / np.maximum(left, 1e-300), 0.0)
    return np.where(seen > 0, seen / np.maximum(total + distinct, 1), escaped)


def longest_contexts(n: np.ndarray, at: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for three-byte contexts, as ``sparse_model`` asks for it."""
    distinct, total = np.bincount(at), np.bincount(at, n) + np.bincount(at)
    left = np.maximum(1 - np.bincount(at, shorter), 1e-6)
    return n / total[at], distinct / total / left


@dataclass
class LanguageTrees(ByteModels):
    """One context tree for each language, with every context that it has seen."""

    trees: list[SparseModel]

    def costs(self, grams: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(grams, return_inverse=True)
        return np.stack([tree.distinct_costs(distinct.astype(np.int64)) for tree in self.trees], axis=-1)[at]


def train_languages(labelled: DataFrame, docs_per_language: int = 2_000) -> LanguageTrees:
    """Context trees from ``text`` and ``lang``.

    About ``docs_per_language`` different texts of each language are used, or all where there are fewer, chosen
    by a hash of the text; NULLs in either column are left out.
    """
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    key = F.xxhash64("text")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(key, 0.02).alias("n")).collect()}
    trees = []
    if sizes:
        # the count of different texts may be a few per cent off
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, 1.1 * docs_per_language / max(n, 1))])
        draw = F.pmod(key, F.lit(1 << 30)) / float(1 << 30)
        counted = count_grams(rows.filter(draw < share[F.col("lang")]).distinct(), "lang").toPandas()
        trees = [sparse_model(name, part["gram"].to_numpy(), part["n"].to_numpy(), escape_estimate, longest_contexts)
                 for name, part in counted.groupby("grp")]
    trees = trees or [sparse_model(UNKNOWN, np.zeros(0), np.zeros(0), escape_estimate, longest_contexts)]
    none = np.zeros(0)
    return LanguageTrees([name for tree in trees for name in tree.names], none, none, none, trees)


def predict_languages(docs: DataFrame, models: ByteModels) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language if all were equally likely before."""
    shipped = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shipped.value
        for texts in batches:
            bits, _ = known.bits(texts.tolist())
            more = bits - bits.min(axis=1, keepdims=True)
            score = 1 / np.exp2(-np.minimum(more, 1_000)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": [known.names[i] for i in bits.argmin(axis=1)], "score": score})

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = docs.withColumn("_guess", predict("text"))
    return guess.withColumns({
        "lang_pred": F.when(readable, F.col("_guess.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(readable, F.col("_guess.score")).otherwise(0.0),
    }).drop("_guess")
