"""Judge texts by their perplexity under a language model of trusted texts.

The model is an interpolated, modified Kneser-Ney model of bytes in contexts of
three. Its counts come from all trusted texts, and every four-byte string that
they have keeps its own cost, however rare it is. A text is kept while its
perplexity is not far above what trusted texts of its language have: each
language's limit is a quantile of theirs, plus a tolerance. Short texts vary
more, so every text may also cost a fixed number of bits more than its limit.

Defined results for odd rows: NULL or empty texts have no perplexity and are
not kept; NULL is a language of its own; a language without trusted texts gets
the highest limit of the others; without any trusted text all others are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_contexts import ByteModels, SparseModel, count_grams, sparse_model
from ledgerline.llm.marks import mark_keys, marked_rows
from ledgerline.operators.joins import null_safe_join
from ledgerline.operators.reuse import shared


def _discounts(found: np.ndarray) -> np.ndarray:
    """What is taken off each of the counts ``found``."""
    n = [max(1.0, float((found == k).sum())) for k in range(1, 5)]
    base = n[0] / (n[0] + 2 * n[1])
    off = np.asarray([0.0] + [min(k, max(0.05, k - (k + 1) * base * n[k] / n[k - 1])) for k in (1, 2, 3)])
    return off.astype(np.float32)[np.minimum(found, 3).astype(np.uint8)]


def kneser_ney(_: np.ndarray, found: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discount counts of 1, 2 and more by their own amounts and give what that frees to the shorter context."""
    discount = _discounts(found)
    total = np.maximum(found.sum(axis=1, keepdims=True), 1)
    freed = np.where(found.sum(axis=1, keepdims=True) > 0, discount.sum(axis=1, keepdims=True) / total, 1.0)
    return (found - discount) / total + freed * shorter


def longest_contexts(n: np.ndarray, at: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for three-byte contexts, as ``sparse_model`` asks for it."""
    discount, total = _discounts(n), np.bincount(at, n)
    freed = np.bincount(at, discount) / total
    return (n - discount) / total[at] + freed[at] * shorter, freed


def train_model(trusted: DataFrame) -> SparseModel:
    """The model of all texts in ``trusted``."""
    counted = count_grams(trusted.select("text", F.lit("trusted").alias("_all")), "_all").select("gram", "n").toPandas()
    return sparse_model("trusted", counted["gram"].to_numpy(), counted["n"].to_numpy(), kneser_ney, longest_contexts)


def with_perplexity(docs: DataFrame, model: ByteModels) -> DataFrame:
    """Add ``perplexity`` per byte; NULL for NULL and empty texts."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def perplexity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits, sizes = shipped.value.bits(texts.tolist())
            yield pd.Series(np.exp2(bits[:, 0] / np.maximum(sizes, 1)))

    return docs.withColumn("perplexity", F.when(F.length("text") > 0, perplexity("text")))


def with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``ids``, found without sending most texts over the network.

    Marks of the ids let through all of them and few others. Marks of those others tell which rows are certain;
    only the rest is joined.
    """
    key = F.xxhash64("doc_id")
    marks = mark_keys(ids.select(key))
    others = marked_rows(texts.select("doc_id"), key, marks).join(ids, "doc_id", "left_anti")
    doubtful = mark_keys(others.select(key))
    maybe = marked_rows(texts, key, marks)
    return marked_rows(maybe, key, ~doubtful).union(
        marked_rows(maybe, key, doubtful).join(ids, "doc_id", "left_semi"))


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, tolerance: float = 0.05, spare_bits: float = 40,
) -> DataFrame:
    """``doc_id, lang, perplexity, most_perplexity, kept`` for every document.

    ``trusted_ids`` has the ``doc_id`` of trusted documents. A language's limit
    is the ``quantile`` of its trusted texts' perplexity, times ``1 + tolerance``; ``spare_bits`` are spread over a text's bytes.
    """
    ids = trusted_ids.select("doc_id").distinct()
    model = train_model(with_ids(docs.select("doc_id", "text"), ids))
    measured = docs.select("doc_id", "lang", "text", F.octet_length("text").alias("n_bytes"))
    scored = shared(with_perplexity(measured, model).drop("text"))
    limits = scored.join(ids, "doc_id", "left_semi").groupBy("lang").agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * (1 + tolerance)).alias("most_perplexity"))
    highest = limits.agg(F.max("most_perplexity")).first()[0]
    limit = F.coalesce("most_perplexity", F.lit(float("inf") if highest is None else highest))
    limit = limit * F.pow(F.lit(2.0), spare_bits / F.greatest("n_bytes", F.lit(1)))
    return null_safe_join(scored, limits, ["lang"], "left").select(
        "doc_id", "lang", "perplexity", limit.alias("most_perplexity"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"),
    )
