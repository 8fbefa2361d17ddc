"""Mix sources to target weights by repeating or thinning whole documents.

Token totals per source give each source a repetition rate. A document is
emitted ``floor(rate)`` times, plus once more when its hash-seeded draw falls
below the fraction of the rate. Draws are spread evenly over documents of
similar size, so a source's total stays near its target even when a few long
documents hold much of it. The draws depend on the rows alone: reruns agree.

Defined results for odd rows: NULL is a source of its own and comes last;
empty documents are emitted like others and take nothing; repeated rows are
separate documents; a source without any token has target and rate 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import words_of
from ledgerline.operators.joins import null_safe_join

#: Documents of one source that are ordered by size together; larger sources are split.
GROUP_ROWS = 5_000


def word_count(text: str = "text"):
    """Number of words between white space; 0 for NULL."""
    return F.size(words_of(text)).cast("bigint")


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """Per source: ``source_size``, ``source_docs``, ``target``.

    Sources in code-point order (NULL last) take ``weights`` in turn and share
    ``share`` times the total size. No target exceeds ``most`` times the
    source's size; what is cut off is shared again by weight. That is a water
    level: sources sorted by limit per weight are full up to the level, and
    all others get level times weight. The windows run over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = totals.withColumn("_w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumns({
        "_limit": most * F.col("source_size"), "_full_at": most * F.col("source_size") / F.col("_w"),
    })
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    all_rows = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
    levels = limits.withColumn("_level", level / F.sum("_w").over(onward))
    reached = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(all_rows)
    water = F.coalesce(reached["_level"], F.lit(float("inf")))
    return levels.withColumn("target", F.least("_limit", water * F.col("_w"))).select(
        "source", "source_size", "source_docs", "target")


def with_copies(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id``, ``source`` and ``size``."""
    docs = docs.drop("source_size", "source_docs", "target", "copies")
    targets = source_targets(docs.select("source", "size"), weights, share, most)
    joined = null_safe_join(docs, targets, ["source"], "left")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    groups = F.ceil(F.col("source_docs") / GROUP_ROWS)
    spread = joined.withColumns({
        "_rate": rate, "_group": F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups),
    })
    order = Window.partitionBy("source", "_group").orderBy(F.desc("size"), "doc_id")
    offset = F.pmod(F.xxhash64("source", "_group", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
    fraction = F.col("_rate") - F.floor("_rate")
    place = offset + F.row_number().over(order) * fraction
    draw = place - F.floor(place)
    return spread.withColumn(
        "copies", (F.floor("_rate") + F.when(draw < fraction, 1).otherwise(0)).cast("int"),
    ).drop("_rate", "_group", "source_docs")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed collection: every document as often as its copies say, with its own columns."""
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", word_count().alias("size"))
    copies = with_copies(rows, **settings).filter("copies > 0")
    return copies.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
