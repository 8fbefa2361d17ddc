"""The best documents for each query text, ranked by the words that they share.

Every block of documents gets an index: for each word that some query asks for, the
documents that hold it and what it adds to their score there (a posting list), with a
table that finds the largest entry of any stretch of a list at once. A search starts
with all documents of the block as one interval. The sum of the largest entries of the
query's words bounds the score of every document in an interval. Intervals with the
highest bounds come first; each is split at the document with the largest entry, which
is scored. Short intervals are scored as a whole. The search ends when no bound reaches
the scores already found, so the result is exact.

Scores: a word's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for ``N`` documents
with words of which ``df`` hold it. A document with ``n`` words, of ``L`` in all documents,
where it occurs ``tf`` times, gets ``weight * (10^9 tf // (1000 tf + 20 m))`` with
``m = 50 + 50 n N // L``. Words are runs of ASCII letters and digits and of all characters
beyond ASCII, with A to Z in lower case.

Defined results for odd rows: a NULL text has no words; each row of the documents is ranked
by itself, even if ids repeat; queries that share an id are one query with the words of all;
documents without an id are ranked too, the lowest among equals. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_pieces import text_pieces
from ledgerline.session import run_dir

#: For ``bytes.translate``: A to Z become a to z, other ASCII characters than letters and digits become spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries that are searched at a time, and postings of one block's index.
SLICE_QUERIES, BLOCK_POSTINGS = 4_096, 1_000_000
#: Intervals of so many documents are scored as a whole; so many intervals are split at a time.
SHORT, SPLITS = 64, 64


def count_words(text: str | None) -> Counter[bytes]:
    """How often each word stands in ``text``."""
    found: Counter[bytes] = Counter()
    for piece in text_pieces((text or "").encode().translate(WORD_BYTES)):
        found.update(piece.split())
    return found


class BlockIndex:
    """Posting lists of a block of documents, one after the other, with a table of largest entries."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, gain: np.ndarray, n_docs: int) -> None:
        order = np.lexsort((doc, term))
        self.doc, self.gain, self.n_docs = doc[order], gain[order], n_docs
        self.key = term[order].astype(np.int64) * n_docs + self.doc
        self.largest = [np.arange(len(order), dtype=np.int32)]
        while (1 << len(self.largest)) <= min(len(order), n_docs):
            below, width = self.largest[-1], 1 << len(self.largest) - 1
            a, b = below[:-width], below[width:]
            self.largest.append(np.where(self.gain[a] >= self.gain[b], a, b))

    def largest_entry(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the largest entry between ``start`` and ``end`` of each stretch; -1 for an empty one."""
        found = np.full(start.shape, -1, dtype=np.int64)
        level = np.frexp(np.maximum(end - start, 0))[1] - 1
        for k in np.unique(level[level >= 0]):
            at = level == k
            a, b = self.largest[k][start[at]], self.largest[k][end[at] - (1 << k)]
            found[at] = np.where(self.gain[a] >= self.gain[b], a, b)
        return found

    def scores(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that have entries in the given stretches of lists, and the sums of these."""
        start, length = start.ravel(), (end - start).ravel()
        first = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(start - first, length)
        docs, place = np.unique(self.doc[at], return_inverse=True)
        total = np.zeros(len(docs), dtype=np.int64)
        np.add.at(total, place, self.gain[at])
        return docs, total

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best for ``terms``, and their scores; all below ``least`` may be missing."""
        low, high = np.zeros(1, dtype=np.int64), np.full(1, self.n_docs)
        base = terms[:, None] * self.n_docs
        start, end = np.searchsorted(self.key, base + low), np.searchsorted(self.key, base + high)
        found_docs, found_scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        top = np.zeros(0, dtype=np.int64)

        def take(docs: np.ndarray, scores: np.ndarray) -> None:
            nonlocal top, least
            found_docs.append(docs)
            found_scores.append(scores)
            top = np.concatenate([top, scores])
            if len(top) >= k:
                top = np.partition(top, -k)[-k:]
                least = max(least, int(top.min()))

        best = self.largest_entry(start, end)
        entry = np.where(best >= 0, self.gain[best], 0)
        bound = entry.sum(axis=0)
        while True:
            some = (bound >= max(least, 1)) & (low < high)
            low, high, bound, start, end, best, entry = (x[..., some] for x in (low, high, bound, start, end, best, entry))
            if not len(low):
                break
            now = np.argpartition(-bound, SPLITS)[:SPLITS] if len(bound) > SPLITS else np.arange(len(bound))
            later = np.ones(len(bound), dtype=bool)
            later[now] = False
            short = now[high[now] - low[now] <= SHORT]
            if len(short):
                take(*self.scores(start[:, short], end[:, short]))
            long = now[high[now] - low[now] > SHORT]
            if len(long):
                split = self.doc[best[entry[:, long].argmax(axis=0), long]].astype(np.int64)
                here = np.searchsorted(self.key, base + split)
                after = np.searchsorted(self.key, base + split + 1)
                take(*self.scores(here, after))
                new_start, new_end = np.hstack([start[:, long], after]), np.hstack([here, end[:, long]])
                new_best = self.largest_entry(new_start, new_end)
                new_entry = np.where(new_best >= 0, self.gain[new_best], 0)
                low = np.concatenate([low[later], low[long], split + 1])
                high = np.concatenate([high[later], split, high[long]])
                bound = np.concatenate([bound[later], new_entry.sum(axis=0)])
                start, end = np.hstack([start[:, later], new_start]), np.hstack([end[:, later], new_end])
                best, entry = np.hstack([best[:, later], new_best]), np.hstack([entry[:, later], new_entry])
            else:
                low, high, bound, start, end, best, entry = (
                    x[..., later] for x in (low, high, bound, start, end, best, entry))
        docs, scores = np.concatenate(found_docs), np.concatenate(found_scores)
        good = scores >= max(least, 1)
        return docs[good], scores[good]


def _search_slice(docs: DataFrame, queries: dict, k: int, folder: str) -> DataFrame:
    """The ``k`` best documents for each of ``queries`` (words by query id)."""
    spark = docs.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}

    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, terms, times = [], [], []
            for text in batch["text"]:
                words = count_words(text)
                shared = sorted(number[w] for w in words.keys() & number.keys())
                n.append(words.total())
                terms.append(shared)
                times.append([words[names[t]] for t in shared])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": n, "terms": terms, "times": times})

    names = list(number)
    docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        postings, "doc_id string, n bigint, terms array<int>, times array<bigint>").withColumn(
        "doc_id", F.col("doc_id").cast("bigint")).write.parquet(f"{folder}/postings")
    stored = spark.read.parquet(f"{folder}/postings")
    n_docs, n_words = stored.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(number), dtype=np.int64)
    for term, df in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = {item: np.array(sorted(number[w] for w in words), dtype=np.int64) for item, words in queries.items()}

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["terms"].map(len).cumsum() // BLOCK_POSTINGS
            for _, block in batch.groupby(size, sort=False):
                yield block

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = dict.fromkeys(asked, 0)
        for block in blocks(batches):
            length = block["terms"].map(len).to_numpy()
            term, tf = np.concatenate(block["terms"].to_numpy()), np.concatenate(block["times"].to_numpy())
            doc = np.repeat(np.arange(len(block), dtype=np.int32), length)
            m = np.repeat(50 + 50 * block["n"].to_numpy() * n_docs // max(n_words, 1), length)
            index = BlockIndex(term, doc, weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m)), len(block))
            ids = block["doc_id"]
            for item, terms in asked.items():
                docs, scores = index.search(terms, k, least[item])
                if len(scores) >= k:
                    least[item] = max(least[item], int(np.partition(scores, -k)[-k]))
                yield pd.DataFrame({"item": item, "doc_id": ids.iloc[docs].astype("Int64"), "score": scores})

    return stored.filter("n > 0").mapInPandas(search, "item int, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of ``docs`` with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; equal scores go by ``doc_id``.
    Queries are taken in slices of ``SLICE_QUERIES``, so that their words fit every task.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical_search")
    numbered = queries.select("item_id").distinct().select(
        "item_id", F.row_number().over(Window.orderBy("item_id")).alias("item"))
    numbered.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    texts = queries.join(items, queries["item_id"].eqNullSafe(items["item_id"])).select("item", "text")
    found = None
    for number in range(math.ceil(items.count() / SLICE_QUERIES)):
        part = texts.filter((F.col("item") - 1).between(number * SLICE_QUERIES, (number + 1) * SLICE_QUERIES - 1))
        words: dict[int, set] = {}
        for item, text in part.toLocalIterator():
            words.setdefault(item, set()).update(count_words(text))
        best = _search_slice(docs, words, k, f"{folder}/{number}")
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], "item int, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(items, "item").select("item_id", "rank", "doc_id", "score")
