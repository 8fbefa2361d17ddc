"""Spelling variants: words that differ by one letter, and the common form that each rare one stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. They are found by pairs of letters (bigrams) instead of comparing all words.
Bigrams are ordered from rare to common. A word's prefix is its three rarest
bigrams; its pivots are the two rarest of these that do not overlap. One changed
letter spoils at most one pivot, so the other one stands in the prefix of the near
word, at the same distance from the start or from the end, with the letters on that
side unchanged. The change lies on the other side, in one of its halves, so the
other half is unchanged too. Words meet only if all of that agrees; then they are
compared letter by letter.

Defined results for odd rows: a NULL text has no words, and NULL words or counts are
left out; repeated rows count again. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.text_pieces import LOWER_CASE, text_pieces
from ledgerline.session import run_dir

LATIN_RUN = re.compile("[a-zÀ-ÿ]+")
#: Each task that prepares keys takes about so many words.
TASK_WORDS = 20_000
#: Different words of documents are handed on in batches of about this size.
BATCH_WORDS = 100_000
#: Shorter words have no two bigrams that do not overlap in every prefix.
LEAST_LETTERS = 5


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: the different runs of Latin letters in each row of ``docs``, with A to Z in lower case.

    ``doc_id`` is returned as text.
    """

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, word, n = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found: Counter[str] = Counter()
                for piece in text_pieces(text.encode().translate(LOWER_CASE)):
                    found.update(LATIN_RUN.findall(piece.decode()))
                owner += [doc_id] * len(found)
                word += found
                n += found.values()
                if len(word) > BATCH_WORDS:
                    yield pd.DataFrame({"doc_id": owner, "word": word, "n": n})
                    owner, word, n = [], [], []
            if word:
                yield pd.DataFrame({"doc_id": owner, "word": word, "n": n})

    return docs.filter("text IS NOT NULL").select(F.col("doc_id").cast("string"), "text").mapInPandas(
        words, "doc_id string, word string, n bigint")


def common_words(words: DataFrame, times: int = 3) -> DataFrame:
    """``word, n`` of the words with five letters or more that occur at least ``times`` times in ``words`` (``word, n``)."""
    return words.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= times)


def prefix_and_pivots(word: str, common: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where a word's rarest bigrams start (three, and all that are equal to the last), and those of its two pivots."""
    grams = [(common[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(grams)[2]
    prefix = [i for i, gram in enumerate(grams) if gram <= last]
    cheapest, pair, cost = prefix[0], (0, 0), float("inf")
    ended = 0  # the bigrams before this one in the prefix end before the present one starts
    for i in prefix:
        while prefix[ended] <= i - 2:
            if grams[prefix[ended]] < grams[cheapest]:
                cheapest = prefix[ended]
            ended += 1
        if ended and grams[cheapest][0] + grams[i][0] < cost:
            pair, cost = (cheapest, i), grams[cheapest][0] + grams[i][0]
    return prefix, pair


def _halves(side: str, kept: str, rest: str, size: int) -> Iterator[str]:
    """Keys for ``kept`` and one half of ``rest``, which is compared with a text of ``size`` letters."""
    half = size // 2
    yield f"{side}{size}<{kept}|{rest[:half]}"
    if half:
        yield f"{side}{size}>{kept}|{rest[len(rest) - (size - half):]}"


def meeting_keys(word: str, common: dict[str, int]) -> tuple[set[str], set[str]]:
    """Keys of a word's pivots and of its prefix: of two near words, one has a pivot key that is a prefix key of the other."""
    prefix, (first, second) = prefix_and_pivots(word, common)
    sides = (("L", word[:first + 2], word[first + 2:]), ("R", word[second:], word[:second]))
    pivots = {key for side, kept, rest in sides for size in range(max(len(rest) - 1, 0), len(rest) + 2)
              for key in _halves(side, kept, rest, size)}
    offered = {key for i in prefix for side, kept, rest in (("L", word[:i + 2], word[i + 2:]), ("R", word[i:], word[:i]))
               for key in _halves(side, kept, rest, len(rest))}
    return pivots, offered


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word, near, near_n`` for each word of ``words`` (``word, n``) and each one near it; ``folder`` takes what is stored."""
    spark = words.sparkSession
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    common = {r["gram"]: r["count"] for r in words.select(gram.alias("gram")).groupBy("gram").count().collect()}

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, key, pivot = [], [], []
            for i, word in enumerate(batch["word"]):
                for is_pivot, found in zip((True, False), meeting_keys(word, common), strict=True):
                    key += [xxh3_64_intdigest(k) for k in found]
                    row += [i] * len(found)
                    pivot += [is_pivot] * len(found)
            yield batch.iloc[row].assign(key=np.array(key, dtype=np.uint64).view(np.int64), pivot=pivot)

    tasks = words.count() // TASK_WORDS + 1
    words.repartition(tasks, "word").mapInPandas(keys, "word string, n bigint, key bigint, pivot boolean").write.parquet(f"{folder}/keys")
    stored = spark.read.parquet(f"{folder}/keys")
    asked = stored.filter("pivot").select("key", F.struct("word", "n").alias("a"))
    offered = stored.filter("NOT pivot").select("key", F.struct("word", "n").alias("b"))
    close = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = asked.join(offered, "key").filter(close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.distinct().select(ends.alias("e")).select(
        F.col("e.a.word").alias("word"), F.col("e.b.word").alias("near"), F.col("e.b.n").alias("near_n"))


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word, root`` for each row of ``forms`` (``word, form``): the end of the chain of forms.

    Each round doubles the length of the chain that has been followed. Counts at least double from a word
    to its form, so chains are short.
    """
    spark = forms.sparkSession
    roots, number = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while True:
        roots.write.parquet(f"{folder}/roots_{number}")
        roots = spark.read.parquet(f"{folder}/roots_{number}")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        number += 1


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (``word, n``: different words and how often they occur) with the form it stands for.

    ``form`` is the commonest near word (ties: the first in code-point order) if it occurs at least twice as often,
    ``root`` the last form of the chain, or the word itself; ``n_near`` counts near words. Words of fewer than five
    letters are left out.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    words.filter((F.length("word") >= LEAST_LETTERS) & F.col("n").isNotNull()).select("word", "n").write.parquet(
        f"{folder}/words")
    stored = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(stored, folder).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= 2 * F.col("n")
    stored.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = follow_forms(forms.filter("form IS NOT NULL"), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
