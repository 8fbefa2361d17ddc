"""Heuristic quality rules over whole texts, as one Spark projection.

``text_measures`` counts words, symbols, stop words and lines with built-in
functions; ``apply_rules`` compiles a threshold table into one boolean
expression, so that a rule can be added or changed without touching code.

Defined results for odd rows: a NULL or blank text has zero of everything and
fails the length rule; repeated rows are judged alike; other columns pass
through, except those that have the name of a measure, which are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Very common function words of English, German, French and Spanish.
STOP_WORDS = tuple(
    "the of and to in is that it for was with as by on at be this are from or an "
    "der die das und ist ein eine nicht mit von zu den auf für im "
    "le la les des et est un une du en que pour dans il "
    "el los las y es del que por con para se una".split()
)


@dataclass(frozen=True)
class Threshold:
    """Accept a text while ``numerator / denominator`` lies within ``[low, high]``; a zero denominator passes."""

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None

    def passes(self, count: Callable[[str], Column] = F.col) -> Column:
        value = count(self.numerator).cast("double")
        if self.denominator is not None:
            value = F.try_divide(value, count(self.denominator).cast("double"))
        checks = F.lit(True)
        if self.low is not None:
            checks = checks & (value >= self.low)
        if self.high is not None:
            checks = checks & (value <= self.high)
        return F.coalesce(checks, F.lit(True))


#: Limits for prose. Ratios per word or per line, so that they hold for any length.
PROSE_THRESHOLDS = (
    Threshold("words", "n_words", low=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", high=0.5),
    Threshold("word_length", "word_chars", "n_words", low=2.5, high=14.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Threshold("stop_words_per_word", "n_stop_words", "n_words", low=0.05),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", high=0.6),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: str = "text") -> Column:
    """The words of a text: runs of characters between white space. None for NULL."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        """Sort the windows by hash, keep those equal to a neighbour, and add up the words they cover."""
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"],
        )))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            places, start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


#: What ``text_measures`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def _measures(text: str, stop_words: Sequence[str]) -> Column:
    """All ``MEASURES`` of a text as one struct."""
    body = F.coalesce(F.col(text), F.lit(""))
    cases = [form for w in stop_words for form in {w, w.capitalize()}]
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(NOT_SPACE))

    def counts(w: Column, x: Column) -> Column:
        found = (
            F.size(w), F.length(F.array_join(w, "")), F.regexp_count(body, F.lit(SYMBOLS)),
            F.size(F.filter(w, lambda y: y.isin(cases))), F.size(x), F.size(x) - F.size(F.array_distinct(x)),
            _repeated_words(w),
        )
        return F.struct(*[c.cast("bigint").alias(n) for n, c in zip(MEASURES, found, strict=True)])

    return _let(words_of(text), lambda w: _let(lines, lambda x: counts(w, x)))


def text_measures(docs: DataFrame, text: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add the counts that rules refer to, all ``bigint``.

    ``n_words`` words between white space, ``word_chars`` their code points,
    ``n_symbols`` characters of ``SYMBOLS``, ``n_stop_words``, ``n_lines``
    lines that hold a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` words in three-word windows found twice or more.
    """
    measured = docs.withColumn("_measures", _measures(text, stop_words))
    return measured.withColumns({n: F.col("_measures")[n] for n in MEASURES}).drop("_measures")


def apply_rules(measured: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS) -> DataFrame:
    """Add ``kept`` and ``failed_rules`` (names of the thresholds that a text misses)."""
    failed = F.array_compact(F.array(*[F.when(~t.passes(), F.lit(t.name)) for t in thresholds]))
    return measured.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)


def keep_good_texts(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS, stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The documents that pass all thresholds. The filter measures each text once, for all rules together."""

    def good(measures: Column) -> Column:
        return reduce(and_, [t.passes(lambda name: measures[name]) for t in thresholds], F.lit(True))

    return docs.filter(_let(_measures("text", stop_words), good))
