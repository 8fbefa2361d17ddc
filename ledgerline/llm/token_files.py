"""Store token ids compactly in files and read them back.

Ids are packed with Simple-8b: each 64-bit word has a 4-bit selector and 60
bits that hold as many equally wide ids as fit. A number that needs more than
60 bits is escaped: a word with selector 15, then the number itself. Both
directions work on whole arrays. A file row is a block of documents with their
lengths, so a reader can go straight to any document.

Documents are stored in ascending ``doc_id`` order (NULL first), repeated ids
next to each other. A NULL or empty text has just the end id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.encoding import TextEncoder

BLOCKS = "part int, start bigint, doc_ids array<bigint>, lengths array<int>, n_ids bigint, words binary"
#: Ids per word, by selector; the last selector is the escape.
COUNTS = np.asarray([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
ESCAPE = 15
#: No word reaches over a multiple of so many values, so that many stretches can be packed side by side.
SECTION = 4_096


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each number needs."""
    if len(values) and int(values.max()) >> 53:  # more than a float can tell apart
        high = values >> np.uint64(32)
        return np.where(high > 0, _bits(high) + 32, _bits(values & np.uint64(0xFFFFFFFF))).astype(np.uint8)
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Where words start if the one at ``i`` takes ``counts[i]`` values; a new word starts every ``SECTION`` values."""
    n = len(counts)
    at = np.arange(0, n, SECTION)
    ends = np.minimum(at + SECTION, n)
    found = []
    while len(at):  # one step of all sections at once
        found.append(at)
        at = at + counts[at]
        going = at < ends
        at, ends = at[going], ends[going]
    return np.sort(np.concatenate(found))


def pack_ids(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of non-negative integers below 2**64."""
    values = np.asarray(values)
    n = len(values)
    if not n:
        return np.zeros(0, dtype=np.uint64)
    bits = _bits(values)
    selector = np.full(n, 13, dtype=np.uint8)
    left = np.minimum(SECTION - np.arange(n) % SECTION, n - np.arange(n)).astype(np.int16)  # values in this section
    widest = bits.copy()  # of as many values from here on as have been looked at
    seen = 1
    for s in range(12, -1, -1):
        count = int(COUNTS[s])
        while seen < count and seen < n:
            np.maximum(widest[: n - seen], bits[seen:], out=widest[: n - seen])
            seen += 1
        fits = (widest <= 60 // count) & (left >= count)
        if not fits.any():
            break
        selector[fits] = s
    selector[bits > 60] = ESCAPE
    at = _word_starts(COUNTS[selector])
    kind = selector[at]
    words = kind.astype(np.uint64) << np.uint64(60)
    for s in np.unique(kind):
        if s == ESCAPE:
            continue
        mine = np.flatnonzero(kind == s)
        first, packed = at[mine], np.zeros(len(mine), dtype=np.uint64)
        for k in range(int(COUNTS[s])):
            packed |= values[first + k].astype(np.uint64) << np.uint64(k * (60 // int(COUNTS[s])))
        words[mine] |= packed
    escaped = np.flatnonzero(kind == ESCAPE)
    return np.insert(words, escaped + 1, values[at[escaped]]) if len(escaped) else words


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The integers that ``pack_ids`` packed."""
    words = np.asarray(words, dtype=np.uint64)
    kind = (words >> np.uint64(60)).astype(np.uint8)
    maybe = np.flatnonzero(kind == ESCAPE)
    raw = np.zeros(0, dtype=np.int64)
    if len(maybe):  # the word after an escape is a number, whatever its first bits say
        found, last = [], -2
        for i in maybe.tolist():
            if i != last + 1:
                found.append(i)
                last = i
        raw = np.asarray(found)
    is_raw = np.zeros(len(words), dtype=bool)
    is_raw[raw + 1] = True
    counts = np.where(is_raw, 0, COUNTS[kind])
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(kind[~is_raw]):
        mine = np.flatnonzero((kind == s) & ~is_raw)
        if s == ESCAPE:
            out[ends[mine] - 1] = words[mine + 1]
            continue
        count = int(COUNTS[s])
        width = 60 // count
        for k in range(count):
            out[ends[mine] - count + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode all documents, end each with ``end_id``, and write them to ``path`` in order of ``doc_id``."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        end = np.asarray([end_id], dtype="<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch["text"]]
            lengths = np.asarray([len(x) // 4 for x in ids], dtype=np.int32)
            n = int(lengths.sum())
            words = pack_ids(np.frombuffer(b"".join(ids), dtype="<u4"))
            doc_ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            yield pd.DataFrame({
                "part": [part], "start": [start], "doc_ids": [doc_ids], "lengths": [lengths], "n_ids": [n],
                "words": [words.astype("<u8").tobytes()],
            })
            start += n

    rows = docs.select("doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document; ``start`` counts the ids of all before it.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids = unpack_ids(np.frombuffer(block.words, dtype="<u8")).astype("<u4")
                ends = np.cumsum(block.lengths, dtype=np.int64)
                starts = ends - block.lengths
                yield pd.DataFrame({
                    "part": block.part, "doc_id": pd.array(block.doc_ids, dtype="Int64"),
                    "start": block.start + starts, "n_tokens": ends - starts,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                })

    rows = stored.select("part", "start", "doc_ids", "lengths", "words").mapInPandas(
        documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")
