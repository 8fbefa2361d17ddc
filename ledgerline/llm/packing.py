"""Pack tokenised documents into training sequences of fixed length, wasting as little as possible.

Documents become pieces of at most ``length`` tokens. How often each piece
length occurs is a histogram of at most ``length`` numbers, whatever the size
of the collection. Patterns of a few lengths that fill a sequence are
enumerated on a coarse grid; non-negative least squares finds how often to use
each so that together they match the histogram. Rounded down, the patterns are
filled with real lengths, the last one by best fit, and what remains is packed
best fit as well. The plan then hands out places: the k-th piece of a length
takes the k-th slot for it.

Defined results for odd rows: NULL or empty texts are one piece that holds the
end id alone; repeated rows are packed each; extra columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.encoding import TextEncoder
from ledgerline.operators.reuse import shared
from ledgerline.session import run_dir

PIECES = "doc_id bigint, piece int, start bigint, length int"
#: Pieces that are numbered together; the number of such groups grows with the data.
GROUP_ROWS = 100_000
#: Bytes of ids that a task holds before it hands them on.
HELD_BYTES = 1 << 22


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, checksums: bool = False,
) -> DataFrame:
    """``PIECES`` of every document: its ids and ``end_id``, cut where longer than ``length``.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``checksums`` their
    checksum ``ids_crc32`` comes instead, and no ids are kept beyond their document.
    All pieces of a long document are full but the first one.
    """
    content, kind = ("ids_crc32", "bigint") if checksums else ("ids", "binary")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        end = np.asarray([end_id], dtype="<u4").tobytes()
        columns = ["doc_id", "piece", "start", "length", content]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                at = 0
                for piece in range(math.ceil(n / length)):
                    to = n - length * (math.ceil(n / length) - 1 - piece)
                    part = ids[4 * at : 4 * to]
                    rows.append((doc_id, piece, at, to - at, zlib.crc32(part) if checksums else part))
                    at = to
                held += 0 if checksums else len(ids)
                if held >= HELD_BYTES:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, f"{PIECES}, {content} {kind}")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, most_steps: int = 3000) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], dtype=bool)
    for _ in range(most_steps):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            fit = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (fit > 0).all():
                x[:] = 0
                x[at] = fit
                break
            down = fit <= 0
            step = np.min(x[at][down] / np.maximum(x[at][down] - fit[down], 1e-300))
            x[at] += step * (fit - x[at])
            used[at[x[at] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def _patterns(cells: int, parts: int) -> np.ndarray:
    """Every way to fill ``cells`` grid cells with 2 to ``parts`` lengths: one column of counts each."""
    found = [
        (cells - sum(rest), *rest)
        for n in range(1, parts)
        for rest in combinations_with_replacement(range(1, cells), n)
        if cells - sum(rest) >= max(rest)
    ]
    columns = np.zeros((cells + 1, len(found)))
    for k, pattern in enumerate(found):
        np.add.at(columns[:, k], list(pattern), 1)
    return columns


def plan_slots(histogram: dict[int, int], length: int = 2048, parts: int = 4, cells: int = 32) -> pd.DataFrame:
    """Slots for all pieces: ``length, first, count, sequence, offset``.

    Row by row, pieces number ``first`` to ``first + count - 1`` of a length go
    to sequences ``sequence`` onward, one each, at ``offset``.
    """
    left = np.zeros(length + 1, dtype=np.int64)
    for size, n in histogram.items():
        left[size] = n
    given = np.zeros_like(left)
    slots: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def longest(room: int) -> int:
        """The longest length still to place that fits into ``room``; 0 if none does."""
        at = np.flatnonzero(left[: room + 1][::-1])
        return room - int(at[0]) if len(at) else 0

    def place(sizes: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for size in sizes:
            slots.append((size, int(given[size]), times, sequences, offset))
            given[size] += times
            offset += size
        sequences += times

    def fill(wanted: list[int], most: int) -> int:
        """Fill up to ``most`` sequences alike: a length for each wanted limit, then what fits best. How many it filled."""
        sizes: list[int] = []
        room = length
        while room and (size := longest(min(room, wanted[len(sizes)]) if len(sizes) < len(wanted) else room)):
            sizes.append(size)
            room -= size
            left[size] -= 1
        if not sizes:
            return 0
        repeats = {s: sizes.count(s) for s in sizes}
        times = 1 + min(most - 1, *(int(left[s]) // n for s, n in repeats.items()))
        for s, n in repeats.items():
            left[s] -= n * (times - 1)
        place(sizes, times)
        return times

    if left[length]:
        place([length], int(left[length]))
        left[length] = 0
    width = length / cells
    counts = np.bincount(np.ceil(np.arange(length + 1) / width).astype(int), weights=left, minlength=cells + 1)
    if counts.any():
        patterns = _patterns(cells, parts)
        repeats = np.floor(non_negative_least_squares(patterns, counts)).astype(np.int64)
        longest_part = [int(np.flatnonzero(p)[-1]) for p in patterns.T]
        for k in np.lexsort((-repeats, [-p for p in longest_part])):  # long pieces first, while short ones can fill gaps
            todo = int(repeats[k])
            limits = sorted(np.repeat(np.arange(cells + 1), patterns[:, k].astype(int)).tolist(), reverse=True)
            while todo > 0 and (done := fill([int(c * width) for c in limits[:-1]], todo)):
                todo -= done
    while left.any():
        fill([length], int(left.sum()))
    return pd.DataFrame(slots, columns=["length", "first", "count", "sequence", "offset"])


def place_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which are read more than once: pass stored ones.

    Only the histogram of lengths and one number per group reach the driver.
    """
    lengths = pieces.groupBy("length").count().collect()
    slots = plan_slots({r["length"]: r["count"] for r in lengths}, length).sort_values(["length", "first"])
    groups = max(1, math.ceil(sum(r["count"] for r in lengths) / GROUP_ROWS))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_n", F.row_number().over(order) - 1).join(bases, ["length", "_group"]).withColumn(
        "_n", F.col("_n") + F.col("_base")).drop("_group", "_base")
    keys = slots["length"].to_numpy() * (1 << 44) + slots["first"].to_numpy()
    firsts, sequence, offset = (slots[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(size: pd.Series, n: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, size.to_numpy() * (1 << 44) + n.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + n.to_numpy() - firsts[at], "offset": offset[at]})

    return numbered.withColumn("_slot", slot(F.col("length").cast("bigint"), F.col("_n").cast("bigint"))).select(
        *pieces.columns, "_slot.sequence_id", "_slot.offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The checksum covers the piece's ids as little-endian unsigned 32-bit integers.
    """
    pieces = token_pieces(docs, tokenizer, length, end_id, checksums=True)
    return place_pieces(shared(pieces.withColumn("length", F.col("length").cast("bigint"))), length)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids, pieces``: the token sequences themselves, from placed pieces that still hold ``ids``.

    ``pieces`` tells in order which part of which document stands at which ``offset``.
    A sequence has a bounded number of tokens, so each is put together in one task.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def training_sequences(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """All documents tokenised and packed: ``sequence_id, ids, pieces`` as ``packed_sequences`` describes them.

    The pieces are stored as Parquet in between, so counting their lengths does not read their ids.
    """
    path = run_dir(docs.sparkSession, "token_pieces")
    pieces = token_pieces(docs, tokenizer, length, end_id)
    pieces.withColumn("length", F.col("length").cast("bigint")).write.parquet(path)
    return packed_sequences(place_pieces(docs.sparkSession.read.parquet(path), length))
