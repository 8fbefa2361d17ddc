"""Remove long passages that occurred before, by sorting suffixes in buckets.

Every byte that lies in a string of ``LENGTH`` bytes which also starts earlier
in the collection is repeated. Equal strings are found by suffix sorting, which
is done blockwise: one bucket of suffixes at a time, whatever the collection's
size. Ties between suffixes are long, as whole documents are copied. They are
resolved by a cover of sample positions: any string of ``LENGTH`` bytes holds a
sample position, and equal strings hold it at the same place, because it is
where a hash of ``GRAM`` bytes is lowest. The suffixes at sample positions are
ranked first; two strings are equal if the few bytes before their samples are
equal and the samples' ranks agree up to the remaining length.

Strings with equal samples form a bucket. Only samples that occur twice are
sorted at all, and texts that are equal as a whole are treated as one. Around a
very common sample there may be more strings than one task can hold: such a
bucket is dealt out by hashes of its whole strings instead of being sorted.

Defined results for odd rows: NULL is an empty text; texts shorter than
``LENGTH`` bytes stay as they are; of repeated rows the first one stays; rows
without ``doc_id`` come last. Matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.marks import is_marked, mark_keys
from ledgerline.llm.shingles import hash_between, mix, running_hash
from ledgerline.operators.reuse import shared

LENGTH = 100
GRAM = 24
#: Text bytes that are looked at together.
BATCH_BYTES = 1 << 18
LAST = (1 << 63) - 1
#: Rows of a bucket that is sorted in one piece.
LARGE_BUCKET = 4_096

TEXT_KEY = "xxhash64(coalesce(text, ''))"


class Samples(NamedTuple):
    """Sample positions in a batch of texts. Strings that start from ``first`` to ``last`` have their sample at ``at``."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    gram: np.ndarray


def sample_positions(data: np.ndarray, sizes: np.ndarray) -> Samples:
    """The cover of all strings of ``LENGTH`` bytes inside the texts that ``data`` holds one after another."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return Samples(none, none, none, none, none)
    with np.errstate(over="ignore"):
        starts = np.arange(len(data) - GRAM + 1)
        grams = hash_between(running_hash(mix(np.arange(1, 257, dtype=np.uint64))[data]), starts, starts + GRAM)
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width, places = 1, LENGTH - GRAM + 1
    while 2 * width <= places:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < places:
        lowest = np.minimum(lowest[: len(lowest) - places + width], lowest[places - width :])
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LENGTH + 1, 0))
    first_of = np.cumsum(np.maximum(sizes - LENGTH + 1, 0)) - np.maximum(sizes - LENGTH + 1, 0)
    string = np.arange(len(text)) - first_of[text] + (ends - sizes)[text]
    at = at[string]
    if not len(at):
        return Samples(none, none, none, none, none)
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
    last = string[np.concatenate((new[1:], [len(at)])) - 1]
    return Samples(text[new], string[new], last, at[new], grams[at[new]].astype(np.int64))


def _batches(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, joined bytes and sizes, for a few texts at a time."""
    raw: list[bytes] = []
    held = first = 0
    for i, text in enumerate(texts):
        raw.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(raw[-1])
        if held >= BATCH_BYTES or i == len(texts) - 1:
            yield first, np.frombuffer(b"".join(raw), dtype=np.uint8), np.asarray([len(r) for r in raw])
            raw, held, first = [], 0, i + 1


def repeats_in_bucket(
    bucket: np.ndarray, strings: list[bytes], before: np.ndarray, count: np.ndarray,
) -> np.ndarray:
    """Which strings occurred earlier: ``[row, r]`` for the string that starts ``r`` bytes before the row's sample.

    Rows are in order of their place in the collection inside each ``bucket``.
    A row's bytes are those of its ``count`` strings; ``before`` of them stand
    ahead of the sample.
    """
    n, left_size = len(strings), LENGTH - GRAM
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    sizes = np.asarray([len(s) for s in strings])
    sample = np.cumsum(sizes) - sizes + before
    padded = np.concatenate((np.zeros(LENGTH, dtype=np.uint8), data, np.zeros(LENGTH, dtype=np.uint8)))
    after = sizes - before
    wide = np.arange(LENGTH)
    right = padded[sample[:, None] + LENGTH + wide]
    right[wide >= after[:, None]] = 0
    back = np.arange(1, left_size + 1)
    left = padded[sample[:, None] + LENGTH - back]
    left[back > before[:, None]] = 0
    number = np.unique(bucket, return_inverse=True)[1].astype(">u4").view(np.uint8).reshape(n, 4)

    def ranks(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the rows by bucket and bytes, and how many bytes each shares with the one before it."""
        keys = np.ascontiguousarray(np.concatenate((number, side), axis=1))
        order = np.argsort(keys.view(f"V{keys.shape[1]}")[:, 0], kind="stable")
        keys = keys[order]
        differ = keys[1:] != keys[:-1]
        shared_bytes = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1]) - 4
        return order, np.concatenate(([-1], shared_bytes))

    def classes(ranked: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
        """For each row, a number that it shares with the rows of its bucket that agree in ``depth`` bytes."""
        order, agree = ranked
        found = np.empty(n, dtype=np.int64)
        found[order] = np.maximum.accumulate(np.where(agree < depth, np.arange(n), 0))
        return found

    by_right, by_left = ranks(right), ranks(left)
    repeated = np.zeros((n, left_size + 1), dtype=bool)
    for r in range(left_size + 1):
        has = np.flatnonzero((r <= before) & (r > before - count))
        if len(has) > 1:
            kind = classes(by_left, r)[has] * n + classes(by_right, LENGTH - r)[has]
            later = np.ones(len(has), dtype=bool)
            later[np.unique(kind, return_index=True)[1]] = False
            repeated[has[later], r] = True
    return repeated


def _spans(key: np.ndarray, sample: np.ndarray, repeated: np.ndarray) -> pd.DataFrame:
    """Byte spans of the repeated strings; neighbours that start one after another are one span."""
    edge = np.zeros((len(repeated), 1), dtype=np.int8)
    change = np.diff(np.concatenate((edge, repeated.astype(np.int8), edge), axis=1), axis=1)
    row, low = np.nonzero(change == 1)
    high = np.nonzero(change == -1)[1] - 1
    return pd.DataFrame({"key": key[row], "start": sample[row] - high, "end": sample[row] - low + LENGTH})


def later_strings(rows: DataFrame) -> DataFrame:
    """``key, start, end`` of each string in ``rows`` that occurs earlier in them, however many share a sample."""

    def each_string(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch["bytes"]), dtype=np.uint8)
            count = batch["count"].to_numpy(dtype=np.int64)
            row = np.repeat(np.arange(len(batch)), count)
            turn = np.arange(len(row)) - (np.cumsum(count) - count)[row]
            size = batch["bytes"].map(len).to_numpy(dtype=np.int64)
            begin = (np.cumsum(size) - size)[row] + turn
            with np.errstate(over="ignore"):
                one, other = (
                    hash_between(running_hash(mix(np.arange(k, k + 256, dtype=np.uint64))[data]), begin, begin + LENGTH)
                    for k in (1, 257))
            start = (batch["at"] - batch["before"]).to_numpy(dtype=np.int64)[row] + turn
            yield pd.DataFrame({
                "one": one.astype(np.int64), "other": other.astype(np.int64), "doc": batch["doc"].to_numpy()[row],
                "start": start, "key": batch["key"].to_numpy()[row]})

    strings = rows.select("doc", "key", "at", "before", "count", "bytes").mapInPandas(
        each_string, "one bigint, other bigint, doc bigint, start bigint, key bigint")
    place = F.struct("doc", "start", "key")
    first = strings.groupBy("one", "other").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = strings.join(first.drop("n"), ["one", "other"]).filter(place != F.col("first"))
    return later.select("key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key, spans``: repeated byte spans of each distinct text that has any, as seen from its first document."""
    texts = docs.select(F.expr(TEXT_KEY).alias("key"), "text").filter(F.octet_length("text") >= LENGTH)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            batch = batch[~batch["key"].duplicated() & ~batch["key"].isin(seen)]
            seen.update(batch["key"].tolist())
            if len(seen) > 1_000_000:
                seen.clear()
            keys = batch["key"].to_numpy()
            for first, data, sizes in _batches(batch["text"].tolist()):
                found = sample_positions(data, sizes)
                rows = pd.DataFrame({"gram": found.gram, "key": keys[first + found.text]})
                again = rows.duplicated()
                twice = rows[again].drop_duplicates()
                yield pd.concat([rows[~again].assign(again=False), twice.assign(again=True)])

    def shared_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted. A gram is shared if a row with another text, or one that says so, is next to it."""
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            rows = rows.drop_duplicates()
            gram = rows["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            last = rows.iloc[cut:]
            if cut:
                yield rows.iloc[:cut][rows.iloc[:cut].duplicated("gram", keep=False)][["key", "gram"]].drop_duplicates()
        if last is not None:
            yield last[last.duplicated("gram", keep=False)][["key", "gram"]].drop_duplicates()

    grams = texts.mapInPandas(sampled, "gram bigint, key bigint, again boolean").repartition("gram").sortWithinPartitions(
        "gram", "key", "again").mapInPandas(shared_grams, "key bigint, gram bigint")
    wanted = shared(grams.groupBy("key").agg(F.collect_set("gram").alias("grams")))
    firsts = docs.groupBy(F.expr(TEXT_KEY).alias("key")).agg(F.min(F.coalesce("doc_id", F.lit(LAST))).alias("doc"))
    bodies = distinct_texts(texts, mark_keys(wanted.select("key")))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Bytes around each shared sample. What this task has seen before is repeated already and goes out as a span."""
        seen: dict[bytes, tuple[int, int, int, int, int]] = {}
        for batch in batches:
            docs_, keys, grams = (batch[c].to_numpy() for c in ("doc", "key", "grams"))
            rows, spans = [], []
            for first, data, sizes in _batches(batch["text"].tolist()):
                found = sample_positions(data, sizes)
                begin = np.cumsum(sizes) - sizes
                edges = np.searchsorted(found.text, np.arange(len(sizes) + 1))
                use = np.concatenate([
                    np.isin(found.gram[a:b], grams[first + i])
                    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])
                whole = data.tobytes()
                for t, a, b, at, gram in zip(*(x[use].tolist() for x in found), strict=True):
                    content = whole[a : b + LENGTH]
                    own = (int(docs_[first + t]), at - int(begin[t]), int(keys[first + t]), at - a, b - a + 1)
                    known = seen.setdefault(content + bytes([at - a]), own)
                    if known is own or own < known:
                        rows.append((gram, own[0], own[2], own[1], own[3], own[4], content))
                    if known is not own:
                        later = max(own, known)
                        seen[content + bytes([at - a])] = min(own, known)
                        spans.append((later[2], later[0], later[2], later[1], later[3], later[4], None))
            if len(seen) > 300_000:
                seen.clear()
            yield pd.DataFrame(rows + spans, columns=["gram", "doc", "key", "at", "before", "count", "bytes"])

    rows = shared(bodies.join(wanted, "key").join(firsts, "key").select("doc", "key", "grams", "text").mapInPandas(
        strings, "gram bigint, doc bigint, key bigint, at bigint, before int, count int, bytes binary"))
    large = shared(rows.filter("bytes IS NOT NULL").groupBy("gram").count().filter(F.col("count") > LARGE_BUCKET).select(
        "gram", F.lit(True).alias("large")))

    def sort_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            known = batch["bytes"].isna()
            if known.any():
                done = batch[known]
                start = done["at"] - done["before"]
                yield pd.DataFrame({"key": done["key"], "start": start, "end": start + done["count"] - 1 + LENGTH})
            rest = batch[~known]
            if not len(rest):
                continue
            cut = int(np.searchsorted(rest["gram"].to_numpy(), rest["gram"].iloc[-1]))
            if cut or held and held[-1]["gram"].iloc[-1] != rest["gram"].iloc[-1]:
                yield bucket(pd.concat([*held, rest.iloc[:cut]]))
                held = []
            held.append(rest.iloc[cut:])
        if held:
            yield bucket(pd.concat(held))

    def bucket(rows: pd.DataFrame) -> pd.DataFrame:
        repeated = repeats_in_bucket(
            rows["gram"].to_numpy(), rows["bytes"].tolist(), rows["before"].to_numpy(), rows["count"].to_numpy())
        return _spans(rows["key"].to_numpy(), rows["at"].to_numpy(), repeated)

    split = not large.isEmpty()
    if split:
        # broadcast: after a shuffled join by gram, Spark may leave out the repartition below and still divide a bucket
        rows = rows.join(F.broadcast(large), "gram", "left").withColumn(
            "large", F.col("large").isNotNull() & F.col("bytes").isNotNull())
    small = rows.filter("NOT large").drop("large") if split else rows
    found = small.repartition("gram").sortWithinPartitions("gram", "doc", "at").mapInPandas(
        sort_buckets, "key bigint, start bigint, end bigint")
    if split:
        found = found.union(later_strings(rows.filter("large")))
    return found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def distinct_texts(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """``key, text`` once for each marked text."""
    wanted = texts.sparkSession.sparkContext.broadcast(marks)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            batch = batch[is_marked(wanted.value, batch["key"].to_numpy())]
            batch = batch[~batch["key"].duplicated() & ~batch["key"].isin(seen)]
            seen.update(batch["key"].tolist())
            if len(seen) > 1_000_000:
                seen.clear()
            yield batch

    # each task sends a text once; the few that several tasks send meet here
    return texts.mapInPandas(keep, "key bigint, text string").groupBy("key").agg(F.first("text").alias("text"))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted spans without overlap; those that touch are one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > reach[:-1])))
    return np.stack([spans[new, 0], reach[np.concatenate((new[1:], [len(spans)])) - 1]], axis=1)


def _rest(text: str, spans: list) -> tuple[bytes, np.ndarray]:
    raw = text.encode("utf-8", "surrogatepass")
    merged = merge_spans(np.asarray([(s["start"], s["end"]) for s in spans], dtype=np.int64))
    edges = [0, *merged.ravel().tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), merged


def removal_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document."""
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.expr(TEXT_KEY).alias("key"), F.octet_length(body).cast("bigint").alias("n_bytes"),
        F.sha2(body, 256).alias("sha"),
    ).groupBy("doc_id", "key", "n_bytes", "sha").count()
    spans = shared(repeated_spans(docs))

    @F.pandas_udf("n_removed bigint, n_spans bigint, sha string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [_rest(t, s) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame({
            "n_removed": [int((m[:, 1] - m[:, 0]).sum()) for _, m in found], "n_spans": [len(m) for _, m in found],
            "sha": [hashlib.sha256(rest).hexdigest() for rest, _ in found],
        })

    texts = docs.select(F.expr(TEXT_KEY).alias("key"), "text").filter(F.octet_length("text") >= LENGTH)
    shorter = distinct_texts(texts, mark_keys(spans.select("key"))).join(spans, "key").select(
        "key", cut("text", "spans").alias("cut"))
    firsts = rows.groupBy("key").agg(F.min(F.coalesce("doc_id", F.lit(LAST))).alias("first"))
    placed = rows.join(firsts, "key").join(shorter, "key", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    copied = is_copy(F.col("copy")) & (F.col("n_bytes") >= LENGTH)

    def pick(whole: Column, part: str, untouched: Column) -> Column:
        return F.when(copied, whole).otherwise(F.coalesce(F.col(f"cut.{part}"), untouched))

    nothing = F.lit(0).cast("bigint")
    return placed.select(
        "doc_id", "n_bytes", pick(F.col("n_bytes"), "n_removed", nothing).alias("n_removed"),
        pick(F.lit(1).cast("bigint"), "n_spans", nothing).alias("n_spans"),
        pick(F.sha2(F.lit(""), 256), "sha", F.col("sha")).alias("kept_sha256"),
    )


def is_copy(turn: Column) -> Column:
    """Whether a row is not the first one with its text; ``turn`` numbers equal rows of one document."""
    return (F.coalesce("doc_id", F.lit(LAST)) != F.col("first")) | (turn > 1)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, with their own columns. Those with nothing left are dropped.

    ``n_chars``, where there is one, follows the text.
    Where a passage begins or ends inside a character, the rest of that character goes too.
    """
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "text", F.expr(TEXT_KEY).alias("key"))
    spans = repeated_spans(docs)
    firsts = docs.groupBy(F.expr(TEXT_KEY).alias("key")).agg(F.min(F.coalesce("doc_id", F.lit(LAST))).alias("first"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            t if s is None or t is None else _rest(t, s)[0].decode("utf-8", "ignore")
            for t, s in zip(texts, spans, strict=True)])

    turn = F.row_number().over(Window.partitionBy("key", "doc_id").orderBy(F.lit(1)))
    placed = rows.join(firsts, "key").join(spans, "key", "left").withColumn("turn", turn)
    kept = placed.filter(~(is_copy(F.col("turn")) & (F.octet_length("text") >= LENGTH)))
    shorter = kept.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut("text", "spans")))
    left = shorter.filter(F.col("spans").isNull() | (F.length("text") > 0))
    row = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(row.alias("_row")).select("_row.*")
