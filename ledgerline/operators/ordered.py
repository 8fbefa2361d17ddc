"""Time-ordered per-key operators that stay balanced under hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task, so an account holding a third of all transactions would serialise
the job. These operators split each key's timeline into fixed time buckets:

* row-level windows run per ``(key, bucket)``, so a task holds at most one
  bucket of one key;
* whatever crosses a bucket boundary (running totals, the previous row) is
  computed on per-bucket summaries, one row per key and bucket, whose size is
  bounded by the time span rather than by data volume;
* range frames ("rows within the next hour") replicate each row into the
  neighbouring bucket so a bucket-local window sees every candidate.

Everything is built from groupings, joins and windows; no Python runs on the
executors. Keys are packed into one struct column: struct equality treats
NULL fields as equal, so NULL keys form groups, and the joins between
row-level and per-bucket results stay plain equi-joins on ``(key, bucket)``,
which reuse the partitioning of the row-level window instead of shuffling
the large side again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.reuse import shared

MICROS = 1_000_000
KEY = "_key"


def _packed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``seconds`` length."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * MICROS)).cast("bigint")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    position: str | None = None,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Inclusive running sums / maxima per key in ``order`` (first entry a timestamp).

    Adds one column per entry of ``sums`` and ``maxes`` and, with
    ``position``, the 1-based row position within the key.
    """
    sums = sums or {}
    maxes = maxes or {}
    ts = order[0]
    b = _packed(df, keys).withColumn("_bucket", time_bucket(ts, bucket_seconds))
    for name, expr in {**sums, **maxes}.items():
        b = b.withColumn(f"_v_{name}", expr)
    b = shared(b)
    local_w = Window.partitionBy(KEY, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select(
        "*",
        *[F.sum(f"_v_{n}").over(local_w).alias(f"_l_{n}") for n in sums],
        *[F.max(f"_v_{n}").over(local_w).alias(f"_l_{n}") for n in maxes],
        *([F.count(F.lit(1)).over(local_w).alias("_l_pos")] if position else []),
    )
    per_bucket = local.groupBy(KEY, "_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes],
        F.count(F.lit(1)).alias("_t_rows"),
    )
    before = Window.partitionBy(KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        KEY,
        "_bucket",
        *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(before).alias(f"_o_{n}") for n in maxes],
        F.coalesce(F.sum("_t_rows").over(before), F.lit(0)).alias("_o_rows"),
    )
    joined = local.join(offsets, [KEY, "_bucket"])
    out = {}
    for n in sums:
        out[n] = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.col(f"_l_{n}")
    for n in maxes:
        out[n] = F.greatest(F.col(f"_o_{n}"), F.col(f"_l_{n}"))
    if position:
        out[position] = F.col("_o_rows") + F.col("_l_pos")
    res = joined.withColumns(out)
    return res.drop(*[c for c in res.columns if c.startswith(("_v_", "_l_", "_o_", "_t_")) or c in ("_bucket", KEY)])


def previous_time(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "prev_ts", bucket_seconds: int = 3600
) -> DataFrame:
    """Add the timestamp of the previous row of the same key in ``order`` (NULL for the first)."""
    ts = order[0]
    b = shared(_packed(df, keys).withColumn("_bucket", time_bucket(ts, bucket_seconds)))
    w = Window.partitionBy(KEY, "_bucket").orderBy(*order)
    local = b.withColumn("_lag", F.lag(ts).over(w))
    last_in_bucket = local.groupBy(KEY, "_bucket").agg(F.max(ts).alias("_last"))
    prev_bucket = last_in_bucket.select(
        KEY, "_bucket", F.lag("_last").over(Window.partitionBy(KEY).orderBy("_bucket")).alias("_carry")
    )
    joined = local.join(prev_bucket, [KEY, "_bucket"])
    return joined.withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry"))).drop("_lag", "_carry", "_bucket", KEY)


def range_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    out: str,
    lower_micros: int,
    upper_micros: int,
    counted: Column | None = None,
) -> DataFrame:
    """Per row, count rows of the same key with time in ``[t + lower, t + upper]``.

    Bounds are inclusive offsets in microseconds (``lower <= 0 <= upper``).
    Buckets are as long as the frame, so candidates lie in the row's bucket
    or its neighbour; each row is replicated once into that neighbour.
    ``counted`` restricts which rows are counted (default: all).
    """
    span = upper_micros - lower_micros + 1
    bucket_len = max(span, 1)
    flag = (counted if counted is not None else F.lit(True)).cast("int")
    base = df.withColumn("_t", epoch_micros(ts)).withColumn("_cnt", flag)
    base = shared(base.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_len)).cast("bigint")))
    # candidates later than the row sit in the next bucket, earlier ones in the previous
    shift = 1 if upper_micros > 0 else -1
    own = base.withColumn("_target", F.lit(1))
    moved = base.filter(F.col("_cnt") == 1).withColumn("_bucket", F.col("_bucket") - shift).withColumn(
        "_target", F.lit(0)
    )
    both = own.unionByName(moved)
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t").rangeBetween(lower_micros, upper_micros)
    counted_rows = both.withColumn(out, F.sum("_cnt").over(w))
    return counted_rows.filter(F.col("_target") == 1).drop("_t", "_cnt", "_bucket", "_target")
