"""Bucketed time-ordered operators and distributed quantiles against brute force.

Inputs are made up: one hot key with most rows, repeated timestamps, and
buckets far shorter than the data's span so rows cross many boundaries.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ordered import MICROS, previous_time, range_counts, running_aggregates
from ledgerline.operators.quantiles import nearest_rank, rank_desc

T0 = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        key = "hot" if rnd.random() < 0.7 else f"k{rnd.randint(1, 12)}"
        ts = T0 + dt.timedelta(seconds=rnd.choice([0, 0, 30]) + rnd.randint(0, 36000))
        rows.append((i, key, ts, rnd.randint(-50, 100)))
    return rows, spark.createDataFrame(rows, "id int, k string, ts timestamp, v int")


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def test_running_sums_positions_and_maxima(events):
    rows, df = events
    got = running_aggregates(df, ["k"], ["ts", "id"], sums={"run": F.col("v")},
                             maxes={"top": F.col("v")}, position="pos", bucket_seconds=600)
    got = {r.id: (r.run, r.top, r.pos) for r in got.collect()}
    for seq in _by_key(rows).values():
        total, top = 0, None
        for pos, r in enumerate(seq, 1):
            total += r[3]
            top = r[3] if top is None else max(top, r[3])
            assert got[r[0]] == (total, top, pos)


def test_previous_time(events):
    rows, df = events
    got = {r.id: r.prev for r in previous_time(df, ["k"], ["ts", "id"], "prev", bucket_seconds=300).collect()}
    for seq in _by_key(rows).values():
        prev = None
        for r in seq:
            assert got[r[0]] == prev
            prev = r[2]


@pytest.mark.parametrize("lower,upper", [(0, 3600 * MICROS - 1), (-(1800 * MICROS - 1), 0)])
def test_range_counts(events, lower, upper):
    rows, df = events
    got = {r.id: r.n for r in range_counts(df, ["k"], "ts", "n", lower, upper).collect()}
    for seq in _by_key(rows).values():
        for r in seq:
            lo = r[2] + dt.timedelta(microseconds=lower)
            hi = r[2] + dt.timedelta(microseconds=upper)
            assert got[r[0]] == sum(1 for o in seq if lo <= o[2] <= hi)


def test_nearest_rank_and_ranks_with_null_group(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "a", "a", None, "b"]), rnd.randint(0, 40)) for _ in range(900)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.rows, r.p50, r.p90) for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {"a", "b", None}:
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)

        def pick(q):
            return min(v for v in vals if sum(1 for x in vals if x <= v) >= q * n)

        assert got[g] == (n, pick(0.5), pick(0.9))
    ranks = {r.v: r.rank for r in rank_desc(df.filter("g = 'a'"), [], "v").collect()}
    avals = [v for g, v in rows if g == "a"]
    for v, rank in ranks.items():
        assert rank == 1 + sum(1 for x in avals if x > v)
