"""Latest-state and history operators on made-up deliveries, plus their invariants."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.changes import latest_per_key, snapshot_diff, valid_at, version_history

T0 = dt.datetime(2024, 1, 1)


def at(h):
    return T0 + dt.timedelta(hours=h)


def history_of(spark, rows, every_row_new=False):
    df = spark.createDataFrame(rows, "k string, v string, file_name string, ingest_datetime timestamp")
    h = version_history(df, ["k"], "ingest_datetime", ["v"], ["file_name", "v"], every_row_new=every_row_new)
    rows = [(r.k, r.v, r.valid_from, r.valid_to, r.is_current) for r in h.collect()]
    return sorted(rows, key=lambda r: (r[0], r[2], r[1] or ""))


def test_late_row_splits_a_version(spark):
    rows = [("c", "A", "f1", at(1)), ("c", "A", "f3", at(3)), ("c", "B", "f2", at(2))]
    assert history_of(spark, rows) == [
        ("c", "A", at(1), at(2), False), ("c", "B", at(2), at(3), False), ("c", "A", at(3), None, True)]


def test_redelivery_is_one_version_unless_every_row_is_new(spark):
    rows = [("c", "A", "f1", at(1)), ("c", "A", "f2", at(2))]
    assert history_of(spark, rows) == [("c", "A", at(1), None, True)]
    assert len(history_of(spark, rows, every_row_new=True)) == 2


def test_same_time_ties_take_greatest_file_then_values(spark):
    rows = [("c", "A", "f1", at(1)), ("c", "B", "f1", at(1)), ("c", "Z", "f0", at(1))]
    assert history_of(spark, rows) == [("c", "B", at(1), None, True)]


def test_latest_state_ignores_late_older_change(spark):
    df = spark.createDataFrame([("a", 10, at(1)), ("a", 30, at(3)), ("a", 20, at(2))],
                               "k string, balance int, ingest_datetime timestamp")
    assert latest_per_key(df, ["k"], ["ingest_datetime", "balance"]).first().balance == 30


def test_snapshot_diff_law(spark):
    before = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")], "k string, x int, y string")
    after = spark.createDataFrame([("b", 2, "x"), ("c", 4, "y"), ("d", 5, None)], "k string, x int, y string")
    d = {(r.change_type, r.k): (r.x, r.y) for r in snapshot_diff(before, after, ["k"], ["x", "y"]).collect()}
    assert d == {("delete", "a"): (1, None), ("update_preimage", "c"): (3, "y"),
                 ("update_postimage", "c"): (4, "y"), ("insert", "d"): (5, None)}


def test_valid_at(spark):
    rows = [("c", "A", "f1", at(1)), ("c", "B", "f2", at(2))]
    df = spark.createDataFrame(rows, "k string, v string, file_name string, ingest_datetime timestamp")
    h = version_history(df, ["k"], "ingest_datetime", ["v"], ["file_name", "v"])
    assert [r.v for r in valid_at(h, F.lit(at(1.5))).collect()] == ["A"]
    assert valid_at(h, F.lit(at(0.5))).count() == 0


deliveries = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(["A", "B", None]), st.integers(0, 6)),
    min_size=1, max_size=14,
)


@settings(max_examples=5, deadline=None)
@given(deliveries, st.randoms())
def test_history_invariants_and_order_independence(spark, rows, rnd):
    data = [(k, v, f"f{h}", at(h)) for k, v, h in rows]
    first = history_of(spark, data)
    shuffled = list(data)
    rnd.shuffle(shuffled)
    assert history_of(spark, shuffled) == first
    per_key = {}
    for k, v, start, end, current in first:
        per_key.setdefault(k, []).append((start, end, current))
    for versions in per_key.values():
        versions.sort()
        assert sum(1 for *_, c in versions if c) == 1
        for (s1, e1, _), (s2, _, _) in zip(versions, versions[1:]):
            assert e1 == s2 and s1 < s2
