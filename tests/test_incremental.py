"""Tables kept up to date from new deliveries against tables built at once."""

import datetime
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import gold, incremental, rule_history, silver, wide_transactions
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import FEEDS, read_raw

BUILT_AT_ONCE = {
    "clean_transactions": silver.silver_transactions,
    "clean_accounts": silver.silver_accounts,
    "clean_customers": silver.silver_customers,
    "clean_branches": silver.silver_branches,
    "transaction_summary": gold.gold_transaction_summary,
    "account_summary": gold.gold_account_summary,
    "branch_summary": gold.gold_branch_summary,
    "customer_360": gold.gold_customer_360,
}


@pytest.fixture
def raw(spark, odd):
    return {feed: read_raw(spark, odd, feed) for feed in FEEDS}


def part(raw, condition):
    return {feed: rows.filter(condition) for feed, rows in raw.items()}


def test_refreshed_tables_equal_a_full_build_in_any_order(spark, odd, raw):
    folder = run_dir(spark, "refresh_test")
    month = F.month("ingest_datetime")
    # the middle of the year arrives last, so stored transactions turn out to have been delivered before
    for condition in (month > 8, month < 4, F.lit(True)):
        changed = incremental.refresh(TableSet(spark, folder), part(raw, condition))
        assert not changed.isEmpty()
    tables = TableSet(spark, folder)
    for name, build in BUILT_AT_ONCE.items():
        want = build(spark, odd)
        found = tables.read(name, want.schema).drop("process_datetime")
        want = want.drop("process_datetime")
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty(), name
    assert incremental.refresh(TableSet(spark, folder), raw).isEmpty()
    assert TableSet(spark, folder).number == tables.number


def test_changed_report_rows(spark):
    columns = "branch_code string, city string, n int"
    before = spark.createDataFrame([("a", "x", 1), ("b", None, 1), (None, "x", 1), ("d", "x", 1)], columns)
    after = spark.createDataFrame([("a", "x", 2), ("b", None, 1), (None, "y", 1), ("c", None, None)], columns)
    found = incremental.changed_rows("branch_summary", before, after).collect()
    assert {(r["row_key"][0], r["change_type"]) for r in found} == {
        ("a", "update"), (None, "update"), ("c", "insert"), ("d", "delete")}


def test_a_run_that_fails_leaves_all_tables_as_they_were(spark):
    folder = run_dir(spark, "table_set_test")
    rows = spark.range(5)
    tables = TableSet(spark, folder)
    tables.append("numbers", rows)
    tables.commit()
    TableSet(spark, folder).replace("numbers", spark.range(2))
    assert TableSet(spark, folder).read("numbers", rows.schema).count() == 5


def test_full_buckets_are_written_as_one_piece(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.sources.table_set.MOST_PIECES", 2)
    tables = TableSet(spark, run_dir(spark, "table_set_test"))
    for i in range(4):
        tables.append("numbers", spark.range(i * 10, i * 10 + 10, 1, 1), F.col("id") % 2)
    assert sorted(r["id"] for r in tables.read("numbers", spark.range(1).schema).collect()) == list(range(40))
    assert all(len(pieces) <= 2 for pieces in tables.pieces.values())


def test_rule_violations_count_each_delivery_once(spark, raw):
    folder = run_dir(spark, "rule_history_test")
    late = F.month("ingest_datetime") > 5
    rule_history.record_violations(TableSet(spark, folder), part(raw, late))
    for _ in range(2):
        history = rule_history.record_violations(TableSet(spark, folder), raw).cache()
    for feed in FEEDS:
        counts = history.filter(F.col("dataset") == feed).groupBy("rule").agg(F.sum("evaluated").alias("n")).collect()
        assert {r["n"] for r in counts} == {raw[feed].count()}
    assert history.groupBy("dataset", "rule", "ingest_datetime").count().filter("count > 1").isEmpty()
    wrong = history.filter("dataset = 'branches' AND rule = 'city is not null'").agg(F.sum("failed")).first()[0]
    assert wrong == raw["branches"].filter("city IS NULL").count()


def search(states: dict, key, time):
    """The last of a key's states (sorted by time) that is not after ``time``."""
    found = states.get(key, [])
    place = bisect_right(found, time, key=lambda s: s[0])
    return found[place - 1][-1] if place else None


def test_transactions_carry_what_was_known_when_they_arrived(spark, odd, raw):
    accounts: dict = {}
    for r in silver.stage_accounts(raw["accounts"]).collect():
        if r["account_id"].strip().isdigit():
            accounts.setdefault(int(r["account_id"]), []).append(r)
    for rows in accounts.values():  # equal deliveries of two text ids: the smaller id counts
        rows.sort(key=lambda r: r["account_id"], reverse=True)
        rows.sort(key=lambda r: (r["ingest_datetime"], r["file_name"], r["balance"]))
    accounts = {k: [(r["ingest_datetime"], r) for r in rows] for k, rows in accounts.items()}
    histories = []
    for build, key in ((silver.silver_customers, "customer_id"), (silver.silver_branches, "branch_code")):
        states: dict = {}
        for r in build(spark, odd).orderBy("valid_from").collect():
            states.setdefault(r[key], []).append((r["valid_from"], r))
        histories.append(states)
    wide = {r["txn_id"]: r for r in wide_transactions.transactions_enriched(spark, odd).collect()}
    clean = silver.silver_transactions(spark, odd).collect()
    assert wide.keys() == {r["txn_id"] for r in clean} and len(wide) == len(clean)
    for r in clean:
        time, row = r["ingest_datetime"], wide[r["txn_id"]]
        account = search(accounts, r["account_id"], time)
        customer = account and search(histories[0], account["customer_id"], time)
        branch = account and search(histories[1], account["branch_code"], time)
        want = (
            *((account["customer_id"], account["account_type"], account["status"], account["branch_code"]) if account else [None] * 4),
            *((customer["kyc_status"], customer["age_group"]) if customer else [None] * 2),
            *((branch["city"], branch["region"]) if branch else [None] * 2),
        )
        assert tuple(row)[8:] == want, row


def test_the_times_of_one_account_state_are_looked_up_in_one_row(spark):
    day = [datetime.datetime(2024, 1, d) for d in range(1, 5)]
    known = spark.createDataFrame(
        [(1, "a", [(t,) for t in day]), (2, "b", [(day[3],)]), (3, None, [(day[0],)])],
        "_num long, branch_code string, _moments array<struct<ingest_datetime: timestamp>>")
    history = spark.createDataFrame(
        [("a", day[2], "new"), ("a", day[1], "old"), (None, day[0], "nobody's")], "branch_code string, valid_from timestamp, city string")
    found = wide_transactions.add_versions(known, history, "branch_code", ["city"]).collect()
    cities = {r["_num"]: [(m["ingest_datetime"], m["city"]) for m in r["_moments"]] for r in found}
    assert cities == {1: list(zip(day, [None, "old", "new", "new"], strict=True)), 2: [(day[3], None)], 3: [(day[0], None)]}


def test_the_first_transactions_are_written_once(spark, raw):
    tables = TableSet(spark, run_dir(spark, "first_transactions"))
    fresh = silver.clean_transactions(raw["transactions"])
    changes = incremental.merge_transactions(tables, "clean_transactions", fresh)
    assert changes.groupBy("sign").count().collect() == [(1, fresh.count())]
    assert tables._list("scratch") == []
