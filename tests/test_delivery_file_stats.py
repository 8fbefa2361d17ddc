"""Statistics of raw transaction files, on a few made-up deliveries."""

import datetime

from ledgerline.plans import audits


def test_counts_per_file_without_storing_the_raw_rows(spark, monkeypatch):
    def store(rows):
        raise AssertionError("the raw rows were stored")

    monkeypatch.setattr(audits, "shared", store)
    one, two = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)

    def row(txn_id, amount, file, time):
        return txn_id, "7", amount, "2024-01-01 10:00:00", "DEBIT", "ATM", "SUCCESS", file, time

    rows = [
        row("1", "5.00", "a", one), row("1", "5.00", "a", one), row(None, "5.00", "a", one), row(None, "5.00", "a", one),
        row("2", "-1.00", "a", one), row("1", "6.00", "b", two), row("2", "5.00", "b", two), row("3", "5.00", "b", two),
        row("3", "4.00", "b", two), row("x", "5.00", "b", two),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in audits.RAW_TRANSACTION_COLUMNS[:-1]) + ", ingest_datetime timestamp")
    found = {tuple(r) for r in audits.delivery_file_stats(raw).collect()}
    # file, time, rows, exact repeats, seen before, rejected, kept
    assert found == {("a", one, 4 + 1, 2, 0, 3, 1), ("b", two, 5, 0, 2, 1, 2)}
