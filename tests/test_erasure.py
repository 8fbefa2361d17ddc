"""Erasing customers from all stored tables."""

from pyspark.sql import functions as F

from ledgerline.plans import erasure, gold, incremental, silver
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import FEEDS, read_raw


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_erased_customers_are_gone_from_all_tables_and_stay_so(spark, odd):
    raw = {feed: read_raw(spark, odd, feed) for feed in FEEDS}
    folder, schema = run_dir(spark, "erasure_test"), raw["customers"].schema
    early = F.month("ingest_datetime") < 7
    tables = TableSet(spark, folder)
    erasure.store_tables(tables, {feed: rows.filter(early) for feed, rows in raw.items()})
    gone = [r[0] for r in erasure.closed_customers(silver.silver_accounts(spark, odd)).collect()]
    assert gone
    listed = spark.createDataFrame([(c,) for c in [*gone, "nobody", None]], "customer_id string")
    is_gone = F.coalesce(F.col("customer_id").isin(gone), F.lit(False))

    def blanked(rows):
        return rows.select(*[F.when(~is_gone, F.col(c)).alias(c) if c in incremental.PERSONAL else F.col(c) for c in rows.columns])

    found = erasure.erase(tables, listed, schema)
    assert same_rows(found, blanked(raw["customers"].filter(early)))
    assert same_rows(erasure.erase(TableSet(spark, folder), listed, schema), found)

    # later deliveries of the same customers, in a refresh that only knows the raw rows as delivered
    incremental.refresh(TableSet(spark, folder), raw)
    tables, expected = TableSet(spark, folder), silver.customer_history(silver.stage_customers(blanked(raw["customers"])))
    history = tables.read("clean_customers", expected.schema)
    assert same_rows(history, expected)
    assert history.filter(is_gone & (F.coalesce(
        "first_name", "last_name", "pan_number", "email", "phone_number", F.col("date_of_birth").cast("string")).isNotNull())).isEmpty()
    report = gold.customer_360(expected, silver.silver_accounts(spark, odd), silver.silver_transactions(spark, odd))
    assert same_rows(tables.read("customer_360", report.schema), report)
