"""Erase the personal data of customers from every stored table, for good.

The raw rows are blanked first. Cleaned changes and version histories are then made
again from them, but only in the buckets that hold an erased customer, and the customer
report takes its names and ages from there. Erased ids stay listed, so that a later
delivery of the same customer is blanked as it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import gold as G
from ledgerline.plans import silver as S
from ledgerline.plans.incremental import refresh, without_erased
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet, key_bucket
from ledgerline.sources.tables import FEEDS, read_raw


def closed_customers(accounts: DataFrame) -> DataFrame:
    """Customers all of whose accounts are closed."""
    return accounts.groupBy("customer_id").agg(F.bool_and(F.col("status") == "CLOSED").alias("closed")).filter(
        "closed").select("customer_id")


def erase(tables: TableSet, listed: DataFrame, raw_schema) -> DataFrame:
    """Erase the customers in ``listed`` (``customer_id``, as delivered) from ``tables``, and return the raw table.

    ``tables`` holds the raw customers as ``raw_customers``, next to the clean tables and reports.
    """
    bucket = key_bucket("customer_id")
    tables.append("erased_customers", listed.filter("customer_id IS NOT NULL").select("customer_id").distinct())
    erased = tables.read("erased_customers", "customer_id string").distinct()
    raw = tables.read("raw_customers", raw_schema)
    touched = {r[0] for r in raw.join(erased, "customer_id", "left_semi").select(bucket).distinct().collect()}
    if touched:
        tables.replace("raw_customers", without_erased(tables, tables.read("raw_customers", raw_schema, touched)), bucket, touched)
        staged = S.stage_customers(tables.read("raw_customers", raw_schema, touched))
        tables.replace("clean_customers_changes", staged, bucket, touched)
        history = S.customer_history(tables.read("clean_customers_changes", staged.schema, touched))
        tables.replace("clean_customers", history, bucket, touched)
        people = tables.read("clean_customers", history.schema, touched).filter("is_current").join(
            erased, "customer_id", "left_semi").select(
            "customer_id", F.struct(F.col("full_name").alias("name"), F.col("customer_age").alias("age")).alias("_now"))
        report = tables.read("customer_360", report_schema(tables, history)).join(people, "customer_id", "left")
        known = F.col("_now").isNull()
        tables.replace("customer_360", report.withColumns({
            "full_name": F.when(known, F.col("full_name")).otherwise(F.col("_now.name")),
            "customer_age": F.when(known, F.col("customer_age")).otherwise(F.col("_now.age")),
        }).drop("_now"))
    tables.commit()
    return tables.read("raw_customers", raw_schema)


def report_schema(tables: TableSet, history: DataFrame):
    """Columns of the customer report."""
    empty = tables.spark.createDataFrame
    return G.customer_360(
        history, empty([], "customer_id string, balance decimal(18,2), is_active int, account_id string"),
        empty([], "account_id int, is_successful int, amount decimal(10,2), txn_timestamp timestamp")).schema


def store_tables(tables: TableSet, raw: dict[str, DataFrame]) -> None:
    """Store the raw customers next to the clean tables and reports made from ``raw``."""
    tables.append("raw_customers", raw["customers"], key_bucket("customer_id"))
    refresh(tables, raw)


def erase_closed_customers(spark: SparkSession, base: str) -> DataFrame:
    """The raw customer table after erasing everyone whose accounts are all closed."""
    raw = {feed: read_raw(spark, base, feed) for feed in FEEDS}
    tables = TableSet(spark, run_dir(spark, "erasure"))
    store_tables(tables, raw)
    accounts = tables.read("clean_accounts", S.stage_accounts(raw["accounts"]).schema)
    return erase(tables, closed_customers(accounts), raw["customers"].schema)
