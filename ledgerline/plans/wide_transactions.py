"""Clean transactions next to what was known about their account, holder and branch when they arrived.

Analyses read this one table instead of joining histories. New deliveries are added to it;
later changes of an account don't touch transactions that came before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.asof import as_of
from ledgerline.operators.changes import latest_per_key
from ledgerline.plans import gold as G
from ledgerline.plans import silver as S
from ledgerline.plans.incremental import CLEAN, clean_histories, merge_transactions, new_rows, store_changes, update_history
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet, key_bucket
from ledgerline.sources.tables import FEEDS, read_raw


def enrich(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions with the account, customer and branch details known when each one arrived.

    ``accounts`` are cleaned changes, ``customers`` and ``branches`` version histories. Details are looked up once for
    each account and delivery time, not for each transaction, so a busy account costs no more than others. The times
    at which an account was in one state stay together in one row until then.
    """
    later = [c for c in S.ACCOUNT_COLUMNS if c not in ("account_id", *S.ACCOUNT_ORDER, "process_datetime")]
    numbered = accounts.withColumn("_num", G.numeric_account_id()).filter("_num IS NOT NULL")
    own = latest_per_key(numbered, ["account_id", "ingest_datetime"], ["file_name", "balance", *later])
    states = first_account(own).select(
        "_num", F.col("ingest_datetime").alias("_since"), "customer_id", "account_type",
        F.col("status").alias("account_status"), "branch_code")
    moments = transactions.select(F.col("account_id").cast("bigint").alias("_num"), "ingest_datetime").filter(
        "_num IS NOT NULL").distinct()
    state = ["_num", *[c for c in states.columns if c not in ("_num", "_since")]]
    known = as_of(moments, states, "_num", "ingest_datetime", "_since").groupBy(*state).agg(
        F.collect_list(F.struct("ingest_datetime")).alias("_moments"))
    known = add_versions(known, customers, "customer_id", ["kyc_status", "age_group"])
    known = add_versions(known, branches, "branch_code", ["city", "region"])
    known = known.select(*state, F.inline("_moments"))
    return transactions.withColumn("_num", F.col("account_id").cast("bigint")).join(
        known, ["_num", "ingest_datetime"], "left").select(
        "txn_id", "account_id", "amount", "txn_timestamp", "transaction_direction", "channel_category", "status",
        "ingest_datetime", "customer_id", "account_type", "account_status", "branch_code", "kyc_status", "age_group", "city",
        "region")


def add_versions(known: DataFrame, history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that was valid then to each of a row's ``_moments``."""
    versions = history.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", *columns))).alias("_versions"))
    there = known.schema["_moments"].dataType.elementType.fieldNames()

    def with_version(moment: Column) -> Column:
        begun = F.filter("_versions", lambda version: version["valid_from"] <= moment["ingest_datetime"])
        valid = F.try_element_at(begun, F.lit(-1))
        return F.struct(*[moment[c].alias(c) for c in there], *[valid[c].alias(c) for c in columns])

    return known.join(versions, key, "left").withColumn("_moments", F.transform("_moments", with_version)).drop("_versions")


def first_account(states: DataFrame) -> DataFrame:
    """One state per numeric id and time: the one that sorts last among accounts, then the smaller text id."""
    order = [F.desc_nulls_last("file_name"), F.desc_nulls_last("balance"), F.asc("account_id")]
    place = F.row_number().over(Window.partitionBy("_num", "ingest_datetime").orderBy(*order))
    return states.withColumn("_place", place).filter("_place = 1").drop("_place")


def add_deliveries(tables: TableSet, raw: dict[str, DataFrame]) -> DataFrame:
    """Add the transactions of all new deliveries in ``raw`` to the stored wide table, and return it."""
    fresh = {feed: new_rows(tables, feed, raw[feed]) for feed in FEEDS}
    staged = {feed: None if rows is None else CLEAN[feed](rows) for feed, rows in fresh.items()}
    schema = {feed: CLEAN[feed](raw[feed]).schema for feed in FEEDS}
    if staged["accounts"] is not None:
        tables.append("account_changes", staged["accounts"], key_bucket("account_id"))
    update_history(tables, "clean_customers", "customer_id", staged["customers"], S.customer_history)
    update_history(tables, "clean_branches", "branch_code", staged["branches"], S.branch_history)
    details = tables.read("account_changes", schema["accounts"]), *clean_histories(tables, schema)
    if staged["transactions"] is not None:
        changes = merge_transactions(tables, "clean_transactions", staged["transactions"])
        store_changes(tables, "wide_transactions", enrich(changes.filter("sign = 1"), *details), changes.filter("sign = -1"))
    tables.commit()
    empty = tables.spark.createDataFrame([], schema["transactions"])
    return tables.read("wide_transactions", enrich(empty, *details).schema)


def transactions_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Store all clean transactions with the details known when they arrived."""
    tables = TableSet(spark, run_dir(spark, "wide_transactions"))
    return add_deliveries(tables, {feed: read_raw(spark, base, feed) for feed in FEEDS})
