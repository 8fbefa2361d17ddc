"""Publish clean tables and reports: stored as Parquet, labelled, and replaced as a whole.

Each run writes a folder of its own and then points the table at it. Readers
see the old table or the new one, never half of either, and a run that fails
leaves the old one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import audits, gold, silver
from ledgerline.plans import rules as R
from ledgerline.plans.refresh import GOLD_COMMENTS
from ledgerline.session import run_dir
from ledgerline.sources.store import label_table


def publish(spark: SparkSession, df: DataFrame, name: str, comment: str, layer: str) -> DataFrame:
    """Store ``df`` as table ``name`` in place of its last version, and return the stored rows."""
    path = run_dir(spark, f"tables/{name}")
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    label_table(spark, name, path, stored.schema, comment, {"quality": layer, "layer": layer}, partitioned=False)
    return stored


def _clean(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(spark, df, name, R.TABLE_LABELS[name][0], "silver")


def _report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(spark, df, name, GOLD_COMMENTS[name], "gold")


def clean_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Store the clean transactions of the raw tables in ``tables``."""
    return _clean(spark, silver.silver_transactions(spark, tables), "clean_transactions")


def clean_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Store the latest state of every account."""
    return _clean(spark, silver.silver_accounts(spark, tables), "clean_accounts")


def clean_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Store the version history of customers."""
    return _clean(spark, silver.silver_customers(spark, tables), "clean_customers")


def clean_branches(spark: SparkSession, tables: str) -> DataFrame:
    """Store the version history of branches."""
    return _clean(spark, silver.silver_branches(spark, tables), "clean_branches")


def rejected_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Store the raw transactions that the clean table does not keep, each with its reason."""
    rows = audits.quarantine_report(spark, tables)
    return publish(spark, rows, "rejected_transactions", "Raw transactions left out of the clean table, with reasons", "quarantine")


def rule_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Store how many rows pass and fail each data-quality rule."""
    rows = audits.expectation_report_job(spark, tables)
    return publish(spark, rows, "rule_violations", "Rows that pass and fail each data-quality rule", "audit")


def transaction_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Store the monthly transaction trends."""
    return _report(spark, gold.gold_transaction_summary(spark, tables), "transaction_summary")


def account_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Store the account segments."""
    return _report(spark, gold.gold_account_summary(spark, tables), "account_summary")


def branch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Store the branch performance report; rows come in order of the branch code."""
    return _report(spark, gold.gold_branch_summary(spark, tables), "branch_summary").orderBy("branch_code")


def customer_360(spark: SparkSession, tables: str) -> DataFrame:
    """Store holdings and activity per current customer."""
    return _report(spark, gold.gold_customer_360(spark, tables), "customer_360")
