"""Reports (gold): transaction trends, account segments, branch performance, customer 360.

Each report aggregates before it joins, so per-account or per-branch totals
are computed once with map-side partial aggregation and fan-out joins never
see raw transaction volume. Dimension sides (branch versions, per-branch
totals) are small; adaptive execution broadcasts them from their measured
runtime size rather than from a hint.

``history="current"`` joins only current versions of history tables;
``history="all"`` joins every version, reproducing reports that multiply
measures by the number of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import mean_half_up
from ledgerline.plans import silver as S


def numeric_account_id(c: str = "account_id") -> Column:
    """An account id read as a number: ``'001000000123'`` equals 1000000123; non-numeric ids are NULL."""
    return F.trim(F.col(c)).try_cast("bigint")


def _versions(history: DataFrame, mode: str) -> DataFrame:
    if mode not in ("current", "all"):
        raise ValueError(f"history must be 'current' or 'all', not {mode!r}")
    return history if mode == "all" else history.filter(F.col("is_current"))


def transaction_summary(transactions: DataFrame) -> DataFrame:
    """Monthly counts, successes, failures, total and mean amount per type and channel category."""
    return transactions.groupBy(
        "transaction_year", "transaction_month", F.col("txn_type").alias("transaction_type"), "channel_category"
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("is_successful") == 1).alias("successful_transaction_count"),
        F.count_if(F.col("is_successful") == 0).alias("failed_transactions_count"),
        F.sum("amount").alias("total_transaction_amount"),
        F.avg("amount").alias("average_transaction_amount"),
    )


def account_summary(accounts: DataFrame, branches: DataFrame, history: str = "current") -> DataFrame:
    """Accounts and balances per account type, category, balance segment and branch region.

    An account joined to k branch versions of one region weighs k in the
    sums and means but once in the distinct counts.
    """
    keys = ["account_type", "account_category", "balance_segment", "region"]
    weights = _versions(branches, history).groupBy("branch_code", "region").agg(F.count(F.lit(1)).alias("_k"))
    k = F.coalesce(F.col("_k"), F.lit(1))
    joined = accounts.join(weights, "branch_code", "left")
    per_holder = joined.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("_accounts"),
        F.sum(k).alias("_rows"),
        F.sum(F.col("balance") * k).alias("_balance"),
        F.sum(F.col("is_active") * k).alias("_active"),
        F.sum(F.col("account_age_years") * k).alias("_age"),
        F.sum(F.when(F.col("account_age_years").isNotNull(), k)).alias("_aged"),
    )
    grouped = per_holder.groupBy(*keys).agg(
        F.sum("_accounts").alias("account_count"),
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("_rows").alias("_rows"),
        F.sum("_balance").alias("_balance"),
        F.sum("_active").alias("active_account_count"),
        F.sum("_age").alias("_age"),
        F.sum("_aged").alias("_aged"),
    )
    mean6 = mean_half_up(F.col("_balance"), F.col("_rows"), 6, total_scale=2)
    return grouped.select(
        *keys,
        F.col("account_count").cast("bigint"),
        F.col("customer_count").cast("bigint"),
        F.col("_balance").cast("decimal(18,2)").alias("total_balance"),
        F.round(mean6, 2).cast("decimal(18,2)").alias("average_balance"),
        F.col("active_account_count").cast("bigint"),
        mean_half_up(F.col("_age"), F.col("_aged"), 2).cast("decimal(18,2)").alias("average_account_age"),
    )


def per_account_activity(transactions: DataFrame) -> DataFrame:
    """Transaction measures per numeric account id, computed once before any join."""
    return transactions.groupBy(F.col("account_id").cast("bigint").alias("_num")).agg(
        F.count(F.lit(1)).alias("_txns"),
        F.count_if(F.col("is_successful") == 1).alias("_ok"),
        F.count_if(F.col("is_successful") == 0).alias("_failed"),
        F.sum("amount").alias("_amount"),
        F.max("txn_timestamp").alias("_last"),
    )


def branch_summary(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame | None = None, history: str = "current",
    activity: DataFrame | None = None,
) -> DataFrame:
    """Accounts, holders, balances and transaction volume per branch, including empty branches.

    ``activity`` may hold stored results of :func:`per_account_activity` instead of ``transactions``.
    """
    activity = per_account_activity(transactions) if activity is None else activity
    acc = accounts.select(
        "branch_code", "customer_id", "balance", "is_active", numeric_account_id().alias("_num")
    ).join(activity.select("_num", "_amount", "_txns"), "_num", "left")
    per_holder = acc.groupBy("branch_code", "customer_id").agg(
        F.count(F.lit(1)).alias("_accounts"),
        F.sum("is_active").alias("_active"),
        F.sum("balance").alias("_balance"),
        F.sum("_amount").alias("_amount"),
        F.sum("_txns").alias("_txns"),
    )
    per_branch = per_holder.groupBy("branch_code").agg(
        F.sum("_accounts").alias("_accounts"),
        F.sum("_active").alias("_active"),
        F.count(F.lit(1)).alias("_holders"),
        F.sum("_balance").alias("_balance"),
        F.sum("_amount").alias("_amount"),
        F.sum("_txns").alias("_txns"),
    )
    versions = (
        _versions(branches, history)
        .groupBy("branch_code", "branch_name", "city", "region")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    k = F.col("_k")
    out = versions.join(per_branch, "branch_code", "left")
    return out.select(
        "branch_code", "branch_name", "city", "region",
        F.coalesce(F.col("_accounts"), F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce(F.col("_active") * k, F.lit(0)).cast("bigint").alias("active_account_count"),
        F.coalesce(F.col("_holders"), F.lit(0)).cast("bigint").alias("customer_count"),
        (F.col("_balance") * k).cast("decimal(28,2)").alias("total_balance"),
        F.coalesce(F.col("_amount") * k, F.lit(0)).cast("decimal(30,2)").alias("total_transaction_amount"),
        F.coalesce(F.col("_txns") * k, F.lit(0)).cast("bigint").alias("transaction_count"),
    ).orderBy("branch_code")


def customer_360(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame | None = None, history: str = "current",
    activity: DataFrame | None = None,
) -> DataFrame:
    """One row per customer (version) with holdings and transaction activity; missing measures are 0.

    ``activity`` may hold stored results of :func:`per_account_activity` instead of ``transactions``.
    """
    activity = per_account_activity(transactions) if activity is None else activity
    held = accounts.select("customer_id", "balance", "is_active", numeric_account_id().alias("_num")).join(
        activity, "_num", "left"
    )
    per_customer = held.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("balance").alias("_balance"),
        F.sum("is_active").alias("_active"),
        F.sum("_txns").alias("_txns"),
        F.sum("_ok").alias("_ok"),
        F.sum("_failed").alias("_failed"),
        F.sum("_amount").alias("_amount"),
        F.max("_last").alias("last_transaction_date"),
    )
    people = _versions(customers, history).select("customer_id", "full_name", "customer_age", "kyc_status")
    out = people.join(per_customer, "customer_id", "left")
    zero = F.lit(0)
    return out.select(
        "customer_id", "full_name", "customer_age", "kyc_status",
        F.coalesce("account_count", zero).cast("bigint").alias("account_count"),
        F.coalesce("_balance", zero).cast("decimal(28,2)").alias("total_balance"),
        F.coalesce("_active", zero).cast("bigint").alias("active_account_count"),
        F.coalesce("_txns", zero).cast("bigint").alias("total_transactions"),
        F.coalesce("_ok", zero).cast("bigint").alias("successful_transactions"),
        F.coalesce("_failed", zero).cast("bigint").alias("failed_transactions"),
        F.coalesce("_amount", zero).cast("decimal(20,2)").alias("total_transaction_amount"),
        "last_transaction_date",
    )


# ---------------------------------------------------------------- jobs over a folder of raw tables


def _silver(spark: SparkSession, tables: str):
    return S.silver_transactions(spark, tables), S.silver_accounts(spark, tables)


def gold_transaction_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly transaction trends report from the raw transactions."""
    return transaction_summary(S.silver_transactions(spark, tables))


def gold_account_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Account segmentation report against current branch versions."""
    return account_summary(S.silver_accounts(spark, tables), S.silver_branches(spark, tables), "current")


def gold_account_summary_all_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Account segmentation report against every branch version."""
    return account_summary(S.silver_accounts(spark, tables), S.silver_branches(spark, tables), "all")


def gold_branch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Branch performance report over current branch versions."""
    t, a = _silver(spark, tables)
    return branch_summary(S.silver_branches(spark, tables), a, t, "current")


def gold_branch_summary_all_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Branch performance report over every branch version."""
    t, a = _silver(spark, tables)
    return branch_summary(S.silver_branches(spark, tables), a, t, "all")


def gold_customer_360(spark: SparkSession, tables: str) -> DataFrame:
    """Holdings and activity per current customer."""
    t, a = _silver(spark, tables)
    return customer_360(S.silver_customers(spark, tables), a, t, "current")


def gold_customer_360_all_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Holdings and activity per customer version."""
    t, a = _silver(spark, tables)
    return customer_360(S.silver_customers(spark, tables), a, t, "all")
