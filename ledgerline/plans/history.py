"""Questions over version history: point-in-time views, transitions, change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.changes import latest_per_key, snapshot_diff, valid_at
from ledgerline.operators.reuse import shared
from ledgerline.plans import silver as S
from ledgerline.plans.gold import numeric_account_id
from ledgerline.sources.tables import read_raw

DEFAULT_INSTANT = "2024-07-01 00:00:00"


def customers_as_of(history: DataFrame, instant: str = DEFAULT_INSTANT) -> DataFrame:
    """The customer versions valid at ``instant``."""
    return valid_at(history, instant).select(
        "customer_id", "full_name", "kyc_status", "branch_code", "email", "phone_number", "pan_number",
        "valid_from", "valid_to",
    )


def branches_as_of(history: DataFrame, instant: str = DEFAULT_INSTANT) -> DataFrame:
    """The branch versions valid at ``instant``."""
    return valid_at(history, instant).select(
        "branch_code", "branch_name", "city", "state", "region", "branch_type", "valid_from", "valid_to"
    )


def _with_previous(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("valid_from")
    return history.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in cols], F.row_number().over(w).alias("_pos"))


def kyc_status_transitions(history: DataFrame) -> DataFrame:
    """Counts of KYC status changes between consecutive customer versions."""
    p = _with_previous(history, "customer_id", ["kyc_status"])
    moves = p.filter((F.col("_pos") > 1) & ~F.col("kyc_status").eqNullSafe(F.col("_prev_kyc_status")))
    return moves.groupBy(F.col("_prev_kyc_status").alias("from_status"), F.col("kyc_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


def customer_change_summary(history: DataFrame) -> DataFrame:
    """Per customer: versions, first and current start, and changes per attribute."""
    p = _with_previous(history, "customer_id", ["kyc_status", "email", "phone_number", "branch_code", "first_name", "last_name"])
    later = F.col("_pos") > 1

    def changed(*cols):
        same = F.lit(True)
        for c in cols:
            same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        return F.count_if(later & ~same)

    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seen"),
        F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_since"),
        changed("kyc_status").alias("kyc_changes"),
        changed("email").alias("email_changes"),
        changed("phone_number").alias("phone_changes"),
        changed("branch_code").alias("branch_changes"),
        changed("first_name", "last_name").alias("name_changes"),
    )


def branch_relocations(history: DataFrame) -> DataFrame:
    """Branch versions whose city differs from the previous version's."""
    p = _with_previous(history, "branch_code", ["city"])
    return p.filter((F.col("_pos") > 1) & ~F.col("city").eqNullSafe(F.col("_prev_city"))).select(
        "branch_code", F.col("valid_from").alias("changed_at"), F.col("_prev_city").alias("old_city"),
        F.col("city").alias("new_city"),
    )


def transactions_region_at_time(t: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Region valid at each transaction's time next to the current region.

    Branch versions join on the exact code and the time they cover. They do
    not overlap, so each transaction meets one of them at most.
    """
    tx = t.filter(F.col("txn_timestamp").isNotNull()).select(
        "txn_id", F.col("account_id").cast("bigint").alias("_num"), "txn_timestamp", "amount"
    )
    acc = accounts.select(F.col("account_id").alias("_acc"), numeric_account_id().alias("_num"), "branch_code")
    versions = branches.select(
        F.col("branch_code").alias("_code"), F.col("region").alias("region_at_time"), "valid_from", "valid_to"
    )
    covers = (
        (F.col("branch_code") == F.col("_code"))
        & (F.col("valid_from") <= F.col("txn_timestamp"))
        & (F.col("valid_to").isNull() | (F.col("txn_timestamp") < F.col("valid_to")))
    )
    current = branches.filter("is_current").select("branch_code", F.col("region").alias("region_current"))
    return (
        tx.join(acc, "_num")
        .join(versions, covers, "left")
        .join(current, "branch_code", "left")
        .select("txn_id", F.col("_acc").alias("account_id"), "txn_timestamp", "branch_code", "region_at_time",
                "region_current", "amount")
    )


def account_status_changes(staged: DataFrame) -> DataFrame:
    """Timeline of account status changes across accepted deliveries."""
    per_delivery = latest_per_key(staged, ["account_id", "ingest_datetime"], ["file_name", "balance"])
    w = Window.partitionBy("account_id").orderBy("ingest_datetime")
    p = per_delivery.select("account_id", "ingest_datetime", "status", F.lag("status").over(w).alias("_prev"),
                            F.row_number().over(w).alias("_pos"))
    return p.filter((F.col("_pos") > 1) & ~F.col("status").eqNullSafe(F.col("_prev"))).select(
        "account_id", F.col("ingest_datetime").alias("changed_at"), F.col("_prev").alias("from_status"),
        F.col("status").alias("to_status"),
    )


def status_transitions_by_month(changes: DataFrame) -> DataFrame:
    """Monthly counts of account status changes, e.g. dormant accounts reactivated."""
    return changes.groupBy(
        F.trunc(F.to_date("changed_at"), "month").alias("month_start"), "from_status", "to_status"
    ).agg(F.count(F.lit(1)).alias("accounts"))


def _account_snapshots(raw_accounts: DataFrame, cutoff: str):
    staged = shared(S.stage_accounts(raw_accounts))
    before = S.latest_accounts(staged.filter(F.col("ingest_datetime") <= F.lit(cutoff).cast("timestamp")))
    after = S.latest_accounts(staged)
    return before, after


ACCOUNT_FEED_COLUMNS = [
    "customer_id", "balance", "opened_date", "account_type", "currency", "branch_code", "status",
    "file_name", "ingest_datetime",
]


def change_feed_accounts(raw_accounts: DataFrame, cutoff: str = DEFAULT_INSTANT) -> DataFrame:
    """Inserts, deletes and update images of the latest-state accounts between ``cutoff`` and now."""
    before, after = _account_snapshots(raw_accounts, cutoff)
    compared = [c for c in S.ACCOUNT_COLUMNS if c not in ("account_id", "process_datetime")]
    diff = snapshot_diff(before, after, ["account_id"], compared)
    return diff.select("change_type", "account_id", *ACCOUNT_FEED_COLUMNS)


def balance_segment_migration(raw_accounts: DataFrame, cutoff: str = DEFAULT_INSTANT) -> DataFrame:
    """Accounts moving between balance segments between ``cutoff`` and now, with balance change."""
    before, after = _account_snapshots(raw_accounts, cutoff)
    b = before.select("account_id", F.col("balance_segment").alias("from_segment"), F.col("balance").alias("_b"))
    a = after.select("account_id", F.col("balance_segment").alias("to_segment"), F.col("balance").alias("_a"))
    return b.join(a, "account_id").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.col("_a") - F.col("_b")).cast("decimal(29,2)").alias("balance_change"),
    )


# ---------------------------------------------------------------- jobs


def customers_as_of_report(spark: SparkSession, tables: str) -> DataFrame:
    return customers_as_of(S.silver_customers(spark, tables))


def branches_as_of_report(spark: SparkSession, tables: str) -> DataFrame:
    return branches_as_of(S.silver_branches(spark, tables))


def kyc_status_transitions_report(spark: SparkSession, tables: str) -> DataFrame:
    return kyc_status_transitions(S.silver_customers(spark, tables))


def customer_change_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    return customer_change_summary(S.silver_customers(spark, tables))


def branch_relocations_report(spark: SparkSession, tables: str) -> DataFrame:
    return branch_relocations(S.silver_branches(spark, tables))


def transactions_region_at_time_report(spark: SparkSession, tables: str) -> DataFrame:
    return transactions_region_at_time(
        S.silver_transactions(spark, tables), S.silver_accounts(spark, tables), S.silver_branches(spark, tables)
    )


def account_status_changes_report(spark: SparkSession, tables: str) -> DataFrame:
    return account_status_changes(S.staged_accounts(spark, tables))


def status_transitions_by_month_report(spark: SparkSession, tables: str) -> DataFrame:
    return status_transitions_by_month(account_status_changes(S.staged_accounts(spark, tables)))


def change_feed_accounts_report(spark: SparkSession, tables: str) -> DataFrame:
    return change_feed_accounts(read_raw(spark, tables, "accounts"))


def balance_segment_migration_report(spark: SparkSession, tables: str) -> DataFrame:
    return balance_segment_migration(read_raw(spark, tables, "accounts"))
