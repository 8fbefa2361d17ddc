"""Why reports built on the same data show different totals.

The branch and customer reports reach transactions through accounts and their owners. They leave out what has
no account or no owner, and repeat a transaction that belongs to several accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.reuse import shared
from ledgerline.plans import gold as G
from ledgerline.plans import silver as S

#: The reports, each with the account column that names the owner.
OWNERS = {"branch_summary": "branch_code", "customer_360": "customer_id"}


def report_reconciliation(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame, customers: DataFrame,
) -> DataFrame:
    """Per report, measure and reason: how many items the report leaves out or repeats, and their amount.

    Transactions are added up per account id before they meet accounts. Reasons without items have zeros.
    """
    held = accounts.select(*OWNERS.values(), "balance", G.numeric_account_id().alias("_num"))
    for (report, column), owners in zip(OWNERS.items(), (branches, customers), strict=True):
        current = owners.filter("is_current").select(column, F.lit(1).alias(report)).distinct()
        held = held.join(current, column, "left")
    held = shared(held)
    matches = held.filter("_num IS NOT NULL").groupBy("_num").agg(*[F.count(report).alias(report) for report in OWNERS])
    activity = G.per_account_activity(transactions).select("_num", "_txns", "_amount").join(
        matches.withColumn("_known", F.lit(True)), "_num", "left")

    def totals(rows: DataFrame, measure: str, count, amount, times: dict) -> DataFrame:
        """One row per entry of ``times``, which tells how often each of ``rows`` counts for a report and reason."""
        zero = F.lit(0)
        sums = rows.agg(*[F.struct(
            F.lit(report).alias("report"), F.lit(measure).alias("measure"), F.lit(reason).alias("reason"),
            F.coalesce(F.sum(n * count), zero).cast("bigint").alias("items"),
            F.coalesce(F.sum(n * amount), zero).cast("decimal(38,2)").alias("amount"),
        ).alias(f"_{i}") for i, ((report, reason), n) in enumerate(times.items())])
        return sums.select(F.inline(F.array(*sums.columns)))

    missed, without, flows = F.col("_known").isNull(), {}, {}
    for report in OWNERS:
        owned = F.col(report)
        flows[report, "no account"] = F.when(missed, 1)
        flows[report, "no owner"] = F.when(owned == 0, 1)
        flows[report, "repeated"] = F.when(owned > 1, owned - 1)
        without[report, "no owner"] = F.when(owned.isNull(), 1)
    return totals(activity, "transactions", F.col("_txns"), F.col("_amount"), flows).unionByName(
        totals(held, "balances", F.lit(1), F.col("balance"), without))


def report_reconciliation_report(spark: SparkSession, tables: str) -> DataFrame:
    """What the branch and customer reports leave out or repeat, over all raw tables."""
    return report_reconciliation(
        S.silver_transactions(spark, tables), S.silver_accounts(spark, tables),
        S.silver_branches(spark, tables), S.silver_customers(spark, tables))
