"""Rule violations per delivery, counted before any row is dropped and kept for good.

Each run counts only deliveries that it has not seen. A feed that gets worse shows as a
rising share of failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import Rule
from ledgerline.plans import rules as R
from ledgerline.plans import silver as S
from ledgerline.plans.incremental import new_rows
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import FEEDS, read_raw

RULE_COUNTS = "dataset string, rule string, action string, ingest_datetime timestamp, evaluated bigint, failed bigint"


def count_violations(rows: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows and violations of each rule for every ingest time in ``rows``."""
    counted = rows.groupBy("ingest_datetime").agg(
        F.count("*").alias("rows"), *[F.count_if(~r.passes()).alias(f"failed_{i}") for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"), F.col(f"failed_{i}").alias("failed"))
               for i, r in enumerate(rules)]
    return counted.select("ingest_datetime", "rows", F.inline(F.array(*entries))).select(
        F.lit(dataset).alias("dataset"), "rule", "action", "ingest_datetime", F.col("rows").alias("evaluated"), "failed")


def record_violations(tables: TableSet, raw: dict[str, DataFrame]) -> DataFrame:
    """Count rule violations of all new deliveries before any row is dropped, and return the whole stored history."""
    checked = {
        "transactions": (S.parse_transactions, R.TRANSACTION_RULES),
        "accounts": (S.standardise_accounts, R.ACCOUNT_RULES),
        "customers": (S.standardise_customers, R.CUSTOMER_RULES),
        "branches": (S.standardise_branches, R.BRANCH_RULES),
    }
    for feed, (standardise, rules) in checked.items():
        fresh = new_rows(tables, feed, raw[feed])
        if fresh is not None:
            tables.append("rule_counts", count_violations(standardise(fresh), feed, rules))
    tables.commit()
    return tables.read("rule_counts", RULE_COUNTS).groupBy("dataset", "rule", "ingest_datetime", "action").agg(
        F.sum("evaluated").alias("evaluated"), F.sum("failed").alias("failed")).withColumn(
        "failed_share", F.col("failed") / F.col("evaluated"))


def expectation_history(spark: SparkSession, base: str) -> DataFrame:
    """Stored share of rows that violate each data-quality rule, per delivery time."""
    tables = TableSet(spark, run_dir(spark, "rule_history"))
    return record_violations(tables, {feed: read_raw(spark, base, feed) for feed in FEEDS})
