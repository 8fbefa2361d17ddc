"""What account balances were from day to day, and whether transactions explain how they changed.

Balances come with deliveries and hold until the next one, so they are steps in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import mean_half_up
from ledgerline.operators.changes import latest_per_key
from ledgerline.operators.reuse import shared
from ledgerline.plans import gold as G
from ledgerline.plans import silver as S


def delivered_states(staged: DataFrame) -> DataFrame:
    """One state per account and delivery time, chosen as for the latest state of an account."""
    return latest_per_key(staged.drop("process_datetime"), ["account_id", "ingest_datetime"], ["file_name", "balance"])


def average_daily_balance(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Mean, lowest and closing balance of each account in each month from ``first`` to ``last``.

    Each balance weighs as many days as it held; no row per day is made.
    """
    day = F.to_date("ingest_datetime")
    closing = latest_per_key(delivered_states(staged).withColumn("since", day), ["account_id", "since"], ["ingest_datetime"])
    following = F.lead("since").over(Window.partitionBy("account_id").orderBy("since"))
    start, end = F.lit(first.replace(day=1)), F.add_months(F.lit(last.replace(day=1)), 1)
    held = closing.select(
        "account_id", "balance", F.greatest("since", start).alias("since"), F.least(F.coalesce(following, end), end).alias("until"),
    ).filter("since < until")
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    month_end = F.add_months("month_start", 1)
    days = F.datediff(F.least("until", month_end), F.greatest("since", F.col("month_start")))
    parts = held.withColumn("month_start", F.explode(months)).withColumn("days", days)
    return parts.groupBy("account_id", "month_start").agg(
        F.sum("days").cast("int").alias("days"),
        F.sum(F.col("balance") * F.col("days")).alias("total"),
        F.min("balance").alias("lowest_balance"),
        F.max(F.when(F.col("until") >= month_end, F.col("balance"))).alias("closing_balance"),
    ).select(
        "account_id", "month_start", "days",
        mean_half_up(F.col("total"), F.col("days"), 2, total_scale=2).cast("decimal(18,2)").alias("average_balance"),
        "lowest_balance", "closing_balance")


def balance_reconciliation(staged: DataFrame, transactions: DataFrame) -> DataFrame:
    """Change of balance between consecutive deliveries of an account next to its successful transactions in between.

    The flow between two times is the difference of the flows up to each. Whole days are added up first, so a
    busy account brings one row per day; only the day of a delivery is looked at by the minute.
    """
    num, day = F.col("account_id").cast("bigint").alias("_num"), F.to_date("txn_timestamp").alias("day")
    signed = F.when(F.col("transaction_direction") == "INBOUND", F.col("amount")).when(
        F.col("transaction_direction") == "OUTBOUND", -F.col("amount")).otherwise(0)
    moved = shared(transactions.filter("status = 'SUCCESS' AND txn_timestamp IS NOT NULL").select(
        num, day, "txn_timestamp", signed.cast("decimal(20,2)").alias("flow")))
    states = shared(delivered_states(staged).select(
        "account_id", "ingest_datetime", "balance", G.numeric_account_id().alias("_num")))
    times = states.filter("_num IS NOT NULL").select("_num", F.to_date("ingest_datetime").alias("day"), "ingest_datetime").distinct()
    same_day = times.join(moved, ["_num", "day"]).filter(F.col("txn_timestamp") <= F.col("ingest_datetime")).groupBy(
        "_num", "ingest_datetime").agg(F.count("*").alias("n_day"), F.sum("flow").alias("flow_day"))
    daily = moved.groupBy("_num", "day").agg(F.count("*").alias("n"), F.sum("flow").alias("flow"))
    earlier = Window.partitionBy("_num").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    before = daily.unionByName(times, allowMissingColumns=True).select(
        "_num", "ingest_datetime", F.sum("n").over(earlier).alias("n"), F.sum("flow").over(earlier).alias("flow"),
    ).filter("ingest_datetime IS NOT NULL")
    key, none = ["_num", "ingest_datetime"], F.lit(0)
    known = states.join(before, key, "left").join(same_day, key, "left").select(
        "account_id", "ingest_datetime", "balance",
        (F.coalesce("n", none) + F.coalesce("n_day", none)).alias("n"),
        (F.coalesce("flow", none) + F.coalesce("flow_day", none)).alias("flow"))
    order = Window.partitionBy("account_id").orderBy("ingest_datetime")
    pairs = known.select("*", *[F.lag(c).over(order).alias(f"last_{c}") for c in ("ingest_datetime", "balance", "n", "flow")])
    flow = (F.col("flow") - F.col("last_flow")).cast("decimal(21,2)")
    return pairs.filter("last_ingest_datetime IS NOT NULL").select(
        "account_id", F.col("last_ingest_datetime").alias("from_time"), F.col("ingest_datetime").alias("to_time"),
        F.col("last_balance").alias("opening_balance"), F.col("balance").alias("closing_balance"),
        (F.col("n") - F.col("last_n")).alias("txn_count"), flow.alias("net_flow"),
        (F.col("balance") - F.col("last_balance") - flow).cast("decimal(22,2)").alias("unexplained"))


def branch_deposit_movements(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What changed the total balance of each branch in each month from ``first`` to ``last``.

    Only months in which an account was delivered bring rows; a branch's balance is the sum of all its changes so far.
    NULL counts as a branch.
    """
    start, end = F.lit(first.replace(day=1)), F.lit(last.replace(day=1))
    month = F.greatest(F.trunc("ingest_datetime", "month"), F.add_months(start, -1))  # what was before is one opening step
    states = latest_per_key(
        staged.drop("process_datetime").withColumn("month_start", month).filter(F.col("month_start") <= end),
        ["account_id", "month_start"], S.ACCOUNT_ORDER)
    order = Window.partitionBy("account_id").orderBy("month_start")
    steps = states.select("month_start", "branch_code", "balance", *[
        F.lag(c).over(order).alias(f"last_{c}") for c in ("branch_code", "balance")])
    known, stayed = F.col("last_balance").isNotNull(), F.col("branch_code").eqNullSafe(F.col("last_branch_code"))
    parts = ("new_accounts", "moved_in", "moved_out", "balance_change")

    def effect(branch: str, accounts: Column, **amounts: Column) -> Column:
        zero = F.lit(0)
        return F.struct(F.col(branch).alias("branch_code"), accounts.alias("accounts"), *[
            F.coalesce(amounts.get(p, zero), zero).cast("decimal(18,2)").alias(p) for p in parts])

    here = effect(
        "branch_code", F.when(known & stayed, 0).otherwise(1), new_accounts=F.when(~known, F.col("balance")),
        moved_in=F.when(known & ~stayed, F.col("last_balance")), balance_change=F.col("balance") - F.col("last_balance"))
    there = F.when(known & ~stayed, effect("last_branch_code", F.lit(-1), moved_out=F.col("last_balance")))
    changes = steps.select("month_start", F.inline(F.array_compact(F.array(here, there)))).groupBy(
        "branch_code", "month_start").agg(*[F.sum(c).alias(c) for c in ("accounts", *parts)])
    changes = shared(changes)
    every = changes.select("branch_code").distinct().withColumn(
        "month_start", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))))
    months = changes.unionByName(every, allowMissingColumns=True).groupBy("branch_code", "month_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("accounts", *parts)])
    so_far = Window.partitionBy("branch_code").orderBy("month_start")
    grown = F.expr("new_accounts + moved_in - moved_out + balance_change")
    totals = months.select("*", F.sum(grown).over(so_far).alias("closing_balance"), F.sum("accounts").over(so_far).alias("n"))
    amount = {"opening_balance": F.col("closing_balance") - grown, **{p: F.col(p) for p in parts},
              "closing_balance": F.col("closing_balance")}
    return totals.filter((F.col("month_start") >= start) & ((F.col("n") > 0) | (F.col("n") > F.col("accounts")))).select(
        "branch_code", "month_start", *[c.cast("decimal(28,2)").alias(name) for name, c in amount.items()])


def average_daily_balance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Balances of every account per month of 2024."""
    return average_daily_balance(S.staged_accounts(spark, tables), dt.date(2024, 1, 1), dt.date(2024, 12, 1))


def balance_reconciliation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Balance changes that transactions do or don't explain, for all accounts."""
    return balance_reconciliation(S.staged_accounts(spark, tables), S.silver_transactions(spark, tables))


def branch_deposit_movements_report(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly changes of every branch's total balance in 2024."""
    return branch_deposit_movements(S.staged_accounts(spark, tables), dt.date(2024, 1, 1), dt.date(2024, 12, 1))
