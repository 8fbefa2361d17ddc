"""Per-account behaviour over time: running balances, sessions, gaps, bursts and alerts.

All of these order an account's transactions in time. They use the bucketed
operators in :mod:`ledgerline.operators.ordered`, so a single very busy
account is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordered import MICROS, previous_time, range_counts, running_aggregates
from ledgerline.operators.quantiles import nearest_rank
from ledgerline.operators.reuse import shared
from ledgerline.plans import silver as S


def _timed(t: DataFrame) -> DataFrame:
    return t.filter(F.col("txn_timestamp").isNotNull())


def account_running_net_flow(t: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Running net flow of each account after every successful timed transaction."""
    ok = _timed(t).filter(F.col("status") == "SUCCESS")
    d = F.col("transaction_direction")
    signed = (
        F.when(d == "INBOUND", F.col("amount"))
        .when(d == "OUTBOUND", -F.col("amount"))
        .otherwise(F.lit(0))
        .cast("decimal(11,2)")
    )
    rows = ok.select("txn_id", "account_id", "txn_timestamp", signed.alias("signed_amount"))
    run = running_aggregates(
        rows, ["account_id"], ["txn_timestamp", "txn_id"],
        sums={"running_net": F.col("signed_amount")}, position="txn_seq", bucket_seconds=bucket_seconds,
    )
    return run.select(
        "txn_id", "account_id", "txn_timestamp", "signed_amount",
        F.col("running_net").cast("decimal(21,2)"), F.col("txn_seq").cast("bigint"),
    )


def account_sessions(t: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Activity sessions per account, split by gaps over ``gap_minutes``."""
    rows = _timed(t).select("txn_id", "account_id", "txn_timestamp", "amount", "status")
    with_prev = previous_time(rows, ["account_id"], ["txn_timestamp", "txn_id"], "_prev", bucket_seconds)
    gap = F.unix_micros(F.col("txn_timestamp")) - F.unix_micros(F.col("_prev"))
    starts = F.col("_prev").isNull() | (gap > F.lit(gap_minutes * 60 * MICROS))
    marked = with_prev.withColumn("_start_ts", F.when(starts, F.col("txn_timestamp")))
    located = running_aggregates(
        marked, ["account_id"], ["txn_timestamp", "txn_id"],
        maxes={"session_start": F.col("_start_ts")}, bucket_seconds=bucket_seconds,
    )
    return located.groupBy("account_id", "session_start").agg(
        F.max("txn_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if(F.col("status") == "SUCCESS").alias("successful"),
    )


def interarrival_stats(t: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per account: smallest, median and largest gap between consecutive transactions."""
    rows = _timed(t).select("txn_id", "account_id", "txn_timestamp")
    with_prev = previous_time(rows, ["account_id"], ["txn_timestamp", "txn_id"], "_prev", bucket_seconds)
    gaps = with_prev.filter(F.col("_prev").isNotNull()).withColumn(
        "gap", ((F.unix_micros("txn_timestamp") - F.unix_micros("_prev")) / F.lit(MICROS)).cast("double")
    )
    med = nearest_rank(gaps, ["account_id"], "gap", {"median_gap_seconds": 0.5})
    extremes = gaps.groupBy("account_id").agg(
        (F.count(F.lit(1)) + 1).alias("txns"),
        F.min("gap").alias("min_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
    )
    return extremes.join(med.drop("rows"), "account_id").select(
        "account_id", "txns", "min_gap_seconds", "median_gap_seconds", "max_gap_seconds"
    )


def velocity_peaks(t: DataFrame, window_minutes: int = 60, threshold: int = 5) -> DataFrame:
    """Account-days whose transactions reach ``threshold`` within one window."""
    rows = _timed(t).select("txn_id", "account_id", "txn_timestamp")
    bursts = range_counts(rows, ["account_id"], "txn_timestamp", "burst", 0, window_minutes * 60 * MICROS - 1)
    day = bursts.withColumn("txn_date", F.to_date("txn_timestamp"))
    per_day = day.groupBy("account_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.max("burst").alias("max_burst"),
        F.max(F.struct(F.col("burst"), (-F.unix_micros("txn_timestamp")).alias("_neg"))).alias("_peak"),
    )
    return per_day.filter(F.col("max_burst") >= threshold).select(
        "account_id", "txn_date", "txn_count", F.col("max_burst").cast("bigint"),
        F.timestamp_micros(-F.col("_peak._neg")).alias("peak_start"),
    )


def structuring_alerts(t: DataFrame, low: str = "40000.00", high: str = "49999.99", hours: int = 24, threshold: int = 3) -> DataFrame:
    """Accounts with repeated successful amounts just below the reporting band within a day."""
    q = _timed(t).filter(
        (F.col("status") == "SUCCESS") & F.col("amount").between(F.lit(low).cast("decimal(10,2)"), F.lit(high).cast("decimal(10,2)"))
    ).select("txn_id", "account_id", "txn_timestamp", "amount")
    counted = range_counts(q, ["account_id"], "txn_timestamp", "window_count", -(hours * 3600 * MICROS - 1), 0)
    alert = F.col("window_count") >= threshold
    per_account = counted.groupBy("account_id").agg(
        F.min(F.when(alert, F.col("txn_timestamp"))).alias("first_alert_at"),
        F.count_if(alert).alias("alert_points"),
        F.max("window_count").cast("bigint").alias("max_window_count"),
        F.sum("amount").cast("decimal(20,2)").alias("qualifying_amount"),
    )
    return per_account.filter(F.col("alert_points") > 0)


def possible_double_charges(t: DataFrame, seconds: int = 600) -> DataFrame:
    """Band self-join: rows meet only within the same account, amount, type, channel and adjacent time buckets."""
    keys = ["account_id", "amount", "txn_type", "channel"]
    rows = _timed(t).select("txn_id", *keys, F.unix_seconds("txn_timestamp").alias("_s"))
    rows = shared(rows.withColumn("_b", F.floor(F.col("_s") / F.lit(seconds))))
    left = rows.select(*keys, "_b", F.col("txn_id").alias("_lid"), F.col("_s").alias("_ls"))
    right_own = rows.select(*keys, "_b", F.col("txn_id").alias("_rid"), F.col("_s").alias("_rs"))
    right_next = right_own.withColumn("_b", F.col("_b") - 1)
    right = right_own.unionByName(right_next)
    earlier = (F.col("_ls") < F.col("_rs")) | ((F.col("_ls") == F.col("_rs")) & (F.col("_lid") < F.col("_rid")))
    pairs = left.join(right, [*keys, "_b"]).filter(earlier & (F.col("_rs") - F.col("_ls") <= seconds))
    return pairs.select(
        F.least("_lid", "_rid").alias("first_txn_id"),
        F.greatest("_lid", "_rid").alias("second_txn_id"),
        "account_id", "amount",
        (F.col("_rs") - F.col("_ls")).cast("bigint").alias("seconds_apart"),
    )


def amount_outliers_per_account(t: DataFrame, min_rows: int = 20, factor: int = 10) -> DataFrame:
    """Successful transactions far above their account's median, by a median-deviation score."""
    ok = shared(t.filter(F.col("status") == "SUCCESS").select("txn_id", "account_id", "amount"))
    med = nearest_rank(ok, ["account_id"], "amount", {"m": 0.5}).filter(F.col("rows") >= min_rows)
    dev = ok.join(med.select("account_id", "m"), "account_id").withColumn("_dev", F.abs(F.col("amount") - F.col("m")))
    mad = nearest_rank(dev, ["account_id"], "_dev", {"mad": 0.5}).select("account_id", "mad")
    scored = dev.join(mad, "account_id").filter(
        (F.col("mad") > 0) & (F.col("amount") > F.col("m") + F.lit(factor) * F.col("mad"))
    )
    return scored.select(
        "txn_id", "account_id", "amount",
        F.col("m").cast("decimal(10,2)").alias("account_median"),
        F.col("mad").cast("decimal(10,2)").alias("account_mad"),
        ((F.col("amount") - F.col("m")) / F.col("mad")).cast("double").alias("score"),
    )


# ---------------------------------------------------------------- jobs


def account_running_net_flow_report(spark: SparkSession, tables: str) -> DataFrame:
    return account_running_net_flow(S.silver_transactions(spark, tables))


def account_sessions_report(spark: SparkSession, tables: str) -> DataFrame:
    return account_sessions(S.silver_transactions(spark, tables))


def interarrival_stats_report(spark: SparkSession, tables: str) -> DataFrame:
    return interarrival_stats(S.silver_transactions(spark, tables))


def velocity_peaks_report(spark: SparkSession, tables: str) -> DataFrame:
    return velocity_peaks(S.silver_transactions(spark, tables))


def structuring_alerts_report(spark: SparkSession, tables: str) -> DataFrame:
    return structuring_alerts(S.silver_transactions(spark, tables))


def possible_double_charges_report(spark: SparkSession, tables: str) -> DataFrame:
    return possible_double_charges(S.silver_transactions(spark, tables))


def amount_outliers_per_account_report(spark: SparkSession, tables: str) -> DataFrame:
    return amount_outliers_per_account(S.silver_transactions(spark, tables))
