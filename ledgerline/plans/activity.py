"""Transaction activity analyses over the clean tables.

Every analysis aggregates transactions per account (or per account and
month) before joining accounts or customers, so joins see one row per
account instead of raw volume, and a hot account is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.reuse import shared
from ledgerline.plans import silver as S
from ledgerline.plans.gold import numeric_account_id

def _zero2():
    return F.lit(0).cast("decimal(20,2)")


def _success_timed(t: DataFrame) -> DataFrame:
    return t.filter((F.col("status") == "SUCCESS") & F.col("txn_timestamp").isNotNull())


def month_start(ts: str = "txn_timestamp"):
    """First day of the UTC month of a timestamp column."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def daily_channel_volume(t: DataFrame) -> DataFrame:
    """Per UTC day and channel category: transactions, successes and their amounts."""
    ok = F.col("status") == "SUCCESS"
    return (
        t.filter(F.col("txn_timestamp").isNotNull())
        .groupBy(F.to_date("txn_timestamp").alias("txn_date"), "channel_category")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(ok).alias("success_count"),
            F.sum("amount").alias("total_amount"),
            F.coalesce(F.sum(F.when(ok, F.col("amount"))), _zero2()).cast("decimal(20,2)").alias("success_amount"),
        )
    )


def account_monthly_activity(t: DataFrame) -> DataFrame:
    """Per account and month: successful inbound and outbound amounts, net flow and count."""
    d = F.col("transaction_direction")
    g = _success_timed(t).groupBy("account_id", month_start().alias("month_start")).agg(
        F.coalesce(F.sum(F.when(d == "INBOUND", F.col("amount"))), _zero2()).cast("decimal(20,2)").alias("credits"),
        F.coalesce(F.sum(F.when(d == "OUTBOUND", F.col("amount"))), _zero2()).cast("decimal(20,2)").alias("debits"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    return g.select(
        "account_id", "month_start", "credits", "debits",
        (F.col("credits") - F.col("debits")).cast("decimal(21,2)").alias("net_flow"), "txn_count",
    )


def failure_rate_by_channel_hour(t: DataFrame) -> DataFrame:
    """Per channel category and UTC hour: failed and pending counts and the failure rate."""
    return (
        t.filter(F.col("txn_timestamp").isNotNull())
        .groupBy("channel_category", F.hour("txn_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "PENDING").alias("pending"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("txns"))
    )


def active_pairs(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (month_start, account_id, customer_id) with a successful timed transaction."""
    per_month = _success_timed(t).groupBy(
        F.col("account_id").cast("bigint").alias("_num"), month_start().alias("month_start")
    ).agg(F.count(F.lit(1)).alias("_n"))
    acc = accounts.select("account_id", "customer_id", numeric_account_id().alias("_num"))
    return per_month.join(acc, "_num").select("month_start", "account_id", "customer_id")


def monthly_active_customers(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month, exact distinct customers and accounts with a successful transaction.

    An account has one holder, so the accounts of a month are those of its customers added up.
    """
    held = active_pairs(t, accounts).groupBy("month_start", "customer_id").agg(F.count(F.lit(1)).alias("_accounts"))
    return held.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_accounts").alias("active_accounts")
    )


def approx_active_customers_by_month(t: DataFrame, accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per month: mergeable sketches, no exact distinct shuffle."""
    return active_pairs(t, accounts).groupBy("month_start").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_active_customers"),
        F.approx_count_distinct("account_id", rsd).alias("approx_active_accounts"),
    )


def customer_monthly_retention(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month (but the latest), active customers and how many are active again next month."""
    active = shared(active_pairs(t, accounts).select("month_start", "customer_id").distinct())
    nxt = active.select(F.add_months("month_start", -1).alias("month_start"), "customer_id", F.lit(1).alias("_again"))
    latest = active.agg(F.max("month_start")).scalar()
    joined = active.join(nxt, ["month_start", "customer_id"], "left")
    return (
        joined.filter(F.col("month_start") < latest)
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("active"), F.count("_again").alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("active"))
    )


def top_accounts_monthly_volume(t: DataFrame, top: int = 10) -> DataFrame:
    """Top accounts per month; the rank filter lets Spark keep a partial top-k before the shuffle."""
    g = _success_timed(t).groupBy(month_start().alias("month_start"), "account_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("txn_count")
    )
    w = Window.partitionBy("month_start").orderBy(F.col("total_amount").desc(), F.col("account_id").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("month_start", F.col("rank").cast("int"), "account_id", "total_amount", "txn_count")
    )


def top_customers_per_branch(accounts: DataFrame, top: int = 5) -> DataFrame:
    """Top customers by total balance at each branch code."""
    g = accounts.filter(F.col("branch_code").isNotNull()).groupBy("branch_code", "customer_id").agg(
        F.sum("balance").alias("total_balance"), F.count(F.lit(1)).alias("accounts")
    )
    w = Window.partitionBy("branch_code").orderBy(F.col("total_balance").desc(), F.col("customer_id").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("branch_code", F.col("rank").cast("int"), "customer_id",
                F.col("total_balance").cast("decimal(28,2)"), "accounts")
    )


def age_group_channel_mix(t: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Successful transactions, amounts and distinct customers per age group and channel category."""
    per_account = t.filter(F.col("status") == "SUCCESS").groupBy(
        F.col("account_id").cast("bigint").alias("_num"), "channel_category"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    acc = accounts.select("customer_id", numeric_account_id().alias("_num"))
    cur = customers.filter("is_current").select("customer_id", "age_group")
    per_customer = (
        per_account.join(acc, "_num")
        .groupBy("customer_id", "channel_category")
        .agg(F.sum("_n").alias("_n"), F.sum("_amt").alias("_amt"))
        .join(cur, "customer_id")
    )
    return per_customer.groupBy("age_group", "channel_category").agg(
        F.sum("_n").cast("bigint").alias("txn_count"),
        F.sum("_amt").cast("decimal(20,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("customers"),
    )


def region_monthly_flows(t: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Monthly successful inbound and outbound amounts per current branch region."""
    d = F.col("transaction_direction")
    per_account = _success_timed(t).groupBy(
        F.col("account_id").cast("bigint").alias("_num"), month_start().alias("month_start")
    ).agg(
        F.sum(F.when(d == "INBOUND", F.col("amount"))).alias("_in"),
        F.sum(F.when(d == "OUTBOUND", F.col("amount"))).alias("_out"),
        F.count(F.lit(1)).alias("_n"),
    )
    acc = accounts.select("branch_code", numeric_account_id().alias("_num"))
    regions = branches.filter("is_current").select("branch_code", "region")
    per_branch = (
        per_account.join(acc, "_num")
        .groupBy("branch_code", "month_start")
        .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"), F.sum("_n").alias("_n"))
    )
    return (
        per_branch.join(regions, "branch_code", "left")
        .groupBy("region", "month_start")
        .agg(
            F.coalesce(F.sum("_in"), _zero2()).cast("decimal(20,2)").alias("inbound_amount"),
            F.coalesce(F.sum("_out"), _zero2()).cast("decimal(20,2)").alias("outbound_amount"),
            F.sum("_n").cast("bigint").alias("txn_count"),
        )
    )


def branch_monthly_flows(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly successful inbound and outbound amounts per account branch code."""
    d = F.col("transaction_direction")
    per_account = _success_timed(t).groupBy(
        F.col("account_id").cast("bigint").alias("_num"), month_start().alias("month_start")
    ).agg(
        F.sum(F.when(d == "INBOUND", F.col("amount"))).alias("_in"),
        F.sum(F.when(d == "OUTBOUND", F.col("amount"))).alias("_out"),
        F.count(F.lit(1)).alias("_n"),
    )
    acc = accounts.select("branch_code", numeric_account_id().alias("_num"))
    return per_account.join(acc, "_num").groupBy("branch_code", "month_start").agg(
        F.coalesce(F.sum("_in"), _zero2()).cast("decimal(20,2)").alias("inbound_amount"),
        F.coalesce(F.sum("_out"), _zero2()).cast("decimal(20,2)").alias("outbound_amount"),
        (F.coalesce(F.sum("_in"), _zero2()) - F.coalesce(F.sum("_out"), _zero2())).cast("decimal(21,2)").alias("net_flow"),
        F.sum("_n").cast("bigint").alias("txn_count"),
    )


def inactive_active_accounts(t: DataFrame, accounts: DataFrame, as_of: str = "2025-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Active accounts without a successful transaction in the days before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp")
    last = (
        t.filter((F.col("status") == "SUCCESS") & (F.col("txn_timestamp") < ref))
        .groupBy(F.col("account_id").cast("bigint").alias("_num"))
        .agg(F.max("txn_timestamp").alias("last_success_at"))
    )
    active = accounts.filter(F.col("status") == "ACTIVE").withColumn("_num", numeric_account_id())
    joined = active.join(last, "_num", "left")
    quiet = F.col("last_success_at").isNull() | (F.col("last_success_at") < ref - F.expr(f"INTERVAL {days} DAYS"))
    return joined.filter(quiet).select("account_id", "customer_id", "branch_code", "balance", "last_success_at")


def account_opening_cohorts(accounts: DataFrame) -> DataFrame:
    """Accounts per opening year: counts by status and the exact mean balance."""
    from ledgerline.functions import mean_half_up

    g = accounts.groupBy(F.year("opened_date").alias("opened_year")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_active") == 1).alias("active"),
        F.count_if(F.col("status") == "DORMANT").alias("dormant"),
        F.count_if(F.col("status") == "CLOSED").alias("closed"),
        F.sum("balance").alias("_bal"),
        F.count("balance").alias("_nb"),
    )
    return g.select(
        "opened_year", "accounts", "active", "dormant", "closed",
        mean_half_up(F.col("_bal"), F.col("_nb"), 2, total_scale=2).cast("decimal(18,2)").alias("average_balance"),
    )


def heavy_hitter_accounts(t: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``share`` of clean transactions, with their counts.

    Per-account counts are exact and aggregate map-side, so the shuffle holds
    one row per account per task; the result has fewer than ``1 / share`` rows.
    """
    t = shared(t.select("account_id"))
    counts = t.groupBy("account_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = t.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("estimated_count") > total * F.lit(share)).select("account_id", "estimated_count")


def approx_amount_quantiles_by_channel(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style summaries per channel (rank error ``1 / accuracy``), merged across tasks."""
    ok = t.filter(F.col("status") == "SUCCESS")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("channel_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "channel_category", "rows",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


# ---------------------------------------------------------------- jobs


def _t(spark, tables):
    return S.silver_transactions(spark, tables)


def daily_channel_volume_report(spark: SparkSession, tables: str) -> DataFrame:
    return daily_channel_volume(_t(spark, tables))


def account_monthly_activity_report(spark: SparkSession, tables: str) -> DataFrame:
    return account_monthly_activity(_t(spark, tables))


def failure_rate_by_channel_hour_report(spark: SparkSession, tables: str) -> DataFrame:
    return failure_rate_by_channel_hour(_t(spark, tables))


def monthly_active_customers_report(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_active_customers(_t(spark, tables), S.silver_accounts(spark, tables))


def approx_active_customers_by_month_report(spark: SparkSession, tables: str) -> DataFrame:
    return approx_active_customers_by_month(_t(spark, tables), S.silver_accounts(spark, tables))


def customer_monthly_retention_report(spark: SparkSession, tables: str) -> DataFrame:
    return customer_monthly_retention(_t(spark, tables), S.silver_accounts(spark, tables))


def top_accounts_monthly_volume_report(spark: SparkSession, tables: str) -> DataFrame:
    return top_accounts_monthly_volume(_t(spark, tables))


def top_customers_per_branch_report(spark: SparkSession, tables: str) -> DataFrame:
    return top_customers_per_branch(S.silver_accounts(spark, tables))


def age_group_channel_mix_report(spark: SparkSession, tables: str) -> DataFrame:
    return age_group_channel_mix(_t(spark, tables), S.silver_accounts(spark, tables), S.silver_customers(spark, tables))


def region_monthly_flows_report(spark: SparkSession, tables: str) -> DataFrame:
    return region_monthly_flows(_t(spark, tables), S.silver_accounts(spark, tables), S.silver_branches(spark, tables))


def branch_monthly_flows_report(spark: SparkSession, tables: str) -> DataFrame:
    return branch_monthly_flows(_t(spark, tables), S.silver_accounts(spark, tables))


def inactive_active_accounts_report(spark: SparkSession, tables: str) -> DataFrame:
    return inactive_active_accounts(_t(spark, tables), S.silver_accounts(spark, tables))


def account_opening_cohorts_report(spark: SparkSession, tables: str) -> DataFrame:
    return account_opening_cohorts(S.silver_accounts(spark, tables))


def heavy_hitter_accounts_report(spark: SparkSession, tables: str) -> DataFrame:
    return heavy_hitter_accounts(_t(spark, tables))


def approx_amount_quantiles_by_channel_report(spark: SparkSession, tables: str) -> DataFrame:
    return approx_amount_quantiles_by_channel(_t(spark, tables))
