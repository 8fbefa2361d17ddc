"""How much cash each branch will pay out in the next two weeks.

Each branch has a linear model of its daily withdrawals: a trend over the days and a level for each
day of the week. Over whole weeks every weekday occurs equally often, so the least-squares solution
follows from two sums per weekday. Those add up before rows are exchanged; no branch's rows meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.reuse import shared
from ledgerline.plans import gold as G
from ledgerline.plans import silver as S
from ledgerline.plans.publish import publish

WEEKS = 52


def daily_withdrawals(transactions: DataFrame, accounts: DataFrame, as_of: dt.date, weeks: int = WEEKS) -> DataFrame:
    """``branch_code, day, amount``: cash paid out on each of the days before ``as_of``, counted from 0; only days with any."""
    day = F.datediff(F.to_date("txn_timestamp"), F.lit(as_of - dt.timedelta(weeks=weeks)))
    paid = transactions.filter(
        "status = 'SUCCESS' AND transaction_direction = 'OUTBOUND' AND channel_category = 'Cash Withdrawal'",
    ).withColumn("day", day).filter(F.col("day").between(0, 7 * weeks - 1))
    per_account = paid.groupBy(F.col("account_id").cast("bigint").alias("_num"), "day").agg(F.sum("amount").alias("amount"))
    holders = accounts.filter("branch_code IS NOT NULL").select("branch_code", G.numeric_account_id().alias("_num"))
    return per_account.join(holders, "_num").groupBy("branch_code", "day").agg(F.sum("amount").alias("amount"))


def _fitted(day: Column) -> Column:
    """A model's value for a day, counted from the first day of its history."""
    return F.get("levels", F.pmod(day, F.lit(7))) + F.col("trend") * day


def fit_withdrawals(daily: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """``branch_code, trend, levels, mean_error`` per branch, by ordinary least squares; days missing in ``daily`` count as 0.

    ``levels`` has one value per weekday, that of the first day first; ``trend`` is the change per day.
    ``mean_error`` is the mean absolute difference between history and model.
    """
    middle = [w + 7 * (weeks - 1) / 2 for w in range(7)]  # mean day number of each weekday
    spread = 7 * 49 * weeks * (weeks**2 - 1) / 12  # squared distances of all days from the mean of their weekday
    amount, on = F.col("amount"), F.col("day") % 7
    sums = daily.groupBy("branch_code").agg(
        F.sum(amount * F.col("day")).cast("double").alias("by_day"),
        *[F.coalesce(F.sum(F.when(on == w, amount)), F.lit(0)).cast("double").alias(f"_{w}") for w in range(7)])
    slope = (F.col("by_day") - sum(F.col(f"_{w}") * middle[w] for w in range(7))) / spread
    models = sums.withColumn("trend", slope).select(
        "branch_code", "trend", F.array(*[F.col(f"_{w}") / weeks - F.col("trend") * middle[w] for w in range(7)]).alias("levels"))
    days = models.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks - 1))))
    error = F.abs(F.coalesce(amount.cast("double"), F.lit(0.0)) - _fitted(F.col("day")))
    errors = days.join(daily, ["branch_code", "day"], "left").groupBy("branch_code").agg(F.avg(error).alias("mean_error"))
    return models.join(errors, "branch_code")


def forecast_withdrawals(models: DataFrame, as_of: dt.date, days: int = 14, weeks: int = WEEKS) -> DataFrame:
    """Expected withdrawals of each branch on each of the ``days`` from ``as_of`` on, never below 0."""
    ahead = models.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    return ahead.select(
        "branch_code", F.date_add(F.lit(as_of), F.col("_ahead")).alias("forecast_date"),
        F.greatest(_fitted(F.col("_ahead") + 7 * weeks), F.lit(0.0)).alias("expected_amount"), "mean_error")


def branch_cash_forecast(spark: SparkSession, tables: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Fit and store a model of each branch's cash withdrawals, and forecast two weeks from ``as_of`` on."""
    daily = shared(daily_withdrawals(S.silver_transactions(spark, tables), S.silver_accounts(spark, tables), as_of))
    models = publish(spark, fit_withdrawals(daily).withColumn("as_of", F.lit(as_of)), "branch_cash_models",
                     "Daily cash withdrawals per branch: trend and weekday levels, fitted on the year before as_of", "model")
    return forecast_withdrawals(models, as_of)
