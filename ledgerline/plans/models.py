"""Models over clean data with Spark MLlib: failure probability and customer segments.

Training for the failure model runs on the table of distinct
``(channel_category, amount_segment, label)`` combinations with their row
counts as weights, so the fit touches a few dozen rows however large the
transaction table is; the likelihood is identical to fitting every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import silver as S
from ledgerline.plans.gold import numeric_account_id
from ledgerline.session import run_dir

FEATURES = ["channel_category", "amount_segment"]


def failure_training_counts(t: DataFrame) -> DataFrame:
    """Weighted training rows: FAILED is 1, SUCCESS is 0, PENDING left out."""
    labelled = t.filter(F.col("status").isin("FAILED", "SUCCESS")).withColumn(
        "label", F.when(F.col("status") == "FAILED", 1.0).otherwise(0.0)
    )
    return labelled.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_failure_model(counts: DataFrame):
    """Unpenalised logistic regression on indicator features (first level of each is the baseline)."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc") for c in FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=0.0,
        maxIter=500, tol=1e-12, standardization=False, fitIntercept=True,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(counts)


def fitted_rate(model) -> Column:
    """The model's probability of failure, written as an expression over ``FEATURES``."""
    indexers, regression = model.stages[: len(FEATURES)], model.stages[-1]
    weights, score = [float(x) for x in regression.coefficients], F.lit(float(regression.intercept))
    for name, indexer in zip(FEATURES, indexers, strict=True):
        levels = indexer.labels
        own, weights = [*weights[: len(levels) - 1], 0.0], weights[len(levels) - 1:]  # the last level is the baseline
        score = score + F.create_map(*[F.lit(x) for pair in zip(levels, own, strict=True) for x in pair])[F.col(name)]
    return 1 / (1 + F.exp(-score))


def failure_model_report(t: DataFrame, store: str | None = None) -> DataFrame:
    """Observed against fitted failure rates per channel category and amount segment.

    With ``store`` the fitted coefficients are saved there with the
    training row count.
    """
    path = run_dir(t.sparkSession, "training_counts")  # read by every step of the fit
    failure_training_counts(t).write.parquet(path)
    counts = t.sparkSession.read.parquet(path)
    model = fit_failure_model(counts)
    cells = counts.groupBy(*FEATURES).agg(
        F.sum("weight").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("label") == 1.0, F.col("weight"))).cast("bigint").alias("failures"),
    ).withColumn("failures", F.coalesce("failures", F.lit(0).cast("bigint")))
    if store:
        lr = model.stages[-1]
        spark = t.sparkSession
        coef = spark.createDataFrame(
            [(float(lr.intercept), [float(x) for x in lr.coefficients], int(cells.agg(F.sum("rows")).first()[0] or 0))],
            "intercept double, coefficients array<double>, training_rows bigint",
        )
        coef.write.mode("overwrite").parquet(store)
    return cells.select(
        *FEATURES, "rows", "failures",
        (F.col("failures") / F.col("rows")).alias("observed_rate"),
        fitted_rate(model).alias("predicted"),
    )


def behaviour_features(customers: DataFrame, accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Per current customer: balances, activity and channel mix, aggregated per account first."""
    per_account = t.groupBy(F.col("account_id").cast("bigint").alias("_num")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_amt"),
        F.count_if(F.col("channel_category") == "Digital Payment").alias("_digital"),
        F.count_if(F.col("channel_category") == "Cash Withdrawal").alias("_cash"),
        F.count_if(F.col("channel_category") == "Bank Transfer").alias("_transfer"),
    )
    acc = accounts.select("customer_id", "balance", numeric_account_id().alias("_num")).join(per_account, "_num", "left")
    per_customer = acc.groupBy("customer_id").agg(
        F.sum("balance").alias("total_balance"),
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("txns"),
        F.coalesce(F.sum("_amt"), F.lit(0)).alias("amount"),
        F.coalesce(F.sum("_digital"), F.lit(0)).alias("_digital"),
        F.coalesce(F.sum("_cash"), F.lit(0)).alias("_cash"),
        F.coalesce(F.sum("_transfer"), F.lit(0)).alias("_transfer"),
    )
    cur = customers.filter("is_current").select("customer_id")
    f = cur.join(per_customer, "customer_id", "left").na.fill(0)
    def share(c):
        return F.when(F.col("txns") > 0, F.col(c) / F.col("txns")).otherwise(0.0)

    return f.select(
        "customer_id",
        F.log1p(F.col("total_balance").cast("double")).alias("log_balance"),
        F.col("accounts").cast("double").alias("accounts"),
        F.log1p(F.col("txns").cast("double")).alias("log_txns"),
        F.log1p(F.col("amount").cast("double")).alias("log_amount"),
        share("_digital").alias("digital_share"),
        share("_cash").alias("cash_share"),
        share("_transfer").alias("transfer_share"),
    )


SEGMENT_FEATURES = ["log_balance", "accounts", "log_txns", "log_amount", "digital_share", "cash_share", "transfer_share"]


def customer_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means on standardised behaviour features; one row per customer with its segment."""
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(features)
    return model.transform(features).select("customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


# ---------------------------------------------------------------- jobs


def transaction_failure_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fitted against observed failure rates per channel category and amount segment."""
    t = S.silver_transactions(spark, tables)
    return failure_model_report(t, f"{run_dir(spark, 'models')}/failure_model")


def customer_segments_kmeans(spark: SparkSession, tables: str) -> DataFrame:
    """Behavioural segment of every current customer."""
    feats = behaviour_features(
        S.silver_customers(spark, tables), S.silver_accounts(spark, tables), S.silver_transactions(spark, tables)
    )
    return customer_segments(feats.checkpoint(eager=True))
