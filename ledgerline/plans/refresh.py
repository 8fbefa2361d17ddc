"""The whole flow, from landed files to the four reports, as one repeatable refresh.

1. Bronze: ingest new landed files of every feed into its raw table
   (incremental; a refresh without new files ingests nothing).
2. Silver: clean transactions, latest-state accounts and the customer and
   branch histories, rebuilt from all raw rows (earlier raw tables plus
   the ingested ones) and stored with labels.
3. Gold: the four reports, each recomputed from stored silver tables and
   fully replaced.

Layers are written as tables before the next layer reads them, which cuts
lineage between layers; a lost executor only recomputes within one layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import gold as G
from ledgerline.plans import rules as R
from ledgerline.plans import silver as S
from ledgerline.sources import ingest
from ledgerline.sources.store import label_table

GOLD_COMMENTS = {
    "transaction_summary": "Monthly transaction trends by type and channel category",
    "account_summary": "Accounts and balances by type, category, balance segment and region",
    "branch_summary": "Branch performance including branches without accounts",
    "customer_360": "Holdings and activity per current customer",
}


def _store(spark: SparkSession, df: DataFrame, path: str, name: str, comment: str, layer: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    label_table(spark, name, path, stored.schema, comment, {"quality": layer, "layer": layer}, partitioned=False)
    return stored


def refresh_all(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    earlier_raw: dict[str, DataFrame] | None = None,
    feeds=tuple(ingest.FEED_COLUMNS),
    layout: str = "text",
) -> DataFrame:
    """Run bronze, silver and gold in order; returns one row per stored table with its row count.

    All feeds are ingested first. If one fails, nothing is published and the error names it.
    ``layout`` tells how files land, as for :class:`ingest.FeedLocations`.
    """
    failed = ingest.ingest_all(spark, landing, f"{warehouse}/bronze", feeds, layout).filter("error IS NOT NULL").collect()
    if failed:
        raise RuntimeError("feeds failed: " + "; ".join(f"{r['feed']}: {r['error']}" for r in failed))
    raw = {}
    for feed in feeds:
        cols = ingest.FEED_COLUMNS[feed]
        landed = ingest.read_raw_table(spark, feed, f"{warehouse}/bronze/tables/raw_{feed}").select(
            *cols, "file_name", "ingest_datetime"
        )
        raw[feed] = landed if not earlier_raw or feed not in earlier_raw else earlier_raw[feed].select(
            *cols, "file_name", "ingest_datetime"
        ).unionByName(landed)

    silver = f"{warehouse}/silver"
    labels = R.TABLE_LABELS
    t = _store(spark, S.clean_transactions(raw["transactions"]), f"{silver}/clean_transactions",
               "clean_transactions", labels["clean_transactions"][0], "silver")
    a = _store(spark, S.latest_accounts(S.stage_accounts(raw["accounts"])), f"{silver}/clean_accounts",
               "clean_accounts", labels["clean_accounts"][0], "silver")
    c = _store(spark, S.customer_history(S.stage_customers(raw["customers"])), f"{silver}/clean_customers",
               "clean_customers", labels["clean_customers"][0], "silver")
    b = _store(spark, S.branch_history(S.stage_branches(raw["branches"])), f"{silver}/clean_branches",
               "clean_branches", labels["clean_branches"][0], "silver")

    gold = f"{warehouse}/gold"
    reports = {
        "transaction_summary": G.transaction_summary(t),
        "account_summary": G.account_summary(a, b),
        "branch_summary": G.branch_summary(b, a, t),
        "customer_360": G.customer_360(c, a, t),
    }
    counts = []
    for name, df in reports.items():
        stored = _store(spark, df, f"{gold}/{name}", name, GOLD_COMMENTS[name], "gold")
        counts.append(("gold", name, stored.count()))
    for name, df in (("clean_transactions", t), ("clean_accounts", a), ("clean_customers", c), ("clean_branches", b)):
        counts.append(("silver", name, df.count()))
    for feed in feeds:
        counts.append(("bronze", f"raw_{feed}", raw[feed].count()))
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint").orderBy(
        F.col("layer"), F.col("table_name")
    )
