"""Per-account running totals kept in Spark's streaming state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import write_batch
from ledgerline.streaming.io import latest_by_key, run_available

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("success_count", T.LongType()),
        T.StructField("success_amount", T.DecimalType(20, 2)),
        T.StructField("last_txn_at", T.TimestampType()),
    ]
)


def account_totals(clean: DataFrame) -> DataFrame:
    """The aggregation itself; the same expression serves a stream and a batch."""
    ok = F.col("status") == "SUCCESS"
    return clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(ok).alias("success_count"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("success_amount"),
        F.max("txn_timestamp").alias("last_txn_at"),
    )


def run_account_totals(clean_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Update mode: each batch writes the accounts whose totals changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    run_available(
        account_totals(clean_stream).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    )


def account_totals_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-account running totals."""
    return latest_by_key(spark, sink, TOTALS_SCHEMA, ["account_id"])
