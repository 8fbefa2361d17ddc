"""Incremental clean-transactions table: append-only, deduplicated over its whole life.

The raw table is read as a stream in ingest order. Each micro-batch parses,
filters and classifies its rows, keeps the first delivery of each id within
the batch (earliest ingest, then file name, then amount), drops ids already
stored by earlier batches and appends the rest as its own partition. The
stored ids are the deduplication state: they survive restarts with the table
itself, and a re-run batch compares only with earlier batches, so a replay
rewrites exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import rules as R
from ledgerline.plans import silver as S
from ledgerline.sources.store import label_table, write_batch
from ledgerline.streaming.io import batches_of, run_available


def run_clean_transactions(raw_stream: DataFrame, table: str, checkpoint: str, name: str = "clean_transactions") -> None:
    """Run the incremental clean-transactions stream until all available input is processed."""
    schema_holder = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = S.clean_transactions(batch)
        schema_holder["schema"] = fresh.schema
        stored = batches_of(spark, table, fresh.schema).filter(F.col("batch_id") < batch_id).select("txn_id")
        new = fresh.join(stored, "txn_id", "left_anti")
        write_batch(new, table, batch_id)

    run_available(raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    spark = raw_stream.sparkSession
    schema = schema_holder.get("schema") or clean_schema(spark)
    label_table(spark, name, table, schema, R.TABLE_LABELS["clean_transactions"][0], {"quality": "silver", "layer": "silver"})


def clean_schema(spark: SparkSession):
    """Schema of the clean transactions table."""
    empty = spark.createDataFrame(
        [], "txn_id string, account_id string, amount string, txn_timestamp string, txn_type string, "
        "channel string, status string, file_name string, ingest_datetime timestamp",
    )
    return S.clean_transactions(empty).schema


def clean_transactions_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored clean transactions."""
    return batches_of(spark, table, clean_schema(spark)).drop("batch_id")
