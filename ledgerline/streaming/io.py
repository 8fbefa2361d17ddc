"""Stream sources and keyed per-batch sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import BATCH_COLUMN, _exists, write_batch
from ledgerline.sources.tables import ANY_AGE, use_utc


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of a folder as a stream, taken in landing order, ``files_per_batch`` per micro-batch."""
    use_utc(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .parquet(folder)
    )


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (a resumable batch-style run)."""
    q = stream_writer.trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        q.stop()


def batches_of(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a per-batch table with their ``batch_id``; empty before the first batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames(), F.col(BATCH_COLUMN).cast("bigint"))


def latest_by_key(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Final state of an update-mode sink: for each key, the row written by the latest batch."""
    rows = batches_of(spark, path, schema)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", BATCH_COLUMN)


def write_updates(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's updated rows as its own partition."""
    write_batch(df, path, batch_id)
