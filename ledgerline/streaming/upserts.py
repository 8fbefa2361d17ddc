"""Keyed upserts into latest-state (SCD type 1) and history (SCD type 2) tables.

Parquet has no ``MERGE``, so each table is kept as:

* a change log: every micro-batch's cleaned changes, written to their own
  ``batch_id`` partition and sub-partitioned by key bucket
  (``pmod(xxhash64(key), buckets)``);
* the table: one partition per key bucket.

A batch appends to the log, then recomputes only the buckets it touched
from their full log and overwrites those bucket partitions. The table is
never read while it is written, a late change is placed by its sequence
value when its bucket is recomputed, and a replayed batch rewrites the
same log partition and hence the same buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import _exists
from ledgerline.streaming.io import run_available

BUCKET = "key_bucket"


def key_bucket(keys: Sequence[str], buckets: int):
    """Stable bucket number of a key for partitioned upserts."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def run_keyed_upsert(
    changes_stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    rebuild: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    log: str,
    table: str,
    checkpoint: str,
    buckets: int = 32,
) -> None:
    """Apply each micro-batch: clean it with ``prepare``, log it, rebuild touched buckets with ``rebuild``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = prepare(batch).withColumn(BUCKET, key_bucket(keys, buckets))
        if changes.isEmpty():
            return
        own = f"{log}/batch_id={batch_id}"
        changes.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(own)
        touched = [r[BUCKET] for r in spark.read.parquet(own).select(BUCKET).distinct().collect()]
        history = spark.read.parquet(log).filter(F.col(BUCKET).isin(touched)).drop("batch_id")
        rebuilt = rebuild(history.drop(BUCKET)).withColumn(BUCKET, key_bucket(keys, buckets))
        (
            rebuilt.repartition(BUCKET).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(table)
        )

    run_available(changes_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_upserted(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The stored table maintained by keyed upserts."""
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*schema.fieldNames())
