"""Event-time windows over the clean transaction stream.

Watermark rule: the watermark in force for a micro-batch is the largest
event time of all earlier batches minus the allowed delay (none for the
first batch); a row whose window ends at or before it is late. This is
Spark's own watermark, used as-is by :func:`run_hourly_channel_counts` when
every micro-batch is one delivery. When micro-batches carry many
deliveries, :mod:`ledgerline.streaming.deliveries` applies the same rule
per delivery and also keeps the late rows.

Batch functions with the same semantics (given the delivery of every row)
are provided for back-filling and for checking the streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ordered import MICROS
from ledgerline.sources.store import write_batch
from ledgerline.streaming.io import latest_by_key, run_available

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("channel_category", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("success_count", T.LongType()),
        T.StructField("failed_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(20, 2)),
    ]
)


def hourly_channel_stream(clean_stream: DataFrame, delay: str = "1 day", window: str = "1 hour") -> DataFrame:
    """Windowed counts per channel category with Spark's watermark (update mode friendly)."""
    timed = clean_stream.filter(F.col("txn_timestamp").isNotNull()).withWatermark("txn_timestamp", delay)
    return timed.groupBy(F.window("txn_timestamp", window).alias("w"), "channel_category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "channel_category",
        "txn_count", "success_count", "failed_count", "total_amount",
    )


def run_hourly_channel_counts(clean_stream: DataFrame, sink: str, checkpoint: str, delay: str = "1 day") -> None:
    """Maintain the hourly table: every micro-batch writes the windows it updated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    run_available(
        hourly_channel_stream(clean_stream, delay)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )


def hourly_channel_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts: the latest update of each window and category."""
    return latest_by_key(spark, sink, HOURLY_SCHEMA, ["window_start", "channel_category"])


def failure_spikes(hourly: DataFrame, min_txns: int = 10, min_rate: float = 0.2) -> DataFrame:
    """Windows and categories whose failure rate reaches ``min_rate`` over ``min_txns`` rows."""
    rate = F.col("failed_count") / F.col("txn_count")
    return hourly.filter((F.col("txn_count") >= min_txns) & (rate >= min_rate)).select(
        "window_start", "window_end", "channel_category", F.col("txn_count").alias("txns"),
        F.col("failed_count").alias("failed"), rate.alias("failure_rate"),
    )


def _late_rows(batch: DataFrame, watermark, window_seconds: int) -> DataFrame:
    end_micros = (F.floor(F.unix_micros("txn_timestamp") / F.lit(window_seconds * MICROS)) + 1) * F.lit(window_seconds * MICROS)
    late = batch.filter(F.col("txn_timestamp").isNotNull()).filter(end_micros <= F.unix_micros(watermark))
    return late.select(
        "txn_id", "txn_timestamp", "channel_category", "ingest_datetime", watermark.alias("watermark"),
        ((F.unix_micros(watermark) - F.unix_micros("txn_timestamp")) / F.lit(3600 * MICROS)).cast("double").alias("hours_late"),
    )


# ---------------------------------------------------------------- batch equivalents


def batch_watermarks(clean: DataFrame, batch_col: str = "ingest_datetime", delay_seconds: int = 86400) -> DataFrame:
    """Per batch value, the watermark in force: max event time of earlier batches minus the delay.

    The table has one row per batch, so its window is bounded by the number of batches.
    """
    per_batch = clean.groupBy(batch_col).agg(F.max("txn_timestamp").alias("_max"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        batch_col, (F.max("_max").over(w) - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("_wm")
    )


def hourly_channel_counts_batch(clean: DataFrame, delay_seconds: int = 86400) -> DataFrame:
    """Batch statement of the hourly counts with per-delivery watermarks."""
    timed = clean.filter(F.col("txn_timestamp").isNotNull())
    marks = batch_watermarks(timed, delay_seconds=delay_seconds)
    start = F.date_trunc("hour", "txn_timestamp")
    end = start + F.expr("INTERVAL 1 HOUR")
    kept = timed.join(marks, "ingest_datetime").filter(F.col("_wm").isNull() | (end > F.col("_wm")))
    return kept.groupBy(start.alias("window_start"), end.alias("window_end"), "channel_category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )


def late_rows_batch(clean: DataFrame, delay_seconds: int = 86400) -> DataFrame:
    """Batch statement of the rows the hourly windows drop as late."""
    timed = clean.filter(F.col("txn_timestamp").isNotNull())
    marks = batch_watermarks(timed, delay_seconds=delay_seconds)
    return _late_rows(timed.join(marks, "ingest_datetime").filter(F.col("_wm").isNotNull()), F.col("_wm"), 3600)
