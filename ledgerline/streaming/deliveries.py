"""Event-time processing where the unit of progress is a delivery, not a micro-batch.

Deliveries (all rows sharing one ``ingest_datetime``) are small and many;
running one Spark micro-batch per delivery would spend most of the time on
per-batch overhead. These jobs let a micro-batch carry any number of
deliveries and still apply the per-delivery watermark exactly:

    watermark(d) = max event time of all deliveries before d - delay

"Before" means processed in an earlier micro-batch, or earlier by ingest
time within the same micro-batch. A small progress table (one row per
delivery with its largest event time) is the durable state; every output
is written to the micro-batch's own partition, so a re-run micro-batch
reproduces its output exactly and restarts resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.changes import first_per_key
from ledgerline.operators.ordered import MICROS
from ledgerline.sources.store import write_batch
from ledgerline.streaming.io import batches_of, run_available

DELIVERY = "ingest_datetime"
PROGRESS_SCHEMA = T.StructType(
    [T.StructField(DELIVERY, T.TimestampType()), T.StructField("max_event_time", T.TimestampType())]
)


def delivery_watermarks(batch: DataFrame, progress: str, batch_id: int, delay_seconds: int) -> DataFrame:
    """Watermark in force for each delivery of this micro-batch (NULL before any event time)."""
    spark = batch.sparkSession
    prior = batches_of(spark, progress, PROGRESS_SCHEMA).filter(F.col("batch_id") < batch_id)
    prior_max = prior.agg(F.max("max_event_time")).scalar()
    here = batch.groupBy(DELIVERY).agg(F.max("txn_timestamp").alias("_max"))
    # one row per delivery in this micro-batch: a small, bounded window
    earlier = Window.orderBy(DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    marks = here.select(DELIVERY, "_max", F.greatest(prior_max, F.max("_max").over(earlier)).alias("_seen"))
    return marks.select(
        DELIVERY, "_max", (F.col("_seen") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("_wm")
    )


def record_progress(marks: DataFrame, progress: str, batch_id: int) -> None:
    """Store each delivery's largest event time for later watermarks."""
    write_batch(marks.select(DELIVERY, F.col("_max").alias("max_event_time")), progress, batch_id)


# ---------------------------------------------------------------- hourly windows

DELTA_SCHEMA = T.StructType(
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
LATE_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.IntegerType()),
        T.StructField("txn_timestamp", T.TimestampType()),
        T.StructField("channel_category", T.StringType()),
        T.StructField(DELIVERY, T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("hours_late", T.DoubleType()),
    ]
)


def _window_bounds(seconds: int):
    size = F.lit(seconds * MICROS)
    start = F.floor(F.unix_micros("txn_timestamp") / size) * size
    return F.timestamp_micros(start), F.timestamp_micros(start + size)


def window_counts(rows: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Counts, successes, failures and amounts per tumbling window and channel category."""
    start, end = _window_bounds(window_seconds)
    return rows.groupBy(start.alias("window_start"), end.alias("window_end"), "channel_category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )


def split_late(timed_with_wm: DataFrame, window_seconds: int = 3600):
    """(counted rows, late rows) given each row's watermark ``_wm``."""
    _, end = _window_bounds(window_seconds)
    late_cond = F.col("_wm").isNotNull() & (end <= F.col("_wm"))
    late = timed_with_wm.filter(late_cond).select(
        "txn_id", "txn_timestamp", "channel_category", DELIVERY, F.col("_wm").alias("watermark"),
        ((F.unix_micros("_wm") - F.unix_micros("txn_timestamp")) / F.lit(3600 * MICROS)).cast("double").alias("hours_late"),
    )
    return timed_with_wm.filter(~late_cond), late


def run_hourly_windows(
    clean_stream: DataFrame, state: str, checkpoint: str, delay_seconds: int = 86400, window_seconds: int = 3600
) -> None:
    """Maintain hourly per-channel counts, plus a side table of the rows dropped as late.

    ``<state>/deltas`` holds each micro-batch's additions per window, so
    the current table is their sum; ``<state>/late`` holds late rows with
    the watermark they missed; ``<state>/progress`` the per-delivery state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.filter(F.col("txn_timestamp").isNotNull())
        marks = delivery_watermarks(timed, f"{state}/progress", batch_id, delay_seconds).checkpoint(eager=True)
        rows = timed.join(marks.select(DELIVERY, "_wm"), DELIVERY)
        counted, late = split_late(rows, window_seconds)
        write_batch(window_counts(counted, window_seconds), f"{state}/deltas", batch_id)
        write_batch(late, f"{state}/late", batch_id)
        record_progress(marks, f"{state}/progress", batch_id)

    run_available(clean_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def hourly_table(spark: SparkSession, state: str) -> DataFrame:
    """Current hourly counts: the sum of all micro-batch deltas per window and category."""
    d = batches_of(spark, f"{state}/deltas", DELTA_SCHEMA)
    return d.groupBy("window_start", "window_end", "channel_category").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("success_count").alias("success_count"),
        F.sum("failed_count").alias("failed_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
    )


def late_table(spark: SparkSession, state: str) -> DataFrame:
    """Rows the hourly windows dropped as late, with their watermark."""
    return batches_of(spark, f"{state}/late", LATE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- deduplication within a watermark

EMITTED_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.IntegerType()),
        T.StructField("account_id", T.IntegerType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("txn_timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField(DELIVERY, T.TimestampType()),
    ]
)


def emit_in_order(rows: DataFrame, span_seconds: int) -> DataFrame:
    """The rows to emit of each id, taken in order of delivery: a row counts unless an emitted one is still remembered.

    ``rows`` that are ``_fresh`` are on time and have their watermark ``_wm``; the others were emitted before and come first.
    All is done in one shuffle and one sort by id. Each row looks at the id's earlier ones, one for each delivery at most.
    """
    span = F.expr(f"INTERVAL {span_seconds} SECONDS")
    firsts = first_per_key(rows.repartition("txn_id"), ["txn_id", "_fresh", DELIVERY], ["file_name", "amount"])
    earlier = Window.partitionBy("txn_id").orderBy("_fresh", DELIVERY).rowsBetween(Window.unboundedPreceding, -1)

    def forgotten(last, watermark):
        return last.isNull() | F.coalesce(watermark > last + span, F.lit(False))

    def remember(last, r):
        emitted = r["txn_timestamp"]
        return F.when(~r["_fresh"], F.greatest(last, emitted)).when(forgotten(last, r["_wm"]), emitted).otherwise(last)

    last = F.aggregate("_earlier", F.lit(None).cast("timestamp"), remember)
    return firsts.withColumn("_earlier", F.collect_list(F.struct("_fresh", "txn_timestamp", "_wm")).over(earlier)).filter(
        F.col("_fresh") & ((F.size("_earlier") == 0) | forgotten(last, F.col("_wm")))
    ).select(*EMITTED_SCHEMA.fieldNames())


def run_dedupe_within_watermark(
    kept_stream: DataFrame, state: str, checkpoint: str, span_seconds: int = 3 * 86400
) -> None:
    """Emit the first delivery of each id; an id is remembered for ``span_seconds`` of event time.

    Per delivery: rows older than its watermark are dropped as late; of an
    id's remaining rows the smaller file name, then smaller amount, is taken.
    """
    cols = EMITTED_SCHEMA.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.filter(F.col("txn_timestamp").isNotNull() & F.col("txn_id").isNotNull()).select(*cols)
        marks = delivery_watermarks(timed, f"{state}/progress", batch_id, span_seconds).checkpoint(eager=True)
        rows = timed.join(marks.select(DELIVERY, "_wm"), DELIVERY)
        on_time = rows.filter(F.col("_wm").isNull() | (F.col("txn_timestamp") >= F.col("_wm")))
        lowest = marks.agg(F.min("_wm")).scalar()
        prior = remembered_rows(spark, state, batch_id, lowest, span_seconds)
        both = on_time.select(*cols, "_wm", F.lit(True).alias("_fresh")).unionByName(
            prior.select(*cols, F.lit(None).cast("timestamp").alias("_wm"), F.lit(False).alias("_fresh"))
        )
        emitted = emit_in_order(both, span_seconds).withColumn(EVENT_DAY, F.to_date("txn_timestamp")).repartition(EVENT_DAY)
        write_batch(emitted, f"{state}/out", batch_id, partition_by=EVENT_DAY)
        record_progress(marks, f"{state}/progress", batch_id)

    run_available(kept_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


EVENT_DAY = "event_day"
_STORED_SCHEMA = T.StructType(list(EMITTED_SCHEMA.fields) + [T.StructField(EVENT_DAY, T.DateType())])


def remembered_rows(spark: SparkSession, state: str, batch_id: int, lowest_watermark, span_seconds: int) -> DataFrame:
    """Emitted rows of earlier micro-batches that can still be remembered.

    The emitted table is partitioned by event day, so the day bound prunes
    whole folders: a micro-batch reads only the last few days of state,
    however long the stream has run.
    """
    rows = batches_of(spark, f"{state}/out", _STORED_SCHEMA).filter(F.col("batch_id") < batch_id)
    span = F.expr(f"INTERVAL {span_seconds} SECONDS")
    day_floor = F.to_date(lowest_watermark - span) - F.expr("INTERVAL 1 DAY")
    return rows.filter(
        lowest_watermark.isNull()
        | ((F.col(EVENT_DAY) >= day_floor) & (F.col("txn_timestamp") + span >= lowest_watermark))
    )


def emitted_table(spark: SparkSession, state: str) -> DataFrame:
    """Rows emitted by the bounded deduplication."""
    return batches_of(spark, f"{state}/out", _STORED_SCHEMA).drop("batch_id", EVENT_DAY)
