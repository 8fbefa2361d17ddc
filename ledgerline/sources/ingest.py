"""Incremental ingest of landed CSV feeds into raw tables (the bronze layer).

Each feed is a folder of CSV files. A Structured Streaming query over the
folder (text source, ``availableNow`` trigger) picks up only files it has not
seen: the file source's checkpoint is the feed's durable progress record,
so a rerun without new files writes nothing and a stop between batches
loses or repeats no file. Every micro-batch binds fields by header name,
rescues drift into ``_rescued`` and writes its own batch partition, which
makes a replayed batch harmless.

Also here: inference of a feed's column types from its first file, stored
once and reused, and typed ingest that rescues unconvertible values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import parse_timestamp
from ledgerline.session import run_dir
from ledgerline.sources import landing
from ledgerline.sources.store import label_table, read_batches, write_batch
from ledgerline.sources.tables import ANY_AGE, read_table, use_utc

# Declared columns of each feed, in order.
FEED_COLUMNS = {
    "transactions": ["txn_id", "account_id", "amount", "txn_timestamp", "txn_type", "channel", "status"],
    "accounts": ["account_id", "customer_id", "balance", "opened_date", "account_type", "currency", "branch_code", "status"],
    "customers": [
        "customer_id", "first_name", "last_name", "date_of_birth", "pan_number", "kyc_status", "branch_code",
        "email", "phone_number",
    ],
    "branches": ["branch_code", "branch_name", "city", "state", "region"],
}

RAW_COMMENTS = {
    "transactions": "Raw transaction deliveries as landed, bound by header name",
    "accounts": "Raw account deliveries as landed, bound by header name",
    "customers": "Raw customer deliveries as landed, bound by header name; not masked",
    "branches": "Raw branch deliveries as landed, bound by header name",
}


def raw_schema(columns: Sequence[str]) -> T.StructType:
    """Schema of a raw table: the feed's columns as text, ``_rescued`` and lineage."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [
            T.StructField("_rescued", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("ingest_datetime", T.TimestampType()),
        ]
    )


#: How files land: as they are, or collected in Parquet files by a gateway, which numbers their lines.
LAYOUTS = ("text", "lines")
NUMBERED_LINES = "file_name string, line_no bigint, line string, landed_at timestamp"


@dataclass
class FeedLocations:
    """Where a feed lands, where its raw table lives and where its progress is recorded.

    With ``layout="lines"`` the landing folder holds Parquet files of ``NUMBERED_LINES``, each with one or more whole
    CSV files; line 1 of each is its header.
    """

    landing: str
    table: str
    checkpoint: str
    layout: str = "text"

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")


def _stream_numbered_lines(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    use_utc(spark)
    lines = spark.readStream.schema(NUMBERED_LINES).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE)
    return landing.from_line_table(lines.parquet(folder))


def _stream_lines(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    use_utc(spark)
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", ANY_AGE)
        .load(folder)
        .select(
            F.col("value").alias("line"),
            landing.plain_file_name(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )


def ingest_feed(
    spark: SparkSession,
    feed: str,
    where: FeedLocations,
    columns: Sequence[str] | None = None,
    max_files_per_batch: int = 1000,
    clock: str = "landed",
    table_name: str | None = None,
) -> int:
    """Ingest new files of one feed; returns the number of micro-batches run.

    ``clock="landed"`` stamps ``ingest_datetime`` with the file's landing
    (modification) time, so replays write identical rows; ``"now"`` uses the
    batch's processing time.
    """
    cols = list(columns or FEED_COLUMNS[feed])
    batches = []
    numbered = where.layout == "lines"
    stream = _stream_numbered_lines if numbered else _stream_lines

    def write(batch: DataFrame, batch_id: int) -> None:
        bound = landing.bind_columns(batch if numbered else landing.lines_with_header_flag(batch), cols)
        if clock == "now":
            bound = bound.withColumn("ingest_datetime", F.current_timestamp())
        write_batch(bound, where.table, batch_id)
        batches.append(batch_id)

    query = (
        stream(spark, where.landing, max_files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", where.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    label_table(
        spark,
        table_name or f"raw_{feed}",
        where.table,
        raw_schema(cols),
        RAW_COMMENTS.get(feed, f"Raw {feed} deliveries"),
        {"quality": "bronze", "layer": "bronze", "source_format": "csv"},
    )
    return len(batches)


def read_raw_table(spark: SparkSession, feed: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The stored raw table of one feed."""
    return read_batches(spark, table, raw_schema(list(columns or FEED_COLUMNS[feed])))


def ingest_all(
    spark: SparkSession, base: str, state: str, feeds: Sequence[str] = tuple(FEED_COLUMNS), layout: str = "text", **options
) -> DataFrame:
    """Ingest every listed feed from ``<base>/<feed>``; one raw table and progress record per feed.

    Feeds run one after another and independently: a failing feed is
    reported in ``error`` and does not undo another's committed batches.
    Returns, per feed, the stored table's files, rows and rescued rows.
    """
    rows = []
    for feed in feeds:
        where = FeedLocations(f"{base}/{feed}", f"{state}/tables/raw_{feed}", f"{state}/progress/{feed}", layout)
        error = None
        try:
            if _has_files(spark, where.landing):
                ingest_feed(spark, feed, where, **options)
        except Exception as exc:  # recorded per feed; other feeds still run
            error = str(exc)
        stats = read_raw_table(spark, feed, where.table).agg(
            F.count_distinct("file_name").alias("files"),
            F.count(F.lit(1)).alias("data_rows"),
            F.count("_rescued").alias("rescued_rows"),
        )
        rows.append(stats.select(F.lit(feed).alias("feed"), "*", F.lit(error).cast("string").alias("error")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _has_files(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


# ---------------------------------------------------------------- type inference

INFERRED_ORDER = ["bigint", "double", "date", "timestamp", "string"]


def infer_types(lines: DataFrame) -> DataFrame:
    """Per file and header field, the narrowest type that fits every non-empty value of the column."""
    hdr = landing.headers(lines)
    data = landing.data_lines(lines).join(hdr, "file_name")
    cells = data.select(
        "file_name",
        F.posexplode(F.col("header")).alias("pos", "column_name"),
        "fields",
    ).select(
        "file_name", "pos", "column_name",
        F.try_element_at(F.col("fields"), (F.col("pos") + 1).cast("int")).alias("v"),
    )
    v = F.col("v")
    is_long = v.rlike(r"^-?[0-9]+\z") & v.try_cast("bigint").isNotNull()
    is_double = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    is_date = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    is_ts = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z") & F.try_to_timestamp(
        F.regexp_replace(v, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    present = v.isNotNull() & (v != "")
    per_col = cells.groupBy("file_name", "pos", "column_name").agg(
        F.count_if(present).alias("_n"),
        F.count_if(present & ~is_long).alias("_not_long"),
        F.count_if(present & ~is_double).alias("_not_double"),
        F.count_if(present & ~is_date).alias("_not_date"),
        F.count_if(present & ~is_ts).alias("_not_ts"),
    )
    inferred = (
        F.when(F.col("_n") == 0, "string")
        .when(F.col("_not_long") == 0, "bigint")
        .when(F.col("_not_double") == 0, "double")
        .when(F.col("_not_date") == 0, "date")
        .when(F.col("_not_ts") == 0, "timestamp")
        .otherwise("string")
    )
    headers_only = hdr.select("file_name", F.posexplode("header").alias("pos", "column_name"))
    return headers_only.join(per_col.drop("column_name"), ["file_name", "pos"], "left").select(
        "file_name", (F.col("pos") + 1).cast("int").alias("ordinal"), "column_name",
        F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
    )


def first_files(lines: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Per feed, its first file: earliest landing time, then smaller name."""
    files = lines.groupBy(feed_col, "file_name").agg(F.min("landed_at").alias("landed_at"))
    first = files.groupBy(feed_col).agg(F.min(F.struct("landed_at", "file_name")).alias("_f"))
    return first.select(feed_col, F.col("_f.file_name").alias("file_name"))


def infer_feed_schemas(lines: DataFrame, store: str | None = None) -> DataFrame:
    """Inferred schema of each feed from its first landed file; stored once and reused.

    ``lines`` carries a ``feed`` column. When ``store`` already holds a
    schema for a feed, that stored schema is returned unchanged, so files
    landing later never change it.
    """
    spark = lines.sparkSession
    schema = T.StructType(
        [
            T.StructField("feed", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("inferred_type", T.StringType()),
        ]
    )
    stored = read_batches(spark, store, schema) if store else spark.createDataFrame([], schema)
    known = stored.select("feed").distinct()
    pending = lines.join(known, "feed", "left_anti")
    firsts = first_files(pending)
    chosen = pending.join(firsts, ["feed", "file_name"], "left_semi")
    fresh = infer_types(chosen).join(firsts, "file_name").select("feed", "ordinal", "column_name", "inferred_type")
    if store:
        fresh = fresh.checkpoint(eager=True)
        if not fresh.isEmpty():
            write_batch(fresh, store, _next_batch(spark, store))
        return read_batches(spark, store, schema)
    return fresh


def _next_batch(spark: SparkSession, store: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(store)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0
    ids = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(p) if s.getPath().getName().startswith("batch_id=")]
    return max(ids) + 1 if ids else 0


# ---------------------------------------------------------------- typed ingest with rescue

TYPED_TRANSACTIONS = [
    ("txn_id", "bigint"), ("account_id", "bigint"), ("amount", "double"), ("txn_timestamp", "timestamp"),
    ("txn_type", "string"), ("channel", "string"), ("status", "string"),
]

TYPED_CONVERTERS = {
    "bigint": lambda c: F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint")),
    "double": lambda c: F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), c.try_cast("double")),
    "timestamp": lambda c: parse_timestamp(c, date_only=False),
}


def bind_typed_feed(lines: DataFrame, schema: Sequence[tuple[str, str]] = tuple(TYPED_TRANSACTIONS)) -> DataFrame:
    """Typed binding by header name; non-empty values that do not convert are rescued as text."""
    converters = {c: TYPED_CONVERTERS[t] for c, t in schema if t in TYPED_CONVERTERS}
    return landing.bind_typed(lines, schema, converters)


# ---------------------------------------------------------------- jobs over a folder of tables


def feed_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Column types of each feed by its first landed file. They are stored; the second call reads them and infers nothing."""
    raw = read_table(spark, tables, "landed_lines")
    lines = raw.select("feed", "file_name", "landed_at", "line", (F.col("line_no") == 1).alias("is_header"))
    store = run_dir(spark, "feed_schemas")
    infer_feed_schemas(lines, store)
    return infer_feed_schemas(lines, store)


def typed_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Landed transactions in their fixed types; what does not convert is kept as text in ``_rescued``."""
    raw = read_table(spark, tables, "landed_lines").filter("feed = 'transactions'")
    return bind_typed_feed(landing.from_line_table(raw))
