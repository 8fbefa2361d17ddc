"""Landed CSV files: splitting lines into fields and binding them by header name.

A landed file is a header line followed by data lines. Values are bound to
the feed's declared columns by header *name*, so a reordered header never
moves values between columns; fields under unknown names and fields beyond
the header's length are kept in a JSON ``_rescued`` column instead of being
lost. All parsing is built from Spark string and array functions.

The binders work on a DataFrame of lines with ``file_name``, ``landed_at``,
``line`` and ``is_header``; :func:`read_landed_lines` produces that from real
files, and a table of already-landed lines can be used as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma outside double quotes: followed by an even number of quote characters.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into field texts; ``"a,b"`` is one field, ``""`` inside quotes is one quote."""
    parts = F.split(line, FIELD_SEPARATOR, -1)
    return F.transform(
        parts,
        lambda f: F.when(
            f.rlike(r'^(?s)".*"\z') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2).cast("string"), '""', '"'),
        ).otherwise(f),
    )


def read_landed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of landed text files with their file name, landing time and header flag.

    The landing time is the file's modification time. The header is the
    first line of each file: the earliest row of the split that starts at
    byte 0, found with one grouping rather than by numbering every line.
    """
    from ledgerline.sources.tables import use_utc

    use_utc(spark)
    raw = spark.read.format("text").load(paths if isinstance(paths, str) else list(paths))
    return lines_with_header_flag(
        raw.select(
            F.col("value").alias("line"),
            plain_file_name(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )


def plain_file_name(name: Column) -> Column:
    """A file's name as its sender wrote it; Spark gives names as they stand in an address (a blank is ``%20``)."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def lines_with_header_flag(lines: DataFrame) -> DataFrame:
    """Flag the first line of every file in a frame read straight from text files."""
    numbered = lines.withColumn("_row", F.monotonically_increasing_id())
    first = (
        numbered.filter(F.col("_block") == 0)
        .groupBy("file_name")
        .agg(F.min("_row").alias("_first"))
    )
    return numbered.join(first, "file_name", "left").select(
        "file_name", "landed_at", "line", (F.col("_row") == F.col("_first")).alias("is_header")
    )


def from_line_table(lines: DataFrame) -> DataFrame:
    """Adapt a table of numbered lines (``line_no`` 1 is the header)."""
    return lines.select("file_name", "landed_at", "line", (F.col("line_no") == 1).alias("is_header"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header field names."""
    return lines.filter("is_header").select("file_name", split_fields(F.col("line")).alias("header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields; empty lines are skipped."""
    return lines.filter(~F.col("is_header") & (F.col("line") != "")).select(
        "file_name", "landed_at", split_fields(F.col("line")).alias("fields")
    )


def _rescue(header: Column, fields: Column, declared: Sequence[str], failed: dict[str, Column] | None = None) -> Column:
    """JSON object of unknown, surplus or unconvertible non-empty fields, in field order; NULL when none.

    A surplus field, and one whose name stood earlier in the header, is named ``_c`` and its position.
    """
    declared_arr = F.array(*[F.lit(c) for c in declared])
    positions = F.sequence(F.lit(0), F.size(fields) - 1)

    def entry(i):
        value = F.try_element_at(fields, (i + 1).cast("int"))
        own = F.try_element_at(header, (i + 1).cast("int"))
        first = (i < F.size(header)) & (F.array_position(header, own) == i + 1)
        name = F.when(first, own).otherwise(F.concat(F.lit("_c"), i.cast("string")))
        unknown = (i >= F.size(header)) | ~F.array_contains(declared_arr, F.try_element_at(header, (i + 1).cast("int")))
        bad = F.lit(False)
        if failed:
            for col, cond in failed.items():
                bad = bad | ((F.try_element_at(header, (i + 1).cast("int")) == F.lit(col)) & cond)
        keep = (value != "") & (unknown | bad)
        return F.when(keep, F.struct(name.alias("key"), value.alias("value")))

    entries = F.filter(F.transform(positions, entry), lambda e: e.isNotNull())
    return F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries)))


def bind_columns(lines: DataFrame, declared: Sequence[str]) -> DataFrame:
    """One row per data line: declared columns as text (NULL when empty or absent), ``_rescued``, lineage."""
    rows = data_lines(lines).join(headers(lines), "file_name")
    values = {}
    for c in declared:
        idx = F.array_position(F.col("header"), F.lit(c)).cast("int")
        v = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
        values[c] = F.when(v != "", v)
    return rows.select(
        *[values[c].alias(c) for c in declared],
        _rescue(F.col("header"), F.col("fields"), declared).alias("_rescued"),
        "file_name",
        F.col("landed_at").alias("ingest_datetime"),
    )


def bind_typed(lines: DataFrame, schema: Sequence[tuple[str, str]], converters: dict[str, callable]) -> DataFrame:
    """Bind by header name and convert to types; unconvertible non-empty values go to ``_rescued``."""
    declared = [c for c, _ in schema]
    rows = data_lines(lines).join(headers(lines), "file_name")
    typed = {}
    for c, _t in schema:
        idx = F.array_position(F.col("header"), F.lit(c)).cast("int")
        v = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
        text = F.when(v != "", v)
        conv = converters[c](text) if c in converters else text
        typed[c] = conv
    bad = {c: typed[c].isNull() for c in converters}
    rescued = _rescue(F.col("header"), F.col("fields"), declared, bad)
    return rows.select(
        *[typed[c].alias(c) for c in declared],
        rescued.alias("_rescued"),
        "file_name",
        F.col("landed_at").alias("ingest_datetime"),
    )


def drift_audit(lines: DataFrame, declared: dict[str, Sequence[str]]) -> DataFrame:
    """Per landed file: data rows and how its header drifts from the feed's declared columns.

    ``lines`` carries ``feed`` next to the usual line columns. Missing
    columns are listed in declared order, extra ones in header order;
    ``reordered`` is true when the declared columns present are out of
    declared order. Long and short rows have more or fewer fields than the header.
    """
    spark = lines.sparkSession
    decl = spark.createDataFrame([(f, list(c)) for f, c in declared.items()], "feed string, declared array<string>")
    hdr = lines.filter("is_header").select("feed", "file_name", "landed_at", split_fields(F.col("line")).alias("header"))
    counts = data_lines(lines).join(hdr.select("file_name", "header"), "file_name").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.size("fields") > F.size("header")).alias("long_rows"),
        F.count_if(F.size("fields") < F.size("header")).alias("short_rows"),
    )
    h = F.col("header")
    d = F.col("declared")
    present_in_order = F.filter(h, lambda x: F.array_contains(d, x))
    declared_present = F.filter(d, lambda x: F.array_contains(h, x))
    return hdr.join(F.broadcast(decl), "feed", "left").join(counts, "file_name", "left").select(
        "file_name", "feed", "landed_at",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.filter(d, lambda x: ~F.array_contains(h, x)).alias("missing_columns"),
        F.filter(h, lambda x: ~F.array_contains(d, x)).alias("extra_columns"),
        (present_in_order != declared_present).alias("reordered"),
        F.coalesce("long_rows", F.lit(0)).cast("bigint").alias("long_rows"),
        F.coalesce("short_rows", F.lit(0)).cast("bigint").alias("short_rows"),
    )


def landed_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Drift audit over the table of landed lines kept next to the raw tables."""
    from ledgerline.sources.ingest import FEED_COLUMNS

    from ledgerline.sources.tables import read_table

    raw = read_table(spark, tables, "landed_lines")
    lines = from_line_table(raw).join(raw.select("file_name", "feed").distinct(), "file_name")
    return drift_audit(lines, FEED_COLUMNS)
