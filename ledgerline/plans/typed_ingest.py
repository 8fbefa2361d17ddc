"""Typed raw tables: every feed by the schema that its first file had.

The schema of a feed is inferred once, from its first landed file, and stored. All files
are bound to it by header name and converted; what does not fit is kept as text next to
the row, so no file can fail and nothing is lost. Each file is ingested once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.incremental import new_rows
from ledgerline.session import run_dir
from ledgerline.sources import ingest, landing
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import read_table

SCHEMAS = "feed string, ordinal int, column_name string, inferred_type string"

#: Text as a value of each type; NULL if it is not written the way the type asks for.
CONVERT = {
    "bigint": lambda v: F.when(v.rlike(r"^-?[0-9]+\z"), v.try_cast("bigint")),
    "double": lambda v: F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), v.try_cast("double")),
    "date": lambda v: F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(v, "yyyy-MM-dd")),
    "timestamp": lambda v: F.when(
        v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.replace(v, F.lit("T"), F.lit(" ")), F.lit("yyyy-MM-dd HH:mm:ss"))),
    "string": lambda v: v,
}


def stored_schemas(tables: TableSet, lines: DataFrame) -> dict[str, dict[str, str]]:
    """Column types of each feed; feeds without a stored schema get one from ``lines``."""
    known = tables.read("schemas", SCHEMAS).select("feed").distinct()
    tables.append("schemas", ingest.infer_feed_schemas(lines.join(known, "feed", "left_anti")))
    schemas: dict[str, dict[str, str]] = {}
    for row in tables.read("schemas", SCHEMAS).orderBy("feed", "ordinal").collect():  # one row per header field
        schemas.setdefault(row["feed"], {}).setdefault(row["column_name"], row["inferred_type"])
    return schemas


def field_under(name: str) -> Column:
    """The field under the first header name equal to ``name``; NULL if empty or missing."""
    place = F.array_position("header", F.lit(name)).cast("int")
    value = F.when(place > 0, F.try_element_at("fields", place))
    return F.when(value != "", value)


def bind_typed(lines: DataFrame, schema: dict[str, str]) -> DataFrame:
    """One row per data line: typed columns, then ``_rescued`` (names and texts of fields that did not fit) and lineage."""
    rows = landing.data_lines(lines).join(landing.headers(lines), "file_name")
    typed = {name: CONVERT[kind](field_under(name)) for name, kind in schema.items()}
    failed = F.array_compact(F.array(*[
        F.when(field_under(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in typed.items()]))

    def rescued(value: Column, i: Column) -> Column:
        own = F.try_element_at("header", i + 1)
        first = (i < F.size("header")) & (F.array_position("header", own) == i + 1)
        fits = first & F.array_contains(F.array(*map(F.lit, schema)), own) & ~F.array_contains("_failed", own)
        name = F.when(first, own).otherwise(F.concat(F.lit("_c"), i.cast("string")))
        return F.when((value != "") & ~F.coalesce(fits, F.lit(False)), F.struct(name.alias("name"), value.alias("value")))

    return rows.withColumn("_failed", failed).select(
        *[value.alias(name) for name, value in typed.items()],
        F.array_compact(F.transform("fields", rescued)).alias("_rescued"),
        "file_name", F.col("landed_at").alias("ingest_datetime"))


def conversion_report(typed: DataFrame, feed: str, schema: dict[str, str]) -> DataFrame:
    """Per column: fields that converted and fields that were rescued."""
    counts = typed.agg(*[F.count(F.col(f"`{name}`")).alias(f"_{i}") for i, name in enumerate(schema)])
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"), F.col(f"_{i}").alias("filled"))
               for i, (name, kind) in enumerate(schema.items())]
    rescued = typed.select(F.explode("_rescued.name").alias("column_name")).groupBy("column_name").agg(
        F.count("*").alias("rescued"))
    return counts.select(F.inline(F.array(*entries))).join(rescued, "column_name", "full").select(
        F.lit(feed).alias("feed"), "column_name", "column_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filled", "rescued")])


def ingest_typed(tables: TableSet, lines: DataFrame) -> DataFrame:
    """Add all new files in ``lines`` to the typed tables, and report what these hold.

    ``lines`` has ``feed, file_name, landed_at, line, is_header``.
    """
    schemas = stored_schemas(tables, lines)
    reports = []
    for feed, schema in schemas.items():
        own = lines.filter(F.col("feed") == feed).withColumn("ingest_datetime", F.col("landed_at"))
        fresh = new_rows(tables, feed, own)
        if fresh is not None:
            tables.append(f"typed_{feed}", bind_typed(fresh, schema))
        typed = tables.read(f"typed_{feed}", bind_typed(own, schema).schema)
        reports.append(conversion_report(typed, feed, schema))
    tables.commit()
    empty = tables.spark.createDataFrame([], "feed string, column_name string, column_type string, filled bigint, rescued bigint")
    return reduce(DataFrame.unionByName, reports, empty)


def typed_ingest_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Typed tables of all landed files, and per column what converted."""
    lines = read_table(spark, base, "landed_lines").withColumn("is_header", F.col("line_no") == 1)
    return ingest_typed(TableSet(spark, run_dir(spark, "typed_feeds")), lines)
