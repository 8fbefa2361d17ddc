"""In which formats raw values arrive, so that a new one is noticed before cleaning loses it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import FEEDS, read_raw

LINEAGE = ("file_name", "ingest_datetime")


def value_format(value: Column) -> Column:
    """``value`` with ``A`` for each letter of any script and ``9`` for each digit from 0 to 9."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}", "A"), "[0-9]", "9")


def value_formats(raw: DataFrame, name: str) -> DataFrame:
    """Per column and format of a raw table: how many values have it, and when it was first and last delivered."""
    formats = F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_format(F.col(f"`{c}`")).alias("format"))
        for c in raw.columns if c not in LINEAGE])
    return raw.select(F.inline(formats), "ingest_datetime").groupBy("column_name", "format").agg(
        F.count("*").alias("value_count"), F.min("ingest_datetime").alias("first_seen"), F.max("ingest_datetime").alias("last_seen"),
    ).select(F.lit(name).alias("table_name"), "*")


def raw_value_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Formats of all columns of the four raw tables."""
    return reduce(DataFrame.unionByName, [value_formats(read_raw(spark, tables, feed), f"raw_{feed}") for feed in FEEDS])
