"""Locations of stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside one folder;
raw feed tables are ``raw_<feed>``. Readers take the folder as an argument so
the same code serves any environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: By default a stream skips files a week older than the newest one it has seen; late files must count too.
ANY_AGE = "36500d"

FEEDS = ("transactions", "accounts", "customers", "branches")


def use_utc(spark: SparkSession) -> None:
    """Stored times are UTC instants and every rule (hours, days, months) is stated in UTC.

    Expressions take the session time zone when they are built, so jobs pin
    it before reading their inputs.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base: str, name: str) -> str:
    """Location of a table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table in UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """The raw table of one feed: delivered text plus ``file_name`` and ``ingest_datetime``."""
    return read_table(spark, base, f"raw_{feed}")
