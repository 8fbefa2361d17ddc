"""Stored tables: Parquet folders written per batch, registered with labels.

Each batch writes its own ``batch_id=<n>`` partition with overwrite, so a
replayed batch replaces exactly what it wrote before and never duplicates
rows. Tables are registered in the session catalog with a comment and
properties such as ``quality`` and ``layer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def batch_path(table_path: str, batch_id: int) -> str:
    """Folder of one batch partition of a stored table."""
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table_path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one batch as its own partition, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_path(table_path, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All batches of a stored table, without the batch column; empty with ``schema`` before the first."""
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def label_table(
    spark: SparkSession, name: str, path: str, schema: StructType, comment: str, properties: dict[str, str],
    partitioned: bool = True,
) -> None:
    """Register (or re-register) a stored table with a comment and properties.

    A table of one folder whose columns stay the same is pointed at ``path`` in one step, so it can be read at any time.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = ""
    if partitioned:
        cols += f", `{BATCH_COLUMN}` bigint"
        part = f"PARTITIONED BY ({BATCH_COLUMN})"
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    escaped = comment.replace("'", "\\'")
    if not partitioned and spark.catalog.tableExists(name) and _columns(spark.table(name).schema) == _columns(schema):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.sql(f"ALTER TABLE `{name}` SET TBLPROPERTIES ({props})")
        spark.sql(f"COMMENT ON TABLE `{name}` IS '{escaped}'")
        return
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(
        f"CREATE TABLE `{name}` ({cols}) USING parquet {part} LOCATION '{path}' "
        f"COMMENT '{escaped}' TBLPROPERTIES ({props})"
    )
    if partitioned and _exists(spark, path):
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
