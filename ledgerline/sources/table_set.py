"""A set of stored tables that change together.

Each table is cut into buckets, and each bucket is a list of Parquet pieces. A run
adds pieces or puts new ones in the place of a bucket's old ones, and ``commit``
makes all of its changes visible at once by writing the new list of pieces. A run
that fails before that leaves every table as it was, so it can simply be repeated.
One run at a time may change a set. Pieces that are no longer listed stay on disk
for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
#: A bucket with more pieces is written anew as one.
MOST_PIECES = 16


def key_bucket(key: str, buckets: int = 16) -> Column:
    """Bucket of a key among ``buckets`` of about equal size."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class TableSet:
    """Tables under ``folder``, as of the last commit and with the changes of this run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        done = [int(name) for name in self._list("commits") if self._list(f"commits/{name}", "_SUCCESS")]
        self.number = max(done, default=-1) + 1
        self.pieces: dict[tuple[str, int], list[str]] = {}
        if done:
            for row in spark.read.parquet(f"{self.folder}/commits/{max(done)}").orderBy("place").collect():
                self.pieces.setdefault((row["table"], row[BUCKET]), []).append(row["piece"])

    def _list(self, folder: str, start: str = "") -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{folder}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return [name for name in names if name.startswith(start)]

    def buckets(self, table: str) -> set[int]:
        """Buckets of a table that hold rows."""
        return {bucket for name, bucket in self.pieces if name == table}

    def read(self, table: str, schema: StructType | str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a table, or of some of its buckets only."""
        wanted = self.buckets(table) if buckets is None else self.buckets(table) & set(buckets)
        paths = [f"{self.folder}/{table}/{piece}/{BUCKET}={b}" for b in sorted(wanted) for piece in self.pieces[table, b]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, table: str, rows: DataFrame, bucket: Column | None = None) -> set[int]:
        """Add rows to a table, and return the buckets they went to."""
        piece = uuid.uuid4().hex
        number = F.lit(0) if bucket is None else bucket
        rows.withColumn(BUCKET, number).write.partitionBy(BUCKET).parquet(f"{self.folder}/{table}/{piece}")
        found = {int(name.split("=")[1]) for name in self._list(f"{table}/{piece}", f"{BUCKET}=")}
        for b in found:
            self.pieces.setdefault((table, b), []).append(piece)
        full = {b for b in found if len(self.pieces[table, b]) > MOST_PIECES}
        if full:
            self.replace(table, self.read(table, rows.schema, full), bucket, full)
        return found

    def replace(
        self, table: str, rows: DataFrame, bucket: Column | None = None, buckets: Iterable[int] | None = None,
    ) -> None:
        """Put ``rows`` in the place of a table, or of some of its buckets. ``rows`` may be read from the old pieces."""
        for b in self.buckets(table) if buckets is None else self.buckets(table) & set(buckets):
            del self.pieces[table, b]
        self.append(table, rows, bucket)

    def scratch(self, rows: DataFrame) -> DataFrame:
        """Store rows that several steps of this run need."""
        path = f"{self.folder}/scratch/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        """Make the changes of this run visible."""
        rows = [(t, b, piece, i) for (t, b), found in self.pieces.items() for i, piece in enumerate(found)]
        listed = self.spark.createDataFrame(rows, f"table string, {BUCKET} int, piece string, place int")
        listed.coalesce(1).write.parquet(f"{self.folder}/commits/{self.number}")
        self.number += 1
