"""As-of join: the newest version of a key that was known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(moments: DataFrame, versions: DataFrame, key: str, time: str, since: str) -> DataFrame:
    """``moments`` with the columns of the last version of their ``key`` whose ``since`` is not after ``time``.

    Both sides are merged in order of time, and each version is carried forward to the moments after it, so no
    moment is compared with all versions. ``moments`` should hold each pair of key and time once: then a key brings
    no more rows than there are different times, however busy it is. ``versions`` has one row per key and ``since``;
    columns are NULL where nothing was known yet, and for a NULL key.
    """
    carried = [c for c in versions.columns if c not in (key, since)]
    rest = [c for c in moments.columns if c not in (key, time)]
    known = versions.filter(F.col(key).isNotNull()).select(
        key, F.col(since).alias(time), F.lit(0).alias("_moment"), F.struct(*carried).alias("_version"))
    asked = moments.filter(F.col(key).isNotNull()).select(key, time, F.lit(1).alias("_moment"), *rest)
    order = Window.partitionBy(key).orderBy(time, "_moment").rowsBetween(Window.unboundedPreceding, 0)
    merged = known.unionByName(asked, allowMissingColumns=True).withColumn(
        "_version", F.last("_version", ignorenulls=True).over(order))
    found = merged.filter("_moment = 1").select(*moments.columns, *[F.col(f"_version.{c}").alias(c) for c in carried])
    return found.unionByName(moments.filter(F.col(key).isNull()), allowMissingColumns=True)
