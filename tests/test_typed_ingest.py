"""Typed ingest against a plain reading of the same files."""

import csv
import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans import typed_ingest
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet

LINES = "feed string, file_name string, landed_at timestamp, line string, line_no int"


def files(spark, *given):
    rows = [(feed, name, dt.datetime(2024, 1, day), line, i)
            for feed, name, day, lines in given for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES).withColumn("is_header", F.col("line_no") == 1)


def test_later_files_keep_the_first_schema_and_lose_nothing(spark):
    first = ("a", "1.csv", 1, ["id,day,note", "1,2024-01-01,x", '2,2024-02-30,"p, q"', "3,2024-01-03,"])
    second = ("a", "2.csv", 2, ["note,id,more,id", "y,4,5,6", "z,abc,,", "w,7,8,9,10", ""])
    other = ("b", "3.csv", 1, ["at,n", "2024-01-01T10:00:00,1.5", "2024-01-01 10:00:00,.5"])
    folder = run_dir(spark, "typed_test")
    typed_ingest.ingest_typed(TableSet(spark, folder), files(spark, first, other))
    for _ in range(2):
        report = typed_ingest.ingest_typed(TableSet(spark, folder), files(spark, first, second, other))
        found = {tuple(r) for r in report.collect()}
        assert found == {
            ("a", "id", "bigint", 5, 1), ("a", "day", "string", 3, 0), ("a", "note", "string", 5, 0),
            ("a", "more", None, 0, 2), ("a", "_c3", None, 0, 2), ("a", "_c4", None, 0, 1),
            ("b", "at", "timestamp", 2, 0), ("b", "n", "double", 2, 0)}


def test_all_fields_are_filled_or_rescued(spark, odd):
    lines = spark.read.parquet(f"{odd}/landed_lines.parquet").orderBy("file_name", "line_no").collect()
    fields = Counter()
    for row in lines:
        if row["line_no"] > 1 and row["line"]:
            fields[row["feed"]] += sum(1 for field in next(csv.reader([row["line"]])) if field)
    report = typed_ingest.typed_ingest_all_feeds(spark, odd)
    found = report.groupBy("feed").agg(F.sum(F.col("filled") + F.col("rescued")).alias("n")).collect()
    assert {r["feed"]: r["n"] for r in found} == fields
    assert report.groupBy("feed", "column_name").count().filter("count > 1").isEmpty()
