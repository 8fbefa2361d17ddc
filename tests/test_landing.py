"""Landed CSV parsing and incremental ingest on made-up files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.sources import ingest, landing

COLS = ["txn_id", "amount", "status"]


def lines_frame(spark, files):
    rows = []
    for name, at, lines in files:
        for i, line in enumerate(lines, 1):
            rows.append((name, at, line, i == 1))
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line string, is_header boolean")


def test_split_fields_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",,"say ""hi"""',), ('"",x',)], "line string")
    got = [r[0] for r in df.select(landing.split_fields(F.col("line"))).collect()]
    assert got == [["a", "b,c", "", 'say "hi"'], ["", "x"]]


def test_bind_by_header_with_drift(spark):
    at = dt.datetime(2024, 5, 1)
    files = [
        ("f1.csv", at, ["status,txn_id,remarks,amount", "ok,1,,10.5", "bad,2,late entry,abc,extra", ""]),
        ("f2.csv", at, ["txn_id,amount", "3,7", "4"]),
    ]
    got = {r.txn_id: r for r in landing.bind_columns(lines_frame(spark, files), COLS).collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert (got["1"].amount, got["1"].status, got["1"]._rescued) == ("10.5", "ok", None)
    assert got["2"]._rescued == '{"remarks":"late entry","_c4":"extra"}'
    assert (got["3"].status, got["4"].amount) == (None, None)
    assert got["3"].ingest_datetime == at


def test_typed_binding_rescues_bad_values(spark):
    files = [("f.csv", dt.datetime(2024, 5, 1), ["amount,txn_id,txn_timestamp", "abc,5,2024-01-01T10:00:00", "1.5,x,2024-01-01"])]
    rows = {r.amount: r for r in ingest.bind_typed_feed(lines_frame(spark, files)).collect()}
    assert rows[None].txn_id == 5 and rows[None]._rescued == '{"amount":"abc"}'
    assert rows[1.5].txn_id is None and rows[1.5].txn_timestamp is None
    assert rows[1.5]._rescued == '{"txn_id":"x","txn_timestamp":"2024-01-01"}'


def test_drift_audit(spark):
    files = [("f.csv", dt.datetime(2024, 5, 1), ["amount,txn_id,other", "1,2,3", "1,2,3,4", "1", ""])]
    lines = lines_frame(spark, files).withColumn("feed", F.lit("t"))
    r = landing.drift_audit(lines, {"t": COLS}).first()
    assert (r.data_rows, r.missing_columns, r.extra_columns, r.reordered, r.long_rows, r.short_rows) == (
        3, ["status"], ["other"], True, 1, 1)


def test_infer_types(spark):
    files = [("f.csv", dt.datetime(2024, 5, 1), ["a,b,c,d,e,f", "1,1.5,2024-01-01,2024-01-01 10:00:00,x, 2", "-3,2,,2024-01-01T10:00:00,,"])]
    got = {r.column_name: r.inferred_type for r in ingest.infer_types(lines_frame(spark, files)).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "date", "d": "timestamp", "e": "string", "f": "string"}


def _land(folder, name, lines, at):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (at, at))


def test_incremental_ingest_and_rerun(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    where = ingest.FeedLocations(f"{root}/land", f"{root}/raw", f"{root}/progress")
    os.makedirs(where.landing)
    cols = ingest.FEED_COLUMNS["branches"]
    _land(where.landing, "b1.csv", ["branch_code,branch_name,city,state,region", "BR1,a main,x,y,north"], 1_700_000_000)
    ingest.ingest_feed(spark, "branches", where, max_files_per_batch=1, table_name="raw_branches_test")
    assert ingest.read_raw_table(spark, "branches", where.table).count() == 1
    _land(where.landing, "b2.csv", ["region,branch_code", "south,BR2", "east,BR3"], 1_700_000_100)
    ingest.ingest_feed(spark, "branches", where, max_files_per_batch=1, table_name="raw_branches_test")
    ingest.ingest_feed(spark, "branches", where, max_files_per_batch=1, table_name="raw_branches_test")
    rows = ingest.read_raw_table(spark, "branches", where.table).collect()
    assert sorted(r.branch_code for r in rows) == ["BR1", "BR2", "BR3"]
    assert {r.file_name for r in rows} == {"b1.csv", "b2.csv"}
    assert spark.table("raw_branches_test").count() == 3
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES raw_branches_test").collect()}
    assert props["layer"] == "bronze" and props["source_format"] == "csv"
    assert cols == ["branch_code", "branch_name", "city", "state", "region"]


def test_collected_files_give_the_same_rows(spark, tmp_path):
    """The same two made-up files, landed as they are and as numbered lines."""
    files = {"b1.csv": ["branch_code,branch_name,city,state,region", 'BR1,"a, main",x,y,north', ""],
             "b2.csv": ["region,branch_code,note", "south,BR2,new", "east,BR3,"]}
    (tmp_path / "text").mkdir()
    for i, (name, lines) in enumerate(files.items()):
        _land(tmp_path / "text", name, lines, 1_700_000_000 + i)
    rows = [(name, n, line, 1_700_000_000 + i) for i, (name, lines) in enumerate(files.items()) for n, line in enumerate(lines, 1)]
    numbered = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, at bigint")
    numbered.selectExpr("*", "timestamp_seconds(at) AS landed_at").drop("at").coalesce(1).write.parquet(str(tmp_path / "lines"))
    found = {}
    for layout in ingest.LAYOUTS:
        where = ingest.FeedLocations(*(f"{tmp_path}/{x}{layout}" for x in ("", "raw_", "progress_")), layout)
        for _ in range(2):  # the second run finds nothing new
            ingest.ingest_feed(spark, "branches", where, table_name=f"raw_branches_{layout}")
        found[layout] = sorted(map(str, ingest.read_raw_table(spark, "branches", where.table).collect()))
    assert len(found["text"]) == 3 and found["lines"] == found["text"]
