"""Streaming jobs against batch statements of the same rules, including restarts and replays."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.plans import silver as S
from ledgerline.sources.tables import read_raw
from ledgerline.streaming import deliveries, totals, upserts, windows
from ledgerline.streaming.io import file_stream
from tests.compare import rows_of_spark


def land(df, batch_no, folder):
    """One Parquet file per batch number, modification times in batch order."""
    df.withColumn("batch_no", batch_no).repartition("batch_no").write.mode("overwrite").partitionBy("batch_no").parquet(folder)
    for part in glob.glob(os.path.join(folder, "batch_no=*")):
        n = int(part.rsplit("=", 1)[1])
        for f in glob.glob(os.path.join(part, "*.parquet")):
            os.utime(f, (1_700_000_000 + n, 1_700_000_000 + n))


def by_delivery():
    return F.dense_rank().over(Window.orderBy("ingest_datetime"))


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return S.clean_transactions(read_raw(spark, f"{data_dir}/sf0.001", "transactions")).drop("process_datetime").checkpoint()


def test_delivery_windows_match_batch_rules_across_a_restart(spark, clean):
    root = tempfile.mkdtemp(prefix="hourly-")
    ordered = clean.withColumn("_b", by_delivery())
    cut = ordered.agg(F.max("_b")).first()[0] // 2
    state = f"{root}/state"
    # the first run sees the early deliveries; later files land and the job resumes from its checkpoint
    for part, cond in (("p1", F.col("_b") <= cut), ("p2", F.col("_b") > cut)):
        land(ordered.filter(cond).drop("_b"), by_delivery(), f"{root}/in/{part}")
        if part == "p2":
            for f in glob.glob(f"{root}/in/p2/*/*.parquet"):
                st = os.stat(f).st_mtime + 10_000
                os.utime(f, (st, st))
        src = file_stream(spark, f"{root}/in/*/*/*.parquet", clean.schema, files_per_batch=12)
        deliveries.run_hourly_windows(src, state, f"{root}/checkpoint")
    want = windows.hourly_channel_counts_batch(clean)
    got = deliveries.hourly_table(spark, state)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    late = deliveries.late_table(spark, state)
    assert rows_of_spark(late) == rows_of_spark(windows.late_rows_batch(clean).select(*late.columns))
    counted = got.agg(F.sum("txn_count")).first()[0]
    assert counted + late.count() == clean.filter(F.col("txn_timestamp").isNotNull()).count()


def test_spark_watermark_job_matches_batch_rules(spark, clean):
    small = clean.filter(F.col("ingest_datetime") < F.lit("2024-02-20").cast("timestamp"))
    root = tempfile.mkdtemp(prefix="native-")
    land(small, by_delivery(), f"{root}/in")
    src = file_stream(spark, f"{root}/in/*/*.parquet", clean.schema, files_per_batch=1)
    windows.run_hourly_channel_counts(src, f"{root}/sink", f"{root}/checkpoint")
    got = windows.hourly_channel_table(spark, f"{root}/sink")
    want = windows.hourly_channel_counts_batch(small).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def brute_force_dedupe(rows, span=dt.timedelta(days=3)):
    rows = sorted(rows, key=lambda r: (r["ingest_datetime"], r["txn_id"], r["file_name"], r["amount"]))
    remembered, max_seen, out = {}, None, []
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j]["ingest_datetime"] == rows[i]["ingest_datetime"]:
            j += 1
        group = rows[i:j]
        wm = None if max_seen is None else max_seen - span
        remembered = {k: ts for k, ts in remembered.items() if wm is None or ts + span >= wm}
        for r in group:
            if (wm is not None and r["txn_timestamp"] < wm) or r["txn_id"] in remembered:
                continue
            remembered[r["txn_id"]] = r["txn_timestamp"]
            out.append(r)
        top = max(r["txn_timestamp"] for r in group)
        max_seen = top if max_seen is None else max(max_seen, top)
        i = j
    return out


def test_dedupe_within_watermark_matches_brute_force(spark, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.001", "transactions")
    kept = S.kept_transactions(raw).filter(F.col("txn_id").isNotNull() & F.col("txn_timestamp").isNotNull())
    cols = deliveries.EMITTED_SCHEMA.fieldNames()
    kept = kept.select(*cols).checkpoint()
    root = tempfile.mkdtemp(prefix="dedupe-")
    land(kept, by_delivery(), f"{root}/in")
    src = file_stream(spark, f"{root}/in/*/*.parquet", kept.schema, files_per_batch=9)
    deliveries.run_dedupe_within_watermark(src, f"{root}/state", f"{root}/checkpoint")
    got = rows_of_spark(deliveries.emitted_table(spark, f"{root}/state"))
    want_rows = brute_force_dedupe([r.asDict() for r in kept.collect()])
    want = rows_of_spark(spark.createDataFrame(want_rows, deliveries.EMITTED_SCHEMA)) if want_rows else {}
    assert got == want


def test_repeated_ids_are_emitted_in_one_shuffle_without_python(spark):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    schema = "txn_id int, at timestamp, day timestamp, file string, _wm timestamp, _fresh boolean"
    rows = spark.createDataFrame([
        (1, day(0), day(1), "b", None, True), (1, day(0), day(1), "a", None, True),  # smaller file name first
        (1, day(3), day(4), "c", day(1), True), (1, day(9), day(10), "d", day(6), True),  # remembered, then forgotten
        (2, day(5), day(5), "e", None, False), (2, day(7), day(8), "f", day(8), True),  # emitted before, remembered on its last day
        (3, day(5), day(5), "g", None, False), (3, day(9), day(9), "h", day(8) + dt.timedelta(seconds=1), True),
    ], schema).select(
        "txn_id", F.lit(7).alias("account_id"), F.lit(1).cast("decimal(10,2)").alias("amount"), F.col("at").alias("txn_timestamp"),
        F.lit("SUCCESS").alias("status"), F.col("file").alias("file_name"), F.col("day").alias("ingest_datetime"), "_wm", "_fresh")
    emitted = deliveries.emit_in_order(rows, 3 * 86400)
    assert sorted((r["txn_id"], r["file_name"]) for r in emitted.collect()) == [(1, "a"), (1, "d"), (3, "h")]
    plan = emitted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Pandas" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_upserts_write_one_file_for_each_bucket(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    spark.range(4000).repartition(8).write.parquet(f"{root}/in")
    src = file_stream(spark, f"{root}/in", spark.range(1).schema, files_per_batch=8)
    upserts.run_keyed_upsert(
        src, lambda b: b, lambda h: h.repartition(8, "id"), ["id"], f"{root}/log", f"{root}/table", f"{root}/checkpoint", buckets=4)
    assert spark.read.parquet(f"{root}/table").count() == 4000
    assert len(glob.glob(f"{root}/table/*/*.parquet")) == 4
    assert len(glob.glob(f"{root}/log/*/*/*.parquet")) == 4


def test_running_totals_equal_one_batch(spark, clean):
    root = tempfile.mkdtemp(prefix="totals-")
    land(clean, by_delivery(), f"{root}/in")
    src = file_stream(spark, f"{root}/in/*/*.parquet", clean.schema, files_per_batch=40)
    totals.run_account_totals(src, f"{root}/sink", f"{root}/checkpoint")
    got = totals.account_totals_table(spark, f"{root}/sink")
    assert rows_of_spark(got) == rows_of_spark(totals.account_totals(clean).select(*got.columns))


def stage_without_clock(batch):
    return S.stage_accounts(batch).drop("process_datetime")


def _drop_last_commit(checkpoint):
    """Forget that the last batch committed, so a restart runs it again (a replay)."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_account_upserts_survive_replay_and_match_batch(spark, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.01", "accounts")
    root = tempfile.mkdtemp(prefix="upsert-")
    # deliveries arrive in reverse time order, so older changes come late
    land(raw, F.dense_rank().over(Window.orderBy(F.col("ingest_datetime").desc())), f"{root}/in")
    for _ in range(2):
        src = file_stream(spark, f"{root}/in/*/*.parquet", raw.schema, files_per_batch=3)
        upserts.run_keyed_upsert(src, stage_without_clock, S.latest_accounts, ["account_id"], f"{root}/log", f"{root}/table",
                                 f"{root}/checkpoint", buckets=8)
        _drop_last_commit(f"{root}/checkpoint")
    got = spark.read.parquet(f"{root}/table").drop(upserts.BUCKET)
    want = S.latest_accounts(S.stage_accounts(raw)).drop("process_datetime")
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_customer_history_upserts_match_batch(spark, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.01", "customers")
    root = tempfile.mkdtemp(prefix="history-")
    land(raw, F.pmod(F.xxhash64("customer_id", "file_name"), F.lit(5)).cast("int"), f"{root}/in")
    src = file_stream(spark, f"{root}/in/*/*.parquet", raw.schema, files_per_batch=1)
    upserts.run_keyed_upsert(src, lambda b: S.stage_customers(b).drop("process_datetime"), S.customer_history,
                             ["customer_id"], f"{root}/log", f"{root}/table", f"{root}/checkpoint", buckets=8)
    got = spark.read.parquet(f"{root}/table").drop(upserts.BUCKET)
    want = S.customer_history(S.stage_customers(raw))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_clean_transactions_stream_restart_and_replay_equal_batch(spark, data_dir):
    from ledgerline.streaming.clean import clean_transactions_table, run_clean_transactions

    raw = read_raw(spark, f"{data_dir}/sf0.001", "transactions")
    root = tempfile.mkdtemp(prefix="clean-")
    land(raw, by_delivery(), f"{root}/in")
    for _ in range(2):
        src = file_stream(spark, f"{root}/in/*/*.parquet", raw.schema, files_per_batch=60)
        run_clean_transactions(src, f"{root}/table", f"{root}/checkpoint", name="clean_transactions_test")
        _drop_last_commit(f"{root}/checkpoint")
    src = file_stream(spark, f"{root}/in/*/*.parquet", raw.schema, files_per_batch=60)
    run_clean_transactions(src, f"{root}/table", f"{root}/checkpoint", name="clean_transactions_test")
    got = clean_transactions_table(spark, f"{root}/table").drop("process_datetime")
    want = S.clean_transactions(raw).drop("process_datetime")
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES clean_transactions_test").collect()}
    assert props["layer"] == "silver"
