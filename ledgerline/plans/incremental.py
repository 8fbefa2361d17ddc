"""Clean tables and reports that are kept up to date from new deliveries.

A delivery is one raw file. Every run finds the deliveries that it has not applied
yet and reads only their rows:

* Clean transactions are stored by ranges of ids. Ids are issued in order, so a new
  delivery touches few ranges. A transaction that turns out to have been delivered
  earlier than thought takes the place of the stored one.
* Totals per account and per month take out the share of such replaced rows and add
  that of new ones. Reports are made from these totals and never read transactions.
* Accounts, customers and branches are stored by buckets of their keys, and only
  buckets with changes are worked on. Histories are rebuilt from the stored cleaned
  changes, so that late deliveries find their place.

All tables change together when the run commits, so a failed or repeated run counts
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import mean_half_up
from ledgerline.plans import gold as G
from ledgerline.plans import silver as S
from ledgerline.session import run_dir
from ledgerline.sources.table_set import TableSet, key_bucket
from ledgerline.sources.tables import FEEDS, read_raw

#: Clean transactions are stored in ranges of so many ids.
ID_RANGE = 1 << 22

REPORT_KEYS = {
    "transaction_summary": ["transaction_year", "transaction_month", "transaction_type", "channel_category"],
    "account_summary": ["account_type", "account_category", "balance_segment", "region"],
    "branch_summary": ["branch_code"],
    "customer_360": ["customer_id"],
}
CHANGES = "report string, row_key array<string>, change_type string"
DELIVERIES = "feed string, file_name string, ingest_datetime timestamp"

#: What identifies a person in the raw customer table.
PERSONAL = ["first_name", "last_name", "date_of_birth", "pan_number", "email", "phone_number"]
#: How raw rows of each feed become clean rows.
CLEAN = {"transactions": S.clean_transactions, "accounts": S.stage_accounts, "customers": S.stage_customers,
         "branches": S.stage_branches}


def id_range() -> Column:
    """Bucket of a transaction id."""
    return F.floor(F.col("txn_id") / ID_RANGE).cast("int")


def new_rows(tables: TableSet, feed: str, raw: DataFrame) -> DataFrame | None:
    """Rows of ``raw`` from deliveries not applied yet, which are then noted as applied; None if there are none."""
    applied = tables.read("deliveries", DELIVERIES).filter(F.col("feed") == feed)
    delivery = ["file_name", "ingest_datetime"]
    fresh = tables.scratch(raw.select(*delivery).distinct().join(applied, delivery, "left_anti"))
    first = fresh.agg(F.min("ingest_datetime")).first()[0]
    if first is None:
        return None
    tables.append("deliveries", fresh.select(F.lit(feed).alias("feed"), *delivery))
    return raw.filter(F.col("ingest_datetime") >= F.lit(first)).join(fresh, delivery, "left_semi")


def without_erased(tables: TableSet, customers: DataFrame) -> DataFrame:
    """Raw customer rows, without the personal data of customers who have been erased."""
    listed = tables.read("erased_customers", "customer_id string").distinct().withColumn("_erased", F.lit(True))
    return customers.join(listed, "customer_id", "left").select(*[
        F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in customers.columns])


def merge_transactions(tables: TableSet, name: str, fresh: DataFrame) -> DataFrame:
    """Add transactions to table ``name``, where each id keeps its first delivery.

    Returns what changed: rows that came (``sign`` 1) and rows that these replaced (-1).
    """
    columns, schema = fresh.columns, fresh.schema
    came = F.lit(1).alias("sign")
    if not tables.buckets(name):  # all of them are new: the table itself holds what came
        tables.append(name, fresh, id_range())
        return tables.read(name, schema).select("*", came)
    fresh = tables.scratch(fresh)
    touched = {r[0] for r in fresh.select(id_range()).distinct().collect()} & tables.buckets(name)
    if not touched:
        store_changes(tables, name, fresh, None)
        return fresh.select("*", came)
    stored = tables.read(name, schema, touched)
    order = [*S.TRANSACTION_ORDER, *[c for c in columns if c not in (*S.TRANSACTION_ORDER, "txn_id", "process_datetime")]]
    both = fresh.select("txn_id", F.struct(*columns).alias("new"), F.struct(*order).alias("new_order")).join(
        stored.select("txn_id", F.struct(*columns).alias("old"), F.struct(*order).alias("old_order")), "txn_id", "left")
    accepted = both.filter(F.col("old").isNull() | (F.col("new_order") < F.col("old_order")))
    events = F.array(F.struct(came, F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    changes = tables.scratch(
        accepted.select(F.explode(events).alias("e")).filter("e.row IS NOT NULL").select("e.row.*", "e.sign"))
    store_changes(tables, name, changes.filter("sign = 1").select(*columns), changes.filter("sign = -1"))
    return changes


def store_changes(tables: TableSet, name: str, came: DataFrame, replaced: DataFrame | None) -> None:
    """Add the rows ``came`` to a table of transactions, without the stored ones whose ids are in ``replaced``."""
    if replaced is not None:
        late = {r[0] for r in replaced.select(id_range()).distinct().collect()}
        if late:
            kept = tables.read(name, came.schema, late).join(replaced.select("txn_id"), "txn_id", "left_anti")
            tables.replace(name, kept.select(*came.columns), id_range(), late)
    tables.append(name, came, id_range())


def update_account_totals(tables: TableSet, changes: DataFrame, transactions: T.StructType) -> DataFrame:
    """Apply changed transactions to the totals per account, and return these.

    The latest time can't be taken back from a total, so accounts that lost a row are added up anew.
    """
    empty = G.per_account_activity(changes.select(*transactions.fieldNames()).limit(0))
    sign, successful = F.col("sign"), F.col("is_successful")
    delta = tables.scratch(changes.groupBy(F.col("account_id").cast("bigint").alias("_num")).agg(
        F.sum(sign).alias("_txns"),
        F.sum(F.when(successful == 1, sign).otherwise(0)).alias("_ok"),
        F.sum(F.when(successful == 0, sign).otherwise(0)).alias("_failed"),
        F.sum(F.col("amount") * sign).alias("_amount"),
        F.max(F.when(sign == 1, F.col("txn_timestamp"))).alias("_last"),
        F.min(sign).alias("_least"),
    ))
    totals = tables.read("account_totals", empty.schema).unionByName(delta.select(*empty.columns)).groupBy("_num").agg(
        *[F.sum(c).alias(c) for c in ("_txns", "_ok", "_failed", "_amount")], F.max("_last").alias("_last"))
    lost = delta.filter("_least = -1").select("_num")
    if not lost.isEmpty():
        again = tables.read("clean_transactions", transactions).withColumn("_num", F.col("account_id").cast("bigint")).join(
            lost, "_num", "left_semi")
        totals = totals.join(lost, "_num", "left_anti").unionByName(G.per_account_activity(again))
    tables.replace("account_totals", totals.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema]))
    return tables.read("account_totals", empty.schema)


def update_monthly_totals(tables: TableSet, changes: DataFrame) -> DataFrame:
    """Apply changed transactions to the monthly totals, and return the report made from them."""
    keys, sign, successful = REPORT_KEYS["transaction_summary"], F.col("sign"), F.col("is_successful")
    sums = {
        "transaction_count": sign,
        "successful_transaction_count": F.when(successful == 1, sign).otherwise(0),
        "failed_transactions_count": F.when(successful == 0, sign).otherwise(0),
        "total_transaction_amount": F.col("amount") * sign,
    }
    delta = changes.withColumnRenamed("txn_type", "transaction_type").groupBy(*keys).agg(
        *[F.sum(c).cast("decimal(20,2)" if "amount" in name else "bigint").alias(name) for name, c in sums.items()])
    totals = tables.read("monthly_totals", delta.schema).unionByName(delta).groupBy(*keys).agg(
        *[F.sum(c).cast(delta.schema[c].dataType).alias(c) for c in sums]).filter("transaction_count > 0")
    tables.replace("monthly_totals", totals)
    mean = mean_half_up(F.col("total_transaction_amount"), F.col("transaction_count"), 6, total_scale=2)
    return tables.read("monthly_totals", delta.schema).withColumn("average_transaction_amount", mean.cast("decimal(14,6)"))


def update_accounts(tables: TableSet, staged: DataFrame | None, schema: T.StructType) -> None:
    """Keep the latest state of every account."""
    if staged is None:
        return
    staged, bucket = tables.scratch(staged), key_bucket("account_id")
    touched = {r[0] for r in staged.select(bucket).distinct().collect()}
    stored = tables.read("clean_accounts", schema, touched)
    tables.replace("clean_accounts", S.latest_accounts(stored.unionByName(staged)), bucket, touched)


def update_history(tables: TableSet, name: str, key: str, staged: DataFrame | None, history) -> None:
    """Keep all cleaned changes of a feed, and rebuild the version histories of buckets with new ones."""
    if staged is None:
        return
    touched = tables.append(f"{name}_changes", staged, key_bucket(key))
    tables.replace(name, history(tables.read(f"{name}_changes", staged.schema, touched)), key_bucket(key), touched)


def changed_rows(report: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a report that were added, removed or changed, by their keys."""
    keys = REPORT_KEYS[report]
    others = F.struct(*[c for c in after.columns if c not in keys])
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    images = both.groupBy(*keys).agg(F.max(F.when(~F.col("_new"), others)).alias("old"), F.max(F.when(F.col("_new"), others)).alias("new"))
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return images.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(report).alias("report"), F.array(*[F.col(k).cast("string") for k in keys]).alias("row_key"), kind.alias("change_type"))


def refresh(tables: TableSet, raw: dict[str, DataFrame]) -> DataFrame:
    """Apply all new deliveries in ``raw`` (one table per feed), and return the report rows that changed."""
    fresh = {feed: new_rows(tables, feed, raw[feed]) for feed in FEEDS}
    if all(rows is None for rows in fresh.values()):
        return tables.spark.createDataFrame([], CHANGES)
    schema = {feed: CLEAN[feed](raw[feed]).schema for feed in FEEDS}
    if fresh["customers"] is not None:
        fresh["customers"] = without_erased(tables, fresh["customers"])
    staged = {feed: None if rows is None else CLEAN[feed](rows) for feed, rows in fresh.items()}

    arrived = staged["transactions"]
    if arrived is None:
        arrived = tables.spark.createDataFrame([], schema["transactions"])
    changes = merge_transactions(tables, "clean_transactions", arrived)
    activity = update_account_totals(tables, changes, schema["transactions"])
    monthly = update_monthly_totals(tables, changes)
    update_accounts(tables, staged["accounts"], schema["accounts"])
    update_history(tables, "clean_customers", "customer_id", staged["customers"], S.customer_history)
    update_history(tables, "clean_branches", "branch_code", staged["branches"], S.branch_history)

    accounts = tables.read("clean_accounts", schema["accounts"])
    customers, branches = clean_histories(tables, schema)
    reports = {
        "transaction_summary": monthly,
        "account_summary": G.account_summary(accounts, branches),
        "branch_summary": G.branch_summary(branches, accounts, activity=activity),
        "customer_360": G.customer_360(customers, accounts, activity=activity),
    }
    found = []
    for name, report in reports.items():
        before = tables.read(name, report.schema)
        tables.replace(name, report)
        found.append(changed_rows(name, before, tables.read(name, report.schema)))
    changed = tables.scratch(found[0].union(found[1]).union(found[2]).union(found[3]))
    tables.commit()
    return changed


def clean_histories(tables: TableSet, schema: dict[str, T.StructType]) -> tuple[DataFrame, DataFrame]:
    """The stored version histories of customers and branches."""
    empty = tables.spark.createDataFrame
    return (tables.read("clean_customers", S.customer_history(empty([], schema["customers"])).schema),
            tables.read("clean_branches", S.branch_history(empty([], schema["branches"])).schema))


def incremental_refresh(spark: SparkSession, base: str, until: str = "2024-07-01 00:00:00") -> DataFrame:
    """Report rows that change when the deliveries after ``until`` are applied to tables built from those before."""
    raw = {feed: read_raw(spark, base, feed) for feed in FEEDS}
    folder = run_dir(spark, "refreshed_tables")
    early = F.col("ingest_datetime") <= F.lit(until).cast("timestamp")
    refresh(TableSet(spark, folder), {feed: rows.filter(early) for feed, rows in raw.items()})
    return refresh(TableSet(spark, folder), raw)
