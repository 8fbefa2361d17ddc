"""Cleaning layer: typed, standardised, validated and historised feeds.

Transforms take and return DataFrames, so the same code cleans a whole raw
table in one batch or one micro-batch of a stream. Jobs at the bottom read
the raw tables from a folder and return the cleaned result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (
    bands,
    clean_email,
    completed_years,
    digits_only,
    flag,
    is_valid_pan,
    keyword_class,
    mask_pan,
    mask_phone,
    parse_date,
    parse_decimal,
    parse_int,
    parse_timestamp,
    strict_mask_pan,
    strict_mask_phone,
    title_case,
    trim_upper,
    value_map,
)
from ledgerline.operators.changes import first_by_aggregation, first_per_key, latest_per_key, version_history
from ledgerline.operators.quality import enforce
from ledgerline.operators.reuse import shared
from ledgerline.plans import rules as R
from ledgerline.sources.tables import read_raw

LINEAGE = ["file_name", "ingest_datetime"]


def _clock(now: str | dt.datetime | None) -> Column:
    if now is None:
        return F.current_timestamp()
    return F.lit(now if isinstance(now, str) else now.isoformat(sep=" ")).cast("timestamp")


# ---------------------------------------------------------------- transactions

TRANSACTION_COLUMNS = [
    "txn_id", "account_id", "amount", "txn_timestamp", "txn_type", "channel", "status",
    "transaction_direction", "amount_segment", "transaction_time_period", "transaction_day_type",
    "transaction_year", "transaction_month", "transaction_month_name", "channel_category",
    "is_successful", "file_name", "ingest_datetime", "process_datetime",
]


def parse_transactions(raw: DataFrame, *also: Column) -> DataFrame:
    """Typed and standardised transactions, one row per raw row, followed by the columns ``also`` of the raw row."""
    return raw.select(
        parse_int("txn_id").alias("txn_id"),
        parse_int("account_id").alias("account_id"),
        parse_decimal("amount", 10, 2).alias("amount"),
        parse_timestamp("txn_timestamp").alias("txn_timestamp"),
        trim_upper("txn_type").alias("txn_type"),
        trim_upper("channel").alias("channel"),
        trim_upper("status").alias("status"),
        *LINEAGE,
        *also,
    )


def transaction_kept() -> Column:
    """Row filter of the clean table: account, positive amount, known status."""
    return (
        F.col("account_id").isNotNull()
        & (F.col("amount") > 0)
        & F.col("status").isin(*R.TRANSACTION_STATUSES)
    )


def hour_period(ts: Column) -> Column:
    """Time-of-day period of a timestamp from the hour bands."""
    h = F.hour(ts)
    out = None
    for lo, hi, label in R.TIME_PERIODS:
        cond = h.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(R.TIME_PERIOD_DEFAULT)


def classify_transactions(df: DataFrame) -> DataFrame:
    """Add direction, amount band, calendar attributes, channel category and success flag."""
    ts = F.col("txn_timestamp")
    return df.withColumns(
        {
            "transaction_direction": value_map("txn_type", R.DIRECTIONS, R.DIRECTION_DEFAULT),
            "amount_segment": bands("amount", R.AMOUNT_BANDS, R.AMOUNT_DEFAULT),
            "transaction_time_period": hour_period(ts),
            "transaction_day_type": F.when(F.dayofweek(ts).isin(1, 7), "Weekend").otherwise("Weekday"),
            "transaction_year": F.year(ts),
            "transaction_month": F.month(ts),
            "transaction_month_name": F.date_format(ts, "MMMM"),
            "channel_category": value_map("channel", R.CHANNEL_CATEGORIES, R.CHANNEL_DEFAULT),
            "is_successful": flag(F.col("status") == "SUCCESS"),
        }
    )


def kept_transactions(raw: DataFrame) -> DataFrame:
    """Parsed transactions that pass the row filters, before deduplication."""
    return parse_transactions(raw).filter(transaction_kept())


TRANSACTION_ORDER = ["ingest_datetime", "file_name", "amount"]


def first_deliveries(kept: DataFrame) -> DataFrame:
    """One row per ``txn_id``: earliest ingest, then smaller file name, then smaller amount.

    Rows without an id form one group whose row the quality rule then drops;
    that group may be large, so it is reduced by map-side aggregation while
    ids go through a per-id window.
    """
    with_id = first_per_key(kept.filter(F.col("txn_id").isNotNull()), ["txn_id"], TRANSACTION_ORDER)
    without_id = first_by_aggregation(kept.filter(F.col("txn_id").isNull()), ["txn_id"], TRANSACTION_ORDER)
    return with_id.unionByName(without_id)


def clean_transactions(raw: DataFrame, now=None, observation=None) -> DataFrame:
    """Raw transactions to the clean table: parse, filter, keep first delivery, classify.

    Rows without an id never reach the clean table. They are only looked at
    when ``observation`` asks for violation counts.
    """
    kept = kept_transactions(raw)
    if observation is None:
        deduped = first_per_key(kept.filter(F.col("txn_id").isNotNull()), ["txn_id"], TRANSACTION_ORDER)
    else:
        deduped = first_deliveries(kept)
    checked = enforce(deduped, R.TRANSACTION_RULES, observation)
    return classify_transactions(checked).withColumn("process_datetime", _clock(now)).select(*TRANSACTION_COLUMNS)


def latest_transactions(raw: DataFrame) -> DataFrame:
    """Final outcome per ``txn_id``: the latest kept delivery, next to the first one's status."""
    kept = shared(kept_transactions(raw).filter(F.col("txn_id").isNotNull()))
    first = first_per_key(kept, ["txn_id"], TRANSACTION_ORDER).select("txn_id", F.col("status").alias("first_status"))
    last = latest_per_key(kept, ["txn_id"], TRANSACTION_ORDER)
    return (
        classify_transactions(last.join(first, "txn_id"))
        .withColumn("status_changed", F.col("status") != F.col("first_status"))
        .select(
            "txn_id", "account_id", "amount", "txn_timestamp", "txn_type", "channel", "status",
            "first_status", "status_changed", "channel_category", "is_successful", *LINEAGE,
        )
    )


# ---------------------------------------------------------------- accounts

ACCOUNT_COLUMNS = [
    "account_id", "customer_id", "balance", "opened_date", "account_type", "currency", "branch_code",
    "status", "account_category", "balance_segment", "account_age_years", "is_active",
    "file_name", "ingest_datetime", "process_datetime",
]


def standardise_accounts(raw: DataFrame, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Typed, standardised and classified accounts, before any row filter."""
    return raw.select(
        F.col("account_id").cast("string").alias("account_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        parse_decimal("balance", 18, 2).alias("balance"),
        parse_date("opened_date").alias("opened_date"),
        title_case("account_type").alias("account_type"),
        trim_upper("currency").alias("currency"),
        trim_upper("branch_code").alias("branch_code"),
        trim_upper("status").alias("status"),
        *LINEAGE,
    ).withColumns(
        {
            "account_category": value_map("account_type", R.ACCOUNT_CATEGORIES, R.ACCOUNT_CATEGORY_DEFAULT),
            "balance_segment": bands("balance", R.BALANCE_BANDS, R.BALANCE_DEFAULT),
            "account_age_years": completed_years("opened_date", as_of),
            "is_active": flag(F.col("status") == "ACTIVE"),
        }
    )


def account_kept() -> Column:
    """Row filter of accepted account changes."""
    return (
        F.col("customer_id").isNotNull()
        & (F.col("balance") >= 0)
        & F.col("status").isin(*R.ACCOUNT_STATUSES)
    )


def stage_accounts(raw: DataFrame, as_of=R.DEFAULT_AS_OF, now=None, observation=None) -> DataFrame:
    """Cleaned account changes, one per accepted raw row (repeats stay)."""
    filtered = standardise_accounts(raw, as_of).filter(account_kept())
    return enforce(filtered, R.ACCOUNT_RULES, observation).withColumn("process_datetime", _clock(now)).select(
        *ACCOUNT_COLUMNS
    )


ACCOUNT_ORDER = ["ingest_datetime", "file_name", "balance"]


def latest_accounts(staged: DataFrame) -> DataFrame:
    """SCD type 1: the latest change of each account by ingest time, file name, balance."""
    return latest_per_key(staged, ["account_id"], ACCOUNT_ORDER).select(*staged.columns)


# ---------------------------------------------------------------- customers

CUSTOMER_TRACKED = [
    "first_name", "last_name", "date_of_birth", "pan_number", "kyc_status", "branch_code", "email", "phone_number",
]
CUSTOMER_COLUMNS = [
    "customer_id", *CUSTOMER_TRACKED, "full_name", "is_pan_valid", "customer_age", "age_group",
    "is_kyc_verified", "file_name", "ingest_datetime", "process_datetime",
]
CUSTOMER_HISTORY_COLUMNS = [c for c in CUSTOMER_COLUMNS if c != "process_datetime"] + [
    "valid_from", "valid_to", "is_current",
]


def standardise_customers(raw: DataFrame, as_of=R.DEFAULT_AS_OF, strict_masks: bool = False) -> DataFrame:
    """Cleaned, validated and masked customers, before the key rule.

    ``clear_pan`` and ``clear_phone`` hold what the masks hide, for audits that
    compare identities; stored tables leave them out.
    """
    cleaned = raw.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        parse_date("date_of_birth").alias("date_of_birth"),
        trim_upper("pan_number").alias("pan_number"),
        trim_upper("kyc_status").alias("kyc_status"),
        trim_upper("branch_code").alias("branch_code"),
        clean_email("email").alias("email"),
        digits_only("phone_number").alias("phone_number"),
        *LINEAGE,
    )
    pan_mask = strict_mask_pan if strict_masks else mask_pan
    phone_mask = strict_mask_phone if strict_masks else mask_phone
    age = completed_years("date_of_birth", as_of)
    return cleaned.withColumns(
        {
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
            "is_pan_valid": is_valid_pan("pan_number"),
            "clear_pan": F.col("pan_number"),
            "clear_phone": F.col("phone_number"),
        }
    ).withColumns(
        {
            "pan_number": pan_mask("pan_number"),
            "phone_number": phone_mask("phone_number"),
            "customer_age": age,
            "age_group": bands(age, R.AGE_BANDS, R.AGE_DEFAULT),
            "is_kyc_verified": flag(F.col("kyc_status") == "VERIFIED"),
        }
    )


def stage_customers(raw: DataFrame, as_of=R.DEFAULT_AS_OF, now=None, strict_masks=False, observation=None) -> DataFrame:
    """Cleaned customer changes, one per raw row with a customer id."""
    std = standardise_customers(raw, as_of, strict_masks)
    return enforce(std, R.CUSTOMER_RULES, observation).withColumn("process_datetime", _clock(now)).select(
        *CUSTOMER_COLUMNS
    )


def customer_history(staged: DataFrame, track_all: bool = False) -> DataFrame:
    """SCD type 2 history of customers, ordered by ingest time.

    ``track_all`` opens a version for every delivery with a new ingest time,
    even when nothing but the file changed.
    """
    data = staged.drop("process_datetime")
    hist = version_history(
        data,
        ["customer_id"],
        "ingest_datetime",
        CUSTOMER_TRACKED,
        ["file_name", *CUSTOMER_TRACKED],
        every_row_new=track_all,
    )
    return hist.select(*CUSTOMER_HISTORY_COLUMNS)


# ---------------------------------------------------------------- branches

BRANCH_TRACKED = ["branch_name", "city", "state", "region"]
BRANCH_COLUMNS = ["branch_code", *BRANCH_TRACKED, "branch_type", "file_name", "ingest_datetime", "process_datetime"]
BRANCH_HISTORY_COLUMNS = [c for c in BRANCH_COLUMNS if c != "process_datetime"] + [
    "valid_from", "valid_to", "is_current",
]


def standardise_branches(raw: DataFrame) -> DataFrame:
    """Trimmed and title-cased branches with their branch type."""
    return raw.select(
        F.trim(F.col("branch_code").cast("string")).alias("branch_code"),
        title_case("branch_name").alias("branch_name"),
        title_case("city").alias("city"),
        title_case("state").alias("state"),
        title_case("region").alias("region"),
        *LINEAGE,
    ).withColumn("branch_type", keyword_class("branch_name", R.BRANCH_TYPES, R.BRANCH_TYPE_DEFAULT))


def stage_branches(raw: DataFrame, now=None, observation=None) -> DataFrame:
    """Cleaned branch changes; branch codes keep their case."""
    return enforce(standardise_branches(raw), R.BRANCH_RULES, observation).withColumn(
        "process_datetime", _clock(now)
    ).select(*BRANCH_COLUMNS)


def branch_history(staged: DataFrame) -> DataFrame:
    """SCD type 2 history of branches, ordered by ingest time."""
    hist = version_history(
        staged.drop("process_datetime"),
        ["branch_code"],
        "ingest_datetime",
        BRANCH_TRACKED,
        ["file_name", *BRANCH_TRACKED],
    )
    return hist.select(*BRANCH_HISTORY_COLUMNS)


# ---------------------------------------------------------------- jobs over a folder of raw tables


def silver_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Clean transactions from the raw transaction table in ``tables``."""
    return clean_transactions(read_raw(spark, tables, "transactions"))


def transactions_latest_status(spark: SparkSession, tables: str) -> DataFrame:
    """Latest delivery per transaction, next to the first one's status."""
    return latest_transactions(read_raw(spark, tables, "transactions"))


def staged_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned and validated account changes from ``tables``."""
    return stage_accounts(read_raw(spark, tables, "accounts"))


def silver_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-state accounts from ``tables``."""
    return latest_accounts(staged_accounts(spark, tables))


def staged_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned, validated and masked customer changes from ``tables``."""
    return stage_customers(read_raw(spark, tables, "customers"))


def staged_customers_strict_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Customer changes with unparsable identifiers hidden completely."""
    return stage_customers(read_raw(spark, tables, "customers"), strict_masks=True).select(
        "customer_id", "full_name", "pan_number", "phone_number", "email", "is_pan_valid",
        "kyc_status", "branch_code", "file_name", "ingest_datetime",
    )


def silver_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customer version history from ``tables``."""
    return customer_history(staged_customers(spark, tables))


def silver_customers_track_all(spark: SparkSession, tables: str) -> DataFrame:
    """Customer history where every new delivery opens a version."""
    return customer_history(staged_customers(spark, tables), track_all=True)


def staged_branches(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned branch changes from ``tables``."""
    return stage_branches(read_raw(spark, tables, "branches"))


def silver_branches(spark: SparkSession, tables: str) -> DataFrame:
    """Branch version history from ``tables``."""
    return branch_history(staged_branches(spark, tables))
