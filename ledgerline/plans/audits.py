"""Data-quality and compliance audits over raw and clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import is_valid_pan
from ledgerline.operators.changes import version_history
from ledgerline.operators.graph import connected_components
from ledgerline.operators.ordered import MICROS
from ledgerline.operators.quality import enforce, rule_report
from ledgerline.operators.quantiles import nearest_rank, rank_desc
from ledgerline.operators.reuse import shared
from ledgerline.plans import rules as R
from ledgerline.plans import silver as S
from ledgerline.plans.gold import numeric_account_id
from ledgerline.sources.tables import read_raw

RAW_TRANSACTION_COLUMNS = ["txn_id", "account_id", "amount", "txn_timestamp", "txn_type", "channel", "status",
                           "file_name", "ingest_datetime"]


def orphan_transactions(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean transactions whose account id matches no latest-state account."""
    known = accounts.select(numeric_account_id().alias("_num")).filter(F.col("_num").isNotNull()).distinct()
    return t.join(known, t["account_id"].cast("bigint") == known["_num"], "left_anti").select(
        "txn_id", "account_id", "amount", "txn_timestamp", "status", "channel_category", "ingest_datetime"
    )


def accounts_without_customer(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest-state accounts whose holder appears in no customer version."""
    known = customers.select("customer_id").distinct()
    return accounts.join(known, "customer_id", "left_anti").select(
        "account_id", "customer_id", "balance", "status", "branch_code"
    )


def customers_without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current customers holding no latest-state account."""
    holders = accounts.select("customer_id").distinct()
    return customers.filter("is_current").join(holders, "customer_id", "left_anti").select(
        "customer_id", "full_name", "kyc_status", "branch_code", "valid_from"
    )


def branch_code_mismatches(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch codes used by accounts or current customers that match no current branch."""
    current = branches.filter("is_current").select("branch_code").distinct()
    folded = current.select(F.upper("branch_code").alias("_up")).distinct().withColumn("case_only", F.lit(True))
    used = accounts.select(F.lit("accounts").alias("source"), "branch_code").unionByName(
        customers.filter("is_current").select(F.lit("customers").alias("source"), "branch_code")
    )
    counts = used.filter(F.col("branch_code").isNotNull()).groupBy("source", "branch_code").agg(
        F.count(F.lit(1)).alias("holders")
    )
    unmatched = counts.join(current, "branch_code", "left_anti")
    return unmatched.join(folded, F.upper(unmatched["branch_code"]) == folded["_up"], "left").select(
        "source", "branch_code", "holders", F.coalesce("case_only", F.lit(False)).alias("case_only")
    )


def unmasked_pii_audit(customers: DataFrame) -> DataFrame:
    """Current customers whose stored tax id or phone number is still readable."""
    cur = customers.filter("is_current")
    pan = F.col("pan_number")
    phone = F.col("phone_number")
    pan_open = pan.isNotNull() & ~pan.rlike(r"^(?s).{3}\*{6}.\z")
    phone_open = phone.isNotNull() & (phone != "") & ~phone.rlike(r"^\*{6}[0-9]{4}\z")
    return cur.select(
        "customer_id", pan_open.alias("pan_unmasked"), phone_open.alias("phone_unmasked"),
        F.length(pan).cast("int").alias("pan_length"), F.length(phone).cast("int").alias("phone_length"),
    ).filter(F.col("pan_unmasked") | F.col("phone_unmasked"))


def kyc_compliance_by_branch(customers: DataFrame) -> DataFrame:
    """Current customers per branch code by KYC status, with invalid tax ids."""
    k = F.col("kyc_status")
    g = customers.filter("is_current").groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(k == "VERIFIED").alias("verified"),
        F.count_if(k == "PENDING").alias("pending"),
        F.count_if(k == "REJECTED").alias("rejected"),
        F.count_if(~F.coalesce(k.isin(*R.KYC_STATUSES), F.lit(False))).alias("other_status"),
        F.count_if(F.col("is_pan_valid") == 0).alias("invalid_pan"),
    )
    return g.withColumn("verified_share", F.col("verified") / F.col("customers"))


def current_identity_keys(raw_customers: DataFrame) -> DataFrame:
    """Per customer, identity keys of the delivery behind its current version, before masking.

    The clear values travel with their row through the history, so they are
    that delivery's own even when one file holds a customer several times.
    """
    accepted = enforce(S.standardise_customers(raw_customers), R.CUSTOMER_RULES).select(
        *[c for c in S.CUSTOMER_COLUMNS if c != "process_datetime"], "clear_pan", "clear_phone"
    )
    hist = version_history(
        accepted, ["customer_id"], "ingest_datetime", S.CUSTOMER_TRACKED, ["file_name", *S.CUSTOMER_TRACKED]
    )
    return hist.filter("is_current").select(
        "customer_id", F.col("clear_pan").alias("_pan"), F.col("email").alias("_email"),
        F.col("clear_phone").alias("_phone"),
    )


def shared_pan_customers(raw_customers: DataFrame) -> DataFrame:
    """Valid tax ids held by more than one current customer, shown masked."""
    keys = current_identity_keys(raw_customers).filter(is_valid_pan("_pan") == 1)
    g = keys.groupBy("_pan").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return g.filter(F.col("customer_count") >= 2).select(
        F.concat(F.substring("_pan", 1, 3), F.lit("******"), F.substring("_pan", 10, 1)).alias("pan_masked"),
        "customer_count", "customer_ids",
    )


def duplicate_person_groups(raw_customers: DataFrame) -> DataFrame:
    """Groups of current customers linked through shared email, phone or tax id, transitively."""
    keys = shared(current_identity_keys(raw_customers))
    phone10 = F.when(F.length("_phone") >= 10, F.substring("_phone", -10, 10))
    edges = (
        keys.select("customer_id", F.concat(F.lit("e:"), F.col("_email")).alias("key")).filter(
            F.col("key").isNotNull() & (F.col("key") != "e:")
        )
        .unionByName(keys.select("customer_id", F.concat(F.lit("p:"), phone10).alias("key")).filter(F.col("key").isNotNull()))
        .unionByName(
            keys.filter(is_valid_pan("_pan") == 1).select("customer_id", F.concat(F.lit("t:"), F.col("_pan")).alias("key"))
        )
    )
    comps = connected_components(edges, "customer_id", "key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").filter(F.col("group_size") >= 2).select(
        "customer_id", F.col("component").alias("group_id"), "group_size"
    )


def late_arrival_report(raw_transactions: DataFrame) -> DataFrame:
    parsed = S.parse_transactions(raw_transactions).filter(F.col("txn_timestamp").isNotNull())
    lag = ((F.unix_micros("ingest_datetime") - F.unix_micros("txn_timestamp")) / F.lit(3600 * MICROS)).cast("double")
    rows = parsed.select(F.to_date("ingest_datetime").alias("ingest_date"), lag.alias("lag_hours"))
    med = nearest_rank(rows, ["ingest_date"], "lag_hours", {"median_lag_hours": 0.5}).drop("rows")
    g = rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_hours") > 48).alias("late_rows"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") < 0).alias("negative_lag_rows"),
    )
    return g.join(med, "ingest_date").select(
        "ingest_date", "rows", "late_rows", "median_lag_hours", "max_lag_hours", "negative_lag_rows"
    )


def _rejection_reason():
    return (
        F.when(F.col("txn_id").isNull(), "txn_id missing")
        .when(F.col("account_id").isNull(), "account_id missing")
        .when(F.col("amount").isNull(), "amount invalid")
        .when(F.col("amount") <= 0, "amount not positive")
        .when(~F.coalesce(F.col("status").isin(*R.TRANSACTION_STATUSES), F.lit(False)), "status invalid")
    )


def quarantine_rejected_transactions(raw: DataFrame) -> DataFrame:
    """Raw rows the clean table does not keep, with the first reason; repeats stay repeated.

    Rows that fail a check are found without a shuffle. Of the others, all
    deliveries of an id but the kept one are duplicates.
    """
    delivered = F.struct(*RAW_TRANSACTION_COLUMNS).alias("_raw")
    judged = S.parse_transactions(raw, delivered).withColumn("reason", _rejection_reason())
    order = [*S.TRANSACTION_ORDER, "account_id", "txn_timestamp", "txn_type", "channel", "status", "_raw"]
    turn = F.row_number().over(Window.partitionBy("txn_id").orderBy(*order))
    repeats = judged.filter(F.col("reason").isNull()).withColumn("_turn", turn).filter(F.col("_turn") > 1)
    failed = judged.filter(F.col("reason").isNotNull()).select("_raw.*", "reason")
    return failed.unionByName(repeats.select("_raw.*", F.lit("duplicate").alias("reason")))


def delivery_file_stats(raw: DataFrame) -> DataFrame:
    """Per raw transaction file: rows, exact repeats, ids seen before, rejected and kept rows.

    Equal rows are counted together first. After that only the id, file and time of each row are needed.
    """
    rows = S.parse_transactions(raw.groupBy(*RAW_TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")), F.col("_copies"))
    rows = rows.select("txn_id", *S.LINEAGE, _rejection_reason().isNotNull().alias("_rejected"), "_copies")
    same_id = Window.partitionBy("txn_id")
    # the clean table keeps the first accepted delivery of an id
    turn = F.row_number().over(same_id.orderBy("_rejected", "ingest_datetime", "file_name"))
    with_id = rows.filter(F.col("txn_id").isNotNull()).withColumns({
        "_kept": (turn == 1) & ~F.col("_rejected"),
        "_seen": F.col("ingest_datetime") > F.min("ingest_datetime").over(same_id),
    })
    without_id = rows.filter(F.col("txn_id").isNull()).withColumns({"_kept": F.lit(False), "_seen": F.lit(False)})

    def copies(which: str) -> Column:
        return F.sum(F.when(F.col(which), F.col("_copies")).otherwise(0))

    return with_id.unionByName(without_id).groupBy("file_name").agg(
        F.min("ingest_datetime").alias("ingest_datetime"),
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("exact_repeats"),
        copies("_seen").alias("seen_before"),
        copies("_rejected").alias("rejected"),
        F.count_if("_kept").alias("kept"),
    )


def expectation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Passed and failed rows per dataset and named rule."""
    tx = S.first_deliveries(S.kept_transactions(raw["transactions"]))
    acc = S.standardise_accounts(raw["accounts"]).filter(S.account_kept())
    cus = S.standardise_customers(raw["customers"])
    br = S.standardise_branches(raw["branches"])
    return (
        rule_report(tx, "transactions", R.TRANSACTION_RULES)
        .unionByName(rule_report(acc, "accounts", R.ACCOUNT_RULES))
        .unionByName(rule_report(cus, "customers", R.CUSTOMER_RULES))
        .unionByName(rule_report(br, "branches", R.BRANCH_RULES))
    )


def kyc_exposure_by_branch(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active balances per account branch held by customers whose current KYC is not verified.

    Accounts are reduced per holder first, so the join with current
    customers sees one row per holder and branch.
    """
    held = accounts.filter(F.col("status") == "ACTIVE").groupBy("branch_code", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("balance").alias("_b")
    )
    cur = customers.filter("is_current").select("customer_id", "kyc_status")
    joined = held.join(cur, "customer_id")
    unverified = ~F.coalesce(F.col("kyc_status") == "VERIFIED", F.lit(False))
    return joined.groupBy("branch_code").agg(
        F.sum("_n").cast("bigint").alias("active_accounts"),
        F.sum(F.when(unverified, F.col("_n")).otherwise(0)).cast("bigint").alias("unverified_accounts"),
        F.count_if(unverified).alias("unverified_holders"),
        F.coalesce(F.sum(F.when(unverified, F.col("_b"))), F.lit(0)).cast("decimal(28,2)").alias("unverified_balance"),
        F.sum("_b").cast("decimal(28,2)").alias("active_balance"),
    )


def balance_percentiles_by_type(accounts: DataFrame) -> DataFrame:
    """Exact nearest-rank balance percentiles per account type."""
    fr = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    q = nearest_rank(accounts, ["account_type"], "balance", fr)
    return q.select("account_type", F.col("rows").cast("bigint").alias("accounts"),
                    *[F.col(n).cast("decimal(18,2)").alias(n) for n in fr])


def customer_value_percentile(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank and percentile band of each current customer by total balance."""
    holdings = accounts.groupBy("customer_id").agg(F.sum("balance").alias("_b"))
    cur = shared(customers.filter("is_current").select("customer_id").join(holdings, "customer_id", "left").select(
        "customer_id", F.coalesce("_b", F.lit(0)).cast("decimal(28,2)").alias("total_balance")
    ))
    ranks = rank_desc(cur, [], "total_balance")
    band = (F.floor(F.lit(100) * (F.col("rank") - 1) / F.col("total")) + 1).cast("int")
    return cur.join(ranks, "total_balance").select(
        "customer_id", "total_balance", F.col("rank").cast("bigint"), band.alias("percentile_band")
    )


# ---------------------------------------------------------------- jobs


def orphan_transactions_report(spark: SparkSession, tables: str) -> DataFrame:
    return orphan_transactions(S.silver_transactions(spark, tables), S.silver_accounts(spark, tables))


def accounts_without_customer_report(spark: SparkSession, tables: str) -> DataFrame:
    return accounts_without_customer(S.silver_accounts(spark, tables), S.silver_customers(spark, tables))


def customers_without_accounts_report(spark: SparkSession, tables: str) -> DataFrame:
    return customers_without_accounts(S.silver_customers(spark, tables), S.silver_accounts(spark, tables))


def branch_code_mismatches_report(spark: SparkSession, tables: str) -> DataFrame:
    return branch_code_mismatches(S.silver_accounts(spark, tables), S.silver_customers(spark, tables),
                                  S.silver_branches(spark, tables))


def unmasked_pii_audit_report(spark: SparkSession, tables: str) -> DataFrame:
    return unmasked_pii_audit(S.silver_customers(spark, tables))


def kyc_compliance_by_branch_report(spark: SparkSession, tables: str) -> DataFrame:
    return kyc_compliance_by_branch(S.silver_customers(spark, tables))


def shared_pan_customers_report(spark: SparkSession, tables: str) -> DataFrame:
    return shared_pan_customers(read_raw(spark, tables, "customers"))


def duplicate_person_groups_report(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_person_groups(read_raw(spark, tables, "customers"))


def late_arrival_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return late_arrival_report(read_raw(spark, tables, "transactions"))


def quarantine_report(spark: SparkSession, tables: str) -> DataFrame:
    return quarantine_rejected_transactions(read_raw(spark, tables, "transactions"))


def delivery_file_stats_report(spark: SparkSession, tables: str) -> DataFrame:
    return delivery_file_stats(read_raw(spark, tables, "transactions"))


def expectation_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return expectation_report({f: read_raw(spark, tables, f) for f in ("transactions", "accounts", "customers", "branches")})


def kyc_exposure_by_branch_report(spark: SparkSession, tables: str) -> DataFrame:
    return kyc_exposure_by_branch(S.silver_customers(spark, tables), S.silver_accounts(spark, tables))


def balance_percentiles_by_type_report(spark: SparkSession, tables: str) -> DataFrame:
    return balance_percentiles_by_type(S.silver_accounts(spark, tables))


def customer_value_percentile_report(spark: SparkSession, tables: str) -> DataFrame:
    return customer_value_percentile(S.silver_customers(spark, tables), S.silver_accounts(spark, tables))
