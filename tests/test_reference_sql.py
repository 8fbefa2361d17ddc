"""Queries against independent DuckDB statements of the same rules, on real and odd tables."""

import pytest

from ledgerline.plans import gold, reference_sql, silver
from tests.compare import assert_same, duck

CASES = [
    ("gold_transaction_summary", gold.gold_transaction_summary, reference_sql.GOLD_TRANSACTION_SUMMARY),
    ("gold_account_summary", gold.gold_account_summary, reference_sql.GOLD_ACCOUNT_SUMMARY),
    ("gold_account_summary_all_versions", gold.gold_account_summary_all_versions, reference_sql.GOLD_ACCOUNT_SUMMARY_ALL_VERSIONS),
    ("gold_branch_summary", gold.gold_branch_summary, reference_sql.GOLD_BRANCH_SUMMARY),
    ("gold_branch_summary_all_versions", gold.gold_branch_summary_all_versions, reference_sql.GOLD_BRANCH_SUMMARY_ALL_VERSIONS),
    ("gold_customer_360", gold.gold_customer_360, reference_sql.GOLD_CUSTOMER_360),
    ("gold_customer_360_all_versions", gold.gold_customer_360_all_versions, reference_sql.GOLD_CUSTOMER_360_ALL_VERSIONS),
    ("silver_customers", silver.silver_customers, reference_sql.SILVER_CUSTOMERS),
    ("silver_customers_track_all", silver.silver_customers_track_all, reference_sql.SILVER_CUSTOMERS_TRACK_ALL),
    ("silver_branches", silver.silver_branches, reference_sql.SILVER_BRANCHES),
    ("transactions_latest_status", silver.transactions_latest_status, reference_sql.TRANSACTIONS_LATEST_STATUS),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, which, name, job, sql):
    tables = f"{data_dir}/{which}"
    assert_same(job(spark, tables), duck(tables), sql)
