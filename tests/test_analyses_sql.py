"""Analyses against independent DuckDB statements of the same rules."""

import pytest

from ledgerline.plans import activity, audits, balances, formats, history, patterns, reference_sql as R, report_gaps, silver
from tests.compare import assert_same, duck

CASES = [
    ("daily_channel_volume", activity.daily_channel_volume_report, R.DAILY_CHANNEL_VOLUME),
    ("account_monthly_activity", activity.account_monthly_activity_report, R.ACCOUNT_MONTHLY_ACTIVITY),
    ("account_running_net_flow", patterns.account_running_net_flow_report, R.ACCOUNT_RUNNING_NET_FLOW),
    ("inactive_active_accounts", activity.inactive_active_accounts_report, R.INACTIVE_ACTIVE_ACCOUNTS),
    ("monthly_active_customers", activity.monthly_active_customers_report, R.MONTHLY_ACTIVE_CUSTOMERS),
    ("customer_monthly_retention", activity.customer_monthly_retention_report, R.CUSTOMER_MONTHLY_RETENTION),
    ("top_accounts_monthly_volume", activity.top_accounts_monthly_volume_report, R.TOP_ACCOUNTS_MONTHLY_VOLUME),
    ("top_customers_per_branch", activity.top_customers_per_branch_report, R.TOP_CUSTOMERS_PER_BRANCH),
    ("failure_rate_by_channel_hour", activity.failure_rate_by_channel_hour_report, R.FAILURE_RATE_BY_CHANNEL_HOUR),
    ("age_group_channel_mix", activity.age_group_channel_mix_report, R.AGE_GROUP_CHANNEL_MIX),
    ("region_monthly_flows", activity.region_monthly_flows_report, R.REGION_MONTHLY_FLOWS),
    ("account_opening_cohorts", activity.account_opening_cohorts_report, R.ACCOUNT_OPENING_COHORTS),
    ("balance_percentiles_by_type", audits.balance_percentiles_by_type_report, R.BALANCE_PERCENTILES_BY_TYPE),
    ("customer_value_percentile", audits.customer_value_percentile_report, R.CUSTOMER_VALUE_PERCENTILE),
    ("expectation_report", audits.expectation_report_job, R.EXPECTATION_REPORT),
    ("customers_as_of", history.customers_as_of_report, R.CUSTOMERS_AS_OF),
    ("branches_as_of", history.branches_as_of_report, R.BRANCHES_AS_OF),
    ("kyc_status_transitions", history.kyc_status_transitions_report, R.KYC_STATUS_TRANSITIONS),
    ("customer_change_summary", history.customer_change_summary_report, R.CUSTOMER_CHANGE_SUMMARY),
    ("branch_relocations", history.branch_relocations_report, R.BRANCH_RELOCATIONS),
    ("transactions_region_at_time", history.transactions_region_at_time_report, R.TRANSACTIONS_REGION_AT_TIME),
    ("account_status_changes", history.account_status_changes_report, R.ACCOUNT_STATUS_CHANGES),
    ("balance_segment_migration", history.balance_segment_migration_report, R.BALANCE_SEGMENT_MIGRATION),
    ("change_feed_accounts", history.change_feed_accounts_report, R.CHANGE_FEED_ACCOUNTS),
    ("orphan_transactions", audits.orphan_transactions_report, R.ORPHAN_TRANSACTIONS),
    ("accounts_without_customer", audits.accounts_without_customer_report, R.ACCOUNTS_WITHOUT_CUSTOMER),
    ("customers_without_accounts", audits.customers_without_accounts_report, R.CUSTOMERS_WITHOUT_ACCOUNTS),
    ("branch_code_mismatches", audits.branch_code_mismatches_report, R.BRANCH_CODE_MISMATCHES),
    ("unmasked_pii_audit", audits.unmasked_pii_audit_report, R.UNMASKED_PII_AUDIT),
    ("kyc_compliance_by_branch", audits.kyc_compliance_by_branch_report, R.KYC_COMPLIANCE_BY_BRANCH),
    ("stage_customers_strict_mask", silver.staged_customers_strict_mask, R.STAGE_CUSTOMERS_STRICT_MASK),
    ("late_arrival_report", audits.late_arrival_report_job, R.LATE_ARRIVAL_REPORT),
    ("account_sessions", patterns.account_sessions_report, R.ACCOUNT_SESSIONS),
    ("interarrival_stats", patterns.interarrival_stats_report, R.INTERARRIVAL_STATS),
    ("velocity_peaks", patterns.velocity_peaks_report, R.VELOCITY_PEAKS),
    ("structuring_alerts", patterns.structuring_alerts_report, R.STRUCTURING_ALERTS),
    ("possible_double_charges", patterns.possible_double_charges_report, R.POSSIBLE_DOUBLE_CHARGES),
    ("amount_outliers_per_account", patterns.amount_outliers_per_account_report, R.AMOUNT_OUTLIERS_PER_ACCOUNT),
    ("quarantine_rejected_transactions", audits.quarantine_report, R.QUARANTINE_REJECTED_TRANSACTIONS),
    ("delivery_file_stats", audits.delivery_file_stats_report, R.DELIVERY_FILE_STATS),
    ("kyc_exposure_by_branch", audits.kyc_exposure_by_branch_report, R.KYC_EXPOSURE_BY_BRANCH),
    ("status_transitions_by_month", history.status_transitions_by_month_report, R.STATUS_TRANSITIONS_BY_MONTH),
    ("branch_monthly_flows", activity.branch_monthly_flows_report, R.BRANCH_MONTHLY_FLOWS),
    ("average_daily_balance", balances.average_daily_balance_report, R.AVERAGE_DAILY_BALANCE),
    ("balance_reconciliation", balances.balance_reconciliation_report, R.BALANCE_RECONCILIATION),
    ("report_reconciliation", report_gaps.report_reconciliation_report, R.REPORT_RECONCILIATION),
    ("branch_deposit_movements", balances.branch_deposit_movements_report, R.BRANCH_DEPOSIT_MOVEMENTS),
    ("raw_value_formats", formats.raw_value_formats, R.RAW_VALUE_FORMATS),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, which, name, job, sql):
    tables = f"{data_dir}/{which}"
    assert_same(job(spark, tables), duck(tables), sql)
