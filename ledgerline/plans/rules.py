"""Banking rule tables: accepted codes, bands, category maps and quality rules.

These values define the published meaning of the cleaned tables and reports;
they are kept together here as data.
"""

from __future__ import annotations

from ledgerline.operators.quality import Rule

# Accepted status codes after trimming and upper-casing.
TRANSACTION_STATUSES = ("SUCCESS", "FAILED", "PENDING")
ACCOUNT_STATUSES = ("ACTIVE", "DORMANT", "CLOSED")
KYC_STATUSES = ("VERIFIED", "PENDING", "REJECTED")

# Transaction type to money direction.
DIRECTIONS = [(["DEBIT"], "OUTBOUND"), (["CREDIT"], "INBOUND")]
DIRECTION_DEFAULT = "UNKNOWN"

# Amount bands, first match wins.
AMOUNT_BANDS = [("<=", 500, "Micro"), ("<=", 2500, "Small"), ("<=", 10000, "Medium"), ("<=", 50000, "Large")]
AMOUNT_DEFAULT = "High"

# Channel to channel category.
CHANNEL_CATEGORIES = [
    (["UPI", "NET_BANKING"], "Digital Payment"),
    (["IMPS", "NEFT", "RTGS"], "Bank Transfer"),
    (["POS"], "Card Payment"),
    (["ATM"], "Cash Withdrawal"),
]
CHANNEL_DEFAULT = "Other"

# Hour-of-day periods (inclusive hour ranges); anything else is Night.
TIME_PERIODS = [(6, 11, "Morning"), (12, 16, "Afternoon"), (17, 20, "Evening")]
TIME_PERIOD_DEFAULT = "Night"

# Title-cased account type to account category.
ACCOUNT_CATEGORIES = [(["Savings", "Salary"], "Retail"), (["Current"], "Business"), (["Fixed Deposit"], "Investment")]
ACCOUNT_CATEGORY_DEFAULT = "Other"

# Balance bands: the first edge is inclusive, the others exclusive.
BALANCE_BANDS = [("<=", 50000, "Low"), ("<", 250000, "Medium"), ("<", 500000, "High")]
BALANCE_DEFAULT = "Premium"

# Customer age groups in completed years.
AGE_BANDS = [("<", 18, "Minor"), ("<=", 30, "Young Adult"), ("<=", 50, "Adult"), ("<=", 65, "Mature")]
AGE_DEFAULT = "Senior"

# Keywords in the title-cased branch name, case-sensitive, first match wins.
BRANCH_TYPES = [
    (["Main"], "Main"),
    (["Central"], "Central"),
    (["Corporate"], "Corporate"),
    (["Tech Park", "Hitech"], "Technology"),
    (["Diamond", "Marine"], "Specialized"),
]
BRANCH_TYPE_DEFAULT = "Other"

# Default reference date for ages.
DEFAULT_AS_OF = "2025-01-15"


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


TRANSACTION_RULES = [
    Rule("amount is positive", "amount > 0", "warn"),
    Rule("txn_id is not null", "txn_id IS NOT NULL", "drop"),
    Rule("account_id is not null", "account_id IS NOT NULL", "warn"),
    Rule("status is valid", f"status IN {_in(TRANSACTION_STATUSES)}", "warn"),
]
ACCOUNT_RULES = [
    Rule("account_id is not null", "account_id IS NOT NULL", "drop"),
    Rule("status is valid", f"status IN {_in(ACCOUNT_STATUSES)}", "warn"),
]
CUSTOMER_RULES = [
    Rule("customer_id is not null", "customer_id IS NOT NULL", "drop"),
    Rule("branch_code is not null", "branch_code IS NOT NULL", "warn"),
    Rule("kyc_status is valid", f"kyc_status IN {_in(KYC_STATUSES)}", "warn"),
    Rule("PAN format is valid", "is_pan_valid = 1", "warn"),
]
BRANCH_RULES = [
    Rule("branch_code is not null", "branch_code IS NOT NULL", "drop"),
    Rule("branch_name is not null", "branch_name IS NOT NULL", "warn"),
    Rule("city is not null", "city IS NOT NULL", "warn"),
    Rule("state is not null", "state IS NOT NULL", "warn"),
]

# Table labels: comment plus quality and layer properties.
TABLE_LABELS = {
    "clean_transactions": ("Cleaned, classified and deduplicated transactions", "silver"),
    "clean_accounts": ("Latest state of each account (SCD type 1)", "silver"),
    "clean_customers": ("Version history of each customer (SCD type 2)", "silver"),
    "clean_branches": ("Version history of each branch (SCD type 2)", "silver"),
}
