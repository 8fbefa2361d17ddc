"""Edge cases of parsing, standardisation, masking and classification on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_email,
    completed_years,
    digits_only,
    is_valid_pan,
    mask_pan,
    mask_phone,
    parse_date,
    parse_decimal,
    parse_int,
    parse_timestamp,
    strict_mask_pan,
    strict_mask_phone,
    title_case,
)
from ledgerline.plans import rules as R
from ledgerline.plans import silver as S
from ledgerline.functions import bands, keyword_class


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark):
    got = one_col(spark, [" 12 ", "12.7", "abc", None, "2147483648", "-5", "\t7"], parse_int)
    assert got == [12, None, None, None, None, -5, None]


def test_parse_decimal_rounds_half_up_and_rejects_junk(spark):
    got = one_col(spark, ["506.065", "-1.005", "1e5", "abc", "99999999.995", "1,234.00", ".5"],
                  lambda c: parse_decimal(c, 10, 2))
    assert got == [Decimal("506.07"), Decimal("-1.01"), None, None, None, None, Decimal("0.50")]


def test_parse_timestamp_forms(spark):
    got = one_col(spark, ["2024-01-01 11:15:03", "2024-01-01T11:15:03", "2024-01-01", "01/01/2024 17:38",
                          "2024-02-30 10:00:00", None], parse_timestamp)
    assert got == [dt.datetime(2024, 1, 1, 11, 15, 3), dt.datetime(2024, 1, 1, 11, 15, 3), dt.datetime(2024, 1, 1),
                   None, None, None]


def test_parse_date(spark):
    assert one_col(spark, ["2020-02-29", "2021-02-29", "15-01-2020", " 2020-01-01 "], parse_date) == [
        dt.date(2020, 2, 29), None, None, dt.date(2020, 1, 1)]


def test_title_case_keeps_tabs_and_inner_spaces(spark):
    assert one_col(spark, [" o'neil mary-ann ", "fixed  deposit", "ravi\t", None], title_case) == [
        "O'neil Mary-ann", "Fixed  Deposit", "Ravi\t", None]


def test_email_and_phone(spark):
    assert one_col(spark, [" A.B+x@Example.COM "], clean_email) == ["a.bx@example.com"]
    assert one_col(spark, ["98765-43210", "+91 98765 43210", "(987) 654 3210"], digits_only) == [
        "9876543210", "919876543210", "9876543210"]


def test_pan_validation_and_masks(spark):
    pans = ["ABCDE1234F", "ABC123456F", "BAD13", None, "ABCDE1234F\n"]
    assert one_col(spark, pans, is_valid_pan) == [1, 0, 0, 0, 0]
    assert one_col(spark, pans, mask_pan) == ["ABC******F", "ABC******F", "BAD13", None, "ABCDE1234F\n"]
    assert one_col(spark, pans, strict_mask_pan) == ["ABC******F", "ABC******F", "*****", None, "***********"]
    phones = ["9876543210", "919876543210", "", None]
    assert one_col(spark, phones, mask_phone) == ["******3210", "919876543210", "", None]
    assert one_col(spark, phones, strict_mask_phone) == ["******3210", "************", "", None]


def test_completed_years_month_end_rule(spark):
    rows = [(dt.date(2007, 1, 15), "2025-01-15", 18), (dt.date(2007, 1, 16), "2025-01-15", 17),
            (dt.date(2025, 1, 16), "2025-01-15", -1), (dt.date(2000, 2, 29), "2001-02-28", 1)]
    for born, as_of, want in rows:
        df = spark.createDataFrame([(born,)], "d date")
        assert df.select(completed_years("d", as_of)).first()[0] == want


def test_amount_and_balance_bands(spark):
    amounts = ["0.005", "500", "500.01", "2500", "10000", "50000", "50000.01"]
    got = one_col(spark, amounts, lambda c: bands(c.cast("decimal(10,3)"), R.AMOUNT_BANDS, R.AMOUNT_DEFAULT))
    assert got == ["Micro", "Micro", "Small", "Small", "Medium", "Large", "High"]
    bal = ["0", "50000", "50000.01", "249999.99", "250000", "500000"]
    got = one_col(spark, bal, lambda c: bands(c.cast("decimal(18,2)"), R.BALANCE_BANDS, R.BALANCE_DEFAULT))
    assert got == ["Low", "Low", "Medium", "Medium", "High", "Premium"]


def test_age_groups(spark):
    got = one_col(spark, [-1, 17, 18, 30, 31, 50, 51, 65, 66, None], lambda c: bands(c, R.AGE_BANDS, R.AGE_DEFAULT), "bigint")
    assert got == ["Minor", "Minor", "Young Adult", "Young Adult", "Adult", "Adult", "Mature", "Mature", "Senior", "Senior"]


def test_branch_types(spark):
    names = ["central main", "maintenance yard", "HITECH city", "marine drive", "hi-tech", "domain square", None]
    got = one_col(spark, names, lambda c: keyword_class(title_case(c), R.BRANCH_TYPES, R.BRANCH_TYPE_DEFAULT))
    assert got == ["Main", "Main", "Technology", "Specialized", "Other", "Other", "Other"]


def test_transaction_calendar_and_filters(spark):
    # made-up raw transactions covering hour and weekday edges
    rows = [
        ("1", "10", "100.00", "2024-01-06 05:59:00", "debit", " upi ", " success ", "f1", dt.datetime(2024, 1, 7)),
        ("2", "10", "100.00", "2024-01-07 06:00:00", "CREDIT", "imps", "FAILED", "f1", dt.datetime(2024, 1, 7)),
        ("3", "10", "100.00", "2024-01-08 16:59:00", "refund", "cheque", "pending", "f1", dt.datetime(2024, 1, 7)),
        ("4", "10", "100.00", None, "debit", "atm", "success", "f1", dt.datetime(2024, 1, 7)),
        ("5", "10", "-5", "2024-01-08 17:00:00", "debit", "atm", "success", "f1", dt.datetime(2024, 1, 7)),
        ("6", None, "5", "2024-01-08 21:00:00", "debit", "atm", "success", "f1", dt.datetime(2024, 1, 7)),
        ("7", "10", "5", "2024-01-08 21:00:00", "debit", "atm", "reversed", "f1", dt.datetime(2024, 1, 7)),
    ]
    raw = spark.createDataFrame(rows, "txn_id string, account_id string, amount string, txn_timestamp string, "
                                "txn_type string, channel string, status string, file_name string, ingest_datetime timestamp")
    got = {r.txn_id: r for r in S.clean_transactions(raw).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1].transaction_time_period, got[1].transaction_day_type, got[1].channel_category) == ("Night", "Weekend", "Digital Payment")
    assert (got[2].transaction_time_period, got[2].transaction_day_type, got[2].transaction_direction) == ("Morning", "Weekend", "INBOUND")
    assert (got[3].transaction_time_period, got[3].transaction_direction, got[3].channel_category) == ("Afternoon", "UNKNOWN", "Other")
    assert (got[4].transaction_time_period, got[4].transaction_day_type, got[4].transaction_year) == ("Night", "Weekday", None)
    assert got[1].is_successful == 1 and got[3].is_successful == 0


@pytest.mark.parametrize("first,last,want", [("asha", None, "Asha"), (None, None, "")])
def test_full_name(spark, first, last, want):
    raw = spark.createDataFrame(
        [("C1", first, last, None, None, None, "BR1", None, None, "f", dt.datetime(2024, 1, 1))],
        "customer_id string, first_name string, last_name string, date_of_birth string, pan_number string, "
        "kyc_status string, branch_code string, email string, phone_number string, file_name string, ingest_datetime timestamp",
    )
    assert S.stage_customers(raw).first().full_name == want
