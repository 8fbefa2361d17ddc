"""Audits that compare customers by identity values which the clean tables hide."""

import datetime as dt

import pytest

from ledgerline.plans import audits

COLUMNS = ["customer_id", "first_name", "last_name", "date_of_birth", "pan_number", "kyc_status", "branch_code", "email",
           "phone_number", "file_name"]
#: People and identifiers made up for this test. C1 comes twice in one file; its second row is the current version.
ROWS = [
    ("C1", "Bob", "Ray", "1990-01-01", "ZZZZZ9999Z", "VERIFIED", "B1", "zed@example.com", "9999999999", "a.csv"),
    ("C1", "Tom", "Ray", "1990-01-01", " aaaaa1111a ", "VERIFIED", "B1", "tom@example.com", "1111111111", "a.csv"),
    ("C2", "Ann", "Lee", "1991-01-01", "AAAAA1111A", "VERIFIED", "B1", "ann@example.com", "2222222222", "a.csv"),
    ("C3", "Eve", "Fox", "1992-01-01", "ZZZZZ9999Z", "VERIFIED", "B1", "zed@example.com", "9999999999", "a.csv"),
    ("C4", "Kim", "Orr", "1993-01-01", "bad", "VERIFIED", "B1", None, None, "a.csv"),
    ("C5", "Kit", "Orr", "1993-01-01", "bad", "VERIFIED", "B1", "", "+00 (222) 222-2222", "a.csv"),
]


@pytest.fixture(scope="module")
def customers(spark):
    schema = ", ".join(f"{c} string" for c in COLUMNS) + ", ingest_datetime timestamp"
    return spark.createDataFrame([(*r, dt.datetime(2024, 1, 1)) for r in ROWS], schema)


def test_keys_are_those_of_the_current_row(customers):
    keys = {r["customer_id"]: (r["_pan"], r["_email"], r["_phone"]) for r in audits.current_identity_keys(customers).collect()}
    assert keys["C1"] == ("AAAAA1111A", "tom@example.com", "1111111111")
    assert len(keys) == 5


def test_shared_tax_id(customers):
    rows = audits.shared_pan_customers(customers).collect()
    assert [tuple(r) for r in rows] == [("AAA******A", 2, ["C1", "C2"])]


def test_person_groups(customers):
    rows = {tuple(r) for r in audits.duplicate_person_groups(customers).collect()}
    assert rows == {("C1", "C1", 3), ("C2", "C1", 3), ("C5", "C1", 3)}
