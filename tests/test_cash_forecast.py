"""Cash forecasts against a least-squares solver over all days."""

import datetime as dt

import numpy as np
import pytest

from ledgerline.plans import cash_forecast
from ledgerline.plans.reference_sql import with_clean_tables
from tests.compare import duck

WITHDRAWALS = with_clean_tables("""
SELECT a.branch_code, date_diff('day', DATE '2024-01-03', CAST(t.txn_timestamp AS DATE)) AS day, CAST(sum(t.amount) AS DOUBLE)
FROM clean_tx t JOIN silver_acc a ON TRY_CAST(trim(a.account_id) AS BIGINT) = t.account_id
WHERE t.status = 'SUCCESS' AND t.transaction_direction = 'OUTBOUND' AND t.channel_category = 'Cash Withdrawal'
  AND t.txn_timestamp >= '2024-01-03' AND t.txn_timestamp < '2025-01-01' AND a.branch_code IS NOT NULL GROUP BY ALL
""")


def solved(history):
    """Expected amounts of the next 14 days and the mean error, with a column for each coefficient."""
    days = np.arange(len(history) + 14)
    columns = np.column_stack([np.ones(len(days)), days, *[(days % 7 == w) for w in range(1, 7)]]).astype(float)
    fit = columns @ np.linalg.lstsq(columns[: len(history)], history, rcond=None)[0]
    return np.maximum(fit[len(history):], 0), np.abs(history - fit[: len(history)]).mean()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_equals_a_solver(spark, data_dir, which):
    history = {}
    for branch, day, amount in duck(f"{data_dir}/{which}").execute(WITHDRAWALS).fetchall():
        history.setdefault(branch, np.zeros(364))[day] = amount
    found = cash_forecast.branch_cash_forecast(spark, f"{data_dir}/{which}").toPandas()
    assert set(found["branch_code"]) == set(history) and len(found) == 14 * len(history)
    for branch, rows in found.sort_values("forecast_date").groupby("branch_code"):
        expected, error = solved(history[branch])
        assert rows["forecast_date"].tolist() == [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(14)]
        assert np.allclose(rows["expected_amount"], expected, atol=1e-6) and np.allclose(rows["mean_error"], error)
    stored = spark.table("branch_cash_models")
    assert stored.count() == len(history) and {"trend", "levels"} <= set(stored.columns)
