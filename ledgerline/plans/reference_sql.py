"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant is a full query over the raw tables registered as views under
their own names. They restate the published rules independently of the
Spark code, so the tests can compare the two. A shared prefix of common
table expressions builds the cleaned tables.
"""

from __future__ import annotations


def _initcap(expr: str) -> str:
    """Title case per space-separated word; a leading sharp s title-cases to 'Ss' (full case mapping)."""
    return (
        f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
        f"lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || w[2:]), ' ')"
    )


def _years(as_of: str, d: str) -> str:
    a = f"DATE '{as_of}'"
    return (
        f"CAST(floor(((year({a}) - year({d})) * 12 + month({a}) - month({d}) + "
        f"CASE WHEN day({a}) = day({d}) OR ({a} = last_day({a}) AND {d} = last_day({d})) THEN 0 "
        f"ELSE (day({a}) - day({d})) / 31.0 END) / 12) AS BIGINT)"
    )


_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_INT = r"'[+-]?[0-9]+'"

CLEAN_TABLES = f"""
tx_parsed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(txn_id), {_INT}) THEN TRY_CAST(trim(txn_id) AS INTEGER) END AS txn_id,
    CASE WHEN regexp_full_match(trim(account_id), {_INT}) THEN TRY_CAST(trim(account_id) AS INTEGER) END AS account_id,
    CASE WHEN regexp_full_match(trim(amount), {_DEC}) THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS amount,
    CASE WHEN regexp_full_match(trim(txn_timestamp), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN TRY_STRPTIME(trim(txn_timestamp), '%Y-%m-%d')
         WHEN regexp_full_match(trim(txn_timestamp), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN TRY_STRPTIME(replace(trim(txn_timestamp), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS txn_timestamp,
    upper(trim(txn_type)) AS txn_type, upper(trim(channel)) AS channel, upper(trim(status)) AS status,
    file_name, ingest_datetime AT TIME ZONE 'UTC' AS ingest_datetime
  FROM raw_transactions),
tx_kept AS (
  SELECT * FROM tx_parsed
  WHERE account_id IS NOT NULL AND amount > 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING')),
tx_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_datetime, file_name, amount,
      account_id NULLS FIRST, txn_timestamp NULLS FIRST, txn_type NULLS FIRST, channel NULLS FIRST, status) AS rn
    FROM tx_kept) WHERE rn = 1 AND txn_id IS NOT NULL),
clean_tx AS (
  SELECT txn_id, account_id, amount, txn_timestamp, txn_type, channel, status,
    CASE txn_type WHEN 'DEBIT' THEN 'OUTBOUND' WHEN 'CREDIT' THEN 'INBOUND' ELSE 'UNKNOWN' END AS transaction_direction,
    CASE WHEN amount <= 500 THEN 'Micro' WHEN amount <= 2500 THEN 'Small' WHEN amount <= 10000 THEN 'Medium'
         WHEN amount <= 50000 THEN 'Large' ELSE 'High' END AS amount_segment,
    CASE WHEN hour(txn_timestamp) BETWEEN 6 AND 11 THEN 'Morning' WHEN hour(txn_timestamp) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(txn_timestamp) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS transaction_time_period,
    CASE WHEN isodow(txn_timestamp) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS transaction_day_type,
    CAST(year(txn_timestamp) AS INTEGER) AS transaction_year, CAST(month(txn_timestamp) AS INTEGER) AS transaction_month,
    monthname(txn_timestamp) AS transaction_month_name,
    CASE WHEN channel IN ('UPI', 'NET_BANKING') THEN 'Digital Payment' WHEN channel IN ('IMPS', 'NEFT', 'RTGS') THEN 'Bank Transfer'
         WHEN channel = 'POS' THEN 'Card Payment' WHEN channel = 'ATM' THEN 'Cash Withdrawal' ELSE 'Other' END AS channel_category,
    CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END AS is_successful,
    file_name, ingest_datetime
  FROM tx_first),
acc_std AS (
  SELECT account_id, customer_id,
    CASE WHEN regexp_full_match(trim(balance), {_DEC}) THEN TRY_CAST(trim(balance) AS DECIMAL(18,2)) END AS balance,
    CASE WHEN regexp_full_match(trim(opened_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(TRY_STRPTIME(trim(opened_date), '%Y-%m-%d') AS DATE) END AS opened_date,
    {_initcap("trim(account_type)")} AS account_type,
    upper(trim(currency)) AS currency, upper(trim(branch_code)) AS branch_code, upper(trim(status)) AS status,
    file_name, ingest_datetime AT TIME ZONE 'UTC' AS ingest_datetime
  FROM raw_accounts),
acc_stage AS (
  SELECT account_id, customer_id, balance, opened_date, account_type, currency, branch_code, status,
    CASE WHEN account_type IN ('Savings', 'Salary') THEN 'Retail' WHEN account_type = 'Current' THEN 'Business'
         WHEN account_type = 'Fixed Deposit' THEN 'Investment' ELSE 'Other' END AS account_category,
    CASE WHEN balance <= 50000 THEN 'Low' WHEN balance < 250000 THEN 'Medium' WHEN balance < 500000 THEN 'High'
         ELSE 'Premium' END AS balance_segment,
    {_years("2025-01-15", "opened_date")} AS account_age_years,
    CASE WHEN status = 'ACTIVE' THEN 1 ELSE 0 END AS is_active,
    file_name, ingest_datetime
  FROM acc_std
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND balance >= 0
    AND status IN ('ACTIVE', 'DORMANT', 'CLOSED')),
silver_acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ingest_datetime DESC, file_name DESC, balance DESC,
      customer_id DESC, opened_date DESC NULLS LAST, account_type DESC NULLS LAST, currency DESC NULLS LAST,
      branch_code DESC NULLS LAST, status DESC) AS rn
    FROM acc_stage) WHERE rn = 1),
cus_clean AS (
  SELECT customer_id,
    {_initcap("trim(first_name)")} AS first_name,
    {_initcap("trim(last_name)")} AS last_name,
    CASE WHEN regexp_full_match(trim(date_of_birth), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(TRY_STRPTIME(trim(date_of_birth), '%Y-%m-%d') AS DATE) END AS date_of_birth,
    upper(trim(pan_number)) AS pan_clear,
    upper(trim(kyc_status)) AS kyc_status, upper(trim(branch_code)) AS branch_code,
    regexp_replace(lower(trim(email)), '[^a-z0-9._@-]', '', 'g') AS email,
    regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
    file_name, ingest_datetime AT TIME ZONE 'UTC' AS ingest_datetime
  FROM raw_customers WHERE customer_id IS NOT NULL),
cus_stage AS (
  SELECT customer_id, first_name, last_name, date_of_birth,
    CASE WHEN regexp_full_match(pan_clear, '[A-Z]{{3}}[A-Z0-9]{{6}}[A-Z]') THEN pan_clear[1:3] || '******' || pan_clear[10:10]
         ELSE pan_clear END AS pan_number,
    kyc_status, branch_code, email,
    CASE WHEN regexp_full_match(phone_digits, '[0-9]{{10}}') THEN '******' || phone_digits[7:10] ELSE phone_digits END AS phone_number,
    concat_ws(' ', first_name, last_name) AS full_name,
    CASE WHEN regexp_full_match(coalesce(pan_clear, ''), '[A-Z]{{5}}[0-9]{{4}}[A-Z]') THEN 1 ELSE 0 END AS is_pan_valid,
    {_years("2025-01-15", "date_of_birth")} AS customer_age,
    file_name, ingest_datetime
  FROM cus_clean),
cus_rows AS (
  SELECT *,
    CASE WHEN customer_age < 18 THEN 'Minor' WHEN customer_age <= 30 THEN 'Young Adult' WHEN customer_age <= 50 THEN 'Adult'
         WHEN customer_age <= 65 THEN 'Mature' ELSE 'Senior' END AS age_group,
    CASE WHEN kyc_status = 'VERIFIED' THEN 1 ELSE 0 END AS is_kyc_verified
  FROM cus_stage),
cus_reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, ingest_datetime ORDER BY file_name DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST, pan_number DESC NULLS LAST,
      kyc_status DESC NULLS LAST, branch_code DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST) AS rn
    FROM cus_rows) WHERE rn = 1),
cus_flagged AS (
  SELECT *, CASE WHEN lag(ingest_datetime) OVER w IS NULL
      OR (first_name, last_name, date_of_birth, pan_number, kyc_status, branch_code, email, phone_number)
         IS DISTINCT FROM (lag(first_name) OVER w, lag(last_name) OVER w, lag(date_of_birth) OVER w, lag(pan_number) OVER w,
                           lag(kyc_status) OVER w, lag(branch_code) OVER w, lag(email) OVER w, lag(phone_number) OVER w)
      THEN 1 ELSE 0 END AS opens
  FROM cus_reduced WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_datetime)),
cus_versioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY ingest_datetime ROWS UNBOUNDED PRECEDING) AS version
  FROM cus_flagged),
cus_versions AS (
  SELECT v.* EXCLUDE (opens, version, vrn), f.valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, version ORDER BY ingest_datetime DESC) AS vrn FROM cus_versioned) v
  JOIN (SELECT customer_id, version, min(ingest_datetime) AS valid_from FROM cus_versioned GROUP BY ALL) f
    USING (customer_id, version) WHERE vrn = 1),
silver_cus AS (
  SELECT customer_id, first_name, last_name, date_of_birth, pan_number, kyc_status, branch_code, email, phone_number,
    full_name, is_pan_valid, customer_age, age_group, is_kyc_verified, file_name, ingest_datetime, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
  FROM cus_versions),
br_stage AS (
  SELECT trim(branch_code) AS branch_code,
    {_initcap("trim(branch_name)")} AS branch_name,
    {_initcap("trim(city)")} AS city,
    {_initcap("trim(state)")} AS state,
    {_initcap("trim(region)")} AS region,
    file_name, ingest_datetime AT TIME ZONE 'UTC' AS ingest_datetime
  FROM raw_branches WHERE branch_code IS NOT NULL),
br_rows AS (
  SELECT *, CASE WHEN contains(branch_name, 'Main') THEN 'Main' WHEN contains(branch_name, 'Central') THEN 'Central'
      WHEN contains(branch_name, 'Corporate') THEN 'Corporate'
      WHEN contains(branch_name, 'Tech Park') OR contains(branch_name, 'Hitech') THEN 'Technology'
      WHEN contains(branch_name, 'Diamond') OR contains(branch_name, 'Marine') THEN 'Specialized' ELSE 'Other' END AS branch_type
  FROM br_stage),
br_reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_code, ingest_datetime ORDER BY file_name DESC,
      branch_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM br_rows) WHERE rn = 1),
br_flagged AS (
  SELECT *, CASE WHEN lag(ingest_datetime) OVER w IS NULL
      OR (branch_name, city, state, region) IS DISTINCT FROM (lag(branch_name) OVER w, lag(city) OVER w, lag(state) OVER w, lag(region) OVER w)
      THEN 1 ELSE 0 END AS opens
  FROM br_reduced WINDOW w AS (PARTITION BY branch_code ORDER BY ingest_datetime)),
br_versioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY branch_code ORDER BY ingest_datetime ROWS UNBOUNDED PRECEDING) AS version
  FROM br_flagged),
br_versions AS (
  SELECT v.* EXCLUDE (opens, version, vrn), f.valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_code, version ORDER BY ingest_datetime DESC) AS vrn FROM br_versioned) v
  JOIN (SELECT branch_code, version, min(ingest_datetime) AS valid_from FROM br_versioned GROUP BY ALL) f
    USING (branch_code, version) WHERE vrn = 1),
silver_br AS (
  SELECT branch_code, branch_name, city, state, region, branch_type, file_name, ingest_datetime, valid_from,
    lead(valid_from) OVER (PARTITION BY branch_code ORDER BY valid_from) AS valid_to,
    lead(valid_from) OVER (PARTITION BY branch_code ORDER BY valid_from) IS NULL AS is_current
  FROM br_versions)
"""


def with_clean_tables(body: str, extra: str = "") -> str:
    """The shared expressions, optional extra ones (each starting with a comma), then the query."""
    return f"WITH {CLEAN_TABLES.strip()}\n{extra.strip()}\n{body.strip()}\n"


def _half_up(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero, in HUGEINT arithmetic."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return f"(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})))"


def _scaled(units: str, scale: int) -> str:
    return f"(CAST({units} AS DECIMAL(38,0)) * CAST('1e-{scale}' AS DECIMAL(38,{scale})))" if scale else units


def _mean(sum_cents: str, n: str, scale: int) -> str:
    """Exact mean of a 2-place decimal sum given in cents, rounded half-up to ``scale`` places."""
    return _scaled(_half_up(f"{sum_cents} * {10 ** (scale - 2)}", n), scale)


GOLD_TRANSACTION_SUMMARY = with_clean_tables(f"""
SELECT transaction_year, transaction_month, txn_type AS transaction_type, channel_category,
  count(*) AS transaction_count,
  count(*) FILTER (WHERE is_successful = 1) AS successful_transaction_count,
  count(*) FILTER (WHERE is_successful = 0) AS failed_transactions_count,
  CAST(sum(amount) AS DECIMAL(20,2)) AS total_transaction_amount,
  CAST({_mean("sum(amount) * 100", "count(*)", 6)} AS DECIMAL(14,6)) AS average_transaction_amount
FROM clean_tx GROUP BY ALL
""")

SILVER_CUSTOMERS = with_clean_tables("SELECT * FROM silver_cus")
SILVER_CUSTOMERS_TRACK_ALL = with_clean_tables("""
SELECT customer_id, first_name, last_name, date_of_birth, pan_number, kyc_status, branch_code, email, phone_number,
  full_name, is_pan_valid, customer_age, age_group, is_kyc_verified, file_name, ingest_datetime,
  ingest_datetime AS valid_from,
  lead(ingest_datetime) OVER (PARTITION BY customer_id ORDER BY ingest_datetime) AS valid_to,
  lead(ingest_datetime) OVER (PARTITION BY customer_id ORDER BY ingest_datetime) IS NULL AS is_current
FROM cus_reduced
""")
SILVER_BRANCHES = with_clean_tables("SELECT * FROM silver_br")


def _account_summary(branches: str) -> str:
    extra = f"""
, weights AS (SELECT branch_code, region, count(*) AS k FROM ({branches}) GROUP BY ALL)
, joined AS (SELECT a.*, w.region, coalesce(w.k, 1) AS k FROM silver_acc a LEFT JOIN weights w USING (branch_code))
"""
    body = f"""
SELECT account_type, account_category, balance_segment, region,
  count(DISTINCT account_id) AS account_count, count(DISTINCT customer_id) AS customer_count,
  CAST(sum(balance * k) AS DECIMAL(18,2)) AS total_balance,
  CAST({_scaled(_half_up(_half_up("sum(balance * k) * 100 * 10000", "sum(k)"), "10000"), 2)} AS DECIMAL(18,2)) AS average_balance,
  CAST(sum(is_active * k) AS BIGINT) AS active_account_count,
  CAST({_scaled(_half_up("sum(account_age_years * k) * 100", "sum(CASE WHEN account_age_years IS NOT NULL THEN k END)"), 2)}
       AS DECIMAL(18,2)) AS average_account_age
FROM joined GROUP BY ALL
"""
    return with_clean_tables(body, extra)


GOLD_ACCOUNT_SUMMARY = _account_summary("SELECT * FROM silver_br WHERE is_current")
GOLD_ACCOUNT_SUMMARY_ALL_VERSIONS = _account_summary("SELECT * FROM silver_br")


def _branch_summary(branches: str) -> str:
    extra = f"""
, tx_per_account AS (SELECT account_id AS num, sum(amount) AS amt, count(*) AS n FROM clean_tx GROUP BY ALL)
, acc AS (SELECT a.*, t.amt, t.n FROM silver_acc a LEFT JOIN tx_per_account t ON TRY_CAST(trim(a.account_id) AS BIGINT) = t.num)
, per_branch AS (SELECT branch_code, count(DISTINCT account_id) AS accounts, sum(is_active) AS active,
    count(DISTINCT customer_id) AS holders, sum(balance) AS bal, sum(amt) AS amt, sum(n) AS n FROM acc GROUP BY ALL)
, versions AS (SELECT branch_code, branch_name, city, region, count(*) AS k FROM ({branches}) GROUP BY ALL)
"""
    body = """
SELECT v.branch_code, v.branch_name, v.city, v.region,
  CAST(coalesce(p.accounts, 0) AS BIGINT) AS account_count,
  CAST(coalesce(p.active * v.k, 0) AS BIGINT) AS active_account_count,
  CAST(coalesce(p.holders, 0) AS BIGINT) AS customer_count,
  CAST(p.bal * v.k AS DECIMAL(28,2)) AS total_balance,
  CAST(coalesce(p.amt * v.k, 0) AS DECIMAL(30,2)) AS total_transaction_amount,
  CAST(coalesce(p.n * v.k, 0) AS BIGINT) AS transaction_count
FROM versions v LEFT JOIN per_branch p USING (branch_code)
ORDER BY branch_code
"""
    return with_clean_tables(body, extra)


GOLD_BRANCH_SUMMARY = _branch_summary("SELECT * FROM silver_br WHERE is_current")
GOLD_BRANCH_SUMMARY_ALL_VERSIONS = _branch_summary("SELECT * FROM silver_br")


def _customer_360(customers: str) -> str:
    extra = """
, holdings AS (SELECT customer_id, count(DISTINCT account_id) AS accounts, sum(balance) AS bal, sum(is_active) AS active
    FROM silver_acc GROUP BY ALL)
, activity AS (SELECT a.customer_id, count(*) AS txns, count(*) FILTER (WHERE t.is_successful = 1) AS ok,
    count(*) FILTER (WHERE t.is_successful = 0) AS failed, sum(t.amount) AS amt, max(t.txn_timestamp) AS last_ts
    FROM clean_tx t JOIN silver_acc a ON TRY_CAST(trim(a.account_id) AS BIGINT) = t.account_id GROUP BY ALL)
"""
    body = f"""
SELECT c.customer_id, c.full_name, c.customer_age, c.kyc_status,
  CAST(coalesce(h.accounts, 0) AS BIGINT) AS account_count,
  CAST(coalesce(h.bal, 0) AS DECIMAL(28,2)) AS total_balance,
  CAST(coalesce(h.active, 0) AS BIGINT) AS active_account_count,
  CAST(coalesce(t.txns, 0) AS BIGINT) AS total_transactions,
  CAST(coalesce(t.ok, 0) AS BIGINT) AS successful_transactions,
  CAST(coalesce(t.failed, 0) AS BIGINT) AS failed_transactions,
  CAST(coalesce(t.amt, 0) AS DECIMAL(20,2)) AS total_transaction_amount,
  t.last_ts AS last_transaction_date
FROM ({customers}) c LEFT JOIN holdings h USING (customer_id) LEFT JOIN activity t USING (customer_id)
"""
    return with_clean_tables(body, extra)


GOLD_CUSTOMER_360 = _customer_360("SELECT * FROM silver_cus WHERE is_current")
GOLD_CUSTOMER_360_ALL_VERSIONS = _customer_360("SELECT * FROM silver_cus")

TRANSACTIONS_LATEST_STATUS = with_clean_tables("""
SELECT l.txn_id, l.account_id, l.amount, l.txn_timestamp, l.txn_type, l.channel, l.status, f.status AS first_status,
  l.status <> f.status AS status_changed,
  CASE WHEN l.channel IN ('UPI', 'NET_BANKING') THEN 'Digital Payment' WHEN l.channel IN ('IMPS', 'NEFT', 'RTGS') THEN 'Bank Transfer'
       WHEN l.channel = 'POS' THEN 'Card Payment' WHEN l.channel = 'ATM' THEN 'Cash Withdrawal' ELSE 'Other' END AS channel_category,
  CASE WHEN l.status = 'SUCCESS' THEN 1 ELSE 0 END AS is_successful, l.file_name, l.ingest_datetime
FROM latest l JOIN tx_first f USING (txn_id)
""", """
, latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_datetime DESC, file_name DESC, amount DESC,
      account_id DESC, txn_timestamp DESC NULLS LAST, txn_type DESC NULLS LAST, channel DESC NULLS LAST, status DESC) AS rn
    FROM tx_kept WHERE txn_id IS NOT NULL) WHERE rn = 1)
""")


_SUCCESS_TIMED = "(SELECT * FROM clean_tx WHERE status = 'SUCCESS' AND txn_timestamp IS NOT NULL)"
_NUM = "TRY_CAST(trim(a.account_id) AS BIGINT)"

DAILY_CHANNEL_VOLUME = with_clean_tables("""
SELECT CAST(txn_timestamp AS DATE) AS txn_date, channel_category, count(*) AS txn_count,
  count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
  CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS DECIMAL(20,2)) AS success_amount
FROM clean_tx WHERE txn_timestamp IS NOT NULL GROUP BY ALL
""")

ACCOUNT_MONTHLY_ACTIVITY = with_clean_tables(f"""
SELECT account_id, CAST(date_trunc('month', txn_timestamp) AS DATE) AS month_start,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_direction = 'INBOUND'), 0) AS DECIMAL(20,2)) AS credits,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_direction = 'OUTBOUND'), 0) AS DECIMAL(20,2)) AS debits,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_direction = 'INBOUND'), 0)
     - coalesce(sum(amount) FILTER (WHERE transaction_direction = 'OUTBOUND'), 0) AS DECIMAL(21,2)) AS net_flow,
  count(*) AS txn_count
FROM {_SUCCESS_TIMED} GROUP BY ALL
""")

ACCOUNT_RUNNING_NET_FLOW = with_clean_tables(f"""
SELECT txn_id, account_id, txn_timestamp, signed_amount,
  CAST(sum(signed_amount) OVER w AS DECIMAL(21,2)) AS running_net,
  row_number() OVER w AS txn_seq
FROM (SELECT *, CAST(CASE transaction_direction WHEN 'INBOUND' THEN amount WHEN 'OUTBOUND' THEN -amount ELSE 0 END
                     AS DECIMAL(11,2)) AS signed_amount FROM {_SUCCESS_TIMED})
WINDOW w AS (PARTITION BY account_id ORDER BY txn_timestamp, txn_id ROWS UNBOUNDED PRECEDING)
""")

INACTIVE_ACTIVE_ACCOUNTS = with_clean_tables(f"""
SELECT a.account_id, a.customer_id, a.branch_code, a.balance, l.last_success_at
FROM silver_acc a LEFT JOIN (
  SELECT account_id AS num, max(txn_timestamp) AS last_success_at FROM clean_tx
  WHERE status = 'SUCCESS' AND txn_timestamp < TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL) l
  ON {_NUM} = l.num
WHERE a.status = 'ACTIVE'
  AND (l.last_success_at IS NULL OR l.last_success_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY)
""")

_ACTIVE_PAIRS = f"""
, pairs AS (SELECT CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month_start, a.account_id, a.customer_id
    FROM {_SUCCESS_TIMED} t JOIN silver_acc a ON {_NUM} = t.account_id)
"""

MONTHLY_ACTIVE_CUSTOMERS = with_clean_tables("""
SELECT month_start, count(DISTINCT customer_id) AS active_customers, count(DISTINCT account_id) AS active_accounts
FROM pairs GROUP BY ALL
""", _ACTIVE_PAIRS)

CUSTOMER_MONTHLY_RETENTION = with_clean_tables("""
SELECT m.month_start, count(*) AS active, count(n.customer_id) AS retained,
  count(n.customer_id) / count(*) AS retention_rate
FROM (SELECT DISTINCT month_start, customer_id FROM pairs) m
LEFT JOIN (SELECT DISTINCT month_start, customer_id FROM pairs) n
  ON n.customer_id = m.customer_id AND n.month_start = m.month_start + INTERVAL 1 MONTH
WHERE m.month_start < (SELECT max(month_start) FROM pairs)
GROUP BY ALL
""", _ACTIVE_PAIRS)

TOP_ACCOUNTS_MONTHLY_VOLUME = with_clean_tables(f"""
SELECT month_start, CAST(rnk AS INTEGER) AS rank, account_id, total_amount, txn_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY total_amount DESC, account_id) AS rnk FROM (
    SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month_start, account_id,
      CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS txn_count
    FROM {_SUCCESS_TIMED} GROUP BY ALL)) WHERE rnk <= 10
""")

TOP_CUSTOMERS_PER_BRANCH = with_clean_tables("""
SELECT branch_code, CAST(rnk AS INTEGER) AS rank, customer_id, total_balance, accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_code ORDER BY total_balance DESC, customer_id) AS rnk FROM (
    SELECT branch_code, customer_id, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance, count(*) AS accounts
    FROM silver_acc WHERE branch_code IS NOT NULL GROUP BY ALL)) WHERE rnk <= 5
""")

FAILURE_RATE_BY_CHANNEL_HOUR = with_clean_tables("""
SELECT channel_category, CAST(hour(txn_timestamp) AS INTEGER) AS hour, count(*) AS txns,
  count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'PENDING') AS pending,
  count(*) FILTER (WHERE status = 'FAILED') / count(*) AS failure_rate
FROM clean_tx WHERE txn_timestamp IS NOT NULL GROUP BY ALL
""")

AGE_GROUP_CHANNEL_MIX = with_clean_tables(f"""
SELECT c.age_group, t.channel_category, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(20,2)) AS total_amount,
  count(DISTINCT c.customer_id) AS customers
FROM clean_tx t JOIN silver_acc a ON {_NUM} = t.account_id
JOIN (SELECT * FROM silver_cus WHERE is_current) c ON c.customer_id = a.customer_id
WHERE t.status = 'SUCCESS' GROUP BY ALL
""")

REGION_MONTHLY_FLOWS = with_clean_tables(f"""
SELECT b.region, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month_start,
  CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_direction = 'INBOUND'), 0) AS DECIMAL(20,2)) AS inbound_amount,
  CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_direction = 'OUTBOUND'), 0) AS DECIMAL(20,2)) AS outbound_amount,
  count(*) AS txn_count
FROM {_SUCCESS_TIMED} t JOIN silver_acc a ON {_NUM} = t.account_id
LEFT JOIN (SELECT branch_code, region FROM silver_br WHERE is_current) b ON b.branch_code = a.branch_code
GROUP BY ALL
""")

ACCOUNT_OPENING_COHORTS = with_clean_tables(f"""
SELECT CAST(year(opened_date) AS INTEGER) AS opened_year, count(*) AS accounts,
  count(*) FILTER (WHERE is_active = 1) AS active, count(*) FILTER (WHERE status = 'DORMANT') AS dormant,
  count(*) FILTER (WHERE status = 'CLOSED') AS closed,
  CAST({_scaled(_half_up("sum(balance) * 100", "count(balance)"), 2)} AS DECIMAL(18,2)) AS average_balance
FROM silver_acc GROUP BY ALL
""")


def _nearest_rank(q: float) -> str:
    return f"min(v) FILTER (WHERE cum >= n * {q})"


BALANCE_PERCENTILES_BY_TYPE = with_clean_tables(f"""
SELECT account_type, n AS accounts,
  CAST({_nearest_rank(0.25)} AS DECIMAL(18,2)) AS p25, CAST({_nearest_rank(0.5)} AS DECIMAL(18,2)) AS p50,
  CAST({_nearest_rank(0.75)} AS DECIMAL(18,2)) AS p75, CAST({_nearest_rank(0.9)} AS DECIMAL(18,2)) AS p90,
  CAST({_nearest_rank(0.99)} AS DECIMAL(18,2)) AS p99
FROM (SELECT account_type, balance AS v,
        count(*) OVER (PARTITION BY account_type ORDER BY balance RANGE UNBOUNDED PRECEDING) AS cum,
        count(*) OVER (PARTITION BY account_type) AS n
      FROM silver_acc)
GROUP BY account_type, n
""")

CUSTOMER_VALUE_PERCENTILE = with_clean_tables("""
SELECT customer_id, total_balance, CAST(rnk AS BIGINT) AS rank,
  CAST(floor(100 * (rnk - 1) / n) + 1 AS INTEGER) AS percentile_band
FROM (SELECT *, rank() OVER (ORDER BY total_balance DESC) AS rnk, count(*) OVER () AS n FROM (
  SELECT c.customer_id, CAST(coalesce(sum(a.balance), 0) AS DECIMAL(28,2)) AS total_balance
  FROM (SELECT * FROM silver_cus WHERE is_current) c LEFT JOIN silver_acc a USING (customer_id) GROUP BY ALL))
""")

EXPECTATION_REPORT = with_clean_tables("""
SELECT dataset, rule, action, passed, n - passed AS failed FROM checks
""", """
, tx_eval AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS rn FROM tx_kept) WHERE rn = 1)
, acc_eval AS (SELECT * FROM acc_std WHERE customer_id IS NOT NULL AND balance >= 0 AND status IN ('ACTIVE', 'DORMANT', 'CLOSED'))
, cus_eval AS (SELECT customer_id, upper(trim(branch_code)) AS branch_code, upper(trim(kyc_status)) AS kyc_status,
      CASE WHEN regexp_full_match(coalesce(upper(trim(pan_number)), ''), '[A-Z]{5}[0-9]{4}[A-Z]') THEN 1 ELSE 0 END AS is_pan_valid
    FROM raw_customers)
, br_eval AS (SELECT trim(branch_code) AS branch_code, branch_name, city, state FROM raw_branches)
, checks AS (
    SELECT 'transactions' AS dataset, 'amount is positive' AS rule, 'warn' AS action,
      count(*) FILTER (WHERE amount > 0) AS passed, count(*) AS n FROM tx_eval
    UNION ALL SELECT 'transactions', 'txn_id is not null', 'drop', count(*) FILTER (WHERE txn_id IS NOT NULL), count(*) FROM tx_eval
    UNION ALL SELECT 'transactions', 'account_id is not null', 'warn', count(*) FILTER (WHERE account_id IS NOT NULL), count(*) FROM tx_eval
    UNION ALL SELECT 'transactions', 'status is valid', 'warn',
      count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED', 'PENDING')), count(*) FROM tx_eval
    UNION ALL SELECT 'accounts', 'account_id is not null', 'drop', count(*) FILTER (WHERE account_id IS NOT NULL), count(*) FROM acc_eval
    UNION ALL SELECT 'accounts', 'status is valid', 'warn',
      count(*) FILTER (WHERE status IN ('ACTIVE', 'DORMANT', 'CLOSED')), count(*) FROM acc_eval
    UNION ALL SELECT 'customers', 'customer_id is not null', 'drop', count(*) FILTER (WHERE customer_id IS NOT NULL), count(*) FROM cus_eval
    UNION ALL SELECT 'customers', 'branch_code is not null', 'warn', count(*) FILTER (WHERE branch_code IS NOT NULL), count(*) FROM cus_eval
    UNION ALL SELECT 'customers', 'kyc_status is valid', 'warn',
      count(*) FILTER (WHERE kyc_status IN ('VERIFIED', 'PENDING', 'REJECTED')), count(*) FROM cus_eval
    UNION ALL SELECT 'customers', 'PAN format is valid', 'warn', count(*) FILTER (WHERE is_pan_valid = 1), count(*) FROM cus_eval
    UNION ALL SELECT 'branches', 'branch_code is not null', 'drop', count(*) FILTER (WHERE branch_code IS NOT NULL), count(*) FROM br_eval
    UNION ALL SELECT 'branches', 'branch_name is not null', 'warn', count(*) FILTER (WHERE branch_name IS NOT NULL), count(*) FROM br_eval
    UNION ALL SELECT 'branches', 'city is not null', 'warn', count(*) FILTER (WHERE city IS NOT NULL), count(*) FROM br_eval
    UNION ALL SELECT 'branches', 'state is not null', 'warn', count(*) FILTER (WHERE state IS NOT NULL), count(*) FROM br_eval)
""")

_T = "TIMESTAMP '2024-07-01 00:00:00'"

CUSTOMERS_AS_OF = with_clean_tables(f"""
SELECT customer_id, full_name, kyc_status, branch_code, email, phone_number, pan_number, valid_from, valid_to
FROM silver_cus WHERE valid_from <= {_T} AND (valid_to IS NULL OR {_T} < valid_to)
""")

BRANCHES_AS_OF = with_clean_tables(f"""
SELECT branch_code, branch_name, city, state, region, branch_type, valid_from, valid_to
FROM silver_br WHERE valid_from <= {_T} AND (valid_to IS NULL OR {_T} < valid_to)
""")

KYC_STATUS_TRANSITIONS = with_clean_tables("""
SELECT prev AS from_status, kyc_status AS to_status, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, kyc_status, lag(kyc_status) OVER w AS prev, row_number() OVER w AS pos
      FROM silver_cus WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
WHERE pos > 1 AND prev IS DISTINCT FROM kyc_status GROUP BY ALL
""")

CUSTOMER_CHANGE_SUMMARY = with_clean_tables("""
SELECT customer_id, count(*) AS versions, min(valid_from) AS first_seen,
  max(valid_from) FILTER (WHERE is_current) AS current_since,
  count(*) FILTER (WHERE pos > 1 AND kyc_status IS DISTINCT FROM p_kyc) AS kyc_changes,
  count(*) FILTER (WHERE pos > 1 AND email IS DISTINCT FROM p_email) AS email_changes,
  count(*) FILTER (WHERE pos > 1 AND phone_number IS DISTINCT FROM p_phone) AS phone_changes,
  count(*) FILTER (WHERE pos > 1 AND branch_code IS DISTINCT FROM p_branch) AS branch_changes,
  count(*) FILTER (WHERE pos > 1 AND (first_name IS DISTINCT FROM p_first OR last_name IS DISTINCT FROM p_last)) AS name_changes
FROM (SELECT *, row_number() OVER w AS pos, lag(kyc_status) OVER w AS p_kyc, lag(email) OVER w AS p_email,
        lag(phone_number) OVER w AS p_phone, lag(branch_code) OVER w AS p_branch, lag(first_name) OVER w AS p_first,
        lag(last_name) OVER w AS p_last
      FROM silver_cus WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
GROUP BY customer_id
""")

BRANCH_RELOCATIONS = with_clean_tables("""
SELECT branch_code, valid_from AS changed_at, prev AS old_city, city AS new_city
FROM (SELECT *, lag(city) OVER w AS prev, row_number() OVER w AS pos
      FROM silver_br WINDOW w AS (PARTITION BY branch_code ORDER BY valid_from))
WHERE pos > 1 AND prev IS DISTINCT FROM city
""")

TRANSACTIONS_REGION_AT_TIME = with_clean_tables(f"""
SELECT t.txn_id, a.account_id, t.txn_timestamp, a.branch_code,
  (SELECT min(b.region) FROM silver_br b WHERE b.branch_code = a.branch_code AND b.valid_from <= t.txn_timestamp
     AND (b.valid_to IS NULL OR t.txn_timestamp < b.valid_to)) AS region_at_time,
  (SELECT min(b.region) FROM silver_br b WHERE b.branch_code = a.branch_code AND b.is_current) AS region_current,
  t.amount
FROM clean_tx t JOIN silver_acc a ON {_NUM} = t.account_id WHERE t.txn_timestamp IS NOT NULL
""")

ACCOUNT_STATUS_CHANGES = with_clean_tables("""
SELECT account_id, ingest_datetime AS changed_at, prev AS from_status, status AS to_status
FROM (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS pos FROM (
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id, ingest_datetime
          ORDER BY file_name DESC, balance DESC, customer_id DESC, opened_date DESC NULLS LAST, account_type DESC NULLS LAST,
          currency DESC NULLS LAST, branch_code DESC NULLS LAST, status DESC) AS rn FROM acc_stage) WHERE rn = 1)
      WINDOW w AS (PARTITION BY account_id ORDER BY ingest_datetime))
WHERE pos > 1 AND prev IS DISTINCT FROM status
""")

_SNAPSHOTS = f"""
, acc_before AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ingest_datetime DESC, file_name DESC, balance DESC,
      customer_id DESC, opened_date DESC NULLS LAST, account_type DESC NULLS LAST, currency DESC NULLS LAST,
      branch_code DESC NULLS LAST, status DESC) AS rn
    FROM acc_stage WHERE ingest_datetime <= {_T}) WHERE rn = 1)
"""

BALANCE_SEGMENT_MIGRATION = with_clean_tables("""
SELECT b.balance_segment AS from_segment, a.balance_segment AS to_segment, count(*) AS accounts,
  CAST(sum(a.balance - b.balance) AS DECIMAL(29,2)) AS balance_change
FROM acc_before b JOIN silver_acc a USING (account_id) GROUP BY ALL
""", _SNAPSHOTS)

_FEED_COLS = "customer_id, balance, opened_date, account_type, currency, branch_code, status, file_name, ingest_datetime"

CHANGE_FEED_ACCOUNTS = with_clean_tables(f"""
SELECT 'insert' AS change_type, a.account_id, {", ".join("a." + c for c in _FEED_COLS.split(", "))}
FROM silver_acc a ANTI JOIN acc_before b USING (account_id)
UNION ALL
SELECT 'delete', b.account_id, {", ".join("b." + c for c in _FEED_COLS.split(", "))}
FROM acc_before b ANTI JOIN silver_acc a USING (account_id)
UNION ALL
SELECT 'update_preimage', b.account_id, {", ".join("b." + c for c in _FEED_COLS.split(", "))}
FROM acc_before b JOIN silver_acc a USING (account_id)
WHERE (b.{_FEED_COLS.replace(", ", ", b.")}, b.account_category, b.balance_segment, b.account_age_years, b.is_active)
  IS DISTINCT FROM (a.{_FEED_COLS.replace(", ", ", a.")}, a.account_category, a.balance_segment, a.account_age_years, a.is_active)
UNION ALL
SELECT 'update_postimage', a.account_id, {", ".join("a." + c for c in _FEED_COLS.split(", "))}
FROM acc_before b JOIN silver_acc a USING (account_id)
WHERE (b.{_FEED_COLS.replace(", ", ", b.")}, b.account_category, b.balance_segment, b.account_age_years, b.is_active)
  IS DISTINCT FROM (a.{_FEED_COLS.replace(", ", ", a.")}, a.account_category, a.balance_segment, a.account_age_years, a.is_active)
""", _SNAPSHOTS)

ORPHAN_TRANSACTIONS = with_clean_tables(f"""
SELECT txn_id, account_id, amount, txn_timestamp, status, channel_category, ingest_datetime FROM clean_tx t
WHERE NOT EXISTS (SELECT 1 FROM silver_acc a WHERE {_NUM} = t.account_id)
""")

ACCOUNTS_WITHOUT_CUSTOMER = with_clean_tables("""
SELECT account_id, customer_id, balance, status, branch_code FROM silver_acc a
WHERE NOT EXISTS (SELECT 1 FROM silver_cus c WHERE c.customer_id = a.customer_id)
""")

CUSTOMERS_WITHOUT_ACCOUNTS = with_clean_tables("""
SELECT customer_id, full_name, kyc_status, branch_code, valid_from FROM silver_cus c
WHERE is_current AND NOT EXISTS (SELECT 1 FROM silver_acc a WHERE a.customer_id = c.customer_id)
""")

BRANCH_CODE_MISMATCHES = with_clean_tables("""
SELECT source, branch_code, count(*) AS holders,
  EXISTS (SELECT 1 FROM silver_br b WHERE b.is_current AND upper(b.branch_code) = upper(u.branch_code)) AS case_only
FROM (SELECT 'accounts' AS source, branch_code FROM silver_acc
      UNION ALL SELECT 'customers', branch_code FROM silver_cus WHERE is_current) u
WHERE branch_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_br b WHERE b.is_current AND b.branch_code = u.branch_code)
GROUP BY ALL
""")

UNMASKED_PII_AUDIT = with_clean_tables("""
SELECT customer_id, pan_unmasked, phone_unmasked, CAST(length(pan_number) AS INTEGER) AS pan_length,
  CAST(length(phone_number) AS INTEGER) AS phone_length FROM (
  SELECT *, pan_number IS NOT NULL AND NOT regexp_full_match(pan_number, '(?s).{3}\\*{6}.') AS pan_unmasked,
    phone_number IS NOT NULL AND phone_number <> '' AND NOT regexp_full_match(phone_number, '\\*{6}[0-9]{4}') AS phone_unmasked
  FROM silver_cus WHERE is_current)
WHERE pan_unmasked OR phone_unmasked
""")

KYC_COMPLIANCE_BY_BRANCH = with_clean_tables("""
SELECT branch_code, count(*) AS customers, count(*) FILTER (WHERE kyc_status = 'VERIFIED') AS verified,
  count(*) FILTER (WHERE kyc_status = 'PENDING') AS pending, count(*) FILTER (WHERE kyc_status = 'REJECTED') AS rejected,
  count(*) FILTER (WHERE kyc_status IS NULL OR kyc_status NOT IN ('VERIFIED', 'PENDING', 'REJECTED')) AS other_status,
  count(*) FILTER (WHERE is_pan_valid = 0) AS invalid_pan,
  count(*) FILTER (WHERE kyc_status = 'VERIFIED') / count(*) AS verified_share
FROM silver_cus WHERE is_current GROUP BY ALL
""")

STAGE_CUSTOMERS_STRICT_MASK = with_clean_tables("""
SELECT customer_id, full_name,
  CASE WHEN pan_clear IS NULL THEN NULL
       WHEN regexp_full_match(pan_clear, '[A-Z]{3}[A-Z0-9]{6}[A-Z]') THEN pan_clear[1:3] || '******' || pan_clear[10:10]
       ELSE repeat('*', length(pan_clear)) END AS pan_number,
  CASE WHEN phone_digits IS NULL THEN NULL
       WHEN regexp_full_match(phone_digits, '[0-9]{10}') THEN '******' || phone_digits[7:10]
       ELSE repeat('*', length(phone_digits)) END AS phone_number,
  email, CASE WHEN regexp_full_match(coalesce(pan_clear, ''), '[A-Z]{5}[0-9]{4}[A-Z]') THEN 1 ELSE 0 END AS is_pan_valid,
  kyc_status, branch_code, file_name, ingest_datetime
FROM (SELECT *, concat_ws(' ', first_name, last_name) AS full_name FROM cus_clean)
""")

LATE_ARRIVAL_REPORT = with_clean_tables("""
SELECT ingest_date, count(*) AS rows, count(*) FILTER (WHERE lag_hours > 48) AS late_rows,
  min(lag_hours) FILTER (WHERE cum >= n * 0.5) AS median_lag_hours, max(lag_hours) AS max_lag_hours,
  count(*) FILTER (WHERE lag_hours < 0) AS negative_lag_rows
FROM (SELECT *, count(*) OVER (PARTITION BY ingest_date ORDER BY lag_hours RANGE UNBOUNDED PRECEDING) AS cum,
        count(*) OVER (PARTITION BY ingest_date) AS n
      FROM (SELECT CAST(ingest_datetime AS DATE) AS ingest_date,
              (epoch_us(ingest_datetime) - epoch_us(txn_timestamp)) / 3600000000.0 AS lag_hours
            FROM tx_parsed WHERE txn_timestamp IS NOT NULL))
GROUP BY ingest_date
""")

_TIMED = "(SELECT * FROM clean_tx WHERE txn_timestamp IS NOT NULL)"

ACCOUNT_SESSIONS = with_clean_tables(f"""
SELECT account_id, min(txn_timestamp) AS session_start, max(txn_timestamp) AS session_end, count(*) AS txns,
  CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) FILTER (WHERE status = 'SUCCESS') AS successful
FROM (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY txn_timestamp, txn_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN lag(txn_timestamp) OVER w IS NULL
                             OR txn_timestamp - lag(txn_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
            FROM {_TIMED} WINDOW w AS (PARTITION BY account_id ORDER BY txn_timestamp, txn_id)))
GROUP BY account_id, sid
""")

INTERARRIVAL_STATS = with_clean_tables(f"""
SELECT account_id, count(*) + 1 AS txns, min(gap) AS min_gap_seconds,
  min(gap) FILTER (WHERE cum >= n * 0.5) AS median_gap_seconds, max(gap) AS max_gap_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY account_id ORDER BY gap RANGE UNBOUNDED PRECEDING) AS cum,
        count(*) OVER (PARTITION BY account_id) AS n
      FROM (SELECT account_id, (epoch_us(txn_timestamp) - epoch_us(lag(txn_timestamp) OVER w)) / 1000000.0 AS gap
            FROM {_TIMED} WINDOW w AS (PARTITION BY account_id ORDER BY txn_timestamp, txn_id))
      WHERE gap IS NOT NULL)
GROUP BY account_id
""")

VELOCITY_PEAKS = with_clean_tables(f"""
SELECT account_id, txn_date, count(*) AS txn_count, max(burst) AS max_burst,
  min(txn_timestamp) FILTER (WHERE burst = max_day_burst) AS peak_start
FROM (SELECT *, max(burst) OVER (PARTITION BY account_id, txn_date) AS max_day_burst FROM (
        SELECT r.account_id, r.txn_timestamp, CAST(r.txn_timestamp AS DATE) AS txn_date,
          (SELECT count(*) FROM {_TIMED} o WHERE o.account_id = r.account_id AND o.txn_timestamp >= r.txn_timestamp
             AND o.txn_timestamp < r.txn_timestamp + INTERVAL 60 MINUTE) AS burst
        FROM {_TIMED} r))
GROUP BY account_id, txn_date HAVING max(burst) >= 5
""")

STRUCTURING_ALERTS = with_clean_tables("""
SELECT account_id, min(txn_timestamp) FILTER (WHERE window_count >= 3) AS first_alert_at,
  count(*) FILTER (WHERE window_count >= 3) AS alert_points, max(window_count) AS max_window_count,
  CAST(sum(amount) AS DECIMAL(20,2)) AS qualifying_amount
FROM (SELECT r.*, (SELECT count(*) FROM q o WHERE o.account_id = r.account_id
        AND o.txn_timestamp > r.txn_timestamp - INTERVAL 24 HOUR AND o.txn_timestamp <= r.txn_timestamp) AS window_count
      FROM q r)
GROUP BY account_id HAVING count(*) FILTER (WHERE window_count >= 3) > 0
""", """
, q AS (SELECT * FROM clean_tx WHERE status = 'SUCCESS' AND txn_timestamp IS NOT NULL AND amount BETWEEN 40000.00 AND 49999.99)
""")

POSSIBLE_DOUBLE_CHARGES = with_clean_tables(f"""
SELECT l.txn_id AS first_txn_id, r.txn_id AS second_txn_id, l.account_id, l.amount,
  CAST(abs(epoch(r.txn_timestamp) - epoch(l.txn_timestamp)) AS BIGINT) AS seconds_apart
FROM {_TIMED} l JOIN {_TIMED} r ON l.account_id = r.account_id AND l.amount = r.amount AND l.txn_type = r.txn_type
  AND l.channel = r.channel AND l.txn_id < r.txn_id
  AND abs(epoch(r.txn_timestamp) - epoch(l.txn_timestamp)) <= 600
""")

AMOUNT_OUTLIERS_PER_ACCOUNT = with_clean_tables("""
SELECT s.txn_id, s.account_id, s.amount, m.m AS account_median, d.mad AS account_mad,
  CAST((s.amount - m.m) / d.mad AS DOUBLE) AS score
FROM ok s JOIN med m USING (account_id) JOIN mad d USING (account_id)
WHERE d.mad > 0 AND s.amount > m.m + 10 * d.mad
""", """
, ok AS (SELECT txn_id, account_id, amount FROM clean_tx WHERE status = 'SUCCESS')
, med AS (SELECT account_id, min(amount) FILTER (WHERE cum >= n * 0.5) AS m FROM (
    SELECT *, count(*) OVER (PARTITION BY account_id ORDER BY amount RANGE UNBOUNDED PRECEDING) AS cum,
      count(*) OVER (PARTITION BY account_id) AS n FROM ok) GROUP BY account_id HAVING max(n) >= 20)
, dev AS (SELECT ok.account_id, abs(ok.amount - med.m) AS dv FROM ok JOIN med USING (account_id))
, mad AS (SELECT account_id, min(dv) FILTER (WHERE cum >= n * 0.5) AS mad FROM (
    SELECT *, count(*) OVER (PARTITION BY account_id ORDER BY dv RANGE UNBOUNDED PRECEDING) AS cum,
      count(*) OVER (PARTITION BY account_id) AS n FROM dev) GROUP BY account_id)
""")

QUARANTINE_REJECTED_TRANSACTIONS = with_clean_tables("""
SELECT txn_id, account_id, amount, txn_timestamp, txn_type, channel, status, file_name, ingest_datetime, reason
FROM (SELECT r.*, p.reason, p.keep_rank FROM raw_rows r JOIN parsed p USING (rid))
WHERE NOT (reason = 'duplicate' AND keep_rank = 1)
""", """
, raw_rows AS (SELECT row_number() OVER () AS rid, txn_id, account_id, amount, txn_timestamp, txn_type, channel, status,
    file_name, ingest_datetime FROM raw_transactions)
, parsed AS (
    SELECT rid, CASE
        WHEN p_txn IS NULL THEN 'txn_id missing' WHEN p_acc IS NULL THEN 'account_id missing'
        WHEN p_amt IS NULL THEN 'amount invalid' WHEN p_amt <= 0 THEN 'amount not positive'
        WHEN p_status IS NULL OR p_status NOT IN ('SUCCESS', 'FAILED', 'PENDING') THEN 'status invalid'
        ELSE 'duplicate' END AS reason,
      row_number() OVER (PARTITION BY p_txn, (p_acc IS NULL OR p_amt IS NULL OR p_amt <= 0
          OR p_status IS NULL OR p_status NOT IN ('SUCCESS', 'FAILED', 'PENDING'))
        ORDER BY p_ing, p_file, p_amt, p_acc NULLS FIRST, p_ts NULLS FIRST, p_type NULLS FIRST, p_channel NULLS FIRST, p_status,
          r1 NULLS FIRST, r2 NULLS FIRST, r3 NULLS FIRST, r4 NULLS FIRST, r5 NULLS FIRST, r6 NULLS FIRST, r7 NULLS FIRST) AS keep_rank
    FROM (SELECT rid,
        CASE WHEN regexp_full_match(trim(txn_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(txn_id) AS INTEGER) END AS p_txn,
        CASE WHEN regexp_full_match(trim(account_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(account_id) AS INTEGER) END AS p_acc,
        CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS p_amt,
        CASE WHEN regexp_full_match(trim(txn_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(trim(txn_timestamp), '%Y-%m-%d')
             WHEN regexp_full_match(trim(txn_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_STRPTIME(replace(trim(txn_timestamp), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_ts,
        upper(trim(txn_type)) AS p_type, upper(trim(channel)) AS p_channel, upper(trim(status)) AS p_status,
        file_name AS p_file, ingest_datetime AS p_ing,
        txn_id AS r1, account_id AS r2, amount AS r3, txn_timestamp AS r4, txn_type AS r5, channel AS r6, status AS r7
      FROM raw_rows))
""")

DELIVERY_FILE_STATS = with_clean_tables("""
SELECT f.file_name, f.ingest_datetime, f.rows, f.rows - d.distinct_rows AS exact_repeats, f.seen_before, f.rejected,
  coalesce(k.kept, 0) AS kept
FROM (SELECT file_name, min(ingest_datetime) AS ingest_datetime, count(*) AS rows,
        count(*) FILTER (WHERE p.txn_id IS NOT NULL AND p.ingest_datetime > fs.first_at) AS seen_before,
        count(*) FILTER (WHERE p.txn_id IS NULL OR p.account_id IS NULL OR p.amount IS NULL OR p.amount <= 0
                         OR p.status IS NULL OR p.status NOT IN ('SUCCESS', 'FAILED', 'PENDING')) AS rejected
      FROM tx_parsed p LEFT JOIN (SELECT txn_id, min(ingest_datetime) AS first_at FROM tx_parsed
                                  WHERE txn_id IS NOT NULL GROUP BY ALL) fs USING (txn_id)
      GROUP BY file_name) f
JOIN (SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_transactions) GROUP BY ALL) d USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS kept FROM clean_tx GROUP BY ALL) k USING (file_name)
""")

KYC_EXPOSURE_BY_BRANCH = with_clean_tables("""
SELECT a.branch_code, count(*) AS active_accounts,
  count(*) FILTER (WHERE c.kyc_status IS DISTINCT FROM 'VERIFIED') AS unverified_accounts,
  count(DISTINCT a.customer_id) FILTER (WHERE c.kyc_status IS DISTINCT FROM 'VERIFIED') AS unverified_holders,
  CAST(coalesce(sum(a.balance) FILTER (WHERE c.kyc_status IS DISTINCT FROM 'VERIFIED'), 0) AS DECIMAL(28,2)) AS unverified_balance,
  CAST(sum(a.balance) AS DECIMAL(28,2)) AS active_balance
FROM silver_acc a JOIN (SELECT * FROM silver_cus WHERE is_current) c USING (customer_id)
WHERE a.status = 'ACTIVE' GROUP BY a.branch_code
""")

STATUS_TRANSITIONS_BY_MONTH = with_clean_tables("""
SELECT CAST(date_trunc('month', ingest_datetime) AS DATE) AS month_start, prev AS from_status, status AS to_status,
  count(*) AS accounts
FROM (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS pos FROM (
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id, ingest_datetime
          ORDER BY file_name DESC, balance DESC, customer_id DESC, opened_date DESC NULLS LAST, account_type DESC NULLS LAST,
          currency DESC NULLS LAST, branch_code DESC NULLS LAST, status DESC) AS rn FROM acc_stage) WHERE rn = 1)
      WINDOW w AS (PARTITION BY account_id ORDER BY ingest_datetime))
WHERE pos > 1 AND prev IS DISTINCT FROM status
GROUP BY ALL
""")

BRANCH_MONTHLY_FLOWS = with_clean_tables(f"""
SELECT a.branch_code, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month_start,
  CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_direction = 'INBOUND'), 0) AS DECIMAL(20,2)) AS inbound_amount,
  CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_direction = 'OUTBOUND'), 0) AS DECIMAL(20,2)) AS outbound_amount,
  CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_direction = 'INBOUND'), 0)
     - coalesce(sum(t.amount) FILTER (WHERE t.transaction_direction = 'OUTBOUND'), 0) AS DECIMAL(21,2)) AS net_flow,
  count(*) AS txn_count
FROM {_SUCCESS_TIMED} t JOIN silver_acc a ON {_NUM} = t.account_id
GROUP BY ALL
""")

_STATES = """
, states AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, ingest_datetime ORDER BY file_name DESC, balance DESC) AS rn
    FROM acc_stage) WHERE rn = 1)
"""

AVERAGE_DAILY_BALANCE = with_clean_tables("""
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(count(*) AS INTEGER) AS days,
  CAST(floor(sum(balance) * 100 / count(*) + 0.5) / 100 AS DECIMAL(18,2)) AS average_balance,
  min(balance) AS lowest_balance, arg_max(balance, day) AS closing_balance
FROM (SELECT s.account_id, d.day, s.balance,
        row_number() OVER (PARTITION BY s.account_id, d.day ORDER BY s.ingest_datetime DESC) AS newest
      FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
      JOIN states s ON s.ingest_datetime < d.day + INTERVAL 1 DAY)
WHERE newest = 1 GROUP BY ALL
""", _STATES)

BALANCE_RECONCILIATION = with_clean_tables("""
SELECT p.account_id, p.from_time, p.to_time, p.opening_balance, p.closing_balance, count(t.txn_id) AS txn_count,
  CAST(coalesce(sum(CASE t.transaction_direction WHEN 'INBOUND' THEN t.amount WHEN 'OUTBOUND' THEN -t.amount ELSE 0 END), 0)
    AS DECIMAL(21,2)) AS net_flow,
  CAST(p.closing_balance - p.opening_balance - coalesce(sum(
    CASE t.transaction_direction WHEN 'INBOUND' THEN t.amount WHEN 'OUTBOUND' THEN -t.amount ELSE 0 END), 0)
    AS DECIMAL(22,2)) AS unexplained
FROM (SELECT account_id, lag(ingest_datetime) OVER w AS from_time, ingest_datetime AS to_time,
        lag(balance) OVER w AS opening_balance, balance AS closing_balance
      FROM states WINDOW w AS (PARTITION BY account_id ORDER BY ingest_datetime)) p
LEFT JOIN (SELECT * FROM clean_tx WHERE status = 'SUCCESS') t
  ON t.account_id = TRY_CAST(trim(p.account_id) AS BIGINT) AND t.txn_timestamp > p.from_time AND t.txn_timestamp <= p.to_time
WHERE p.from_time IS NOT NULL GROUP BY p.account_id, p.from_time, p.to_time, p.opening_balance, p.closing_balance
""", _STATES)

REPORT_RECONCILIATION = with_clean_tables(f"""
SELECT report, 'transactions' AS measure, reason,
  CAST(coalesce(sum(times), 0) AS BIGINT) AS items, CAST(coalesce(sum(times * amount), 0) AS DECIMAL(38,2)) AS amount
FROM (SELECT unnest(['branch_summary', 'customer_360']) AS report)
CROSS JOIN (SELECT unnest(['no account', 'no owner', 'repeated']) AS reason)
LEFT JOIN (
  SELECT report, reason, amount, CASE reason WHEN 'no account' THEN CAST(matches = 0 AS INTEGER)
    WHEN 'no owner' THEN CAST(matches > 0 AND owned = 0 AS INTEGER) ELSE greatest(owned - 1, 0) END AS times
  FROM (SELECT report, txn_id, amount, count(account_id) AS matches, count(owner) AS owned FROM (
      SELECT t.txn_id, t.amount, a.account_id, unnest(['branch_summary', 'customer_360']) AS report, unnest([b.branch_code, c.customer_id]) AS owner
      FROM clean_tx t LEFT JOIN silver_acc a ON {_NUM} = t.account_id
      LEFT JOIN (SELECT * FROM silver_br WHERE is_current) b ON b.branch_code = a.branch_code
      LEFT JOIN (SELECT * FROM silver_cus WHERE is_current) c ON c.customer_id = a.customer_id) GROUP BY ALL)
  CROSS JOIN (SELECT unnest(['no account', 'no owner', 'repeated']) AS reason)) USING (report, reason)
GROUP BY ALL
UNION ALL
SELECT 'branch_summary', 'balances', 'no owner', count(*), CAST(coalesce(sum(balance), 0) AS DECIMAL(38,2)) FROM silver_acc a
WHERE NOT EXISTS (SELECT 1 FROM silver_br b WHERE is_current AND b.branch_code = a.branch_code)
UNION ALL
SELECT 'customer_360', 'balances', 'no owner', count(*), CAST(coalesce(sum(balance), 0) AS DECIMAL(38,2)) FROM silver_acc a
WHERE NOT EXISTS (SELECT 1 FROM silver_cus c WHERE is_current AND c.customer_id = a.customer_id)
""")

BRANCH_DEPOSIT_MOVEMENTS = with_clean_tables("""
SELECT branch_code, month_start,
  CAST(sum(opening) AS DECIMAL(28,2)) AS opening_balance, CAST(sum(fresh) AS DECIMAL(28,2)) AS new_accounts,
  CAST(sum(came) AS DECIMAL(28,2)) AS moved_in, CAST(sum(went) AS DECIMAL(28,2)) AS moved_out,
  CAST(sum(change) AS DECIMAL(28,2)) AS balance_change, CAST(sum(closing) AS DECIMAL(28,2)) AS closing_balance
FROM (
  SELECT n.branch_code, n.month_start, 0 AS opening, CASE WHEN p.account_id IS NULL THEN n.balance ELSE 0 END AS fresh,
    CASE WHEN p.account_id IS NOT NULL AND p.branch_code IS DISTINCT FROM n.branch_code THEN p.balance ELSE 0 END AS came,
    0 AS went, coalesce(n.balance - p.balance, 0) AS change, n.balance AS closing
  FROM month_ends n LEFT JOIN month_ends p ON p.account_id = n.account_id AND p.month_start = n.month_start - INTERVAL 1 MONTH
  UNION ALL
  SELECT p.branch_code, n.month_start, p.balance, 0, 0,
    CASE WHEN p.branch_code IS DISTINCT FROM n.branch_code THEN p.balance ELSE 0 END, 0, 0
  FROM month_ends n JOIN month_ends p ON p.account_id = n.account_id AND p.month_start = n.month_start - INTERVAL 1 MONTH)
WHERE month_start >= DATE '2024-01-01' GROUP BY ALL
""", """
, month_ends AS (SELECT * EXCLUDE (rn) FROM (
    SELECT m.month_start, a.account_id, a.branch_code, a.balance, row_number() OVER (PARTITION BY m.month_start, a.account_id
      ORDER BY ingest_datetime DESC, file_name DESC, balance DESC, customer_id DESC, opened_date DESC NULLS LAST,
      account_type DESC NULLS LAST, currency DESC NULLS LAST, branch_code DESC NULLS LAST, status DESC) AS rn
    FROM (SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start) m
    JOIN acc_stage a ON a.ingest_datetime < m.month_start + INTERVAL 1 MONTH) WHERE rn = 1)
""")

RAW_VALUE_FORMATS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, regexp_replace(regexp_replace(v, '\\p{{L}}', 'A', 'g'), '[0-9]', '9', 'g') AS format,
  count(*) AS value_count, min(ingest_datetime) AS first_seen, max(ingest_datetime) AS last_seen
FROM (FROM (SELECT * EXCLUDE (file_name) FROM {table})
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ingest_datetime)))))
GROUP BY ALL
""" for table in ("raw_transactions", "raw_accounts", "raw_customers", "raw_branches"))
