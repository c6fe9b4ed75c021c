"""Reference DuckDB SQL for the exact reports. The tests compare each job's output with its query."""

PAYMENTS = """
payments AS (
    SELECT DISTINCT ON (operation_id) operation_id, account_number_from, account_number_to, currency_code, amount,
        transaction_dt, batch_no,
        EXISTS (SELECT * FROM stg_transactions WHERE operation_id = t.operation_id AND status = 'chargeback')
            AS charged_back
    FROM stg_transactions AS t WHERE status = 'done' AND operation_id IS NOT NULL
    ORDER BY batch_no DESC, transaction_dt DESC NULLS LAST, amount DESC NULLS LAST,
        account_number_from DESC NULLS LAST, account_number_to DESC NULLS LAST, currency_code DESC NULLS LAST
)"""

COMPLETED_PAYMENTS = f"WITH {PAYMENTS} SELECT * FROM payments"

TOP_SENDERS = f"""
WITH {PAYMENTS},
totals AS (
    SELECT CAST(date_trunc('month', transaction_dt) AS DATE) AS month_start, currency_code,
        account_number_from AS account, CAST(sum(amount) AS DECIMAL(38, 0)) AS amount_sum, count(*) AS payments
    FROM payments
    WHERE account_number_from <> -1 AND amount IS NOT NULL AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, currency_code,
    CAST(row_number() OVER (PARTITION BY month_start, currency_code ORDER BY amount_sum DESC, account) AS INTEGER)
        AS rank_no,
    account, amount_sum, payments
FROM totals QUALIFY rank_no <= 10"""

ACCOUNT_DAILY_BALANCE = f"""
WITH {PAYMENTS},
days AS (
    SELECT account, currency_code, CAST(transaction_dt AS DATE) AS balance_day,
        CAST(sum(inflow) AS DECIMAL(38, 0)) AS inflow, CAST(sum(outflow) AS DECIMAL(38, 0)) AS outflow
    FROM (
        SELECT account_number_to AS account, amount AS inflow, 0 AS outflow, currency_code, transaction_dt FROM payments
        UNION ALL SELECT account_number_from, 0, amount, currency_code, transaction_dt FROM payments
    )
    WHERE account <> -1 AND COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(inflow - outflow) OVER (PARTITION BY account, currency_code ORDER BY balance_day) AS balance FROM days"""

CHARGEBACK_RATES = f"""
WITH {PAYMENTS}
SELECT account_number_to AS account, CAST(date_trunc('month', transaction_dt) AS DATE) AS month_start,
    count(*) AS payments, count(*) FILTER (charged_back) AS chargebacks,
    avg(CAST(charged_back AS INTEGER)) AS chargeback_rate
FROM payments WHERE account_number_to <> -1 AND transaction_dt IS NOT NULL GROUP BY ALL"""

ROLLING_ACTIVE_ACCOUNTS = """
WITH days AS (
    SELECT DISTINCT currency_code, account_number_from AS account, CAST(transaction_dt AS DATE) AS day
    FROM stg_transactions WHERE account_number_from <> -1 AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
),
marked AS (SELECT *, min(day) OVER (PARTITION BY currency_code, account) AS first_day FROM days)
SELECT activity_day, currency_code,
    count(DISTINCT account) FILTER (day = activity_day) AS active_1d,
    count(DISTINCT account) FILTER (day > activity_day - 7) AS active_7d,
    count(DISTINCT account) AS active_30d,
    count(DISTINCT account) FILTER (first_day = activity_day) AS new_accounts
FROM (SELECT DISTINCT day AS activity_day, currency_code FROM days) JOIN marked USING (currency_code)
WHERE day BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day, currency_code"""

ACCOUNT_RETENTION = """
WITH sent AS (
    SELECT account_number_from AS account, CAST(date_trunc('week', transaction_dt) AS DATE) AS week
    FROM stg_transactions WHERE account_number_from <> -1 AND transaction_dt IS NOT NULL
),
members AS (SELECT account, min(week) AS cohort_week FROM sent GROUP BY account),
cohorts AS (SELECT cohort_week, count(*) AS cohort_accounts FROM members GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, cohort_accounts,
    count(DISTINCT account) AS active_accounts, count(DISTINCT account) / cohort_accounts AS retention
FROM sent JOIN members USING (account) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_accounts"""

STATUS_TRANSITIONS = """
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt, status DESC) AS step
    FROM (SELECT DISTINCT operation_id, status, transaction_dt FROM stg_transactions) WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
    avg(epoch_us(b.transaction_dt) - epoch_us(a.transaction_dt)) / 1e6 AS avg_seconds
FROM entries AS a FULL JOIN entries AS b ON a.operation_id = b.operation_id AND a.step + 1 = b.step
GROUP BY ALL"""

SETTLEMENT_LATENCY = """
WITH latencies AS (
    SELECT min(transaction_type) AS transaction_type,
        epoch_us(min(transaction_dt) FILTER (status = 'done'))
            - epoch_us(min(transaction_dt) FILTER (status = 'queued')) AS micros
    FROM stg_transactions WHERE operation_id IS NOT NULL GROUP BY operation_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_type ORDER BY micros) AS place,
        count(*) OVER (PARTITION BY transaction_type) AS n
    FROM latencies WHERE micros >= 0
)
SELECT transaction_type, count(*) AS operations, min(micros) FILTER (100 * place >= 50 * n) AS p50_micros,
    min(micros) FILTER (100 * place >= 95 * n) AS p95_micros, min(micros) FILTER (100 * place >= 99 * n) AS p99_micros,
    max(micros) AS max_micros
FROM ranked GROUP BY transaction_type"""

DUPLICATE_PAYMENTS = f"""
WITH both_feeds AS (SELECT * FROM stg_transactions UNION ALL BY NAME SELECT * FROM stg_gateway_transactions),
{PAYMENTS.replace("stg_transactions", "both_feeds")},
gaps AS (
    SELECT *, (account_number_from, account_number_to, currency_code, amount) AS alike,
        epoch_us(transaction_dt) - epoch_us(lag(transaction_dt) OVER in_order) AS gap_micros
    FROM payments
    WHERE account_number_from <> -1 AND account_number_to <> -1 AND amount > 0
        AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
    WINDOW in_order AS (PARTITION BY alike ORDER BY transaction_dt, operation_id)
),
numbered AS (
    SELECT *, count_if(coalesce(gap_micros > 600000000, true)) OVER in_order AS series_no FROM gaps
    WINDOW in_order AS (PARTITION BY alike ORDER BY transaction_dt, operation_id)
)
SELECT operation_id, account_number_from, account_number_to, currency_code, amount, transaction_dt,
    first_value(operation_id) OVER series AS first_operation_id, row_number() OVER series - 1 AS repeat_no, gap_micros
FROM numbered WINDOW series AS (PARTITION BY alike, series_no ORDER BY transaction_dt, operation_id)
QUALIFY repeat_no > 0"""
