"""DuckDB reference queries for the mart jobs. The tests compare each job's output with its query's result."""

from strongroom.plans.analytics.sql import PAYMENTS

STAGED = "transactions AS (SELECT * FROM stg_transactions), rates AS (SELECT * FROM stg_currencies)"

FOUND_BASE = """
base AS (
    SELECT currency_code, count(*) AS usa_rows FROM transactions SEMI JOIN rates USING (currency_code)
    WHERE country = 'usa' GROUP BY currency_code ORDER BY usa_rows DESC, currency_code LIMIT 1
)"""

DOLLAR_BASE = "base AS (SELECT '101' AS currency_code)"

PAIRS = """
quotes AS (
    SELECT currency_code, currency_code_with, currency_with_div, date_update FROM rates
    QUALIFY date_update = max(date_update) OVER () AND currency_code_with IN (SELECT currency_code FROM base)
),
pairs AS (
    SELECT transactions.*, CAST(coalesce(currency_with_div, 1) AS DECIMAL(10, 6)) AS rate,
        currency_with_div IS NULL AS rate_defaulted,
        CAST(CAST(amount AS DECIMAL(28, 0)) * rate AS DECIMAL(38, 6)) AS amount_converted
    FROM transactions LEFT JOIN quotes USING (currency_code) WHERE account_number_from <> -1
)"""

MART_COLUMNS = """
    CAST(transaction_dt AS DATE) AS date_update, currency_code AS currency_from, sum(amount_converted) AS amount_total,
    count(operation_id) AS cnt_transactions, avg(amount) AS avg_transactions_per_account,
    count(DISTINCT account_number_from) AS cnt_accounts_make_transactions"""

BASE_CURRENCY = f"WITH {STAGED}, {FOUND_BASE} SELECT * FROM base"

LATEST_RATES = f"WITH {STAGED}, {FOUND_BASE}, {PAIRS} SELECT * FROM quotes"

TRANSACTION_DATA = """
SELECT * EXCLUDE (country, status, transaction_type, batch_no) FROM stg_transactions WHERE account_number_from <> -1"""

CONVERTED_TRANSACTIONS = f"""
WITH {STAGED}, {FOUND_BASE}, {PAIRS} SELECT * EXCLUDE (country, status, transaction_type, batch_no) FROM pairs"""

GLOBAL_METRICS = f"WITH {STAGED}, {FOUND_BASE}, {PAIRS} SELECT {MART_COLUMNS} FROM pairs GROUP BY ALL"

MART_INCREMENTAL_REFRESH = f"""
WITH {STAGED}, {DOLLAR_BASE}, {PAIRS}
SELECT {MART_COLUMNS},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM (SELECT *, batch_no = (SELECT max(batch_no) FROM transactions) AS is_new FROM pairs)
GROUP BY ALL"""

GLOBAL_METRICS_DAILY_RATES = """
WITH totals AS (
    SELECT CAST(transaction_dt AS DATE) AS day, currency_code AS currency_from,
        CAST(sum(amount) AS DECIMAL(28, 0)) AS amount_sum, count(operation_id) AS cnt_transactions
    FROM stg_transactions WHERE account_number_from <> -1 GROUP BY ALL
),
quoted AS (
    SELECT *, (
        SELECT max({'day': date_update, 'rate': currency_with_div}) FROM stg_currencies
        WHERE currency_code = currency_from AND currency_code_with = '101' AND date_update <= day
            AND currency_with_div IS NOT NULL
    ) AS quote
    FROM totals
)
SELECT day AS date_update, currency_from, if(currency_from = '101', day, quote.day) AS rate_date,
    CAST(if(currency_from = '101', 1, quote.rate) AS DECIMAL(10, 6)) AS rate, amount_sum * rate AS amount_total,
    cnt_transactions
FROM quoted"""

MART_REVALUATION = f"""
WITH {STAGED}, {DOLLAR_BASE}, {PAIRS},
best AS (SELECT currency_code AS currency_from, max(currency_with_div) AS latest FROM quotes GROUP BY currency_code),
days AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code AS currency_from,
        CAST(sum(amount) AS DECIMAL(28, 0)) AS amount_sum
    FROM transactions WHERE account_number_from <> -1 AND amount IS NOT NULL GROUP BY ALL
)
SELECT CAST(date_trunc('month', date_update) AS DATE) AS month_start, currency_from,
    sum(amount_sum * rate) AS at_daily_rates,
    sum(amount_sum * coalesce(latest, 1)) FILTER (rate IS NOT NULL) AS at_latest_rate,
    at_latest_rate - at_daily_rates AS revaluation, sum(if(rate IS NULL, amount_sum, 0)) AS uncompared_amount
FROM days LEFT JOIN ({GLOBAL_METRICS_DAILY_RATES}) USING (date_update, currency_from)
    LEFT JOIN best USING (currency_from)
GROUP BY month_start, currency_from"""

GLOBAL_METRICS_COMPLETED = f"""
WITH {STAGED}, {DOLLAR_BASE}, {PAIRS}, {PAYMENTS},
best AS (SELECT currency_code, max(currency_with_div) AS rate FROM quotes GROUP BY currency_code),
totals AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code AS currency_from,
        sum(CAST(amount AS DECIMAL(20, 0)) * coalesce(rate, 1)) AS amount_total, count(*) AS cnt_payments,
        count(DISTINCT account_number_from) AS cnt_accounts
    FROM payments LEFT JOIN best USING (currency_code) WHERE account_number_from <> -1 GROUP BY ALL
)
SELECT *, amount_total / cnt_accounts AS amount_per_account, cnt_payments / cnt_accounts AS payments_per_account
FROM totals"""

VAULT_GLOBAL_METRICS = f"""
WITH best AS (
    SELECT a.currency_code, max(currency_code_div) AS rate FROM s_currency_history AS s
    JOIN h_currency AS a ON a.h_currency_pk = s.h_currency_pk
    JOIN h_currency AS b ON b.h_currency_pk = s.h_currency_with_pk
    WHERE b.currency_code = '101' AND date_update = (SELECT max(date_update) FROM s_currency_history)
    GROUP BY ALL
),
pairs AS (
    SELECT operation_id, h_account_from_pk AS account_number_from, currency_code, amount, transaction_dt,
        CAST(amount AS DECIMAL(20, 0)) * coalesce(rate, 1) AS amount_converted
    FROM s_transaction_details JOIN l_transactions USING (operation_id)
    LEFT JOIN h_currency USING (h_currency_pk) LEFT JOIN best USING (currency_code)
)
SELECT {MART_COLUMNS} FROM pairs GROUP BY ALL"""

CROSS_RATES = """
WITH RECURSIVE quotes AS (
    SELECT date_update, currency_code, currency_code_with, CAST(max(currency_with_div) AS DOUBLE) AS quote
    FROM stg_currencies WHERE COLUMNS(*) IS NOT NULL AND currency_with_div > 0 AND currency_code <> '101' GROUP BY ALL
),
chains AS (
    SELECT date_update, currency_code, 1 AS hops, quote AS rate FROM quotes WHERE currency_code_with = '101'
    UNION ALL
    SELECT q.date_update, q.currency_code, hops + 1, max(quote * rate)
    FROM quotes AS q JOIN chains AS c ON q.date_update = c.date_update AND q.currency_code_with = c.currency_code
    WHERE hops < (SELECT count(DISTINCT currency_code) FROM quotes)
    GROUP BY ALL
)
SELECT DISTINCT ON (date_update, currency_code) * FROM chains ORDER BY hops"""

DASHBOARD_PERIOD_TOTALS = f"""
WITH {STAGED}, {FOUND_BASE}, {PAIRS}
SELECT ['month_currency', 'month', 'currency', 'all'][1 + grouping(month_start, currency_code)] AS total_level,
    month_start, currency_code AS currency_from, sum(amount_converted) AS amount_total,
    count(operation_id) AS cnt_transactions, count(DISTINCT account_number_from) AS cnt_accounts
FROM (SELECT *, CAST(date_trunc('month', transaction_dt) AS DATE) AS month_start FROM pairs)
GROUP BY CUBE (month_start, currency_code) HAVING count(*) > 0"""

DASHBOARD_DAILY_TREND = f"""
WITH mart AS (SELECT date_update, currency_from, amount_total FROM ({GLOBAL_METRICS})),
days AS (SELECT * FROM mart WHERE COLUMNS(*) IS NOT NULL)
SELECT a.date_update, a.currency_from, a.amount_total,
    sum(b.amount_total) FILTER (b.date_update = a.date_update - 1) AS previous_day_total,
    sum(b.amount_total) FILTER (b.date_update >= a.date_update - 6) AS total_7d,
    sum(b.amount_total) FILTER (b.date_update >= date_trunc('month', a.date_update)) AS month_to_date,
    a.amount_total / (SELECT nullif(sum(amount_total), 0) FROM days WHERE date_update = a.date_update) AS share_of_day
FROM days AS a JOIN days AS b ON b.currency_from = a.currency_from AND b.date_update <= a.date_update
GROUP BY a.date_update, a.currency_from, a.amount_total"""

DASHBOARD_COUNTRY_TYPE = """
SELECT grouping(country) = 0 AS by_country, grouping(transaction_type) = 0 AS by_type,
    grouping(status) = 0 AS by_status, country, transaction_type, status,
    count(DISTINCT operation_id) AS operations, count(DISTINCT account_number_from) AS senders
FROM stg_transactions WHERE account_number_from <> -1
GROUP BY CUBE (country, transaction_type, status) HAVING count(*) > 0"""

MART_BREAKDOWN = f"""
WITH {STAGED}, {FOUND_BASE}, {PAIRS}, {PAYMENTS},
best AS (SELECT currency_code, max(currency_with_div) AS rate FROM quotes GROUP BY currency_code),
readings AS (
    SELECT 'all' AS reading, * FROM transactions
    UNION ALL BY NAME SELECT DISTINCT 'distinct' AS reading, * EXCLUDE (batch_no) FROM transactions
    UNION ALL BY NAME SELECT 'paid' AS reading, * FROM payments
),
valued AS (
    SELECT reading, currency_code, coalesce(CAST(amount AS DECIMAL(20, 0)) * coalesce(rate, 1), 0) AS value
    FROM readings LEFT JOIN best USING (currency_code) WHERE account_number_from <> -1
    UNION ALL SELECT 'mart', currency_code, coalesce(amount_converted, 0) FROM pairs
)
SELECT currency_code AS currency_from, sum(if(reading = 'mart', value, 0)) AS amount_total,
    sum(if(reading = 'paid', value, 0)) AS completed_payments,
    sum(if(reading = 'distinct', value, 0)) - completed_payments AS other_reports,
    sum(if(reading = 'all', value, 0)) - completed_payments - other_reports AS repeated_rows,
    amount_total - completed_payments - other_reports - repeated_rows AS repeated_quotes
FROM valued GROUP BY currency_code"""
