"""DuckDB reference queries for the workflows. Tests compare each job's output with its query's result."""

from strongroom.plans.ingest.sql import RATE_LINES, TRANSACTION_LINES
from strongroom.plans.mart.sql import FOUND_BASE, MART_COLUMNS, PAIRS

_ACCEPTED = f"""
{TRANSACTION_LINES}, {RATE_LINES},
transactions AS (SELECT * FROM accepted_transactions), rates AS (SELECT * EXCLUDE (source_file) FROM accepted_rates)"""

DATA_IMPORT = f"""
WITH {_ACCEPTED},
codes AS (SELECT currency_code AS code FROM rates UNION SELECT currency_code_with FROM rates),
accounts AS (
    SELECT account_number_to AS account FROM transactions
    UNION SELECT account_number_from FROM transactions WHERE account_number_from <> -1
),
links AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, code
    FROM transactions JOIN accounts ON account = account_number_from LEFT JOIN codes ON code = currency_code
    WHERE operation_id IS NOT NULL
),
details AS (
    SELECT DISTINCT operation_id, status, transaction_type, amount, country, transaction_dt
    FROM transactions WHERE account_number_from <> -1
)
SELECT 'stg_currencies' AS table_name, count(*) AS row_count FROM rates
UNION ALL SELECT 'stg_transactions', count(*) FROM transactions
UNION ALL SELECT 'h_currency', count(*) FROM codes
UNION ALL SELECT 's_currency_history', count(*) FROM (SELECT DISTINCT * FROM rates)
UNION ALL SELECT 'h_accounts', count(*) FROM accounts
UNION ALL SELECT 'l_transactions', count(*) FROM links
UNION ALL SELECT 's_transaction_details', count(*) FROM details"""

FILES_TO_MART = f"WITH {_ACCEPTED}, {FOUND_BASE}, {PAIRS} SELECT {MART_COLUMNS} FROM pairs GROUP BY ALL"
