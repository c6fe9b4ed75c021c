"""DuckDB reference queries. Tests compare them with each streaming job's output after all input is processed."""

from strongroom.plans.ingest.sql import CONTROL_TOTALS, TRANSACTION_LINES
from strongroom.plans.mart.sql import DOLLAR_BASE, MART_COLUMNS, PAIRS, STAGED
from strongroom.plans.vault.sql import FIRST_DELIVERED_DETAILS

STREAM_INGEST_FILES = f"WITH {TRANSACTION_LINES}, staged AS (SELECT * FROM accepted_transactions) {CONTROL_TOTALS}"

STREAM_VAULT_LOAD = FIRST_DELIVERED_DETAILS

STREAM_DEDUPLICATE = "SELECT DISTINCT * EXCLUDE (batch_no) FROM stg_transactions"

STREAM_GLOBAL_METRICS = f"WITH {STAGED}, {DOLLAR_BASE}, {PAIRS} SELECT {MART_COLUMNS} FROM pairs GROUP BY ALL"

STREAM_HOURLY_STATUS = """
SELECT date_trunc('hour', transaction_dt) AS hour_start, currency_code, count(*) AS row_count,
    count(*) FILTER (status = 'done') AS done_rows, count(*) FILTER (status = 'declined') AS declined_rows,
    CAST(coalesce(sum(amount) FILTER (status = 'done'), 0) AS DECIMAL(38, 0)) AS done_amount,
    declined_rows / nullif(done_rows + declined_rows, 0) AS decline_share
FROM stg_transactions WHERE transaction_dt IS NOT NULL GROUP BY hour_start, currency_code"""

STREAM_OPEN_OPERATIONS = """
SELECT operation_id, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM stg_transactions WHERE operation_id IS NOT NULL GROUP BY operation_id
HAVING count(*) FILTER (status IN ('done', 'declined', 'chargeback')) = 0
    AND last_dt < (SELECT max(transaction_dt) FROM stg_transactions) - INTERVAL 24 HOUR"""

STREAM_CHARGEBACK_MATCH = """
SELECT DISTINCT operation_id, a.transaction_dt AS done_dt, b.transaction_dt AS chargeback_dt,
    (epoch_us(b.transaction_dt) - epoch_us(a.transaction_dt)) // 1000000 AS delay_seconds
FROM stg_transactions AS a JOIN stg_transactions AS b USING (operation_id)
WHERE a.status = 'done' AND b.status = 'chargeback'
    AND b.transaction_dt BETWEEN a.transaction_dt AND a.transaction_dt + INTERVAL 30 DAY"""
