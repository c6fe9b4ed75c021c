"""Reference DuckDB SQL for the ingest jobs. The tests compare each job's output with its query."""

TRANSACTION_LINES = r"""
transaction_fields AS (SELECT source_file, line, string_split(line, ',') AS f FROM transaction_lines),
judged_transactions AS (
    SELECT *,
        line IN ('', 'operation_id,account_number_from,account_number_to,currency_code,country,status,'
            || 'transaction_type,amount,transaction_dt') AS skipped,
        len(f) = 9 AS whole,
        CASE
            WHEN NOT whole THEN NULL
            WHEN f[1] <> '' AND f[1] NOT SIMILAR TO '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'
                THEN 'operation_id'
            WHEN f[2] <> '' AND (f[2] NOT SIMILAR TO '[+-]?\d+' OR TRY_CAST(f[2] AS BIGINT) IS NULL)
                THEN 'account_number_from'
            WHEN f[3] <> '' AND (f[3] NOT SIMILAR TO '[+-]?\d+' OR TRY_CAST(f[3] AS BIGINT) IS NULL)
                THEN 'account_number_to'
            WHEN length(f[4]) > 3 THEN 'currency_code'
            WHEN length(f[5]) > 20 THEN 'country'
            WHEN length(f[6]) > 20 THEN 'status'
            WHEN length(f[7]) > 30 THEN 'transaction_type'
            WHEN f[8] <> '' AND (f[8] NOT SIMILAR TO '[+-]?\d+' OR TRY_CAST(f[8] AS BIGINT) IS NULL) THEN 'amount'
            WHEN f[9] <> '' AND (f[9] NOT SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                OR f[9] LIKE '0000%' OR TRY_CAST(f[9] AS TIMESTAMP) IS NULL) THEN 'transaction_dt'
        END AS field_name,
        whole AND field_name IS NULL AS accepted
    FROM transaction_fields
),
accepted_transactions AS (
    SELECT lower(nullif(f[1], '')) AS operation_id, TRY_CAST(f[2] AS BIGINT) AS account_number_from,
        TRY_CAST(f[3] AS BIGINT) AS account_number_to, nullif(f[4], '') AS currency_code, nullif(f[5], '') AS country,
        nullif(f[6], '') AS status, nullif(f[7], '') AS transaction_type, TRY_CAST(f[8] AS BIGINT) AS amount,
        TRY_CAST(f[9] AS TIMESTAMP) AS transaction_dt, CAST(regexp_extract(source_file, '\d+') AS INTEGER) AS batch_no
    FROM judged_transactions WHERE accepted
)"""

RATE_LINES = r"""
rate_fields AS (SELECT source_file, line, string_split(line, ',') AS f FROM currency_lines),
judged_rates AS (
    SELECT *,
        line IN ('', 'currency_code,currency_code_with,date_update,currency_with_div') AS skipped,
        len(f) = 4 AS whole,
        CASE
            WHEN NOT whole THEN NULL
            WHEN length(f[1]) > 3 THEN 'currency_code'
            WHEN length(f[2]) > 3 THEN 'currency_code_with'
            WHEN f[3] <> '' AND (f[3] NOT SIMILAR TO '\d{4}-\d\d-\d\d'
                OR f[3] LIKE '0000%' OR TRY_CAST(f[3] AS DATE) IS NULL) THEN 'date_update'
            WHEN f[4] <> '' AND (f[4] NOT SIMILAR TO '[+-]?\d+(\.\d+)?'
                OR coalesce(abs(TRY_CAST(f[4] AS DECIMAL(18, 6))) >= 10000, true)) THEN 'currency_with_div'
        END AS field_name,
        whole AND field_name IS NULL AS accepted
    FROM rate_fields
),
accepted_rates AS (
    SELECT TRY_CAST(f[3] AS DATE) AS date_update, nullif(f[1], '') AS currency_code,
        nullif(f[2], '') AS currency_code_with, TRY_CAST(f[4] AS DECIMAL(10, 6)) AS currency_with_div, source_file
    FROM judged_rates WHERE accepted
)"""

CONTROL_TOTALS = """
SELECT batch_no, CAST(transaction_dt AS DATE) AS transaction_day, count(*) AS row_count,
    count(DISTINCT operation_id) AS operations, CAST(sum(amount) AS DECIMAL(38, 0)) AS amount_sum
FROM staged GROUP BY ALL"""

INGEST_CURRENCIES = f"WITH {RATE_LINES} SELECT * FROM accepted_rates"

INGEST_TRANSACTIONS = f"WITH {TRANSACTION_LINES} SELECT * FROM accepted_transactions"

INGEST_QUARANTINE = f"""
WITH {TRANSACTION_LINES}, {RATE_LINES}
SELECT source_file, line,
    CASE
        WHEN NOT whole THEN 'field_count'
        WHEN field_name IN ('currency_code', 'currency_code_with', 'country', 'status', 'transaction_type')
            THEN 'too_long'
        ELSE 'bad_value'
    END AS reason,
    field_name
FROM (SELECT * FROM judged_transactions UNION ALL SELECT * FROM judged_rates)
WHERE NOT skipped AND NOT accepted"""

INGEST_FILE_AUDIT = f"""
WITH {TRANSACTION_LINES}, {RATE_LINES}
SELECT source_file, count(*) AS total_lines, count(*) FILTER (skipped) AS skipped_lines,
    count(*) FILTER (NOT skipped AND NOT accepted) AS rejected_lines, count(*) FILTER (accepted) AS accepted_lines,
    min(day) FILTER (accepted) AS first_day, max(day) FILTER (accepted) AS last_day
FROM (
    SELECT *, CAST(TRY_CAST(f[9] AS TIMESTAMP) AS DATE) AS day FROM judged_transactions
    UNION ALL SELECT *, TRY_CAST(f[3] AS DATE) FROM judged_rates
)
GROUP BY source_file"""

STAGING_REPLACE_BATCH = f"""
WITH {TRANSACTION_LINES},
staged AS (
    SELECT * FROM stg_transactions WHERE batch_no <> 10
    UNION ALL BY NAME SELECT * FROM accepted_transactions WHERE batch_no = 10
)
{CONTROL_TOTALS}"""

RATES_UPSERT = f"""
WITH {RATE_LINES},
stored AS (
    SELECT currency_code, currency_code_with, date_update, max(currency_with_div) AS previous_rate
    FROM stg_currencies WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
delivered AS (
    SELECT currency_code, currency_code_with, date_update, max(currency_with_div) AS rate
    FROM accepted_rates WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT currency_code, currency_code_with, date_update, coalesce(rate, previous_rate) AS currency_with_div,
    previous_rate,
    CASE WHEN previous_rate IS NULL THEN 'inserted' WHEN rate IS NULL THEN 'kept'
        WHEN rate <> previous_rate THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM stored FULL JOIN delivered USING (currency_code, currency_code_with, date_update)"""

STAGING_DEDUPLICATE = """
SELECT * EXCLUDE (batch_no), min(batch_no) AS first_batch_no, count(*) AS copies FROM stg_transactions GROUP BY ALL"""

STAGING_BY_DAY = """
SELECT 'stg_transactions' AS table_name, CAST(transaction_dt AS DATE) AS stored_day, count(*) AS row_count,
    CAST(sum(amount) AS DECIMAL(38, 6)) AS value_sum, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
    count(*) FILTER (batch_no = (SELECT max(batch_no) FROM stg_transactions)) AS rows_added
FROM stg_transactions GROUP BY stored_day
UNION ALL
SELECT 'stg_currencies', date_update, count(*), sum(currency_with_div), NULL, NULL, NULL
FROM stg_currencies GROUP BY date_update"""
