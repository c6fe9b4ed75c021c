"""DuckDB reference queries for the data quality checks. Tests compare each job's output with its query's result."""

DQ_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(key) AS null_keys,
        count(DISTINCT key) FILTER (copies > 1) AS repeated_keys, count(key) - count(DISTINCT key) AS surplus_rows,
        count(*) = count(DISTINCT key) AS passed
    FROM (SELECT {key} AS key, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""
    for table, key in (
        ("h_currency", "h_currency_pk"),
        ("s_currency_history", "hk_currency_hashdiff"),
        ("h_accounts", "h_account_pk"),
        ("l_transactions", "operation_id"),
        ("s_transaction_details", "hk_transaction_hashdiff"),
    )
)

DQ_KEY_COLLISIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(DISTINCT key) AS hash_keys,
        count(DISTINCT key) FILTER (meanings > 1) AS shared_hash_keys, count(DISTINCT meaning) AS business_keys,
        count(DISTINCT meaning) FILTER (keys > 1) AS split_business_keys
    FROM (
        SELECT *, count(*) OVER (PARTITION BY key) AS meanings, count(*) OVER (PARTITION BY meaning) AS keys
        FROM (SELECT DISTINCT {hash_key} AS key, row({business_key}) AS meaning FROM {table})
    )"""
    for table, hash_key, business_key in (
        ("h_currency", "h_currency_pk", "currency_code"),
        (
            "s_currency_history",
            "hk_currency_hashdiff",
            "h_currency_pk, h_currency_with_pk, date_update",
        ),
        ("h_accounts", "h_account_pk", "account_id"),
        ("s_transaction_details", "hk_transaction_hashdiff", "operation_id, status"),
    )
)

DQ_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
        count(*) - count(key) AS null_rows, count(key) FILTER (NOT found) AS orphan_rows,
        count(DISTINCT key) FILTER (NOT found) AS orphan_keys
    FROM (
        SELECT c.{column} AS key, EXISTS (SELECT * FROM {parent} AS p WHERE p.{key} = c.{column}) AS found
        FROM {child} AS c
    )"""
    for child, column, parent, key in (
        ("l_transactions", "h_account_from_pk", "h_accounts", "h_account_pk"),
        ("l_transactions", "h_account_to_pk", "h_accounts", "h_account_pk"),
        ("l_transactions", "h_currency_pk", "h_currency", "h_currency_pk"),
        ("s_transaction_details", "operation_id", "l_transactions", "operation_id"),
        ("s_currency_history", "h_currency_pk", "h_currency", "h_currency_pk"),
        ("s_currency_history", "h_currency_with_pk", "h_currency", "h_currency_pk"),
    )
)

DQ_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
        CAST(max(length({column})) AS INTEGER) AS longest, count(*) FILTER (length({column}) > {limit}) AS too_long_rows
    FROM {table}"""
    for table, limits in {
        "stg_transactions": {
            "currency_code": 3,
            "country": 20,
            "status": 20,
            "transaction_type": 30,
        },
        "stg_currencies": {"currency_code": 3, "currency_code_with": 3},
        "h_currency": {"currency_code": 3, "load_src": 50},
        "s_currency_history": {"load_src": 50},
        "h_accounts": {"account_id": 255, "load_src": 50},
        "l_transactions": {"load_src": 50},
        "s_transaction_details": {
            "transaction_type": 50,
            "country": 100,
            "status": 50,
            "load_src": 50,
        },
    }.items()
    for column, limit in limits.items()
)

DQ_SENTINEL_ACCOUNTS = """
SELECT batch_no, currency_code, count(*) AS row_count,
    count(*) FILTER (account_number_from = -1) AS sentinel_senders,
    count(*) - count(account_number_from) AS null_senders,
    count(*) FILTER (account_number_to = -1) AS sentinel_receivers,
    count(*) - count(account_number_to) AS null_receivers,
    CAST(coalesce(sum(amount) FILTER (coalesce(account_number_from, -1) = -1), 0) AS DECIMAL(38, 0)) AS excluded_amount
FROM stg_transactions GROUP BY ALL"""

DQ_LINK_CONFLICTS = """
SELECT operation_id, count(DISTINCT (account_number_from, account_number_to, currency_code)) AS variants,
    count(DISTINCT [account_number_from]) AS senders, count(DISTINCT [account_number_to]) AS receivers,
    count(DISTINCT [currency_code]) AS currencies, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM stg_transactions WHERE operation_id IS NOT NULL GROUP BY operation_id HAVING variants > 1"""

DQ_BATCH_ORDER = """
SELECT batch_no, count(*) AS row_count, count(*) - count(transaction_dt) AS undated_rows,
    min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
    count(*) FILTER (transaction_dt < mark) AS late_rows,
    max((epoch_us(mark) - epoch_us(transaction_dt)) // 1000000) FILTER (transaction_dt < mark) AS max_delay_seconds
FROM (
    SELECT *, (SELECT max(transaction_dt) FROM stg_transactions WHERE batch_no < t.batch_no) AS mark
    FROM stg_transactions AS t
)
GROUP BY batch_no"""

STAGING_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
        count(DISTINCT value) AS distinct_values, coalesce(max(alike), 0) AS top_value_rows
    FROM (SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS alike FROM stg_transactions)"""
    for column in (
        "operation_id account_number_from account_number_to currency_code country status transaction_type amount"
        " transaction_dt batch_no"
    ).split()
)

DQ_RATE_GAPS = """
WITH usable AS (SELECT * FROM stg_currencies WHERE COLUMNS(*) IS NOT NULL AND currency_with_div > 0),
pairs AS (
    SELECT currency_code, currency_code_with, min(date_update) AS first_day,
        (SELECT max(date_update) FROM stg_currencies) AS last_day
    FROM usable GROUP BY currency_code, currency_code_with
),
calendar AS (
    SELECT *, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date_update FROM pairs
),
missing AS (
    SELECT *, date_update - first_day
        - row_number() OVER (PARTITION BY currency_code, currency_code_with ORDER BY date_update) AS run
    FROM calendar ANTI JOIN usable USING (currency_code, currency_code_with, date_update)
)
SELECT currency_code, currency_code_with, min(date_update) AS gap_start, max(date_update) AS gap_end,
    CAST(count(*) AS INTEGER) AS missing_days, bool_or(date_update = last_day) AS still_open
FROM missing GROUP BY currency_code, currency_code_with, run"""

DQ_RATE_RECIPROCITY = """
WITH quotes AS (
    SELECT date_update, currency_code, currency_code_with, max(currency_with_div) AS rate
    FROM stg_currencies WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT a.date_update, a.currency_code AS code_a, b.currency_code AS code_b, a.rate AS rate_ab, b.rate AS rate_ba,
    CAST(CAST(a.rate AS DECIMAL(20, 6)) * b.rate AS DECIMAL(21, 12)) AS round_trip
FROM quotes AS a JOIN quotes AS b ON a.date_update = b.date_update
    AND a.currency_code = b.currency_code_with AND a.currency_code_with = b.currency_code
WHERE code_a < code_b AND round_trip NOT BETWEEN 0.99 AND 1.01"""

DQ_UNPRICED_VOLUME = """
WITH quotes AS (SELECT * FROM stg_currencies WHERE currency_code_with = '101' AND currency_with_div IS NOT NULL),
priced AS (
    SELECT currency_code FROM quotes WHERE date_update = (SELECT max(date_update) FROM stg_currencies)
    UNION SELECT '101'
)
SELECT currency_code, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 0)) AS amount_sum,
    (SELECT max(date_update) FROM quotes WHERE currency_code = t.currency_code) AS last_quote_date
FROM stg_transactions AS t ANTI JOIN priced USING (currency_code)
WHERE account_number_from <> -1 GROUP BY currency_code"""

RECONCILE_STAGING_VAULT = """
WITH staged AS (
    SELECT operation_id, count(*) AS n, bool_or(account_number_from <> -1) AS loadable
    FROM stg_transactions GROUP BY operation_id
),
links AS (SELECT operation_id, count(*) AS n FROM l_transactions GROUP BY operation_id),
details AS (SELECT operation_id, count(*) AS n FROM s_transaction_details GROUP BY operation_id)
SELECT coalesce(loadable, false) AS in_staging, links.n IS NOT NULL AS in_link, details.n IS NOT NULL AS in_details,
    count(*) AS operations, CAST(coalesce(sum(staged.n), 0) AS BIGINT) AS staged_rows,
    CAST(coalesce(sum(links.n), 0) AS BIGINT) AS link_rows, CAST(coalesce(sum(details.n), 0) AS BIGINT) AS detail_rows
FROM staged FULL JOIN links USING (operation_id) FULL JOIN details USING (operation_id)
WHERE operation_id IS NOT NULL GROUP BY ALL"""

VAULT_LOAD_AUDIT = """
SELECT CAST(load_dt AS DATE) AS load_day, load_src, count(*) FILTER (kind = 1) AS currency_rows,
    count(*) FILTER (kind = 2) AS rate_rows, count(*) FILTER (kind = 3) AS account_rows,
    count(*) FILTER (kind = 4) AS link_rows, count(*) FILTER (kind = 5) AS detail_rows,
    count(*) FILTER (kind = 6) AS links_without_details
FROM (
    SELECT 1 AS kind, load_dt, load_src FROM h_currency
    UNION ALL SELECT 2, load_dt, load_src FROM s_currency_history
    UNION ALL SELECT 3, load_dt, load_src FROM h_accounts
    UNION ALL SELECT 4, load_dt, load_src FROM l_transactions
    UNION ALL SELECT 5, load_dt, load_src FROM s_transaction_details
    UNION ALL SELECT 6, load_dt, load_src FROM l_transactions ANTI JOIN s_transaction_details USING (operation_id)
)
GROUP BY ALL"""

DQ_VOLUME_ALERTS = """
WITH daily AS (
    SELECT currency_code, CAST(transaction_dt AS DATE) AS day, count(*) AS n FROM stg_transactions GROUP BY ALL
),
starts AS (
    SELECT currency_code, greatest(min(day), DATE '2022-10-01') AS start, max(day) FILTER (n >= 10) AS last_busy_day
    FROM daily WHERE currency_code IS NOT NULL GROUP BY currency_code HAVING last_busy_day IS NOT NULL
),
judged AS (
    SELECT currency_code, start + CAST(
        unnest(generate_series(28, least((SELECT max(day) FROM daily), last_busy_day + 28) - start)) AS INTEGER
    ) AS alert_day
    FROM starts
),
compared AS (
    SELECT currency_code, alert_day, max(coalesce(n, 0)) FILTER (back = 0) AS row_count,
        median(coalesce(n, 0)) FILTER (back > 0) AS usual_rows
    FROM (SELECT *, alert_day - back AS day FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS back FROM judged))
        LEFT JOIN daily USING (currency_code, day)
    GROUP BY currency_code, alert_day
)
SELECT *, if(row_count < usual_rows, 'drop', 'surge') AS alert FROM compared
WHERE usual_rows >= 10 AND row_count NOT BETWEEN 0.5 * usual_rows AND 1.5 * usual_rows"""
