"""Reference DuckDB queries for the vault jobs. The tests compare each job's output with its query's result.

The five ``NEW_*`` queries omit the hash keys, which can't be reproduced in SQL.
"""

NEW_CURRENCIES = """
SELECT currency_code, 's3' AS load_src FROM (
    SELECT currency_code FROM stg_currencies UNION SELECT currency_code_with FROM stg_currencies
    EXCEPT SELECT currency_code FROM h_currency
)"""

NEW_QUOTES = """
SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div AS currency_code_div,
    's3' AS load_src
FROM stg_currencies AS staged
WHERE NOT EXISTS (
    SELECT * FROM s_currency_history AS stored
    LEFT JOIN h_currency AS a ON a.h_currency_pk = stored.h_currency_pk
    LEFT JOIN h_currency AS b ON b.h_currency_pk = stored.h_currency_with_pk
    WHERE a.h_currency_pk IS NOT DISTINCT FROM stored.h_currency_pk
        AND b.h_currency_pk IS NOT DISTINCT FROM stored.h_currency_with_pk
        AND a.currency_code IS NOT DISTINCT FROM staged.currency_code
        AND b.currency_code IS NOT DISTINCT FROM staged.currency_code_with
        AND stored.date_update IS NOT DISTINCT FROM staged.date_update
)"""

NEW_ACCOUNTS = """
SELECT account_id, 's3' AS load_src FROM (
    SELECT CAST(account_number_to AS VARCHAR) AS account_id FROM stg_transactions
    UNION SELECT CAST(account_number_from AS VARCHAR) FROM stg_transactions WHERE account_number_from <> -1
    EXCEPT SELECT account_id FROM h_accounts
)"""

NEW_LINKS = """
SELECT DISTINCT operation_id, CAST(account_number_from AS VARCHAR) AS account_from,
    CAST(account_number_to AS VARCHAR) AS account_to,
    CASE WHEN currency_code IN (
        SELECT currency_code FROM h_currency
        UNION SELECT unnest([currency_code, currency_code_with]) FROM stg_currencies
    ) THEN currency_code END AS currency_code,
    's3' AS load_src
FROM stg_transactions ANTI JOIN l_transactions USING (operation_id)
WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL AND (
    account_number_from <> -1
    OR '-1' IN (SELECT account_id FROM h_accounts) OR -1 IN (SELECT account_number_to FROM stg_transactions)
)"""

NEW_DETAILS = """
SELECT DISTINCT operation_id, status, transaction_type, amount, country, transaction_dt, 's3' AS load_src
FROM stg_transactions AS staged
ANTI JOIN s_transaction_details AS stored
    ON stored.operation_id IS NOT DISTINCT FROM staged.operation_id AND stored.status IS NOT DISTINCT FROM staged.status
WHERE account_number_from <> -1"""

VAULT_LOAD = f"""
SELECT *, rows_before + rows_added AS rows_after FROM (VALUES
    ('h_currency', (SELECT count(*) FROM h_currency), (SELECT count(*) FROM ({NEW_CURRENCIES}))),
    ('s_currency_history', (SELECT count(*) FROM s_currency_history), (SELECT count(*) FROM ({NEW_QUOTES}))),
    ('h_accounts', (SELECT count(*) FROM h_accounts), (SELECT count(*) FROM ({NEW_ACCOUNTS}))),
    ('l_transactions', (SELECT count(*) FROM l_transactions), (SELECT count(*) FROM ({NEW_LINKS}))),
    ('s_transaction_details', (SELECT count(*) FROM s_transaction_details), (SELECT count(*) FROM ({NEW_DETAILS})))
) AS loads(table_name, rows_before, rows_added)"""

FIRST_DELIVERED_DETAILS = """
SELECT DISTINCT operation_id, status, transaction_type, amount, country, transaction_dt, batch_no
FROM stg_transactions WHERE account_number_from <> -1
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY operation_id, status)"""

VAULT_LOAD_BY_BATCH = f"""
WITH accounts AS (
    SELECT account, min(batch_no) AS batch_no FROM (
        SELECT account_number_to AS account, batch_no FROM stg_transactions
        UNION ALL SELECT account_number_from, batch_no FROM stg_transactions WHERE account_number_from <> -1
    ) GROUP BY account
),
links AS (
    SELECT DISTINCT t.batch_no, operation_id, account_number_from, account_number_to,
        CASE WHEN currency_code IN (SELECT unnest([currency_code, currency_code_with]) FROM stg_currencies)
            THEN currency_code END
    FROM stg_transactions AS t JOIN accounts AS a ON a.account = t.account_number_from AND a.batch_no <= t.batch_no
    WHERE operation_id IS NOT NULL
    QUALIFY t.batch_no = min(t.batch_no) OVER (PARTITION BY operation_id)
),
details AS ({FIRST_DELIVERED_DETAILS})
SELECT batch_no,
    (SELECT count(*) FROM accounts WHERE batch_no = b.batch_no) AS accounts_added,
    (SELECT count(*) FROM links WHERE batch_no = b.batch_no) AS link_rows_added,
    (SELECT count(*) FROM details WHERE batch_no = b.batch_no) AS detail_rows_added
FROM (SELECT DISTINCT batch_no FROM stg_transactions) AS b"""

LOAD_DETAILS_WITH_CORRECTIONS = """
SELECT operation_id, status, transaction_type, amount, country, transaction_dt,
    CASE WHEN EXISTS (
        SELECT * FROM s_transaction_details AS d
        WHERE (d.operation_id, d.status) IS NOT DISTINCT FROM (t.operation_id, t.status)
    ) THEN 'correction' ELSE 'new' END AS change_kind,
    batch_no
FROM (
    SELECT operation_id, status, transaction_type, amount, country, transaction_dt, min(batch_no) AS batch_no
    FROM stg_transactions WHERE account_number_from <> -1 GROUP BY ALL
) AS t
ANTI JOIN s_transaction_details AS s
    ON (s.operation_id, s.status, s.transaction_type, s.amount, s.country, s.transaction_dt)
    IS NOT DISTINCT FROM (t.operation_id, t.status, t.transaction_type, t.amount, t.country, t.transaction_dt)"""

VAULT_REKEY = """
SELECT 'h_accounts' AS table_name, h_account_pk AS old_key, md5(coalesce(account_id, '~')) AS new_key FROM h_accounts
UNION SELECT 'h_currency', h_currency_pk, md5(coalesce(currency_code, '~')) FROM h_currency
UNION SELECT 's_transaction_details', hk_transaction_hashdiff,
    md5(coalesce(operation_id, '~') || '|' || coalesce(status, '~'))
FROM s_transaction_details
UNION SELECT 's_currency_history', hk_currency_hashdiff, md5(coalesce(a.currency_code, '~') || '|'
    || coalesce(b.currency_code, '~') || '|' || coalesce(strftime(date_update, '%Y-%m-%d'), '~'))
FROM s_currency_history AS s
LEFT JOIN h_currency AS a ON a.h_currency_pk = s.h_currency_pk
LEFT JOIN h_currency AS b ON b.h_currency_pk = s.h_currency_with_pk"""

OPERATION_STATE_UPSERT = """
SELECT operation_id, status, amount, transaction_dt,
    CASE WHEN min(side) OVER (PARTITION BY operation_id) = 2 THEN 'inserted'
        WHEN side = 2 THEN 'updated' ELSE 'kept' END AS merge_action
FROM (
    SELECT 1 AS side, operation_id, status, amount, transaction_dt FROM s_transaction_details
    UNION ALL
    SELECT 2, operation_id, status, amount, transaction_dt FROM stg_transactions WHERE account_number_from <> -1
)
WHERE operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
QUALIFY 1 = row_number()
    OVER (PARTITION BY operation_id ORDER BY transaction_dt DESC, status, amount DESC NULLS LAST, side)"""

_RESOLVED_LINKS = """
resolved AS (
    SELECT operation_id, a.account_id AS account_from, b.account_id AS account_to, currency_code
    FROM l_transactions AS l
    LEFT JOIN h_accounts AS a ON a.h_account_pk = l.h_account_from_pk
    LEFT JOIN h_accounts AS b ON b.h_account_pk = l.h_account_to_pk
    LEFT JOIN h_currency USING (h_currency_pk)
)"""

VAULT_CURRENT_OPERATIONS = f"""
WITH {_RESOLVED_LINKS}
SELECT * FROM resolved LEFT JOIN (
    SELECT DISTINCT ON (operation_id) operation_id, status, amount, transaction_dt FROM s_transaction_details
    ORDER BY transaction_dt DESC NULLS LAST, status NULLS LAST, amount DESC NULLS LAST
) USING (operation_id)"""

VAULT_STATUS_HISTORY = """
WITH entries AS (SELECT DISTINCT operation_id, status, transaction_dt FROM s_transaction_details),
starts AS (
    SELECT * FROM entries WHERE COLUMNS(*) IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY operation_id ORDER BY transaction_dt, status DESC)
)
SELECT operation_id, CAST(row_number() OVER steps AS INTEGER) AS step_no, status, transaction_dt AS valid_from,
    lead(transaction_dt) OVER steps AS valid_to
FROM starts WINDOW steps AS (PARTITION BY operation_id ORDER BY transaction_dt, status DESC)"""

VAULT_POINT_IN_TIME = """
SELECT snapshot_dt, operation_id, hk_transaction_hashdiff, status, load_dt,
    count(*) OVER (PARTITION BY snapshot_dt, operation_id) AS known_rows
FROM s_transaction_details
JOIN generate_series(TIMESTAMP '2022-09-12', TIMESTAMP '2022-10-03', INTERVAL 7 DAY) AS s(snapshot_dt)
    ON load_dt <= snapshot_dt
WHERE operation_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_dt, operation_id
    ORDER BY transaction_dt DESC NULLS LAST, status NULLS LAST, load_dt DESC, hk_transaction_hashdiff)"""

VAULT_RATE_PERIODS = """
WITH quotes AS (
    SELECT a.currency_code, b.currency_code AS currency_code_with, date_update, max(currency_code_div) AS rate
    FROM s_currency_history AS s
    JOIN h_currency AS a ON a.h_currency_pk = s.h_currency_pk
    JOIN h_currency AS b ON b.h_currency_pk = s.h_currency_with_pk
    GROUP BY ALL
),
starts AS (
    SELECT * FROM quotes WHERE COLUMNS(*) IS NOT NULL
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY currency_code, currency_code_with ORDER BY date_update)
)
SELECT currency_code, currency_code_with, date_update AS valid_from, lead(date_update) OVER pair AS valid_to, rate,
    lag(rate) OVER pair AS previous_rate
FROM starts WINDOW pair AS (PARTITION BY currency_code, currency_code_with ORDER BY date_update)"""

VAULT_ACCOUNT_FLOWS = f"""
WITH {_RESOLVED_LINKS},
done AS (SELECT operation_id, max(amount) AS amount FROM s_transaction_details WHERE status = 'done' GROUP BY ALL)
SELECT account_from, account_to, currency_code, count(*) AS operations, count(done.operation_id) AS done_operations,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 0)) AS done_amount
FROM (SELECT DISTINCT * FROM resolved) LEFT JOIN done USING (operation_id)
WHERE account_from IS NOT NULL AND account_to IS NOT NULL
GROUP BY ALL"""

VAULT_REPAIR = """
WITH members AS (
    SELECT 'h_accounts' AS hub_table, h_account_pk AS lost_key, account_id AS value FROM h_accounts
    UNION ALL SELECT 'h_currency', h_currency_pk, currency_code FROM h_currency
),
pointers AS (
    SELECT 'h_accounts' AS hub_table, unnest(list_distinct([h_account_from_pk, h_account_to_pk])) AS lost_key
    FROM l_transactions
    UNION ALL SELECT 'h_currency', h_currency_pk FROM l_transactions WHERE h_currency_pk IS NOT NULL
    UNION ALL SELECT 'h_currency', unnest(list_distinct([h_currency_pk, h_currency_with_pk])) FROM s_currency_history
),
lost AS (SELECT *, count(*) AS orphan_rows FROM pointers ANTI JOIN members USING (hub_table, lost_key) GROUP BY ALL),
used AS (
    SELECT DISTINCT operation_id, unnest([1, 2, 3]) AS role,
        unnest(['h_accounts', 'h_accounts', 'h_currency']) AS hub_table,
        unnest([h_account_from_pk, h_account_to_pk, h_currency_pk]) AS lost_key
    FROM l_transactions
),
unexplained AS (
    SELECT operation_id, unnest([1, 2, 3]) AS role,
        unnest([account_number_from::VARCHAR, account_number_to::VARCHAR, currency_code]) AS value
    FROM stg_transactions
    EXCEPT SELECT operation_id, role, value FROM used JOIN members USING (hub_table, lost_key)
),
offers AS (
    SELECT DISTINCT hub_table, lost_key, value
    FROM lost JOIN used USING (hub_table, lost_key) JOIN unexplained USING (operation_id, role) WHERE value IS NOT NULL
),
undisputed AS (
    SELECT hub_table, value, true AS free FROM offers ANTI JOIN members USING (hub_table, value)
    GROUP BY hub_table, value HAVING count(*) = 1
)
SELECT hub_table, lost_key, orphan_rows, count(value) AS candidates,
    if(candidates = 1 AND bool_or(free), min(value), NULL) AS business_key,
    if(business_key IS NULL, 'unresolved', 'restored') AS repair_action
FROM lost LEFT JOIN offers USING (hub_table, lost_key) LEFT JOIN undisputed USING (hub_table, value)
GROUP BY hub_table, lost_key, orphan_rows"""

ACCOUNT_ERASURE = """
WITH linked AS (
    SELECT operation_id, unnest(list_distinct([sender.account_id, receiver.account_id])) AS account_id
    FROM l_transactions
        LEFT JOIN h_accounts AS sender ON sender.h_account_pk = h_account_from_pk
        LEFT JOIN h_accounts AS receiver ON receiver.h_account_pk = h_account_to_pk
),
mentions AS (
    SELECT 'staged' AS place, unnest(list_distinct([account_number_from, account_number_to]))::VARCHAR AS account_id,
        transaction_dt AS time
    FROM stg_transactions
    UNION ALL SELECT 'hub', account_id, NULL FROM h_accounts
    UNION ALL SELECT 'link', account_id,
        (SELECT max(transaction_dt) FROM s_transaction_details WHERE operation_id = linked.operation_id)
    FROM linked
)
SELECT account_id, max(time) AS last_active_dt, count(*) FILTER (place = 'staged') AS staged_rows,
    count(*) FILTER (place = 'hub') AS hub_rows, count(*) FILTER (place = 'link') AS link_rows
FROM mentions WHERE account_id <> '-1' GROUP BY account_id HAVING last_active_dt < TIMESTAMP '2022-11-01'
"""
