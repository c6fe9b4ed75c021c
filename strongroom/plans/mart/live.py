"""The daily mart as a view that is computed at query time, so it is never stale."""

from __future__ import annotations

from strongroom.model import (
    BASE_COUNTRY,
    EXTERNAL_ACCOUNT,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
)
from strongroom.plans.mart.metrics import GLOBAL_METRICS
from strongroom.sources.warehouse import Warehouse

# The materialized mart's logic as a single Spark SQL query. It also aggregates before converting currencies.
LIVE_MART_QUERY = f"""
WITH base AS (
    SELECT currency_code
    FROM (SELECT currency_code, count(*) AS uses FROM {{stg_transactions}} WHERE country = '{BASE_COUNTRY}' GROUP BY 1)
    WHERE currency_code IN (SELECT currency_code FROM {{stg_currencies}})
    ORDER BY uses DESC, currency_code LIMIT 1
),
factors AS (
    SELECT currency_code AS currency_from, count(*) AS quotes,
        sum(coalesce(currency_with_div, CAST(1 AS decimal(10,6)))) AS rate_sum
    FROM {{stg_currencies}}
    WHERE date_update = (SELECT max(date_update) FROM {{stg_currencies}}) AND currency_code_with = (SELECT * FROM base)
    GROUP BY 1
),
totals AS (
    SELECT CAST(transaction_dt AS date) AS date_update, currency_code AS currency_from,
        sum(CAST(amount AS decimal(28,0))) AS amount_sum, count(amount) AS amounts, count(operation_id) AS operations,
        count(DISTINCT account_number_from) AS senders
    FROM {{stg_transactions}} WHERE account_number_from <> {EXTERNAL_ACCOUNT} GROUP BY 1, 2
)
SELECT date_update, currency_from,
    CAST(amount_sum * coalesce(rate_sum, 1) AS decimal(38,6)) AS amount_total,
    operations * coalesce(quotes, 1) AS cnt_transactions,
    try_divide(CAST(amount_sum AS double), amounts) AS avg_transactions_per_account,
    senders AS cnt_accounts_make_transactions
FROM totals LEFT JOIN factors USING (currency_from)
"""


def publish_live_mart(warehouse: Warehouse) -> None:
    """Register ``global_metrics`` as a warehouse view.

    Any session that queries it gets a mart computed from the current staging data, base currency and latest rates.
    The view needs no refresh, but every query scans staging.
    """
    warehouse.define_view(
        GLOBAL_METRICS.name, LIVE_MART_QUERY, STG_TRANSACTIONS, STG_CURRENCIES
    )
