"""The daily mart in the base currency, its variants, and the dashboard metrics built on it."""

from strongroom.plans.mart.breakdown import mart_breakdown
from strongroom.plans.mart.dashboard import (
    dashboard_country_type,
    dashboard_daily_trend,
    dashboard_period_totals,
)
from strongroom.plans.mart.metrics import (
    converted_transactions,
    global_metrics,
    transaction_data,
)
from strongroom.plans.mart.rates import base_currency, cross_rates, latest_rates
from strongroom.plans.mart.refresh import mart_incremental_refresh
from strongroom.plans.mart.variants import (
    global_metrics_completed,
    global_metrics_daily_rates,
    mart_revaluation,
    vault_global_metrics,
)

__all__ = [
    "base_currency",
    "converted_transactions",
    "cross_rates",
    "dashboard_country_type",
    "dashboard_daily_trend",
    "dashboard_period_totals",
    "global_metrics",
    "global_metrics_completed",
    "global_metrics_daily_rates",
    "latest_rates",
    "mart_breakdown",
    "mart_incremental_refresh",
    "mart_revaluation",
    "transaction_data",
    "vault_global_metrics",
]
