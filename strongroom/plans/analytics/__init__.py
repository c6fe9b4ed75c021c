"""Reports on staged transactions: payments, account activity, statuses, networks and sketches."""

from strongroom.plans.analytics.activity import (
    account_retention,
    rolling_active_accounts,
)
from strongroom.plans.analytics.networks import account_clusters, account_rank
from strongroom.plans.analytics.payments import (
    account_daily_balance,
    chargeback_rates,
    completed_payments,
    duplicate_payments,
    top_senders,
)
from strongroom.plans.analytics.sketches import (
    approx_active_accounts,
    approx_amount_quantiles,
    approx_hot_accounts,
)
from strongroom.plans.analytics.statuses import settlement_latency, status_transitions

__all__ = [
    "account_clusters",
    "account_daily_balance",
    "account_rank",
    "account_retention",
    "approx_active_accounts",
    "approx_amount_quantiles",
    "approx_hot_accounts",
    "chargeback_rates",
    "completed_payments",
    "duplicate_payments",
    "rolling_active_accounts",
    "settlement_latency",
    "status_transitions",
    "top_senders",
]
