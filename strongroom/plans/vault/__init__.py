"""Data Vault jobs: load the hubs, link and satellites, and query them as denormalized tables."""

from strongroom.plans.vault.batches import vault_load_by_batch
from strongroom.plans.vault.erasure import account_erasure
from strongroom.plans.vault.loads import (
    load_details_with_corrections,
    load_h_accounts,
    load_h_currency,
    load_l_transactions,
    load_s_currency_history,
    load_s_transaction_details,
    vault_load,
)
from strongroom.plans.vault.rekey import vault_rekey
from strongroom.plans.vault.repair import vault_repair
from strongroom.plans.vault.state import operation_state_upsert
from strongroom.plans.vault.views import (
    vault_account_flows,
    vault_current_operations,
    vault_point_in_time,
    vault_rate_periods,
    vault_status_history,
)

__all__ = [
    "account_erasure",
    "load_details_with_corrections",
    "load_h_accounts",
    "load_h_currency",
    "load_l_transactions",
    "load_s_currency_history",
    "load_s_transaction_details",
    "operation_state_upsert",
    "vault_account_flows",
    "vault_current_operations",
    "vault_load",
    "vault_load_by_batch",
    "vault_point_in_time",
    "vault_rate_periods",
    "vault_rekey",
    "vault_repair",
    "vault_status_history",
]
