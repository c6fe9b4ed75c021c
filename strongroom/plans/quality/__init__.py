"""Data quality checks for staging, rates, loads and the declared constraints that storage doesn't enforce."""

from strongroom.plans.quality.constraints import (
    dq_foreign_keys,
    dq_key_collisions,
    dq_lengths,
    dq_primary_keys,
)
from strongroom.plans.quality.rates import (
    dq_rate_gaps,
    dq_rate_reciprocity,
    dq_unpriced_volume,
)
from strongroom.plans.quality.reconciliation import (
    reconcile_staging_vault,
    vault_load_audit,
)
from strongroom.plans.quality.staging import (
    dq_batch_order,
    dq_link_conflicts,
    dq_sentinel_accounts,
    staging_profile,
)
from strongroom.plans.quality.volume import dq_volume_alerts

__all__ = [
    "dq_batch_order",
    "dq_foreign_keys",
    "dq_key_collisions",
    "dq_lengths",
    "dq_link_conflicts",
    "dq_primary_keys",
    "dq_rate_gaps",
    "dq_rate_reciprocity",
    "dq_sentinel_accounts",
    "dq_unpriced_volume",
    "dq_volume_alerts",
    "reconcile_staging_vault",
    "staging_profile",
    "vault_load_audit",
]
