"""Ingestion of source files into typed staging tables, with a quarantine for invalid lines."""

from strongroom.plans.ingest.by_day import staging_by_day
from strongroom.plans.ingest.repairs import (
    quarantine_repair,
    rates_upsert,
    staging_deduplicate,
    staging_replace_batch,
)
from strongroom.plans.ingest.staging import (
    ingest_currencies,
    ingest_file_audit,
    ingest_quarantine,
    ingest_transactions,
)

__all__ = [
    "ingest_currencies",
    "ingest_file_audit",
    "ingest_quarantine",
    "ingest_transactions",
    "quarantine_repair",
    "rates_upsert",
    "staging_by_day",
    "staging_deduplicate",
    "staging_replace_batch",
]
