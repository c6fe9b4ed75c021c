"""End-to-end workflows for scheduling: the full import, and the import followed by the mart build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import LOAD_SOURCE, STAGING_TABLES, VAULT_TABLES
from strongroom.operators.sets import union_all
from strongroom.plans.ingest.staging import stage_inbox
from strongroom.plans.mart.metrics import publish_mart
from strongroom.plans.vault.loads import VaultLoader
from strongroom.sources.warehouse import Warehouse

__all__ = ["data_import", "files_to_mart"]


def data_import(
    spark: SparkSession,
    inbox: str,
    warehouse: str | None = None,
    load_src: str = LOAD_SOURCE,
    strict: bool = False,
) -> DataFrame:
    """Stage the rate file and all batch files, load the vault once, and return the row counts of the seven tables.

    Missing tables are created. The run stops at the first error. Rerunning after a failure or a success
    creates no duplicates and reads only new or changed files. ``strict`` excludes the placeholder for
    external accounts from the account hub.
    """
    target = _import_inbox(spark, inbox, warehouse, load_src, strict)
    return union_all(
        target.row_count(spec.name) for spec in STAGING_TABLES + VAULT_TABLES
    )


def files_to_mart(
    spark: SparkSession,
    inbox: str,
    warehouse: str | None = None,
    load_src: str = LOAD_SOURCE,
    strict: bool = False,
    view: str | None = None,
) -> DataFrame:
    """Run ``data_import`` and, only if it succeeds, publish and return the daily mart.

    The catalog ``view``, which defaults to the one named by an earlier run, is updated to point to the new mart.
    """
    return publish_mart(
        _import_inbox(spark, inbox, warehouse, load_src, strict), view=view
    )


def _import_inbox(
    spark: SparkSession, inbox: str, location: str | None, load_src: str, strict: bool
) -> Warehouse:
    warehouse = Warehouse.target(spark, location)
    stage_inbox(warehouse, inbox)
    VaultLoader(warehouse, load_src, strict=strict).run()
    return warehouse
