"""Migrate the vault from opaque 64-bit keys to hash keys that any system can compute from the business key.

Each rekeyed table is written alongside the original as ``<table>_rekeyed``. Every key column holds the new key,
and ``old_<column>`` holds the previous one. The 128-bit keys also make collisions negligible across trillions of rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.keys import portable_key
from strongroom.model import (
    FOREIGN_KEYS,
    H_ACCOUNTS,
    H_CURRENCY,
    L_TRANSACTIONS,
    S_CURRENCY_HISTORY,
    S_TRANSACTION_DETAILS,
    VAULT_TABLES,
)
from strongroom.operators.joins import lookup_join
from strongroom.operators.sets import union_all
from strongroom.plans.vault.deltas import STATUS_KEY
from strongroom.plans.vault.hubs import build_currency_hub
from strongroom.session import run_concurrently
from strongroom.sources.warehouse import Warehouse

_HASH_KEYED_TABLES = tuple(spec for spec in VAULT_TABLES if spec is not L_TRANSACTIONS)
_HUB_FOREIGN_KEYS = tuple(
    key for key in FOREIGN_KEYS if key.parent in (H_ACCOUNTS, H_CURRENCY)
)


def rekey_tables(vault: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the five rekeyed tables by name. Foreign keys with no match in their hub become null."""
    history = vault[S_CURRENCY_HISTORY.name]
    currency_hub = build_currency_hub(vault[H_CURRENCY.name])
    quotes = currency_hub.resolve(history, "h_currency_pk", "source")
    quotes = currency_hub.resolve(quotes, "h_currency_with_pk", "target", history)
    tables = {**vault, S_CURRENCY_HISTORY.name: quotes}
    for spec, business_key in (
        (H_CURRENCY, ["currency_code"]),
        (S_CURRENCY_HISTORY, ["source", "target", "date_update"]),
        (H_ACCOUNTS, ["account_id"]),
        (S_TRANSACTION_DETAILS, STATUS_KEY),
    ):
        tables[spec.name] = _with_new_key(
            tables[spec.name], spec.primary_key, portable_key(*business_key)
        )
    tables[S_CURRENCY_HISTORY.name] = tables[S_CURRENCY_HISTORY.name].drop(
        "source", "target"
    )

    for foreign_key in _HUB_FOREIGN_KEYS:
        child = foreign_key.child.name
        column = foreign_key.column
        hub_key = foreign_key.parent.primary_key
        renames = {column: f"old_{column}"}
        key_map = tables[foreign_key.parent.name].select(f"old_{hub_key}", hub_key)
        stored = vault[child].withColumnsRenamed(renames)
        tables[child] = lookup_join(
            tables[child].withColumnsRenamed(renames),
            renames[column],
            key_map,
            column,
            stored,
        )
    return tables


def _with_new_key(df: DataFrame, column: str, new_key: Column) -> DataFrame:
    return df.withColumns({f"old_{column}": F.col(column), column: new_key})


def find_unresolved_foreign_keys(rekeyed: dict[str, DataFrame]) -> DataFrame:
    """Return each old foreign key in the link or rate satellite that is missing from its hub, with its row count."""
    orphans = union_all(
        rekeyed[foreign_key.child.name]
        .filter(
            f"old_{foreign_key.column} IS NOT NULL AND {foreign_key.column} IS NULL"
        )
        .select(
            F.lit(foreign_key.child.name).alias("table_name"),
            F.lit(foreign_key.column).alias("column_name"),
            F.col(f"old_{foreign_key.column}").alias("old_key"),
        )
        for foreign_key in _HUB_FOREIGN_KEYS
    )
    return orphans.groupBy(*orphans.columns).agg(F.count("*").alias("row_count"))


def vault_rekey(spark: SparkSession, location: str) -> DataFrame:
    """Write a copy of the vault with deterministic MD5 keys, and return the old-to-new key mapping.

    Hub keys that can't be resolved are reported in ``rekey_unresolved``.
    """
    warehouse = Warehouse.open(spark, location)
    tables = rekey_tables({spec.name: warehouse.read(spec) for spec in VAULT_TABLES})
    writes = [
        partial(warehouse.publish, f"{name}_rekeyed", df) for name, df in tables.items()
    ]
    rekeyed = dict(zip(tables, run_concurrently(spark, *writes)))
    warehouse.publish("rekey_unresolved", find_unresolved_foreign_keys(rekeyed))
    key_maps = (
        rekeyed[spec.name].select(
            F.lit(spec.name), f"old_{spec.primary_key}", spec.primary_key
        )
        for spec in _HASH_KEYED_TABLES
    )
    return union_all(
        key_map.toDF("table_name", "old_key", "new_key") for key_map in key_maps
    ).distinct()
