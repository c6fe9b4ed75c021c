"""Repair broken hub references in the vault using staged transactions.

A key is *missing* if the link or the rate satellite references it but its hub has no row for it. The business key can't
be derived from the hash key, but the referencing operations may still be staged, with the account or currency in the
same role (sender, receiver or currency).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model import (
    FOREIGN_KEYS,
    H_ACCOUNTS,
    H_CURRENCY,
    L_TRANSACTIONS,
    S_CURRENCY_HISTORY,
    STG_TRANSACTIONS,
)
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.operators.joins import many_to_many_join, skew_join
from strongroom.operators.sets import union_all
from strongroom.plans.vault.loads import VaultLoader
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse

# Maps each foreign key column of the link to its hub and its source column in staging.
_FOREIGN_KEY_SOURCES = {
    "h_account_from_pk": (H_ACCOUNTS, "account_number_from"),
    "h_account_to_pk": (H_ACCOUNTS, "account_number_to"),
    "h_currency_pk": (H_CURRENCY, "currency_code"),
}


def vault_repair(spark: SparkSession, location: str) -> DataFrame:
    """Restore missing accounts and currencies under their original hash keys, and return the outcome for each key.

    A key's candidates are the staged values of its operations in the same role, excluding values that the operation's
    link rows already resolve to. A key is restored if it has exactly one candidate, and that candidate is neither in
    the hub nor shared with another missing key. Existing rows are never modified. Link and rate rows that remain
    orphaned are written to ``vault_orphans``.
    """
    warehouse = Warehouse.open(spark, location)
    hubs = [warehouse.table(spec).pinned() for spec in (H_ACCOUNTS, H_CURRENCY)]
    hub_keys = union_all(
        hub.read()
        .selectExpr(
            f"{_hub_reference_expr(hub.spec.name, hub.spec.primary_key)} AS key",
            *hub.spec.business_key,
        )
        .toDF("key", "value")
        for hub in hubs
    )
    orphans = materialize(
        skew_join(_get_hub_references(warehouse), hub_keys, "key", "left_anti")
    ).read()
    candidates = _find_repair_candidates(
        orphans,
        hub_keys,
        warehouse.read(L_TRANSACTIONS),
        warehouse.read(STG_TRANSACTIONS),
    )
    results = materialize(
        _evaluate_repair_candidates(orphans, materialize(candidates).read(), hub_keys)
    ).read()

    loader = VaultLoader(warehouse)
    restored = results.filter("business_key IS NOT NULL")
    for hub in hubs:
        hub_rows = restored.filter(F.col("key.hub_table") == hub.spec.name).select(
            "key.lost_key", "business_key"
        )
        hub.append(
            loader.stamped(hub_rows.toDF(hub.spec.primary_key, *hub.spec.business_key))
        )
    unresolved = skew_join(orphans, restored, "key", "left_anti")
    warehouse.publish("vault_orphans", unresolved.select("key.*", "*").drop("key"))
    action = "IF(business_key IS NULL, 'unresolved', 'restored') AS repair_action"
    return results.selectExpr(
        "key.*", "orphan_rows", "candidates", "business_key", action
    )


def _hub_reference_expr(hub_name: str, column: str) -> str:
    return f"struct('{hub_name}' AS hub_table, {column} AS lost_key)"


def _get_hub_references(warehouse: Warehouse) -> DataFrame:
    """Explode the link and rate rows into one row per referenced hub ``key``."""
    references = []
    for child in (L_TRANSACTIONS, S_CURRENCY_HISTORY):
        keys = ", ".join(
            _hub_reference_expr(key.parent.name, key.column)
            for key in FOREIGN_KEYS
            if key.child is child
        )
        key_expr = f"explode(array_distinct(array({keys}))) AS key"
        references.append(
            warehouse.read(child).selectExpr(
                key_expr, f"'{child.name}' AS table_name", "*"
            )
        )
    return union_all(references).filter("key.lost_key IS NOT NULL")


def _find_repair_candidates(
    orphans: DataFrame, hub_keys: DataFrame, links: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the distinct pairs of missing ``key`` and candidate ``value``."""

    def unpivot_roles(df: DataFrame, output_column: str, exprs: list[str]) -> DataFrame:
        roles = prefilter_stored_rows(df, orphans, "operation_id")
        roles = roles.selectExpr(
            "operation_id",
            f"posexplode(array({', '.join(exprs)})) AS (number, {output_column})",
        )
        return roles.selectExpr(
            "struct(operation_id, number) AS role", output_column
        ).distinct()

    link_keys = unpivot_roles(
        links,
        "key",
        [
            _hub_reference_expr(hub.name, column)
            for column, (hub, _) in _FOREIGN_KEY_SOURCES.items()
        ],
    )
    link_keys = materialize(link_keys.filter("key.lost_key IS NOT NULL")).read()
    link_keys = materialize(
        skew_join(link_keys, hub_keys.withColumn("known", F.lit(True)), "key")
    ).read()
    staged = unpivot_roles(
        transactions,
        "value",
        [f"CAST({column} AS string)" for _, column in _FOREIGN_KEY_SOURCES.values()],
    ).dropna()
    unmatched = materialize(staged.subtract(link_keys.select("role", "value"))).read()
    pairs = many_to_many_join(
        link_keys.filter("known IS NULL").select("role", "key"), unmatched, "role"
    )
    return pairs.select("key", "value").distinct()


def _evaluate_repair_candidates(
    orphans: DataFrame, candidates: DataFrame, hub_keys: DataFrame
) -> DataFrame:
    keys_by_value = union_all(
        [candidates, prefilter_stored_rows(hub_keys, candidates, "value")]
    ).groupBy("key.hub_table", "value")
    unambiguous = keys_by_value.agg(
        F.min("key").alias("key"), F.count("*").alias("claims")
    ).filter("claims = 1")
    candidate_counts = candidates.groupBy("key").agg(F.count("*").alias("candidates"))
    value_by_key = unambiguous.groupBy("key").agg(F.min("value").alias("value"))
    orphan_counts = orphans.groupBy("key").agg(F.count("*").alias("orphan_rows"))
    return (
        orphan_counts.join(candidate_counts, "key", "left")
        .join(value_by_key, "key", "left")
        .selectExpr(
            "key",
            "orphan_rows",
            "coalesce(candidates, 0) AS candidates",
            "IF(candidates = 1, value, NULL) AS business_key",
        )
    )
