"""Enforce a retention period by erasing the account numbers of long-inactive accounts.

A warehouse retains every previous table version, and its reports and quarantine also contain account numbers. The
pseudonymized tables are therefore written to a *successor*: a new warehouse that has never contained the original
numbers. It is published atomically after validation, and the entire old warehouse can then be deleted.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.literals import moment
from strongroom.model import (
    DECLARED_TABLES,
    H_ACCOUNTS,
    L_TRANSACTIONS,
    EXTERNAL_ACCOUNT,
    S_TRANSACTION_DETAILS,
    STAGING_TABLES,
    STG_GATEWAY_TRANSACTIONS,
    STG_TRANSACTIONS,
    VAULT_TABLES,
)
from strongroom.operators.joins import lookup_join, skew_join
from strongroom.operators.sets import union_all
from strongroom.plans.ingest.staging import FILE_REGISTER
from strongroom.session import run_concurrently
from strongroom.sources.parquet import write_parquet
from strongroom.sources.scratch import materialize, new_scratch_path
from strongroom.sources.storage import Folder
from strongroom.sources.tables import Part
from strongroom.sources.warehouse import Warehouse

_ACCOUNT_NUMBER_COLUMNS = ("account_number_from", "account_number_to")
_ACCOUNT_KEY_COLUMNS = ("h_account_from_pk", "h_account_to_pk")

# The account number and hub key columns of each table.
_ERASURE_COLUMNS = {
    "numbers": {
        STG_TRANSACTIONS.name: _ACCOUNT_NUMBER_COLUMNS,
        STG_GATEWAY_TRANSACTIONS.name: _ACCOUNT_NUMBER_COLUMNS,
        H_ACCOUNTS.name: ("account_id",),
    },
    "keys": {
        H_ACCOUNTS.name: ("h_account_pk",),
        L_TRANSACTIONS.name: _ACCOUNT_KEY_COLUMNS,
    },
}

Tables = Mapping[str, DataFrame]


def account_erasure(
    spark: SparkSession,
    location: str,
    successor: str | None = None,
    cutoff: datetime = datetime(2022, 11, 1),
) -> DataFrame:
    """Erase accounts last active before ``cutoff``, and return a report of the affected row counts per account.

    Account numbers and hub keys are replaced with unused random values, consistently across tables, which preserves
    mart metrics and referential integrity. Staging, the vault and the file register are written to the new warehouse
    ``successor``. The old-to-new mapping is deleted before that is published. If interrupted, rerun the job.
    """
    source = Warehouse.open(spark, location, adopt=STAGING_TABLES + VAULT_TABLES)
    target = Warehouse.draft(spark, successor or new_scratch_path(spark, "warehouse"))
    tables = {spec.name: source.read(spec) for spec in DECLARED_TABLES}
    report = materialize(
        _aggregate_account_activity(tables).filter(
            F.col("last_active_dt") < moment(cutoff)
        )
    ).read()
    to_erase = {
        "numbers": report.select("account_id"),
        "keys": tables[H_ACCOUNTS.name]
        .join(report, "account_id")
        .selectExpr("CAST(h_account_pk AS string)"),
    }

    with Folder(spark, new_scratch_path(spark, "erasure")).temporary() as tmp_dir:
        mappings = {
            kind: _generate_pseudonyms(df, _values(tables, kind), tmp_dir.resolve(kind))
            for kind, df in to_erase.items()
        }
        writes = [
            partial(target.table(name).write, _replaced(name, df, mappings))
            for name, df in tables.items()
        ]
        results = dict(zip(tables, run_concurrently(spark, *writes)))

    for kind, old_values in to_erase.items():
        written_values = _values(
            {name: result.read() for name, result in results.items()}, kind
        )
        if (
            not written_values.distinct()
            .join(old_values.toDF("value"), "value", "left_semi")
            .isEmpty()
        ):
            raise RuntimeError(
                f"erased {kind} remain in {target.root.location}, which was not made a warehouse"
            )
    # Copy the file register so the next import doesn't re-ingest the old files.
    if (register := source.table(FILE_REGISTER)).exists():
        target.table(FILE_REGISTER).replace(
            register.read(), **register.manifest().notes
        )
    paths = {
        name: target.root.relative(result.path)
        for name, result in results.items()
        if result.row_count
    }
    target.establish(
        {
            name: Part(path, target.table(name).spec.partitioned_by)
            for name, path in paths.items()
        }
    )
    return report


def _aggregate_account_activity(tables: Tables) -> DataFrame:
    """Return each account's last activity time in staging or the vault, and its staged, hub and link row counts."""
    hub = tables[H_ACCOUNTS.name].select("h_account_pk", "account_id")
    links = tables[L_TRANSACTIONS.name]
    latest_times = (
        tables[S_TRANSACTION_DETAILS.name]
        .groupBy("operation_id")
        .agg(F.max("transaction_dt").alias("time"))
    )
    link_activity = skew_join(links, latest_times, "operation_id")
    for key_column, number_column in zip(_ACCOUNT_KEY_COLUMNS, _ACCOUNT_NUMBER_COLUMNS):
        link_activity = lookup_join(
            link_activity, key_column, hub, number_column, links
        )
    id_expr = f"explode(array_distinct(CAST(array({', '.join(_ACCOUNT_NUMBER_COLUMNS)}) AS array<string>))) AS account_id"
    references = {
        "staged_rows": tables[STG_TRANSACTIONS.name].selectExpr(
            id_expr, "transaction_dt AS time"
        ),
        "hub_rows": hub.select("account_id"),
        "link_rows": link_activity.selectExpr(id_expr, "time"),
    }
    activity = union_all(
        df.withColumn(name, F.lit(True)) for name, df in references.items()
    )
    by_account = activity.filter(F.col("account_id") != str(EXTERNAL_ACCOUNT)).groupBy(
        "account_id"
    )
    return by_account.agg(
        F.max("time").alias("last_active_dt"),
        *(F.count(name).alias(name) for name in references),
    )


def _values(tables: Tables, kind: str) -> DataFrame:
    """Return all account numbers or all hub keys in the tables, depending on ``kind``, as the string column ``value``."""
    return union_all(
        tables[name].selectExpr(
            f"explode(CAST(array({', '.join(columns)}) AS array<string>)) AS value"
        )
        for name, columns in _ERASURE_COLUMNS[kind].items()
    )


def _generate_pseudonyms(
    old_values: DataFrame, used_values: DataFrame, path: str
) -> DataFrame:
    """Map each old value to a random positive number, regenerating all of them in the rare case of a collision."""
    for attempt in count():
        mapping = old_values.toDF("old").withColumn(
            "value", F.expr("CAST(shiftrightunsigned(xxhash64(uuid()), 1) AS string)")
        )
        mapping = write_parquet(
            old_values.sparkSession, mapping, f"{path}-{attempt}"
        ).read()
        if (
            mapping.select("value")
            .union(used_values.distinct())
            .groupBy("value")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return mapping


def _replaced(
    table_name: str, df: DataFrame, mappings: Mapping[str, DataFrame]
) -> DataFrame:
    result = df
    for kind, mapping in mappings.items():
        for column in _ERASURE_COLUMNS[kind].get(table_name, ()):
            join_key = F.col(column).cast("string").alias("old")
            result = lookup_join(
                result.select("*", join_key), "old", mapping, "new", df.select(join_key)
            )
            value = F.coalesce(F.col("new").cast(df.schema[column].dataType), column)
            result = result.withColumn(column, value).select(df.columns)
    return result
