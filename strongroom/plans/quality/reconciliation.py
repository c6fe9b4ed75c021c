"""Reconcile the warehouse layers to find data that is pending load or was left incomplete by an interrupted load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.times import day_of
from strongroom.model import (
    L_TRANSACTIONS,
    S_TRANSACTION_DETAILS,
    STG_TRANSACTIONS,
    VAULT_TABLES,
)
from strongroom.operators.joins import skew_join
from strongroom.operators.sets import union_all
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse, read_tables

_PRESENCE_COLUMNS = ("in_staging", "in_link", "in_details")
_ROW_COUNT_COLUMNS = ("staged_rows", "link_rows", "detail_rows")


def get_operation_presence(
    transactions: DataFrame, links: DataFrame, details: DataFrame
) -> DataFrame:
    """Return each operation's presence flag and row count per table. ``in_staging`` requires an internal sender."""
    tagged_rows = union_all(
        [
            transactions.select(
                "operation_id",
                F.lit(True).alias("staged"),
                has_internal_sender().alias("loadable"),
            ),
            links.selectExpr("operation_id", "true AS linked"),
            details.selectExpr("operation_id", "true AS detailed"),
        ]
    )
    return (
        tagged_rows.filter(F.isnotnull("operation_id"))
        .groupBy("operation_id")
        .agg(
            (F.count_if("loadable") > 0).alias("in_staging"),
            (F.count("linked") > 0).alias("in_link"),
            (F.count("detailed") > 0).alias("in_details"),
            F.count("staged").alias("staged_rows"),
            F.count("linked").alias("link_rows"),
            F.count("detailed").alias("detail_rows"),
        )
    )


def reconcile_staging_vault(spark: SparkSession, location: str) -> DataFrame:
    """Count operations and their rows, grouped by presence in staging, the link and the details satellite.

    Operations found in only one of the link and the satellite are written to ``dq_incomplete_operations``.
    """
    warehouse = Warehouse.open(spark, location)
    operations = get_operation_presence(
        *map(warehouse.read, (STG_TRANSACTIONS, L_TRANSACTIONS, S_TRANSACTION_DETAILS))
    )
    # Compute both outputs in one pass: incomplete operations keep their ID, and the rest are aggregated.
    incomplete_id = F.expr(
        "IF(in_link <> in_details, operation_id, NULL) AS operation_id"
    )
    sum_exprs = [
        F.sum(column).alias(column) for column in ("operations", *_ROW_COUNT_COLUMNS)
    ]
    grouped = operations.withColumn("operations", F.lit(1)).groupBy(
        *_PRESENCE_COLUMNS, incomplete_id
    )
    counts = materialize(grouped.agg(*sum_exprs)).read()
    warehouse.publish(
        "dq_incomplete_operations",
        counts.filter(F.isnotnull("operation_id")).drop("operations"),
    )
    return counts.groupBy(*_PRESENCE_COLUMNS).agg(*sum_exprs)


def vault_load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count rows inserted into each vault table, and link rows with no details, per load day and source."""
    currencies, history, accounts, links, details = read_tables(
        spark, location, *VAULT_TABLES
    )
    link_metadata = links.select("operation_id", "load_dt", "load_src")
    metric_inputs = {
        "currency_rows": currencies,
        "rate_rows": history,
        "account_rows": accounts,
        "link_rows": links,
        "detail_rows": details,
        "links_without_details": skew_join(
            link_metadata, details, "operation_id", "left_anti"
        ),
    }
    tagged_rows = union_all(
        df.selectExpr("load_dt", "load_src", f"true AS {name}")
        for name, df in metric_inputs.items()
    )
    loads = tagged_rows.groupBy(day_of("load_dt").alias("load_day"), "load_src")
    return loads.agg(*(F.count(name).alias(name) for name in metric_inputs))
