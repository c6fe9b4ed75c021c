"""Warehouse maintenance: create a warehouse, list its tables, run queries and compact a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.sets import union_all
from strongroom.plans.mart.live import publish_live_mart
from strongroom.plans.mart.metrics import GLOBAL_METRICS
from strongroom.sources.warehouse import Warehouse

__all__ = [
    "compact_table",
    "create_live_mart",
    "create_warehouse",
    "list_tables",
    "run_sql",
]


def create_warehouse(
    spark: SparkSession, location: str, exports: str | None = None
) -> DataFrame:
    """Create a warehouse with the two staging and five vault tables, and return their row counts.

    Each table starts empty, or from its ``<table>.parquet`` in the ``exports`` directory, which is read in place.
    """
    Warehouse.create(spark, location, exports)
    return list_tables(spark, location)


def create_live_mart(spark: SparkSession, location: str) -> DataFrame:
    """Publish ``global_metrics`` as a view that stays up to date across sessions, and return its current rows."""
    warehouse = Warehouse.open(spark, location)
    publish_live_mart(warehouse)
    return warehouse.read(GLOBAL_METRICS.name)


def list_tables(spark: SparkSession, location: str) -> DataFrame:
    """Return the name and row count of every table in a warehouse."""
    warehouse = Warehouse.open(spark, location)
    return union_all(map(warehouse.row_count, warehouse.table_names())).orderBy(
        "table_name"
    )


def run_sql(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Register the warehouse tables as views under their own names and run a Spark SQL query."""
    Warehouse.open(spark, location).create_views()
    return spark.sql(statement)


def compact_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Compact a table's small files so that scans open fewer files, and return its row count."""
    warehouse = Warehouse.open(spark, location)
    warehouse.table(name).compact()
    return warehouse.row_count(name)
