"""Staging tables partitioned by day and sorted by time, so that a daily run reads only the days it needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.money import exact_sum
from strongroom.functions.times import day_of
from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS, TableSpec
from strongroom.operators.sets import union_all
from strongroom.plans.arrivals import iter_batch_increments
from strongroom.sources.warehouse import Warehouse

TRANSACTIONS_BY_DAY = TableSpec(
    "stg_transactions_by_day",
    {**STG_TRANSACTIONS.columns, "stored_day": "date"},
    sliced_by="batch_no",
    partitioned_by="stored_day",
    sorted_by="transaction_dt",
)

CURRENCIES_BY_DAY = TableSpec(
    "stg_currencies_by_day",
    {**STG_CURRENCIES.columns, "stored_day": "date"},
    partitioned_by="stored_day",
)


def read_days(
    warehouse: Warehouse, spec: TableSpec, start_date: date, end_date: date
) -> DataFrame:
    """Read an inclusive date range from either day-partitioned table, pruning all other partitions."""
    return warehouse.read(spec).filter(
        F.col("stored_day").between(start_date, end_date)
    )


def staging_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Refresh ``stg_transactions_by_day`` and ``stg_currencies_by_day``, and return a summary per table and day.

    A batch adds files only to the partitions it touches, and nothing else is rewritten. Late-arriving rows go to the
    partition of their event date, and undated rows to the null partition. ``rows_added`` counts the rows of the
    latest batch.
    """
    warehouse = Warehouse.open(spark, location)
    transactions, quotes = (
        warehouse.table(spec).pinned()
        for spec in (TRANSACTIONS_BY_DAY, CURRENCIES_BY_DAY)
    )
    for increment in iter_batch_increments(
        warehouse.table(STG_TRANSACTIONS), transactions
    ):
        # Range-partition by time. Salt by input partition and operation to spread rows with equal or null timestamps.
        df = increment.rows.withColumn(
            "lane", F.hash(F.spark_partition_id(), "operation_id")
        )
        df = df.repartitionByRange("transaction_dt", "lane").drop("lane")
        dated_df = df.withColumn("stored_day", day_of("transaction_dt"))
        transactions.replace_slices(
            dated_df, increment.batch_numbers, **increment.notes
        )

    rates = warehouse.table(STG_CURRENCIES).pinned()
    if quotes.manifest().notes.get("staged") != (version := rates.manifest().version):
        dated_df = rates.read().withColumn("stored_day", F.col("date_update"))
        quotes.replace(dated_df.hint("rebalance", "stored_day"), staged=version)
    return _summarise_days(transactions.read(), quotes.read())


def _summarise_days(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    batch_stats = transactions.groupBy("stored_day", "batch_no").agg(
        F.count("*").alias("rows"),
        exact_sum("amount").alias("amounts"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )
    is_latest_batch = (
        F.col("batch_no") == transactions.select(F.max("batch_no")).scalar()
    )
    transaction_stats = batch_stats.withColumn(
        "added", F.when(is_latest_batch, F.col("rows")).otherwise(0)
    )
    transaction_stats = transaction_stats.groupBy(
        F.lit(STG_TRANSACTIONS.name).alias("table_name"), "stored_day"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("amounts").cast("decimal(38,6)").alias("value_sum"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("added").alias("rows_added"),
    )
    rate_stats = quotes.groupBy(
        F.lit(STG_CURRENCIES.name).alias("table_name"), "stored_day"
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("currency_with_div").cast("decimal(38,6)").alias("value_sum"),
    )
    return union_all([transaction_stats, rate_stats])
