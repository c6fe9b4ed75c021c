"""Data quality checks for staged transactions, intended to run before the vault and mart loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.money import exact_sum_or_zero
from strongroom.functions.times import elapsed, interval_to_seconds
from strongroom.model import EXTERNAL_ACCOUNT, STG_TRANSACTIONS
from strongroom.operators.groups import with_group_totals
from strongroom.operators.joins import skew_join
from strongroom.operators.sets import union_all
from strongroom.operators.skew import with_accurate_size
from strongroom.sources.warehouse import read_table

_LINK_KEY_COLUMNS = {
    "senders": "account_number_from",
    "receivers": "account_number_to",
    "currencies": "currency_code",
}


def dq_sentinel_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Count rows with sentinel or null accounts and sum the amount excluded from the mart, per batch and currency."""
    count_exprs = [
        F.expr(f"count_if({_LINK_KEY_COLUMNS[side]} {predicate}) AS {kind}_{side}")
        for side in ("senders", "receivers")
        for kind, predicate in (
            ("sentinel", f"= {EXTERNAL_ACCOUNT}"),
            ("null", "IS NULL"),
        )
    ]
    excluded_amount = f"IF(account_number_from <> {EXTERNAL_ACCOUNT}, 0, amount)"
    return (
        read_table(spark, location, STG_TRANSACTIONS)
        .groupBy("batch_no", "currency_code")
        .agg(
            F.count("*").alias("row_count"),
            *count_exprs,
            exact_sum_or_zero(excluded_amount).alias("excluded_amount"),
        )
    )


def dq_link_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find operations with conflicting senders, receivers or currencies, which would violate the link's primary key.

    Null counts as a distinct value. The four distinct counts run only on the few conflicting operations.
    """
    transactions = read_table(spark, location, STG_TRANSACTIONS).filter(
        F.isnotnull("operation_id")
    )
    variants = transactions.select(
        "operation_id",
        F.struct(*_LINK_KEY_COLUMNS.values()).alias("variant"),
        "batch_no",
    )
    with_bounds = with_group_totals(
        variants,
        "operation_id",
        {(): {"least": F.min("variant"), "greatest": F.max("variant")}},
    )
    return (
        with_bounds.filter(F.col("least") != F.col("greatest"))
        .groupBy("operation_id")
        .agg(
            F.count_distinct("variant").alias("variants"),
            *(
                F.count_distinct(F.struct(f"variant.{column}")).alias(name)
                for name, column in _LINK_KEY_COLUMNS.items()
            ),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
        )
    )


def dq_batch_order(spark: SparkSession, location: str) -> DataFrame:
    """Return each batch's event time range and count of late-arriving rows.

    A row is late if it is older than the watermark, the maximum event time of all earlier batches.
    """
    event_times = read_table(spark, location, STG_TRANSACTIONS).select(
        "batch_no", "transaction_dt"
    )
    max_times = event_times.groupBy("batch_no").agg(
        F.max("transaction_dt").alias("last_dt")
    )
    # The unpartitioned window is safe because it holds only one row per batch.
    earlier_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = with_accurate_size(
        max_times.select(
            "batch_no", F.max("last_dt").over(earlier_batches).alias("mark")
        )
    )
    batch_stats = (
        skew_join(event_times, watermarks, "batch_no")
        .groupBy("batch_no", "mark")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("transaction_dt")).alias("undated_rows"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            F.count_if(F.col("transaction_dt") < F.col("mark")).alias("late_rows"),
        )
    )
    max_delay = F.when(
        F.col("late_rows") > 0, interval_to_seconds(elapsed("first_dt", "mark"))
    )
    return batch_stats.withColumn("max_delay_seconds", max_delay).drop("mark")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and the count of its most frequent value.

    Each column is scanned and aggregated separately in its native type, so the total I/O is one full table scan.
    """
    return union_all(
        df.groupBy(F.col(column).alias("value"))
        .count()
        .selectExpr(
            f"'{column}' AS column_name",
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "count(value) AS distinct_values",
            "coalesce(max(count) FILTER (WHERE value IS NOT NULL), 0) AS top_value_rows",
        )
        for column in df.columns
    )


def staging_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of staged transactions for nulls, cardinality and skew."""
    return profile_columns(read_table(spark, location, STG_TRANSACTIONS))
