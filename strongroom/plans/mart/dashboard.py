"""Dashboard metrics for the mart: period totals, trends, and counts for every combination of filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import coalesce_zero, safe_divide
from strongroom.functions.times import month_of
from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS
from strongroom.operators.distincts import distinct_cube, in_subset
from strongroom.operators.sets import full_outer_join_all
from strongroom.plans.mart.metrics import (
    additive_totals,
    daily_metrics,
    convert_to_base_currency,
)
from strongroom.plans.quotes import get_mart_quotes
from strongroom.sources.warehouse import read_table, read_tables

# Indexed by the grouping id of a cube over month and currency.
_TOTAL_LEVELS = ["month_currency", "month", "currency", "all"]

_FILTERS = {
    "by_country": "country",
    "by_type": "transaction_type",
    "by_status": "status",
}


def dashboard_period_totals(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    """Return mart totals and exact distinct sender counts by month and currency, by month, by currency and overall."""
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    dimensions = ["month_start", "currency_from"]
    filtered = transactions.filter(has_internal_sender()).withColumns(
        {
            "month_start": month_of("transaction_dt"),
            "currency_from": F.col("currency_code"),
        }
    )
    level = F.get(F.lit(_TOTAL_LEVELS), F.grouping_id().cast("int")).alias(
        "total_level"
    )

    monthly_totals = convert_to_base_currency(
        filtered.groupBy(*dimensions).agg(*additive_totals()),
        get_mart_quotes(transactions, rates, base),
    )
    totals = monthly_totals.cube(*dimensions).agg(
        level,
        F.sum("amount_total").alias("amount_total"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
    )
    senders = filtered.select(*dimensions, "account_number_from").distinct()
    sender_counts = senders.cube(*dimensions).agg(
        level, F.count_distinct("account_number_from").alias("cnt_accounts")
    )
    return full_outer_join_all([totals, sender_counts], ["total_level", *dimensions])


def dashboard_daily_trend(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    """Return each currency's daily, previous-day, rolling 7-day and month-to-date totals, and its share of the day."""
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    mart = daily_metrics(transactions, get_mart_quotes(transactions, rates, base))
    epoch_day = F.unix_date("date_update")
    total = F.sum("amount_total")
    currency_window = Window.partitionBy("currency_from").orderBy(epoch_day)
    month_window = Window.partitionBy("currency_from", month_of("date_update")).orderBy(
        epoch_day
    )
    return (
        mart.select("date_update", "currency_from", "amount_total")
        .dropna()
        .select(
            "*",
            total.over(currency_window.rangeBetween(-1, -1)).alias(
                "previous_day_total"
            ),
            total.over(currency_window.rangeBetween(-6, 0)).alias("total_7d"),
            total.over(month_window).alias("month_to_date"),
            safe_divide(
                "amount_total", total.over(Window.partitionBy("date_update"))
            ).alias("share_of_day"),
        )
    )


def dashboard_country_type(spark: SparkSession, location: str) -> DataFrame:
    """Return exact distinct operation and sender counts for every combination of country, type and status filters."""
    transactions = read_table(spark, location, STG_TRANSACTIONS).filter(
        has_internal_sender()
    )
    dimensions = list(_FILTERS.values())
    cubes = [
        distinct_cube(transactions, dimensions, id_column).withColumnRenamed(
            "members", metric_name
        )
        for id_column, metric_name in (
            ("operation_id", "operations"),
            ("account_number_from", "senders"),
        )
    ]
    return full_outer_join_all(cubes, ["subset", *dimensions]).select(
        *(in_subset(position).alias(flag) for position, flag in enumerate(_FILTERS)),
        *dimensions,
        coalesce_zero("operations").alias("operations"),
        "senders",
    )
