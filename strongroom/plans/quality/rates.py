"""Data quality checks for staged exchange rates and their impact on the mart."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import exact_sum
from strongroom.model import (
    USD_CURRENCY_CODE,
    QUOTE_KEY,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
)
from strongroom.plans.quotes import get_max_daily_rates, latest_quote_date
from strongroom.sources.warehouse import read_table, read_tables


def dq_rate_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find date ranges with no positive quote, between each pair's first positive quote and the latest rate date."""
    rates = read_table(spark, location, STG_CURRENCIES)
    pair_columns = ["currency_code", "currency_code_with"]
    next_quote_date = F.lead("date_update").over(
        Window.partitionBy(*pair_columns).orderBy("date_update")
    )
    positive_quotes = (
        get_max_daily_rates(rates)
        .filter("rate > 0")
        .withColumn("next_quote", next_quote_date)
    )
    gap_end = F.coalesce(F.date_sub("next_quote", 1), latest_quote_date(rates))
    return positive_quotes.select(
        *pair_columns,
        F.date_add("date_update", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "date_update").alias("missing_days"),
        F.isnull("next_quote").alias("still_open"),
    ).filter("missing_days > 0")


def dq_rate_reciprocity(
    spark: SparkSession, location: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find likely typos: days when a rate times its reverse rate differs from 1 by more than ``tolerance``."""
    quotes = read_table(spark, location, STG_CURRENCIES).dropna(subset=list(QUOTE_KEY))
    pair_columns = ["currency_code", "currency_code_with"]
    return (
        quotes.groupBy(
            "date_update",
            F.least(*pair_columns).alias("code_a"),
            F.greatest(*pair_columns).alias("code_b"),
        )
        .agg(
            F.expr(
                "max(currency_with_div) FILTER (WHERE currency_code < currency_code_with) AS rate_ab"
            ),
            F.expr(
                "max(currency_with_div) FILTER (WHERE currency_code > currency_code_with) AS rate_ba"
            ),
        )
        .withColumn("round_trip", F.col("rate_ab") * F.col("rate_ba"))
        .filter(F.abs(F.col("round_trip") - 1) > tolerance)
    )


def dq_unpriced_volume(
    spark: SparkSession, location: str, base: str = USD_CURRENCY_CODE
) -> DataFrame:
    """Return row counts and total amounts for currencies with no current quote, which the mart converts at rate 1."""
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    volumes = (
        transactions.filter(has_internal_sender())
        .groupBy("currency_code")
        .agg(F.count("*").alias("row_count"), exact_sum("amount").alias("amount_sum"))
    )
    last_quotes = (
        rates.filter(
            (F.col("currency_code_with") == base) & F.isnotnull("currency_with_div")
        )
        .groupBy("currency_code")
        .agg(F.max("date_update").alias("last_quote_date"))
    )
    is_priced = (F.col("currency_code") == base) | (
        F.col("last_quote_date") == latest_quote_date(rates)
    )
    return volumes.join(last_quotes, "currency_code", "left").filter(
        ~is_priced.eqNullSafe(True)
    )
