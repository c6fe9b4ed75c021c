"""Variants of the daily mart: converted at daily rates, limited to completed payments, or built from the vault alone.

Unlike ``global_metrics``, they use one rate per currency, so duplicate quotes do not cause double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import (
    convert_amount,
    exact_sum,
    rate_or_one,
    safe_divide,
    unit_rate,
)
from strongroom.functions.times import day_of, month_of
from strongroom.model import (
    USD_CURRENCY_CODE,
    H_CURRENCY,
    L_TRANSACTIONS,
    S_CURRENCY_HISTORY,
    S_TRANSACTION_DETAILS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
)
from strongroom.operators.joins import as_of_join, skew_join
from strongroom.plans.mart.metrics import additive_totals, day_and_currency
from strongroom.plans.quotes import (
    get_max_daily_rates,
    latest_quote_date,
    get_latest_quotes,
)
from strongroom.plans.reports import get_payments
from strongroom.plans.vault.deltas import resolve_stored_quotes
from strongroom.plans.vault.hubs import build_currency_hub
from strongroom.sources.warehouse import read_tables


def convert_at_daily_rates(
    transactions: DataFrame, rates: DataFrame, base: str
) -> DataFrame:
    """Return additive totals per day and currency with the effective ``rate``, ``rate_date`` and ``amount_total``."""
    totals = (
        transactions.filter(has_internal_sender())
        .groupBy(*day_and_currency())
        .agg(*additive_totals())
    )
    quotes = get_max_daily_rates(rates.filter(F.col("currency_code_with") == base))
    rate_history = quotes.withColumnRenamed("currency_code", "currency_from")
    is_base = F.col("currency_from") == base
    rate = F.when(is_base, unit_rate()).otherwise(F.col("rate"))
    return as_of_join(
        totals, rate_history, "currency_from", "date_update", "rate"
    ).withColumns(
        {
            "rate_date": F.when(is_base, F.col("date_update")).otherwise(
                F.col("since")
            ),
            "rate": rate,
            "amount_total": convert_amount("amount_sum", rate),
        }
    )


def global_metrics_daily_rates(
    spark: SparkSession, location: str, base: str = USD_CURRENCY_CODE
) -> DataFrame:
    """Convert each day's total at that day's effective rate, so later quotes never change an earlier day.

    The effective rate is the latest one quoted on or before the day. If there is none, the total is null.
    """
    daily_totals = convert_at_daily_rates(
        *read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES), base
    )
    return daily_totals.selectExpr(
        "date_update",
        "currency_from",
        "rate_date",
        "rate",
        "amount_total",
        "operations AS cnt_transactions",
    )


def mart_revaluation(
    spark: SparkSession, location: str, base: str = USD_CURRENCY_CODE
) -> DataFrame:
    """Return the difference between the total at the latest rate and at daily rates, per month and currency.

    Only days with an effective rate can be compared. ``uncompared_amount`` is the unconverted sum of all others, and
    undated rows are grouped under a null month. The latest rate is the highest latest quote, or 1 if there is none.
    """
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    monthly_totals = (
        convert_at_daily_rates(transactions, rates, base)
        .dropna(subset=["amount_sum"])
        .groupBy(month_of("date_update").alias("month_start"), "currency_from")
        .agg(
            F.expr(
                "sum(amount_sum) FILTER (WHERE rate_date IS NOT NULL) AS amount_sum"
            ),
            F.expr(
                "sum(amount_total) FILTER (WHERE rate_date IS NOT NULL) AS at_daily_rates"
            ),
            F.expr("sum(IF(rate_date IS NULL, amount_sum, 0)) AS uncompared_amount"),
        )
    )
    return _convert_at_max_rate(
        monthly_totals, get_latest_quotes(rates, base)
    ).selectExpr(
        "month_start",
        "currency_from",
        "at_daily_rates",
        "amount_total AS at_latest_rate",
        "amount_total - at_daily_rates AS revaluation",
        "uncompared_amount",
    )


def global_metrics_completed(
    spark: SparkSession, location: str, base: str = USD_CURRENCY_CODE
) -> DataFrame:
    """Compute the mart counting each completed payment once, with averages per sending account."""
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    totals = (
        get_payments(transactions)
        .filter(has_internal_sender())
        .groupBy(*day_and_currency())
        .agg(
            exact_sum("amount").alias("amount_sum"),
            F.count("*").alias("cnt_payments"),
            F.count_distinct("account_number_from").alias("cnt_accounts"),
        )
    )
    return _convert_at_max_rate(totals, get_latest_quotes(rates, base)).select(
        "date_update",
        "currency_from",
        "amount_total",
        "cnt_payments",
        "cnt_accounts",
        safe_divide("amount_total", "cnt_accounts").alias("amount_per_account"),
        safe_divide("cnt_payments", "cnt_accounts").alias("payments_per_account"),
    )


def vault_global_metrics(
    spark: SparkSession, location: str, base: str = USD_CURRENCY_CODE
) -> DataFrame:
    """Compute the daily mart from the vault alone, for use when staging data is no longer retained.

    Each detail row counts once per link row of its operation. Both sides are pre-aggregated before the join, so
    the pairs are counted without a many-to-many row explosion.
    """
    links, details, currencies, rate_history = read_tables(
        spark,
        location,
        L_TRANSACTIONS,
        S_TRANSACTION_DETAILS,
        H_CURRENCY,
        S_CURRENCY_HISTORY,
    )
    link_counts = links.groupBy(
        "operation_id", "h_currency_pk", "h_account_from_pk"
    ).agg(F.count("*").alias("links"))
    detail_totals = details.groupBy(
        "operation_id", day_of("transaction_dt").alias("date_update")
    ).agg(*additive_totals())
    joined = skew_join(link_counts, detail_totals, "operation_id", "inner", links)
    totals = (
        build_currency_hub(currencies)
        .resolve(joined, "h_currency_pk", "currency_from", links)
        .groupBy("date_update", "currency_from")
        .agg(
            *(
                F.sum(F.col(column) * F.col("links")).alias(column)
                for column in ("amount_sum", "amounts", "operations")
            ),
            F.count_distinct("h_account_from_pk").alias(
                "cnt_accounts_make_transactions"
            ),
        )
    )
    latest_rates = rate_history.filter(
        F.col("date_update") == latest_quote_date(rate_history)
    )
    quotes = resolve_stored_quotes(latest_rates, currencies).filter(
        F.col("currency_code_with") == base
    )
    return _convert_at_max_rate(totals, quotes).select(
        "date_update",
        "currency_from",
        "amount_total",
        F.col("operations").alias("cnt_transactions"),
        safe_divide("amount_sum", "amounts").alias("avg_transactions_per_account"),
        "cnt_accounts_make_transactions",
    )


def _convert_at_max_rate(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    max_rates = quotes.groupBy(F.col("currency_code").alias("currency_from")).agg(
        F.max("currency_with_div").alias("rate")
    )
    totals_with_rates = totals.join(max_rates, "currency_from", "left")
    return totals_with_rates.withColumn(
        "amount_total", convert_amount("amount_sum", rate_or_one("rate"))
    )
