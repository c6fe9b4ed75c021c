"""Reconciliation of the mart's totals with completed payments.

The mart overstates payment volume because it counts every status event of an operation, including duplicates,
once per latest quote. This module splits the total into those components, which sum to it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import convert_amount, exact_sum, rate_or_one
from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS, TRANSACTION_FIELDS
from strongroom.operators.sets import full_outer_join_all
from strongroom.plans.quotes import get_mart_quotes
from strongroom.plans.reports import get_payments
from strongroom.sources.warehouse import read_tables


def mart_breakdown(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    """Split each currency's mart total into completed payments, other events, duplicate rows and duplicate quotes.

    The first three components are converted at the maximum of the currency's latest quotes, or at 1 if it has none.
    """
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    datasets = {
        "all_rows": transactions,
        "distinct_rows": transactions.select(*TRANSACTION_FIELDS).distinct(),
        "paid": get_payments(transactions),
    }
    totals = [
        df.filter(has_internal_sender())
        .groupBy("currency_code")
        .agg(exact_sum("amount").alias(name))
        for name, df in datasets.items()
    ]
    rate_factors = (
        get_mart_quotes(transactions, rates, base)
        .groupBy("currency_code")
        .agg(
            F.max("currency_with_div").alias("rate"),
            F.sum(rate_or_one("currency_with_div")).alias("rate_sum"),
        )
    )
    raw_total, distinct_total, paid_total = map(F.col, datasets)
    rate = rate_or_one("rate")
    mart_total = convert_amount(raw_total, rate_or_one("rate_sum"))
    joined = (
        full_outer_join_all(totals, ["currency_code"])
        .fillna(0)
        .join(rate_factors, "currency_code", "left")
    )
    return joined.select(
        F.col("currency_code").alias("currency_from"),
        mart_total.alias("amount_total"),
        convert_amount(paid_total, rate).alias("completed_payments"),
        convert_amount(distinct_total - paid_total, rate).alias("other_reports"),
        convert_amount(raw_total - distinct_total, rate).alias("repeated_rows"),
        (mart_total - convert_amount(raw_total, rate)).alias("repeated_quotes"),
    )
