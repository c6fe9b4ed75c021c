"""Queries on staged exchange rates, shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.model import BASE_COUNTRY, QUOTE_KEY, STG_CURRENCIES, TableSpec
from strongroom.operators.sets import full_outer_join_all

_QUOTE_COLUMNS = {
    column: STG_CURRENCIES.columns[column]
    for column in (*QUOTE_KEY, "currency_with_div")
}

RATES = TableSpec(
    "rates", {**_QUOTE_COLUMNS, "staged_rate": _QUOTE_COLUMNS["currency_with_div"]}
)
"""One rate per currency pair and day after corrections, plus the staged rate at the time the row was written."""


def latest_quote_date(rates: DataFrame) -> Column:
    """Return the latest quote date across all currency pairs as a scalar subquery."""
    return rates.select(F.max("date_update")).scalar()


def find_base_currency(
    transactions: DataFrame, rates: DataFrame, country: str = BASE_COUNTRY
) -> DataFrame:
    """Return the most frequent quoted ``currency_code`` in ``country`` and its ``count``.

    Ties resolve to the smallest code. Rows are aggregated before the join, so neither currency skew nor a long
    rate history slows it down.
    """
    currency_counts = (
        transactions.filter(F.col("country") == country)
        .groupBy("currency_code")
        .count()
    )
    quoted_counts = currency_counts.join(
        rates.select("currency_code").distinct(), "currency_code", "left_semi"
    )
    return quoted_counts.orderBy(F.desc("count"), "currency_code").limit(1)


def get_latest_quotes(rates: DataFrame, base: Column | str) -> DataFrame:
    """Return all quotes to ``base`` on the latest date in ``rates``, including duplicates and null rates."""
    return rates.filter(
        (F.col("date_update") == latest_quote_date(rates))
        & (F.col("currency_code_with") == base)
    )


def get_mart_quotes(
    transactions: DataFrame, rates: DataFrame, base: str | None = None
) -> DataFrame:
    """Return the quotes the mart uses for currency conversion. If omitted, ``base`` is inferred from the data."""
    if base is None:
        return get_latest_quotes(
            rates,
            find_base_currency(transactions, rates).select("currency_code").scalar(),
        )
    return get_latest_quotes(rates, base)


def get_max_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the maximum ``rate`` per ordered currency pair and day, ignoring quotes with a null key or rate."""
    non_null_rates = rates.dropna(subset=[*QUOTE_KEY, "currency_with_div"])
    return non_null_rates.groupBy(*QUOTE_KEY).agg(
        F.max("currency_with_div").alias("rate")
    )


def upsert_rates(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert the ``staged`` rates into the ``existing`` rows of :data:`RATES` and return the result.

    New or changed staged quotes take precedence. An unchanged staged quote doesn't overwrite a correction.
    """
    joined = full_outer_join_all([existing, get_max_daily_rates(staged)], QUOTE_KEY)
    return joined.selectExpr(
        *QUOTE_KEY,
        "IF(rate IS NULL OR rate = staged_rate, currency_with_div, rate) AS currency_with_div",
        "coalesce(rate, staged_rate) AS staged_rate",
    )
