"""Base currency inference and exchange rates to the base currency."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model import USD_CURRENCY_CODE, STG_CURRENCIES, STG_TRANSACTIONS
from strongroom.plans.quotes import (
    find_base_currency,
    get_max_daily_rates,
    get_mart_quotes,
)
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import read_table, read_tables


def base_currency(spark: SparkSession, location: str) -> DataFrame:
    """Return the code the mart treats as USD: the most frequent quoted currency in 'usa' rows, or no row if none."""
    base = find_base_currency(
        *read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    )
    return base.withColumnRenamed("count", "usa_rows")


def latest_rates(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    """Return the mart's conversion quotes: those to the base currency on the latest date across all rates."""
    quotes = get_mart_quotes(
        *read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES), base
    )
    return quotes.select(
        "currency_code", "currency_code_with", "currency_with_div", "date_update"
    )


def chained_rates(rates: DataFrame, base: str) -> DataFrame:
    """Return the minimum ``hops`` to ``base`` per day and currency, and the highest ``rate`` among those paths.

    Runs a breadth-first search from the base currency over all days at once. Each iteration extends only the paths
    found by the previous one and keeps one path per day and currency, which avoids enumerating all paths.
    """
    valid_rates = get_max_daily_rates(rates).filter(
        (F.col("rate") > 0) & (F.col("currency_code") != base)
    )
    quotes = valid_rates.selectExpr(
        "date_update",
        "currency_code",
        "currency_code_with AS via",
        "CAST(rate AS double) AS quote",
    )
    direct_paths = quotes.filter(F.col("via") == base).selectExpr(
        "date_update", "currency_code", "1 AS hops", "quote AS rate"
    )
    visited = materialize(direct_paths)
    for hops in count(1):
        known_paths = visited.read()
        frontier = known_paths.filter(F.col("hops") == hops).withColumnRenamed(
            "currency_code", "via"
        )
        extended_paths = quotes.join(frontier, ["date_update", "via"]).selectExpr(
            "date_update", "currency_code", "hops + 1 AS hops", "quote * rate AS rate"
        )
        grouped_paths = known_paths.union(extended_paths).groupBy(
            "date_update", "currency_code"
        )
        shortest_paths = materialize(
            grouped_paths.agg(
                F.min("hops").alias("hops"),
                F.expr("min_by(rate, (hops, -rate)) AS rate"),
            )
        )
        if shortest_paths.row_count == visited.row_count:
            return known_paths
        visited = shortest_paths


def cross_rates(
    spark: SparkSession, location: str, base: str = USD_CURRENCY_CODE
) -> DataFrame:
    """Return a daily rate to ``base`` for every currency convertible directly or through that day's other quotes."""
    return chained_rates(read_table(spark, location, STG_CURRENCIES), base)
