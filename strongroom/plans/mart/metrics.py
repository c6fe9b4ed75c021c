"""The daily mart ``global_metrics``: totals per day and currency, converted at the latest rates.

Every status row with an internal sender is counted once per latest quote for its currency: twice if there are two
quotes, and once at rate 1 if there are none. Rows are aggregated before conversion, which gives exactly the same
results while reducing the join input to one row per day and currency instead of every transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import (
    convert_amount,
    exact_sum,
    rate_or_one,
    safe_divide,
)
from strongroom.functions.times import day_of
from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS, TableSpec
from strongroom.operators.joins import skew_join
from strongroom.operators.skew import with_accurate_size
from strongroom.plans.quotes import RATES, upsert_rates, get_mart_quotes
from strongroom.sources.warehouse import Warehouse, read_table, read_tables

GLOBAL_METRICS = TableSpec(
    "global_metrics",
    {
        "date_update": "date",
        "currency_from": "string",
        "amount_total": "decimal(38,6)",
        "cnt_transactions": "bigint",
        "avg_transactions_per_account": "double",
        "cnt_accounts_make_transactions": "bigint",
    },
    sliced_by="date_update",
)

_MART_INPUT_COLUMNS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "amount",
    "transaction_dt",
)


def day_and_currency() -> list[Column]:
    """Return the mart's grouping keys. ``date_update`` is the transaction date, not the run date."""
    return [
        day_of("transaction_dt").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
    ]


def additive_totals() -> list[Column]:
    """Return the additive aggregates: ``amount_sum`` and the non-null counts ``amounts`` and ``operations``."""
    return [
        exact_sum("amount").alias("amount_sum"),
        F.count("amount").alias("amounts"),
        F.count("operation_id").alias("operations"),
    ]


def convert_to_base_currency(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``amount_total`` and ``cnt_transactions`` to additive totals that each cover one ``currency_from``."""
    conversion_factors = quotes.groupBy(
        F.col("currency_code").alias("currency_from")
    ).agg(
        F.sum(rate_or_one("currency_with_div")).alias("rate_sum"),
        F.count("*").alias("quotes"),
    )
    return totals.join(conversion_factors, "currency_from", "left").withColumns(
        {
            "amount_total": convert_amount("amount_sum", rate_or_one("rate_sum")),
            "cnt_transactions": F.expr("operations * coalesce(quotes, 1)"),
        }
    )


def build_mart_rows(
    totals: DataFrame, quotes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build mart rows from the additive totals and distinct ``senders`` count per day and currency."""
    metric_columns = {
        "avg_transactions_per_account": safe_divide("amount_sum", "amounts"),
        "cnt_accounts_make_transactions": F.col("senders"),
    }
    return (
        convert_to_base_currency(totals, quotes)
        .withColumns(metric_columns)
        .select(*GLOBAL_METRICS.columns, *extra_columns)
    )


def daily_metrics(
    transactions: DataFrame, quotes: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Compute the mart from the given transactions and quotes, appending ``extra_aggregates`` as columns."""
    totals = (
        transactions.filter(has_internal_sender())
        .groupBy(*day_and_currency())
        .agg(
            *additive_totals(),
            F.count_distinct("account_number_from").alias("senders"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
    )
    return build_mart_rows(totals, quotes, *extra_aggregates)


def publish_mart(
    warehouse: Warehouse,
    base: str | None = None,
    view: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Recompute the mart from staging, replacing both its table and its temporary view.

    The catalog ``view`` name is stored in the table manifest, so every later run points it at the latest mart.
    """
    transactions = warehouse.read(STG_TRANSACTIONS)
    rates = warehouse.read(STG_CURRENCIES)
    quotes = get_mart_quotes(
        transactions,
        upsert_rates(rates, warehouse.read(RATES)) if corrected else rates,
        base,
    )
    table = warehouse.table(GLOBAL_METRICS)
    view = view or table.manifest().notes.get("view")
    write_result = table.replace(daily_metrics(transactions, quotes), view=view)
    if view:
        write_result.create_view(view)
    mart = write_result.read().orderBy("date_update", "currency_from")
    mart.createOrReplaceTempView(GLOBAL_METRICS.name)
    return mart


def global_metrics(
    spark: SparkSession,
    location: str,
    base: str | None = None,
    view: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Publish the daily mart and return it sorted by day and currency. On failure the previous mart stays readable.

    ``amount_total`` is in the base currency, which is inferred from the data unless ``base`` is given.
    ``cnt_transactions`` counts status rows, not operations. Despite its name, ``avg_transactions_per_account``
    is the mean unconverted amount per row. ``view`` names a catalog view through which other
    applications, such as a dashboard, read the latest mart. If ``corrected`` is set, the mart uses the rates
    maintained by ``rates_upsert``, one per currency pair and day.
    """
    return publish_mart(Warehouse.open(spark, location), base, view, corrected)


def transaction_data(spark: SparkSession, location: str) -> DataFrame:
    """Return the mart's input rows before conversion: every status row with an internal sender."""
    return (
        read_table(spark, location, STG_TRANSACTIONS)
        .filter(has_internal_sender())
        .select(*_MART_INPUT_COLUMNS)
    )


def converted_transactions(
    spark: SparkSession, location: str, base: str | None = None
) -> DataFrame:
    """Return the mart's input rows, one per transaction and quote, with the rate and the base currency amount."""
    transactions, rates = read_tables(spark, location, STG_TRANSACTIONS, STG_CURRENCIES)
    quotes = with_accurate_size(
        get_mart_quotes(transactions, rates, base).select(
            "currency_code", "currency_with_div"
        )
    )
    rate = rate_or_one("currency_with_div")
    return skew_join(
        transactions.filter(has_internal_sender()).select(*_MART_INPUT_COLUMNS),
        quotes,
        "currency_code",
    ).select(
        *_MART_INPUT_COLUMNS,
        rate.alias("rate"),
        F.isnull("currency_with_div").alias("rate_defaulted"),
        convert_amount("amount", rate).alias("amount_converted"),
    )
