"""Completed payments and their aggregates. A payment is an operation's last delivered 'done' row."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender, is_internal_account
from strongroom.functions.money import exact_sum, safe_divide
from strongroom.functions.times import day_of, month_of
from strongroom.model import STG_GATEWAY_TRANSACTIONS, STG_TRANSACTIONS
from strongroom.operators.series import sessionize
from strongroom.operators.sets import union_all
from strongroom.plans.reports import get_payments, get_payments_with_chargebacks
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse, read_table, read_tables

_REQUIRED_BOOKING_COLUMNS = ["amount", "currency_code", "transaction_dt"]


def completed_payments(spark: SparkSession, location: str) -> DataFrame:
    """Write ``completed_payments``: one row per completed operation, with a chargeback flag."""
    warehouse = Warehouse.open(spark, location)
    completed_df = get_payments_with_chargebacks(
        warehouse.read(STG_TRANSACTIONS)
    ).select(
        "operation_id",
        "account_number_from",
        "account_number_to",
        "currency_code",
        "amount",
        "transaction_dt",
        "batch_no",
        "charged_back",
    )
    return warehouse.publish("completed_payments", completed_df)


def top_senders(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the top senders by total amount per month and currency; ties go to the smaller account number.

    Spark applies the rank limit in each task before the shuffle, so a dominant currency isn't sorted in a single task.
    """
    sent_df = (
        get_payments(read_table(spark, location, STG_TRANSACTIONS))
        .filter(has_internal_sender())
        .dropna(subset=_REQUIRED_BOOKING_COLUMNS)
    )
    totals_df = sent_df.groupBy(
        month_of("transaction_dt").alias("month_start"),
        "currency_code",
        F.col("account_number_from").alias("account"),
    ).agg(exact_sum("amount").alias("amount_sum"), F.count("*").alias("payments"))
    rank_window = Window.partitionBy("month_start", "currency_code").orderBy(
        F.desc("amount_sum"), "account"
    )
    ranked_df = totals_df.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top)
    return ranked_df.select(
        "month_start", "currency_code", "rank_no", "account", "amount_sum", "payments"
    )


def account_daily_balance(spark: SparkSession, location: str) -> DataFrame:
    """Compute inflow, outflow and running balance per account and currency, for each day with payments.

    Payments are aggregated by day first, so even the busiest account has one row per day in its window.
    """
    payments_df = get_payments(read_table(spark, location, STG_TRANSACTIONS)).dropna(
        subset=_REQUIRED_BOOKING_COLUMNS
    )
    payment_legs = F.expr(
        "stack(2, account_number_to, amount, 0L, account_number_from, 0L, amount)"
    )
    entries_df = payments_df.select(
        payment_legs.alias("account", "inflow", "outflow"),
        "currency_code",
        day_of("transaction_dt").alias("balance_day"),
    )
    daily_totals_df = (
        entries_df.filter(is_internal_account("account"))
        .groupBy("account", "currency_code", "balance_day")
        .agg(exact_sum("inflow").alias("inflow"), exact_sum("outflow").alias("outflow"))
    )
    running_window = Window.partitionBy("account", "currency_code").orderBy(
        "balance_day"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_totals_df.withColumn(
        "balance", F.sum(F.col("inflow") - F.col("outflow")).over(running_window)
    )


def chargeback_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of completed payments that were charged back, per receiving account and payment month."""
    payments_df = get_payments_with_chargebacks(
        read_table(spark, location, STG_TRANSACTIONS)
    )
    return (
        payments_df.filter(
            is_internal_account("account_number_to") & F.isnotnull("transaction_dt")
        )
        .groupBy(
            F.col("account_number_to").alias("account"),
            month_of("transaction_dt").alias("month_start"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if("charged_back").alias("chargebacks"),
        )
        .withColumn("chargeback_rate", safe_divide("chargebacks", "payments"))
    )


def duplicate_payments(
    spark: SparkSession, location: str, minutes: int = 10
) -> DataFrame:
    """Find suspected double charges: payments with the same accounts, currency and amount as a recent payment.

    Combines staging with the gateway feed and considers only positive payments between internal accounts. Each duplicate
    occurs at most ``minutes`` after the previous match and references the first payment of its session.
    """
    match_columns = (
        "account_number_from",
        "account_number_to",
        "currency_code",
        "amount",
    )
    payments_df = get_payments(
        union_all(
            read_tables(spark, location, STG_TRANSACTIONS, STG_GATEWAY_TRANSACTIONS)
        )
    ).dropna()
    eligible_df = payments_df.filter(
        has_internal_sender()
        & is_internal_account("account_number_to")
        & (F.col("amount") > 0)
    )
    events_df = eligible_df.select(
        F.struct(*match_columns), "transaction_dt", "operation_id"
    ).toDF("key", "time", "id")
    return (
        sessionize(materialize(events_df).read(), timedelta(minutes=minutes))
        .filter("repeat_no > 0")
        .selectExpr(
            "id AS operation_id",
            "key.*",
            "time AS transaction_dt",
            "first_id AS first_operation_id",
            "repeat_no",
            "gap_micros",
        )
    )
