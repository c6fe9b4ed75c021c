"""Active sender counts and cohort retention. Transactions of any status are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import safe_divide
from strongroom.functions.times import day_of, week_of
from strongroom.model import STG_TRANSACTIONS
from strongroom.operators.distincts import rolling_distinct_count
from strongroom.sources.warehouse import read_table


def select_sender_activity(transactions_df: DataFrame) -> DataFrame:
    """Select ``account``, ``currency_code`` and ``activity_day`` for internal senders, dropping rows where any is null."""
    sent_df = transactions_df.filter(has_internal_sender()).dropna(
        subset=["currency_code", "transaction_dt"]
    )
    account = F.col("account_number_from")
    day = day_of("transaction_dt")
    return sent_df.select(
        account.alias("account"), "currency_code", day.alias("activity_day")
    )


def rolling_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Count exact distinct senders per currency and day over trailing 1, 7 and 30 days, plus first-time senders."""
    activity_df = select_sender_activity(read_table(spark, location, STG_TRANSACTIONS))
    window_sizes = (1, 7, 30)
    return rolling_distinct_count(
        activity_df, "currency_code", "activity_day", "account", window_sizes
    ).selectExpr(
        "activity_day",
        "currency_code",
        *(f"last_{days} AS active_{days}d" for days in window_sizes),
        "newcomers AS new_accounts",
    )


def account_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by each account's first week as a sender.

    Rows are deduplicated by account and week first, so both windows hold one row per week.
    """
    sent_df = read_table(spark, location, STG_TRANSACTIONS).filter(
        has_internal_sender() & F.isnotnull("transaction_dt")
    )
    account_weeks_df = sent_df.select(
        "account_number_from", week_of("transaction_dt").alias("week")
    ).distinct()
    active_counts_df = (
        account_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("account_number_from"))
        )
        .groupBy(
            "cohort_week",
            F.expr("CAST(datediff(week, cohort_week) div 7 AS int) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_accounts"))
    )
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohorts_df = active_counts_df.withColumn(
        "cohort_accounts",
        F.max("active_accounts").over(Window.partitionBy("cohort_week")),
    )
    retention = safe_divide("active_accounts", "cohort_accounts").alias("retention")
    return cohorts_df.select(
        "cohort_week", "weeks_since", "cohort_accounts", "active_accounts", retention
    )
