"""Streaming aggregations that maintain the daily mart and the hourly traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import exact_sum_or_zero, safe_divide
from strongroom.functions.times import day_of
from strongroom.model import DECLINED, USD_CURRENCY_CODE, DONE, TableSpec
from strongroom.operators.increments import find_new_rows
from strongroom.plans.history import (
    collect_distinct_days,
    history_table_spec,
    filter_by_days,
    replace_days,
    with_day_and_month,
)
from strongroom.plans.mart.metrics import (
    GLOBAL_METRICS,
    additive_totals,
    build_mart_rows,
)
from strongroom.plans.quotes import get_latest_quotes
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.feeds import read_static_rates, read_transaction_stream
from strongroom.streaming.runner import MicroBatch, TriggerConfig, run_stream

LIVE_MART = TableSpec(
    "global_metrics_live", GLOBAL_METRICS.columns, sliced_by="date_update"
)

SENDER_DAYS = history_table_spec(
    "sender_days",
    {
        "currency_code": "string",
        "account_number_from": "bigint",
        "amount_sum": "decimal(38,0)",
        "amounts": "bigint",
        "operations": "bigint",
    },
)

HOURLY_STATUS = TableSpec(
    "hourly_status",
    {
        "hour_start": "timestamp_ntz",
        "currency_code": "string",
        "row_count": "bigint",
        "done_rows": "bigint",
        "declined_rows": "bigint",
        "done_amount": "decimal(38,0)",
        "decline_share": "double",
        "day": "date",
    },
    sliced_by="day",
)


def stream_global_metrics(
    spark: SparkSession,
    feed: str,
    warehouse: str | None = None,
    base: str = USD_CURRENCY_CODE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the daily mart in ``global_metrics_live``, including late data, and return it.

    Exact distinct sender counts are not additive, so each micro-batch appends its totals per day, currency
    and sender to ``sender_days``. The affected days are then re-aggregated and overwritten in the mart.
    Exchange rates are read when the stream starts, and each day keeps the rates used in its last update.
    """
    target = Warehouse.target(spark, warehouse)
    history = target.table(SENDER_DAYS)
    mart = target.table(LIVE_MART)
    quotes = get_latest_quotes(read_static_rates(spark, feed), base)

    def refresh_affected_days(batch: MicroBatch) -> None:
        by_sender = with_day_and_month(batch.rows).groupBy(
            "month", "day", "currency_code", "account_number_from"
        )
        result = history.write(by_sender.agg(*additive_totals()))
        batch.append_once(history, result)
        days = collect_distinct_days(result.read(), "day")
        totals = (
            filter_by_days(history.read(), days)
            .groupBy(
                F.col("day").alias("date_update"),
                F.col("currency_code").alias("currency_from"),
            )
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("amount_sum", "amounts", "operations")
                ),
                F.count_distinct("account_number_from").alias("senders"),
            )
        )
        replace_days(mart, build_mart_rows(totals, quotes), days)

    internal_df = read_transaction_stream(spark, feed, pace).filter(
        has_internal_sender()
    )
    input_df = internal_df.select(
        "operation_id",
        "account_number_from",
        "currency_code",
        "amount",
        "transaction_dt",
    )
    run_stream(target, "global_metrics", input_df, refresh_affected_days, pace)
    return mart.read()


def aggregate_hourly_metrics(transactions: DataFrame) -> DataFrame:
    """Compute row counts, completed amount and decline rate per hour and currency, for streaming or batch input."""
    done = F.col("done_rows")
    declined = F.col("declined_rows")
    hourly_df = transactions.groupBy(
        F.window("transaction_dt", "1 hour"), "currency_code"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("status") == DONE).alias("done_rows"),
        F.count_if(F.col("status") == DECLINED).alias("declined_rows"),
        exact_sum_or_zero(f"IF(status = '{DONE}', amount, 0)").alias("done_amount"),
    )
    start = F.col("window.start")
    derived_cols = {
        "hour_start": start,
        "decline_share": safe_divide(declined, done + declined),
        "day": day_of(start),
    }
    return hourly_df.withColumns(derived_cols).select(*HOURLY_STATUS.columns)


def stream_hourly_status(
    spark: SparkSession,
    feed: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert row counts, completed amount and decline rate per hour and currency into ``hourly_status``.

    The state is one small row per hour and currency. Late rows are counted in their event-time window.
    """
    target = Warehouse.target(spark, warehouse)
    table = target.table(HOURLY_STATUS)

    def upsert_hours(batch: MicroBatch) -> None:
        updates_df = materialize(batch.rows).read()
        days = collect_distinct_days(updates_df, "day")
        unchanged_df = find_new_rows(
            table.read().filter(table.in_slices(days)),
            updates_df,
            ["hour_start", "currency_code"],
        )
        replace_days(table, unchanged_df.unionByName(updates_df), days)

    run_stream(
        target,
        "hourly_status",
        aggregate_hourly_metrics(read_transaction_stream(spark, feed, pace)),
        upsert_hours,
        pace,
    )
    return table.read().drop("day")
