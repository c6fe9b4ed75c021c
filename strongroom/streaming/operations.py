"""Streaming jobs that track open operations and match chargebacks to their payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import (
    day_of,
    elapsed,
    interval_to_microseconds,
    month_of,
    since_epoch,
    interval_to_seconds,
)
from strongroom.model import CHARGEBACK, DECLINED, DONE, TableSpec
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.operators.joins import interval_join
from strongroom.operators.sets import union_all
from strongroom.plans.history import (
    collect_distinct_days,
    find_new_history_rows,
    history_table_spec,
    replace_days,
)
from strongroom.sources.scratch import materialize
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.feeds import read_transaction_stream
from strongroom.streaming.runner import MicroBatch, TriggerConfig, run_stream

OPEN_OPERATIONS = TableSpec(
    "open_operations",
    {
        "operation_id": "uuid",
        "first_dt": "timestamp_ntz",
        "last_dt": "timestamp_ntz",
        "day": "date",
    },
    sliced_by="day",
)

SETTLEMENT_EVENTS = history_table_spec(
    "settlement_events",
    {
        "operation_id": "uuid",
        "status": "string",
        "transaction_dt": "timestamp_ntz",
        "epoch": "bigint",
    },
)

CHARGEBACK_MATCHES = TableSpec(
    "chargeback_matches",
    {
        "operation_id": "uuid",
        "done_dt": "timestamp_ntz",
        "chargeback_dt": "timestamp_ntz",
        "delay_seconds": "bigint",
    },
)


def stream_open_operations(
    spark: SparkSession,
    feed: str,
    warehouse: str | None = None,
    stuck_hours: int = 24,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track operations without a terminal status in ``open_operations``, and return those that are stuck.

    An operation is stuck when its last event is more than ``stuck_hours`` older than the stream's maximum event
    time. A terminal status may arrive before the other events, so the state store also retains closed operations.
    """
    target = Warehouse.target(spark, warehouse)
    table = target.table(OPEN_OPERATIONS)

    def upsert_operations(batch: MicroBatch) -> None:
        result = materialize(
            batch.rows, clock=interval_to_microseconds(since_epoch(F.max("last_dt")))
        )
        max_event_times = {
            result.metrics["clock"],
            table.manifest().notes.get("clock"),
        } - {None}
        updates_df = result.read()
        existing_df = table.read()
        open_df = (
            updates_df.filter("NOT closed")
            .drop("closed")
            .dropna()
            .withColumn("day", day_of("first_dt"))
        )
        stale_df = prefilter_stored_rows(existing_df, updates_df, "operation_id").join(
            updates_df, "operation_id", "left_semi"
        )
        days = collect_distinct_days(stale_df.union(open_df), "day")
        unchanged_df = existing_df.filter(table.in_slices(days)).join(
            updates_df, "operation_id", "left_anti"
        )
        replace_days(
            table,
            unchanged_df.union(open_df),
            days,
            clock=max(max_event_times, default=None),
        )

    # Rows with a null operation_id are kept as one group because they also advance the maximum event time.
    operations = (
        read_transaction_stream(spark, feed, pace)
        .groupBy("operation_id")
        .agg(
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            (F.count_if(F.col("status").isin(DONE, DECLINED, CHARGEBACK)) > 0).alias(
                "closed"
            ),
        )
    )
    run_stream(target, "open_operations", operations, upsert_operations, pace)
    cutoff_us = (table.manifest().notes.get("clock") or 0) - timedelta(
        hours=stuck_hours
    ) // timedelta(microseconds=1)
    return (
        table.read()
        .filter(interval_to_microseconds(since_epoch("last_dt")) < cutoff_us)
        .drop("day")
    )


def match_chargebacks(
    payments: DataFrame, reversals: DataFrame, within_days: int
) -> DataFrame:
    """Join 'done' events in ``payments`` to their chargebacks in ``reversals`` up to ``within_days`` days later."""
    done, chargebacks = (
        events.filter(F.col("status") == status).selectExpr(
            "operation_id", f"transaction_dt AS {status}_dt"
        )
        for events, status in ((payments, DONE), (reversals, CHARGEBACK))
    )
    matches = interval_join(
        done,
        chargebacks,
        "operation_id",
        "done_dt",
        "chargeback_dt",
        timedelta(days=within_days),
    )
    return matches.withColumn(
        "delay_seconds", interval_to_seconds(elapsed("done_dt", "chargeback_dt"))
    )


def find_new_matches(events: Table, epoch: int, within_days: int) -> DataFrame:
    """Return matches involving an event from ``epoch``, the table's latest epoch. Earlier pairs are not rejoined."""
    manifest = events.manifest()
    new_df = events.read(manifest.after(manifest.version - 1)).filter(
        F.col("epoch") == epoch
    )
    if manifest.version == 1:
        return match_chargebacks(new_df, new_df, within_days)
    date_bounds = month_of(F.date_sub(F.min("day"), within_days)), F.date_add(
        F.max("day"), within_days
    )
    in_date_range = F.unix_date("month").between(
        *new_df.agg(*map(F.unix_date, date_bounds)).first()
    )
    history_df = prefilter_stored_rows(
        events.read(manifest).filter(in_date_range & (F.col("epoch") < epoch)),
        new_df,
        "operation_id",
    )
    join_inputs = (new_df, new_df.union(history_df)), (history_df, new_df)
    return union_all(
        match_chargebacks(payments, reversals, within_days)
        for payments, reversals in join_inputs
    )


def stream_chargeback_match(
    spark: SparkSession,
    feed: str,
    warehouse: str | None = None,
    within_days: int = 30,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each chargeback with the payment it reverses to ``chargeback_matches``, and return all matches.

    Both event types are stored in ``settlement_events``, so a match is emitted once both events have arrived,
    regardless of arrival order or lateness.
    """
    target = Warehouse.target(spark, warehouse)
    events = target.table(SETTLEMENT_EVENTS)
    matches = target.table(CHARGEBACK_MATCHES)

    def match_new_events(batch: MicroBatch) -> None:
        new_df = find_new_history_rows(batch.rows, events).withColumn(
            "epoch", F.lit(batch.epoch).cast("bigint")
        )
        batch.append_once(events, new_df)
        batch.append_once(matches, find_new_matches(events, batch.epoch, within_days))

    settlements_df = read_transaction_stream(spark, feed, pace).filter(
        F.col("status").isin(DONE, CHARGEBACK)
    )
    valid_df = settlements_df.select(
        "operation_id", "status", "transaction_dt"
    ).dropna()
    run_stream(target, "chargeback_match", valid_df, match_new_events, pace)
    return matches.read()
