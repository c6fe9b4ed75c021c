"""Status transition and settlement latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import elapsed, interval_to_microseconds
from strongroom.model import DONE, QUEUED, STG_TRANSACTIONS
from strongroom.operators.percentiles import exact_percentiles
from strongroom.operators.sequences import with_next_state
from strongroom.plans.reports import get_status_events
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import read_table

_LATENCY_PERCENTS = {
    "p50_micros": 50,
    "p95_micros": 95,
    "p99_micros": 99,
    "max_micros": 100,
}


def status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and mean duration in seconds of each status transition.

    An operation's first status counts as a transition from null, and its last as a transition to null.
    """
    transition_stats = (
        with_next_state(
            get_status_events(read_table(spark, location, STG_TRANSACTIONS))
        )
        .groupBy("state", "next_state")
        .agg(
            F.count("*").alias("moves"),
            (F.avg(interval_to_microseconds(elapsed("time", "next_time"))) / 1e6).alias(
                "seconds"
            ),
        )
    )
    # The number of operations that start in a status equals its outgoing minus its incoming transitions.
    stacked = transition_stats.selectExpr(
        "stack(3, state, next_state, moves, seconds, NULL, state, moves, NULL, NULL, next_state, -moves, NULL)"
        " AS (from_status, to_status, moves, seconds)"
    )
    return (
        stacked.groupBy("from_status", "to_status")
        .agg(F.sum("moves").alias("transitions"), F.max("seconds").alias("avg_seconds"))
        .filter("transitions > 0")
    )


def compute_latencies(transactions: DataFrame) -> DataFrame:
    """Return each operation's ``transaction_type`` and latency (``micros``) from first queued to first done event.

    Operations that lack either event or have a negative latency are excluded.
    """
    queued_at, done_at = (
        F.min(F.when(F.col("status") == status, F.col("transaction_dt")))
        for status in (QUEUED, DONE)
    )
    return (
        transactions.filter(F.isnotnull("operation_id"))
        .groupBy("operation_id")
        .agg(
            F.min("transaction_type").alias("transaction_type"),
            interval_to_microseconds(elapsed(queued_at, done_at)).alias("micros"),
        )
        .filter("micros >= 0")
        .drop("operation_id")
    )


def settlement_latency(spark: SparkSession, location: str) -> DataFrame:
    """Return the exact p50, p95, p99 and maximum queued-to-done latency per transaction type."""
    latencies = materialize(
        compute_latencies(read_table(spark, location, STG_TRANSACTIONS))
    ).read()
    percentiles = exact_percentiles(
        latencies, "transaction_type", "micros", list(_LATENCY_PERCENTS.values())
    )
    return percentiles.groupBy(
        "transaction_type", F.col("row_count").alias("operations")
    ).agg(
        *(
            F.expr(f"max(micros) FILTER (WHERE percent = {pct}) AS {name}")
            for name, pct in _LATENCY_PERCENTS.items()
        )
    )
