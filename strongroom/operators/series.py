"""Sessionization: group each key's events into sessions separated by gaps of inactivity.

The input has the non-null columns ``key``, ``time`` and ``id``, and ``id`` is unique.

A window partitioned by key would sort a hot key's events in one task. They are range-partitioned instead: each partition
(``lane``) is sorted independently, and one summary row per partition carries sessions across the boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import elapsed, interval_to_microseconds
from strongroom.operators.skew import split_by_hot_keys
from strongroom.sources.scratch import materialize


def sessionize(events_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign events to sessions in time and id order. A gap longer than ``max_gap`` starts a new session.

    Adds ``first_id`` (the session's first event), ``repeat_no`` (the 0-based position in the session) and ``gap_micros``
    (the time since the key's previous event, null for its first).
    """
    initial_state = {
        "events_before": F.lit(0).cast("bigint"),
        "time_before": F.lit(None).cast(events_df.schema["time"].dataType),
        "start_before": F.lit(None),
    }
    regular_df, hot_df = split_by_hot_keys(events_df, ["key"])
    result_df = _number_events(regular_df.withColumns(initial_state), max_gap)
    if hot_df is not None:
        partitioned_df = hot_df.repartitionByRange("key", "time", "id").withColumn(
            "lane", F.spark_partition_id()
        )
        partitioned_df = materialize(partitioned_df).read()
        boundaries_df = _compute_boundary_state(
            _number_events(partitioned_df.withColumns(initial_state), max_gap, "lane"),
            max_gap,
        )
        result_df = result_df.unionByName(
            _number_events(
                partitioned_df.join(boundaries_df, ["key", "lane"]), max_gap, "lane"
            ).drop("lane")
        )
    return result_df.selectExpr(
        *events_df.columns,
        "start.id AS first_id",
        "place - start.place AS repeat_no",
        "gap_micros",
    )


def _number_events(
    events_df: DataFrame, max_gap: timedelta, *partition_columns: str
) -> DataFrame:
    event_window = Window.partitionBy("key", *partition_columns).orderBy("time", "id")
    gap = interval_to_microseconds(
        elapsed(F.coalesce(F.lag("time").over(event_window), "time_before"), "time")
    )
    numbered_df = events_df.withColumns(
        {
            "place": F.col("events_before") + F.row_number().over(event_window),
            "gap_micros": gap,
        }
    )
    session_start = F.when(
        _is_session_start(F.col("gap_micros"), max_gap), F.struct("place", "id")
    )
    return numbered_df.withColumn(
        "start",
        F.coalesce(
            F.last(session_start, ignorenulls=True).over(event_window), "start_before"
        ),
    )


def _compute_boundary_state(numbered_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute the state each partition inherits from earlier ones, given events numbered independently per partition."""
    summary_df = numbered_df.groupBy("key", "lane").agg(
        F.count("*").alias("events"),
        F.min(F.struct("time", "id")).alias("first"),
        F.max("time").alias("last_time"),
        F.max("start").alias("start"),
    )
    partition_window = Window.partitionBy("key").orderBy("lane")
    partition_offset = F.sum("events").over(partition_window) - F.col("events")
    summary_df = summary_df.withColumns(
        {
            "events_before": partition_offset,
            "time_before": F.lag("last_time").over(partition_window),
        }
    )
    has_start = (F.col("start.place") > 1) | _is_session_start(
        interval_to_microseconds(elapsed("time_before", "first.time")), max_gap
    )
    last_start = F.when(
        has_start, F.expr("struct(events_before + start.place AS place, start.id)")
    )
    previous_start = F.last(last_start, ignorenulls=True).over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return summary_df.select(
        "key",
        "lane",
        "events_before",
        "time_before",
        previous_start.alias("start_before"),
    )


def _is_session_start(gap_micros: Column, max_gap: timedelta) -> Column:
    return F.isnull(gap_micros) | (gap_micros > max_gap // timedelta(microseconds=1))
