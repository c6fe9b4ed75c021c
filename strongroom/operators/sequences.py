"""Ordered state histories: the state transitions and state periods of each key.

The input has the non-null columns ``key``, ``state`` and ``time``; duplicate entries count once.
Entries are ordered by time, with ties broken by descending state.

A window partitioned by key would sort a hot key's whole history in one task. Hot keys are partitioned by
minute instead: each minute is sorted independently, and one summary row per minute links adjacent partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import since_epoch, interval_to_units
from strongroom.operators.skew import split_by_hot_keys

Numbering = Callable[[DataFrame], DataFrame]
"""Adds a 1-based ``position``, ``previous_state``, ``next_state`` and ``next_time`` to each entry."""


def with_next_state(entries: DataFrame) -> DataFrame:
    """Deduplicate the entries and add ``next_state`` and ``next_time``, which are null for a key's last entry."""

    def build_transitions(df: DataFrame, number_entries: Numbering) -> DataFrame:
        deduplicated_df = number_entries(df).filter(
            "NOT (state <=> next_state AND time <=> next_time)"
        )
        return deduplicated_df.select("key", "state", "time", "next_state", "next_time")

    return _apply_with_skew_split(entries, build_transitions)


def build_state_periods(entries: DataFrame) -> DataFrame:
    """Return one row per run of equal states: ``key``, 1-based ``position``, ``state``, ``time`` and ``next_time``."""

    def collapse_runs(df: DataFrame, number_entries: Numbering) -> DataFrame:
        run_starts_df = (
            number_entries(df)
            .filter("NOT state <=> previous_state")
            .select("key", "state", "time")
        )
        return number_entries(run_starts_df).select(
            "key", "position", "state", "time", "next_time"
        )

    return _apply_with_skew_split(entries, collapse_runs)


def _apply_with_skew_split(
    entries: DataFrame, transform: Callable[[DataFrame, Numbering], DataFrame]
) -> DataFrame:
    regular_df, hot_df = split_by_hot_keys(entries, ["key"])
    result_df = transform(regular_df, _number_in_single_window)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(transform(hot_df.distinct(), _number_by_minute))
    )


def _number_in_single_window(entries: DataFrame, *within: str) -> DataFrame:
    entry_window = Window.partitionBy("key", *within).orderBy("time", F.desc("state"))
    return entries.withColumns(
        {
            "position": F.row_number().over(entry_window).cast("bigint"),
            "previous_state": F.lag("state").over(entry_window),
            "next_state": F.lead("state").over(entry_window),
            "next_time": F.lead("time").over(entry_window),
        }
    )


def _number_by_minute(entries: DataFrame) -> DataFrame:
    numbered_df = _number_in_single_window(
        entries.withColumn("minute", interval_to_units(since_epoch("time"), 60)),
        "minute",
    )
    summary_df = numbered_df.groupBy("key", "minute").agg(
        F.count("*").alias("entries"),
        F.min("time").alias("first_time"),
        F.min_by("state", "position").alias("first_state"),
        F.max_by("state", "position").alias("last_state"),
    )
    minute_window = Window.partitionBy("key").orderBy("minute")
    boundaries_df = summary_df.select(
        "key",
        "minute",
        (F.sum("entries").over(minute_window) - F.col("entries")).alias(
            "entries_before"
        ),
        F.lag("last_state").over(minute_window).alias("state_before"),
        F.lead("first_state").over(minute_window).alias("state_after"),
        F.lead("first_time").over(minute_window).alias("time_after"),
    )
    return numbered_df.join(boundaries_df, ["key", "minute"]).selectExpr(
        "key",
        "state",
        "time",
        "entries_before + position AS position",
        "coalesce(previous_state, state_before) AS previous_state",
        "coalesce(next_state, state_after) AS next_state",
        "coalesce(next_time, time_after) AS next_time",
    )
