"""Skew-resistant joins: equi-joins, lookups, as-of joins and interval joins."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import (
    elapsed,
    interval_to_microseconds,
    since_epoch,
    interval_to_units,
)
from strongroom.operators.skew import (
    HotSlotsProvider,
    HotKeys,
    find_hot_keys,
    find_hot_pairs,
    fits_broadcast_threshold,
    shuffle_partitions,
)

_FILTERING_JOIN_TYPES = ("left_semi", "left_anti")
_SALTABLE_JOIN_TYPES = ("inner", "left", *_FILTERING_JOIN_TYPES)

HotKeySource = DataFrame | HotSlotsProvider | None


def skew_join(
    df: DataFrame,
    other_df: DataFrame,
    on: str,
    how: str = "left",
    keys_like: HotKeySource = None,
) -> DataFrame:
    """Equi-join ``df``, which may be skewed, with ``other_df``, which has few rows per key.

    Semi and anti joins accept any ``other_df``, since they only need its distinct keys.

    ``other_df`` is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled, hot keys are
    salted, and their matching rows are replicated to every salt bucket. Adaptive query execution (AQE) isn't
    enough here: it doesn't split a skewed join whose other side comes directly from an aggregate.

    Args:
        keys_like: a cheaper source of the ``on`` column with about the same distribution as ``df``, or its
            hot-slot provider. It only affects the plan, not the result.
    """
    if how in _FILTERING_JOIN_TYPES:
        other_df = other_df.select(on)
    return prepare_skew_join(df, other_df, on, how, keys_like)(other_df)


def prepare_skew_join(
    df: DataFrame,
    size_reference_df: DataFrame,
    on: str,
    how: str,
    keys_like: HotKeySource = None,
    broadcast: bool = True,
) -> Callable[[DataFrame], DataFrame]:
    """Plan a :func:`skew_join` once, for reuse with any right side no larger than ``size_reference_df``.

    Args:
        broadcast: whether to broadcast right sides that fit the threshold. Each broadcast goes through the driver.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    use_broadcast = broadcast and fits_broadcast_threshold(size_reference_df)
    fits_in_memory = use_broadcast or fits_broadcast_threshold(
        size_reference_df, parts=shuffle_partitions(df)
    )
    hot_keys = (
        None
        if use_broadcast
        else _resolve_hot_keys(df if keys_like is None else keys_like, on)
    )

    def join(other_df: DataFrame) -> DataFrame:
        require_same_type(df, other_df, on)
        if use_broadcast:
            return df.join(F.broadcast(other_df), on, how)
        left = df
        right = other_df.distinct() if how in _FILTERING_JOIN_TYPES else other_df
        join_keys = [on]
        if hot_keys:
            left, right = _salt_and_replicate(left, right, hot_keys, "_lane")
            join_keys.append("_lane")
        return left.join(
            right.hint("shuffle_hash") if fits_in_memory else right, join_keys, how
        ).drop("_lane")

    return join


def _resolve_hot_keys(source: DataFrame | HotSlotsProvider, on: str) -> HotKeys:
    return (
        find_hot_keys(source, [on])
        if isinstance(source, DataFrame)
        else HotKeys([on], source())
    )


def many_to_many_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner equi-join on keys that may have many rows on both sides, salting hot keys to spread them across tasks."""
    for key in on:
        require_same_type(left, right, key)
    left_hot_keys, right_hot_keys = find_hot_pairs(left, right, on)
    salt_columns = []
    if left_hot_keys:
        left, right = _salt_and_replicate(left, right, left_hot_keys, "_row")
        salt_columns.append("_row")
    if right_hot_keys:
        right, left = _salt_and_replicate(right, left, right_hot_keys, "_column")
        salt_columns.append("_column")
    if salt_columns:
        # Force the shuffle: based on input size alone, a broadcast or AQE coalescing would undo the salting.
        left, right = (
            side.repartition(shuffle_partitions(side), *on, *salt_columns).hint("merge")
            for side in (left, right)
        )
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def require_same_type(left: DataFrame, right: DataFrame, key: str) -> None:
    """Raise ``TypeError`` if the type of ``key`` differs between the sides, as equal values would hash differently."""
    if len(types := {dict(side.dtypes)[key] for side in (left, right)}) > 1:
        raise TypeError(f"{key} must have one type on both sides, not {sorted(types)}")


def _salt_and_replicate(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed_df`` row to one salt bucket of its key, and replicate each ``other_df`` row to all of them."""
    # Hashing keeps the salt stable across task retries, and the partition id spreads out identical rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *skewed_df.columns), hot_keys.lanes())
    return skewed_df.withColumn(salt_column, salt), other_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), hot_keys.lanes() - 1))
    )


def lookup_join(
    df: DataFrame,
    key_column: str,
    lookup_df: DataFrame,
    output_column: str,
    keys_like: HotKeySource = None,
) -> DataFrame:
    """Add ``output_column`` by looking up ``key_column`` in ``lookup_df``. Unmatched rows get null.

    ``lookup_df`` has two columns: the key, then its value. See :func:`skew_join` for ``keys_like``.
    """
    return skew_join(
        df, lookup_df.toDF(key_column, output_column), key_column, "left", keys_like
    )


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    key_column: str,
    date_column: str,
    value_column: str,
) -> DataFrame:
    """Add the latest ``value_column`` set on or before each row's date, with its effective date as ``since``.

    Both sides must have at most one row per key and day, so a key's window is bounded by the number of days and no
    row matches more than one change. ``changes_df`` must not contain nulls.
    """
    packed_changes_df = changes_df.select(
        key_column,
        date_column,
        F.struct(F.col(date_column).alias("since"), value_column).alias("_change"),
    )
    running_window = (
        Window.partitionBy(key_column)
        .orderBy(F.asc_nulls_first(date_column), F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline_df = df.unionByName(packed_changes_df, allowMissingColumns=True)
    forward_filled_df = timeline_df.withColumn(
        "_in_force", F.last("_change", ignorenulls=True).over(running_window)
    )
    return forward_filled_df.filter(F.isnull("_change")).select(
        *df.columns, "_in_force.*"
    )


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key_column: str,
    start_column: str,
    end_column: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join on ``key_column`` where ``later_df[end_column]`` is 0 to ``max_gap`` after ``earlier_df[start_column]``.

    Timestamps are grouped into bins of width ``max_gap``, so a row is only compared with rows in its own bin and
    one adjacent bin. Keys that produce very many pairs in a bin are salted on both sides.
    """
    bin_seconds = max(max_gap.total_seconds(), 1)
    end_bin = interval_to_units(since_epoch(end_column), bin_seconds)
    earlier_df = earlier_df.withColumn(
        "_period", interval_to_units(since_epoch(start_column), bin_seconds)
    )
    later_df = later_df.withColumn("_period", F.explode(F.array(end_bin - 1, end_bin)))
    is_in_range = interval_to_microseconds(elapsed(start_column, end_column)).between(
        0, max_gap // timedelta(microseconds=1)
    )
    return (
        many_to_many_join(earlier_df, later_df, key_column, "_period")
        .filter(is_in_range)
        .drop("_period")
    )
