"""Exact distinct counts over overlapping groups, without replicating each row into every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.skew import split_by_hot_keys


def in_subset(position: int) -> Column:
    """Return whether the dimension at ``position`` is set in a row's ``subset`` bitmask."""
    return F.expr(f"getbit(subset, {position}) = 1")


def distinct_cube(
    df: DataFrame, dimensions: Sequence[str], member_col: str
) -> DataFrame:
    """Count the distinct non-null values of ``member_col`` per group, for every grouping set of the dimensions.

    ``cube`` with a distinct count shuffles every row once per grouping set. This shuffles the rows once, to
    find each member's pattern: the set of dimension values it occurs with. Members with the same pattern
    belong to the same groups, so only the patterns are expanded. Hot members are not collected into one task;
    each is treated as its own pattern and kept as separate rows.

    Returns:
        ``subset`` (see :func:`in_subset`), the dimensions (null if not in the grouping set) and the count ``members``.
    """
    regular_df, hot_df = split_by_hot_keys(
        df.select(member_col, *dimensions).filter(F.isnotnull(member_col)), [member_col]
    )
    pattern = F.sort_array(F.collect_set(F.struct(*dimensions)))
    pattern_counts = (
        regular_df.repartition(member_col)
        .groupBy(member_col)
        .agg(pattern.alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    cells = pattern_counts.withColumn("id", F.sha2(F.to_json("pattern"), 256)).select(
        "id", "count", F.inline("pattern")
    )
    if hot_df is not None:
        cells = cells.union(
            hot_df.distinct().selectExpr(
                f"concat('member ', {member_col})", "1L", *dimensions
            )
        )

    masked_dimensions = [
        F.when(in_subset(position), F.col(name)).alias(name)
        for position, name in enumerate(dimensions)
    ]
    subsets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    groups = (
        cells.withColumn("subset", subsets)
        .select("id", "count", "subset", *masked_dimensions)
        .distinct()
    )
    return groups.groupBy("subset", *dimensions).agg(F.sum("count").alias("members"))


def rolling_distinct_count(
    df: DataFrame,
    group_col: str,
    date_col: str,
    member_col: str,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Count distinct members per group and active date over the last ``n`` days, for each ``n`` in ``window_sizes``.

    Each active day counts its member until the window expires or the member is active again, whichever comes first.
    The count is therefore a running sum of +1 and -1 deltas. Window partitions hold at most one row per calendar day.

    Returns:
        The group and date columns, ``last_<n>`` per window size, and ``newcomers``, the count of first-time members.
    """
    member_window = Window.partitionBy(group_col, member_col).orderBy(date_col)
    active_days = (
        df.select(group_col, member_col, date_col)
        .distinct()
        .withColumns(
            {
                "is_first": F.isnull(F.lag(date_col).over(member_window)),
                "next_day": F.lead(date_col).over(member_window),
            }
        )
    )
    # A span of 0 represents the active day itself.
    events = active_days.withColumn("span", F.explode(F.lit([0, *window_sizes])))
    deltas = events.groupBy(
        group_col, F.least(F.date_add(date_col, "span"), "next_day").alias(date_col)
    ).agg(
        F.expr("count_if(span = 0) AS entered"),
        F.expr("count_if(span = 0 AND is_first) AS newcomers"),
        *(F.expr(f"count_if(span = {days}) AS left_{days}") for days in window_sizes),
    )
    running_window = Window.partitionBy(group_col).orderBy(date_col)
    counts = {
        f"last_{days}": F.sum(F.col("entered") - F.col(f"left_{days}")).over(
            running_window
        )
        for days in window_sizes
    }
    return (
        deltas.withColumns(counts)
        .filter("entered > 0")
        .select(group_col, date_col, *counts, "newcomers")
    )
