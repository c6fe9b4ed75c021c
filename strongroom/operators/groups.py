"""Skew-aware group aggregates, added as columns to each row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.joins import skew_join
from strongroom.operators.skew import with_accurate_size, split_by_hot_keys


def with_group_totals(
    df: DataFrame,
    key: str,
    aggregations: Mapping[tuple[str, ...], Mapping[str, Column]],
) -> DataFrame:
    """Add aggregates over the rows with the same ``key``, or over subgroups of them. Grouping is null-safe.

    Regular keys are shuffled once, and all windows reuse that partitioning. A window would send a hot key to a
    single task, so hot keys are aggregated instead and the results are joined back to their rows.

    Args:
        aggregations: maps each tuple of additional grouping columns, which may be empty, to its named aggregates.
    """
    regular_df, hot_df = split_by_hot_keys(df, [key])
    result = regular_df.repartition(key)
    for subgroup_cols, aggregates in aggregations.items():
        # Put the hash first so that the sort compares integers instead of full keys.
        group = Window.partitionBy(F.xxhash64(key), key, *subgroup_cols)
        result = result.withColumns(
            {name: aggregate.over(group) for name, aggregate in aggregates.items()}
        )
    if hot_df is None:
        return result

    joined = hot_df
    for subgroup_cols, aggregates in aggregations.items():
        group = F.struct(key, *subgroup_cols).alias("_group")
        aggregated = hot_df.groupBy(group).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        joined = skew_join(
            joined.select("*", group),
            with_accurate_size(aggregated),
            "_group",
            "left",
            hot_df.select(group),
        )
        joined = joined.drop("_group")
    return result.unionByName(joined)
