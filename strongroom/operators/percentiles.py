"""Exact percentiles without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RADIX_BITS = 21
"""Splits a 64-bit value into three radix digits, limiting each window and join key to about four million rows."""


def exact_percentiles(
    df: DataFrame, group_column: str, value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the value at ascending rank ``ceil(n * percent / 100)`` for each group and percent.

    Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This uses radix selection
    instead: it counts values by their leading bits and repeatedly narrows to the bucket containing the target rank.
    Null is a valid group; ``value_column`` must be a bigint without nulls. The input is scanned once per digit.

    Returns:
        The columns ``group_column``, ``row_count``, ``percent`` and ``value_column``, under the given names.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError("percents must lie in 1..100")
    candidates_df = (
        _counts(df, group_column, value_column, 2 * RADIX_BITS)
        .withColumn("row_count", F.sum("n").over(Window.partitionBy("_group")))
        .withColumn("percent", F.explode(F.lit(sorted(set(percents)))))
        .withColumn("position", F.expr("(row_count * percent + 99) div 100"))
    )
    for shift in (RADIX_BITS, 0):
        child_counts_df = _counts(df, group_column, value_column, shift).withColumn(
            "parent", F.shiftright("bucket", RADIX_BITS)
        )
        candidates_df = child_counts_df.join(
            _narrow_to_target_buckets(candidates_df), ["_group", "parent"]
        )
    return _narrow_to_target_buckets(candidates_df).select(
        "_group.*", "row_count", "percent", F.col("parent").alias(value_column)
    )


def _counts(
    df: DataFrame, group_column: str, value_column: str, shift: int
) -> DataFrame:
    buckets = df.groupBy(
        F.struct(group_column).alias("_group"),
        F.shiftright(value_column, shift).alias("bucket"),
    )
    return buckets.agg(F.count("*").alias("n"))


def _narrow_to_target_buckets(candidates_df: DataFrame) -> DataFrame:
    """Keep the bucket containing each target rank, and make ``position`` relative to the start of that bucket."""
    bucket_offset = F.sum("n").over(
        Window.partitionBy("_group", "percent").orderBy("bucket")
    ) - F.col("n")
    target_buckets_df = candidates_df.withColumn(
        "position", F.col("position") - bucket_offset
    ).filter("position BETWEEN 1 AND n")
    return target_buckets_df.select(
        "_group", "row_count", "percent", F.col("bucket").alias("parent"), "position"
    )
