"""Unions and full outer joins of multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the null-safe full outer join of DataFrames that have one row per key and share only the key columns."""
    unioned_df = union_all(dfs)
    agg_exprs = [
        F.max(column).alias(column)
        for column in unioned_df.columns
        if column not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*agg_exprs)
