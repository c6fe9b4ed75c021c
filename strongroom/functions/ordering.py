"""Select the top-ranked row per group using an aggregate.

Map-side partial aggregation means that even a skewed key with a third of all rows shuffles only one
candidate per task. All sort keys order nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.times import since_epoch

SortKey = tuple[Column, Column]


def smallest(column: str) -> SortKey:
    """Return an ascending sort key. Strings are compared by code point."""
    return F.isnull(column), F.col(column)


def desc_integer(column: str) -> SortKey:
    """Return a descending sort key for an integer column. Bitwise NOT reverses the order without overflow."""
    return F.isnull(column), F.bitwise_not(column)


def desc_timestamp(column: str) -> SortKey:
    """Return a descending sort key for a timestamp column."""
    return F.isnull(column), F.negative(since_epoch(column))


def first_row_by(columns: Sequence[str], *sort_keys: SortKey) -> Column:
    """Aggregate to a struct of ``columns`` from the first row in sort order. Later sort keys break ties."""
    return F.min_by(
        F.struct(*columns),
        F.struct(*(part for sort_key in sort_keys for part in sort_key)),
    )
