"""Size estimation and hot-key detection, used by the other operators to choose an execution plan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.sources.scratch import materialize

NUM_HASH_SLOTS = 1 << 16
"""Keys are counted by hash slot, so the size of the counts is bounded regardless of key cardinality."""

MIN_PAIRS_PER_TASK = 100_000
"""A key that produces fewer join output rows than this is never worth salting."""

CELLS_PER_TASK = 8
"""Salt grid cells are assigned to tasks by hash. Using several cells per task evens out the load."""

HotSlotsProvider = Callable[[], Mapping[int, int]]
"""Returns the number of salt buckets for each hot slot of one key."""


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, derived from file sizes. Doesn't trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast_threshold(df: DataFrame, parts: int = 1) -> bool:
    """Whether each of ``parts`` equal parts is estimated to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_size(df) <= threshold * parts


def with_accurate_size(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it already fits the broadcast threshold.

    The optimizer assumes a filter or an aggregate is about as large as its input. Materializing the result
    shows whether it can be broadcast, which may avoid shuffling the large side of a join.
    """
    return df if fits_broadcast_threshold(df) else materialize(df).read()


@dataclass(frozen=True)
class HotKeys:
    """The hash slots of ``keys`` with too many rows for one task, and the number of salt buckets (lanes) for each."""

    keys: Sequence[str]
    lanes_by_slot: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.lanes_by_slot)

    def is_hot(self) -> Column:
        """Return whether the row's key hashes to a hot slot."""
        return F.expr(
            f"{_hash_slot_sql(self.keys)} IN ({', '.join(map(str, self.lanes_by_slot))})"
        )

    def lanes(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if it isn't hot."""
        map_entries = ", ".join(
            f"{slot}, {salt_count}" for slot, salt_count in self.lanes_by_slot.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({map_entries})[{_hash_slot_sql(self.keys)}]")
        ).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by counting rows per hash slot, in one scan of the key columns that shuffles only the counts.

    A slot is hot when it holds more than half of an average shuffle partition, and over eight times an
    average slot. Null is treated like any other key. An input small enough for one task has no hot keys.
    """
    return HotKeys(keys, KeyCounts(df, keys).of(*keys)())


class KeyCounts:
    """Lazily computed hot slots for several keys of one DataFrame. All keys are counted in one scan on first use."""

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._keys = list(map(tuple, keys))
        self._lock = Lock()
        self._lanes: list[dict[int, int]] = []

    def of(self, *key_columns: str) -> HotSlotsProvider:
        """Return the hot-slot provider for one key. A join only calls it if it needs to shuffle."""

        def get_salt_counts() -> Mapping[int, int]:
            with self._lock:
                self._lanes = self._lanes or self._count()
            return self._lanes[self._keys.index(key_columns)]

        return get_salt_counts

    def _count(self) -> list[dict[int, int]]:
        if fits_broadcast_threshold(self._rows):
            return [{} for _ in self._keys]
        slots = self._rows.selectExpr(
            f"posexplode(array({', '.join(map(_hash_slot_sql, self._keys))})) AS (key, slot)"
        )
        key_indices, slots, row_counts = (
            column.to_numpy()
            for column in slots.groupBy("key", "slot").count().toArrow().columns
        )
        salt_counts = np.ceil(
            row_counts
            / max(row_counts.sum() / len(self._keys) / _max_salt_buckets(self._rows), 1)
        ).astype(int)
        return [
            _salt_counts_by_hot_slot(
                slots[key_indices == i], salt_counts[key_indices == i]
            )
            for i in range(len(self._keys))
        ]


def find_hot_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Return the hot keys and their salt bucket counts for each side of a many-to-many join.

    Skew is measured by join output rows, since small inputs can have a huge cross product. Each hot slot gets a
    two-dimensional salt grid proportional to the row counts of the two sides, which minimizes replication.
    """
    tagged_keys_df = left.selectExpr(*keys, "1D AS one", "0D AS other").union(
        right.selectExpr(*keys, "0D", "1D")
    )
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.sum("one").alias("one"), F.sum("other").alias("other")
    )
    cost_sql = "(one + 1) * (other + 1)"
    slot_stats_df = key_counts_df.groupBy(F.expr(_hash_slot_sql(keys))).agg(
        F.expr(f"sum({cost_sql})"),
        F.expr(f"max_by((one + 1) / (other + 1), {cost_sql})"),
    )
    slots, costs, size_ratios = (
        column.to_numpy() for column in slot_stats_df.toArrow().columns
    )
    tasks_per_slot = costs / max(
        costs.sum() / _max_salt_buckets(left), MIN_PAIRS_PER_TASK
    )
    grid_cells = np.where(
        tasks_per_slot > 1, np.ceil(tasks_per_slot * CELLS_PER_TASK), 1
    )
    grid_rows = np.clip(np.round(np.sqrt(grid_cells * size_ratios)), 1, grid_cells)
    return tuple(
        HotKeys(keys, _salt_counts_by_hot_slot(slots, salt_counts.astype(int)))
        for salt_counts in (grid_rows, np.ceil(grid_cells / grid_rows))
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows. The latter is ``None`` if no key is hot."""
    hot_keys = find_hot_keys(df, keys)
    return (
        (df.filter(~hot_keys.is_hot()), df.filter(hot_keys.is_hot()))
        if hot_keys
        else (df, None)
    )


def _max_salt_buckets(df: DataFrame) -> int:
    return min(2 * shuffle_partitions(df), NUM_HASH_SLOTS // 8)


def _salt_counts_by_hot_slot(
    slots: np.ndarray, salt_counts: np.ndarray
) -> dict[int, int]:
    return dict(
        zip(slots[salt_counts > 1].tolist(), salt_counts[salt_counts > 1].tolist())
    )


def _hash_slot_sql(keys: Sequence[str]) -> str:
    return f"CAST(xxhash64({', '.join(keys)}) & {NUM_HASH_SLOTS - 1} AS int)"
