"""Incremental loads: find the incoming rows that a table doesn't contain yet. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.groups import with_group_totals
from strongroom.operators.joins import require_same_type, skew_join
from strongroom.operators.sets import union_all
from strongroom.operators.skew import (
    HotSlotsProvider,
    estimated_size,
    fits_broadcast_threshold,
)

FILTER_WORDS = 1 << 22
"""Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. Enough for about 10^8 keys."""

MAX_FILTERED_BYTES = 4 << 30
"""Maximum size of the incoming keys in bytes. Anything larger would saturate the Bloom filter."""


def pack_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the ``keys`` columns into the struct ``_key``, which serves as a null-safe join key."""
    non_key_columns = [column for column in df.columns if column not in keys]
    return df.selectExpr(f"struct({', '.join(keys)}) AS _key", *non_key_columns)


def prefilter_stored_rows(
    stored_df: DataFrame, incoming_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a superset of the ``stored_df`` rows whose ``join_key`` occurs in ``incoming_df``.

    When a small batch is compared with a large table, a Bloom filter of the incoming keys drops most unmatched rows
    during the scan, so they aren't shuffled. Spark doesn't inject runtime filters for anti-joins or aggregates.
    """
    require_same_type(stored_df, incoming_df, join_key)
    keys = incoming_df.select(join_key)
    if fits_broadcast_threshold(stored_df) or estimated_size(keys) > min(
        estimated_size(stored_df) // 4, MAX_FILTERED_BYTES
    ):
        return stored_df
    # The low bits of a key's hash select a word, and the high bits select three bit positions in that word.
    word_index = f"xxhash64({join_key}) & {FILTER_WORDS - 1}"
    bit_mask = " | ".join(
        f"shiftleft(1L, CAST(xxhash64({join_key}) >> {shift} & 63 AS int))"
        for shift in (40, 46, 52)
    )
    bloom_df = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return stored_df.join(
        F.broadcast(bloom_df),
        F.expr(f"({word_index}) = _word AND (_bits | {bit_mask}) = _bits"),
        "left_semi",
    )


def find_new_rows(
    df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    keys_like: DataFrame | None = None,
    counted: HotSlotsProvider | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the distinct rows whose ``keys`` don't occur in ``stored_df``.

    Only the key columns of ``stored_df`` are read. Without hot keys each side is shuffled once, since the
    join leaves duplicates in the same partition.

    Args:
        keys_like: a cheaper source of the same keys as in ``df``.
        counted: the hot-slot provider for those keys, if their counts are shared with other joins.
        aggregates: columns excluded from the deduplication key, each with the aggregate that merges its values.
    """
    incoming_df = pack_keys(df, keys)
    incoming_keys = incoming_df if keys_like is None else pack_keys(keys_like, keys)
    stored_keys = prefilter_stored_rows(
        pack_keys(stored_df.selectExpr(*keys), keys), incoming_keys, "_key"
    )
    non_key_columns = incoming_df.columns[1:]
    dedup_columns = [column for column in non_key_columns if column not in aggregates]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return (
            input_df.groupBy("_key", *dedup_columns).agg(*agg_exprs)
            if agg_exprs
            else input_df.distinct()
        )

    if dedup_columns:
        new_df = deduplicate(
            skew_join(
                incoming_df, stored_keys, "_key", "left_anti", counted or incoming_keys
            )
        )
    else:
        # Deduplicating first leaves one row per key, so the join isn't skewed.
        new_df = deduplicate(incoming_df).join(
            (
                stored_keys
                if fits_broadcast_threshold(stored_keys)
                else stored_keys.distinct()
            ),
            "_key",
            "left_anti",
        )
    return new_df.selectExpr("_key.*", *non_key_columns)


def find_earliest_new_rows(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str], turn: str
) -> DataFrame:
    """For each key missing from ``stored_df``, return the distinct rows with its minimum ``turn``.

    Equivalent to loading one batch at a time, in ``turn`` order, with :func:`find_new_rows`. Here the stored keys are
    read once for all batches and shuffled together with the incoming rows.
    """
    incoming_df = pack_keys(df, keys)
    stored_keys = prefilter_stored_rows(
        pack_keys(stored_df.selectExpr(*keys), keys), incoming_df, "_key"
    ).withColumn("_stored", F.lit(True))
    aggregates = {"_first": F.min(turn), "_stored_rows": F.count("_stored")}
    combined_df = with_group_totals(
        union_all([incoming_df, stored_keys]), "_key", {(): aggregates}
    )
    new_df = (
        combined_df.filter(f"_stored_rows = 0 AND {turn} = _first")
        .selectExpr(*incoming_df.columns)
        .distinct()
    )
    return new_df.selectExpr("_key.*", *incoming_df.columns[1:])
