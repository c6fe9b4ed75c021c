"""Tiled pairwise comparison within buckets, which spreads large buckets across tasks without materializing pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_tiles(members: DataFrame, bucket_col: str, member_col: str) -> DataFrame:
    """Partition each bucket into a grid of tiles, so every (probe, indexed member) pair shares exactly one tile.

    The ``probes`` and ``indexed`` columns flag which sides a row is on. ``probe_blocks`` and ``index_blocks`` give the
    number of blocks on each side of its bucket. The result replaces the block counts with ``tile`` and updates the
    flags to the row's role in that tile. A bucket with one block per side is not split.
    """
    with_coordinates = members.withColumns(
        {
            "_row": F.expr(f"pmod(xxhash64({member_col}), probe_blocks)"),
            "_column": F.expr(f"pmod(xxhash64({member_col}), index_blocks)"),
        }
    )
    probe_cells = "IF(probes, sequence(_row * index_blocks, (_row + 1) * index_blocks - 1), array())"
    index_cells = "IF(indexed, sequence(_column, probe_blocks * index_blocks - 1, index_blocks), array())"
    tiled = with_coordinates.withColumn(
        "_cell", F.expr(f"explode(array_union({probe_cells}, {index_cells}))")
    ).withColumns(
        {
            "tile": F.xxhash64(bucket_col, "_cell"),
            "probes": F.expr("probes AND _cell div index_blocks = _row"),
            "indexed": F.expr("indexed AND _cell % index_blocks = _column"),
        }
    )
    return tiled.drop("_row", "_column", "_cell", "probe_blocks", "index_blocks")


def spanning_edges(
    labels: np.ndarray,
    candidates: Iterable[tuple[int, np.ndarray]],
    are_similar: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield a minimal subset of a tile's similar pairs that produces the same connected components.

    Pairs that are already in the same component are not compared.

    Args:
        labels: the component label of each member, equal for members already known to be connected.
        candidates: pairs of a member and the members to compare it with.
    """
    labels = labels.copy()
    for member, others in candidates:
        others = others[labels[others] != labels[member]]
        if len(others) and len(matches := others[are_similar(member, others)]):
            merged_labels, first_indices = np.unique(labels[matches], return_index=True)
            yield from ((member, other) for other in matches[first_indices])
            labels[np.isin(labels, merged_labels)] = labels[member]
