"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the unplaced pieces together with the gaps (remaining capacity) of the open sequences,
largest first. A sequential sweep in that order would push each gap onto a stack and pop one for each piece, giving it
the smallest gap that fits. Pieces competing for a gap are served in rank order, and later ones take the next gap.
Pieces of at most half the largest size accept only an exact fit, which saves small pieces for the small gaps left later.

The sweep is never run sequentially. The stack height at any rank is a prefix sum, and each piece takes the gap most
recently pushed at its height, so all range partitions are matched in parallel by grouping on height. The gaps are then
reduced and the rows are written in sort order for the next superstep. The number of supersteps is logarithmic in the
capacity and does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.buffers import sizes_to_offsets, concat_ranges
from strongroom.llm.corpus import BROADCAST_NUMBERS, select_texts
from strongroom.llm.memory import trim_native_heap
from strongroom.llm.pretokens import Vocabulary, worker_encoder
from strongroom.llm.tasks import map_texts
from strongroom.operators.sets import union_all
from strongroom.sources.scratch import materialize

_PIECE_COLUMNS = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
}

_RUN_KEY = ["range", "room", "size"]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return each piece's placement: the columns of :func:`split_into_pieces` plus ``sequence_id`` and ``offset``.

    A null or empty text becomes a one-token piece. Long texts are split, never truncated. Every row is packed,
    including rows with a null or duplicate ID. Ties between equal-length pieces go to the smaller ``doc_id``. Other
    columns are ignored, and empty input returns an empty result.
    """
    return pack_best_fit(
        split_into_pieces(docs, tokenizer_file, capacity, end_id), capacity
    )


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Build the sequences planned by :func:`pack_documents`.

    Each row has a ``sequence_id``, the token ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces. Texts are
    tokenized a second time to avoid carrying token IDs through the supersteps.
    """
    join_key = F.struct(*_PIECE_COLUMNS).alias("key")
    placements = pack_documents(docs, tokenizer_file, capacity, end_id).select(
        join_key, "sequence_id", "offset"
    )
    piece_tokens = split_into_pieces(
        docs, tokenizer_file, capacity, end_id, with_ids=True
    ).select(join_key, "ids")
    placed_pieces = placements.join(piece_tokens.dropDuplicates(["key"]), "key")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, key, ids))) AS parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.key.doc_id AS doc_ids",
        "parts.key.length AS lengths",
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``capacity`` tokens. Only the first may be shorter.

    Each row has ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its ``length`` and
    ``ids_crc32``, a checksum of its token IDs as little-endian 32-bit integers that data loaders can validate against.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(tokenizer_file)
    )

    def split_batch(batch: pa.RecordBatch) -> Sequence:
        encoded = worker_encoder(vocabulary.value).ids(batch["text"])
        token_ids = np.insert(encoded.values.astype("<u4"), encoded.offsets[1:], end_id)
        sizes = encoded.sizes + 1
        piece_counts = -(-sizes // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = sizes[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        offsets = sizes_to_offsets(ends - starts)
        checksums = [
            zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
        ]
        columns = [
            batch["doc_id"].take(row_idx),
            piece_idx,
            starts,
            ends - starts,
            checksums,
        ]
        return (
            [*columns, pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))]
            if with_ids
            else columns
        )

    column_types = _PIECE_COLUMNS | ({"ids": "array<int>"} if with_ids else {})
    return map_texts(
        select_texts(docs),
        split_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces are contiguous within a sequence. The result doesn't depend on the order or partitioning of the rows.
    """
    size_expr = f"CAST(IF(length BETWEEN 1 AND {capacity}, length, 0) AS int) AS size"
    # Each state row is an unplaced piece, a piece placed in the previous superstep, or a sequence's gap.
    initial_state = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS item", size_expr
    )
    initial_state = initial_state.withColumns(
        dict.fromkeys(("sequence_id", "offset"), F.lit(None).cast("bigint"))
    )
    # Materialize first: a range sort reads its input twice, and the pieces may be expensive to compute.
    states = [_sort_and_rank(materialize(initial_state).read())]
    new_sequence_ids = range(0)
    while (histogram := _SizeHistogram.of(states[-1], capacity)).pieces.any():
        new_sequence_ids = range(
            new_sequence_ids.stop, new_sequence_ids.stop + histogram.sequences_lacking()
        )
        matched = _match_pieces_to_slots(
            _with_stack_heights(states[-1], new_sequence_ids, histogram),
            histogram.largest,
        )
        states.append(
            _sort_and_rank(
                _fill_gaps(matched, capacity).filter(f"size >= {histogram.smallest}")
            )
        )
        trim_native_heap(pieces.sparkSession)
    return union_all(states).filter("placed").select("item.*", "sequence_id", "offset")


class _Run(NamedTuple):
    """Consecutively ranked rows of equal size within one range partition, either all unplaced pieces or all gaps."""

    range: int
    room: int
    size: int
    first_rank: int
    rows: int


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of unplaced pieces and gaps for each size up to the capacity, along with their runs.

    Regardless of the row count, there are at most two runs per size plus one per range partition.
    """

    pieces: np.ndarray
    gaps: np.ndarray
    runs: list[_Run]

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> _SizeHistogram:
        """Build the histogram from a range-sorted state."""
        run_stats = (
            state.filter("NOT placed")
            .groupBy(_RUN_KEY)
            .agg(F.min("rank"), F.count("*"))
        )
        runs = [_Run(*row) for row in run_stats.collect()]
        counts = np.zeros((2, capacity + 1), np.int64)
        for run in runs:
            counts[int(run.room > 0), run.size] += run.rows
        if counts[0, 0]:
            raise ValueError(
                f"{counts[0, 0]} pieces have no length from 1 to {capacity}"
            )
        return cls(*counts, runs)

    @property
    def capacity(self) -> int:
        """The maximum length of a sequence."""
        return len(self.pieces) - 1

    @property
    def smallest(self) -> int:
        """The size of the smallest unplaced piece."""
        return int(np.flatnonzero(self.pieces)[0])

    @property
    def largest(self) -> int:
        """The size of the largest unplaced piece."""
        return int(np.flatnonzero(self.pieces)[-1])

    def sequences_lacking(self) -> int:
        """Return a lower bound on the number of new sequences needed, so that none is opened unnecessarily.

        Pieces of a given size or larger fit only in gaps at least that large, which gives bounds by volume and by count.
        """
        capacity = self.capacity
        sizes = np.arange(len(self.pieces))
        pieces_at_least, gaps_at_least, excess_volume = np.cumsum(
            np.array([self.pieces, self.gaps, (self.pieces - self.gaps) * sizes])[
                :, ::-1
            ],
            axis=1,
        )[:, ::-1]
        bounds_by_count = (
            -(
                (gaps_at_least[size::size].sum() - pieces_at_least[size])
                // (capacity // size)
            )
            for size in np.flatnonzero(self.pieces)
        )
        return int(max(0, -(-excess_volume.max() // capacity), *bounds_by_count))


def _sort_and_rank(state: DataFrame) -> DataFrame:
    """Sort the state with unplaced rows first, by descending size, add ``range`` and ``rank``, and materialize it.

    ``room`` is the size of a gap, and 0 for a piece.
    """
    placed_expr = "item IS NOT NULL AND sequence_id IS NOT NULL AS placed"
    state = state.selectExpr("*", placed_expr, "IF(item IS NULL, size, 0) AS room")
    sort_keys = ["placed", F.desc("size"), F.desc("room"), "sequence_id", "item"]
    ranked = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ranked = ranked.withColumns(
        {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
    )
    return materialize(ranked).read()


def _with_stack_heights(
    state: DataFrame, new_sequence_ids: range, histogram: _SizeHistogram
) -> DataFrame:
    """Return each unplaced piece and each slot of an open or new sequence with its sweep ``rank`` and stack ``height``.

    ``leads`` is true for every piece and for one slot per sequence.
    """
    spark = state.sparkSession
    new_run = _Run(
        -1,
        histogram.capacity,
        histogram.capacity,
        new_sequence_ids.start,
        len(new_sequence_ids),
    )
    new_sequences = spark.range(
        new_sequence_ids.start, new_sequence_ids.stop
    ).selectExpr("id AS sequence_id", "id AS rank")
    new_sequences = new_sequences.withColumns(
        {name: F.lit(getattr(new_run, name)) for name in _RUN_KEY}
    )
    df = state.filter("NOT placed").unionByName(new_sequences, allowMissingColumns=True)

    table = _prefix_sums([new_run, *histogram.runs], histogram.largest)
    prefix_sums = spark.createDataFrame(table)
    df = df.join(
        (
            F.broadcast(prefix_sums)
            if table.num_rows * table.num_columns <= BROADCAST_NUMBERS
            else prefix_sums
        ),
        _RUN_KEY,
    )
    position_in_run = "((rank - first_rank) * slots + slot)"
    return df.withColumn("slot", F.expr("explode(sequence(0, slots - 1))")).selectExpr(
        "item",
        "sequence_id",
        "nullif(room, 0) AS room",
        "slot_size AS size",
        "leads AND slot = 0 AS leads",
        f"height_before + IF(item IS NULL, {position_in_run} + 1, -{position_in_run}) AS height",
        f"ranks_before + {position_in_run} AS rank",
    )


def _prefix_sums(runs: Sequence[_Run], max_piece_size: int) -> pa.Table:
    """Return the runs in sweep order, each with its starting rank and stack height.

    A gap is split into as many slots as the largest piece fits into it, so it can take several pieces per superstep.
    One slot also gets the remainder, so a run may appear twice: once per ``slot_size``, with ``slots`` giving the
    number of such slots per row.
    """
    slot_runs = []
    for run in runs:
        extra_slots = max(run.room // max_piece_size - 1, 0)
        first_slot_size = run.size - extra_slots * max_piece_size
        for size, slots in (
            Counter([first_slot_size]) + Counter({max_piece_size: extra_slots})
        ).items():
            slot_runs.append(
                run._asdict()
                | {"slot_size": size, "slots": slots, "leads": size == first_slot_size}
            )
    table = pa.Table.from_pylist(
        sorted(
            slot_runs, key=lambda row: (-row["slot_size"], -row["room"], row["range"])
        )
    )
    rank_counts = table["rows"].to_numpy() * table["slots"].to_numpy()
    height_deltas = np.where(table["room"].to_numpy() > 0, rank_counts, -rank_counts)
    table = table.append_column("ranks_before", [np.cumsum(rank_counts) - rank_counts])
    return table.append_column(
        "height_before", [np.cumsum(height_deltas) - height_deltas]
    )


def _match_pieces_to_slots(with_heights: DataFrame, max_piece_size: int) -> DataFrame:
    """Return pieces and gaps, giving each piece the ``sequence_id`` and ``room`` of its matched slot, if any."""
    # At a given height, slots and pieces alternate, with at most one of each per size.
    height_window = Window.partitionBy("height").orderBy("rank")
    accepts_slot = (F.col("size") > max_piece_size // 2) | (
        F.col("size") == F.lag("size").over(height_window)
    )
    slot_columns = {
        name: F.coalesce(name, F.when(accepts_slot, F.lag(name).over(height_window)))
        for name in ("sequence_id", "room")
    }
    return (
        with_heights.withColumns(slot_columns)
        .filter("leads")
        .select("item", "size", "rank", *slot_columns)
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the next state by assigning offsets to matched pieces and subtracting their sizes from the gaps."""
    # Each unmatched piece gets its own window partition.
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", -1 - F.col("rank")))
    piece_size = F.expr("IF(item IS NULL, 0, size)")
    remaining_capacity = F.col("room") - F.sum(piece_size).over(
        sequence_window.orderBy(F.isnull("item"), "rank")
    )
    return matched.withColumn("left", remaining_capacity).selectExpr(
        "item",
        "CAST(IF(item IS NULL, left, size) AS int) AS size",
        "sequence_id",
        f"{capacity} - left - size AS offset",
    )
