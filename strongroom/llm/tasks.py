"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

PORTION_BYTES = 1 << 19
"""Target size of a text chunk, chosen so that its temporary arrays fit in the CPU cache."""

BATCH_BYTES = 4 * PORTION_BYTES
"""Target size of an Arrow batch sent to a Python worker, unless the session configures its own."""

REDUCE_FAN_IN = 8
"""Number of partial aggregates merged by each task."""

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of rows, split by the byte size of ``column``. It must return the schema's columns."""
    return _map_batches(
        df, lambda batches: map(func, split_batches(batches, column)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which must return one value per text in a chunk."""
    _add_library_to_worker_path(spark)
    _limit_arrow_batch_size(spark)

    def apply(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null("")})
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in split_batches([batch])]
        )

    return F.arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by the bigint ``key`` and apply ``func`` to batches of complete groups.

    ``func`` also receives the row offsets of the group boundaries, so millions of small groups need only a few calls
    rather than one each. The caller must ensure that no group is large.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order)
    return _map_batches(
        sorted_df,
        lambda batches: (func(*groups) for groups in rebatch_by_group(batches, key)),
        schema,
    )


def tree_reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], T],
    merge: Callable[[T, T], T],
) -> T:
    """Aggregate each partition into a summary of bounded size, then merge the summaries with a tree reduction.

    Only the final result is collected to the driver. The merge order is deterministic, even across task retries.
    """

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        yield [TaskContext.get().partitionId()], [pickle.dumps(summarise(batches))]

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        values = (
            pickle.loads(value.as_buffer())
            for batch in batches
            for value in batch["summary"]
        )
        if (first := next(values, None)) is not None:
            yield [TaskContext.get().partitionId()], [
                pickle.dumps(reduce(merge, values, first))
            ]

    schema = "task int, summary binary"
    summaries, num_partitions = (
        _map_batches(df, summarise_partition, schema),
        df.rdd.getNumPartitions(),
    )
    while num_partitions > 1:
        num_partitions = -(-num_partitions // REDUCE_FAN_IN)
        repartitioned = summaries.repartitionById(
            num_partitions, F.col("task")
        ).sortWithinPartitions("task")
        summaries = _map_batches(repartitioned, merge_summaries, schema)
    roots = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge, roots) if roots else summarise(iter(()))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about :data:`PORTION_BYTES` of data in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(_chunk_bounds(sizes)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of complete groups with their group boundaries. Rows with the same key must be adjacent."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = _group_bounds(keys)[-2]
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield from _split_batch_by_group(
                pa.concat_batches([*pending, batch.slice(0, last_group_start)]), key
            )
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield from _split_batch_by_group(pa.concat_batches(pending), key)


def _split_batch_by_group(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    bounds = _group_bounds(batch[key].to_numpy())
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).to_numpy()
    for start, end in pairwise(_chunk_bounds(np.add.reduceat(sizes, bounds[:-1]))):
        yield batch.slice(bounds[start], bounds[end] - bounds[start]), bounds[
            start : end + 1
        ] - bounds[start]


def _chunk_bounds(sizes: np.ndarray) -> np.ndarray:
    return _group_bounds((np.cumsum(sizes, dtype=np.int64) - sizes) // PORTION_BYTES)


def _group_bounds(keys: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def _map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    _add_library_to_worker_path(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.record_batch(list(result), schema=arrow_schema)
        # Workers are reused, and would otherwise retain this task's buffers while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark's default batch holds tens of megabytes of text, and a task keeps several off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the workers' ``PYTHONPATH`` in local mode. On a cluster, ship it with ``--py-files``."""
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [root, *paths])
        )
