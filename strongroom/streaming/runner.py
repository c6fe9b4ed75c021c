"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.parquet import WriteResult
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: a processing-time interval, such as '1 minute', at which to poll for new files until stopped.
            If unset, the query processes the available files and then terminates.
        max_files: the maximum number of files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """Options for Spark's file source."""
        return {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. Spark may replay the same ``epoch`` after a restart."""

    stream: str
    epoch: int
    rows: DataFrame

    def is_in(self, table: Table) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return table.manifest().notes.get(self.stream, -1) >= self.epoch

    def append_once(self, table: Table, rows: DataFrame | WriteResult) -> None:
        """Append rows idempotently. The epoch is committed with the rows, so a replayed micro-batch is skipped.

        Parts from earlier micro-batches are compacted first, so they don't accumulate in a long-running stream.
        """
        if not self.is_in(table):
            table.fold_recent()
            table.append(rows, **{self.stream: self.epoch})


def run_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch. Streaming aggregations emit only the updated groups.

    The checkpoint is stored in the warehouse so that it stays with the tables it describes.
    """
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.root.resolve(f"_checkpoints/{name}"))
        .foreachBatch(
            lambda batch_df, epoch: process_batch(MicroBatch(name, epoch, batch_df))
        )
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with _temporary_defaults(warehouse.spark, _ROCKSDB_STATE_CONFIG):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
