"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each job takes a source directory and a target warehouse. By default it processes all available files and returns
the resulting table; the next run resumes from the checkpoint. See :class:`TriggerConfig` to keep a job running.

Data can arrive weeks late and must not be dropped, so no stream uses a watermark. State is stored on disk,
either in a table that is read only for the days a micro-batch affects, or in Spark's RocksDB state store.
"""

from strongroom.streaming.loads import (
    stream_deduplicate,
    stream_ingest_files,
    stream_vault_load,
)
from strongroom.streaming.metrics import stream_global_metrics, stream_hourly_status
from strongroom.streaming.operations import (
    stream_chargeback_match,
    stream_open_operations,
)

__all__ = [
    "stream_chargeback_match",
    "stream_deduplicate",
    "stream_global_metrics",
    "stream_hourly_status",
    "stream_ingest_files",
    "stream_open_operations",
    "stream_vault_load",
]
