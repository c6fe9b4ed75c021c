"""Source readers for the streaming jobs.

A feed is either a directory of typed Parquet data (``stg_transactions.parquet`` and ``stg_currencies.parquet``) or an
inbox of raw files, from which only valid lines are used. A raw file next to the Parquet data would never be read, so it
raises an error. An archive of raw lines next to the Parquet data is treated as the export of another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS
from strongroom.plans.ingest.lines import accepted_rows
from strongroom.sources.deliveries import (
    RATE_FILE,
    TRANSACTION_FILES,
    FileLayout,
    read_delivery,
    stream_lines,
)
from strongroom.sources.parquet import read_parquet, stream_parquet
from strongroom.sources.storage import Folder
from strongroom.streaming.runner import TriggerConfig


def read_transaction_stream(
    spark: SparkSession, feed: str, trigger: TriggerConfig
) -> DataFrame:
    """Read the feed's transactions as a stream with the staging schema."""
    folder = Folder(spark, feed)
    if parquet_name := _find_typed_source(folder, TRANSACTION_FILES):
        return stream_parquet(
            folder, parquet_name, STG_TRANSACTIONS.types, **trigger.source_options
        )
    return accepted_rows(
        stream_lines(spark, feed, TRANSACTION_FILES, **trigger.source_options),
        TRANSACTION_FILES,
    )


def read_static_rates(spark: SparkSession, feed: str) -> DataFrame:
    """Read the feed's exchange rates as a static DataFrame with the staging schema."""
    folder = Folder(spark, feed)
    if parquet_name := _find_typed_source(folder, RATE_FILE):
        return read_parquet(spark, STG_CURRENCIES.types, [folder.resolve(parquet_name)])
    return accepted_rows(read_delivery(spark, feed, RATE_FILE).lines, RATE_FILE)


def _find_typed_source(folder: Folder, layout: FileLayout) -> str | None:
    """Return the name of the Parquet dataset that the feed provides instead of raw ``layout`` files, if any."""
    parquet_name = f"{layout.table.name}.parquet"
    if not folder.has(parquet_name):
        return None
    if raw_file := folder.last_name(layout.glob):
        raise ValueError(
            f"{folder.location} holds both {parquet_name} and {raw_file}; a feed has one or the other"
        )
    return parquet_name
