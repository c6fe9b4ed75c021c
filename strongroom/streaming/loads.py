"""Streaming jobs that ingest files into staging, load the vault and deduplicate transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model import S_TRANSACTION_DETAILS, STG_TRANSACTIONS, TRANSACTION_FIELDS
from strongroom.plans.history import find_new_history_rows, history_table_spec
from strongroom.plans.ingest.staging import (
    FILE_REGISTER,
    QUARANTINE,
    control_totals,
    stage_deliveries,
)
from strongroom.plans.vault.batches import BatchLoader
from strongroom.plans.vault.deltas import STATUS_KEY, STATUS_VALUE_COLUMNS
from strongroom.plans.vault.loads import (
    CURRENCY_HUB_STEP,
    RATE_HISTORY_STEP,
    VaultLoader,
)
from strongroom.sources.deliveries import (
    TRANSACTION_FILES,
    read_micro_batch_delivery,
    stream_lines,
)
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.feeds import read_static_rates, read_transaction_stream
from strongroom.streaming.runner import MicroBatch, TriggerConfig, run_stream

DISTINCT_TRANSACTIONS = history_table_spec(
    "distinct_transactions",
    {column: STG_TRANSACTIONS.columns[column] for column in TRANSACTION_FIELDS},
)


def stream_ingest_files(
    spark: SparkSession,
    inbox: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stage each batch file exactly once as it arrives, and return the staging control totals.

    Streaming and batch ingestion share the file discovery logic and the file register. Already staged files
    are skipped and any other file overwrites its batch, so the two modes can alternate without creating duplicates.
    """
    target = Warehouse.target(spark, warehouse)

    def stage_micro_batch(batch: MicroBatch) -> None:
        staged_files = target.table(FILE_REGISTER).manifest().notes
        if delivery := read_micro_batch_delivery(
            batch.rows, inbox, TRANSACTION_FILES, staged_files
        ):
            for spec in (STG_TRANSACTIONS, QUARANTINE, FILE_REGISTER):
                target.table(spec).fold_recent()
            stage_deliveries(target, delivery)

    lines = stream_lines(spark, inbox, TRANSACTION_FILES, **pace.source_options)
    run_stream(target, "ingest_files", lines, stage_micro_batch, pace)
    return control_totals(target.read(STG_TRANSACTIONS))


def stream_vault_load(
    spark: SparkSession,
    feed: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load incoming batches into the vault, and return the transaction satellite with each row's batch number.

    The first delivered version of each operation status is kept. Batches that arrive together are loaded
    sequentially in batch number order.
    """
    target = Warehouse.target(spark, warehouse)
    VaultLoader(target).run_on(
        read_static_rates(spark, feed), CURRENCY_HUB_STEP, RATE_HISTORY_STEP
    )

    def load_micro_batch(batch: MicroBatch) -> None:
        result = materialize(batch.rows, numbers=F.collect_set("batch_no"))
        BatchLoader(VaultLoader(target), batch.stream, batch.epoch).run(
            result.read(), result.metrics["numbers"]
        )

    run_stream(
        target,
        "vault_load",
        read_transaction_stream(spark, feed, pace),
        load_micro_batch,
        pace,
    )
    return target.read(S_TRANSACTION_DETAILS).select(
        *STATUS_KEY, *STATUS_VALUE_COLUMNS, "batch_no"
    )


def stream_deduplicate(
    spark: SparkSession,
    feed: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate transactions into ``distinct_transactions``, however late duplicates arrive, and return the table."""
    target = Warehouse.target(spark, warehouse)
    distinct_table = target.table(DISTINCT_TRANSACTIONS)

    def append_new_rows(batch: MicroBatch) -> None:
        batch.append_once(
            distinct_table, find_new_history_rows(batch.rows, distinct_table)
        )

    transactions = read_transaction_stream(spark, feed, pace).select(
        *TRANSACTION_FIELDS
    )
    run_stream(target, "deduplicate", transactions, append_new_rows, pace)
    return distinct_table.read().select(*TRANSACTION_FIELDS)
