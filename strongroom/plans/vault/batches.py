"""Load the vault one batch at a time, in batch number order.

Each load sees only its own batch, so the first batch containing an operation or status determines which versions
are stored. A single load over all of staging keeps every version instead; the difference is intentional.

Comparing each pending batch with the growing vault would scan and shuffle the vault once per batch. Instead, one
pass computes the deltas for several batches, which are then committed sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.model import (
    H_ACCOUNTS,
    H_CURRENCY,
    L_TRANSACTIONS,
    S_TRANSACTION_DETAILS,
    STAGING_TABLES,
    STG_TRANSACTIONS,
    TableSpec,
)
from strongroom.operators.increments import find_earliest_new_rows
from strongroom.operators.sets import union_all
from strongroom.plans.vault import deltas
from strongroom.plans.vault.loads import RATE_LOAD, LoadError, VaultLoader
from strongroom.session import run_concurrently
from strongroom.sources.parquet import WriteResult, create_literal_df, write_parquet
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse

BATCHES_PER_PASS = 16
"""Limits how much work is lost if a run is interrupted."""

_MIN_BATCH_NO = -(2**31)
_TARGET_TABLES = (H_ACCOUNTS, L_TRANSACTIONS, S_TRANSACTION_DETAILS)
_REPORT_SCHEMA = {
    "batch_no": "int",
    "accounts_added": "bigint",
    "link_rows_added": "bigint",
    "detail_rows_added": "bigint",
}


def get_new_links_by_batch(
    transactions: DataFrame,
    l_transactions: DataFrame,
    h_accounts: DataFrame,
    h_currency: DataFrame,
) -> DataFrame:
    """Return the new link rows for each batch.

    ``h_accounts`` must include the accounts from these batches, each with the ``batch_no`` that inserts it. Rows
    with the placeholder sender are included starting from the batch that inserts the placeholder into the hub.
    """
    placeholder = h_accounts.filter(deltas.is_placeholder())
    placeholder_batch = placeholder.select(
        F.min(F.coalesce("batch_no", F.lit(_MIN_BATCH_NO)))
    ).scalar()
    linkable = deltas.select_linkable_rows(
        transactions.filter(
            has_internal_sender() | (F.col("batch_no") >= placeholder_batch)
        ),
        "batch_no",
    )
    counts = deltas.count_join_keys(transactions)
    keyed = deltas.with_currency_key(linkable, h_currency, counts)
    links = find_earliest_new_rows(keyed, l_transactions, ["operation_id"], "batch_no")
    return deltas.with_account_keys(links, h_accounts, counts)


def get_new_details_by_batch(
    transactions: DataFrame, s_transaction_details: DataFrame
) -> DataFrame:
    """Return the new transaction satellite rows for each batch."""
    versions = deltas.select_status_versions(transactions)
    return deltas.with_status_hashdiff(
        find_earliest_new_rows(
            versions, s_transaction_details, deltas.STATUS_KEY, "batch_no"
        )
    )


@dataclass(frozen=True)
class BatchLoader:
    """Loads batches into the account hub, link and transaction satellite. The currency hub must be up to date.

    Attributes:
        ledger: the manifest note that holds each table's per-batch row counts, committed together with the rows.
        epoch: the scope of the batch numbers. A new epoch resets the ledger, so numbers can be reused.
    """

    load: VaultLoader
    ledger: str = "batches"
    epoch: int = 0
    batches_per_pass: int = BATCHES_PER_PASS

    def run(self, transactions: DataFrame, batch_numbers: Iterable[int]) -> None:
        """Load the given batches, skipping those already committed to all three tables."""
        tables = [self.load.warehouse.table(spec).pinned() for spec in _TARGET_TABLES]
        ledgers = list(map(self.recorded, tables))
        pending = sorted(set(batch_numbers) - set(ledgers[-1]))
        for start in range(0, len(pending), self.batches_per_pass):
            batches = pending[start : start + self.batches_per_pass]
            for table in tables:
                table.fold_recent()
            results = self._write_all(
                transactions.filter(F.col("batch_no").isin(batches)), batches, tables
            )
            for batch_no in batches:
                for table, result, ledger in zip(tables, results, ledgers):
                    if batch_no not in ledger:
                        ledger[batch_no] = result.metrics[str(batch_no)]
                        checkpoint = {
                            self.ledger: {"epoch": self.epoch, "rows_added": ledger}
                        }
                        table.append(
                            result.partition("batch", batch_no, table.spec.types),
                            **checkpoint,
                        )

    def recorded(self, table: Table) -> dict[int, int]:
        """Return the number of rows each committed batch added to a table in the current epoch."""
        checkpoint = table.manifest().notes.get(self.ledger)
        rows_added = (
            checkpoint["rows_added"]
            if checkpoint and checkpoint["epoch"] == self.epoch
            else {}
        )
        return {int(batch_no): row_count for batch_no, row_count in rows_added.items()}

    def _write_all(
        self, transactions: DataFrame, batches: Sequence[int], tables: Sequence[Table]
    ) -> list[WriteResult]:
        warehouse = self.load.warehouse
        hub, link, satellite = (table.read() for table in tables)
        accounts = self._write(
            H_ACCOUNTS,
            deltas.new_accounts(transactions, hub, batch_no=F.min("batch_no")),
            batches,
        )
        extended_hub = union_all(
            [hub, accounts.read().withColumnRenamed("batch", "batch_no")]
        )
        links = get_new_links_by_batch(
            transactions, link, extended_hub, warehouse.read(H_CURRENCY)
        )
        return [accounts] + run_concurrently(
            warehouse.spark,
            partial(self._write, L_TRANSACTIONS, links, batches),
            partial(
                self._write,
                S_TRANSACTION_DETAILS,
                get_new_details_by_batch(transactions, satellite),
                batches,
            ),
        )

    def _write(
        self, spec: TableSpec, df: DataFrame, batches: Sequence[int]
    ) -> WriteResult:
        warehouse = self.load.warehouse
        output_df = self.load.stamped(df).selectExpr(*spec.columns, "batch_no AS batch")
        row_counts = {
            str(batch_no): F.expr(f"count_if(batch = {batch_no})")
            for batch_no in batches
        }
        try:
            return write_parquet(
                warehouse.spark,
                output_df,
                warehouse.table(spec).new_folder(),
                ["batch"],
                **row_counts,
            )
        except Exception as error:
            raise LoadError(spec.name) from error


def vault_load_by_batch(
    spark: SparkSession, location: str, batches_per_pass: int = BATCHES_PER_PASS
) -> DataFrame:
    """Load the vault batch by batch, and return the number of account, link and detail rows each batch added.

    Each batch is loaded exactly once. An interrupted run resumes from the first incomplete batch. If ``location``
    is a directory of exports, the vault starts empty.
    """
    warehouse = Warehouse.open(spark, location, adopt=STAGING_TABLES)
    transactions = warehouse.read(STG_TRANSACTIONS)
    loader = VaultLoader(warehouse)
    batches = sorted(transactions.agg(F.collect_set("batch_no")).first()[0])
    loader.run(RATE_LOAD)
    batch_loader = BatchLoader(loader, batches_per_pass=batches_per_pass)
    batch_loader.run(transactions, batches)
    ledgers = [batch_loader.recorded(warehouse.table(spec)) for spec in _TARGET_TABLES]
    return create_literal_df(
        spark,
        _REPORT_SCHEMA,
        [(batch_no, *(ledger[batch_no] for ledger in ledgers)) for batch_no in batches],
    )
