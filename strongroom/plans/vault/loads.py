"""Incremental loads from staging into the five vault tables.

Each load atomically appends the new rows to its table and checkpoints the staging version it processed. The next
load reads only data staged after that checkpoint. An interrupted run can therefore be resumed by rerunning it:
completed steps have nothing to read, and partial writes are never visible. If two loads run concurrently, the
slower one fails, because it computed its delta against a table that has since changed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.literals import moment
from strongroom.model import (
    H_ACCOUNTS,
    H_CURRENCY,
    L_TRANSACTIONS,
    LOAD_SOURCE,
    EXTERNAL_ACCOUNT,
    S_CURRENCY_HISTORY,
    S_TRANSACTION_DETAILS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TableSpec,
)
from strongroom.operators.sets import union_all
from strongroom.operators.skew import KeyCounts
from strongroom.plans.vault import deltas
from strongroom.session import run_all_to_completion
from strongroom.sources.parquet import WriteResult, create_literal_df
from strongroom.sources.tables import Manifest, Table
from strongroom.sources.warehouse import Warehouse


class LoadError(RuntimeError):
    """Raised when a vault load step fails. Its table and those of all later steps are unchanged."""

    def __init__(self, table_name: str):
        super().__init__(f"loading {table_name} failed")
        self.table_name = table_name


@dataclass(frozen=True)
class LoadStep:
    """Defines how one vault table is loaded.

    Attributes:
        name: the manifest note in which the table checkpoints the input versions this step has processed.
        new_rows: computes the delta. Called with the staged rows, then ``table``, then each of ``hubs``.
        shares_counts: whether ``new_rows`` also takes the staged key counts, which are computed once per run.
    """

    name: str
    table: TableSpec
    source: TableSpec
    new_rows: Callable[..., DataFrame]
    hubs: tuple[TableSpec, ...] = ()
    shares_counts: bool = False


CURRENCY_HUB_STEP = LoadStep(
    "currencies", H_CURRENCY, STG_CURRENCIES, deltas.new_currencies
)
RATE_HISTORY_STEP = LoadStep(
    "quotes", S_CURRENCY_HISTORY, STG_CURRENCIES, deltas.new_quotes, (H_CURRENCY,)
)
ACCOUNT_HUB_STEP = LoadStep(
    "accounts", H_ACCOUNTS, STG_TRANSACTIONS, deltas.new_accounts
)
LINK_STEP = LoadStep(
    "links",
    L_TRANSACTIONS,
    STG_TRANSACTIONS,
    deltas.new_links,
    (H_ACCOUNTS, H_CURRENCY),
    shares_counts=True,
)
DETAILS_STEP = LoadStep(
    "details",
    S_TRANSACTION_DETAILS,
    STG_TRANSACTIONS,
    deltas.new_details,
    shares_counts=True,
)
DETAILS_WITH_CORRECTIONS_STEP = LoadStep(
    "corrections", S_TRANSACTION_DETAILS, STG_TRANSACTIONS, deltas.changed_details
)

LoadPhases = Sequence[Sequence[LoadStep]]
"""Load steps in commit order, grouped into phases. Steps in the same phase compute their rows concurrently."""

FULL_LOAD: LoadPhases = (
    (CURRENCY_HUB_STEP, ACCOUNT_HUB_STEP),
    (RATE_HISTORY_STEP, LINK_STEP),
    (DETAILS_STEP,),
)
"""Each table is loaded after the tables it references."""

RATE_LOAD: LoadPhases = ((CURRENCY_HUB_STEP,), (RATE_HISTORY_STEP,))


@dataclass(frozen=True)
class VaultLoader:
    """Executes one load run. All inserted rows share the same ``load_dt`` (UTC) and ``load_src``.

    In ``strict`` mode, the placeholder receiver is replaced with null. The placeholder is then never inserted into
    the hub, so the link gets no operations that the transaction satellite excludes.
    """

    warehouse: Warehouse
    load_src: str = LOAD_SOURCE
    load_dt: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )
    strict: bool = False
    _counts: dict[str, KeyCounts] = field(default_factory=dict, init=False, repr=False)

    def run(self, phases: LoadPhases = FULL_LOAD) -> dict[str, WriteResult]:
        """Run the steps on staging, and return the inserted rows keyed by table name."""
        # Use one staging snapshot for all steps, or a batch staged mid-run would reach the link without its hub rows.
        staging = self._manifests([step.source for phase in phases for step in phase])
        results = {}
        for phase in phases:
            inputs = [
                {
                    step.source.name: staging[step.source.name],
                    **self._manifests(step.hubs),
                }
                for step in phase
            ]
            tables = [self.warehouse.table(step.table).pinned() for step in phase]
            actions = [
                partial(self._write_next, *args) for args in zip(phase, tables, inputs)
            ]
            for step, table, manifests, future in zip(
                phase,
                tables,
                inputs,
                run_all_to_completion(self.warehouse.spark, actions),
            ):
                checkpoint = {
                    step.name: {
                        name: manifest.version for name, manifest in manifests.items()
                    }
                }
                try:
                    results[step.table.name] = table.append(
                        future.result(), **checkpoint
                    )
                except Exception as error:
                    raise LoadError(step.table.name) from error
        return results

    def run_on(self, df: DataFrame, *steps: LoadStep) -> None:
        """Run the steps sequentially on ``df`` instead of staging."""
        for step in steps:
            table = self.warehouse.table(step.table).pinned()
            table.append(self._write(step, table, df))

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the ``load_dt`` and ``load_src`` audit columns."""
        return df.withColumns(
            {"load_dt": moment(self.load_dt), "load_src": F.lit(self.load_src)}
        )

    def _manifests(self, specs: Sequence[TableSpec]) -> dict[str, Manifest]:
        return {
            name: self.warehouse.table(name).manifest()
            for name in {spec.name for spec in specs}
        }

    def _write_next(
        self, step: LoadStep, table: Table, inputs: Mapping[str, Manifest]
    ) -> WriteResult:
        manifest = inputs[step.source.name]
        checkpoint = table.manifest().notes.get(step.name)
        if checkpoint and not self._placeholder_entered(inputs, checkpoint):
            manifest = manifest.after(checkpoint[step.source.name])
        if not manifest.parts:
            return WriteResult(
                self.warehouse.spark, table.new_folder(), step.table.types, row_count=0
            )
        df = self.warehouse.table(step.source).read(manifest)
        if self.strict and step.source is STG_TRANSACTIONS:
            df = df.withColumn(
                "account_number_to",
                F.nullif("account_number_to", F.lit(EXTERNAL_ACCOUNT)),
            )
        counts = (
            [self._counts.setdefault(repr(manifest.parts), deltas.count_join_keys(df))]
            if step.shares_counts
            else []
        )
        return self._write(step, table, df, *counts)

    def _placeholder_entered(
        self, inputs: Mapping[str, Manifest], checkpoint: Mapping[str, int]
    ) -> bool:
        """Check if the placeholder is new in the hub. The link skips that sender's rows until then and must backfill them."""
        hub_name = H_ACCOUNTS.name
        if (
            hub_name not in inputs
            or not (hub_delta := inputs[hub_name].after(checkpoint[hub_name])).parts
        ):
            return False
        return (
            not self.warehouse.table(hub_name)
            .read(hub_delta)
            .filter(deltas.is_placeholder())
            .isEmpty()
        )

    def _write(
        self, step: LoadStep, table: Table, staged: DataFrame, *counts: KeyCounts
    ) -> WriteResult:
        hubs = map(self.warehouse.read, step.hubs)
        return table.write(
            self.stamped(step.new_rows(staged, table.read(), *hubs, *counts))
        )


def vault_load(
    spark: SparkSession,
    location: str,
    load_src: str = LOAD_SOURCE,
    strict: bool = False,
) -> DataFrame:
    """Load staging into all five vault tables, and return each table's before, added and after row counts.

    ``strict`` excludes the external account placeholder from the account hub, even as a receiver.
    """
    warehouse = Warehouse.open(spark, location)
    return union_all(
        warehouse.row_count(name).selectExpr(
            "table_name",
            f"row_count - {result.row_count} AS rows_before",
            f"{result.row_count}L AS rows_added",
            "row_count AS rows_after",
        )
        for name, result in VaultLoader(warehouse, load_src, strict=strict)
        .run()
        .items()
    )


def load_h_currency(spark: SparkSession, location: str) -> DataFrame:
    """Insert new currency codes from the staged rates into the currency hub, and return the new rows."""
    return _run_single_step(spark, location, CURRENCY_HUB_STEP)


def load_s_currency_history(spark: SparkSession, location: str) -> DataFrame:
    """Update the currency hub, then insert quotes for new pairs and dates into the rate satellite and return them."""
    return _run_single_step(spark, location, RATE_HISTORY_STEP)


def load_h_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Insert new staged receivers and internal senders into the account hub, and return the new rows."""
    return _run_single_step(spark, location, ACCOUNT_HUB_STEP)


def load_l_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Update both hubs, then link each new operation to its accounts and currency and return the new rows."""
    return _run_single_step(spark, location, LINK_STEP)


def load_s_transaction_details(spark: SparkSession, location: str) -> DataFrame:
    """Insert new operation statuses into the transaction satellite, and return the new rows."""
    return _run_single_step(spark, location, DETAILS_STEP).drop("batch_no")


def load_details_with_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Insert new statuses and corrections to existing ones into the transaction satellite, and return them."""
    return _run_single_step(spark, location, DETAILS_WITH_CORRECTIONS_STEP).drop(
        "hk_transaction_hashdiff", "load_src"
    )


def _run_single_step(spark: SparkSession, location: str, step: LoadStep) -> DataFrame:
    hub_steps = [
        hub_step
        for hub_step in (CURRENCY_HUB_STEP, ACCOUNT_HUB_STEP)
        if hub_step.table in step.hubs
    ]
    loader = VaultLoader(Warehouse.open(spark, location))
    result = loader.run([hub_steps, [step]])[step.table.name]
    if result.row_count:
        return result.read().drop("load_dt")
    # A step returns more columns than its table has, and an empty result must have the same schema.
    empty_inputs = [
        create_literal_df(spark, spec.types)
        for spec in (step.source, step.table, *step.hubs)
    ]
    return loader.stamped(step.new_rows(*empty_inputs)).drop("load_dt")
