"""Incrementally maintain a table with the current state of every operation.

Each run reads only the rows staged since the previous run, merges them with the stored states of the affected
operations, and rewrites only the day partitions in which a state changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.ordering import (
    first_row_by,
    desc_integer,
    desc_timestamp,
    smallest,
)
from strongroom.functions.times import day_of
from strongroom.model import S_TRANSACTION_DETAILS, STG_TRANSACTIONS, TableSpec
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.plans.history import collect_distinct_days, replace_days
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse

OPERATION_STATE = TableSpec(
    "operation_state",
    {
        "operation_id": "uuid",
        "status": "string",
        "amount": "bigint",
        "transaction_dt": "timestamp_ntz",
        "day": "date",
    },
    primary_key="operation_id",
    sliced_by="day",
)

STATE_COLUMNS = ("status", "amount", "transaction_dt")


def get_current_states(reports: DataFrame) -> DataFrame:
    """Return the latest ``status``, ``amount`` and ``transaction_dt`` for each operation."""
    return (
        reports.groupBy("operation_id")
        .agg(_latest_state())
        .select("operation_id", "newest.*")
    )


def _latest_state(*tie_breakers: str) -> Column:
    """Select the latest state, breaking ties by ascending status ('done' before 'queued'), then descending amount."""
    sort_keys = (
        desc_timestamp("transaction_dt"),
        smallest("status"),
        desc_integer("amount"),
        *map(smallest, tie_breakers),
    )
    return first_row_by([*STATE_COLUMNS, *tie_breakers], *sort_keys).alias("newest")


def get_state_upserts(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the states to insert or update, with ``merge_action`` and the ``day`` of the state they replace.

    An older status report never overwrites a newer state.
    """
    affected = prefilter_stored_rows(stored, reports, "operation_id").withColumn(
        "reported", F.lit(False)
    )
    combined = affected.unionByName(
        reports.withColumn("reported", F.lit(True)), allowMissingColumns=True
    )
    merged = combined.groupBy("operation_id").agg(
        _latest_state("reported"), F.max("day").alias("day")
    )
    action = F.expr("IF(day IS NULL, 'inserted', 'updated') AS merge_action")
    return (
        merged.filter("newest.reported")
        .select("operation_id", "newest.*", "day", action)
        .drop("reported")
    )


def operation_state_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert staged rows with an internal sender into ``operation_state``, and return it with ``merge_action``.

    The table is initialized from the transaction satellite. Rows with a null operation ID, status or timestamp are
    ignored.
    """
    warehouse = Warehouse.open(spark, location)
    state = warehouse.table(OPERATION_STATE).pinned()
    staging = warehouse.table(STG_TRANSACTIONS)
    if not state.exists():
        state.replace(
            _with_day(
                get_current_states(
                    _drop_incomplete_reports(warehouse.read(S_TRANSACTION_DETAILS))
                )
            )
        )
    stored = state.read()
    increment = staging.manifest().after(state.manifest().notes.get("staged", -1))
    existing = stored.withColumn("merge_action", F.lit("kept"))
    if not increment.parts:
        return existing.drop("day")

    upserts = materialize(
        get_state_upserts(
            stored,
            _drop_incomplete_reports(
                staging.read(increment).filter(has_internal_sender())
            ),
        )
    ).read()
    days = collect_distinct_days(
        upserts.select(
            F.explode(F.array("day", day_of("transaction_dt"))).alias("day")
        ).dropna(),
        "day",
    )
    merged = (
        existing.filter(state.in_slices(days))
        .join(upserts, "operation_id", "left_anti")
        .union(_with_day(upserts))
    )
    write_result = replace_days(state, merged, days, staged=increment.version)
    return (
        existing.filter(~state.in_slices(days)).union(write_result.read()).drop("day")
    )


def _with_day(states: DataFrame) -> DataFrame:
    return states.withColumn("day", day_of("transaction_dt"))


def _drop_incomplete_reports(reports: DataFrame) -> DataFrame:
    return reports.select("operation_id", *STATE_COLUMNS).dropna(
        subset=["operation_id", "status", "transaction_dt"]
    )
