"""Incremental refresh of the materialized mart.

Each batch is read once and aggregated by day, currency and sender. Distinct counts are not additive, so the affected
days are then re-aggregated from those totals and overwritten. The mart also stores its unconverted sums, so new
rates can be applied without scanning staging. Previously processed batches are never reread.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.model import (
    USD_CURRENCY_CODE,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TableSpec,
)
from strongroom.plans.arrivals import BatchIncrement, iter_batch_increments
from strongroom.plans.history import (
    collect_distinct_days,
    filter_by_days,
    replace_days,
    with_day_and_month,
)
from strongroom.plans.mart.metrics import (
    GLOBAL_METRICS,
    additive_totals,
    build_mart_rows,
)
from strongroom.plans.quotes import get_latest_quotes
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse

_ADDITIVE_COLUMNS = {
    "amount_sum": "decimal(38,0)",
    "amounts": "bigint",
    "operations": "bigint",
}
_UNCONVERTED_COLUMNS = {
    **_ADDITIVE_COLUMNS,
    "senders": "bigint",
    "first_batch_no": "int",
    "last_batch_no": "int",
}
_SENDER_DAY_COLUMNS = {
    "month": "date",
    "day": "date",
    "currency_code": "string",
    "account_number_from": "bigint",
}

INCREMENTAL_MART = TableSpec(
    "global_metrics_incremental",
    {**GLOBAL_METRICS.columns, **_UNCONVERTED_COLUMNS},
    sliced_by="date_update",
)

SENDER_TOTALS = TableSpec(
    "sender_totals",
    {"batch_no": "int", **_SENDER_DAY_COLUMNS, **_ADDITIVE_COLUMNS},
    sliced_by="batch_no",
    partitioned_by="month",
    sorted_by="day",
)


def mart_incremental_refresh(
    spark: SparkSession,
    location: str,
    base: str = USD_CURRENCY_CODE,
    rebuild: bool = False,
) -> DataFrame:
    """Upsert data staged since the last refresh and return the mart with the latest batch's merge action per group.

    On the first run, or with ``rebuild``, the mart is built from the earlier batches before the latest is merged in.
    """
    warehouse = Warehouse.open(spark, location)
    mart, totals, rates = (
        warehouse.table(spec).pinned()
        for spec in (INCREMENTAL_MART, SENDER_TOTALS, STG_CURRENCIES)
    )
    quotes = get_latest_quotes(rates.read(), base)
    pricing_version = [base, rates.manifest().version]

    def upsert_affected_days() -> None:
        metadata = totals.manifest().notes
        if metadata.get("turn") != mart.manifest().notes.get("turn"):
            days = [day and date.fromisoformat(day) for day in metadata["touched"]]
            mart_rows = build_mart_rows(
                _aggregate_sender_totals(filter_by_days(totals.read(), days)),
                quotes,
                *_UNCONVERTED_COLUMNS,
            )
            replace_days(
                mart,
                mart_rows,
                days,
                turn=metadata["turn"],
                priced_with=pricing_version,
            )

    if mart.manifest().notes.get("priced_with", pricing_version) != pricing_version:
        mart.replace(
            build_mart_rows(mart.read(), quotes, *_UNCONVERTED_COLUMNS),
            priced_with=pricing_version,
        )
    # A previous run may have stopped after committing the totals but before updating the mart.
    upsert_affected_days()
    for increment in iter_batch_increments(
        warehouse.table(STG_TRANSACTIONS), totals, everything=rebuild
    ):
        _apply_increment(increment, totals)
        upsert_affected_days()

    latest_batch_no = max(totals.manifest().notes.get("batches", ()), default=0)
    merge_action = (
        F.when(F.col("first_batch_no") == latest_batch_no, "inserted")
        .when(F.col("last_batch_no") == latest_batch_no, "updated")
        .otherwise("kept")
    )
    return mart.read().select(
        *GLOBAL_METRICS.columns, merge_action.alias("merge_action")
    )


def _apply_increment(increment: BatchIncrement, totals: Table) -> None:
    """Overwrite the totals for the increment's batches, recording in the same commit which mart days need a refresh."""
    totals.fold_recent()
    metadata = totals.manifest().notes
    batch_numbers = increment.batch_numbers
    sender_totals = (
        with_day_and_month(increment.rows)
        .groupBy("batch_no", *_SENDER_DAY_COLUMNS)
        .agg(*additive_totals())
    )
    write_result = totals.write(sender_totals, batches=F.collect_set("batch_no"))
    changed_totals, existing_batches = write_result.read(), set(
        metadata.get("batches", ())
    )
    if existing_batches.intersection(batch_numbers):
        changed_totals = changed_totals.unionByName(
            totals.read().filter(totals.in_slices(batch_numbers))
        )
    totals.replace_slices(
        write_result,
        batch_numbers,
        turn=metadata.get("turn", 0) + 1,
        touched=[
            day and day.isoformat()
            for day in collect_distinct_days(
                changed_totals.filter(has_internal_sender()), "day"
            )
        ],
        batches=sorted(
            existing_batches.difference(batch_numbers).union(
                write_result.metrics["batches"]
            )
        ),
        **increment.notes,
    )


def _aggregate_sender_totals(sender_totals: DataFrame) -> DataFrame:
    grouping_keys = F.col("day").alias("date_update"), F.col("currency_code").alias(
        "currency_from"
    )
    return (
        sender_totals.filter(has_internal_sender())
        .groupBy(*grouping_keys)
        .agg(
            *(F.sum(column).alias(column) for column in _ADDITIVE_COLUMNS),
            F.count_distinct("account_number_from").alias("senders"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
        )
    )
