"""Denormalized views of the vault: current operations, histories, snapshots and money flows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.literals import moment
from strongroom.functions.money import exact_sum_or_zero
from strongroom.functions.ordering import first_row_by, desc_timestamp, smallest
from strongroom.model import (
    DONE,
    H_ACCOUNTS,
    H_CURRENCY,
    L_TRANSACTIONS,
    S_CURRENCY_HISTORY,
    S_TRANSACTION_DETAILS,
)
from strongroom.operators.joins import skew_join
from strongroom.operators.sequences import build_state_periods
from strongroom.plans.quotes import get_max_daily_rates
from strongroom.plans.reports import get_status_events
from strongroom.plans.vault.deltas import resolve_stored_quotes
from strongroom.plans.vault.hubs import build_account_hub, build_currency_hub
from strongroom.plans.vault.state import STATE_COLUMNS, get_current_states
from strongroom.sources.warehouse import Warehouse, read_table, read_tables

WEEKLY_SNAPSHOTS = (
    datetime(2022, 9, 12),
    datetime(2022, 9, 19),
    datetime(2022, 9, 26),
    datetime(2022, 10, 3),
)

_BUSINESS_KEY_COLUMNS = ("account_from", "account_to", "currency_code")


def resolve_links(
    l_transactions: DataFrame, h_accounts: DataFrame, h_currency: DataFrame
) -> DataFrame:
    """Replace the hub keys of each link row with business keys. Null or unmatched keys resolve to null."""
    account_hub = build_account_hub(h_accounts)
    links = build_currency_hub(h_currency).resolve(
        l_transactions, "h_currency_pk", "currency_code"
    )
    links = account_hub.resolve(
        links, "h_account_from_pk", "account_from", l_transactions
    )
    links = account_hub.resolve(links, "h_account_to_pk", "account_to", l_transactions)
    return links.select("operation_id", *_BUSINESS_KEY_COLUMNS)


def vault_current_operations(spark: SparkSession, location: str) -> DataFrame:
    """Return each link row with its accounts, its currency and its operation's latest status, amount and timestamp."""
    links, accounts, currencies, details = read_tables(
        spark, location, L_TRANSACTIONS, H_ACCOUNTS, H_CURRENCY, S_TRANSACTION_DETAILS
    )
    resolved = resolve_links(links, accounts, currencies)
    current = skew_join(
        resolved, get_current_states(details), "operation_id", keys_like=links
    )
    return current.select("operation_id", *_BUSINESS_KEY_COLUMNS, *STATE_COLUMNS)


def vault_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the status periods of each operation. ``valid_to`` is exclusive, and null for the current status."""
    return build_state_periods(
        get_status_events(read_table(spark, location, S_TRANSACTION_DETAILS))
    ).selectExpr(
        "key AS operation_id",
        "CAST(position AS int) AS step_no",
        "state AS status",
        "time AS valid_from",
        "next_time AS valid_to",
    )


def get_details_as_of(details: DataFrame, snapshots: Sequence[datetime]) -> DataFrame:
    """Return each operation's latest satellite row and row count, among the rows loaded as of each snapshot."""
    snapshot_times = F.array(*map(moment, sorted(set(snapshots))))
    loaded_details = details.withColumn(
        "snapshot_dt", F.explode(snapshot_times)
    ).filter("load_dt <= snapshot_dt")
    latest_row = first_row_by(
        ["hk_transaction_hashdiff", "status", "load_dt"],
        desc_timestamp("transaction_dt"),
        smallest("status"),
        desc_timestamp("load_dt"),
        smallest("hk_transaction_hashdiff"),
    )
    return (
        loaded_details.filter(F.isnotnull("operation_id"))
        .groupBy("operation_id", "snapshot_dt")
        .agg(latest_row.alias("chosen"), F.count("*").alias("known_rows"))
        .select("snapshot_dt", "operation_id", "chosen.*", "known_rows")
    )


def vault_point_in_time(
    spark: SparkSession, location: str, snapshots: Sequence[datetime] = WEEKLY_SNAPSHOTS
) -> DataFrame:
    """Write the point-in-time table ``pit_operations``, with the state of each operation as of each snapshot.

    Snapshots are based on load time, so late-arriving rows never change an earlier snapshot, even if dated before it.
    """
    warehouse = Warehouse.open(spark, location)
    return warehouse.publish(
        "pit_operations",
        get_details_as_of(warehouse.read(S_TRANSACTION_DETAILS), snapshots),
    )


def vault_rate_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return the periods in which each currency pair's rate was constant, with no gaps or overlaps."""
    quotes = get_max_daily_rates(
        resolve_stored_quotes(
            *read_tables(spark, location, S_CURRENCY_HISTORY, H_CURRENCY)
        )
    )
    pair_window = Window.partitionBy("currency_code", "currency_code_with").orderBy(
        "date_update"
    )
    changes = quotes.withColumn(
        "previous_rate", F.lag("rate").over(pair_window)
    ).filter("NOT rate <=> previous_rate")
    return changes.select(
        "currency_code",
        "currency_code_with",
        F.col("date_update").alias("valid_from"),
        F.lead("date_update").over(pair_window).alias("valid_to"),
        "rate",
        "previous_rate",
    )


def vault_account_flows(spark: SparkSession, location: str) -> DataFrame:
    """Write ``bridge_account_flows``: operation counts and completed amounts by sender, receiver and currency.

    An operation contributes the maximum amount of its 'done' rows to every combination it is linked to.
    """
    warehouse = Warehouse.open(spark, location)
    links = warehouse.read(L_TRANSACTIONS)
    resolved = resolve_links(
        links, warehouse.read(H_ACCOUNTS), warehouse.read(H_CURRENCY)
    )
    operations = resolved.dropna(subset=["account_from", "account_to"]).distinct()
    done_amounts = (
        warehouse.read(S_TRANSACTION_DETAILS)
        .filter(F.col("status") == DONE)
        .groupBy("operation_id")
        .agg(F.max("amount").alias("amount"), F.lit(True).alias("is_done"))
    )
    flows = (
        skew_join(operations, done_amounts, "operation_id", keys_like=links)
        .groupBy(*_BUSINESS_KEY_COLUMNS)
        .agg(
            F.count("*").alias("operations"),
            F.count("is_done").alias("done_operations"),
            exact_sum_or_zero("amount").alias("done_amount"),
        )
    )
    return warehouse.publish("bridge_account_flows", flows)
