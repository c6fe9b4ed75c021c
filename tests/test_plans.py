"""Tests for query plan properties that affect scalability: scan pruning, shuffle counts and partition balance."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model import S_TRANSACTION_DETAILS, STG_CURRENCIES, STG_TRANSACTIONS
from strongroom.operators.groups import with_group_totals
from strongroom.operators.increments import find_earliest_new_rows, find_new_rows
from strongroom.operators.joins import skew_join
from strongroom.operators.sequences import with_next_state
from strongroom.operators.skew import find_hot_keys
from strongroom.plans.analytics import top_senders
from strongroom.plans.ingest.lines import validate_lines
from strongroom.plans.mart.metrics import daily_metrics
from strongroom.plans.quotes import get_latest_quotes
from strongroom.plans.vault.deltas import new_details
from strongroom.sources.deliveries import TRANSACTION_FILES, read_delivery
from strongroom.sources.warehouse import read_tables
from tests.settings import settings

NUM_ROWS = 60_000


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def get_scanned_columns(df: DataFrame) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    ]


@pytest.fixture
def fixed_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_mart_pushes_down_filters_and_prunes_columns(spark, awkward):
    transactions_df, rates_df = read_tables(
        spark, awkward, STG_TRANSACTIONS, STG_CURRENCIES
    )
    mart_df = daily_metrics(transactions_df, get_latest_quotes(rates_df, "101"))
    assert "Not(EqualTo(account_number_from,-1))" in get_query_plan(mart_df)
    assert [
        "operation_id",
        "account_number_from",
        "currency_code",
        "amount",
        "transaction_dt",
    ] in get_scanned_columns(mart_df)


def test_load_scans_only_key_columns_of_target_table(spark, awkward):
    new_df = new_details(
        *read_tables(spark, awkward, STG_TRANSACTIONS, S_TRANSACTION_DETAILS)
    )
    assert get_scanned_columns(new_df)[1:] == [["operation_id", "status"]]


def test_lines_are_split_once_in_jvm_without_shuffle(spark, awkward):
    plan = get_query_plan(
        validate_lines(
            read_delivery(spark, awkward, TRANSACTION_FILES).lines, TRANSACTION_FILES
        )
    )
    assert plan.count("split(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_top_senders_applies_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial",
        get_query_plan(top_senders(spark, awkward)),
    )


def test_new_row_detection_minimizes_shuffles_without_hot_keys(spark, as_if_large):
    incoming_df = spark.range(NUM_ROWS).selectExpr("-id AS key", "id AS value")
    existing_df = spark.range(9).selectExpr("-id AS key")
    assert not find_hot_keys(incoming_df, ["key"])
    assert count_shuffles(find_new_rows(incoming_df, existing_df, ["key"])) == 2
    assert (
        count_shuffles(
            find_earliest_new_rows(incoming_df, existing_df, ["key"], "value")
        )
        == 1
    )


def test_skew_join_broadcasts_only_small_tables(spark):
    df = spark.range(10)
    assert "BroadcastExchange" in get_query_plan(skew_join(df, spark.range(10), "id"))
    assert "BroadcastExchange" not in get_query_plan(
        skew_join(df, spark.range(10**10), "id")
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_skew_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, fixed_partitions, hot
):
    skewed_df = spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        f"IF(id % 3 = 0, {hot}, id) AS id"
    )
    assert (
        get_max_partition_share(skewed_df.join(spark.range(NUM_ROWS), "id", "left"))
        > 0.4
    )
    assert (
        get_max_partition_share(skew_join(skewed_df, spark.range(NUM_ROWS), "id"))
        < 0.25
    )


def test_window_operators_spread_hot_key_across_partitions(spark, fixed_partitions):
    time_expr = "TIMESTAMP_NTZ '2022-10-01' + id * INTERVAL 1 SECOND AS time"
    skewed_df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "'done' AS state", time_expr
    )
    assert get_max_partition_share(with_next_state(skewed_df)) < 0.25
    assert (
        get_max_partition_share(
            with_group_totals(skewed_df, "key", {(): {"size": F.count("*")}})
        )
        < 0.25
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()
