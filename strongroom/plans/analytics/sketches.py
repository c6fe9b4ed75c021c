"""Approximate aggregates from mergeable sketches. Each task emits one fixed-size sketch per group, regardless of input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.times import month_of
from strongroom.model import DONE, STG_TRANSACTIONS
from strongroom.operators.sets import union_all
from strongroom.plans.analytics.activity import select_sender_activity
from strongroom.sources.warehouse import Warehouse, read_table

HLL_BITS = 15
"""2^15 registers: 16 KB per sketch, with a standard error of 0.6%."""

KLL_SIZE = 8192
"""Keeps a quantile's rank error within about 0.04% of the row count."""

COUNTERS_PER_HOT_ACCOUNT = 50
"""Keeps the count error within 7% of the hot-account threshold."""

MERGE_SALT_BUCKETS = 512
"""Salt buckets for two-stage aggregation over few groups: sketches are merged per bucket, then one task merges the buckets."""


def _merge_salt() -> Column:
    return F.expr(f"spark_partition_id() % {MERGE_SALT_BUCKETS} AS lane")


def approx_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct senders per currency and month. Rows with a null month hold the all-time estimate.

    Writes one HyperLogLog sketch per day and currency to ``daily_sender_sketches``. The estimates are unions of
    these sketches, so any other period can be queried without rescanning transactions.
    """
    warehouse = Warehouse.open(spark, location)
    daily_groups = select_sender_activity(warehouse.read(STG_TRANSACTIONS)).groupBy(
        "activity_day", "currency_code"
    )
    sketches_df = warehouse.publish(
        "daily_sender_sketches",
        daily_groups.agg(F.hll_sketch_agg("account", HLL_BITS).alias("senders")),
    )
    return (
        sketches_df.withColumn(
            "month_start", F.explode(F.array(month_of("activity_day"), F.lit(None)))
        )
        .groupBy("currency_code", "month_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("accounts_estimate")
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, location: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per currency for completed transactions from internal senders.

    A KLL sketch stores 64-bit amounts exactly, so each estimate is an amount that occurs in the data.
    """
    completed_df = read_table(spark, location, STG_TRANSACTIONS).filter(
        (F.col("status") == DONE) & has_internal_sender()
    )
    sketches_df = (
        completed_df.filter(F.isnotnull("amount"))
        .groupBy("currency_code", _merge_salt())
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint("amount", KLL_SIZE).alias("amounts"),
        )
        .groupBy("currency_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.kll_merge_agg_bigint("amounts", KLL_SIZE).alias("amounts"),
        )
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "amounts", F.lit([percent / 100 for percent in percents])
    )
    estimates_by_percent = F.explode(
        F.map_from_arrays(F.lit(list(percents)), estimates)
    ).alias("pct", "amount_estimate")
    return sketches_df.select("*", estimates_by_percent).select(
        "currency_code", "pct", "row_count", "amount_estimate"
    )


def approx_hot_accounts(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in bounded memory: accounts on at least ``share`` of the rows as sender or as receiver.

    Every such account is returned. False positives have at least 80% of that share.
    """
    transactions_df = read_table(spark, location, STG_TRANSACTIONS)
    threshold = 0.9 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(COUNTERS_PER_HOT_ACCOUNT / share)
    sketches_df = union_all(
        transactions_df.filter(F.isnotnull(column))
        .groupBy(_merge_salt())
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
            F.count("*").alias("lane_rows"),
        )
        .groupBy(F.lit(role).alias("account_role"))
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS frequent"
            ),
            F.sum("lane_rows").alias("role_rows"),
        )
        for role, column in (
            ("sender", "account_number_from"),
            ("receiver", "account_number_to"),
        )
    )
    accounts_df = sketches_df.select(
        "account_role",
        F.inline("frequent").alias("account", "rows_estimate"),
        "role_rows",
    )
    return accounts_df.filter(F.col("rows_estimate") >= threshold * F.col("role_rows"))
