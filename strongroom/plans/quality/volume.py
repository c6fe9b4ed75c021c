"""Staging volume alerts that detect silently failed or duplicated loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.times import day_of
from strongroom.model import STG_TRANSACTIONS
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import read_table

BASELINE_WEEKS = 4


def dq_volume_alerts(
    spark: SparkSession,
    location: str,
    since: date = date(2022, 10, 1),
    min_baseline: int = 10,
    drop_ratio: float = 0.5,
    surge_ratio: float = 1.5,
) -> DataFrame:
    """Flag days when a currency's row count is far below or above its baseline, including days with no rows.

    The baseline is the median for the same weekday over the previous four weeks. Each currency is evaluated from
    four weeks after the later of its first day and ``since``, through the last day in staging. Days with a
    baseline below ``min_baseline`` rows are skipped.
    """
    transactions = read_table(spark, location, STG_TRANSACTIONS)
    daily_counts = materialize(
        transactions.groupBy(
            "currency_code", day_of("transaction_dt").alias("day")
        ).count()
    ).read()
    start = F.greatest(
        F.min("day").over(Window.partitionBy("currency_code")), F.lit(since)
    )

    # Explode each count to the days that use it as a baseline. This covers empty days without a calendar table.
    week_offsets = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    exploded = (
        daily_counts.dropna()
        .withColumn("start", start)
        .withColumn("weeks", week_offsets)
    )
    current_count, *lagged_counts = (
        F.expr(f"sum(IF(weeks = {weeks_ago}, count, 0))")
        for weeks_ago in range(BASELINE_WEEKS + 1)
    )
    sorted_counts = F.sort_array(F.array(*lagged_counts))
    median = (
        sorted_counts[(BASELINE_WEEKS - 1) // 2] + sorted_counts[BASELINE_WEEKS // 2]
    ) / 2
    grouped = exploded.groupBy(
        "currency_code", "start", F.expr("date_add(day, 7 * weeks) AS alert_day")
    )
    daily_stats = grouped.agg(
        current_count.alias("row_count"), median.alias("usual_rows")
    )

    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    in_date_range = F.col("alert_day").between(
        F.date_add("start", 7 * BASELINE_WEEKS),
        daily_counts.select(F.max("day")).scalar(),
    )
    alert = F.when(row_count < drop_ratio * baseline, "drop").when(
        row_count > surge_ratio * baseline, "surge"
    )
    return (
        daily_stats.filter(in_date_range & (baseline >= min_baseline))
        .withColumn("alert", alert)
        .dropna()
        .drop("start")
    )
