"""Forecast daily transaction counts per currency.

Weekly seasonality and trend are fitted across all currencies, since most have too little data to fit
individually. Each currency then gets its own level, weighted towards recent days, and its own weekday adjustment,
shrunk towards the global pattern at low volume. Outliers such as sales peaks and outages are excluded from all
estimates.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal
from strongroom.functions.money import coalesce_zero
from strongroom.model import STG_TRANSACTIONS
from strongroom.plans.analytics.activity import select_sender_activity
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import read_table

HALF_LIFE_DAYS = 28
"""Half-life of the exponential decay weights used to estimate a currency's level."""

MIN_TRAINING_DAYS = 14
"""Separating trend and outliers from weekly seasonality requires two observations of every weekday."""

PRIOR_ROWS = 1000
"""Prior strength: the row count per weekday at which a currency's seasonality and the global one have equal weight."""


def fit_seasonal_trend(
    totals: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear trend with multiplicative weekly seasonality to consecutive daily totals.

    Returns:
        The expected totals for the training days and the following ``horizon`` days, and a boolean mask
        of the training days that are inliers.
    """
    days = np.arange(len(totals) + horizon)
    train_days = days[: len(totals)]
    weekday = days % 7
    totals_by_weekday = [totals[offset::7] for offset in range(7)]
    baseline = np.array(
        [np.median(values) or np.mean(values) for values in totals_by_weekday]
    )[weekday]
    deseasonalized = np.divide(
        totals,
        baseline[train_days],
        out=np.ones(len(totals)),
        where=baseline[train_days] > 0,
    )
    inliers, trend = np.full(len(totals), True), np.ones(len(days))
    for _ in range(2):
        trend = np.polyval(
            np.polyfit(train_days[inliers], deseasonalized[inliers], 1), days
        ).clip(min=0)
        abs_error = np.abs(deseasonalized - trend[train_days])
        inliers = abs_error <= 5 * np.median(abs_error) + 1e-9
    observed, fitted = (
        np.bincount(weekday[train_days][inliers], values[inliers], minlength=7)
        for values in (totals, trend[train_days])
    )
    return (
        np.divide(
            observed[weekday], fitted[weekday], out=baseline, where=fitted[weekday] > 0
        )
        * trend,
        inliers,
    )


def forecast_daily_counts(
    daily_counts: DataFrame, train_from: date, train_through: date, horizon: int
) -> DataFrame:
    """Forecast the daily ``count`` after training, returning ``currency_code``, ``day`` and ``forecast_rows``."""
    training = daily_counts.filter(F.col("day").between(train_from, train_through))
    n_train = (train_through - train_from).days + 1
    days = [train_from + timedelta(offset) for offset in range(n_train + horizon)]
    # Collects only one row per training day.
    totals = dict(training.groupBy("day").sum("count").collect())
    expected, inliers = fit_seasonal_trend(
        np.array([totals.get(day, 0) for day in days[:n_train]], dtype=float), horizon
    )
    weights = np.append(
        inliers * 0.5 ** (np.arange(n_train)[::-1] / HALF_LIFE_DAYS), np.zeros(horizon)
    )
    expected_by_weekday = np.bincount(
        np.arange(len(days)) % 7, weights * expected, minlength=7
    )

    offset = F.datediff("day", F.lit(train_from))
    weighted_count = F.col("count") * F.get(_array_literal(weights), offset)
    currency_stats = training.groupBy("currency_code").agg(
        (F.sum(weighted_count) / (float(expected_by_weekday.sum()) or 1.0)).alias(
            "level"
        ),
        F.array(
            *(
                coalesce_zero(F.sum(F.when(offset % 7 == weekday, weighted_count)))
                for weekday in range(7)
            )
        ).alias("seen"),
    )
    forecast_days = currency_stats.withColumn(
        "day", F.explode(F.sequence(F.lit(days[n_train]), F.lit(days[-1])))
    )
    expected_weekday_count = F.col("level") * F.get(
        _array_literal(expected_by_weekday), offset % 7
    )
    weekday_adjustment = (F.get("seen", offset % 7) + PRIOR_ROWS) / (
        expected_weekday_count + PRIOR_ROWS
    )
    forecast_rows = (
        F.get(_array_literal(expected), offset) * F.col("level") * weekday_adjustment
    )
    return forecast_days.select(
        "currency_code", "day", forecast_rows.alias("forecast_rows")
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(sql_literal, values.tolist()))})")


def volume_forecast(
    spark: SparkSession,
    location: str,
    train_from: date = date(2022, 10, 1),
    train_through: date = date(2023, 1, 14),
    horizon: int = 14,
) -> DataFrame:
    """Forecast daily row counts from internal senders per currency, and return them with the actual counts."""
    if (train_through - train_from).days + 1 < MIN_TRAINING_DAYS or horizon < 1:
        raise ValueError(
            f"the training period needs at least {MIN_TRAINING_DAYS} days, and the horizon one"
        )
    activity = select_sender_activity(read_table(spark, location, STG_TRANSACTIONS))
    daily_counts = materialize(
        activity.groupBy("currency_code", F.col("activity_day").alias("day")).count()
    ).read()
    joined = forecast_daily_counts(
        daily_counts, train_from, train_through, horizon
    ).join(daily_counts, ["currency_code", "day"], "left")
    return joined.selectExpr(
        "currency_code",
        "day AS forecast_day",
        "coalesce(count, 0) AS actual_rows",
        "forecast_rows",
    )
