"""Anomaly scores for completed payments, relative to the sending account's behaviour.

Each payment is compared with the account's other payments on five features: amount, sign, time of day, country and
payee. Each feature yields a surprisal (negative log probability), and the score is their sum. A behavioural feature
contributes only the surprisal above the account's baseline, so a new payee is not anomalous for an account that
always pays new ones. An account with few payments has no established baseline, so its profile is smoothed towards
that of all accounts and its scores stay low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.money import coalesce_zero
from strongroom.model import STG_TRANSACTIONS
from strongroom.operators.groups import with_group_totals
from strongroom.operators.joins import skew_join
from strongroom.operators.skew import with_accurate_size
from strongroom.plans.reports import get_payments
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse

PRIOR_PAYMENTS = 3
"""Weight of the currency-level prior, as a pseudo-count of the account's own payments."""

MIN_VARIANCE = 0.05
"""Variance floor for log amounts, so that a recurring fixed payment doesn't make every change an extreme outlier."""

HOURS_PER_PART_OF_DAY = 4

# Maps each behavioural feature to its source column.
_BEHAVIOUR_FEATURES = {"hour": "part_of_day", "country": "country", "payee": "payee"}
_CATEGORICAL_FEATURES = {**_BEHAVIOUR_FEATURES, "sign": "sign"}
_ANOMALY_REASONS = ("amount", "sign", *_BEHAVIOUR_FEATURES)


def score_payments(payments: DataFrame) -> DataFrame:
    """Add the five ``<reason>_surprise`` columns, their sum as ``score``, and the top contributor as ``main_reason``.

    ``payments`` must have the columns ``account``, ``payee``, ``currency_code``, ``country``, ``amount`` and
    ``transaction_dt``, and is scanned several times. Null values have zero surprisal.
    """
    log_amount = F.log1p(F.abs(F.nullifzero("amount").cast("double")))
    part_of_day = F.floor(F.hour("transaction_dt") / HOURS_PER_PART_OF_DAY)
    features = payments.withColumns(
        {
            "size": log_amount,
            "sign": F.signum("amount").cast("int"),
            "part_of_day": part_of_day,
        }
    )
    log_amount_moments = {
        "sizes": F.count("size"),
        "size_sum": F.sum("size"),
        "square_sum": F.expr("sum(size * size)"),
    }
    profile_aggregates = {
        (): {
            f"{name}_known": F.count(column)
            for name, column in _CATEGORICAL_FEATURES.items()
        },
        ("currency_code",): log_amount_moments,
        **{
            (column,): {f"{name}_alike": F.count(column)}
            for name, column in _CATEGORICAL_FEATURES.items()
        },
    }
    currency_priors = features.groupBy("currency_code").agg(
        F.avg("size").alias("usual"),
        F.var_pop("size").alias("spread"),
        F.array(*(F.expr(f"avg(int(sign = {sign}))") for sign in (-1, 0, 1))).alias(
            "sign_shares"
        ),
    )
    with_profiles = with_group_totals(
        skew_join(features, with_accurate_size(currency_priors), "currency_code"),
        "account",
        profile_aggregates,
    )

    rarities = {
        f"{feature}_rarity": F.ln(F.try_divide(f"{feature}_known", f"{feature}_alike"))
        for feature in _BEHAVIOUR_FEATURES
    }
    amount_surprisals = {
        "amount_surprise": _amount_surprise(),
        "sign_surprise": _sign_surprise(),
    }
    with_rarities = materialize(
        with_profiles.withColumns(amount_surprisals | rarities).select(
            *payments.columns, *amount_surprisals, *rarities
        )
    ).read()
    baseline_aggregates = {
        f"{name}_{agg_func.__name__}": agg_func(name)
        for name in rarities
        for agg_func in (F.avg, F.stddev_pop)
    }
    with_baselines = with_group_totals(
        with_rarities, "account", {(): baseline_aggregates}
    )

    surprisals = {name: F.col(name) for name in amount_surprisals}
    surprisals |= {
        f"{feature}_surprise": _excess_surprisal(feature)
        for feature in _BEHAVIOUR_FEATURES
    }
    top_contributor = F.greatest(
        *(
            F.expr(f"struct({name}_surprise AS surprise, '{name}' AS reason)")
            for name in _ANOMALY_REASONS
        )
    )
    return with_baselines.withColumns(surprisals).select(
        *payments.columns,
        *surprisals,
        F.expr(" + ".join(surprisals)).alias("score"),
        top_contributor["reason"].alias("main_reason"),
    )


def _amount_surprise() -> Column:
    """Return the log amount's surprisal under a Student's t-distribution fitted to the account's other amounts."""
    log_amount = F.col("size")
    prior_mean = F.col("usual")
    effective_count = F.col("sizes") - 1 + PRIOR_PAYMENTS
    mean = (
        F.col("size_sum") - log_amount + PRIOR_PAYMENTS * prior_mean
    ) / effective_count
    mean_square = (
        F.col("square_sum")
        - log_amount * log_amount
        + PRIOR_PAYMENTS * (F.col("spread") + prior_mean * prior_mean)
    ) / effective_count
    variance = F.greatest(mean_square - mean * mean, F.lit(MIN_VARIANCE))
    degrees_of_freedom = F.least(effective_count, F.lit(30))
    return coalesce_zero(
        (degrees_of_freedom + 1)
        / 2
        * F.log1p(F.pow(log_amount - mean, 2) / variance / degrees_of_freedom)
    )


def _sign_surprise() -> Column:
    """Return the surprisal of the amount's sign (positive, zero or negative) given the account's other amounts."""
    smoothed_count = f"sign_alike - 1 + {PRIOR_PAYMENTS} * sign_shares[sign + 1]"
    return coalesce_zero(
        F.expr(f"ln((sign_known - 1 + {PRIOR_PAYMENTS}) / ({smoothed_count}))")
    )


def _excess_surprisal(feature: str) -> Column:
    """Return how far the feature's surprisal exceeds the account's mean surprisal plus one standard deviation.

    That mean is the entropy of the feature for the account.
    """
    return F.expr(
        f"greatest({feature}_rarity - {feature}_rarity_avg - {feature}_rarity_stddev_pop, 0D)"
    )


def transaction_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Write ``payment_anomaly_scores``: each completed payment from an internal sender, with its score and reasons."""
    warehouse = Warehouse.open(spark, location)
    completed = get_payments(warehouse.read(STG_TRANSACTIONS), "country").filter(
        has_internal_sender()
    )
    payments = completed.selectExpr(
        "operation_id",
        "account_number_from AS account",
        "account_number_to AS payee",
        "currency_code",
        "country",
        "amount",
        "transaction_dt",
    )
    return warehouse.publish(
        "payment_anomaly_scores", score_payments(materialize(payments).read())
    )
