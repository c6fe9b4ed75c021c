"""Chargeback probability model for completed payments.

A logistic regression on features available when the payment completes: the chargeback history of its type and
receiver, its amount relative to the currency's average, the currency's share of payments in its country, and whether
it was made at night. The features are deliberately binned coarsely. Payments with identical features are aggregated
into one weighted row, so the regression iterates over a small table regardless of the number of payments.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.literals import moment
from strongroom.functions.money import coalesce_zero, safe_divide
from strongroom.model import CHARGEBACK, DONE, STG_TRANSACTIONS
from strongroom.operators.joins import skew_join
from strongroom.session import run_concurrently
from strongroom.sources.parquet import write_parquet
from strongroom.sources.scratch import materialize
from strongroom.sources.storage import escape_glob
from strongroom.sources.warehouse import Warehouse

PRIOR_CHARGEBACKS = 2
"""Smoothing pseudo-count: at this many expected chargebacks, a group's history and the base rate have equal weight."""

NIGHT_END_HOUR = 6

_MODELS_DIR = "chargeback_models"
_SCORE_BINS = 100_000

# Each feature is rounded to the nearest multiple of its bin width.
_FEATURE_BIN_WIDTHS = {
    "type_risk": 0.1,
    "receiver_risk": 0.2,
    "relative_size": 0.25,
    "currency_share": 0.25,
    "at_night": 1.0,
}


def build_labelled_payments(transactions: DataFrame) -> DataFrame:
    """Return each operation with a timestamped 'done' row, using only the earliest such row, with its ``label``."""
    status = F.col("status")
    payment_struct = F.struct(
        "transaction_dt",
        "transaction_type",
        "amount",
        "currency_code",
        "country",
        "account_number_to",
    )
    first_done = F.min(
        F.when((status == DONE) & F.isnotnull("transaction_dt"), payment_struct)
    )
    return (
        transactions.filter(status.isin(DONE, CHARGEBACK) & F.isnotnull("operation_id"))
        .groupBy("operation_id")
        .agg(
            first_done.alias("done"),
            F.bool_or(status == CHARGEBACK).cast("int").alias("label"),
        )
        .filter(F.isnotnull("done"))
        .selectExpr(
            "operation_id",
            "done.transaction_dt AS done_dt",
            "label",
            "log1p(abs(CAST(done.amount AS double))) AS size",
            "done.transaction_type AS type",
            "done.account_number_to AS receiver",
            "struct(done.country, done.currency_code) AS market",
        )
    )


@dataclass(frozen=True)
class RiskModel:
    """A trained chargeback risk model.

    Attributes:
        base_rate: the fraction of training payments that were charged back.
        profiles: lookup tables for 'type', 'receiver' and 'market', each keyed by the column of that name.
        weights: the intercept and the coefficient of each feature. None if all payments had the same
            label, in which case every score is the base rate.
    """

    base_rate: float
    profiles: Mapping[str, DataFrame]
    weights: Mapping[str, float] | None = None

    @classmethod
    def train(cls, warehouse: Warehouse, payments: DataFrame) -> RiskModel:
        """Train on labelled payments and save the model to the warehouse as a new version."""
        spark = warehouse.spark
        root = warehouse.root
        model_dir = warehouse.table(_MODELS_DIR).new_folder()
        profiles = {
            "type": _count_chargebacks_by(payments, "type"),
            "market": _build_market_profiles(payments),
            "receiver": _count_chargebacks_by(payments, "receiver"),
        }
        base_rate = F.expr("sum(type_chargebacks) / sum(type_payments)")
        write_tasks = {
            key: partial(write_parquet, spark, profile, f"{model_dir}/{key}")
            for key, profile in profiles.items()
        }
        write_tasks["type"] = partial(write_tasks["type"], base_rate=base_rate)
        write_results = dict(
            zip(write_tasks, run_concurrently(spark, *write_tasks.values()))
        )

        model = cls(
            write_results["type"].metrics["base_rate"] or 0.0,
            {key: result.read() for key, result in write_results.items()},
        )
        if 0 < model.base_rate < 1:
            model = replace(
                model,
                weights=_fit_coefficients(model._features(payments, in_training=True)),
            )
        paths = {
            key: root.relative(result.path) for key, result in write_results.items()
        }
        metadata_path = (
            f"{_MODELS_DIR}/{len(root.names(f'{_MODELS_DIR}/*.json')):06d}.json"
        )
        root.create_json(
            metadata_path,
            {"base_rate": model.base_rate, "weights": model.weights, "profiles": paths},
        )
        return model

    @classmethod
    def load(cls, warehouse: Warehouse) -> RiskModel:
        """Load the most recently saved model."""
        root = warehouse.root
        if not (filename := root.last_name(f"{_MODELS_DIR}/*.json")):
            raise FileNotFoundError(
                f"no chargeback model was trained in {root.location}"
            )
        metadata = root.read_json(f"{_MODELS_DIR}/{filename}")
        paths = {
            key: escape_glob(root.resolve(path))
            for key, path in metadata["profiles"].items()
        }
        profiles = {key: root.spark.read.parquet(path) for key, path in paths.items()}
        return cls(metadata["base_rate"], profiles, metadata["weights"])

    def score(self, payments: DataFrame) -> DataFrame:
        """Add the predicted chargeback probability as ``score``. Labels are not used."""
        if self.weights is None:
            return payments.withColumn("score", F.lit(self.base_rate))
        log_odds = sum(
            (self.weights[name] * F.col(name) for name in _FEATURE_BIN_WIDTHS),
            self.weights["intercept"],
        )
        probability = 1 / (1 + F.exp(-log_odds))
        return self._features(payments, in_training=False).select(
            *payments.columns, probability.alias("score")
        )

    def _features(self, payments: DataFrame, in_training: bool) -> DataFrame:
        enriched = payments
        for key, profile in self.profiles.items():
            enriched = skew_join(enriched, profile, key, keys_like=payments)
        raw_features = {
            "type_risk": self._risk("type", in_training),
            "receiver_risk": self._risk("receiver", in_training),
            # Clip outliers so that an amount mistyped by many digits cannot dominate the fit.
            "relative_size": F.expr(
                "greatest(-4, least(4, coalesce(size - usual_size, 0)))"
            ),
            "currency_share": F.col("currency_share"),
            "at_night": (F.hour("done_dt") < NIGHT_END_HOUR).cast("int"),
        }
        return enriched.withColumns(
            {
                name: F.rint(coalesce_zero(raw_features[name]) / width) * width
                for name, width in _FEATURE_BIN_WIDTHS.items()
            }
        )

    def _risk(self, key: str, in_training: bool) -> Column:
        """Return the smoothed log relative risk for ``key``. Training uses leave-one-out to avoid target leakage."""
        own_payment, own_chargeback = (1, F.col("label")) if in_training else (0, 0)
        observed = F.col(f"{key}_chargebacks") - own_chargeback
        expected = (F.col(f"{key}_payments") - own_payment) * self.base_rate
        return F.ln((observed + PRIOR_CHARGEBACKS) / (expected + PRIOR_CHARGEBACKS))


def _count_chargebacks_by(payments: DataFrame, key: str) -> DataFrame:
    return payments.groupBy(key).agg(
        F.count("*").alias(f"{key}_payments"),
        F.sum("label").alias(f"{key}_chargebacks"),
    )


def _build_market_profiles(payments: DataFrame) -> DataFrame:
    """Return, per country and currency, the currency's global mean log amount and share of the country's payments."""
    currency_window, country_window = (
        Window.partitionBy(f"market.{field}") for field in ("currency_code", "country")
    )
    mean_log_amount = safe_divide(
        F.sum(F.sum("size")).over(currency_window),
        F.sum(F.count("size")).over(currency_window),
    )
    currency_share = safe_divide(F.count("*"), F.sum(F.count("*")).over(country_window))
    return payments.groupBy("market").agg(
        mean_log_amount.alias("usual_size"), currency_share.alias("currency_share")
    )


def _fit_coefficients(features: DataFrame) -> dict[str, float]:
    weighted_samples = materialize(
        features.groupBy(*_FEATURE_BIN_WIDTHS, "label").count()
    ).read()
    regression = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4)
    model = regression.fit(
        weighted_samples.withColumn(
            "features", array_to_vector(F.array(*_FEATURE_BIN_WIDTHS))
        )
    )
    return {
        "intercept": model.intercept,
        **dict(zip(_FEATURE_BIN_WIDTHS, model.coefficients.toArray().tolist())),
    }


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the operation and chargeback counts, the area under the ROC curve and the Brier score.

    Scores are grouped into a fixed number of bins, which bounds the size of the unpartitioned window.
    """
    bins = predictions.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.expr("sum(label) AS bad"),
        F.expr("sum(1 - label) AS good"),
        F.expr("sum(pow(score - label, 2)) AS error"),
    )
    return bins.withColumn(
        "good_so_far", F.sum("good").over(Window.orderBy("bin"))
    ).selectExpr(
        "coalesce(sum(bad + good), 0) AS operations",
        "coalesce(sum(bad), 0) AS chargebacks",
        "try_divide(sum(bad * (good_so_far - good / 2)), CAST(sum(bad) AS double) * sum(good)) AS area_under_roc",
        "sum(error) / sum(bad + good) AS brier_score",
    )


def chargeback_risk(
    spark: SparkSession, location: str, train_before: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Train on payments completed before ``train_before`` and predict the chargeback probability of the rest.

    The model is saved for :meth:`RiskModel.load`. Scores are written to ``chargeback_scores`` and evaluation metrics
    to ``chargeback_model_quality``.
    """
    warehouse = Warehouse.open(spark, location)
    payments = materialize(
        build_labelled_payments(warehouse.read(STG_TRANSACTIONS))
    ).read()
    is_before_cutoff = F.col("done_dt") < moment(train_before)
    predictions = RiskModel.train(warehouse, payments.filter(is_before_cutoff)).score(
        payments.filter(~is_before_cutoff)
    )
    scores = warehouse.publish(
        "chargeback_scores",
        predictions.select("operation_id", "done_dt", "label", "score"),
    )
    warehouse.publish("chargeback_model_quality", evaluate_scores(scores))
    return scores
