"""Behavioural segmentation of sender accounts, using k-means on operation, receiver and active day counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.literals import sql_literal
from strongroom.functions.times import day_of
from strongroom.model import STG_TRANSACTIONS
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse

_ACTIVITY_FEATURES = ("operations", "receivers", "active_days")

Centroid = Sequence[float]


def aggregate_account_activity(transactions: DataFrame) -> DataFrame:
    """Count distinct ``operations``, ``receivers`` and ``active_days`` per internal sender."""
    return (
        transactions.filter(has_internal_sender())
        .groupBy(F.col("account_number_from").alias("account"))
        .agg(
            F.count_distinct("operation_id").alias("operations"),
            F.count_distinct("account_number_to").alias("receivers"),
            F.count_distinct(day_of("transaction_dt")).alias("active_days"),
        )
    )


def fit_centroids(accounts: DataFrame, k: int) -> list[Centroid]:
    """Fit up to ``k`` centroids to the feature arrays in ``point``, ordered from least to most active.

    Duplicate points are first aggregated into one weighted point to keep the k-means input small. No cluster
    is empty, and fewer than ``k`` centroids are returned only if there are fewer than ``k`` distinct points.
    """
    point_counts = materialize(accounts.groupBy("point").count())
    points, centroids = point_counts.read(), []
    if point_counts.row_count > k > 1:
        k_means = KMeans(k=k, weightCol="count", maxIter=100, tol=1e-3, seed=1)
        model = k_means.fit(points.withColumn("features", array_to_vector("point")))
        centroids = _drop_unused_centroids(
            points, [centroid.tolist() for centroid in model.clusterCenters()]
        )
    while len(centroids) < min(k, point_counts.row_count):
        farthest_point = (
            F.max_by("point", F.array_min(_squared_distances(centroids)))
            if centroids
            else F.min("point")
        )
        centroids = _drop_unused_centroids(
            points, [*centroids, points.agg(farthest_point).first()[0]]
        )
    return sorted(centroids, key=sum)


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {sql_literal(coord)}, 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _drop_unused_centroids(
    points: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid]:
    return [
        centroids[index]
        for index in sorted(
            points.agg(F.collect_set(_nearest_centroid_index(centroids))).first()[0]
        )
    ]


def account_segments(
    spark: SparkSession, location: str, segments: int = 5
) -> DataFrame:
    """Cluster sender accounts into segments, numbered from least to most active.

    The features are the three activity counts, log-transformed and standardised across all accounts. Each
    segment's size and mean feature vector are written to ``account_segment_profiles``.
    """
    warehouse = Warehouse.open(spark, location)
    log_features = [F.log1p(feature) for feature in _ACTIVITY_FEATURES]
    activity = materialize(
        aggregate_account_activity(warehouse.read(STG_TRANSACTIONS)),
        means=F.array(*map(F.avg, log_features)),
        spreads=F.array(
            *(
                F.when(F.min(column) < F.max(column), F.stddev_pop(column))
                for column in log_features
            )
        ),
    )
    feature_stats = zip(
        log_features, activity.metrics["means"], activity.metrics["spreads"]
    )
    point = F.array(
        *(
            (column - mean) / stddev if stddev else F.lit(0.0)
            for column, mean, stddev in feature_stats
        )
    )
    accounts = activity.read().withColumn("point", point)

    segmented = accounts.withColumn(
        "segment", _nearest_centroid_index(fit_centroids(accounts, segments))
    )
    mean_point = F.array(
        *(F.avg(F.get("point", axis)) for axis in range(len(_ACTIVITY_FEATURES)))
    )
    profiles = segmented.groupBy("segment").agg(
        F.count("*").alias("accounts"),
        mean_point.alias("mean_point"),
        *(F.avg(feature).alias(f"mean_{feature}") for feature in _ACTIVITY_FEATURES),
    )
    warehouse.publish("account_segment_profiles", profiles)
    return segmented.drop("point")
