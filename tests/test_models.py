"""Tests for the ML jobs: holdout accuracy, data leakage and degenerate inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from strongroom.model import STG_TRANSACTIONS
from strongroom.plans import models
from strongroom.plans.analytics.sql import COMPLETED_PAYMENTS
from strongroom.plans.models.chargebacks import RiskModel, build_labelled_payments
from strongroom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_reports
from tests.compare import assert_same_rows, sort_rows, run_query, collect_sorted_rows
from tests.samples import at, op, make_report, write_exports


@pytest.fixture
def warehouse(spark, sample_data, tmp_path):
    return Warehouse.create(spark, str(tmp_path), str(sample_data / "sf0.1"))


def test_chargeback_model_meets_holdout_auc_and_reproduces_scores_after_reload(
    spark, warehouse
):
    scored_df = models.chargeback_risk(spark, warehouse.root.location)
    labels, scores = np.array(collect_sorted_rows(scored_df, "label", "score")).T
    positive_scores = scores[labels == 1]
    negative_scores = np.sort(scores[labels == 0])
    auc = (
        np.mean(
            np.searchsorted(negative_scores, positive_scores, "left")
            + np.searchsorted(negative_scores, positive_scores, "right")
        )
        / 2
        / len(negative_scores)
    )
    assert auc >= 0.75
    assert warehouse.read(
        "chargeback_model_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)

    holdout_df = (
        build_labelled_payments(warehouse.read(STG_TRANSACTIONS))
        .filter("year(done_dt) >= 2023")
        .drop("label")
    )
    rescored_df = RiskModel.load(warehouse).score(holdout_df)
    assert_same_rows(
        collect_sorted_rows(rescored_df, "operation_id", "score"),
        collect_sorted_rows(scored_df, "operation_id", "score"),
    )


def test_holdout_labels_do_not_leak_into_chargeback_scores(spark, awkward, tmp_path):
    reports = generate_edge_case_reports()
    completion_times = defaultdict(list)
    for row in reports:
        if row.status == "done" and row.operation and row.time:
            completion_times[row.operation].append(row.time)
    holdout = {
        operation: min(timestamps)
        for operation, timestamps in completion_times.items()
        if min(timestamps).year >= 2023
    }
    chargeback_ids = {row.operation for row in reports if row.status == "chargeback"}
    scored_rows = collect_sorted_rows(models.chargeback_risk(spark, awkward))
    assert [row[:3] for row in scored_rows] == sort_rows(
        (*item, item[0] in chargeback_ids) for item in holdout.items()
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)

    masked_reports = [
        row
        for row in reports
        if row.status != "chargeback" or row.operation not in holdout
    ]
    rescored_df = models.chargeback_risk(
        spark, write_exports(tmp_path, stg_transactions=masked_reports)
    )
    assert chargeback_ids & set(holdout)
    assert [row[3] for row in collect_sorted_rows(rescored_df)] == pytest.approx(
        [row[3] for row in scored_rows], rel=1e-9
    )


@pytest.mark.parametrize(
    "training",
    [[], [make_report(1)], [make_report(1), make_report(1, status="chargeback")]],
)
def test_chargeback_scores_are_constant_for_empty_or_single_class_training_data(
    spark, tmp_path, training
):
    holdout = [
        make_report(2, "2023-01-01"),
        make_report(3, "2023-01-02", amount=None, kind=None),
        make_report(3, status="chargeback"),
    ]
    scores = collect_sorted_rows(
        models.chargeback_risk(
            spark, write_exports(tmp_path, stg_transactions=training + holdout)
        ),
        "score",
    )
    assert scores[0] == scores[1] and 0 <= scores[0][0] <= 1


def check_segments(rows: list[tuple]) -> float:
    """Assert that the rows form five k-means segments and return the fraction of variance unexplained."""
    log_features = np.log1p([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    distances = np.array(
        [
            (
                (scaled_features - scaled_features[segments == segment].mean(axis=0))
                ** 2
            ).sum(axis=1)
            for segment in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.97
    return np.choose(segments, distances).sum() / (scaled_features**2).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, sample_data, tmp_path, scale):
    warehouse = Warehouse.create(spark, str(tmp_path), str(sample_data / scale))
    segments_df = models.account_segments(spark, warehouse.root.location)
    assert check_segments(collect_sorted_rows(segments_df)) <= 0.2
    segment_sizes = collect_sorted_rows(
        warehouse.read("account_segment_profiles"), "segment", "accounts"
    )
    assert segment_sizes == collect_sorted_rows(segments_df.groupBy("segment").count())


def test_segments_on_edge_cases(spark, awkward):
    activity_by_sender = defaultdict(list)
    for row in generate_edge_case_reports():
        if row.sender not in (None, -1):
            activity_by_sender[row.sender].append(
                (row.operation, row.receiver, row.time and row.time.date())
            )
    expected = [
        (account, *(len(set(values) - {None}) for values in zip(*rows)))
        for account, rows in activity_by_sender.items()
    ]
    actual = collect_sorted_rows(models.account_segments(spark, awkward))
    assert [row[:4] for row in actual] == sort_rows(expected)
    check_segments(actual)


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_matches_distinct_account_profiles_up_to_five(
    spark, tmp_path, kinds
):
    staged = [
        make_report(i + 1, sender=sender)
        for sender in range(2 * kinds)
        for i in range(sender // 2 + 1)
    ]
    segments = collect_sorted_rows(
        models.account_segments(
            spark, write_exports(tmp_path, stg_transactions=staged)
        ),
        "segment",
    )
    assert set(segments) == set(zip(range(min(kinds, 5))))


def test_forecast_outperforms_trailing_mean_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    baseline_sql = """
        SELECT currency_code, count(*) / 28 FROM stg_transactions
        WHERE account_number_from <> -1 AND CAST(transaction_dt AS DATE) BETWEEN '2022-12-18' AND '2023-01-14'
        GROUP BY currency_code"""
    baseline_means = dict(run_query(data_dir, baseline_sql))
    forecast_rows = collect_sorted_rows(models.volume_forecast(spark, data_dir))
    total_abs_error = sum(
        abs(actual - forecast) for _, _, actual, forecast in forecast_rows
    )
    assert total_abs_error <= 0.85 * sum(
        abs(actual - baseline_means.get(code, 0))
        for code, _, actual, _ in forecast_rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, tmp_path
):
    def get_typical_volume(day: date) -> int:
        return 5 if day.weekday() >= 5 else 20

    training_days = [at("2022-10-01") + timedelta(offset) for offset in range(106)]
    staged = [
        make_report(1, day)
        for day in training_days
        for _ in range(get_typical_volume(day))
    ] + [make_report(1, "2023-01-10")] * 500
    future_rows = [make_report(1, "2023-01-15")] * 300 + [
        make_report(1, "2023-01-16", code="new")
    ]
    forecast_rows = collect_sorted_rows(
        models.volume_forecast(
            spark, write_exports(tmp_path, stg_transactions=staged + future_rows)
        )
    )
    forecast_days = [date(2023, 1, day) for day in range(15, 29)]
    assert forecast_rows == [
        ("101", day, 300 * (day.day == 15), pytest.approx(get_typical_volume(day)))
        for day in forecast_days
    ]


def test_forecast_is_finite_on_edge_cases(spark, awkward):
    forecast_rows = collect_sorted_rows(models.volume_forecast(spark, awkward))
    assert len(forecast_rows) == 14 * len(
        {row.code for row in generate_edge_case_reports()} - {None}
    )
    assert all(0 <= forecast < math.inf for *_, forecast in forecast_rows)


def test_anomalous_payments_score_highest_and_report_main_reason(
    spark, either_size, tmp_path
):
    typical_payments = [
        make_report(i, amount=90 + i % 20, receiver=20 + i % 2) for i in range(10, 200)
    ]
    night_payments = [
        make_report(i, "2022-10-01 03:00", sender=11, amount=50_000)
        for i in range(200, 230)
    ]
    anomalies = {
        "amount": make_report(1, amount=50_000),
        "hour": make_report(2, "2022-10-01 03:00"),
        "country": make_report(3, country="keldmark"),
        "payee": make_report(4, receiver=99),
    }
    exports_dir = write_exports(
        tmp_path,
        stg_transactions=[
            *typical_payments,
            *night_payments,
            *anomalies.values(),
            make_report(5, sender=12),
        ],
    )
    scored_rows = collect_sorted_rows(
        models.transaction_anomaly_scores(spark, exports_dir),
        "score",
        "operation_id",
        "main_reason",
    )
    assert {row[1:] for row in sorted(scored_rows)[-4:]} == {
        (op(i), reason) for i, reason in enumerate(anomalies, 1)
    }


def test_every_edge_case_payment_gets_finite_anomaly_score(spark, awkward):
    scores = collect_sorted_rows(
        models.transaction_anomaly_scores(spark, awkward), "operation_id", "score"
    )
    completed_ids = run_query(
        awkward,
        f"SELECT operation_id FROM ({COMPLETED_PAYMENTS}) WHERE account_number_from <> -1",
    )
    assert [row[:1] for row in scores] == sort_rows(completed_ids)
    assert all(0 <= score < math.inf for _, score in scores)


def test_new_payee_is_not_anomalous_for_account_that_always_pays_new_payees(
    spark, tmp_path
):
    repeat_payments = [make_report(i, amount=90 + i % 20) for i in range(100, 400)]
    payouts = [
        make_report(i, sender=11, receiver=i, amount=90 + i % 20)
        for i in range(1000, 3000)
    ]
    anomalies = [
        make_report(1, sender=11, receiver=1, amount=50_000),
        make_report(2, sender=11, receiver=2, amount=-100),
        make_report(3, "2022-10-01 03:00", sender=11, receiver=3),
        make_report(4, sender=11, receiver=4, country="keldmark"),
        make_report(5, receiver=99),
    ]
    exports_dir = write_exports(
        tmp_path, stg_transactions=repeat_payments + payouts + anomalies
    )
    ranked_rows = sorted(
        collect_sorted_rows(
            models.transaction_anomaly_scores(spark, exports_dir),
            "score",
            "operation_id",
            "account",
        )
    )
    assert {row[1] for row in ranked_rows[-5:]} == {row.operation for row in anomalies}
    medians = [
        np.median([score for score, _, sender in ranked_rows if sender == account])
        for account in (10, 11)
    ]
    assert medians[0] == pytest.approx(medians[1], abs=0.1)


def test_forecast_rejects_training_window_shorter_than_two_weeks(spark, empty):
    with pytest.raises(ValueError, match="14 days"):
        models.volume_forecast(spark, empty, date(2022, 10, 1), date(2022, 10, 13))
