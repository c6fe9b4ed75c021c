"""Compare sketch estimates with exact results, using enough rows to force every sketch into estimation mode."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from strongroom.plans import analytics
from tests.awkward import generate_edge_case_reports
from tests.compare import collect_sorted_rows
from tests.samples import at, make_report, make_warehouse


@pytest.fixture(scope="module")
def reports():
    """Generate reports with sender 100 just above the hot account threshold and sender 101 just below it."""
    rng, start = random.Random(1), at("2022-10-01")
    senders = (
        [100] * 1030 + [101] * 790 + [rng.randrange(1000, 10**6) for _ in range(98_000)]
    )
    rng.shuffle(senders)
    return generate_edge_case_reports() + [
        make_report(
            1,
            start + timedelta(rng.randrange(70)),
            sender=sender,
            amount=2**60 + rng.randrange(10**6),
        )
        for sender in senders
    ]


@pytest.fixture(scope="module")
def warehouse(spark, reports, tmp_path_factory):
    return make_warehouse(
        spark, tmp_path_factory.mktemp("sketches"), stg_transactions=reports
    )


def test_approx_active_accounts_within_tolerance(spark, reports, warehouse):
    valid_reports = [
        row
        for row in reports
        if row.sender not in (None, -1) and row.time and row.code is not None
    ]
    senders = defaultdict(set)
    for row in valid_reports:
        for month in (None, row.time.date().replace(day=1)):
            senders[row.code, month].add(row.sender)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            analytics.approx_active_accounts(spark, warehouse.root.location)
        )
    }
    assert estimates == {
        group: pytest.approx(len(accounts), rel=0.03)
        for group, accounts in senders.items()
    }
    assert warehouse.read("daily_sender_sketches").count() == len(
        {(row.code, row.time.date()) for row in valid_reports}
    )


def test_approx_amount_quantiles_within_tolerance(spark, reports, warehouse):
    amounts = defaultdict(list)
    for row in reports:
        if (
            row.status == "done"
            and row.sender not in (None, -1)
            and row.amount is not None
        ):
            amounts[row.code].append(row.amount)
    quantiles = collect_sorted_rows(
        analytics.approx_amount_quantiles(spark, warehouse.root.location)
    )
    assert Counter(code for code, *_ in quantiles) == dict.fromkeys(amounts, 3)
    for code, percentile, size, estimate in quantiles:
        sorted_amounts = sorted(amounts[code])
        rank = size * percentile / 100
        tolerance = 0.002 * size + 1
        assert size == len(sorted_amounts) and estimate in sorted_amounts
        assert (
            bisect_left(sorted_amounts, estimate) + 1 - tolerance
            <= rank
            <= bisect_right(sorted_amounts, estimate) + tolerance
        )


def test_approx_hot_accounts_within_tolerance(spark, reports, warehouse):
    hot_accounts = collect_sorted_rows(
        analytics.approx_hot_accounts(spark, warehouse.root.location)
    )
    assert ("sender", 100) in [row[:2] for row in hot_accounts]
    for role in ("sender", "receiver"):
        counts = Counter(
            account for row in reports if (account := getattr(row, role)) is not None
        )
        total = counts.total()
        required, allowed = (
            {account for account, count in counts.items() if count >= share * total}
            for share in (0.01, 0.008)
        )
        reported = {row[1]: row[2:] for row in hot_accounts if row[0] == role}
        assert required <= set(reported) <= allowed
        assert reported == {
            account: (pytest.approx(counts[account], abs=0.002 * total), total)
            for account in reported
        }
