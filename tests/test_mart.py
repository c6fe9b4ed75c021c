"""Tests for the daily mart's business rules, publishing and incremental refresh, using handcrafted rows."""

from __future__ import annotations

from datetime import date

import pytest

from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS
from strongroom.plans import mart, upkeep
from strongroom.plans.mart.refresh import INCREMENTAL_MART
from strongroom.plans.mart.sql import GLOBAL_METRICS
from strongroom.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.faults import stopped_at
from tests.samples import (
    make_df,
    make_quote,
    make_report,
    append_to_staging,
    make_warehouse,
    write_exports,
)

FIRST, SECOND, THIRD = (date(2022, 10, day) for day in (1, 2, 3))
USD_QUOTE = make_quote("101", "1", to="017")


def test_status_rows_with_valid_sender_count_once_per_latest_quote(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path,
        stg_transactions=[
            make_report(1, status="queued"),
            make_report(1),
            make_report(None, amount=400, sender=11),
            make_report(2, sender=-1),
            make_report(3, sender=None),
            *(
                make_report(4, code=code, country="keldmark")
                for code in ("two", "old", None)
            ),
            make_report(5, time=None, amount=None),
        ],
        stg_currencies=[
            USD_QUOTE,
            make_quote("two", "2"),
            make_quote("two", None),
            make_quote("old", "5", day="2022-09-30"),
            make_quote(None, "7"),
        ],
    )
    assert list(map(tuple, mart.global_metrics(spark, exports_dir).collect())) == [
        (None, "101", None, 1, None, 1),
        (FIRST, None, 100, 1, 100.0, 1),
        (FIRST, "101", 600, 2, 200.0, 2),
        (FIRST, "old", 100, 1, 100.0, 1),
        (FIRST, "two", 300, 2, 100.0, 1),
    ]


@pytest.mark.parametrize(
    ("codes", "country", "expected"),
    [
        ("bbaxxx", "usa", [("b", 2)]),
        ("ba", "usa", [("a", 1)]),
        ("x", "usa", []),
        ("a", "USA", []),
    ],
)
def test_base_currency_is_most_used_quoted_currency_in_usa(
    spark, tmp_path, codes, country, expected
):
    staged = [make_report(code=code, country=country) for code in codes]
    rates = [make_quote(code, "1", to="x") for code in "aaab"]
    exports_dir = write_exports(tmp_path, stg_transactions=staged, stg_currencies=rates)
    assert collect_sorted_rows(mart.base_currency(spark, exports_dir)) == expected


def test_published_mart_is_replaced_only_by_successful_run(spark, tmp_path):
    rates = [make_quote("101", "3", to="017")]
    warehouse = make_warehouse(
        spark, tmp_path, stg_transactions=[make_report()], stg_currencies=rates
    )

    def read_published_totals() -> list[list[tuple]]:
        return [
            collect_sorted_rows(read("global_metrics"), "amount_total")
            for read in (warehouse.read, spark.table)
        ]

    mart.global_metrics(spark, warehouse.root.location)
    with stopped_at("global_metrics"):
        mart.global_metrics(spark, warehouse.root.location, base="017")
    assert read_published_totals() == [[(100,)]] * 2
    mart.global_metrics(spark, warehouse.root.location, base="017")
    assert read_published_totals() == [[(300,)]] * 2


def test_refresh_rewrites_only_affected_days_and_is_idempotent(spark, tmp_path):
    staged = [
        make_report(1, "2022-10-01"),
        make_report(2, "2022-10-02"),
        make_report(3, None),
        make_report(4, "2022-10-02", batch=2),
    ]
    warehouse = make_warehouse(spark, tmp_path, stg_transactions=staged)
    mart_table = warehouse.table(INCREMENTAL_MART)

    def refresh_and_collect() -> list[tuple]:
        mart_df = mart.mart_incremental_refresh(spark, warehouse.root.location)
        return collect_sorted_rows(
            mart_df,
            "date_update",
            "amount_total",
            "cnt_accounts_make_transactions",
            "merge_action",
        )

    assert refresh_and_collect() == [
        (None, 100, 1, "kept"),
        (FIRST, 100, 1, "kept"),
        (SECOND, 200, 1, "updated"),
    ]

    new_rows = [
        make_report(5, "2022-10-02", sender=11, batch=3),
        make_report(6, None, batch=4),
        make_report(7, "2022-10-03", batch=4),
    ]
    warehouse.table(STG_TRANSACTIONS).append(
        make_df(spark, new_rows, **STG_TRANSACTIONS.types)
    )
    previous_version = mart_table.manifest().version
    with stopped_at(INCREMENTAL_MART.name):
        refresh_and_collect()
    for _ in range(2):
        assert refresh_and_collect() == [
            (None, 200, 1, "updated"),
            (FIRST, 100, 1, "kept"),
            (SECOND, 300, 2, "kept"),
            (THIRD, 100, 1, "inserted"),
        ]
    assert collect_sorted_rows(
        mart_table.read(mart_table.manifest().after(previous_version)), "date_update"
    ) == [(None,), (SECOND,), (THIRD,)]


def test_refresh_detects_new_rates_and_replaced_or_late_batches(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_transactions=[make_report(1), make_report(2, "2022-10-03", batch=5)],
    )
    staging_table = warehouse.table(STG_TRANSACTIONS)
    rates_table = warehouse.table(STG_CURRENCIES)

    def refresh_and_collect() -> list[tuple]:
        return collect_sorted_rows(
            mart.mart_incremental_refresh(spark, warehouse.root.location),
            "date_update",
            "amount_total",
        )

    assert refresh_and_collect() == [(FIRST, 100), (THIRD, 100)]
    staging_table.replace_slices(
        make_df(spark, [make_report(1, "2022-10-02")], **STG_TRANSACTIONS.types), [1]
    )
    assert refresh_and_collect() == [(SECOND, 100), (THIRD, 100)]
    staging_table.replace_slices(
        make_df(
            spark, [make_report(3, "2022-10-02", batch=2)], **STG_TRANSACTIONS.types
        ),
        [2],
    )
    assert refresh_and_collect() == [(SECOND, 200), (THIRD, 100)]
    staging_table.replace_slices(make_df(spark, [], **STG_TRANSACTIONS.types), [1, 2])
    assert refresh_and_collect() == [(THIRD, 100)]
    rates_table.replace(
        make_df(spark, [(*make_quote("101", "2"), None)], **STG_CURRENCIES.types)
    )
    assert refresh_and_collect() == [(THIRD, 200)]


def test_breakdown_itemizes_causes_of_inflated_total(spark, tmp_path):
    staged = [
        make_report(1, code="017", status=status)
        for status in ("queued", "processing", *["done"] * 4)
    ]
    exports_dir = write_exports(
        tmp_path,
        stg_transactions=staged,
        stg_currencies=[make_quote("017", "2"), make_quote("017", "0.5")],
    )
    assert collect_sorted_rows(mart.mart_breakdown(spark, exports_dir, base="101")) == [
        ("017", 1500, 200, 400, 600, 300)
    ]


def test_revaluation_compares_only_days_with_effective_rate(spark, tmp_path):
    staged = [
        make_report(day, f"2022-10-0{day}", code="017") for day in (1, 2, 3, 4)
    ] + [make_report(5, None, amount=7)]
    rates = [
        make_quote("017", "2", day="2022-10-02"),
        make_quote("017", "3", day="2022-10-04"),
    ]
    exports_dir = write_exports(tmp_path, stg_transactions=staged, stg_currencies=rates)
    assert collect_sorted_rows(mart.mart_revaluation(spark, exports_dir)) == [
        (None, "101", None, None, None, 7),
        (FIRST, "017", 700, 900, 200, 100),
    ]


def test_cross_rates_prefer_fewer_hops_over_better_rate(spark, tmp_path):
    rate_edges = [
        ("a", "101", "2"),
        ("b", "101", "3"),
        ("c", "a", "5"),
        ("c", "b", "4"),
        ("a", "c", "9"),
        ("d", "c", "0.5"),
    ]
    unusable_quotes = [
        make_quote("e", "0"),
        make_quote("101", "1", to="f"),
        make_quote("g", "1", to="a", day="2022-10-02"),
    ]
    exports_dir = write_exports(
        tmp_path,
        stg_currencies=[
            make_quote(source, rate, target) for source, target, rate in rate_edges
        ]
        + unusable_quotes,
    )
    actual = collect_sorted_rows(
        mart.cross_rates(spark, exports_dir), "currency_code", "hops", "rate"
    )
    assert actual == [("a", 1, 2.0), ("b", 1, 3.0), ("c", 2, 12.0), ("d", 3, 6.0)]


def test_catalog_view_exposes_latest_mart_to_other_sessions(spark, tmp_path):
    for amount in (1, 2):
        exports_dir = write_exports(
            tmp_path / str(amount), stg_transactions=[make_report(amount=amount)]
        )
        mart.global_metrics(spark, exports_dir, view="default.daily_mart")
        assert collect_sorted_rows(
            spark.newSession().table("default.daily_mart"), "amount_total"
        ) == [(amount,)]


def test_refresh_does_not_rescan_old_batches_for_null_dates_or_new_rates(
    spark, tmp_path
):
    initial_rows = [
        make_report(1),
        make_report(2, None),
        make_report(3, "2022-10-02", sender=11, batch=2),
    ]
    late_rows = [make_report(4, batch=3), make_report(5, None, sender=12, batch=3)]
    rates = [make_quote("101", "2")]
    warehouse = make_warehouse(spark, tmp_path, stg_transactions=initial_rows)
    mart.mart_incremental_refresh(spark, warehouse.root.location)
    # Corrupt the already processed batches to verify that they are not read again.
    (tmp_path / "exports" / "stg_transactions.parquet").write_text("not Parquet")
    warehouse.table(STG_TRANSACTIONS).replace_slices(
        make_df(spark, late_rows, **STG_TRANSACTIONS.types), [3]
    )
    warehouse.table(STG_CURRENCIES).replace(
        make_df(spark, [(*rates[0], None)], **STG_CURRENCIES.types)
    )
    full_exports_dir = write_exports(
        tmp_path / "whole",
        stg_transactions=initial_rows + late_rows,
        stg_currencies=rates,
    )
    refreshed_df = mart.mart_incremental_refresh(spark, warehouse.root.location).drop(
        "merge_action"
    )
    assert collect_sorted_rows(refreshed_df) == collect_sorted_rows(
        mart.global_metrics(spark, full_exports_dir, base="101")
    )


def test_live_view_matches_mart_sql(spark, awkward):
    assert_matches_sql(upkeep.create_live_mart(spark, awkward), GLOBAL_METRICS, awkward)


def test_live_view_exposes_new_rows_and_rates_to_other_sessions_without_refresh(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark, tmp_path, stg_transactions=[make_report()], stg_currencies=[USD_QUOTE]
    )
    upkeep.create_live_mart(spark, warehouse.root.location)
    reader_warehouse = Warehouse.open(spark.newSession(), warehouse.root.location)
    append_to_staging(
        warehouse, make_report(2, code="017", country="keldmark", amount=7)
    )
    assert collect_sorted_rows(
        reader_warehouse.read("global_metrics"), "amount_total"
    ) == [(7,), (100,)]
    warehouse.table(STG_CURRENCIES).append(
        make_df(spark, [(*make_quote("017", "3"), None)], **STG_CURRENCIES.types)
    )
    sql_result_df = upkeep.run_sql(
        reader_warehouse.spark,
        warehouse.root.location,
        "SELECT amount_total FROM global_metrics",
    )
    assert collect_sorted_rows(sql_result_df) == [(21,), (100,)]
