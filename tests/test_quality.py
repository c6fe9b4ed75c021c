"""Test that data quality checks persist the failing rows they count, so the data can be corrected."""

from __future__ import annotations

import json

import pytest

from strongroom.plans import quality
from tests.compare import collect_sorted_rows
from tests.samples import PRIOR_LOAD_METADATA, op, make_report, make_warehouse


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Operation 1 is linked twice, 2 has no details, 3 has no link, and 1 and 3 share a hash key."""
    links = [(op(1), 1, 1, None), (op(1), 1, 99, None), (op(2), 1, None, None)]
    return make_warehouse(
        spark,
        tmp_path_factory.mktemp("flawed"),
        stg_transactions=[
            make_report(
                1, "2022-10-01 12:00:00.000001", code="1010", country="x" * 5000
            ),
            make_report(4),
        ],
        h_accounts=[(1, "10", *PRIOR_LOAD_METADATA), (2, "10", *PRIOR_LOAD_METADATA)],
        l_transactions=[(*link, *PRIOR_LOAD_METADATA) for link in links],
        s_transaction_details=[
            (7, op(number), None, 1, None, "done", None, *PRIOR_LOAD_METADATA)
            for number in (1, 3)
        ],
    )


def test_reports_duplicate_primary_keys(spark, warehouse):
    summary_df = quality.dq_primary_keys(spark, warehouse.root.location)
    assert collect_sorted_rows(summary_df.filter("NOT passed"), "table_name") == [
        ("l_transactions",),
        ("s_transaction_details",),
    ]
    assert collect_sorted_rows(warehouse.read("dq_bad_keys")) == [
        ("l_transactions", op(1), 2),
        ("s_transaction_details", "7", 2),
    ]


def test_reports_hash_keys_that_are_not_one_to_one(spark, warehouse):
    summary_df = quality.dq_key_collisions(spark, warehouse.root.location).filter(
        "hash_keys > 0"
    )
    assert collect_sorted_rows(summary_df) == [
        ("h_accounts", 2, 0, 1, 1),
        ("s_transaction_details", 1, 1, 2, 0),
    ]


def test_reports_orphaned_foreign_keys(spark, warehouse):
    quality.dq_foreign_keys(spark, warehouse.root.location)
    orphans = collect_sorted_rows(
        warehouse.read("dq_orphans"), "child_column", "missing_key", "row_json"
    )
    assert [
        (column, key, json.loads(row_json)["operation_id"])
        for column, key, row_json in orphans
    ] == [
        ("h_account_to_pk", "99", op(1)),
        ("operation_id", op(3), op(3)),
    ]


def test_reports_length_violations_without_truncating_rows(spark, warehouse):
    quality.dq_lengths(spark, warehouse.root.location)
    ((table, columns, row_json),) = collect_sorted_rows(warehouse.read("dq_over_long"))
    assert (table, columns) == ("stg_transactions", "currency_code,country")
    assert (
        json.loads(row_json).items()
        >= {
            "country": "x" * 5000,
            "transaction_dt": "2022-10-01 12:00:00.000001",
        }.items()
    )


def test_reports_partially_loaded_operations(spark, warehouse):
    quality.reconcile_staging_vault(spark, warehouse.root.location)
    incomplete = collect_sorted_rows(
        warehouse.read("dq_incomplete_operations"),
        "operation_id",
        "in_link",
        "in_details",
    )
    assert incomplete == [(op(2), True, False), (op(3), False, True)]
