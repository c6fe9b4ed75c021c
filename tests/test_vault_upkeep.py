"""Tests for restoring missing hub records and erasing inactive accounts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from strongroom.model import H_ACCOUNTS, H_CURRENCY, L_TRANSACTIONS, STG_TRANSACTIONS
from strongroom.plans import mart, vault
from strongroom.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.samples import PRIOR_LOAD_METADATA, at, op, make_report, make_warehouse


def with_load_metadata(*rows: tuple) -> list[tuple]:
    return [(*row, *PRIOR_LOAD_METADATA) for row in rows]


def test_repair_restores_only_unambiguous_matches_and_is_idempotent(spark, tmp_path):
    receivers = [(1, 21), (1, 10), (1, None), (2, 22), (2, 23), (3, 23), (4, 10)]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_transactions=[
            make_report(operation, receiver=receiver)
            for operation, receiver in receivers
        ],
        h_accounts=with_load_metadata((9, "10")),
        l_transactions=with_load_metadata(
            (op(1), 9, 9, 7),
            *((op(key), 9, key, None) for key in range(1, 5)),
            (op(5), 5, 5, None),
        ),
        s_currency_history=with_load_metadata(
            (1, 7, 7, Decimal(1), date(2022, 9, 1)), (2, 8, None, None, None)
        ),
    )
    assert collect_sorted_rows(vault.vault_repair(spark, warehouse.root.location)) == [
        ("h_accounts", 1, 1, 1, "21", "restored"),
        ("h_accounts", 2, 1, 2, None, "unresolved"),
        ("h_accounts", 3, 1, 1, None, "unresolved"),
        ("h_accounts", 4, 1, 1, None, "unresolved"),
        ("h_accounts", 5, 1, 0, None, "unresolved"),
        ("h_currency", 7, 2, 1, "101", "restored"),
        ("h_currency", 8, 1, 0, None, "unresolved"),
    ]
    vault.vault_repair(spark, warehouse.root.location)
    assert collect_sorted_rows(warehouse.read(H_ACCOUNTS).drop("load_dt")) == [
        (1, "21", "s3"),
        (9, "10", "s3"),
    ]
    assert collect_sorted_rows(warehouse.read(H_CURRENCY).drop("load_dt")) == [
        (7, "101", "s3")
    ]
    orphans = collect_sorted_rows(
        warehouse.read("vault_orphans"), "table_name", "lost_key"
    )
    assert orphans == [
        *(("l_transactions", key) for key in (2, 3, 4, 5)),
        ("s_currency_history", 8),
    ]


@pytest.fixture
def aged(spark, tmp_path):
    """Return the path of a warehouse in which accounts 10 and 'old-1' are inactive.

    Account 20 has activity at the cutoff, 30 has later activity in the vault, and 40 has no activity.
    """
    staging_rows = [
        make_report(1),
        make_report(2, None, receiver=10),
        make_report(3, "2022-11-01", sender=-1),
        make_report(4, sender=30),
    ]
    return make_warehouse(
        spark,
        tmp_path,
        stg_transactions=staging_rows,
        h_accounts=with_load_metadata((1, "10"), (2, "old-1"), (3, "30"), (4, "40")),
        l_transactions=with_load_metadata((op(5), 1, 2, None), (op(6), 3, 99, None)),
        s_transaction_details=with_load_metadata(
            *(
                (key, op(key), None, 1, None, "done", at(day))
                for key, day in ((5, "2022-09-01"), (6, "2022-12-01"))
            )
        ),
    ).root.location


def test_erasure_replaces_account_identifiers_and_preserves_metrics_and_references(
    spark, aged, tmp_path
):
    audit_df = vault.account_erasure(spark, aged, str(tmp_path / "successor"))
    assert collect_sorted_rows(audit_df) == [
        ("10", at("2022-10-01 12:00"), 2, 1, 1),
        ("old-1", at("2022-09-01"), 0, 1, 1),
    ]

    target_warehouse = Warehouse.open(spark, str(tmp_path / "successor"))
    account_ids_by_key = dict(
        collect_sorted_rows(
            target_warehouse.read(H_ACCOUNTS), "h_account_pk", "account_id"
        )
    )
    erased_link, unchanged_link = collect_sorted_rows(
        target_warehouse.read(L_TRANSACTIONS)
    )
    assert (
        len(account_ids_by_key) == 4
        and not {1, 2} & set(account_ids_by_key)
        and not {"10", "old-1"} & set(account_ids_by_key.values())
    )
    assert erased_link[2] in account_ids_by_key and unchanged_link[1:3] == (3, 99)
    replacement_id = int(account_ids_by_key[erased_link[1]])
    account_pairs = [
        row[1:3] for row in collect_sorted_rows(target_warehouse.read(STG_TRANSACTIONS))
    ]
    assert account_pairs == [
        (replacement_id, 20),
        (replacement_id, replacement_id),
        (-1, 20),
        (30, 20),
    ]
    assert len(list((tmp_path / "successor" / STG_TRANSACTIONS.name).iterdir())) == 1
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/erasure-*/*")
    )
    assert collect_sorted_rows(
        mart.global_metrics(spark, target_warehouse.root.location)
    ) == collect_sorted_rows(mart.global_metrics(spark, aged))


def test_incomplete_erasure_publishes_nothing_and_can_be_retried(
    spark, aged, tmp_path, monkeypatch
):
    target_path = str(tmp_path / "successor")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="remain"):
        patch.setattr(
            "strongroom.plans.vault.erasure._replaced", lambda name, df, mappings: df
        )
        vault.account_erasure(spark, aged, target_path)
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, target_path)
    assert vault.account_erasure(spark, aged, target_path).count() == 2
    assert (
        Warehouse.open(spark, target_path)
        .read(STG_TRANSACTIONS)
        .filter("account_number_from = 10")
        .isEmpty()
    )
