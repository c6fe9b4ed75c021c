"""Tests for vault loads: keys, load metadata, versioning, placeholder account handling and failure recovery."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strongroom.functions.keys import surrogate_key
from strongroom.model import (
    FOREIGN_KEYS,
    H_ACCOUNTS,
    H_CURRENCY,
    L_TRANSACTIONS,
    S_CURRENCY_HISTORY,
    S_TRANSACTION_DETAILS,
    STG_TRANSACTIONS,
    VAULT_TABLES,
)
from strongroom.operators.skew import KeyCounts
from strongroom.plans import vault
from strongroom.plans.vault.batches import BatchLoader
from strongroom.plans.vault.loads import (
    ACCOUNT_HUB_STEP,
    DETAILS_STEP,
    LoadError,
    LoadStep,
    VaultLoader,
)
from strongroom.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.faults import stopped_at
from tests.samples import (
    PRIOR_LOAD_METADATA,
    at,
    op,
    make_quote,
    make_report,
    append_to_staging,
    make_warehouse,
    write_exports,
)

NOON = at("2022-10-01 12:00")
STORED_DONE = (
    55,
    op(1),
    "card_payment",
    100,
    "usa",
    "done",
    NOON,
    *PRIOR_LOAD_METADATA,
)


def read_vault_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        spec.name: collect_sorted_rows(warehouse.read(spec).drop("load_dt"))
        for spec in VAULT_TABLES
    }


def test_new_rows_have_load_metadata_and_valid_keys(spark, awkward, either_size):
    warehouse = Warehouse.open(spark, awkward)
    rows_before = read_vault_rows(warehouse)
    added = {
        name: result.read()
        for name, result in VaultLoader(warehouse, "sftp", at("2023-03-12 02:30"))
        .run()
        .items()
    }
    for name, rows in read_vault_rows(warehouse).items():
        assert Counter(rows) >= Counter(rows_before[name])
        assert set(collect_sorted_rows(added[name], "load_dt", "load_src")) == {
            (at("2023-03-12 02:30"), "sftp")
        }

    hub_keys = {
        spec.name: [row[:2] for row in collect_sorted_rows(warehouse.read(spec))]
        for spec in (H_ACCOUNTS, H_CURRENCY)
    }
    for key_pairs in hub_keys.values():
        assert len(set(dict(key_pairs)) - {None}) == len(key_pairs)
    for table, foreign_key, business_key, hub in (
        (L_TRANSACTIONS, "h_account_from_pk", "account_from", H_ACCOUNTS),
        (L_TRANSACTIONS, "h_account_to_pk", "account_to", H_ACCOUNTS),
        (L_TRANSACTIONS, "h_currency_pk", "currency_code", H_CURRENCY),
        (S_CURRENCY_HISTORY, "h_currency_pk", "currency_code", H_CURRENCY),
        (S_CURRENCY_HISTORY, "h_currency_with_pk", "currency_code_with", H_CURRENCY),
    ):
        non_null_pairs = {pair for pair in hub_keys[hub.name] if None not in pair}
        assert set(
            collect_sorted_rows(added[table.name], foreign_key, business_key)
        ) <= non_null_pairs | {(None, None)}

    for table, columns in (
        (S_TRANSACTION_DETAILS, ["operation_id", "status"]),
        (S_CURRENCY_HISTORY, ["currency_code", "currency_code_with", "date_update"]),
    ):
        key_rows = set(
            collect_sorted_rows(added[table.name], table.primary_key, *columns)
        )
        assert (
            len({row[0] for row in key_rows} - {None})
            == len({row[1:] for row in key_rows})
            == len(key_rows)
        )


def test_interrupted_load_commits_no_partial_step_and_recovers_on_rerun(spark, awkward):
    interrupted = Warehouse.open(spark, awkward)
    baseline = Warehouse.open(spark, awkward)
    rows_before = read_vault_rows(interrupted)
    VaultLoader(baseline).run()
    expected = read_vault_rows(baseline)

    with stopped_at(L_TRANSACTIONS.name, error=LoadError):
        VaultLoader(interrupted).run()
    unloaded = {
        spec.name: rows_before[spec.name]
        for spec in (L_TRANSACTIONS, S_TRANSACTION_DETAILS)
    }
    assert read_vault_rows(interrupted) == {**expected, **unloaded}
    assert not interrupted.root.has(S_TRANSACTION_DETAILS.name)

    VaultLoader(interrupted).run()
    assert read_vault_rows(interrupted) == expected


def test_load_is_idempotent(spark, awkward):
    warehouse = Warehouse.open(spark, awkward)
    VaultLoader(warehouse).run()
    rerun_results = VaultLoader(warehouse).run()
    for name in ("stg_transactions", "stg_currencies"):
        warehouse.table(name).append(warehouse.read(name))
    for results in (rerun_results, VaultLoader(warehouse).run()):
        assert [result.row_count for result in results.values()] == [0] * len(
            VAULT_TABLES
        )


@pytest.mark.parametrize(
    "job", [vault.load_l_transactions, vault.load_details_with_corrections]
)
def test_load_without_new_rows_preserves_output_schema(spark, tmp_path, job):
    location = make_warehouse(
        spark, tmp_path, stg_transactions=[make_report()]
    ).root.location
    first_df = job(spark, location)
    second_df = job(spark, location)
    assert (first_df.count(), second_df.count(), second_df.dtypes) == (
        1,
        0,
        first_df.dtypes,
    )


def test_load_reads_staging_incrementally(spark, tmp_path):
    def spy(staged_df, existing_df):
        reads.append(collect_sorted_rows(staged_df, "operation_id"))
        return DETAILS_STEP.new_rows(staged_df, existing_df)

    warehouse = make_warehouse(spark, tmp_path, stg_transactions=[make_report(1)])
    reads = []
    step = LoadStep(DETAILS_STEP.name, DETAILS_STEP.table, DETAILS_STEP.source, spy)
    VaultLoader(warehouse).run([[step]])
    append_to_staging(warehouse, make_report(2, batch=2))
    VaultLoader(warehouse).run([[step], [step]])
    assert reads == [[(op(1),)], [(op(2),)]]


def test_placeholder_sender_is_linked_after_appearing_as_receiver(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_transactions=[make_report(1, sender=-1), make_report(2, sender=None)],
    )

    def load_links() -> list[tuple]:
        return collect_sorted_rows(
            vault.load_l_transactions(spark, warehouse.root.location),
            "operation_id",
            "account_from",
        )

    assert load_links() == []
    append_to_staging(warehouse, make_report(3, receiver=None))
    assert load_links() == [(op(3), "10")]
    append_to_staging(warehouse, make_report(4, receiver=-1))
    assert load_links() == [(op(1), "-1"), (op(4), "10")]
    assert collect_sorted_rows(warehouse.read(H_ACCOUNTS), "account_id") == [
        (None,),
        ("-1",),
        ("10",),
        ("20",),
    ]


def test_strict_load_excludes_placeholder_account(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_transactions=[make_report(1, sender=-1), make_report(2, receiver=-1)],
    )
    vault.vault_load(spark, warehouse.root.location, strict=True)
    assert collect_sorted_rows(warehouse.read(H_ACCOUNTS), "account_id") == [
        (None,),
        ("10",),
        ("20",),
    ]
    assert collect_sorted_rows(
        warehouse.read(L_TRANSACTIONS), "operation_id", "h_account_to_pk"
    ) == [(op(2), None)]


def test_reuses_existing_surrogate_keys_and_avoids_collisions(spark, tmp_path):
    hash_of_20 = spark.range(20, 21).select(surrogate_key("id")).first()[0]
    accounts = [
        (hash_of_20, "10", *PRIOR_LOAD_METADATA),
        (1, "020", *PRIOR_LOAD_METADATA),
    ]
    link_df = vault.load_l_transactions(
        spark,
        write_exports(tmp_path, stg_transactions=[make_report()], h_accounts=accounts),
    )
    ((sender_key, receiver_key),) = collect_sorted_rows(
        link_df, "h_account_from_pk", "h_account_to_pk"
    )
    assert sender_key == hash_of_20
    assert receiver_key not in (hash_of_20, 1, None)


def test_skips_existing_quotes_and_loads_all_distinct_rates_for_new_quotes(
    spark, tmp_path
):
    exports = write_exports(
        tmp_path,
        stg_currencies=[
            make_quote("017", "9"),
            *(make_quote("017", rate, day="2022-10-02") for rate in ("1", "1", "2")),
        ],
        h_currency=[(1, "017", *PRIOR_LOAD_METADATA), (2, "101", *PRIOR_LOAD_METADATA)],
        s_currency_history=[
            (5, 1, 2, Decimal(1), date(2022, 10, 1), *PRIOR_LOAD_METADATA)
        ],
    )
    added = collect_sorted_rows(
        vault.load_s_currency_history(spark, exports),
        "h_currency_pk",
        "date_update",
        "currency_code_div",
    )
    assert added == [(1, date(2022, 10, 2), 1), (1, date(2022, 10, 2), 2)]


def test_correction_requires_change_detection_and_reuses_existing_key(spark, tmp_path):
    staged = [
        make_report(1),
        make_report(1, amount=150, batch=3),
        make_report(1, amount=150, batch=2),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, stg_transactions=staged, s_transaction_details=[STORED_DONE]
    )
    location = warehouse.root.location
    assert vault.load_s_transaction_details(spark, location).isEmpty()
    corrections_df = vault.load_details_with_corrections(spark, location)
    assert collect_sorted_rows(corrections_df, "amount", "change_kind", "batch_no") == [
        (150, "correction", 2)
    ]

    append_to_staging(warehouse, *staged)
    assert vault.load_details_with_corrections(spark, location).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(S_TRANSACTION_DETAILS), "hk_transaction_hashdiff", "amount"
    ) == [(55, 100), (55, 150)]


BATCH_ROWS = [
    make_report(1, sender=-1, batch=2),
    make_report(2, amount=1, batch=2),
    make_report(2, amount=2, batch=9),
    make_report(3, sender=-1, receiver=21, batch=2),
    make_report(3, sender=-1, receiver=22, batch=10),
    make_report(4, receiver=-1, amount=3, batch=9),
    make_report(4, receiver=20, amount=4, batch=9),
    make_report(4, receiver=23, amount=5, batch=10),
]
EXPECTED_BATCH_REPORT = [(2, 3, 1, 1), (9, 1, 2, 2), (10, 2, 1, 0)]


def test_single_pass_load_matches_batch_by_batch_load(spark, tmp_path):
    exports = write_exports(
        tmp_path / "exports",
        stg_transactions=BATCH_ROWS,
        stg_currencies=[make_quote("017", "2")],
    )
    warehouses = {
        size: Warehouse.create(spark, str(tmp_path / str(size)), exports)
        for size in (1, 3)
    }
    for size, warehouse in warehouses.items():
        assert (
            collect_sorted_rows(
                vault.vault_load_by_batch(spark, warehouse.root.location, size)
            )
            == EXPECTED_BATCH_REPORT
        )
    assert read_vault_rows(warehouses[1]) == read_vault_rows(warehouses[3])
    assert collect_sorted_rows(
        warehouses[3].read(S_TRANSACTION_DETAILS), "amount", "batch_no"
    ) == [(1, 2), (3, 9), (4, 9)]


@pytest.mark.parametrize(
    ("accounts", "links"), [([], [(1, 0), (2, 1)]), (["-1"], [(1, 1), (2, 0)])]
)
def test_unlinkable_row_does_not_block_link_in_later_batch(
    spark, tmp_path, accounts, links
):
    staged = [make_report(1, sender=-1, batch=1), make_report(1, batch=2)]
    hub_rows = [(5, account, *PRIOR_LOAD_METADATA) for account in accounts]
    warehouse = make_warehouse(
        spark, tmp_path, stg_transactions=staged, h_accounts=hub_rows
    )
    assert (
        collect_sorted_rows(
            vault.vault_load_by_batch(spark, warehouse.root.location),
            "batch_no",
            "link_rows_added",
        )
        == links
    )


@pytest.mark.parametrize(
    ("table", "link_rows"), [(L_TRANSACTIONS.name, 1), (S_TRANSACTION_DETAILS.name, 3)]
)
def test_interrupted_load_resumes_from_first_incomplete_batch(
    spark, tmp_path, table, link_rows
):
    warehouse = make_warehouse(spark, tmp_path, stg_transactions=BATCH_ROWS)
    with stopped_at(table, after=1):
        vault.vault_load_by_batch(spark, warehouse.root.location)
    tables = H_ACCOUNTS, L_TRANSACTIONS, S_TRANSACTION_DETAILS
    assert [warehouse.read(spec).count() for spec in tables] == [4, link_rows, 1]
    assert (
        collect_sorted_rows(vault.vault_load_by_batch(spark, warehouse.root.location))
        == EXPECTED_BATCH_REPORT
    )
    assert [warehouse.read(spec).count() for spec in tables] == [6, 4, 3]


def test_state_upsert_ignores_stale_reports_and_is_idempotent(spark, tmp_path):
    staged = [
        make_report(1, "2022-10-01 11:00", status="queued"),
        make_report(2, status="queued"),
        make_report(2),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, stg_transactions=staged, s_transaction_details=[STORED_DONE]
    )
    for expected_actions in (["kept", "inserted"], ["kept", "kept"]):
        merged_df = vault.operation_state_upsert(spark, warehouse.root.location)
        assert [row[-1] for row in collect_sorted_rows(merged_df)] == expected_actions
        state_df = warehouse.read("operation_state").drop("day")
        assert collect_sorted_rows(state_df) == [
            (op(1), "done", 100, NOON),
            (op(2), "done", 100, NOON),
        ]


def test_state_upsert_reads_incrementally_and_rewrites_only_changed_days(
    spark, tmp_path, either_size
):
    staged = [
        make_report(day, f"2022-10-0{day}", status="queued") for day in (1, 2)
    ] + [make_report(3, "2022-10-02")]
    warehouse = make_warehouse(spark, tmp_path, stg_transactions=staged)
    location = warehouse.root.location
    state_table = warehouse.table("operation_state")
    vault.operation_state_upsert(spark, location)
    manifest_before = state_table.manifest()
    # Corrupt the source file to verify that already merged data is not read again.
    (tmp_path / "exports" / "stg_transactions.parquet").write_text("not Parquet")
    vault.operation_state_upsert(spark, location)
    assert state_table.manifest() == manifest_before

    append_to_staging(
        warehouse, make_report(2, "2022-10-05"), make_report(1, "2022-09-30")
    )
    merged_rows = collect_sorted_rows(
        vault.operation_state_upsert(spark, location),
        "operation_id",
        "status",
        "merge_action",
    )
    assert merged_rows == [
        (op(1), "queued", "kept"),
        (op(2), "done", "updated"),
        (op(3), "done", "kept"),
    ]
    assert collect_sorted_rows(
        state_table.read(state_table.manifest().after(manifest_before.version)),
        "operation_id",
    ) == [(op(2),), (op(3),)]


def test_load_fails_on_write_conflict_and_rerun_adds_no_rows(spark, tmp_path):
    def inject_concurrent_load(staged_df, existing_df):
        vault.vault_load(spark, warehouse.root.location)
        return ACCOUNT_HUB_STEP.new_rows(staged_df, existing_df)

    warehouse = make_warehouse(spark, tmp_path, stg_transactions=[make_report()])
    with pytest.raises(LoadError) as exc_info:
        VaultLoader(warehouse).run(
            [[replace(ACCOUNT_HUB_STEP, new_rows=inject_concurrent_load)]]
        )
    assert isinstance(exc_info.value.__cause__, FileExistsError)
    assert not any(result.row_count for result in VaultLoader(warehouse).run().values())
    assert collect_sorted_rows(warehouse.read(H_ACCOUNTS), "account_id") == [
        ("10",),
        ("20",),
    ]


def test_batch_load_fails_on_write_conflict(spark, tmp_path):
    class ConflictingBatchLoader(BatchLoader):
        def _write_all(self, *args):
            vault.load_h_accounts(spark, warehouse.root.location)
            return super()._write_all(*args)

    warehouse = make_warehouse(spark, tmp_path, stg_transactions=[make_report()])
    with pytest.raises(FileExistsError):
        ConflictingBatchLoader(VaultLoader(warehouse)).run(
            warehouse.read(STG_TRANSACTIONS), [1]
        )
    assert collect_sorted_rows(warehouse.read(H_ACCOUNTS), "account_id") == [
        ("10",),
        ("20",),
    ]


def test_load_counts_staged_transaction_keys_in_one_pass(
    spark, awkward, as_if_large, monkeypatch
):
    original_count = KeyCounts._count
    scanned_files = []
    monkeypatch.setattr(
        KeyCounts,
        "_count",
        lambda counts: scanned_files.extend(counts._rows.inputFiles())
        or original_count(counts),
    )
    vault.vault_load(spark, awkward)
    assert sum(file.endswith("stg_transactions.parquet") for file in scanned_files) == 1


def test_rekey_preserves_rows_and_reports_unresolved_foreign_keys(
    spark, awkward, tmp_path
):
    warehouse = Warehouse.create(spark, str(tmp_path), awkward)
    vault.vault_rekey(spark, str(tmp_path))
    rekeyed = {
        spec.name: warehouse.read(f"{spec.name}_rekeyed") for spec in VAULT_TABLES
    }
    for spec in VAULT_TABLES:
        original_columns = [
            f"old_{name}" if f"old_{name}" in rekeyed[spec.name].columns else name
            for name in spec.columns
        ]
        assert collect_sorted_rows(
            rekeyed[spec.name], *original_columns
        ) == collect_sorted_rows(warehouse.read(spec))

    unresolved = Counter()
    for fk in (fk for fk in FOREIGN_KEYS if fk.parent is not L_TRANSACTIONS):
        key_mapping = dict(
            collect_sorted_rows(
                rekeyed[fk.parent.name],
                f"old_{fk.parent.primary_key}",
                fk.parent.primary_key,
            )
        )
        fk_values = collect_sorted_rows(
            rekeyed[fk.child.name], f"old_{fk.column}", fk.column
        )
        assert all(new == key_mapping.get(old) for old, new in fk_values)
        unresolved.update(
            (fk.child.name, fk.column, old) for old, new in fk_values if old and not new
        )
    assert unresolved
    assert {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(warehouse.read("rekey_unresolved"))
    } == unresolved


def test_point_in_time_snapshots_use_load_time_and_are_persisted(spark, tmp_path):
    later_row = (
        56,
        op(1),
        None,
        None,
        None,
        "chargeback",
        at("2022-10-02"),
        at("2022-09-10"),
        "s3",
    )
    warehouse = make_warehouse(
        spark, tmp_path, s_transaction_details=[STORED_DONE, later_row]
    )
    vault.vault_point_in_time(
        spark,
        warehouse.root.location,
        [at("2022-08-31"), at("2022-09-09"), at("2022-09-10")],
    )
    snapshots_df = warehouse.read("pit_operations").select(
        F.day("snapshot_dt"), "status", "known_rows"
    )
    assert collect_sorted_rows(snapshots_df) == [(9, "done", 1), (10, "chargeback", 2)]
