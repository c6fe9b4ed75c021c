"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import threading
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strongroom import streaming
from strongroom.model import L_TRANSACTIONS, S_TRANSACTION_DETAILS, STG_TRANSACTIONS
from strongroom.plans import history
from strongroom.plans.ingest.staging import FILE_REGISTER, QUARANTINE
from strongroom.plans.vault.sql import VAULT_LOAD_BY_BATCH
from strongroom.sources.storage import Folder
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import sql
from strongroom.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql, run_query, collect_sorted_rows
from tests.faults import stopped_at
from tests.samples import (
    at,
    write_inbox_file,
    write_rate_file,
    op,
    make_quote,
    make_report,
    write_exports,
)


def write_feed_file(feed_dir: Path, table_name: str, arrow_table) -> None:
    """Add a file to one of the feed's Parquet directories."""
    table_dir = feed_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def feed(awkward, tmp_path):
    write_feed_file(
        tmp_path / "feed",
        "stg_currencies",
        pq.read_table(f"{awkward}/stg_currencies.parquet"),
    )
    return tmp_path / "feed"


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.mark.parametrize(
    ("name", "source", "last_table"),
    [
        ("stream_chargeback_match", "stg_transactions", "chargeback_matches"),
        ("stream_deduplicate", "stg_transactions", "distinct_transactions"),
        ("stream_global_metrics", "stg_transactions", "global_metrics_live"),
        ("stream_hourly_status", "stg_transactions", "hourly_status"),
        ("stream_open_operations", "stg_transactions", "open_operations"),
        ("stream_ingest_files", "transaction_lines", "quarantined_lines"),
    ],
)
def test_handles_out_of_order_rows_restart_and_replay(
    spark, awkward, feed, location, name, source, last_table
):
    job = getattr(streaming, name)
    rows = pq.read_table(f"{awkward}/{source}.parquet")
    first_batch, second_batch, third_batch = (
        rows.take(list(range(start, len(rows), 3))) for start in range(3)
    )
    write_feed_file(feed, source, first_batch)
    job(spark, str(feed), location)

    # Simulate a crash after the tables are written but before Spark commits the batch to the checkpoint.
    for commit_file in Path(location).glob("_checkpoints/*/commits/*"):
        commit_file.unlink()
    job(spark, str(feed), location)

    write_feed_file(feed, source, second_batch)
    with stopped_at(last_table):
        job(spark, str(feed), location)
    write_feed_file(feed, source, third_batch)
    assert_matches_sql(
        job(spark, str(feed), location), getattr(sql, name.upper()), awkward
    )


def test_streaming_vault_load_matches_batch_load(spark, awkward, feed, location):
    def send_batches(*batch_numbers: int) -> None:
        rows = pq.read_table(
            f"{awkward}/stg_transactions.parquet",
            filters=[("batch_no", "in", batch_numbers)],
        )
        write_feed_file(feed, "stg_transactions", rows)

    send_batches(1, 2, 3)
    with stopped_at(L_TRANSACTIONS.name, after=1):
        streaming.stream_vault_load(spark, str(feed), location)
    send_batches(9, 10)
    assert_matches_sql(
        streaming.stream_vault_load(spark, str(feed), location),
        sql.STREAM_VAULT_LOAD,
        awkward,
    )

    expected_counts = run_query(
        awkward,
        f"SELECT sum(accounts_added), sum(link_rows_added) FROM ({VAULT_LOAD_BY_BATCH})",
    )
    warehouse = Warehouse.open(spark, location)
    assert [
        (warehouse.read("h_accounts").count(), warehouse.read("l_transactions").count())
    ] == expected_counts
    assert not warehouse.read("s_currency_history").isEmpty()


def test_each_text_file_is_staged_exactly_once(spark, location, tmp_path):
    inbox = write_inbox_file(
        tmp_path / "inbox", 10, [make_report(1), make_report(1), "not a transaction"]
    )
    with stopped_at(FILE_REGISTER.name):
        streaming.stream_ingest_files(spark, inbox, location)
    write_inbox_file(tmp_path / "inbox", 2, [make_report(2)])
    write_inbox_file(tmp_path / "inbox", 3, [])
    totals_df = streaming.stream_ingest_files(
        spark, inbox, location, TriggerConfig(max_files=1)
    )
    assert collect_sorted_rows(totals_df, "batch_no", "row_count", "operations") == [
        (2, 1, 1),
        (10, 2, 1),
    ]

    warehouse = Warehouse.open(spark, location)
    manifest_before = warehouse.table(STG_TRANSACTIONS).manifest()
    streaming.stream_ingest_files(spark, inbox, location)
    assert warehouse.table(STG_TRANSACTIONS).manifest() == manifest_before
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "line") == [
        ("not a transaction",)
    ]


@pytest.mark.parametrize("name", streaming.__all__)
def test_missing_source_directory_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        getattr(streaming, name)(spark, str(tmp_path / "nowhere"))


def test_vault_loads_directly_from_text_files(spark, location, tmp_path):
    write_rate_file(tmp_path / "inbox", [make_quote("017", "2")])
    write_inbox_file(tmp_path / "inbox", 10, [make_report(1, amount=10)])
    streaming.stream_vault_load(
        spark,
        write_inbox_file(tmp_path / "inbox", 9, [make_report(1, amount=9), "junk"]),
        location,
    )
    assert collect_sorted_rows(
        Warehouse.open(spark, location).read(S_TRANSACTION_DETAILS),
        "amount",
        "batch_no",
    ) == [(9, 9)]


def test_chargeback_matches_late_arriving_payment(spark, location, tmp_path):
    timestamps = [
        "2022-11-30 12:00",
        "2022-11-30 12:00:00.000001",
        "2022-10-31 11:59:59",
    ]
    chargebacks = [
        make_report(1, timestamp, status="chargeback") for timestamp in timestamps
    ]
    inbox = write_inbox_file(
        tmp_path / "inbox", 1, [*chargebacks, make_report(2, "2024-01-01")]
    )
    assert streaming.stream_chargeback_match(spark, inbox, location).isEmpty()
    write_inbox_file(tmp_path / "inbox", 2, [make_report(3, status="queued")])
    write_inbox_file(tmp_path / "inbox", 3, [make_report(1, "2022-10-31 12:00")] * 2)
    matches_df = streaming.stream_chargeback_match(
        spark, inbox, location, pace=TriggerConfig(max_files=1)
    )
    assert collect_sorted_rows(matches_df) == [
        (op(1), at("2022-10-31 12:00"), at(timestamps[0]), 30 * 86400)
    ]


def test_terminal_status_closes_operation_regardless_of_arrival_order(
    spark, location, tmp_path
):
    queued = [make_report(number, status="queued") for number in (1, 2, 3)]
    inbox = write_inbox_file(
        tmp_path / "inbox",
        1,
        [make_report(1, None), *queued[1:], make_report(None, "2022-10-02 12:00")],
    )
    assert streaming.stream_open_operations(spark, inbox, location).isEmpty()
    write_inbox_file(
        tmp_path / "inbox",
        2,
        [queued[0], make_report(2, "2022-10-02 12:00:00.000001", status="declined")],
    )
    assert collect_sorted_rows(
        streaming.stream_open_operations(spark, inbox, location), "operation_id"
    ) == [(op(3),)]


def test_late_report_updates_open_operation_and_table_stays_compacted(
    spark, location, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "MAX_PARTS", 2)
    for batch_no, (operation, day) in enumerate(
        [(1, "05"), (2, "06"), (3, "20"), (1, "02")]
    ):
        inbox = write_inbox_file(
            tmp_path / "inbox",
            batch_no,
            [make_report(operation, f"2022-10-{day}", status="queued")],
        )
        open_df = streaming.stream_open_operations(spark, inbox, location)
    assert collect_sorted_rows(open_df, "operation_id", "first_dt") == [
        (op(1), at("2022-10-02")),
        (op(2), at("2022-10-06")),
    ]
    assert (
        len(Warehouse.open(spark, location).table("open_operations").manifest().parts)
        == 2
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, location, tmp_path):
    inbox = write_inbox_file(tmp_path / "inbox", 1, [make_report(1)])
    warehouse = Warehouse.create(spark, location)
    thread = threading.Thread(
        target=streaming.stream_ingest_files,
        args=(spark, inbox, location, TriggerConfig("1 second")),
    )
    thread.start()
    deadline = time.monotonic() + 120
    while not warehouse.table(FILE_REGISTER).exists() and time.monotonic() < deadline:
        time.sleep(0.2)
    (query,) = spark.streams.active
    try:
        upload_path = (
            Path(write_inbox_file(tmp_path / "upload", 2, [make_report(2)]))
            / "transactions_batch_2.csv"
        )
        (Path(inbox) / upload_path.name).hardlink_to(upload_path)
        while warehouse.read(FILE_REGISTER).count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
        thread.join()
    assert collect_sorted_rows(warehouse.read(STG_TRANSACTIONS), "batch_no") == [
        (1,),
        (2,),
    ]


def test_hot_key_chargeback_matches_are_written_by_multiple_tasks(
    spark, location, tmp_path
):
    payments = [
        make_report(1, at("2022-10-01") + timedelta(seconds=second))
        for second in range(10_000)
    ]
    chargebacks = [
        make_report(
            1, at("2022-10-02") + timedelta(seconds=second), status="chargeback"
        )
        for second in range(1000)
    ]
    exports = write_exports(tmp_path / "feed", stg_transactions=payments + chargebacks)
    streaming.stream_chargeback_match(spark, exports, location)
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in Path(location).glob("chargeback_matches/*/*.parquet")
    ]
    assert (
        sum(rows_per_file) == 10_000_000
        and max(rows_per_file) <= sum(rows_per_file) / 4
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_deduplicate", "distinct_transactions"),
        ("stream_global_metrics", "sender_days"),
        ("stream_vault_load", "l_transactions"),
    ],
)
def test_stream_compacts_parts_and_lists_manifests_once_per_run(
    spark, location, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr("strongroom.sources.tables.PARTS_PER_FOLD", 2)
    original_glob, glob_calls = Folder._glob, []
    monkeypatch.setattr(
        Folder,
        "_glob",
        lambda folder, pattern: glob_calls.append(pattern)
        or original_glob(folder, pattern),
    )
    inbox = write_rate_file(tmp_path / "inbox", [make_quote("017", "2")])
    for number in range(1, 10):
        write_inbox_file(
            tmp_path / "inbox", number, [make_report(number, sender=number)]
        )
    with stopped_at(table, after=6):
        getattr(streaming, name)(
            spark, inbox, location, pace=TriggerConfig(max_files=1)
        )
    getattr(streaming, name)(spark, inbox, location, pace=TriggerConfig(max_files=1))
    assert glob_calls.count(f"{table}/_manifests/*.json") == 2
    output_table = Warehouse.open(spark, location).table(table)
    assert (len(output_table.manifest().parts), output_table.read().count()) == (2, 9)
