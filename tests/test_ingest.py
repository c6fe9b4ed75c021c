"""End-to-end ingestion tests, from text files through staging, quarantine and the file register to the mart."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from strongroom.model import STG_CURRENCIES, STG_TRANSACTIONS
from strongroom.plans import ingest, mart, workflows
from strongroom.plans.ingest.by_day import TRANSACTIONS_BY_DAY, read_days
from strongroom.plans.ingest.staging import FILE_REGISTER, QUARANTINE
from strongroom.sources.deliveries import RATE_FILE, TRANSACTION_FILES
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import stream_deduplicate, stream_ingest_files
from tests.compare import sort_rows, collect_sorted_rows
from tests.faults import stopped_at
from tests.samples import (
    archive,
    write_inbox_file,
    write_rate_file,
    make_df,
    to_csv_line,
    op,
    make_quote,
    make_report,
    append_to_staging,
    make_warehouse,
)

DAY = date(2022, 10, 1)
RATES = [make_quote("017", "0.5"), make_quote("101", "2", to="017")]


@pytest.fixture
def inbox(tmp_path):
    """Create an inbox with two transaction batches and a rate file, including deliberately malformed lines."""
    inbox_dir = tmp_path / "inbox"
    write_rate_file(inbox_dir, [RATE_FILE.header, *RATES, "017,101,2023-01-01,n/a"])
    write_inbox_file(
        inbox_dir,
        2,
        [
            TRANSACTION_FILES.header,
            make_report(1),
            make_report(1),
            "",
            make_report(2, code="017"),
            "cut,short",
        ],
    )
    write_inbox_file(
        inbox_dir,
        10,
        [
            make_report(3, sender=-1),
            make_report(4, code="1010", amount="x"),
            make_report(5, sender="x", code="1010"),
        ],
    )
    return inbox_dir


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


def test_file_audit_accounts_for_every_line(spark, inbox, location):
    assert collect_sorted_rows(
        ingest.ingest_file_audit(spark, str(inbox), location)
    ) == [
        ("currencies_history.csv", 4, 1, 1, 2, DAY, DAY),
        ("transactions_batch_10.csv", 3, 0, 2, 1, DAY, DAY),
        ("transactions_batch_2.csv", 6, 2, 1, 3, DAY, DAY),
    ]
    warehouse = Warehouse.open(spark, location)
    expected = [make_report(1, batch=2)] * 2 + [
        make_report(2, code="017", batch=2),
        make_report(3, sender=-1, batch=10),
    ]
    assert collect_sorted_rows(warehouse.read(STG_TRANSACTIONS)) == expected
    assert (
        collect_sorted_rows(warehouse.read(STG_CURRENCIES).drop("source_file")) == RATES
    )
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE), "reason", "field_name", "line"
    ) == [
        (
            "bad_value",
            "account_number_from",
            to_csv_line(make_report(5, sender="x", code="1010")),
        ),
        ("bad_value", "currency_with_div", "017,101,2023-01-01,n/a"),
        ("field_count", None, "cut,short"),
        (
            "too_long",
            "currency_code",
            to_csv_line(make_report(4, code="1010", amount="x")),
        ),
    ]


def test_valid_edge_case_lines_are_staged_verbatim(spark, tmp_path):
    lines = [
        ",,,,,,,,",
        to_csv_line(make_report(1, time="0001-01-01", country=' "é" ')) + "\r",
    ]
    staged_df = ingest.ingest_transactions(
        spark, write_inbox_file(tmp_path, "transactions_batch_007.csv", lines)
    )
    assert collect_sorted_rows(staged_df) == [
        (None,) * 9 + (7,),
        make_report(1, time="0001-01-01", country=' "é" ', batch=7),
    ]


def test_bom_is_ignored_and_non_utf8_lines_are_quarantined(spark, tmp_path, location):
    line = to_csv_line(make_report(country="é")) + "\n"
    (tmp_path / "transactions_batch_1.csv").write_bytes(
        line.encode("utf-8-sig") + line.encode("latin-1")
    )
    assert collect_sorted_rows(
        ingest.ingest_transactions(spark, str(tmp_path), location)
    ) == [make_report(country="é")]
    quarantined = collect_sorted_rows(
        Warehouse.open(spark, location).read(QUARANTINE), "reason", "line"
    )
    assert quarantined == [
        ("encoding", to_csv_line(make_report(country="\N{REPLACEMENT CHARACTER}")))
    ]


def test_rates_with_calendar_edge_case_dates_are_staged(spark, tmp_path):
    rates = [
        make_quote("017", "1", day=day)
        for day in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    assert (
        collect_sorted_rows(
            ingest.ingest_currencies(spark, write_rate_file(tmp_path, rates)).drop(
                "source_file"
            )
        )
        == rates
    )


def test_redelivered_file_replaces_its_previous_rows(spark, inbox, location, tmp_path):
    ingest.ingest_transactions(spark, str(inbox), location)
    ingest.ingest_transactions(
        spark, write_inbox_file(tmp_path / "later", 10, [make_report(9)]), location
    )
    warehouse = Warehouse.open(spark, location)
    assert collect_sorted_rows(
        warehouse.read(STG_TRANSACTIONS).groupBy("batch_no").count()
    ) == [(2, 3), (10, 1)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "line") == [("cut,short",)]
    assert collect_sorted_rows(warehouse.read(FILE_REGISTER), "total_lines") == [
        (1,),
        (6,),
    ]


def test_rerun_ingests_only_new_and_changed_files(spark, inbox, location):
    ingest.ingest_file_audit(spark, str(inbox), location)
    staging_table, rates_table = map(
        Warehouse.open(spark, location).table, (STG_TRANSACTIONS, STG_CURRENCIES)
    )
    ingest.ingest_file_audit(spark, str(inbox), location)
    write_inbox_file(inbox, 10, [make_report(7)])
    register_df = ingest.ingest_file_audit(
        spark, write_inbox_file(inbox, 11, [make_report(8)]), location
    )
    assert (staging_table.manifest().version, rates_table.manifest().version) == (2, 1)
    assert collect_sorted_rows(
        staging_table.read(staging_table.manifest().after(1))
    ) == [make_report(7, batch=10), make_report(8, batch=11)]
    assert collect_sorted_rows(register_df, "accepted_lines") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("lines", [[], ["nothing valid"]])
def test_replacement_file_without_valid_lines_empties_batch(spark, tmp_path, lines):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_transactions=[make_report(1, batch=1), make_report(2, batch=10)],
    )
    totals_df = ingest.staging_replace_batch(
        spark,
        warehouse.root.location,
        1,
        write_inbox_file(tmp_path / "inbox", 1, lines),
    )
    assert collect_sorted_rows(totals_df) == [(10, DAY, 1, 1, 100)]
    assert (
        warehouse.read(QUARANTINE).count()
        == warehouse.read(FILE_REGISTER).first().total_lines
        == len(lines)
    )


def test_missing_or_unreadable_file_fails_import_before_staging(
    spark, location, tmp_path
):
    inbox = write_inbox_file(tmp_path / "inbox", 1, [make_report()])
    with pytest.raises(FileNotFoundError, match="currencies_history.csv"):
        workflows.data_import(spark, inbox, location)
    write_inbox_file(tmp_path / "inbox", RATE_FILE.archive, ["not Parquet"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        workflows.data_import(spark, inbox, location)
    assert Warehouse.open(spark, location).read(STG_TRANSACTIONS).isEmpty()


def test_interrupted_import_publishes_no_mart_and_rerun_is_idempotent(
    spark, inbox, location
):
    for table_name in (FILE_REGISTER.name, "l_transactions"):
        with stopped_at(table_name):
            workflows.files_to_mart(spark, str(inbox), location)
    assert "global_metrics" not in Warehouse.open(spark, location).table_names()

    mart_df = workflows.files_to_mart(spark, str(inbox), location)
    assert collect_sorted_rows(mart_df) == [
        (DAY, "017", 50, 1, 100.0, 1),
        (DAY, "101", 200, 2, 100.0, 1),
    ]
    assert dict(
        collect_sorted_rows(workflows.data_import(spark, str(inbox), location))
    ) == {
        "stg_currencies": 2,
        "stg_transactions": 4,
        "h_currency": 2,
        "s_currency_history": 2,
        "h_accounts": 2,
        "l_transactions": 2,
        "s_transaction_details": 2,
    }


def test_rates_upsert_merges_rates_and_is_idempotent(spark, tmp_path):
    staged = [
        make_quote("a", "1"),
        make_quote("b", "1"),
        make_quote("b", "3"),
        make_quote("c", "1"),
        make_quote("e", None),
    ]
    warehouse = make_warehouse(spark, tmp_path, stg_currencies=staged)
    inbox = write_rate_file(
        tmp_path / "inbox",
        [
            make_quote("b", "2"),
            make_quote("c", "1"),
            make_quote("d", "4"),
            make_quote("a", None),
        ],
    )
    columns = "currency_code", "currency_with_div", "previous_rate", "merge_action"
    first_run, second_run = (
        collect_sorted_rows(
            ingest.rates_upsert(spark, warehouse.root.location, inbox), *columns
        )
        for _ in range(2)
    )
    assert first_run == [
        ("a", 1, 1, "kept"),
        ("b", 2, 3, "updated"),
        ("c", 1, 1, "unchanged"),
        ("d", 4, None, "inserted"),
    ]
    assert (
        [row[:2] for row in second_run]
        == [row[:2] for row in first_run]
        == collect_sorted_rows(warehouse.read("rates"), *columns[:2])
    )


def test_quarantine_repair_fixes_only_unambiguous_format_errors(spark, tmp_path):
    # Map each deliberately malformed line to its expected repair.
    valid_line = to_csv_line(make_report())
    repairs = {
        valid_line.replace(",", ";"): valid_line,
        to_csv_line(
            make_report(sender='"10"', receiver='"20"', code='"101"')
        ): valid_line,
        to_csv_line(make_report(receiver="NULL", country="NULLAND")): to_csv_line(
            make_report(receiver=None, country="NULLAND")
        ),
    }
    decimal_comma_lines = (
        "017,101,2022-10-01,0,5",
        "017;101;2022-10-01;0,5",
        '017,101,2022-10-01,"0,5"',
    )
    rate_repairs = dict.fromkeys(
        decimal_comma_lines, to_csv_line(make_quote("017", "0.5"))
    )
    write_inbox_file(
        tmp_path, 2, [make_report(amount='"7,50"'), make_report(country='"usa, west"')]
    )
    write_inbox_file(
        tmp_path,
        1,
        [
            valid_line,
            *repairs,
            make_report(amount="7.50 units"),
            make_report(amount='"7'),
            "1,2,3,4,5",
            "junk",
        ],
    )
    repaired_df = ingest.quarantine_repair(
        spark, write_rate_file(tmp_path, [*rate_repairs, "017,101,2022-13-01,0,5"])
    )
    assert collect_sorted_rows(repaired_df, "line", "repaired_line") == sort_rows(
        {**repairs, **rate_repairs}.items()
    )


parametrize_ingest_jobs = pytest.mark.parametrize(
    "job", [ingest.ingest_file_audit, stream_ingest_files]
)


def get_staged_rows_and_line_count(spark, location) -> tuple[list[tuple], int]:
    warehouse = Warehouse.open(spark, location)
    accepted_counts = collect_sorted_rows(
        warehouse.read(FILE_REGISTER).filter("source_file LIKE 'transactions%'"),
        "accepted_lines",
    )
    return collect_sorted_rows(
        warehouse.read(STG_TRANSACTIONS), "operation_id", "batch_no"
    ), sum(count for (count,) in accepted_counts)


@parametrize_ingest_jobs
def test_stages_file_with_ten_digit_batch_number_alongside_archive(
    spark, tmp_path, location, job
):
    write_rate_file(tmp_path / "inbox", RATES)
    archive(tmp_path / "inbox", 1, [make_report(1)])
    job(
        spark,
        write_inbox_file(tmp_path / "inbox", 2022100101, [make_report(2)]),
        location,
    )
    assert get_staged_rows_and_line_count(spark, location) == (
        [(op(1), 1), (op(2), 2022100101)],
        2,
    )


@parametrize_ingest_jobs
@pytest.mark.parametrize("number", ["old", "99999999999", "01", "2"])
def test_invalid_or_duplicate_batch_number_raises_with_file_name(
    spark, tmp_path, location, job, number
):
    write_rate_file(tmp_path / "inbox", RATES)
    write_inbox_file(tmp_path / "inbox", 1, [make_report(1)])
    archive(tmp_path / "inbox", 2, [make_report(2)])
    file_name = f"transactions_batch_{number}.csv"
    with pytest.raises(ValueError, match=file_name):
        job(
            spark,
            write_inbox_file(tmp_path / "inbox", file_name, [make_report(3)]),
            location,
        )


@parametrize_ingest_jobs
def test_differently_named_file_cannot_overwrite_existing_batch(
    spark, tmp_path, location, job
):
    ingest.ingest_transactions(
        spark, write_inbox_file(tmp_path / "first", 1, [make_report(1)]), location
    )
    write_rate_file(tmp_path / "later", RATES)
    with pytest.raises(
        Exception, match="transactions_batch_1.csv and transactions_batch_01.csv"
    ):
        job(
            spark,
            write_inbox_file(
                tmp_path / "later", "transactions_batch_01.csv", [make_report(2)]
            ),
            location,
        )
    assert get_staged_rows_and_line_count(spark, location) == ([(op(1), 1)], 1)


def test_streaming_after_batch_import_adds_no_duplicates(spark, tmp_path, location):
    archive(tmp_path / "inbox", 1, [make_report(1)])
    inbox = write_inbox_file(tmp_path / "inbox", 2, [make_report(2)])
    ingest.ingest_transactions(spark, inbox, location)
    stream_ingest_files(spark, inbox, location)
    assert get_staged_rows_and_line_count(spark, location) == (
        [(op(1), 1), (op(2), 2)],
        2,
    )
    archive(tmp_path / "inbox", 1, [make_report(3)])
    stream_ingest_files(spark, inbox, location)
    assert get_staged_rows_and_line_count(spark, location) == (
        [(op(1), 1), (op(2), 2), (op(3), 1)],
        3,
    )


def test_typed_stream_source_rejects_unsupported_file(spark, tmp_path):
    make_warehouse(spark, tmp_path)
    with pytest.raises(ValueError, match="transactions_batch_1.csv"):
        stream_deduplicate(
            spark, write_inbox_file(tmp_path / "exports", 1, [make_report()])
        )


def test_corrected_mart_uses_newly_staged_rates_and_preserves_corrections(
    spark, tmp_path
):
    staged = [make_report(code=code) for code in "abc"]
    rates = [make_quote("a", "1"), make_quote("b", "1")]
    warehouse = make_warehouse(
        spark, tmp_path, stg_transactions=staged, stg_currencies=rates
    )
    location = warehouse.root.location
    corrections_dir = write_rate_file(tmp_path / "corrections", [make_quote("a", "2")])
    ingest.rates_upsert(spark, location, corrections_dir)
    new_rates = [
        (*make_quote(code, rate), None)
        for code, rate in (("a", "1"), ("b", "3"), ("c", "4"))
    ]
    warehouse.table(STG_CURRENCIES).replace(
        make_df(spark, new_rates, **STG_CURRENCIES.types)
    )
    totals_df = mart.global_metrics(spark, location, base="101", corrected=True)
    assert collect_sorted_rows(totals_df, "currency_from", "amount_total") == [
        ("a", 200),
        ("b", 300),
        ("c", 400),
    ]
    merged_df = ingest.rates_upsert(spark, location, corrections_dir).select(
        "currency_code", "previous_rate", "merge_action"
    )
    assert collect_sorted_rows(merged_df) == [
        ("a", 2, "unchanged"),
        ("b", 3, "kept"),
        ("c", 4, "kept"),
    ]


def test_catalog_view_registered_once_reflects_later_runs(spark, inbox, location):
    workflows.files_to_mart(spark, str(inbox), location, view="default.imported_mart")
    workflows.files_to_mart(
        spark, write_inbox_file(inbox, 11, [make_report(8, amount=5)]), location
    )
    assert collect_sorted_rows(
        spark.newSession().table("default.imported_mart"), "amount_total"
    ) == [(50,), (205,)]


def test_batch_appends_sorted_files_only_to_affected_partitions(spark, tmp_path):
    timestamps = [f"2022-10-0{1 + i % 3} {i * 7 % 24:02}:00" for i in range(24)]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_transactions=[make_report(1, timestamp) for timestamp in timestamps],
    )
    location = warehouse.root.location
    table_dir = tmp_path / "warehouse" / TRANSACTIONS_BY_DAY.name
    ingest.staging_by_day(spark, location)
    initial_files = set(table_dir.rglob("*.parquet"))
    for file in initial_files:
        stored_timestamps = pq.read_table(file)["transaction_dt"].to_pylist()
        assert len(stored_timestamps) > 1 and stored_timestamps == sorted(
            stored_timestamps
        )

    append_to_staging(
        warehouse,
        make_report(2, "2022-10-02 01:00", batch=2),
        make_report(3, None, batch=2),
    )
    with stopped_at(TRANSACTIONS_BY_DAY.name):
        ingest.staging_by_day(spark, location)
    for _ in range(2):
        daily_counts_df = ingest.staging_by_day(spark, location).selectExpr(
            "day(stored_day)", "row_count", "rows_added"
        )
        assert collect_sorted_rows(daily_counts_df) == [
            (None, 1, 1),
            (1, 8, 0),
            (2, 9, 1),
            (3, 8, 0),
        ]
    affected_partitions = {
        file.parent.name for file in set(table_dir.rglob("*.parquet")) - initial_files
    }
    assert affected_partitions == {
        "stored_day=2022-10-02",
        "stored_day=__HIVE_DEFAULT_PARTITION__",
    }

    # Corrupt the first day's files to verify partition pruning: reading other days must not open them.
    for file in table_dir.rglob("stored_day=2022-10-01/*.parquet"):
        file.write_text("not Parquet")
    assert (
        len(
            collect_sorted_rows(
                read_days(
                    warehouse, TRANSACTIONS_BY_DAY, date(2022, 10, 2), date(2022, 10, 3)
                )
            )
        )
        == 17
    )
