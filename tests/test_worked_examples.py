"""Test jobs against hand-calculated results on small datasets covering ties, nulls and boundary values."""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from strongroom.cli import JOBS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    PRIOR_LOAD_METADATA,
    at,
    op,
    make_quote,
    make_report,
    make_warehouse,
)
from tests.together import run_cases_concurrently

NOON = at("2022-10-01 12:00")
TEN_PAST = at("2022-10-01 12:10")
ONE_PM = at("2022-10-01 13:00")
OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)
USD_QUOTE = make_quote("101", "1", to="x")


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[tuple]]
    rows: list[tuple]
    written_to: str | None = None


def make_staging_tables(*reports, rates=()) -> dict[str, list[tuple]]:
    return {"stg_transactions": list(reports), "stg_currencies": list(rates)}


def make_vault_tables(**tables: list[tuple]) -> dict[str, list[tuple]]:
    hubs = {
        "h_accounts": [(1, "10"), (2, "20"), (3, None)],
        "h_currency": [(1, "101"), (2, "017")],
    }
    return {
        name: [(*row, *PRIOR_LOAD_METADATA) for row in rows]
        for name, rows in (hubs | tables).items()
    }


def make_detail_row(
    operation: int, status: str | None = "done", amount: int | None = 100, time=NOON
) -> tuple:
    return 0, op(operation), None, amount, None, status, time


def day(day_of_month: int) -> date:
    return date(2022, 10, day_of_month)


def make_foreign_report(
    operation: int | None,
    code: str | None,
    time: str | None = "2022-10-01 12:00",
    **overrides,
):
    return make_report(operation, time, code=code, country="keldmark", **overrides)


EXAMPLES = {
    "staging_deduplicate": Example(
        make_staging_tables(
            make_report(batch=3),
            make_report(batch=2),
            make_report(status="Done"),
            *[make_report(None, None, sender=-1)] * 2,
        ),
        [
            (*make_report(batch=2), 2),
            (*make_report(status="Done"), 1),
            (*make_report(None, None, sender=-1), 2),
        ],
        "stg_transactions_clean",
    ),
    "vault_account_flows": Example(
        make_vault_tables(
            l_transactions=[
                *((op(operation), 1, 2, 1) for operation in (1, 2, 3)),
                *((op(1), 2, 2, currency_key) for currency_key in (None, 99)),
                *((op(4), 1, receiver_key, 1) for receiver_key in (3, None, 99)),
                (op(5), 2, 1, 1),
            ],
            s_transaction_details=[
                make_detail_row(1, amount=5),
                make_detail_row(1, amount=7),
                make_detail_row(2, amount=None),
                make_detail_row(3, "DONE"),
            ],
        ),
        [
            ("10", "20", "101", 3, 2, 7),
            ("20", "20", None, 1, 1, 7),
            ("20", "10", "101", 1, 0, 0),
        ],
        "bridge_account_flows",
    ),
    "vault_current_operations": Example(
        make_vault_tables(
            l_transactions=[
                (op(1), 1, 2, 1),
                (op(1), 1, 99, None),
                (op(2), 2, None, 2),
            ],
            s_transaction_details=[
                *(make_detail_row(1, "done", amount) for amount in (None, -5, -9)),
                *(make_detail_row(1, status, 900) for status in ("queued", None)),
                make_detail_row(1, "chargeback", time=None),
                make_detail_row(3),
            ],
        ),
        [
            (op(1), "10", "20", "101", "done", -5, NOON),
            (op(1), "10", None, None, "done", -5, NOON),
            (op(2), "20", None, "017", None, None, None),
        ],
    ),
    "vault_rate_periods": Example(
        make_vault_tables(
            s_currency_history=[
                *(
                    (0, 2, 1, Decimal(rate), day(day_of_month))
                    for day_of_month, rate in ((1, 2), (3, 1), (3, 2), (5, 3), (9, 2))
                ),
                (0, 2, 1, None, day(4)),
                (0, 2, 99, Decimal(7), day(2)),
                (0, 2, 1, Decimal(7), None),
            ]
        ),
        [
            ("017", "101", day(1), day(5), 2, None),
            ("017", "101", day(5), day(9), 3, 2),
            ("017", "101", day(9), None, 2, 3),
        ],
    ),
    "vault_global_metrics": Example(
        make_vault_tables(
            l_transactions=[(op(1), 1, 2, 2), (op(1), 99, 2, 2), (op(2), 1, 2, 99)],
            s_transaction_details=[
                make_detail_row(1, amount=10),
                make_detail_row(1, "queued", None),
                make_detail_row(2, time=None),
                make_detail_row(3),
            ],
            s_currency_history=[
                (0, 2, 1, Decimal(rate), day(day_of_month))
                for day_of_month, rate in ((1, 9), (2, 2), (2, 3))
            ],
        ),
        [(day(1), "017", 60, 4, 10.0, 2), (None, None, 100, 1, 100.0, 1)],
    ),
    "vault_load_audit": Example(
        {
            **make_vault_tables(
                l_transactions=[(op(1), 1, 2, 1), (op(2), 1, 2, 1), (op(2), 1, 1, 1)]
            ),
            "s_transaction_details": [
                (*make_detail_row(1), at("2022-09-02 23:59:59"), "S3")
            ],
        },
        [
            (date(2022, 9, 1), "s3", 2, 0, 3, 3, 0, 2),
            (date(2022, 9, 2), "S3", 0, 0, 0, 0, 1, 0),
        ],
    ),
    "converted_transactions": Example(
        make_staging_tables(
            *(
                make_report(1, amount=None),
                make_foreign_report(2, "017"),
                make_foreign_report(3, None),
                make_report(4, sender=-1),
            ),
            rates=[
                USD_QUOTE,
                make_quote("017", "0.5"),
                make_quote("017", None),
                make_quote(None, "7"),
            ],
        ),
        [
            (op(1), 10, 20, "101", None, NOON, 1, True, None),
            (op(2), 10, 20, "017", 100, NOON, Decimal("0.5"), False, 50),
            (op(2), 10, 20, "017", 100, NOON, 1, True, 100),
            (op(3), 10, 20, None, 100, NOON, 1, True, 100),
        ],
    ),
    "latest_rates": Example(
        make_staging_tables(
            make_report(),
            rates=[
                USD_QUOTE,
                *[make_quote("a", "2")] * 2,
                make_quote(None, None),
                make_quote("b", "3", day="2022-09-30"),
            ],
        ),
        [("a", "101", 2, day(1)), ("a", "101", 2, day(1)), (None, "101", None, day(1))],
    ),
    "transaction_data": Example(
        make_staging_tables(
            *(
                make_report(sender=sender, receiver=-1, status="queued")
                for sender in (-2, -2, -1, None)
            )
        ),
        [(op(1), -2, -1, "101", 100, NOON)] * 2,
    ),
    "global_metrics_completed": Example(
        make_staging_tables(
            *(
                make_foreign_report(1, "a", amount=amount, batch=batch)
                for amount, batch in ((900, 1), (10, 2), (10, 2))
            ),
            *(
                make_foreign_report(2, "a", sender=sender, batch=batch)
                for sender, batch in ((12, 1), (-1, 2))
            ),
            *(
                make_foreign_report(3, "a", amount=None),
                make_foreign_report(4, "a", amount=20, sender=11),
                make_foreign_report(5, None, None, amount=None),
            ),
            rates=[make_quote("a", "2"), make_quote("a", "3"), make_quote("a", None)],
        ),
        [(day(1), "a", 90, 3, 2, 45.0, 1.5), (None, None, None, 1, 1, None, 1.0)],
    ),
    "dashboard_daily_trend": Example(
        make_staging_tables(
            *(
                make_report(1, f"2022-{month_day}", amount=amount)
                for month_day, amount in (("10-25", 1), ("10-31", 2), ("11-01", 4))
            ),
            *(
                make_foreign_report(2, "a", "2022-10-31", amount=-2),
                make_foreign_report(3, None, "2022-11-01"),
                make_report(4, None),
            ),
        ),
        [
            (day(25), "101", 1, None, 1, 1, 1.0),
            (day(31), "101", 2, None, 3, 3, None),
            (day(31), "a", -2, None, -2, -2, None),
            (NOVEMBER, "101", 4, 2, 6, 4, 1.0),
        ],
    ),
    "dashboard_period_totals": Example(
        make_staging_tables(
            *(
                make_report(1),
                make_foreign_report(2, "a"),
                make_foreign_report(None, None, None, sender=11),
            ),
            rates=[USD_QUOTE, make_quote("a", "2"), make_quote("a", "3")],
        ),
        [
            ("month_currency", OCTOBER, "101", 100, 1, 1),
            ("month_currency", OCTOBER, "a", 500, 2, 1),
            ("month_currency", None, None, 100, 0, 1),
            ("month", OCTOBER, None, 600, 3, 1),
            ("month", None, None, 100, 0, 1),
            ("currency", None, "101", 100, 1, 1),
            ("currency", None, "a", 500, 2, 1),
            ("currency", None, None, 100, 0, 1),
            ("all", None, None, 700, 3, 2),
        ],
    ),
    "dq_batch_order": Example(
        make_staging_tables(
            *(
                make_report(batch=1),
                make_report(time=None, batch=2),
                make_report(batch=10),
            ),
            *[make_report(time="2022-10-01 11:59:58.5", batch=10)] * 2,
        ),
        [
            (1, 1, 0, NOON, NOON, 0, None),
            (2, 1, 1, None, None, 0, None),
            (10, 3, 0, at("2022-10-01 11:59:58.5"), NOON, 2, 1),
        ],
    ),
    "dq_link_conflicts": Example(
        make_staging_tables(
            *(
                make_report(1),
                make_report(1, receiver=None, batch=2),
                make_report(1, code="17", batch=10),
            ),
            *(
                make_report(2),
                make_report(2, amount=5),
                make_report(None),
                make_report(None, sender=11),
            ),
        ),
        [(op(1), 3, 1, 2, 2, 1, 10)],
    ),
    "dq_rate_gaps": Example(
        make_staging_tables(
            rates=[
                *(
                    make_quote("a", rate, day=f"2022-10-0{day_of_month}")
                    for day_of_month, rate in enumerate(["0", "1", "0", None, "1"], 1)
                ),
                *(
                    make_quote("b", "1", day=f"2022-10-0{day_of_month}")
                    for day_of_month in (5, 5, 6)
                ),
            ]
        ),
        [("a", "101", day(3), day(4), 2, False), ("a", "101", day(6), day(6), 1, True)],
    ),
    "dq_sentinel_accounts": Example(
        make_staging_tables(
            make_report(sender=-1, receiver=-1),
            make_report(sender=None, receiver=None, amount=5),
            make_report(sender=-2, code=None),
        ),
        [(1, "101", 2, 1, 1, 1, 1, 105), (1, None, 1, 0, 0, 0, 0, 0)],
    ),
    "dq_unpriced_volume": Example(
        make_staging_tables(
            *(make_report(code=code) for code in ("101", "017", "17", "17", "old")),
            *(make_report(code=None, amount=None), make_report(code="x", sender=-1)),
            rates=[
                make_quote("017", "0"),
                make_quote("old", None),
                make_quote("old", "2", day="2022-09-30"),
                make_quote(None, "1"),
            ],
        ),
        [
            ("17", 2, 200, None),
            ("old", 1, 100, date(2022, 9, 30)),
            (None, 1, None, None),
        ],
    ),
    "staging_profile": Example(
        make_staging_tables(
            make_report(1, country="", kind=None),
            make_report(2, country=None, kind=None),
            make_report(2, None, status="Done", kind=None),
        ),
        [
            *(
                (column_name, 3, 0, 1, 3)
                for column_name in (
                    "account_number_from",
                    "account_number_to",
                    "currency_code",
                    "amount",
                )
            ),
            ("operation_id", 3, 0, 2, 2),
            ("country", 3, 1, 2, 1),
            ("status", 3, 0, 2, 2),
            ("transaction_type", 3, 3, 0, 0),
            ("transaction_dt", 3, 1, 1, 2),
            ("batch_no", 3, 0, 1, 3),
        ],
    ),
    "account_daily_balance": Example(
        make_staging_tables(
            *(
                make_report(1, sender=-1, receiver=10),
                make_report(2, receiver=10, amount=5),
                make_report(3, amount=None),
            ),
            *(
                make_report(4, "2022-10-03", receiver=None, amount=-7),
                make_report(4, "2022-10-04", status="chargeback"),
            ),
        ),
        [(10, "101", day(1), 105, 5, 100), (10, "101", day(3), 0, -7, 107)],
    ),
    "account_retention": Example(
        make_staging_tables(
            *(
                make_report(1, time)
                for time in ("2022-10-02 23:59:59", "2022-10-10", "2022-10-16", None)
            ),
            *(
                make_report(2, "2022-09-26", sender=11, batch=9),
                make_report(3, "2022-10-03", sender=12),
                make_report(4, sender=-1),
            ),
        ),
        [
            (date(2022, 9, 26), 0, 2, 2, 1.0),
            (date(2022, 9, 26), 2, 2, 1, 0.5),
            (day(3), 0, 1, 1, 1.0),
        ],
    ),
    "chargeback_rates": Example(
        make_staging_tables(
            *(
                make_report(1, "2022-10-31 23:59:59"),
                make_report(2),
                make_report(3, "2022-11-01"),
            ),
            *(make_report(4, None), make_report(5, receiver=-1)),
            *(
                make_report(operation, "2022-11-05", status="chargeback")
                for operation in (1, 1, 6)
            ),
        ),
        [(20, OCTOBER, 2, 1, 0.5), (20, NOVEMBER, 1, 0, 0.0)],
    ),
    "completed_payments": Example(
        make_staging_tables(
            *(
                make_report(1, ONE_PM),
                make_report(1, None, sender=-1, batch=2),
                make_report(1, None, status="chargeback"),
            ),
            *(
                make_report(2, amount=900),
                make_report(2, ONE_PM, amount=None),
                make_report(2, ONE_PM, amount=-5),
            ),
            *(make_report(3, status="DONE"), make_report(None)),
        ),
        [
            (op(1), -1, 20, "101", 100, None, 2, True),
            (op(2), 10, 20, "101", -5, ONE_PM, 1, False),
        ],
        "completed_payments",
    ),
    "duplicate_payments": Example(
        {
            "stg_transactions": [
                make_report(2),
                make_report(5, amount=101),
                make_report(6, amount=0),
                make_report(7, amount=0),
            ],
            "stg_gateway_transactions": [
                make_report(1),
                make_report(3, TEN_PAST),
                make_report(4, "2022-10-01 12:20:00.000001"),
            ],
        },
        [
            (op(2), 10, 20, "101", 100, NOON, op(1), 1, 0),
            (op(3), 10, 20, "101", 100, TEN_PAST, op(1), 2, 600_000_000),
        ],
    ),
    "dq_volume_alerts": Example(
        make_staging_tables(
            *(
                make_report(1, f"2022-10-{1 + 7 * week:02}", code=code)
                for code, latest_count in (
                    ("nil", 0),
                    ("low", 5),
                    ("top", 15),
                    ("big", 16),
                )
                for week, row_count in enumerate((1, 9, 11, 40, latest_count))
                for _ in range(row_count)
            )
        ),
        [("nil", day(29), 0, 10.0, "drop"), ("big", day(29), 16, 10.0, "surge")],
    ),
}


def check_example(spark, name: str, base_dir: Path) -> None:
    example = EXAMPLES[name]
    warehouse = make_warehouse(spark, base_dir, **example.tables)
    assert_same_rows(
        collect_sorted_rows(JOBS[name](spark, warehouse.root.location)), example.rows
    )
    if example.written_to:
        assert_same_rows(
            collect_sorted_rows(warehouse.read(example.written_to)), example.rows
        )


@pytest.fixture(scope="module")
def checked(spark, tmp_path_factory) -> dict[str, Future]:
    examples_dir = tmp_path_factory.mktemp("examples")
    for name in EXAMPLES:
        (examples_dir / name).mkdir()
    return run_cases_concurrently(
        spark, lambda name: check_example(spark, name, examples_dir / name), EXAMPLES
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(checked, name):
    checked[name].result()
