"""Generate random edge-case tables within the warehouse's constraints. All data is synthetic.

The staging data is heavily skewed toward one operation, one sender, one receiver and one duplicated row. Values
are sampled from short lists, so ties and duplicates are common. They include nulls, 64-bit integer limits, strings
that differ only in case or whitespace, and timestamps that are skipped or repeated by daylight saving time.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from strongroom.sources.deliveries import RATE_FILE, TRANSACTION_FILES
from tests.samples import Quote, Report, at, to_csv_line, op

_ACCOUNTS = [*range(1, 25), -1, -1, -1, None, None, 0, -7, 2**63 - 1, -(2**63)]
_CODES = [
    "101",
    "101",
    "101",
    "017",
    "017",
    "127",
    "133",
    "17",
    "101 ",
    "",
    "€uro",
    None,
]
_COUNTRIES = ["usa", "usa", "USA", "keldmark", "🏝" * 20, "ｚ" * 21, "", None]
_STATUSES = [
    "queued",
    "queued",
    "processing",
    "done",
    "done",
    "done",
    "declined",
    "chargeback",
    "DONE",
    "",
    None,
]
_TRANSACTION_TYPES = [
    "p2p_transfer",
    "p2p_transfer",
    "card_payment",
    "payout",
    "x" * 60,
    "\U0001f4b8",
    "＄",
    None,
]
_AMOUNTS = [0, -5, 100, 100, 250, 9999, 10**13, 2**63 - 1, 2**63 - 1, -(2**63), None]
_RATES = [
    "0",
    "0.000001",
    "0.5",
    "0.99",
    "1",
    "1.01",
    "2",
    "2",
    "9999.999999",
    "-1",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    "2022-11-06 01:30",
    "2023-03-12 02:30",
    "2022-12-31 23:59:59.999999",
    "1969-12-31 23:59:59.500",
]

# Deliberately corrupted field values.
_MALFORMED_FIELDS = [
    '"6"',
    " 6",
    "6.5",
    "1e3",
    "٣",
    "NULL",
    str(2**63),
    "2022-02-30",
    "2022-10-01T12:00:00",
    "a,b",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    delivered_reports = generate_edge_case_reports(seed + 1, 300)
    return {
        "stg_transactions": generate_edge_case_reports(seed),
        "stg_currencies": generate_edge_case_quotes(seed),
        "stg_gateway_transactions": _generate_gateway_reports(random.Random(seed)),
        "transaction_lines": [
            (
                f"transactions_batch_{row.batch}.csv",
                _corrupt_line(rng, to_csv_line(row), TRANSACTION_FILES.header),
            )
            for row in delivered_reports
        ],
        "currency_lines": [
            (RATE_FILE.glob, _corrupt_line(rng, to_csv_line(row), RATE_FILE.header))
            for row in generate_edge_case_quotes(seed + 1)
        ],
        **_generate_vault_tables(
            rng,
            generate_edge_case_reports(seed, 60)
            + generate_edge_case_reports(seed + 2, 200),
            generate_edge_case_quotes(seed + 2),
        ),
    }


def generate_edge_case_reports(seed: int = 1, size: int = 1200) -> list[Report]:
    """Generate staging transactions with skewed keys and duplicates."""
    rng = random.Random(seed)

    def sample_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def sample_timestamp() -> datetime | None:
        if rng.random() < 0.1:
            return rng.choice([None, None, *map(at, _EDGE_CASE_TIMESTAMPS)])
        days = rng.randrange(0, 115, 3)
        seconds = rng.choice([0, 0.25, 61, 86399])
        return at("2022-10-01") + timedelta(days, seconds)

    operations = [None, None, *map(op, range(2, 250))]
    rows = [
        Report(
            sample_skewed(op(1), operations),
            sample_skewed(1, _ACCOUNTS),
            sample_skewed(2, _ACCOUNTS),
            *map(
                rng.choice,
                (_CODES, _COUNTRIES, _STATUSES, _TRANSACTION_TYPES, _AMOUNTS),
            ),
            sample_timestamp(),
            rng.choice([1, 2, 3, 9, 10]),
        )
        for _ in range(size)
    ]
    redelivered_rows = [
        row._replace(batch=rng.choice([2, 10])) for row in rng.sample(rows, size // 10)
    ]
    return (
        rows
        + redelivered_rows
        + [rows[0]._replace(operation=op(2), sender=3)] * (size // 4)
    )


def generate_edge_case_quotes(seed: int = 1) -> list[Quote]:
    """Generate staging exchange rates. The last day has duplicate, conflicting and null quotes to the dollar."""
    rng = random.Random(seed)
    days = [None, *(date(2022, 10, day) for day in (2, 3, 4, 9, 10, 30))]
    codes = [code for code in _CODES if code != "17"]
    rows = [Quote(*map(rng.choice, (days, codes, codes, _RATES))) for _ in range(250)]
    rows += [Quote(days[-1], "017", "101", rate) for rate in ("0.5", "0.5", "2", None)]
    return [row._replace(rate=row.rate and Decimal(row.rate)) for row in rows]


def _generate_gateway_reports(rng: random.Random) -> list[Report]:
    """Generate gateway reports, mostly from one client retrying immediately or after about ten minutes."""
    event_time, rows = at("2022-11-06 00:30"), []
    for op_number in rng.sample(range(240, 1000), 400):
        event_time += timedelta(seconds=rng.choice([0, 0, 3, 600] * 30 + [600.000001]))
        payment = rng.choice(
            [(1, 2, "101")] * 9 + [(1, 2, None), (1, -1, "101"), (3, 4, "017")]
        )
        rows.append(
            Report(
                op(op_number),
                *payment,
                "usa",
                "done",
                "payout",
                rng.choice([7] * 9 + [0]),
                event_time,
                2,
            )
        )
    return rows


def _corrupt_line(rng: random.Random, line: str, header: str) -> str:
    if rng.random() < 0.7:
        return line
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    return rng.choice(
        [",".join(fields)] * 6
        + ["", " ", header, line.replace(",", ";"), line + ",", "junk " * 2000]
    )


def _generate_vault_tables(
    rng: random.Random, reports: list[Report], quotes: list[Quote]
) -> dict[str, list[tuple]]:
    """Generate Data Vault tables with missing and duplicate business keys in hubs and key collisions in satellites."""

    def add_load_metadata(rows) -> list[tuple]:
        load_times = [
            "2022-09-05",
            "2022-09-12",
            "2022-09-19 00:00:00.000001",
            "2022-09-30",
            "2022-10-04",
        ]
        sources = ["s3", "S3", "s" * 51]
        return list(
            dict.fromkeys(
                (*row, at(rng.choice(load_times)), rng.choice(sources)) for row in rows
            )
        )

    account_keys = {
        account: 1000 + index
        for index, account in enumerate(_ACCOUNTS)
        if account is not None
    }
    currency_keys = {
        code: 2000 + index for index, code in enumerate(_CODES) if code is not None
    }
    accounts = [
        (key, str(account)) for account, key in account_keys.items() if account % 5 != 4
    ]
    currencies = [
        (key, code) for code, key in currency_keys.items() if code not in ("17", "133")
    ]
    return {
        "h_accounts": add_load_metadata(
            [
                *accounts,
                (1, None),
                (2, "legacy-7"),
                (3, "04"),
                (4, " 9"),
                (5, "3"),
                (6, "9" * 300),
            ]
        ),
        "h_currency": add_load_metadata([*currencies, (7, "017")]),
        "l_transactions": add_load_metadata(
            (
                row.operation,
                account_keys[row.sender],
                account_keys.get(row.receiver),
                currency_keys.get(row.code),
            )
            for row in reports[::2]
            if row.operation and row.sender is not None
        ),
        "s_transaction_details": add_load_metadata(
            (
                rng.randrange(-99, 99),
                row.operation,
                row.kind,
                row.amount,
                row.country,
                row.status,
                row.time,
            )
            for row in reports
            if rng.random() < 0.8
        ),
        "s_currency_history": add_load_metadata(
            (
                rng.randrange(99),
                currency_keys.get(row.code),
                currency_keys.get(row.to),
                row.rate,
                row.day,
            )
            for row in quotes
        ),
    }
