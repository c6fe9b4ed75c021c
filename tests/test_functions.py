"""Tests for column expressions: strict parsing, hash keys, exact monetary arithmetic and timezone-naive timestamps."""

from __future__ import annotations

import hashlib
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strongroom.functions.fields import parse_field
from strongroom.functions.keys import portable_key, surrogate_key
from strongroom.functions.literals import null_safe_isin, moment
from strongroom.functions.money import convert_amount, exact_sum, exact_sum_or_zero
from strongroom.functions.ordering import (
    first_row_by,
    desc_integer,
    desc_timestamp,
    smallest,
)
from strongroom.functions.times import (
    elapsed,
    interval_to_microseconds,
    month_of,
    week_of,
    interval_to_seconds,
)
from tests.compare import collect_sorted_rows
from tests.samples import at, make_df, op

# For each declared type: valid inputs mapped to their parsed values, and deliberately malformed inputs.
FIELD_CASES = {
    "uuid": (
        {op(1): op(1), op(1).upper(): op(1)},
        [op(1)[1:], op(1) + " ", op(1).replace("-", ""), "g" + op(1)[1:]],
    ),
    "bigint": (
        {
            "+7": 7,
            "-0": 0,
            "0" * 30 + "12": 12,
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
        },
        [
            str(2**63),
            str(-(2**63) - 1),
            " 7",
            "7 ",
            "7 ",
            "7.0",
            "1e3",
            '"7"',
            "٣",
            "-",
            "0x1F",
        ],
    ),
    "decimal(10,6)": (
        {
            "1.1234565": Decimal("1.123457"),
            "-1.1234565": Decimal("-1.123457"),
            "9999.9999994": Decimal("9999.999999"),
            "0" * 60 + "2": Decimal(2),
            "0.0000004" + "9" * 60: Decimal(0),
        },
        ["9999.9999995", "10000", "9" * 60, ".5", "5.", "1e2", "NaN"],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
        [
            "2023-02-29",
            "2023-13-01",
            "2023-1-5",
            "0000-01-01",
            "2023-01-05 00:00:00",
            "today",
        ],
    ),
    "timestamp_ntz": (
        {
            "2023-03-12 02:30:00": at("2023-03-12 02:30"),
            "2022-10-01 23:59:59.5": at("2022-10-01 23:59:59.500"),
        },
        [
            "2022-10-01",
            "2022-10-01T12:00:00",
            "2022-10-01 24:00:00",
            "2022-10-01 12:00:60",
            "2022-11-31 12:00:00",
            "2022-10-01 12:00:00.",
            "2022-10-01 12:00:00.1234567",
            "2022-10-01 12:00:00Z",
        ],
    ),
    "varchar(3)": (
        {"017": "017", " a ": " a ", "🏝🏝🏝": "🏝🏝🏝", '""': '""'},
        ["1010", "101 "],
    ),
}


@pytest.mark.parametrize("declared_type", FIELD_CASES)
def test_parse_field_requires_exact_format(spark, declared_type):
    valid, invalid = FIELD_CASES[declared_type]
    expected = {**valid, **dict.fromkeys(["", *invalid])}
    df = make_df(spark, zip(expected), text="string")
    assert (
        dict(
            collect_sorted_rows(
                df.withColumn("value", parse_field(F.col("text"), declared_type))
            )
        )
        == expected
    )


def test_surrogate_keys_distinguish_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        (None, None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    keys = {
        key
        for (key,) in collect_sorted_rows(
            make_df(spark, pairs, x="string", y="string").select(
                surrogate_key("x", "y")
            )
        )
    }
    assert len(keys - {None}) == len(pairs)


def test_portable_key_is_reproducible_outside_spark(spark):
    df = make_df(
        spark, [("€ ", None, date(2022, 1, 5))], x="string", y="string", day="date"
    )
    key = df.select(portable_key("x", "y", "day")).first()[0]
    assert key == hashlib.md5("€ |~|2022-01-05".encode()).hexdigest()


def test_sums_are_exact_beyond_64_bits(spark):
    rng = random.Random(1)
    groups = {
        "highest": [2**63 - 1] * 9,
        "lowest": [-(2**63)] * 9,
        "mixed": [rng.randrange(-(2**63), 2**63) for _ in range(99)] + [None, -1],
    }
    rows = [
        (name, amount) for name, amounts in groups.items() for amount in amounts
    ] + [("unknown", None)]
    grouped = make_df(spark, rows, name="string", amount="bigint").groupBy("name")
    expected = [
        (name, *[sum(filter(None, amounts))] * 2) for name, amounts in groups.items()
    ] + [("unknown", None, 0)]
    assert (
        collect_sorted_rows(
            grouped.agg(exact_sum("amount"), exact_sum_or_zero("amount"))
        )
        == expected
    )


def test_currency_conversion_preserves_precision(spark):
    df = make_df(
        spark,
        [(2**63 - 1, Decimal("9999.999999"))] * 3,
        amount="bigint",
        rate="decimal(10,6)",
    )
    total = (
        df.groupBy("rate")
        .agg(convert_amount(exact_sum("amount"), "rate").alias("total"))
        .first()
        .total
    )
    assert str(total).replace(".", "") == str(3 * (2**63 - 1) * 9999999999)


def test_first_row_by_orders_nulls_last(spark):
    early, late = at("1969-01-01"), at("2022-01-01")
    rows = [
        (1, None, "a", 9),
        (1, early, "b", 1),
        (2, late, None, 9),
        (2, late, "b", None),
        (2, late, "b", -(2**63)),
    ]
    first_row = first_row_by(
        ["status", "amount"],
        desc_timestamp("time"),
        smallest("status"),
        desc_integer("amount"),
    ).alias("winner")
    grouped = make_df(
        spark, rows, key="int", time="timestamp_ntz", status="string", amount="bigint"
    ).groupBy("key")
    assert collect_sorted_rows(grouped.agg(first_row), "key", "winner.*") == [
        (1, "b", 1),
        (2, "b", -(2**63)),
    ]


def test_time_functions_ignore_session_timezone_dst(spark):
    start = moment(at("2023-03-12 01:30"))
    end = moment(at("2023-03-12 03:30:00.999999"))
    interval = elapsed(start, end)
    actual = spark.range(1).select(
        interval_to_seconds(interval),
        interval_to_microseconds(interval),
        week_of(start),
        month_of(start),
    )
    assert collect_sorted_rows(actual) == [
        (7200, 7_200_999_999, date(2023, 3, 6), date(2023, 3, 1))
    ]


@pytest.mark.parametrize("values", [[], [None], ["it's \\", None], ["${x}"]])
def test_null_safe_isin_handles_nulls_and_special_characters(spark, values):
    texts = [None, "${x}", "it's \\", "other"]
    actual = make_df(spark, zip(texts), text="string").withColumn(
        "found", null_safe_isin("text", values, "string")
    )
    assert collect_sorted_rows(actual) == [(text, text in values) for text in texts]
