"""Tests comparing the generic operators with brute-force Python on skewed data (a third of rows share one key)."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from strongroom.operators import increments
from strongroom.operators.distincts import distinct_cube, rolling_distinct_count
from strongroom.operators.groups import with_group_totals
from strongroom.operators.increments import (
    find_earliest_new_rows,
    prefilter_stored_rows,
    find_new_rows,
)
from strongroom.operators.joins import as_of_join, interval_join, skew_join
from strongroom.operators.percentiles import exact_percentiles
from strongroom.operators.sequences import build_state_periods, with_next_state
from strongroom.operators.sets import full_outer_join_all
from tests.compare import sort_rows, collect_sorted_rows
from tests.samples import at, make_df


def generate_skewed_rows(
    num_rows: int, *column_choices, hot: int | None = 7, seed: int = 1
) -> list[tuple]:
    """Generate rows with a key (``hot`` on every third row) and a random value from each of ``column_choices``."""
    rng = random.Random(seed)
    keys = [None, *range(60)]
    return [
        (rng.choice(keys) if i % 3 else hot, *map(rng.choice, column_choices))
        for i in range(num_rows)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [7, None])
def test_skew_join(spark, either_size, how, hot):
    left_rows = generate_skewed_rows(300, range(3), hot=hot)
    right_rows = [(7, "a"), (7, "b"), (8, "c"), (99, "d"), (None, "e")]
    matches = {
        key: [
            name
            for right_key, name in right_rows
            if right_key == key and key is not None
        ]
        for key, _ in left_rows
    }
    expected = {
        "inner": [(*row, name) for row in left_rows for name in matches[row[0]]],
        "left": [
            (*row, name) for row in left_rows for name in matches[row[0]] or [None]
        ],
        "left_semi": [row for row in left_rows if matches[row[0]]],
        "left_anti": [row for row in left_rows if not matches[row[0]]],
    }
    left_df = make_df(spark, left_rows, key="int", value="int")
    right_df = make_df(spark, right_rows, key="int", name="string")
    assert collect_sorted_rows(skew_join(left_df, right_df, "key", how)) == sort_rows(
        expected[how]
    )


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")
    with pytest.raises(TypeError, match="bigint"):
        skew_join(spark.range(1), make_df(spark, [(0,)], id="int"), "id")


@pytest.mark.parametrize("stored", [[], [(7, None), (7, None), (None, "a"), (3, "b")]])
def test_find_new_rows_keeps_every_version_of_new_key(spark, either_size, stored):
    rows = generate_skewed_rows(400, ["a", "b", None], [1, None], range(4))
    first_batch_by_version = {}
    for *version, batch in sorted(rows, key=lambda row: -row[-1]):
        first_batch_by_version[tuple(version)] = batch
    incoming_df = make_df(
        spark, rows, key="int", part="string", value="int", turn="int"
    )
    actual_df = find_new_rows(
        incoming_df,
        make_df(spark, stored, key="int", part="string"),
        ["key", "part"],
        turn=F.min("turn"),
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (*row, batch)
        for row, batch in first_batch_by_version.items()
        if row[:2] not in stored
    )


@pytest.mark.parametrize("hot", [7, None, 3])
def test_find_earliest_new_rows_matches_sequential_batch_loads(spark, either_size, hot):
    rows = generate_skewed_rows(400, [1, 2, None], range(5), hot=hot)
    seen_keys, expected = {3, 4}, set()
    incoming_df = make_df(spark, rows, key="int", value="int", turn="int")
    stored_df = make_df(spark, zip(seen_keys), key="int")
    for batch in range(5):
        expected |= {row for row in rows if row[2] == batch and row[0] not in seen_keys}
        seen_keys |= {row[0] for row in expected}
    assert collect_sorted_rows(
        find_earliest_new_rows(incoming_df, stored_df, ["key"], "turn")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1 << 22, 10_010), (1 << 10, 200_000), (1, 2_000_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(increments, "FILTER_WORDS", words)
    filtered_df = prefilter_stored_rows(
        spark.range(2_000_000), spark.range(-5, 10_000), "id"
    )
    ((match_count, row_count),) = collect_sorted_rows(
        filtered_df.selectExpr("count_if(id < 10000)", "count(*)")
    )
    assert match_count == 10_000 and row_count <= most_kept


def test_new_row_detection_is_null_safe_for_small_batch_against_large_table(spark):
    stored_df = spark.range(2_000_000).selectExpr(
        "nullif(id, 0) AS key", "IF(id = 1, NULL, 'a') AS part"
    )
    new_rows = [(None, None, 1), (1, "a", 1)]
    existing_rows = [(None, "a", 1), (1, None, 1), (2, "a", 1)]
    incoming_df = make_df(
        spark, new_rows + existing_rows, key="bigint", part="string", turn="int"
    )
    assert (
        collect_sorted_rows(find_new_rows(incoming_df, stored_df, ["key", "part"]))
        == new_rows
    )
    assert (
        collect_sorted_rows(
            find_earliest_new_rows(incoming_df, stored_df, ["key", "part"], "turn")
        )
        == new_rows
    )


@pytest.mark.parametrize("hot", [7, None])
def test_group_totals(spark, either_size, hot):
    rows = generate_skewed_rows(300, ["a", "b", None], range(9), hot=hot)
    aggregations = {(): {"size": F.count("*")}, ("part",): {"total": F.sum("value")}}
    actual_df = with_group_totals(
        make_df(spark, rows, key="int", part="string", value="int"), "key", aggregations
    )
    group_sizes = Counter(row[0] for row in rows)
    expected = [
        (
            *row,
            group_sizes[row[0]],
            sum(other[2] for other in rows if other[:2] == row[:2]),
        )
        for row in rows
    ]
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_as_of_join_matches_latest_change_on_or_before_date(spark):
    days = [date(2022, 10, day) for day in range(1, 6)]
    changes = [("a", days[1], 10), ("a", days[3], 20), ("b", days[4], 30)]
    rows = list(product(["a", "b", "c", None], [None, *days]))
    expected = []
    for key, day in rows:
        prior_changes = [
            (valid_from, rate)
            for right_key, valid_from, rate in changes
            if right_key == key and day and valid_from <= day
        ]
        expected.append((key, day, *max(prior_changes, default=(None, None))))
    left_df = make_df(spark, rows, key="string", day="date")
    right_df = make_df(spark, changes, key="string", day="date", rate="int")
    assert collect_sorted_rows(
        as_of_join(left_df, right_df, "key", "day", "rate")
    ) == sort_rows(expected)


def test_interval_join_bounds_are_inclusive(spark, either_size):
    max_gap = timedelta(days=3)
    timestamps = [
        at("1969-12-25") + timedelta(days=days, microseconds=micros)
        for days in range(15)
        for micros in (0, 1)
    ]
    left_rows = generate_skewed_rows(150, timestamps)
    right_rows = generate_skewed_rows(150, timestamps, seed=2)
    expected = [
        (key, start, end)
        for (key, start), (right_key, end) in product(left_rows, right_rows)
        if key == right_key and key is not None and start <= end <= start + max_gap
    ]
    input_dfs = make_df(spark, left_rows, key="int", start="timestamp_ntz"), make_df(
        spark, right_rows, key="int", end="timestamp_ntz"
    )
    assert collect_sorted_rows(
        interval_join(*input_dfs, "key", "start", "end", max_gap)
    ) == sort_rows(expected)


def test_exact_percentiles(spark):
    rng = random.Random(1)
    groups = {
        None: [5],
        "equal": [3] * 10,
        "wide": [
            -(2**63),
            2**63 - 1,
            *(
                rng.randrange(-(2**bits), 2**bits)
                for bits in range(60)
                for _ in range(5)
            ),
        ],
    }
    percentiles = [1, 50, 95, 100]
    df = make_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        name="string",
        value="bigint",
    )
    expected = [
        (
            name,
            len(values),
            percentile,
            sorted(values)[math.ceil(len(values) * percentile / 100) - 1],
        )
        for (name, values), percentile in product(groups.items(), percentiles)
    ]
    assert collect_sorted_rows(
        exact_percentiles(df, "name", "value", percentiles)
    ) == sort_rows(expected)


def test_state_transitions_and_periods(spark, either_size):
    timestamps = [
        at("1969-12-31 23:57") + timedelta(seconds=20 * step) for step in range(25)
    ]
    rows = [
        row
        for row in generate_skewed_rows(400, ["done", "queued", "queued"], timestamps)
        if row[0] is not None
    ]
    expected_transitions, expected_periods = [], []
    for key in {row[0] for row in rows}:
        history = sorted(
            {row[1:] for row in rows if row[0] == key},
            key=lambda event: (event[1], event[0] == "done"),
        )
        starts = [next(run) for _, run in groupby(history, key=lambda event: event[0])]
        expected_transitions += [
            (key, *event, *next_event)
            for event, next_event in zip(history, [*history[1:], (None, None)])
        ]
        ends = [timestamp for _, timestamp in starts[1:]] + [None]
        expected_periods += [
            (key, position, *start, end)
            for position, (start, end) in enumerate(zip(starts, ends), start=1)
        ]
    events_df = make_df(spark, rows, key="int", state="string", time="timestamp_ntz")
    assert collect_sorted_rows(with_next_state(events_df)) == sort_rows(
        expected_transitions
    )
    assert collect_sorted_rows(build_state_periods(events_df)) == sort_rows(
        expected_periods
    )


def test_distinct_cube(spark, either_size):
    rows = generate_skewed_rows(200, ["a", "", None], ["a", "b", None])
    members_by_group = defaultdict(set)
    for (member, dim_a, dim_b), grouping_mask in product(rows, range(4)):
        members_by_group[
            grouping_mask,
            dim_a if grouping_mask & 1 else None,
            dim_b if grouping_mask & 2 else None,
        ].add(member)
    actual_df = distinct_cube(
        make_df(spark, rows, member="int", one="string", other="string"),
        ["one", "other"],
        "member",
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (*group, len(members - {None})) for group, members in members_by_group.items()
    )


def test_rolling_distinct_count(spark):
    days = [
        date(2022, 10, 1) + timedelta(offset) for offset in (0, 1, 2, 6, 7, 8, 9, 30)
    ]
    rows = [
        row for row in generate_skewed_rows(250, ["a", "b"], days) if row[0] is not None
    ]

    def get_active_members(group: str, end_date: date, window_days: int) -> set[int]:
        return {
            member
            for member, row_group, day in rows
            if row_group == group and 0 <= (end_date - day).days < window_days
        }

    expected = {
        (
            group,
            day,
            len(get_active_members(group, day, 1)),
            len(get_active_members(group, day, 7)),
        )
        + (
            len(
                get_active_members(group, day, 1)
                - get_active_members(group, day - timedelta(1), 99)
            ),
        )
        for _, group, day in rows
    }
    activity_df = make_df(spark, rows, member="int", name="string", day="date")
    actual_df = rolling_distinct_count(activity_df, "name", "day", "member", [1, 7])
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_full_outer_join_all_matches_null_keys(spark):
    input_dfs = make_df(spark, [(None, 1), (1, 2)], key="int", a="int"), make_df(
        spark, [(None, 3), (2, 4)], key="int", b="int"
    )
    assert collect_sorted_rows(full_outer_join_all(input_dfs, ["key"])) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]
