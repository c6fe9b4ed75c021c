"""Tests for line deduplication, checked against an all-pairs reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strongroom.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    repeated_lines,
    within_edit_distance,
)
from tests.llm import plain
from tests.llm.texts import collect_by_doc_id, corpus, generate_text, replace_words


def apply_random_edits(
    line: str, num_edits: int, rng: random.Random, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_banded_edit_distance_matches_full_dp_table():
    rng = random.Random(0)
    for _ in range(5000):
        original = "".join(rng.choices("ab😀", k=rng.randint(0, 14)))
        edited, max_edits = apply_random_edits(
            original, rng.randint(0, 7), rng, "ab😀"
        ), rng.randint(0, 4)
        code_points = (
            np.frombuffer(line.encode("utf-32-le"), "<u4")
            for line in (original, edited)
        )
        assert within_edit_distance(*code_points, max_edits) == (
            plain.edit_distance(original, edited) <= max_edits
        ), (original, edited, max_edits)


@pytest.mark.parametrize("max_edits", [0, 2, 3])
@pytest.mark.usefixtures("as_if_large")
def test_splitting_buckets_into_blocks_preserves_all_matches(
    spark, monkeypatch, max_edits
):
    monkeypatch.setattr("strongroom.llm.line_dedup.BLOCK_LINES", 4)
    rng = random.Random(max_edits)
    base_lines = [
        "posted by " + "".join(rng.choices("abcé😀 ", k=rng.randint(1, 14)))
        for _ in range(25)
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 5), rng, "xyé😀")
        for _ in range(200)
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, 200, 4)]
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in repeated_lines(corpus(spark, texts), max_edits, 12).collect()
    }
    assert actual == plain.find_repeated_lines(dict(enumerate(texts)), max_edits, 12)


def test_short_lines_require_exact_match(spark):
    result_df = dedup_lines(corpus(spark, ["Home\nPage 1", "Page 2\nHome\nhome"]))
    assert collect_by_doc_id(result_df, "text") == {
        0: "Home\nPage 1",
        1: "Page 2\nhome",
    }


def test_keeps_first_occurrence_and_non_alphanumeric_lines(spark):
    boilerplate = "Subscribe to our newsletter today"
    long_line = generate_text(20_000, 1)
    texts = [
        f"{boilerplate}\n\n}}\n{boilerplate}!\n{long_line}",
        f"}}\nsubscribe to our newsleter today\n\nx{long_line}y",
    ]
    docs_df = corpus(spark, [*texts, boilerplate, None])
    assert collect_by_doc_id(
        dedup_lines(docs_df), "n_lines", "removed_lines", "text"
    ) == {
        0: (5, [3], f"{boilerplate}\n\n}}\n{long_line}"),
        1: (4, [1, 3], "}\n"),
        2: (1, [0], ""),
        3: (1, [], ""),
    }
    assert collect_by_doc_id(drop_repeated_lines(docs_df), "text") == {
        0: f"{boilerplate}\n\n}}\n{long_line}",
        1: "}\n",
        3: None,
    }


def test_can_preserve_near_duplicate_content_while_removing_boilerplate(spark):
    boilerplate = generate_text(8, "notice")
    lines = [generate_text(60, seed) for seed in range(4)]
    original = "\n".join(lines)
    near_duplicate = "\n".join([replace_words(lines[0], 1, 0), *lines[1:]])
    docs_df = corpus(
        spark,
        [
            f"{boilerplate}\n{boilerplate}",
            f"{boilerplate}\n{original}",
            f"{boilerplate}\n{near_duplicate}",
        ],
    )
    assert collect_by_doc_id(
        drop_repeated_lines(docs_df, spare_copies_from=0.6), "text"
    ) == {0: boilerplate, 1: original, 2: near_duplicate}
