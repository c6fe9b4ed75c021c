"""Tests for substring deduplication and the run-length index, checked against brute-force window counts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.buffers import TextBuffer
from strongroom.llm.run_index import RunIndex
from strongroom.llm.substring_dedup import remove_repeated_spans
from tests.llm import plain
from tests.llm.texts import collect_by_doc_id, corpus, generate_text, replace_words

STRINGS = st.lists(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 6]), max_size=12).map(
        b"".join
    ),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(STRINGS)
def test_inverse_bwt_restores_text(strings):
    index = RunIndex.build(TextBuffer.of(pa.array(strings)))
    bwt = np.repeat(index.symbols, index.lengths)
    next_row = np.argsort(bwt, kind="stable")
    row = int(bwt.argmin())
    restored = []
    for _ in bwt:
        row = next_row[row]
        restored.append(bwt[row])
    assert restored == index.text.tolist()


@settings(deadline=None, database=None, max_examples=60)
@given(STRINGS)
def test_matching_statistics_give_longest_match_at_other_positions(strings):
    index = RunIndex.build(TextBuffer.of(pa.array(strings)))
    suffixes = {
        start + i: data[i:]
        for start, data in zip(index.starts, strings)
        for i in range(len(data))
    }
    for position, length in zip(suffixes, index.matching_statistics()[list(suffixes)]):
        current, others = suffixes[position], [
            suffix for offset, suffix in suffixes.items() if offset != position
        ]
        assert length == 0 or any(
            other.startswith(current[:length]) for other in others
        )
        assert length == len(current) or not any(
            other.startswith(current[: length + 1]) for other in others
        )


def test_repetitive_text_has_few_runs():
    original = generate_text(200, 1)
    index = RunIndex.build(
        TextBuffer.of(
            pa.array([replace_words(original, 1, seed) for seed in range(100)])
        )
    )
    assert len(index.heads) < len(index.text) / 20


def run_substring_dedup(spark, texts, window_size):
    results = collect_by_doc_id(
        remove_repeated_spans(corpus(spark, texts), window_size), "spans", "kept"
    )
    return {
        doc_id: (list(map(tuple, spans)), bytes(retained))
        for doc_id, (spans, retained) in results.items()
    }


def test_matches_respect_min_length_and_document_boundaries(spark):
    at_threshold, too_short, split_text = (
        generate_text(100, seed).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"1{at_threshold[:200]}2",
        f"3{at_threshold[:200]}4",
        f"5{too_short[:199]}6",
        f"7{too_short[:199]}8",
    ]
    texts += [split_text[:150], split_text[150:300], split_text[:300]]
    texts += [
        "a" * 200,
        "b" * 201,
        "é漢" * 500,
        generate_text(80, 9) + "!" + generate_text(80, 9),
        None,
        "",
    ]
    actual = run_substring_dedup(spark, texts, 200)
    assert actual == plain.remove_repeated_substrings(dict(enumerate(texts)), 200)
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id][0]] == [
        0,
        1,
        8,
        9,
        10,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_matches_with_skewed_anchors_and_chunked_texts(spark, monkeypatch):
    monkeypatch.setattr("strongroom.llm.substring_dedup.SHARD_BYTES", 80)
    monkeypatch.setattr("strongroom.llm.substring_dedup.PORTION_BYTES", 100)
    rng = random.Random(1)
    phrases = [generate_text(rng.randint(1, 5), seed) for seed in range(12)] + [
        "ab" * 9,
        "a",
    ]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 25))) for _ in range(150)]
    assert run_substring_dedup(spark, texts, 30) == plain.remove_repeated_substrings(
        dict(enumerate(texts)), 30
    )
