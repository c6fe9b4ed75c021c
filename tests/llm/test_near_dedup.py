"""Tests for near-duplicate detection, checked against an all-pairs reference implementation."""

from __future__ import annotations

import pytest

from strongroom.llm.near_dedup import Similarity, near_duplicates
from tests.llm import plain
from tests.llm.texts import collect_by_doc_id, corpus, generate_text, replace_words


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    def build_text(start: int, end: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    at_threshold = [build_text(0, 22, "a"), build_text(0, 19, "a")]
    below_threshold = [build_text(0, 21, "b"), build_text(0, 18, "b")]
    texts = [
        *at_threshold,
        *below_threshold,
        "Two Words",
        "two\n words",
        "words two",
        "É",
        "é",
        None,
        "",
        " \t",
    ]
    result_df = near_duplicates(
        corpus(spark, texts), Similarity(words=3, threshold=0.85)
    )
    assert collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == {
        0: (20, 0, True),
        1: (17, 0, False),
        2: (19, 2, True),
        3: (16, 3, True),
        4: (1, 4, True),
        5: (1, 4, False),
        **{doc_id: (1, doc_id, True) for doc_id in (6, 7, 8)},
        **{doc_id: (0, doc_id, True) for doc_id in (9, 10, 11)},
    }


@pytest.mark.usefixtures("as_if_large")
def test_components_match_brute_force_for_stars_chains_and_near_misses(
    spark, monkeypatch
):
    monkeypatch.setattr("strongroom.llm.near_dedup.BLOCK_DOCUMENTS", 40)
    original = generate_text(200, "star")
    chain = [generate_text(200, "chain")]
    for step in range(30):
        chain.append(replace_words(chain[-1], 3, step))
    texts = [replace_words(original, 1 + seed % 7, seed) for seed in range(150)] + [
        original
    ] * 100
    texts += chain[::2] + chain[1::2] + [generate_text(60, seed) for seed in range(30)]
    expected = plain.find_near_duplicates(dict(enumerate(texts)), 5, 80)
    assert len({component for _, component in expected.values()}) > 60
    assert (
        collect_by_doc_id(
            near_duplicates(corpus(spark, texts)), "n_shingles", "component_id"
        )
        == expected
    )


def test_collision_threshold_is_derived_from_miss_rate():
    assert (
        Similarity(threshold=0.5, coordinates=4, miss_rate=5 / 16).least_collisions == 2
    )
    assert Similarity(threshold=1.0).least_collisions == 64
