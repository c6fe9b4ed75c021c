"""Tests for exact deduplication."""

from __future__ import annotations

import pytest

from strongroom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.texts import collect_by_doc_id, corpus


def test_keeps_longest_variant_and_distinguishes_texts_with_same_prefix(spark):
    prefix = "x" * 100
    texts = [
        "ab c",
        "a\tb  c",
        "a b \nc",
        "abd",
        None,
        "",
        " \x0b",
        prefix + "1",
        prefix + "2",
        "a bc",
        "ABC",
    ]
    assert collect_by_doc_id(
        exact_duplicates(corpus(spark, texts)), "keep_id", "group_size", "kept"
    ) == {
        0: (1, 3, False),
        1: (1, 3, True),
        2: (1, 3, False),
        3: (3, 1, True),
        4: (6, 3, False),
        5: (6, 3, False),
        6: (6, 3, True),
        **{doc_id: (doc_id, 1, True) for doc_id in (7, 8, 9, 10)},
    }


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_heavily_skewed_corpus(spark):
    docs_df = corpus(
        spark, ["the same" if i % 3 == 1 else f"text {i:04}" for i in range(3000)]
    )
    deduplicated = collect_by_doc_id(
        drop_exact_duplicates(docs_df, prefix_length=3), "text"
    )
    assert set(deduplicated) == {1} | {i for i in range(3000) if i % 3 != 1}
