"""Tests for benchmark leak detection and the latent space it searches. All benchmark items are synthetic."""

from __future__ import annotations

from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.decontamination import (
    LeakCriteria,
    BenchmarkSearcher,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from strongroom.llm.latent import (
    NUM_FOLDED_COLUMNS,
    NUM_TERM_BUCKETS,
    LatentSpace,
    Passages,
    fit_latent_space,
    hash_normalised_words,
    squared_norms,
)
from tests.llm.texts import VOCABULARY, corpus, generate_text, replace_words


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_full_dp_table(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_word_hashes_ignore_case_and_punctuation():
    word_hashes = hash_normalised_words(
        pa.array(["«Où» est-il?\n漢字。42", "OÙ “EST” IL 漢 字 42"])
    )
    assert (
        len(word_hashes[0]) == 6 and word_hashes[0].tolist() == word_hashes[1].tolist()
    )


def build_tfidf_vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    passages = Passages.of(pa.array(texts)).terms()
    term_counts = np.array(
        [np.bincount(terms, minlength=len(idf)) for terms in passages], np.float32
    )
    return term_counts * idf / np.linalg.norm(term_counts * idf, axis=1, keepdims=True)


def test_randomised_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    texts = [replace_words(generate_text(32, i % 12), 8, i) for i in range(200)]
    space = fit_latent_space(corpus(spark, texts), corpus(spark, []), rank=8)
    matrix = build_tfidf_vectors(texts, space.idf)
    passages = Passages.of(pa.array(texts))
    captured_energy = (passages.times(space.basis, space.idf) ** 2).sum(
        axis=1
    ) / squared_norms(passages.terms(), space.idf)
    assert space.basis.T @ space.basis == pytest.approx(np.eye(8), abs=1e-3)
    assert captured_energy.sum() == pytest.approx(
        np.linalg.eigvalsh(matrix @ matrix.T)[-8:].sum(), rel=0.02
    )


def test_latent_space_covers_every_document_in_large_corpus(spark):
    space = fit_latent_space(
        corpus(spark, (f"{word} " * 128_000 for word in ascii_lowercase)),
        corpus(spark, []),
    )
    passages = Passages.of(pa.array(list(ascii_lowercase)))
    captured_energy = (passages.times(space.basis, space.idf) ** 2).sum(
        axis=1
    ) / squared_norms(passages.terms(), space.idf)
    assert captured_energy == pytest.approx(np.ones(26), abs=1e-3)


@pytest.mark.parametrize("sizes", [[0], [1, 0, 16, 17, 32, 5, 33, 3000]])
def test_squared_norms_and_transposed_products_match_dense_reference(sizes):
    rng = np.random.default_rng(0)
    passages = Passages.of(pa.array([generate_text(size, size) for size in sizes]))
    idf = np.append(1 + rng.random(NUM_TERM_BUCKETS), 0).astype(np.float32)
    vectors = rng.standard_normal((len(passages.rows), 3), np.float32)
    actual = np.ones((NUM_FOLDED_COLUMNS, 3), np.float32)
    expected = np.ones((NUM_FOLDED_COLUMNS, 3))
    expected_squared_norms = []
    for terms, vector in zip(passages.terms(), vectors):
        weights = (np.bincount(terms, minlength=NUM_TERM_BUCKETS + 1) * idf)[
            :NUM_TERM_BUCKETS
        ]
        expected += np.outer(
            [1, -1, 1, -1] @ weights.reshape(-1, NUM_FOLDED_COLUMNS), vector
        )
        expected_squared_norms.append(weights @ weights)
    passages.add_transposed(vectors, idf, actual)
    assert actual == pytest.approx(expected, abs=1e-3)
    assert squared_norms(passages.terms(), idf).tolist() == pytest.approx(
        expected_squared_norms, rel=1e-5
    )


def test_latent_search_has_high_recall_against_brute_force(spark):
    items = [generate_text(15 + i % 40, ("item", i)) for i in range(400)]
    texts = [
        f"{generate_text(20 + n, n)} {replace_words(items[n], n % 6, n)} {generate_text(20, -n)}"
        for n in range(100)
    ]
    space = fit_latent_space(corpus(spark, texts), corpus(spark, items))
    searcher = BenchmarkSearcher(
        pa.table({"item_id": range(400), "text": items, "answer": [""] * 400}),
        space,
        LeakCriteria(),
    )
    candidate_pairs = {
        pair[1:] for pair in searcher.candidates(Passages.of(pa.array(texts)))
    }
    similar_pairs = set(
        zip(
            *np.nonzero(
                build_tfidf_vectors(texts, space.idf)
                @ build_tfidf_vectors(items, space.idf).T
                >= 0.45
            )
        )
    )
    assert len(similar_pairs) > 200 and len(
        similar_pairs & candidate_pairs
    ) >= 0.98 * len(similar_pairs)


def test_common_words_and_answer_alone_are_not_flagged_as_paraphrase(spark):
    common_words = VOCABULARY[:6]
    rare_words = VOCABULARY[-8:]
    item = " ".join(common_words + rare_words)
    space = fit_latent_space(
        corpus(spark, [generate_text(300, n) for n in range(20)]),
        corpus(spark, [item]),
        rank=8,
    )
    searcher = BenchmarkSearcher(
        pa.table({"item_id": [0], "text": [item], "answer": [""]}),
        space,
        LeakCriteria(),
    )
    texts = [" ".join(common_words + rare_words[-num_shared:]) for num_shared in (2, 3)]
    doc_ids, _, kinds, *_ = searcher.leaks(
        pa.record_batch({"doc_id": [2, 3], "text": texts})
    )
    assert (doc_ids.to_pylist(), kinds) == ([3], ["paraphrase"])


def test_detects_copies_excerpts_and_paraphrases_with_answer(spark, monkeypatch):
    monkeypatch.setattr("strongroom.llm.decontamination.BLOCK_BYTES", 4000)
    question = "A tram leaves the old harbour at noon and covers ninety miles in three hours. How fast does it travel?"
    paraphrase = "A tram departs from the old harbour at midday, doing ninety miles within three hours. What's its speed?"
    items = [(n, generate_text(50, ("item", n)), None) for n in range(20)] + [
        (20, question, "thirty mph"),
        (21, None, None),
    ]
    injected_texts = [
        items[0][1],
        items[1][1].upper().replace(" ", ",\n"),
        replace_words(items[2][1], 8, 1),
        " ".join(items[3][1].split()[5:23]),
        f"{paraphrase} It is thirty mph.",
        f"{paraphrase} Nobody knows.",
        " ".join(sorted(items[4][1].split())),
    ]
    texts = [
        f"{generate_text(3000 if n == 0 else 37, n)} {text} {generate_text(40, -n - 1)}"
        for n, text in enumerate(injected_texts)
    ]
    docs_df = corpus(
        spark, texts + [generate_text(300, n) for n in range(10, 100)] + [None, "..."]
    )
    benchmark_df = spark.createDataFrame(
        items * 2, "item_id int, text string, answer string"
    )
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df).collect())
        == docs_df.filter("doc_id > 4").collect()
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert sorted(
        map(tuple, leaks_df.select("doc_id", "item_id", "kind").collect())
    ) == [
        (0, 0, "copy"),
        (1, 1, "copy"),
        (2, 2, "copy"),
        (3, 3, "excerpt"),
        (4, 20, "paraphrase"),
    ]


def test_large_benchmark_search_finds_all_leaks_from_exhaustive_scan(spark):
    items = [generate_text(15 + i % 45, ("item", i)) for i in range(4000)]
    injected_texts = [" ".join(item.split()[1:14]) for item in items[:150]]
    injected_texts += [
        replace_words(item, len(item.split()) // 2, item) for item in items[150:300]
    ]
    injected_texts += [
        replace_words(item, len(item.split()) * 3 // 10, item)
        for item in items[300:450]
    ]
    texts = [
        f"{generate_text(n % 70, n)} {text} {generate_text(n % 50, -n - 1)}"
        for n, text in enumerate(injected_texts)
    ]
    space = fit_latent_space(
        corpus(spark, texts + [generate_text(300, (n, 0)) for n in range(500)]),
        corpus(spark, items),
    )
    searcher = BenchmarkSearcher(
        pa.table({"item_id": range(4000), "text": items, "answer": [""] * 4000}),
        space,
        LeakCriteria(),
    )

    word_hashes = hash_normalised_words(pa.array(texts))
    expected = {}
    for n in range(len(texts)):
        classifications = (
            searcher._judge(n, word_hashes[n], start)
            for start in range(-48, len(word_hashes[n]) + 48, 16)
        )
        if overlaps := [overlap for kind, overlap, _ in classifications if kind]:
            expected[n, n] = max(overlaps)
    doc_ids, actual, _, _, overlaps, _ = searcher.leaks(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    actual = dict(zip(zip(doc_ids.to_pylist(), actual.to_pylist()), overlaps))
    assert len(expected) > 350 and not expected.keys() - actual.keys()
    assert all(
        actual[pair] >= overlap for pair, overlap in expected.items() if pair[0] >= 150
    )


def test_widely_spaced_partial_match_is_not_flagged_as_paraphrase():
    item_words = VOCABULARY[100:115]
    filler = iter(VOCABULARY[1000:])
    space = LatentSpace(
        np.append(np.ones(NUM_TERM_BUCKETS, np.float32), 0),
        np.zeros((NUM_FOLDED_COLUMNS, 1), np.float32),
    )
    searcher = BenchmarkSearcher(
        pa.table({"item_id": [0], "text": [" ".join(item_words)], "answer": [""]}),
        space,
        LeakCriteria(),
    )
    texts = [
        " ".join(
            word
            for item_word in item_words[8:]
            for word in [item_word, *islice(filler, gap)]
        )
        for gap in (1, 10)
    ]
    doc_ids, _, kinds, *_ = searcher.leaks(
        pa.record_batch({"doc_id": [1, 10], "text": texts})
    )
    assert (doc_ids.to_pylist(), kinds) == ([1], ["paraphrase"])
