"""Integration tests for the five pipeline stages. Low-quality texts are deliberately corrupted."""

from __future__ import annotations

from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strongroom.llm.latent import Passages, fit_latent_space, squared_norms
from strongroom.llm.queries import is_held_out, tokenizer_file
from tests.llm import plain
from tests.llm.texts import collect_by_doc_id, corpus, generate_text, replace_words


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(40, "item")
    boilerplate = generate_text(12, "notice")
    clean = [f"{generate_text(60, n)}\n{generate_text(60, (n, 2))}" for n in range(60)]
    low_quality = [
        generate_text(60, n).upper().replace(" ", "!! ") + f"\n{boilerplate}"
        for n in range(40)
    ]
    # The boilerplate first appears in low-quality documents, but the first retained document keeps it.
    texts = low_quality + [f"{text}\n{boilerplate}" for text in clean]
    texts += [
        clean[1],
        replace_words(clean[2], 1, 0),
        f"{generate_text(70, -1)} {benchmark_item}",
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "labels": {"doc_id": range(100), "quality": [0] * 40 + [1] * 60},
        "benchmark": {"item_id": [0], "text": [benchmark_item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    tokenizer = Tokenizer.from_file(tokenizer_file())
    retained_texts = [f"{clean[0]}\n{boilerplate}", *clean[1:]]
    expected = {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in enumerate(retained_texts, 40)
    }
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)), "length")
        == expected
    )


def test_line_dedup_updates_character_count(spark):
    line = "é" * 30
    docs = corpus(spark, [f"{line}\n{line}"]).selectExpr("*", "61L AS n_chars")
    assert corpus_pipeline.remove_repeated_lines(spark, docs, "").collect() == [
        (0, line, 30)
    ]


def test_line_dedup_skips_only_documents_dropped_as_near_duplicates(spark):
    texts, expected = [], {}

    def add_document(lines: list[str], expected_lines: list[str]) -> None:
        if expected_lines:
            expected[len(texts)] = "\n".join(expected_lines)
        texts.append("\n".join(lines))

    for pair in range(4):
        *shared, unique_a, unique_b = (generate_text(40, (pair, i)) for i in range(7))
        add_document([*shared, unique_a], [*shared, unique_a])
        add_document([*shared, unique_b], [unique_b])
    pairs = dict(enumerate(texts))
    assert [
        component for _, component in plain.find_near_duplicates(pairs, 5, 68).values()
    ] == [0, 0, 2, 2, 4, 4, 6, 6]
    assert [
        component for _, component in plain.find_near_duplicates(pairs, 5, 72).values()
    ] == list(pairs)

    # Add near duplicates of an unchanged document and of one that has most of its lines removed.
    add_document([*shared, replace_words(unique_a, 1, 0)], [])
    add_document(
        [*shared, unique_b, generate_text(20, "more")], [generate_text(20, "more")]
    )
    # The last version is a near duplicate of only the previous one. It is dropped or keeps only its unique lines.
    lines = [generate_text(20, ("version", i)) for i in range(14)]
    add_document(lines[:10], lines[:10])
    add_document(lines[:12], [])
    texts.append("\n".join(lines))

    cleaned_df = corpus_pipeline.remove_repeated_lines(spark, corpus(spark, texts), "")
    actual = collect_by_doc_id(
        corpus_pipeline.remove_near_duplicates(spark, cleaned_df, ""), "text"
    )
    assert actual.pop(len(texts) - 1, None) in (None, "\n".join(lines[12:]))
    assert actual == expected


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    fitted_spaces = []
    benchmark_item = generate_text(40, "item")

    def fit_spy(*tables):
        fitted_spaces.append(fit_latent_space(*tables))
        return fitted_spaces[-1]

    monkeypatch.setattr("strongroom.llm.decontamination.fit_latent_space", fit_spy)
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )
    docs = corpus(
        spark, [*(f"{word} " * 128_000 for word in ascii_lowercase), benchmark_item]
    )
    filtered_df = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(26)
    )

    (space,), passages = fitted_spaces, Passages.of(pa.array(list(ascii_lowercase)))
    explained_ratio = (passages.times(space.basis, space.idf) ** 2).sum(
        axis=1
    ) / squared_norms(passages.terms(), space.idf)
    assert explained_ratio.tolist() == pytest.approx([1] * 26, abs=1e-3)


def test_quality_filter_trains_on_all_labels_of_large_corpus(
    spark, tmp_path, either_size
):
    # Low-quality documents have the highest ID hashes, so sampling by lowest hash would miss them all.
    is_high_quality = F.xxhash64("doc_id") < int(0.9 * 2**63)
    labels = (
        spark.range(70_000)
        .toDF("doc_id")
        .withColumn("quality", is_high_quality.cast("int"))
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert labels.filter(is_high_quality & ~is_held_out()).count() > 50_000

    docs = labels.select(
        "doc_id",
        F.when(is_high_quality, "a plain sentence")
        .otherwise("BUY!! NOW!!")
        .alias("text"),
    )
    filtered_df = corpus_pipeline.filter_by_quality(spark, docs, str(tmp_path))
    assert filtered_df.groupBy("text").count().collect() == [
        ("a plain sentence", labels.filter(is_high_quality).count())
    ]
