"""Tests for the jobs on sample tables, checked against SQL, brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import re
import subprocess
import sys
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from strongroom.llm import queries, sql
from tests.llm import plain
from tests.llm.test_packing import validate_and_get_lengths
from tests.llm.texts import collect_by_doc_id


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        zip(
            *pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def test_exact_duplicate_groups(spark, folder):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
    expected = connection.sql(sql.EXACT_DUPLICATE_GROUPS)
    actual = queries.exact_duplicate_groups(spark, folder)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("job", "rules"),
    [
        (queries.personal_data_spans, plain.PII_RULES),
        (queries.secret_spans, plain.SECRET_RULES),
    ],
)
def test_span_summaries(spark, folder, texts, job, rules):
    actual = collect_by_doc_id(
        job(spark, folder), *(f"n_{kind}" for kind in rules), "base_sha256", "spans"
    )
    for doc_id, text in texts.items():
        spans = plain.find_base_spans(text, rules)
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[doc_id] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_token_counts_and_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    actual = collect_by_doc_id(
        queries.document_token_counts(spark, folder), "n_tokens", "over_limit"
    )
    assert actual == {doc_id: (count, count > 512) for doc_id, count in counts.items()}
    sequences = validate_and_get_lengths(queries.packed_pieces(spark, folder), 2048)
    total_tokens = sum(counts.values()) + len(counts)
    assert sum(map(sum, sequences)) == total_tokens
    assert len(sequences) <= total_tokens / 2048 + 2


def test_repeated_passages(spark, folder, texts):
    expected = {
        doc_id: (
            len(texts[doc_id].encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in plain.remove_repeated_substrings(
            texts, 200
        ).items()
    }
    assert (
        collect_by_doc_id(
            queries.repeated_passages(spark, folder),
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_near_duplicate_groups(spark, folder, texts):
    actual = queries.near_duplicate_groups(spark, folder)
    assert collect_by_doc_id(
        actual, "n_shingles", "component_id"
    ) == plain.find_near_duplicates(texts, 3, 85)


def test_deduplicated_lines_removes_duplicate_long_lines(spark, folder, texts):
    actual = collect_by_doc_id(queries.deduplicated_lines(spark, folder), "text")
    lines = [
        line for text in actual.values() for line in text.split("\n") if len(line) >= 20
    ]
    distinct_input_lines = {
        line for text in texts.values() for line in text.split("\n") if len(line) >= 20
    }
    assert actual.keys() == texts.keys() and len(lines) == len(
        set(lines)
    ) >= 0.99 * len(distinct_input_lines)


def test_benchmark_contamination_finds_items_contained_in_documents(spark, sample_data):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        table = pq.read_table(sample_data / "sf0.01" / f"{table_name}.parquet")
        return {
            key: " ".join(re.findall(r"\w+", text.upper()))
            for key, text, *_ in zip(*table.to_pydict().values())
        }

    items = read_normalized_texts("benchmark")
    expected = {
        key: [i for i in sorted(items) if items[i] in text]
        for key, text in read_normalized_texts("documents").items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, str(sample_data / "sf0.01")),
            "item_ids",
        )
        == expected
    )


def test_quality_scores_predict_held_out_labels(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    scored_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_cli_help_lists_every_job():
    command = [sys.executable, "-m", "strongroom.llm", "--help"]
    usage = subprocess.run(
        command,
        cwd=Path(queries.__file__).parents[2],
        capture_output=True,
        text=True,
        check=True,
    )
    assert all(name in usage.stdout for name in queries.__all__)
