"""Test every operator and pipeline stage on nulls, duplicates, very long text, column name conflicts and empty input."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strongroom.llm import queries
from strongroom.llm.corpus import deduplicate_by_id
from strongroom.llm.exact_dedup import drop_exact_duplicates
from tests.llm.test_packing import validate_and_get_lengths
from tests.llm.texts import generate_text
from tests.together import run_cases_concurrently

BENCHMARK_ITEM = generate_text(40, "item")
ROWS = [
    (1, None),
    (2, ""),
    (3, generate_text(150_000, "long")),
    (4, generate_text(50, "repeated")),
    (4, generate_text(50, "repeated")),
    (5, "a " + generate_text(50, "smaller")),
    (5, "b " + generate_text(50, "greater")),
    (6, generate_text(50, "copied")),
    (7, generate_text(50, "copied")),
    (None, generate_text(50, "copied")),
    (None, BENCHMARK_ITEM),
]
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "findings",
    "Listed",
    "label",
    "spans",
    "size",
    "length",
    "line",
    "score",
    "kept",
    "a.b",
)
EVERY_ROW = Counter(doc_id for doc_id, _ in ROWS)
EVERY_ID = Counter(range(1, 8))

JOBS = {
    queries.benchmark_contamination: EVERY_ID,
    queries.exact_duplicate_groups: EVERY_ID,
    queries.personal_data_spans: EVERY_ROW,
    queries.deduplicated_lines: EVERY_ID,
    queries.secret_spans: EVERY_ROW,
    queries.quality_scores: EVERY_ROW,
    queries.repeated_passages: EVERY_ID,
    queries.document_token_counts: EVERY_ROW,
    queries.near_duplicate_groups: EVERY_ID,
}
EXPECTED_ROW_INDICES = {
    corpus_pipeline.filter_by_quality: range(11),
    corpus_pipeline.remove_repeated_lines: [0, 1, 2, 3, 6, 7, 8, 9, 10],
    corpus_pipeline.remove_near_duplicates: [0, 1, 2, 3, 6, 7, 9, 10],
    corpus_pipeline.remove_benchmark_leaks: range(10),
}


def write_tables(data_dir, rows, items) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    tables = {
        "documents": {
            "lang": nulls,
            "doc_id": ids,
            "text": texts,
            **dict.fromkeys(CONFLICTING_COLUMNS, nulls.fill_null("own")),
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array(([1, 1, 1, None] * 3)[: len(rows)], pa.int32()),
        },
        "benchmark": {
            "item_id": pa.nulls(len(items), pa.int64()),
            "text": pa.array(items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), ROWS, [BENCHMARK_ITEM, None, ""]
    )


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_rows"), [], [])


def build_expected_rows(indices) -> Counter:
    return Counter(
        (None, *ROWS[index], *["own"] * len(CONFLICTING_COLUMNS)) for index in indices
    )


@pytest.fixture(scope="module")
def results(spark, odd, no_rows):
    """Run each job and stage on the edge-case and empty tables, collecting the output dtypes and rows."""

    def run(func):
        for data_dir in (odd, no_rows):
            input_dfs = (
                [queries.read_table(spark, data_dir, "documents")]
                if func in EXPECTED_ROW_INDICES
                else []
            )
            result_df = func(spark, *input_dfs, data_dir)
            yield result_df.dtypes, result_df.collect()

    return run_cases_concurrently(
        spark, lambda func: list(run(func)), [*EXPECTED_ROW_INDICES, *JOBS]
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row_or_id(results, job):
    (dtypes, rows), empty_result = results[job].result()
    assert Counter(row.doc_id for row in rows) == JOBS[job]
    assert empty_result == (dtypes, [])


@pytest.mark.parametrize("stage", EXPECTED_ROW_INDICES)
def test_stage_preserves_schema_and_row_values(spark, odd, results, stage):
    (dtypes, rows), empty_result = results[stage].result()
    assert dtypes == queries.read_table(spark, odd, "documents").dtypes
    assert Counter(map(tuple, rows)) == build_expected_rows(EXPECTED_ROW_INDICES[stage])
    assert empty_result == (dtypes, [])


def test_every_row_is_packed(spark, odd, no_rows):
    packed_df = corpus_pipeline.pack_sequences(
        spark, queries.read_table(spark, odd, "documents"), odd
    )
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == EVERY_ROW
    )
    assert len(validate_and_get_lengths(packed_df, 2048)) > 100
    assert queries.packed_pieces(spark, no_rows).collect() == []


def test_dedup_keeps_max_text_per_id_and_treats_null_as_empty(spark, odd):
    docs_df = queries.read_table(spark, odd, "documents")
    assert Counter(
        map(tuple, deduplicate_by_id(docs_df).collect())
    ) == build_expected_rows([0, 1, 2, 3, 6, 7, 8, 9, 10])
    assert Counter(
        map(tuple, drop_exact_duplicates(docs_df).collect())
    ) == build_expected_rows([0, 2, 3, 6, 7, 9, 10])
