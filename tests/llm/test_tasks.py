"""Tests for the helpers shared by the operators."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from strongroom.llm.buffers import TextBuffer
from strongroom.llm.corpus import keeps_only_its_result, attach_findings
from strongroom.llm.tasks import (
    BATCH_BYTES,
    PORTION_BYTES,
    map_texts,
    split_batches,
    tree_reduce_partitions,
    rebatch_by_group,
)
from strongroom.llm.tiles import assign_tiles, spanning_edges
from strongroom.sources.scratch import materialize
from tests.llm.texts import collect_by_doc_id, corpus


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b\0", "é", " ", "\n", "\x0b", "x" * 7, "y" * 41])
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(strings):
    texts = TextBuffer.of(pa.array(["skipped", *strings])[1:])
    hashes = texts.hashes(*texts.words())
    words = [text.encode().split() for text in strings]
    assert hashes.sizes.tolist() == list(map(len, words))
    all_words = sum(words, [])
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        (batch["key"][start].as_py(), end - start)
        for batch, bounds in rebatch_by_group(batches, "key")
        for start, end in pairwise(bounds)
    ]
    assert groups == list(Counter(keys).items())


def test_split_batches_respects_size_limit_except_for_oversized_text():
    batch = pa.record_batch(
        {"text": ["x" * (PORTION_BYTES // 2)] * 4 + ["y" * 3 * PORTION_BYTES, "z"]}
    )
    assert list(map(len, split_batches([batch]))) == [2, 2, 1, 1]


def test_tree_reduce_does_not_double_count_retried_tasks(spark):
    def add_or_fail(left, right):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return left + right

    df = spark.range(1000, numPartitions=20)
    assert (
        tree_reduce_partitions(df, lambda batches: sum(map(len, batches)), add_or_fail)
        == 1000
    )


def test_tiles_are_bounded_and_cover_each_probe_index_pair_once(spark):
    members = spark.range(120).selectExpr(
        "id",
        "7 AS bucket",
        "id < 80 AS probes",
        "id >= 30 AS indexed",
        "4L AS probe_blocks",
        "5L AS index_blocks",
    )
    tiles = assign_tiles(members, "bucket", "id").toPandas().groupby("tile")
    pairs = [
        pair
        for _, tile in tiles
        for pair in product(tile.id[tile.probes], tile.id[tile.indexed])
    ]
    assert sorted(pairs) == list(product(range(80), range(30, 120)))
    assert tiles.size().max() < 60


def test_spanning_edges_needs_one_comparison_per_edge_in_a_clique():
    compared = []

    def are_similar(_, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    members = np.arange(100)
    assert (
        len(
            list(
                spanning_edges(
                    members, ((member, members) for member in members), are_similar
                )
            )
        )
        == 99
    )
    assert len(compared) == 99


def test_findings_are_broadcast_only_within_threshold(spark, monkeypatch):
    docs = corpus(spark, ["a", "b"])
    findings = spark.sql("SELECT 1L, sequence(1, 500)")
    for threshold, expect_broadcast in ((1000, True), (400, False)):
        monkeypatch.setattr("strongroom.llm.corpus.BROADCAST_NUMBERS", threshold)
        joined_df, findings_col = attach_findings(docs, findings)
        assert (
            "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert collect_by_doc_id(joined_df, findings_col) == {
            0: [],
            1: list(range(1, 501)),
        }


def test_intermediate_tables_are_removed_once_the_result_is_written(spark):
    @keeps_only_its_result
    def double_ids(df):
        intermediates.append(materialize(df))
        return intermediates[0].read().selectExpr("2 * id")

    intermediates = []
    assert double_ids(spark.range(3, 4)).collect() == [(6,)]
    assert not Path(intermediates[0].path.removeprefix("file:")).exists()


def test_map_texts_limits_batch_size_for_long_texts(spark):
    texts = (
        spark.newSession()
        .range(0, 200, numPartitions=1)
        .selectExpr("repeat('x', 100000) AS text")
    )
    batch_sizes = map_texts(
        texts, lambda batch: [[batch["text"].buffers()[2].size]], "size bigint"
    )
    assert max(batch_sizes.collect()).size < 1.1 * BATCH_BYTES


def test_map_texts_preserves_configured_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    map_texts(
        session.sql("SELECT 'x' AS text"), lambda batch: batch.columns, "text string"
    )
    assert session.conf.get(config_key) == "32m"
