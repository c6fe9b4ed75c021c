"""Tests for best-fit sequence packing."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strongroom.llm.packing import pack_best_fit, pack_documents, packed_sequences
from strongroom.llm.queries import tokenizer_file
from tests.llm import plain
from tests.llm.texts import corpus, generate_text
from tests.settings import settings


def validate_and_get_lengths(packed_df: DataFrame, capacity: int) -> list[list[int]]:
    """Return each sequence's piece lengths, asserting that the pieces are contiguous and within capacity."""
    sequences: dict[int, list[int]] = {}
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        lengths = sequences.setdefault(sequence_id, [])
        assert offset == sum(lengths) and offset + length <= capacity
        lengths.append(length)
    return list(sequences.values())


def pieces(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "id int, length int")


def test_assigns_pieces_by_best_fit_in_decreasing_length_order(spark):
    assert sorted(
        validate_and_get_lengths(
            pack_best_fit(pieces(spark, [3, 8, 6, 2, 7, 3]), 10), 10
        )
    ) == [[6, 3], [7, 3], [8, 2]]


def test_packing_is_partition_independent_and_comparable_to_sequential_best_fit(spark):
    rng = random.Random(1)
    lengths = [
        40 if i % 3 else min(1 + int(rng.expovariate(1 / 50)), 128) for i in range(3000)
    ]
    single_partition_df = pack_best_fit(pieces(spark, lengths), 128)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        multi_partition_df = pack_best_fit(pieces(spark, lengths).repartition(5), 128)
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
    sequences = validate_and_get_lengths(multi_partition_df, 128)
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert len(sequences) <= 1.01 * plain.best_fit_decreasing(lengths, 128)


def test_packs_many_small_pieces_in_one_superstep(spark):
    assert sorted(
        map(
            len,
            validate_and_get_lengths(
                pack_best_fit(pieces(spark, [1] * 5000), 2048), 2048
            ),
        )
    ) == [904, 2048, 2048]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(pieces(spark, [5, 11, 0, None]), 10)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", "a" + " a" * 14, "a" + " a" * 15, generate_text(90, 1), "x"]
    docs_df = corpus(spark, texts)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    sequences = {
        row.sequence_id: row.ids
        for row in packed_sequences(docs_df, tokenizer_file(), 16).collect()
    }
    restored = {doc_id: [] for doc_id in range(len(texts))}
    for piece in sorted(pack_documents(docs_df, tokenizer_file(), 16).collect()):
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 16
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        restored[piece.doc_id] += token_ids
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]
