"""Tests for the quality classifier. Low-quality texts are deliberately corrupted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from strongroom.llm.quality import (
    Ftrl,
    drop_low_quality,
    _hash_word_shapes,
    score_quality,
    train_quality_model,
)
from tests.llm.texts import collect_by_doc_id, corpus, generate_text


def example(number: int) -> str:
    """Generate an example text. Every third one is low quality: all caps, repeated words or keyword stuffing."""
    words = generate_text(30 + number % 50, number).split()
    corrupted = [
        [f"{word.upper()}!" for word in words],
        sorted(words[:8] * 6),
        [f"{word} buy now" for word in words],
    ]
    return " ".join(words if number % 3 else corrupted[number // 3 % 3])


def test_ftrl_update_matches_manual_calculation():
    learner = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    learner.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert learner.weights(state).tolist() == [pytest.approx(0.2), 0, 0]


def test_feature_vector_has_unit_norm_and_is_independent_of_batch():
    features, values = _hash_word_shapes(pa.array(["b", "", "b b c", "c"]), 1 << 18, 3)
    single_features, single_values = _hash_word_shapes(pa.array(["b b c"]), 1 << 18, 3)
    assert (
        features[1].tolist() == [0]
        and features[2].tolist() == single_features[0].tolist()
    )
    assert (
        values[features.offsets[2] : features.offsets[3]].tolist()
        == single_values.tolist()
    )
    assert np.linalg.norm(single_values[1:]) == pytest.approx(1)


def test_sharded_training_generalizes_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("strongroom.llm.quality.EXAMPLES_PER_SHARD", 150)
    docs = corpus(spark, map(example, range(900)))
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 > 0) AS label")
    model = train_quality_model(docs, labels)
    retained_ids = set(
        collect_by_doc_id(
            drop_low_quality(docs.filter("doc_id >= 600"), model, 0.5), "text"
        )
    )
    assert len(retained_ids ^ {doc_id for doc_id in range(600, 900) if doc_id % 3}) <= 3
    retrained_model = train_quality_model(
        docs.union(docs).repartition(7), labels.union(labels)
    )
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_training_ignores_invalid_and_unmatched_labels(spark):
    docs = corpus(spark, ["one text", None])
    labels = spark.createDataFrame(
        [(0, None), (1, 7), (None, 1), (5, 0)], "doc_id long, label int"
    )
    assert collect_by_doc_id(
        score_quality(docs, train_quality_model(docs, labels)), "score"
    ) == {0: 0.5, 1: 0.5}
