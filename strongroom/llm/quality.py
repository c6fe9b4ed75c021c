"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update rule is FTRL-Proximal (McMahan et al., 2013). Shards are trained in parallel from the same initial state,
and their states are averaged after each epoch (McDonald, Hall and Mann, 2010). Scoring is a single pass with no
shuffle: a sparse dot product of each text's n-grams with the broadcast weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.buffers import GOLDEN_RATIO_64, RaggedArray, TextBuffer, mix64
from strongroom.llm.corpus import join_materialized, select_texts
from strongroom.llm.tasks import (
    split_batches,
    tree_reduce_partitions,
    make_text_udf,
    rebatch_by_group,
)
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.sources.scratch import materialize, temporary_scratch

EXAMPLES_PER_SHARD = 2000
BYTES_PER_EXAMPLE = 8000
"""Longer texts count as multiple examples when sizing shards, which bounds memory use per task."""

# Word-shape code for each byte: letters and digits map to their character class, punctuation to itself.
_BYTE_SHAPES = np.minimum(np.arange(256), 128).astype(np.uint64)
_BYTE_SHAPES[48:58], _BYTE_SHAPES[65:91], _BYTE_SHAPES[97:123] = b"0Aa"


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The optimiser state has two rows: ``z`` and the sum of squared gradients."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.05

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from an optimiser state. L1 regularisation sets weak features to exactly 0."""
        z, grad_sq = state
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example, whose feature indices must be distinct."""
        z, grad_sq = feature_state = state.take(features, axis=1)
        weights = self.weights(feature_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq = grad_sq + gradient * gradient
        state[0][features] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq) - np.sqrt(grad_sq)) / self.alpha * weights
        )
        state[1][features] = new_grad_sq


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket of n-grams up to ``order`` words. Bucket 0 is the intercept."""

    weights: np.ndarray
    order: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features, values = _hash_word_shapes(texts, len(self.weights), self.order)
        return _sigmoid(
            np.add.reduceat(
                self.weights[features.values] * values,
                features.offsets[:-1],
                dtype=float,
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    bits: int = 18,
    order: int = 2,
    epochs: int = 2,
    sweeps: int = 3,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a quality model on all labelled documents, using only text features.

    Labels other than 0 and 1, labels with no matching document and null ids are ignored. Conflicting labels resolve
    to 0, and duplicate rows count once. With no training examples, the model scores every text 0.5. More examples
    increase the shard count rather than the shard size, and only the averaged state leaves the executors.

    Args:
        labels: a DataFrame with ``doc_id`` and ``label``.
        bits: the model has ``2 ** bits`` weights.
        epochs: number of training rounds, each of which ends by averaging the shard states.
        sweeps: number of passes over each shard per epoch.
    """
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "label"
    ).filter("label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("CAST(min(label) AS int) AS label")
    )
    state = np.zeros((2, 1 << bits), np.float32)
    with temporary_scratch(docs.sparkSession):
        deduped_labels = materialize(deduped_labels)
        texts = prefilter_stored_rows(
            select_texts(docs), deduped_labels.read(), "doc_id"
        )
        examples = _shard_examples(
            join_materialized(texts, deduped_labels, "doc_id", "inner")
        )
        for _ in range(epochs):
            state = _train_epoch(examples, state, order, sweeps, learner)
    return QualityModel(learner.weights(state), order)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for every row.

    Null or empty texts are scored on the intercept alone, and long texts are not truncated. Null and duplicate ids
    pass through, other columns are ignored, and empty input produces an empty result.
    """
    return select_texts(docs).select("doc_id", _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _hash_word_shapes(
    strings: pa.Array, n_buckets: int, order: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct hashed feature indices of each text, and their values.

    Each word contributes both its spelling and its shape, so all-caps and repeated words are recognised even when
    unseen in training. A value is the square root of the feature's relative frequency in the text, which gives unit
    L2 norm regardless of text length. Every text also has feature 0 (the intercept), with value 1.
    """
    texts = TextBuffer.of(strings)
    starts, ends = texts.words()
    words = texts.hashes(starts, ends)
    row_ids = words.owners()
    keys = [np.arange(len(texts)) * n_buckets]
    for tokens in (words.values, _shapes(texts, starts, ends, words)):
        ngrams = tokens
        for offset in range(order):
            if offset:
                ngrams = mix64(ngrams[:-1] * GOLDEN_RATIO_64 + tokens[offset:])
            bucket = 1 + ((ngrams >> 32) * (n_buckets - 1) >> 32).astype(np.int64)
            keys.append(
                (row_ids[offset:] * n_buckets + bucket)[
                    row_ids[offset:] == row_ids[: len(ngrams)]
                ]
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = RaggedArray(
        (keys % n_buckets).astype(np.int32),
        np.searchsorted(keys, np.arange(len(texts) + 1) * n_buckets),
    )
    totals = np.maximum(np.add.reduceat(counts, features.offsets[:-1]) - 1, 1)
    values = np.sqrt(counts / np.repeat(totals, features.sizes), dtype=np.float32)
    values[features.offsets[:-1]] = 1
    return features, values


def _shapes(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, words: RaggedArray
) -> np.ndarray:
    """Hash the classes of each word's first, middle and last byte, plus whether it repeats the previous word."""
    repeats = np.zeros(len(starts) + 1, np.uint64)
    repeats[1:-1] = words.values[1:] == words.values[:-1]
    repeats[words.offsets] = 0
    shapes = repeats[:-1]
    for positions in (starts, (starts + ends - 1) // 2, ends - 1):
        shapes = shapes << 8 | _BYTE_SHAPES[texts.values[positions]]
    return mix64(shapes + GOLDEN_RATIO_64)


def _shard_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples and materialize them by shard, in a pseudo-random order independent of partitioning."""
    materialized = materialize(examples).read()
    sizes = materialized.selectExpr(
        "doc_id", "xxhash64(text)", "octet_length(text) AS size"
    ).distinct()
    weighted_count = sizes.selectExpr(
        f"sum(greatest(1, size / {BYTES_PER_EXAMPLE}))"
    ).first()[0]
    n_shards = math.ceil((weighted_count or 1) / EXAMPLES_PER_SHARD)
    sharded = materialized.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    ).repartition(n_shards, "shard")
    return materialize(
        sharded.distinct()
        .sortWithinPartitions("shard", F.hash("doc_id"), "text")
        .drop("doc_id")
    ).read()


def _train_epoch(
    examples: DataFrame, state: np.ndarray, order: int, sweeps: int, learner: Ftrl
) -> np.ndarray:
    """Train each shard starting from ``state`` and average the resulting states, weighted by shard size."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        state_sum = np.zeros_like(broadcast_state.value)
        count = 0
        for batch, bounds in rebatch_by_group(batches, "shard"):
            for start, end in pairwise(bounds):
                shard_state = broadcast_state.value.copy()
                shard = _vectorise_shard(
                    batch.slice(start, end - start), shard_state.shape[1], order
                )
                for example in shard * sweeps:
                    learner.learn(shard_state, *example)
                state_sum = state_sum + shard_state * len(shard)
                count = count + len(shard)
        return state_sum, count

    state_sum, count = tree_reduce_partitions(
        examples, train_partition, lambda a, b: (a[0] + b[0], a[1] + b[1])
    )
    return state_sum / count if count else state


def _vectorise_shard(
    shard: pa.RecordBatch, n_buckets: int, order: int
) -> list[Sequence]:
    examples = []
    for batch in split_batches([shard]):
        features, values = _hash_word_shapes(batch["text"], n_buckets, order)
        splits = features.offsets[1:-1]
        examples += zip(
            np.split(features.values, splits),
            np.split(values, splits),
            batch["label"].to_pylist(),
        )
    return examples


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return score_udf(F.col("text").cast("string"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
