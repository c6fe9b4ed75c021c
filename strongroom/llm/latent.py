"""A latent semantic space for passages: hashed TF-IDF, reduced by a distributed randomised SVD.

The SVD uses subspace iteration (Halko, Martinsson and Tropp, 2011). The passage matrix ``A`` is never materialized.
Each task computes its passages' contribution to ``A^T A Q``, whose size is independent of the corpus, and a tree
reduction sums the partial products. To keep them small, terms are first folded into fewer columns by a CountSketch
(Clarkson and Woodruff, 2013), which distorts cosine similarity far less than truncating the SVD does. The singular
vectors are recovered from the last product by the Nystrom method, so ranking them needs no extra pass over the corpus.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.buffers import (
    RaggedArray,
    TextBuffer,
    sizes_to_offsets,
    concat_ranges,
)
from strongroom.llm.tasks import split_batches, tree_reduce_partitions

NUM_TERM_BUCKETS = 1 << 15
"""Number of hash buckets for words. The value itself is the term ID used to pad blocks, and has zero weight."""

NUM_FOLDED_COLUMNS = 1 << 13
"""CountSketch width. A term's low bits select its column, and the next bit gives its sign."""

BLOCK_WORDS = 16
"""Number of words per block. A passage is any two consecutive blocks, so adjacent passages overlap by half."""

PASSAGES_PER_TASK = 250_000
"""Target passage count when coalescing small partitions, so that a task's product is small relative to its input."""

_BLOCKS_PER_MATMUL = 64


def hash_normalised_words(strings: pa.Array) -> RaggedArray:
    """Hash each text's words, ignoring case, punctuation and whitespace. Each CJK character counts as a word."""
    texts = TextBuffer.of(pc.utf8_lower(strings))
    data = texts.values
    is_word_byte = (data - 97 < 26) | (data - 48 < 10) | (data >= 128)
    starts = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 14))
    lead, second = data[starts], data[starts + 1]
    ends = starts + 2 + (lead > 0xC2)
    # Latin-1 symbols, U+2000 to U+2FFF, CJK punctuation and its full-width forms.
    is_separator = (
        (lead <= 0xE2)
        | ((lead == 0xE3) & (second == 0x80))
        | ((lead == 0xEF) & (second == 0xBC))
    )
    is_word_byte[concat_ranges(starts[is_separator], (ends - starts)[is_separator])] = (
        False
    )
    return texts.hashes(*texts.words(is_word_byte, np.concatenate([starts, ends])))


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts.

    Attributes:
        blocks: the distinct terms of each block, padded. A trailing empty block completes single-block passages.
        halves: the two block indices of each passage.
        rows: the index of each passage's source text.
        starts: the word offset of each passage within its text.
    """

    words: RaggedArray
    blocks: np.ndarray
    halves: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Passages:
        """Split full texts into passages. A text with no words produces none."""
        words = hash_normalised_words(strings)
        block_counts = -(-words.sizes // BLOCK_WORDS)
        offsets = sizes_to_offsets(block_counts)
        blocks = np.full((offsets[-1] + 1, BLOCK_WORDS), NUM_TERM_BUCKETS, np.int32)
        blocks.ravel()[concat_ranges(offsets[:-1] * BLOCK_WORDS, words.sizes)] = (
            hashes_to_terms(words.values)
        )
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = NUM_TERM_BUCKETS
        passage_counts = np.maximum(block_counts - 1, block_counts > 0)
        rows = np.repeat(np.arange(len(words)), passage_counts)
        first = concat_ranges(offsets[:-1], passage_counts)
        block_pairs = np.stack(
            [first, np.where(block_counts[rows] > 1, first + 1, offsets[-1])], axis=1
        )
        return cls(
            words, blocks, block_pairs, rows, (first - offsets[rows]) * BLOCK_WORDS
        )

    def terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the terms of the selected passages. A term counts once per block, which caps its frequency at two."""
        return self.blocks[self.halves[selection]].reshape(-1, 2 * BLOCK_WORDS)

    def times(self, matrix: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Multiply the passages' folded TF-IDF vectors by a matrix with :data:`NUM_FOLDED_COLUMNS` rows."""
        columns, weights = self._folded(idf)
        sums = np.empty((len(columns), 1, matrix.shape[1]), np.float32)
        for start in range(0, len(columns), _BLOCKS_PER_MATMUL):
            batch = slice(start, start + _BLOCKS_PER_MATMUL)
            np.matmul(
                weights[batch, None],
                matrix.take(columns[batch], axis=0),
                out=sums[batch],
            )
        return sums[self.halves[:, 0], 0] + sums[self.halves[:, 1], 0]

    def add_transposed(
        self, vectors: np.ndarray, idf: np.ndarray, total: np.ndarray
    ) -> None:
        """Multiply the transposed TF-IDF matrix by ``vectors`` (one per passage) and add the result to ``total``."""
        columns, weights = self._folded(idf)
        sums = np.zeros((len(columns), vectors.shape[1]), vectors.dtype)
        sums[self.halves[:, 0]] = vectors
        sums[self.halves[:, 1]] += vectors
        entries = np.flatnonzero(self.blocks != NUM_TERM_BUCKETS)
        columns = columns.take(entries).astype(np.uint16)
        entries = entries[np.argsort(columns, kind="stable")]
        counts = np.bincount(columns)
        blocks = entries // BLOCK_WORDS
        weights = weights.take(entries)
        offsets = sizes_to_offsets(counts)
        # Columns with the same number of entries form a dense array, which is multiplied in batches as in `times`.
        for count in np.unique(counts[counts > 0]):
            group = np.flatnonzero(counts == count)
            batch_size = max(_BLOCKS_PER_MATMUL * BLOCK_WORDS // count, 1)
            indices = offsets[group, None] + np.arange(count)
            group_blocks = blocks[indices]
            group_weights = weights[indices]
            for start in range(0, len(group), batch_size):
                batch = slice(start, start + batch_size)
                total[group[batch]] += (
                    group_weights[batch, None] @ sums.take(group_blocks[batch], axis=0)
                )[:, 0]

    def _folded(self, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = idf[self.blocks]
        return self.blocks & (NUM_FOLDED_COLUMNS - 1), np.where(
            self.blocks & NUM_FOLDED_COLUMNS, -weights, weights
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF weights and the leading right singular vectors of the folded TF-IDF matrix."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalised embedding for each passage."""
        vectors = passages.times(self.basis, self.idf)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20
        )


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term ID."""
    return (word_hashes & (NUM_TERM_BUCKETS - 1)).astype(np.int32)


def squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector for each row of terms."""
    terms, squares = np.sort(terms, axis=1), idf * idf
    is_repeat = np.zeros(terms.shape, bool)
    np.equal(terms[:, 1:], terms[:, :-1], out=is_repeat[:, 1:])
    repeats = np.flatnonzero(is_repeat & (terms != NUM_TERM_BUCKETS))
    prior_counts = (
        repeats + 1 - np.maximum.accumulate(repeats * ~is_repeat.take(repeats - 1))
    )
    # A term with k prior occurrences increases its squared count by 2k + 1.
    correction = np.bincount(
        repeats // terms.shape[1],
        prior_counts * squares.take(terms.take(repeats)),
        len(terms),
    )
    return squares.take(terms).sum(axis=1) + 2 * correction.astype(idf.dtype)


def fit_latent_space(
    texts: DataFrame, focus: DataFrame, rank: int = 128, iterations: int = 2
) -> LatentSpace:
    """Fit IDF weights on ``texts`` and a truncated SVD on all passages of ``texts`` and ``focus``.

    Both inputs need a ``text`` column. They get equal total weight, so the space captures what distinguishes the few
    focus texts rather than only the corpus's most common words. The texts are scanned once for the term counts and
    once per iteration, and are never shuffled.
    """
    counts, num_blocks = _block_frequencies(texts)
    idf = np.log1p((num_blocks + 1) / (counts + 1)).astype(np.float32)
    idf[NUM_TERM_BUCKETS] = 0

    focus_weight = max(num_blocks / max(_block_frequencies(focus)[1], 1), 1)
    df = texts.select("text", F.lit(1.0).alias("weight")).union(
        focus.select("text", F.lit(float(focus_weight)))
    )
    df = df.coalesce(
        max(
            math.ceil(num_blocks / PASSAGES_PER_TASK),
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )

    basis = np.random.default_rng(0).standard_normal(
        (NUM_FOLDED_COLUMNS, rank + max(rank // 8, 5)), np.float32
    )
    for _ in range(iterations - 1):
        basis = _orthonormalise(_gram_product(df, idf, basis))
    vectors = _singular_vectors(basis, _gram_product(df, idf, basis))
    return LatentSpace(idf, np.ascontiguousarray(vectors[:, :rank]))


def _block_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of blocks containing each term, and the total number of blocks."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_TERM_BUCKETS + 1, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                Passages.of(batch["text"]).blocks[:-1].ravel(),
                minlength=NUM_TERM_BUCKETS + 1,
            )
        return counts

    counts = tree_reduce_partitions(texts.select("text"), count_terms, np.add)
    return counts, int(counts.sum()) // BLOCK_WORDS


def _gram_product(df: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A^T W A Q`` for the passages' unit TF-IDF vectors ``A``, their weights ``W`` and the basis ``Q``."""
    shape = basis.shape
    broadcast_basis = df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis)
    )

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, np.float32)
        for batch in split_batches(batches):
            passages = Passages.of(batch["text"])
            scale = batch["weight"].to_numpy()[passages.rows] / squared_norms(
                passages.terms(), idf
            )
            vectors = passages.times(broadcast_basis.value, idf)
            vectors *= scale.astype(np.float32)[:, None]
            passages.add_transposed(vectors, idf, total)
        return total

    product = tree_reduce_partitions(df, multiply_partition, operator.iadd)
    broadcast_basis.destroy()
    return product


def _singular_vectors(basis: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Return the eigenvectors of ``Y (Q^T Y)^-1 Y^T`` by descending eigenvalue, for basis ``Q``, ``Y = A^T W A Q``."""
    chunks = zip(np.array_split(basis, 8), np.array_split(product, 8))
    eigvals, eigvecs = np.linalg.eigh(
        sum(q.T.astype(np.float64) @ y for q, y in chunks)
    )
    nonzero = eigvals > 1e-6 * eigvals.max(initial=0)
    return _orthonormalise(
        product @ (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])).astype(np.float32)
    )[:, ::-1]


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Overwrite a tall matrix with its left singular vectors, ordered by ascending singular value.

    The result has fewer columns if the input is rank-deficient. Only the small Gram matrix needs double precision,
    so the full matrix is never copied.
    """
    chunks = np.array_split(matrix, 8)
    eigvals, eigvecs = np.linalg.eigh(
        sum(chunk.T.astype(np.float64) @ chunk for chunk in chunks)
    )
    nonzero = eigvals > 1e-11 * eigvals.max(initial=0)
    for chunk in chunks:
        chunk[:, : nonzero.sum()] = chunk @ (
            eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])
        )
    return matrix[:, : nonzero.sum()]
