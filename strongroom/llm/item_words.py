"""Word-level search for all text regions that overlap enough with an item, for any number of items.

Each filter tests a necessary condition for a match, so false positives are possible but false negatives are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strongroom.llm.buffers import RaggedArray, sizes_to_offsets, concat_ranges
from strongroom.llm.latent import BLOCK_WORDS, hashes_to_terms

_MATCHES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-4

MatchLocation = tuple[float, int, int, int]
"""Upper bound on the fraction of the item's words matched, text index, item index, and candidate start position."""


def region_padding(num_words: int | np.ndarray) -> int | np.ndarray:
    """Return the padding added to each side of an item's search region to allow for inserted words."""
    return 2 * BLOCK_WORDS + num_words // 4


class ItemWordIndex:
    """Index of the word n-grams and rare words in a set of items.

    Args:
        run_words: a region matches an item if it contains this many consecutive words of the item.
        word_share: a region also matches if it contains this fraction of the item's words.
        weight_share: a region also matches if it contains this fraction of both the words and their ``idf`` weight.
    """

    def __init__(
        self,
        items: RaggedArray,
        idf: np.ndarray,
        run_words: int,
        word_share: float,
        weight_share: float,
    ):
        self._items, self._run_words = items, run_words
        self._word_share = word_share - _ROUNDING_TOLERANCE
        self._weight_share = weight_share - _ROUNDING_TOLERANCE
        self._runs = _runs(items, run_words)

        item_ids = items.owners()
        weights = idf[hashes_to_terms(items.values)].astype(np.float64)
        self._weights = weights / np.bincount(item_ids, weights)[item_ids]
        # Assume an item's most common words are present. Its rare words must then cover the rest of either threshold.
        order = np.lexsort((self._weights, item_ids))
        criteria = [
            (self._weights[order], self._weight_share),
            (1 / items.sizes[item_ids], self._word_share),
        ]
        is_rare = np.any(
            [
                np.cumsum(w) - _sums(w)[items.offsets[item_ids]] > cutoff / 2
                for w, cutoff in criteria
            ],
            0,
        )
        scores = np.max(
            [
                w / (cutoff - np.bincount(item_ids, w * ~is_rare)[item_ids])
                for w, cutoff in criteria
            ],
            0,
        )
        self._rare = RaggedArray(
            items.values[order[is_rare]], sizes_to_offsets(is_rare)[items.offsets]
        )
        self._evidence = scores[is_rare]

    def places(self, texts: RaggedArray) -> Iterator[MatchLocation]:
        """Yield candidate match locations. Start positions are block-aligned and may be negative."""
        yield from self._places_of_runs(texts)
        word_index = _PositionIndex(texts.values)
        for items, positions in self._gatherings(word_index):
            rows, positions = _locate_in_rows(texts, positions)
            sizes = self._items.sizes[items]
            min_block = (positions - sizes - region_padding(sizes)) // BLOCK_WORDS + 1
            counts = (positions + region_padding(sizes)) // BLOCK_WORDS + 1 - min_block
            # Trim overlapping ranges so that adjacent hits in the same text don't emit duplicate regions.
            adjacent = 1 + np.flatnonzero((np.diff(items) == 0) & (np.diff(rows) == 0))
            overlap = np.maximum(
                min_block[adjacent - 1] + counts[adjacent - 1] - min_block[adjacent], 0
            )
            min_block[adjacent] += overlap
            counts[adjacent] -= overlap
            rows = rows.repeat(counts)
            items = items.repeat(counts)
            starts = concat_ranges(min_block, counts) * BLOCK_WORDS
            for batch in _batch_indices_by_size(sizes.repeat(counts)):
                yield from self._filled(
                    texts, word_index, rows[batch], items[batch], starts[batch]
                )

    def _places_of_runs(self, texts: RaggedArray) -> Iterator[MatchLocation]:
        ngrams = _runs(texts, self._run_words)
        ngram_index = _PositionIndex(ngrams.values)
        offsets, counts = ngram_index.find(self._runs.values)
        for batch in _batch_indices_by_size(counts):
            items, item_positions = _locate_in_rows(
                self._runs, batch.repeat(counts[batch])
            )
            rows, starts = _locate_in_rows(
                ngrams, ngram_index.positions(offsets[batch], counts[batch])
            )
            locations = np.stack(
                [rows, items, (starts - item_positions) // BLOCK_WORDS * BLOCK_WORDS],
                axis=1,
            )
            yield from (
                (1.0, *location) for location in np.unique(locations, axis=0).tolist()
            )

    def _gatherings(
        self, word_index: _PositionIndex
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and the sorted starts of region-sized windows with enough of that item's rare words."""
        offsets, counts = word_index.find(self._rare.values)
        item_ids = self._rare.owners()
        spans = self._items.sizes + 2 * region_padding(self._items.sizes)
        for batch in _batch_indices_by_size(
            np.diff(sizes_to_offsets(counts)[self._rare.offsets])
        ):
            rare = concat_ranges(self._rare.offsets[batch], self._rare.sizes[batch])
            positions = word_index.positions(offsets[rare], counts[rare])
            rare = rare.repeat(counts[rare])
            keys = item_ids[rare] << 32 | positions
            order = np.argsort(keys)
            keys = keys[order]
            cum_scores = _sums(self._evidence[rare[order]])
            keys = keys[
                cum_scores[np.searchsorted(keys, keys + spans[keys >> 32])]
                - cum_scores[:-1]
                >= 1
            ]
            yield keys >> 32, keys & (1 << 32) - 1

    def _filled(
        self,
        texts: RaggedArray,
        word_index: _PositionIndex,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[MatchLocation]:
        """Return the candidates whose regions meet either overlap threshold, ignoring word order."""
        sizes = self._items.sizes[items]
        edges = starts - region_padding(sizes), starts + sizes + region_padding(sizes)
        lower, upper = (
            (texts.offsets[rows] + edge.clip(0, texts.sizes[rows])).repeat(sizes)
            for edge in edges
        )
        item_positions = concat_ranges(self._items.offsets[items], sizes)
        bounds = sizes_to_offsets(sizes)
        present = word_index.stand_within(
            self._items.values[item_positions], lower, upper
        )
        word_share = np.diff(sizes_to_offsets(present)[bounds]) / sizes
        weight_share = np.diff(_sums(present * self._weights[item_positions])[bounds])
        is_match = (word_share >= self._word_share) | (
            np.minimum(word_share, weight_share) >= self._weight_share
        )
        return zip(
            *(column[is_match].tolist() for column in (word_share, rows, items, starts))
        )


class _PositionIndex:
    """Positional index over a sequence of hashes. Positions replace the low bits, so one sort orders by both."""

    def __init__(self, hashes: np.ndarray):
        self._low = np.uint64((1 << len(hashes).bit_length()) - 1)
        self._keys = np.sort(
            np.append(
                hashes & ~self._low | np.arange(len(hashes), dtype=np.uint64),
                ~np.uint64(0),
            )
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each hash's first index entry, and its occurrence count."""
        offsets = np.searchsorted(self._keys, hashes & ~self._low)
        return offsets, np.searchsorted(self._keys, hashes | self._low) - offsets

    def positions(self, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the sequence positions of the entries located by :meth:`find`."""
        return (self._keys[concat_ranges(offsets, counts)] & self._low).astype(np.int64)

    def stand_within(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether each hash occurs in its position range ``[start, end)``."""
        high = hashes & ~self._low
        return self._keys[
            np.searchsorted(self._keys, high | starts.astype(np.uint64))
        ] < high | ends.astype(np.uint64)


def _runs(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every word n-gram by summing the hashes of its words."""
    counts = np.maximum(words.sizes - ngram_size + 1, 0)
    prefix_sums = _sums(words.values)
    starts = concat_ranges(words.offsets[:-1], counts)
    return RaggedArray(
        prefix_sums[starts + ngram_size] - prefix_sums[starts], sizes_to_offsets(counts)
    )


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def _locate_in_rows(
    rows: RaggedArray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row_ids = np.searchsorted(rows.offsets, positions, "right") - 1
    return row_ids, positions - rows.offsets[row_ids]


def _batch_indices_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Split the indices of non-empty entries into batches with a total size of about ``_MATCHES_PER_BATCH``."""
    indices = np.flatnonzero(sizes)
    return np.split(
        indices,
        1
        + np.flatnonzero(
            np.diff(sizes_to_offsets(sizes[indices])[:-1] // _MATCHES_PER_BATCH)
        ),
    )
