"""Vectorised word splitting and hashing for batches of texts, operating on Arrow buffers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
"""Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio."""

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
"""Bit masks that keep the first 0 to 8 bytes of a little-endian integer."""

_MAX_VECTORISED_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)


@dataclass(frozen=True)
class TextBuffer(RaggedArray):
    """The UTF-8 bytes of a batch of texts. ``raw`` holds the same bytes as ``values``, padded with eight zero bytes."""

    raw: bytes

    @classmethod
    def of(cls, array: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array that contains no nulls."""
        array = array.cast(pa.large_binary())
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        raw = b"".join([memoryview(data or b"")[offsets[0] : offsets[-1]], bytes(8)])
        return cls(np.frombuffer(raw, np.uint8)[:-8], offsets - offsets[0], raw)

    def octets(self) -> np.ndarray:
        """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
        return np.ndarray(len(self.values) + 1, "<u8", self.raw, strides=(1,))

    def words(
        self, word_mask: np.ndarray | None = None, split_at: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, defined as a maximal run of ``word_mask`` bytes.

        The mask defaults to everything except ASCII whitespace. Words never cross a text boundary or an offset in
        ``split_at``.
        """
        padded = np.zeros(len(self.values) + 2, bool)
        padded[1:-1] = (
            (self.values != 32) & (self.values - 9 > 4)
            if word_mask is None
            else word_mask
        )
        before, after = padded[:-1], padded[1:]
        is_boundary = ~(before & after)
        is_boundary[self.offsets] = True
        if split_at is not None:
            is_boundary[split_at] = True
        return np.flatnonzero(after & is_boundary), np.flatnonzero(before & is_boundary)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Return 64-bit hashes of byte ranges, with one row per text. The ranges must be sorted and non-empty."""
        sizes, chunks = ends - starts, self.octets()
        hashes = mix64(
            (chunks[starts] & PREFIX_BYTE_MASKS[np.minimum(sizes, 8)])
            ^ (sizes.astype(np.uint64) * GOLDEN_RATIO_64)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_VECTORISED_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    chunks[starts[pending] + offset]
                    & PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.raw[starts[index] : ends[index]]
            )
        return RaggedArray(hashes, np.searchsorted(starts, self.offsets))
