"""A run-length Burrows-Wheeler transform (BWT) with the suffix array sampled at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Its size scales with the number of runs, which is small for
repetitive text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from strongroom.llm.buffers import RaggedArray

END, SEPARATOR, FIRST_BYTE = 0, 1, 2
"""The index alphabet: an end-of-text sentinel, a separator after each string, and the 256 byte values."""

_SYMBOLS_PER_KEY, _SYMBOL_BITS = 7, 9


@dataclass(frozen=True)
class RunIndex:
    """An r-index over strings concatenated into one ``text``, storing four values per BWT run.

    Attributes:
        starts: the start offset of each string in the text, followed by the position of :data:`END`.
        heads: the text position of the suffix in each run's first row.
        tails: the text position of the suffix in each run's last row.
    """

    text: np.ndarray
    starts: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def build(cls, strings: RaggedArray) -> RunIndex:
        """Build an index over byte strings. The full suffix array is needed only during construction."""
        joined = np.insert(
            strings.values.astype(np.uint16) + FIRST_BYTE,
            strings.offsets[1:],
            SEPARATOR,
        )
        text = np.append(joined, np.uint16(END))
        suffixes = _build_suffix_array(text)
        bwt = text[suffixes - 1]
        # Each separator forms its own run, so the start of every string is sampled.
        is_boundary = (bwt[1:] != bwt[:-1]) | (bwt[1:] == SEPARATOR)
        run_starts = np.flatnonzero(np.append(True, is_boundary))
        run_ends = np.flatnonzero(np.append(is_boundary, True))
        starts = strings.offsets + np.arange(len(strings) + 1)
        return cls(
            text,
            starts,
            bwt[run_starts],
            run_ends - run_starts + 1,
            suffixes[run_starts],
            suffixes[run_ends],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each text position, the length of the longest substring starting there that occurs elsewhere.

        Matches never cross string boundaries. A suffix's longest match is in an adjacent suffix array row. Within a
        run, both suffixes are preceded by the same symbol, so the match length is the previous position's minus one.
        Only the sampled suffixes need comparing, and one pass over the text propagates their matches to the rest.
        """
        positions = np.arange(len(self.text))
        string_ends = np.append(
            np.repeat(self.starts[1:] - 1, np.diff(self.starts)), positions[-1]
        )
        heads = self.heads[1:]
        prev_tails = self.tails[:-1]
        lcp = self._common_prefixes(heads, prev_tails, string_ends[heads] - heads)
        match_ends = positions.copy()
        match_ends[heads] += lcp
        match_ends[prev_tails] = np.maximum(match_ends[prev_tails], prev_tails + lcp)
        return np.maximum.accumulate(match_ends) - positions

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length per suffix pair, comparing four symbols at a time, then one."""
        packed = np.ndarray(
            len(self.text),
            np.uint64,
            np.append(self.text, np.zeros(3, np.uint16)),
            strides=(2,),
        )
        lcp = np.zeros(len(left), np.int64)
        for units, step in ((packed, 4), (self.text, 1)):
            active = np.flatnonzero(lcp + step <= limits)
            while len(active):
                offsets = lcp[active]
                active = active[
                    units[left[active] + offsets] == units[right[active] + offsets]
                ]
                lcp[active] += step
                active = active[lcp[active] + step <= limits[active]]
        return lcp


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    padded = np.append(text, np.zeros(_SYMBOLS_PER_KEY, np.uint16))
    keys = np.zeros(len(text), np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + len(text)]
    rows = suffixes = np.arange(len(text), dtype=np.int32)
    suffix_array = np.empty_like(rows)
    ranks = np.empty_like(rows)
    prefix_len = _SYMBOLS_PER_KEY
    while len(rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows], ranks[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
