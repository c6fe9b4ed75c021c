"""Brute-force reference implementations of the operators, using dictionaries keyed by document ID."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import combinations

Corpus = dict[int, "str | None"]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(
    texts: Corpus, shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component ID, based on all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    components = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles}


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_repeated_lines(
    texts: Corpus, max_edits: int, min_length: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Map the (document ID, line number) of each exact or near-duplicate line to that of its first occurrence."""
    lines = {
        (doc_id, line_number): line
        for doc_id, text in sorted(texts.items())
        for line_number, line in enumerate((text or "").split("\n"))
        if any(map(str.isalnum, line))
    }
    first_positions = {line: pos for pos, line in reversed(lines.items())}
    eligible_lines = [line for line in first_positions if len(line) >= min_length]
    candidate_pairs = (
        pair
        for pair in combinations(eligible_lines, 2)
        if abs(len(pair[0]) - len(pair[1])) <= max_edits
    )
    components = find_connected_components(
        first_positions.values(),
        (
            map(first_positions.get, pair)
            for pair in candidate_pairs
            if edit_distance(*pair) <= max_edits
        ),
    )
    return {
        pos: components[first_positions[line]]
        for pos, line in lines.items()
        if components[first_positions[line]] != pos
    }


def remove_repeated_substrings(
    texts: Corpus, window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the byte spans covered by repeated windows and the remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + window]
        for data in encoded.values()
        for i in range(len(data) - window + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes
    return result


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_base_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    """Scan the full text with each pattern and return (kind, start, end) for every valid match."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
