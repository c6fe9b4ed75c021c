"""Remove exact and near-duplicate lines from a corpus.

Similar lines are found by a segment-partition join (Pass-Join; Li, Deng, Wang and Feng, 2011). A line is split into
``max_edits + 1`` segments, so any line within that edit distance contains at least one of them unchanged. Each line
is indexed by its length and segments, and probes the index of each feasible length with only the substrings that
could match a segment. Candidate pairs are verified by a banded bit-parallel edit distance.

Only hashes and the text of the few candidate lines are shuffled. Identical lines are deduplicated for the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.corpus import (
    join_materialized,
    keeps_only_its_result,
    select_texts_with_id,
    deduplicate_by_id,
    attach_findings,
    exclude_ids,
)
from strongroom.llm.near_dedup import (
    Similarity,
    count_signature_collisions,
    near_duplicates,
    compute_minhash_sketches,
)
from strongroom.llm.spans import let
from strongroom.llm.tasks import map_groups
from strongroom.llm.tiles import assign_tiles, spanning_edges
from strongroom.operators.graphs import connected_components
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.operators.joins import lookup_join
from strongroom.sources.scratch import materialize

BLOCK_LINES = 1000
BLOCK_CHARACTERS = 4_000_000
"""Approximate line and character limits for one side of a tile, whichever is reached first."""

_LETTER_BINS = 64
_NEAR_DUPLICATE_SIMILARITY = Similarity(coordinates=32, miss_rate=0.01)


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``removed_lines`` (line numbers) and the cleaned ``text`` for every document.

    See :func:`repeated_lines` for which lines are removed. A null text counts as one empty line. Rows are deduplicated
    by ``doc_id``, rows with a null ID are excluded, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_texts_with_id(deduplicate_by_id(docs))
    marked, removed_col = _with_removed_line_numbers(
        texts, _find_repeated_lines(texts, max_edits, min_length)
    )
    return marked.selectExpr(
        "doc_id",
        "CAST(size(split(text, chr(10))) AS bigint) AS n_lines",
        f"{removed_col} AS removed_lines",
        f"{_remaining_text_sql(removed_col)} AS text",
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    spare_copies_from: float | None = None,
) -> DataFrame:
    """Remove the :func:`repeated_lines` from each document's text, preserving all columns.

    A document is dropped if the removal leaves only whitespace. Null texts and rows with a null ``doc_id`` pass
    through unchanged, and rows that share a ``doc_id`` are deduplicated.

    Args:
        spare_copies_from: similarity threshold of a later near-duplicate removal step. Without it, a near duplicate
            would lose all but its edited lines here, and the remainder would look like a unique document. When set,
            a document keeps the lines it shares with similar documents, but only if ``drop_near_duplicates`` is
            confirmed to drop it from the result at this threshold. All other documents lose all their repeated lines.
    """
    docs = deduplicate_by_id(docs)
    repeats = _find_repeated_lines(select_texts_with_id(docs), max_edits, min_length)
    if spare_copies_from is not None:
        repeats = _exclude_near_duplicate_repeats(
            repeats, select_texts_with_id(docs), spare_copies_from
        )
    return _remove_lines(docs, repeats)


def repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``first_doc_id`` and ``first_line_no`` for each duplicate line.

    Lines are split on line feeds and numbered from 0. Two lines are linked if their Levenshtein distance in code
    points is at most ``max_edits``. In each connected component, within or across documents, the first line by
    ``doc_id`` and line number is the original. Lines are compared in full regardless of length. Those without a letter
    or digit, such as blank lines and horizontal rules, are treated as formatting and always kept.

    Args:
        min_length: shorter lines are only matched exactly, since a few edits can turn one into an unrelated line.
    """
    return _find_repeated_lines(
        select_texts_with_id(deduplicate_by_id(docs)), max_edits, min_length
    )


def within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the edit distance between two code point arrays is at most ``limit``.

    Uses Myers's bit-vector algorithm on a diagonal band (Hyyro, 2003). Bit ``i`` represents the cell ``i - limit``
    rows below the diagonal, so each column takes a constant number of operations regardless of line length.
    """
    if len(left) < len(right):
        left, right = right, left
    length_diff = len(left) - len(right)
    if length_diff > limit:
        return False
    for _ in range(2):
        mismatches = np.flatnonzero(left[: len(right)] != right)
        if not len(mismatches):
            return True
        left = left[mismatches[0] :][::-1]
        right = right[mismatches[0] :][::-1]

    pattern, band_width = left.tolist(), 2 * limit + 1
    band_mask = (1 << band_width) - 1
    last_bit = 1 << band_width - 1
    # Map each symbol to the bitmask of its rows in the band and the column where that mask was last updated.
    masks: dict[int, tuple[int, int]] = {}
    vert_pos = band_mask >> limit << limit
    vert_neg = 0
    distance = length_diff
    for column, symbol in enumerate([None] * limit + right.tolist(), -limit):
        if column + limit < len(pattern):
            bits, last_column = masks.get(pattern[column + limit], (0, column))
            masks[pattern[column + limit]] = (
                bits >> column - last_column | last_bit,
                column,
            )
        if symbol is None:
            continue
        bits, last_column = masks.get(symbol, (0, column))
        match_mask = bits >> column - last_column
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += ~diag_zero >> limit + length_diff & 1
        if distance > limit:
            return False
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


@keeps_only_its_result
def _exclude_near_duplicate_repeats(
    repeats: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` of repeats, except those a confirmed near duplicate shares with similar texts.

    MinHash signatures only identify candidates. These are then clustered on the full shingle sets of the texts that
    would result from retaining the shared lines.
    """
    similarity = replace(_NEAR_DUPLICATE_SIMILARITY, threshold=threshold)
    signatures = materialize(
        compute_minhash_sketches(texts, similarity).select("doc_id", "signature")
    ).read()
    joined = lookup_join(repeats, "first_doc_id", signatures, "first_signature").join(
        signatures, "doc_id"
    )
    is_similar = (
        count_signature_collisions("signature", "first_signature")
        >= similarity.least_collisions
    )
    is_shared = is_similar & (F.col("doc_id") != F.col("first_doc_id"))
    repeats = materialize(
        joined.select("doc_id", "line_no", "first_doc_id", is_shared.alias("shared"))
    ).read()
    shared = repeats.filter("shared")
    unshared = repeats.filter("NOT shared").select("doc_id", "line_no")

    involved_ids = shared.selectExpr(
        "stack(2, doc_id, true, first_doc_id, false) AS (doc_id, suspect)"
    )
    involved_ids = materialize(
        involved_ids.groupBy("doc_id").agg(F.bool_or("suspect").alias("suspect"))
    )
    if not involved_ids.row_count:
        return unshared
    cleaned = materialize(
        _remove_lines(
            join_materialized(texts, involved_ids, "doc_id", "inner"), unshared
        )
    ).read()
    groups = near_duplicates(cleaned, Similarity(threshold=threshold))
    # Each group keeps its first document. If that is itself a candidate, it loses more lines and can no longer
    # confirm the others as duplicates.
    candidate_ids = cleaned.filter("suspect").select("doc_id")
    valid_groups = materialize(
        groups.filter("kept")
        .join(candidate_ids, "doc_id", "left_anti")
        .select("component_id")
    )
    confirmed_ids = materialize(
        join_materialized(groups, valid_groups, "component_id", "inner").select(
            "doc_id"
        )
    )
    return unshared.union(
        exclude_ids(shared, confirmed_ids).select("doc_id", "line_no")
    )


def _remove_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    marked, removed_col = _with_removed_line_numbers(docs, repeats)
    cleaned = marked.withColumn("text", F.expr(_remaining_text_sql(removed_col)))
    return cleaned.filter((F.size(removed_col) == 0) | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def _with_removed_line_numbers(
    docs: DataFrame, repeats: DataFrame
) -> tuple[DataFrame, str]:
    return attach_findings(
        docs, repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")))
    )


def _remaining_text_sql(removed_col: str) -> str:
    lines_sql = f"transform(array_except(sequence(0, size(all_lines) - 1), {removed_col}), number -> all_lines[number])"
    return f"IF(size({removed_col}) = 0, text, {let(f'array_join({lines_sql}, chr(10))', all_lines='split(text, chr(10))')})"


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line containing a letter or digit, with its ``content``, ``length`` and hash (``line``)."""
    lines = texts.selectExpr(
        "doc_id", "posexplode(split(text, chr(10))) AS (line_no, content)"
    )
    content_lines = lines.filter(F.col("content").rlike(r"[\p{L}\p{N}]"))
    return content_lines.selectExpr(
        "*", "length(content) AS length", "xxhash64(content) AS line"
    )


@keeps_only_its_result
def _find_repeated_lines(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    if not 0 <= max_edits < min_length:
        raise ValueError(f"max_edits must be from 0 to min_length - 1, not {max_edits}")
    keys_sql = f"IF(length >= {min_length}, array({', '.join(_segment_keys(max_edits))}), NULL) AS keys"
    lines = materialize(
        _explode_lines(texts).selectExpr(
            "doc_id", "line_no", "line", "length", keys_sql
        )
    ).read()
    edges = _find_similar_line_edges(lines, _explode_lines(texts), max_edits)
    components = materialize(
        connected_components(edges).selectExpr("node AS line", "component")
    )

    members = join_materialized(lines, components, "line", "left").selectExpr(
        "struct(doc_id, line_no) AS place", "coalesce(component, line) AS class"
    )
    groups = members.groupBy("class").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    repeats = join_materialized(
        members, materialize(groups.filter("copies > 1")), "class", "inner"
    ).filter("place <> first")
    return repeats.selectExpr(
        "place.*", "first.doc_id AS first_doc_id", "first.line_no AS first_line_no"
    )


def _segment_keys(max_edits: int) -> list[str]:
    """Build SQL join keys that hash a length, segment number and substring: index keys first, then other probe keys.

    Segment ``i`` of a shorter line is only probed at offsets with at most ``i`` edits before it and the rest after it.
    """

    def build_key(length_diff: int, segment: int, shift: int) -> str:
        start, end = (
            f"((length - {length_diff}) * {i}L div {max_edits + 1})"
            for i in (segment, segment + 1)
        )
        return f"xxhash64(length - {length_diff}, {segment}, substring(content, {start} + {shift + 1}, {end} - {start}))"

    segments = range(max_edits + 1)
    index_specs = [(0, segment, 0) for segment in segments]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]
    return [build_key(*spec) for spec in dict.fromkeys(index_specs + probe_specs)]


def _find_similar_line_edges(
    lines: DataFrame, contents: DataFrame, max_edits: int
) -> DataFrame:
    """Return enough edges (``source`` and ``target`` hashes) to connect all distinct lines within ``max_edits``."""
    postings = lines.selectExpr("line", "length", "posexplode(keys) AS (number, key)")
    postings = postings.withColumn("indexed", F.col("number") <= max_edits)
    # A key yields candidates if two distinct lines are indexed under it, or one is indexed and another probes it.
    candidate_keys = postings.groupBy("key").agg(
        F.expr("min(line) FILTER (WHERE indexed) AS one"),
        F.expr("max(line) FILTER (WHERE indexed) AS other"),
        F.expr("bool_and(indexed) AS only_indexed"),
    )
    candidate_keys = materialize(
        candidate_keys.filter("one < other OR one = other AND NOT only_indexed").select(
            "key"
        )
    )
    candidates = join_materialized(postings, candidate_keys, "key", "inner").groupBy(
        "key", "line", "length"
    )
    candidates = materialize(
        candidates.agg(F.bool_or("indexed").alias("indexed"))
    ).read()

    load_sql = f"greatest(1 / {BLOCK_LINES}, length / {BLOCK_CHARACTERS})"
    block_counts = candidates.groupBy("key").agg(
        F.expr(f"ceil(sum({load_sql})) AS probe_blocks"),
        F.expr(f"ceil(sum({load_sql}) FILTER (WHERE indexed)) AS index_blocks"),
    )
    candidate_contents = (
        prefilter_stored_rows(contents, candidates, "line")
        .select("line", "content")
        .distinct()
    )
    joined = join_materialized(
        candidates, materialize(block_counts), "key", "inner"
    ).join(candidate_contents, "line")
    tiles = assign_tiles(joined.withColumn("probes", F.lit(True)), "key", "line").drop(
        "key", "length"
    )
    return map_groups(
        tiles,
        "tile",
        partial(_verify_candidates, max_edits),
        "source bigint, target bigint",
        order=["line"],
    )


def _verify_candidates(
    max_edits: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Sequence:
    code_points = [
        np.frombuffer(content.decode(errors="replace").encode("utf-32-le"), "<u4")
        for content in batch["content"].cast(pa.large_binary()).to_pylist()
    ]
    histograms = np.array(
        [
            np.bincount(line % _LETTER_BINS, minlength=_LETTER_BINS)
            for line in code_points
        ],
        np.int32,
    )
    is_probe, is_indexed = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("probes", "indexed")
    )

    def find_tile_edges(start: int, end: int) -> Iterator[tuple[int, int]]:
        def are_similar(line: int, others: np.ndarray) -> np.ndarray:
            # An edit changes at most two character counts, so this vectorised check prunes nearly all pairs.
            similar = (
                np.abs(histograms[start + others] - histograms[start + line]).sum(
                    axis=1
                )
                <= 2 * max_edits
            )
            for i in np.flatnonzero(similar):
                similar[i] = within_edit_distance(
                    code_points[start + line], code_points[start + others[i]], max_edits
                )
            return similar

        indexed_lines = np.flatnonzero(is_indexed[start:end])
        candidates = (
            (line, indexed_lines) for line in np.flatnonzero(is_probe[start:end])
        )
        return (
            (start + a, start + b)
            for a, b in spanning_edges(np.arange(end - start), candidates, are_similar)
        )

    edges = np.array(
        [edge for tile in pairwise(bounds) for edge in find_tile_edges(*tile)], np.int64
    ).reshape(-1, 2)
    return [batch["line"].take(side) for side in edges.T]
