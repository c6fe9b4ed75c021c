"""Exact substring deduplication for a corpus, using run-length Burrows-Wheeler indexes.

A *window* is a substring of ``min_bytes`` bytes within a document. If a window also occurs at another position, all of
its bytes are removed. The corpus is too large for one index, so it is sharded by content. Each window has an *anchor*,
the substring at its minimizer (Roberts et al., 2004), and adjacent windows with the same anchor form a *segment*.
Identical windows have identical anchors, so sharding by anchor never misses a match.

A segment with a unique anchor cannot match anything, so only its hashes are shuffled. Duplicate segments are counted
and indexed at most once. The remaining distinct segments, or *variants*, are highly repetitive, which suits the index:
each shard builds one, streams its matching statistics and marks the long matches. An anchor with too many variants for
one task is split by resharding its segments with longer anchors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.buffers import PREFIX_BYTE_MASKS, GOLDEN_RATIO_64, TextBuffer, mix64
from strongroom.llm.corpus import (
    keeps_only_its_result,
    select_texts_with_id,
    deduplicate_by_id,
    attach_findings,
)
from strongroom.llm.run_index import RunIndex
from strongroom.llm.spans import let
from strongroom.llm.tasks import PORTION_BYTES, map_groups, map_texts
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.operators.joins import skew_join
from strongroom.operators.sets import union_all
from strongroom.sources.parquet import WriteResult
from strongroom.sources.scratch import materialize

SHARD_BYTES = 1 << 20
"""Maximum bytes of one anchor's variants per index. Building an index takes about 70 times its input size in memory."""


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for each document.

    See :func:`repeated_spans` for what is removed. ``kept`` is binary because a span may end inside a character. Null
    text is treated as empty. Rows are deduplicated by ``doc_id``, rows with a null id are dropped, other columns are
    ignored, and empty input returns an empty result.
    """
    texts = select_texts_with_id(deduplicate_by_id(docs))
    spans_by_doc = (
        _find_repeated_spans(texts, min_bytes)
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(start, end)))"))
    )
    annotated, spans = attach_findings(texts, spans_by_doc, numbers_each=2)
    slice_lambda = "(low, high) -> CAST(substring(utf8, low + 1, high - low) AS string)"
    parts_expr = f"zip_with(concat(array(0), {spans}.end), concat({spans}.start, array(length(utf8))), {slice_lambda})"
    kept_expr = let(
        f"CAST(array_join({parts_expr}, '') AS binary)", utf8="CAST(text AS binary)"
    )
    return annotated.selectExpr(
        "doc_id",
        "CAST(octet_length(text) AS bigint) AS n_bytes",
        f"{spans} AS spans",
        f"{kept_expr} AS kept",
    )


def repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the maximal UTF-8 byte ranges covered by repeated windows.

    A window is repeated if it occurs at any other position, including an overlapping one in the same document. Every
    occurrence is marked, so no tie-breaking is needed. Texts are never truncated, and windows never span documents.
    """
    return _find_repeated_spans(
        select_texts_with_id(deduplicate_by_id(docs)), min_bytes
    )


@keeps_only_its_result
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError(f"min_bytes must be positive, not {window}")
    span_dfs = []
    excerpts = _split_into_excerpts(texts, window)
    # The last anchor is the whole window, so segments sharing it are identical and none need resharding.
    for anchor in sorted({max(window // 3, 1), max(window * 4 // 5, 1), window}):
        duplicate_spans, variants = _shard_segments(excerpts, texts, window, anchor)
        shards = variants.read().filter("NOT crowded").drop("crowded")
        matched_spans = map_groups(
            shards,
            "anchor",
            partial(_find_long_matches, window),
            "doc_id bigint, start int, end int",
        )
        span_dfs += [duplicate_spans, matched_spans]
        if not variants.metrics["crowded"]:
            break
        excerpts = variants.read().filter("crowded").select("doc_id", "start", "bytes")
    return _merge_spans(union_all(span_dfs))


def _split_into_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping excerpts (``doc_id``, ``start``, ``bytes``) so each window is in exactly one."""
    excerpt_expr = f"struct(start, substring(utf8, start + 1, {PORTION_BYTES + window - 1}) AS bytes)"
    excerpts_expr = f"transform(sequence(0, length(utf8) - {window}, {PORTION_BYTES}), start -> {excerpt_expr})"
    eligible_texts = texts.filter(F.octet_length("text") >= window)
    return eligible_texts.selectExpr(
        "doc_id",
        f"inline({let(excerpts_expr, utf8='CAST(text AS binary)')}) AS (start, bytes)",
    )


def _shard_segments(
    excerpts: DataFrame, texts: DataFrame, window: int, anchor: int
) -> tuple[DataFrame, WriteResult]:
    """Return the spans of duplicate segments and the bytes of the variants that need indexing."""
    schema = (
        "anchor bigint, content bigint, doc_id bigint, start int, size int, weight int"
    )
    segments = materialize(
        map_texts(
            excerpts, partial(_split_into_segments, window, anchor), schema, "bytes"
        )
    ).read()
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .select("anchor")
    )
    segments = skew_join(
        segments, materialize(shared_anchors).read(), "anchor", "inner"
    )
    segments = materialize(
        segments.withColumn("content", F.struct("anchor", "content")).drop("anchor")
    ).read()

    variants = segments.groupBy("content").agg(
        F.expr("min(struct(doc_id, start, size, weight)) AS first"),
        F.expr("count(*) AS copies"),
    )
    variants = materialize(
        variants.select("content", "content.anchor", "first.*", "copies")
    ).read()
    duplicates = skew_join(
        segments, variants.filter("copies > 1").select("content"), "content", "inner"
    )

    unresolved_anchors = variants.groupBy("anchor").agg(
        F.expr("sum(weight) > 1 AND min(copies) = 1 AS undecided"),
        F.expr(f"sum(size) > {SHARD_BYTES} AND count(*) > 1 AS crowded"),
    )
    unresolved_anchors = materialize(
        unresolved_anchors.filter("undecided").drop("undecided")
    ).read()
    candidates = skew_join(
        variants.select("anchor", "doc_id", "start", "size"),
        unresolved_anchors,
        "anchor",
        "inner",
    )
    return duplicates.selectExpr(
        "doc_id", "start", "start + size AS end"
    ), _with_segment_bytes(candidates, texts)


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> WriteResult:
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.expr("collect_list(struct(anchor, crowded, start, size)) AS wanted")
    )
    segments_by_doc = materialize(segments_by_doc).read()
    annotated, ranges = attach_findings(
        prefilter_stored_rows(texts, segments_by_doc, "doc_id"),
        segments_by_doc,
        numbers_each=4,
    )
    slices_expr = f"transform({ranges}, it -> struct(it.anchor, it.crowded, it.start, substring(utf8, it.start + 1, it.size)))"
    inline_expr = f"inline({let(slices_expr, utf8='CAST(text AS binary)')}) AS (anchor, crowded, start, bytes)"
    return materialize(
        annotated.selectExpr("doc_id", inline_expr), crowded=F.count_if("crowded")
    )


def _split_into_segments(window: int, anchor: int, batch: pa.RecordBatch) -> Sequence:
    """Split excerpts into segments. ``weight`` is 2 if a segment repeats its anchor and may match itself."""
    texts = TextBuffer.of(batch["bytes"])
    num_candidates = window - anchor + 1
    last_window_starts = texts.offsets[1:] - window
    minimizers = _minimizers(texts, min(anchor, 8), num_candidates)
    is_segment_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_segment_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_segment_start)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts <= last_window_starts[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]

    hasher = _RangeHasher(texts.values)
    anchors = hasher(minimizers[starts].astype(np.int64), anchor)
    # In periodic text the minimizer keeps changing position while its content stays the same. Merge these segments.
    block = (starts - texts.offsets[rows]) // num_candidates
    is_continuation = (
        (anchors[1:] == anchors[:-1])
        & (rows[1:] == rows[:-1])
        & (block[1:] == block[:-1])
    )
    keep_mask = np.append(True, ~is_continuation)
    weights = 1 + np.append(is_continuation, False)
    starts, rows = starts[keep_mask], rows[keep_mask]

    sizes = (
        np.minimum(
            np.append(starts[1:] - 1, len(texts.values)), last_window_starts[rows]
        )
        + window
        - starts
    )
    doc_offsets = batch["start"].to_numpy()[rows] + starts - texts.offsets[rows]
    return (
        anchors[keep_mask],
        hasher(starts, sizes),
        batch["doc_id"].take(rows),
        doc_offsets,
        sizes,
        weights[keep_mask],
    )


def _minimizers(texts: TextBuffer, width: int, num_candidates: int) -> np.ndarray:
    """Return the leftmost position with the lowest ``width``-byte hash in each run of ``num_candidates`` positions."""
    minima = (texts.octets()[:-1] & PREFIX_BYTE_MASKS[width]) * GOLDEN_RATIO_64
    halves = minima.view("<u4").reshape(-1, 2)
    halves[:, 0] = np.arange(len(minima), dtype=np.uint32)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


class _RangeHasher:
    """Computes polynomial hashes of arbitrary buffer ranges from prefix sums built in one pass."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse_powers = _hash_powers(1 << len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        polynomials = (
            self._sums[starts + sizes] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return (mix64(polynomials) + np.asarray(sizes, np.uint64)).view(np.int64)


@lru_cache(maxsize=3)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    )


def _find_long_matches(
    window: int, batch: pa.RecordBatch, _bounds: np.ndarray
) -> Sequence:
    """Build one index over a batch of anchor groups and return the spans of matches of at least ``window`` bytes."""
    index = RunIndex.build(TextBuffer.of(batch["bytes"]))
    is_repeated = np.append(False, index.matching_statistics() >= window)
    starts, ends = np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    rows = np.searchsorted(index.starts, starts, "right") - 1
    shift = batch["start"].to_numpy()[rows] - index.starts[rows]
    return batch["doc_id"].take(rows), starts + shift, ends - 1 + window + shift


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opening",
        F.when(
            F.coalesce(max_previous_end < F.col("start"), F.lit(True)), F.col("start")
        ),
    )
    runs = with_run_starts.select(
        "doc_id", F.max("opening").over(doc_window).alias("start"), "end"
    )
    return runs.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
