"""Near-duplicate document detection using an inverted index over MinHash signature coordinates.

Two signatures match at each coordinate with probability equal to the documents' Jaccard similarity. Each document
is added to one posting list per (coordinate, value) pair. Two documents become a candidate pair if they collide in
a minimum number of lists, chosen so that a similar pair reaches it with very high probability.

Prefix filtering limits the work. With posting lists ordered by length, a candidate pair must collide within the
*prefix* (the shortest lists) of both documents, so only those lists are merged. Collisions in the longer lists are
counted directly from the signatures. Candidates are then verified against their full shingle sets.

Large clusters stay cheap. Documents with identical shingle sets are indexed once. Each document is then compared with
its *leader*, the most typical document in its lists, which connects most of a cluster. Only documents that are still
in different components are compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.buffers import (
    GOLDEN_RATIO_64,
    RaggedArray,
    TextBuffer,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from strongroom.llm.corpus import (
    join_materialized,
    keeps_only_its_result,
    select_texts_with_id,
    deduplicate_by_id,
    exclude_ids,
)
from strongroom.llm.tasks import map_groups, map_texts
from strongroom.llm.tiles import assign_tiles, spanning_edges
from strongroom.operators.graphs import connected_components
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.operators.joins import skew_join
from strongroom.sources.parquet import WriteResult
from strongroom.sources.scratch import materialize

BLOCK_DOCUMENTS = 2000
BLOCK_SHINGLES = 500_000
"""Approximate document and shingle limits for one side of a tile. Whichever is reached first applies."""


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Attributes:
        words: number of words per shingle.
        threshold: minimum Jaccard similarity of the shingle sets, interpreted as an exact decimal.
        coordinates: signature length. Longer signatures produce fewer candidates but more postings.
        miss_rate: maximum false negative rate for a pair at the threshold. The rate is lower for more similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-8

    @property
    def least_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        p, n = self.threshold, self.coordinates
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_rate for probability in binomial_cdf), 1
        )


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. A text shorter than the shingle size
    yields a single shingle. A null text or one without words has no shingles and matches no other document.
    Each connected component of similar documents is identified by its smallest ``doc_id``, which is the document kept.
    Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored. Empty
    input returns an empty result.
    """
    return _mark_near_duplicates(
        select_texts_with_id(deduplicate_by_id(docs)), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicates` and rows with a null ``doc_id``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        materialize(
            _mark_near_duplicates(select_texts_with_id(docs), similarity)
            .filter("NOT kept")
            .select("doc_id")
        ),
    )


def compute_minhash_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set ``fingerprint`` and the MinHash ``signature`` of each text."""
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
    )
    return map_texts(texts, partial(_sketch_batch, similarity), schema)


def count_signature_collisions(left_col: str, right_col: str) -> Column:
    """Count the coordinates at which two signatures match."""
    return F.expr(
        f"size(filter(zip_with({left_col}, {right_col}, (x, y) -> x = y), same -> same))"
    )


def shingle_sets(strings: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words."""
    texts = TextBuffer.of(pc.ascii_lower(strings))
    words = texts.hashes(*texts.words())
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    # Zero-pad each text so that texts shorter than one shingle need no special handling.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size), 0)
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:])
    shingles = RaggedArray(
        hashes[
            concat_ranges(
                words.offsets[:-1] + shingle_size * np.arange(len(words)), counts
            )
        ],
        sizes_to_offsets(counts),
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.offsets] = True
    return RaggedArray(
        shingles.values[is_new[:-1]], sizes_to_offsets(is_new)[shingles.offsets]
    )


@keeps_only_its_result
def _mark_near_duplicates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketches = materialize(compute_minhash_sketches(texts, similarity)).read()
    distinct_sets = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    distinct_sets = materialize(distinct_sets).read()

    indexed_docs = _with_prefixes(distinct_sets, similarity.least_collisions)
    leader_edges = _verify_candidates(
        _leader_candidates(indexed_docs, similarity.least_collisions), texts, similarity
    )
    components = _compute_components(leader_edges.read())
    remaining_edges = _verify_candidates(
        _remaining_candidates(indexed_docs, components, similarity.least_collisions),
        texts,
        similarity,
    )
    if remaining_edges.row_count:
        components = _compute_components(
            leader_edges.read().union(remaining_edges.read())
        )

    component_lookup = distinct_sets.join(components, "doc_id", "left")
    component_lookup = materialize(
        component_lookup.selectExpr(
            "fingerprint", "coalesce(component, doc_id) AS component"
        )
    ).read()
    return skew_join(
        sketches.drop("signature"), component_lookup, "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def _sketch_batch(similarity: Similarity, batch: pa.RecordBatch) -> Sequence:
    shingles = shingle_sets(batch["text"], similarity.words)
    nonempty_rows = np.flatnonzero(shingles.sizes)
    signatures = np.zeros((len(shingles), similarity.coordinates), np.uint64)
    for coordinate, multiplier in enumerate(
        mix64(np.arange(1, similarity.coordinates + 1, dtype=np.uint64)) | 1
    ):
        signatures[nonempty_rows, coordinate] = np.minimum.reduceat(
            shingles.values * multiplier, shingles.offsets[nonempty_rows]
        )
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))
    ]
    offsets = np.arange(len(shingles) + 1) * similarity.coordinates
    return (
        batch["doc_id"],
        shingles.sizes,
        fingerprints,
        pa.ListArray.from_arrays(offsets, signatures.view(np.int64).ravel()),
    )


def _with_prefixes(sketches: DataFrame, least_collisions: int) -> DataFrame:
    """Keep documents that share enough coordinates to be candidates, and add ``prefix`` and ``typicality``.

    ``prefix`` holds the coordinates of the document's shortest shared posting lists, shortest first. ``typicality``
    increases with the lengths of all its lists, so an original scores higher than any of its many near duplicates.
    """
    postings = sketches.selectExpr(
        "doc_id", "posexplode(signature) AS (coordinate, value)"
    )
    postings = postings.selectExpr(
        "doc_id", "coordinate", "xxhash64(coordinate, value) AS list"
    )
    list_lengths = materialize(
        postings.groupBy("list").count().filter("count > 1")
    ).read()
    shared_lists = skew_join(postings, list_lengths, "list", "inner").groupBy("doc_id")
    shared_lists = shared_lists.agg(
        F.expr(
            "sort_array(collect_list(struct(count, coordinate))).coordinate AS coordinates"
        ),
        F.expr("sum(CAST(1000 * ln(count) AS bigint)) AS typicality"),
    )
    prefixes = shared_lists.filter(
        F.size("coordinates") >= least_collisions
    ).selectExpr(
        "doc_id",
        "typicality",
        f"slice(coordinates, 1, size(coordinates) - {least_collisions - 1}) AS prefix",
    )
    return materialize(sketches.drop("fingerprint").join(prefixes, "doc_id")).read()


def _prefix_postings(indexed_docs: DataFrame) -> DataFrame:
    postings = indexed_docs.selectExpr("*", "posexplode(prefix) AS (rank, coordinate)")
    return postings.withColumn(
        "list", F.expr("xxhash64(coordinate, signature[coordinate])")
    )


def _leader_candidates(indexed_docs: DataFrame, least_collisions: int) -> DataFrame:
    """Pair each document with its leader in a two-row tile if their signatures have enough collisions."""
    postings = _prefix_postings(indexed_docs).select("doc_id", "typicality", "list")
    leaders = materialize(
        postings.groupBy("list").agg(
            F.expr("max(struct(typicality, doc_id)) AS leader")
        )
    )
    with_leaders = join_materialized(
        postings.drop("typicality"), leaders, "list", "inner"
    )
    pairs = (
        with_leaders.groupBy("doc_id")
        .agg(F.expr("max(leader).doc_id AS leader"))
        .filter("doc_id <> leader")
    )
    # The right side of each join is a plain scan, so AQE can split partitions skewed by a very common leader.
    with_signatures = pairs.join(indexed_docs.select("doc_id", "signature"), "doc_id")
    with_signatures = with_signatures.join(
        indexed_docs.selectExpr("doc_id AS leader", "signature AS leading"), "leader"
    )
    # The first row's bitmap marks the second row as its partner.
    stack_expr = "stack(2, least(doc_id, leader), X'40', greatest(doc_id, leader), X'') AS (id, partners)"
    candidates = with_signatures.filter(
        count_signature_collisions("signature", "leading") >= least_collisions
    )
    tiles = candidates.selectExpr("doc_id AS tile", stack_expr)
    return tiles.selectExpr("tile", "id AS doc_id", "id AS component", "partners")


def _remaining_candidates(
    indexed_docs: DataFrame, components: DataFrame, least_collisions: int
) -> DataFrame:
    """Find all cross-component candidate pairs. Each posting list's largest component is on the index side only."""
    labelled = indexed_docs.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    postings = _prefix_postings(materialize(labelled).read())
    component_loads = postings.groupBy("list", "component").agg(
        F.expr(
            f"sum(greatest(1 / {BLOCK_DOCUMENTS}, n_shingles / {BLOCK_SHINGLES})) AS load"
        )
    )
    tile_grids = component_loads.groupBy("list").agg(
        F.expr("max_by(component, struct(load, component)) AS largest"),
        F.expr("ceil(sum(load) - max(load)) AS probe_blocks"),
        F.expr("ceil(sum(load)) AS index_blocks"),
    )
    members = join_materialized(
        postings, materialize(tile_grids.filter("probe_blocks > 0")), "list", "inner"
    ).selectExpr(
        "list",
        "doc_id",
        "component",
        "signature",
        "slice(prefix, 1, rank) AS earlier",
        "component <> largest AS outsider",
        "component <> largest AS probes",
        "true AS indexed",
        "probe_blocks",
        "index_blocks",
    )
    schema = "tile bigint, doc_id bigint, component bigint, partners binary"
    count_collisions = partial(_count_collisions, least_collisions)
    return map_groups(
        assign_tiles(members, "list", "doc_id"),
        "tile",
        count_collisions,
        schema,
        order=["doc_id"],
    )


def _count_collisions(
    least_collisions: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Sequence:
    """Find the candidate pairs in each tile. A pair is evaluated only in its shortest shared posting list."""
    ids, components, is_outside_largest, is_probe, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "component", "outsider", "probes", "indexed")
    )
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    earlier_coords = _to_ragged_array(batch["earlier"])
    rows, partners = [], []
    for start, end in pairwise(bounds):
        index_rows, is_candidate = start + np.flatnonzero(
            is_indexed[start:end]
        ), np.zeros((end - start, end - start), bool)
        for row in start + np.flatnonzero(is_probe[start:end]):
            other_rows = index_rows[
                (components[index_rows] != components[row])
                & (~is_outside_largest[index_rows] | (index_rows > row))
            ]
            collided_earlier = (
                signatures[other_rows[:, None], earlier_coords[row]]
                == signatures[row, earlier_coords[row]]
            ).any(axis=1)
            if len(other_rows := other_rows[~collided_earlier]):
                counts = (signatures[other_rows] == signatures[row]).sum(axis=1)
                is_candidate[row - start, other_rows - start] = (
                    counts >= least_collisions
                )
        candidate_rows = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )
        rows.extend(start + candidate_rows)
        partners.extend(
            np.packbits(is_candidate[row, candidate_rows]).tobytes().rstrip(b"\0")
            for row in candidate_rows
        )
    rows = np.array(rows, np.int64)
    return batch["tile"].take(rows), ids[rows], components[rows], partners


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> WriteResult:
    """Verify candidates on their full shingle sets and write (``source``, ``target``) edges that span the matches.

    Each candidate row has ``tile``, ``doc_id``, ``component`` and ``partners``, a bitmap over the tile's rows in ID
    order. A pair therefore costs one bit, and a text is shuffled once per tile regardless of its number of partners.
    """
    candidates = materialize(candidates).read()
    with_texts = candidates.join(
        prefilter_stored_rows(texts, candidates, "doc_id"), "doc_id"
    )
    link_similar = partial(_link_similar, similarity)
    return materialize(
        map_groups(
            with_texts,
            "tile",
            link_similar,
            "source bigint, target bigint",
            order=["doc_id"],
        )
    )


def _link_similar(
    similarity: Similarity, batch: pa.RecordBatch, bounds: np.ndarray
) -> Sequence:
    ids = batch["doc_id"].to_numpy()
    components = batch["component"].to_numpy()
    partners = TextBuffer.of(batch["partners"])
    shingle_hashes = shingle_sets(batch["text"], similarity.words)
    encoded = pa.array(shingle_hashes.values).dictionary_encode()
    shingle_ids = RaggedArray(encoded.indices.to_numpy(), shingle_hashes.offsets)
    sizes = shingle_hashes.sizes
    shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
    threshold = Fraction(str(similarity.threshold))

    def find_tile_edges(start: int, end: int) -> Iterator[tuple[int, int]]:
        def are_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
            row, other_rows = start + row, start + other_rows
            shingle_mask[shingle_ids[row]] = 1
            matches = shingle_mask.take(
                np.concatenate([shingle_ids[other] for other in other_rows])
            )
            shingle_mask[shingle_ids[row]] = 0
            intersection_sizes = np.add.reduceat(
                matches, sizes_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
            ).astype(object)
            return (
                intersection_sizes * threshold.denominator
                >= (sizes[row] + sizes[other_rows] - intersection_sizes)
                * threshold.numerator
            )

        candidates = (
            (row - start, np.flatnonzero(np.unpackbits(partners[row])))
            for row in range(start, end)
        )
        return (
            (start + a, start + b)
            for a, b in spanning_edges(components[start:end], candidates, are_similar)
        )

    pairs = np.array(
        [pair for tile in pairwise(bounds) for pair in find_tile_edges(*tile)], np.int64
    ).reshape(-1, 2)
    return list(ids[pairs.T])


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges).selectExpr("node AS doc_id", "component")
    ).read()


def _to_ragged_array(lists: pa.ListArray) -> RaggedArray:
    return RaggedArray(lists.values.to_numpy(), lists.offsets.to_numpy())
