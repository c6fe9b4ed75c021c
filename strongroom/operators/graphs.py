"""Iterative graph algorithms on an edge list with the bigint columns ``source`` and ``target``.

Intermediate results are materialized in the shared scratch directory, so losing an executor costs at most a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal
from strongroom.operators.joins import lookup_join, prepare_skew_join, skew_join
from strongroom.sources.scratch import materialize

BATCHES_PER_CHUNK = 200
"""Number of Arrow batches of edges a task holds in memory: two million edges at Spark's default batch size."""

TARGETS_PER_ROW = 1000
"""Approximate number of targets stored in each row of a node's adjacency list."""

ITERATIONS_PER_WRITE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node id) and ``size`` for each node with an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the lowest-ranked nearby node
    under a new pseudo-random order. Each step removes a constant fraction of the nodes in expectation, so
    even a long chain needs only a logarithmic number of steps on a shrinking graph.
    """
    remaining = materialize(_normalise_edges(edges))
    label_maps = []
    while remaining.row_count or not label_maps:
        current_edges = remaining.read()
        label_map = materialize(
            _assign_local_labels(current_edges, seed=len(label_maps))
        ).read()
        label_maps.append(label_map)
        contracted = lookup_join(
            lookup_join(current_edges, "source", label_map, "one"),
            "target",
            label_map,
            "other",
            current_edges,
        )
        remaining = materialize(
            _normalise_edges(contracted.selectExpr("one AS source", "other AS target"))
        )

    labels = label_maps.pop()
    while label_maps:
        resolved = lookup_join(label_maps.pop(), "label", labels, "final")
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, label) AS label")
        ).read()
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "label", "inner").drop("label")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return undirected.filter("source <> target").distinct()


def _assign_local_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label``: the lowest-ranked node it is connected to within any single chunk of edges.

    Nodes are ranked by a hash seeded with ``seed``. Direct neighbours are always considered regardless of chunking,
    and labels propagate further as the graph shrinks.
    """

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            ids, ranks = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            ).reshape(2, -1)
            _, first_indices, endpoints = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = ids[first_indices]
            parents = np.arange(len(first_indices))
            endpoints = endpoints.reshape(2, -1)
            # Union-find: link each tree to its lowest-ranked neighbour and compress paths, until no edge spans two trees.
            while endpoints.size:
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                endpoints = parents[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([nodes, nodes[parents]], names=["node", "label"])

    ranked = edges.selectExpr(
        "source",
        "target",
        f"xxhash64({seed}, source) AS a",
        f"xxhash64({seed}, target) AS b",
    )
    candidate_labels = ranked.mapInArrow(label_chunks, "node bigint, label bigint")
    return candidate_labels.groupBy("node").agg(
        F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def page_rank(
    edges: DataFrame, iterations: int, spare_node: int, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``out_degree`` and ``score`` after a fixed number of PageRank iterations on distinct edges.

    Dangling nodes distribute their scores across all nodes. They are lumped into one virtual node with an edge
    to every node (Ipsen and Selee, 2007), so an iteration needs no global sum and several can run as one query.
    Scores are always shuffled, since broadcasting would send all of them through the driver on every iteration.

    Args:
        spare_node: an unused node id to assign to the virtual node.
    """
    edges = materialize(edges.distinct()).read()
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, 1 AS out), struct(target AS node, 0 AS out)))"
    )
    degrees = endpoints.groupBy("node").agg(F.sum("out").alias("out_degree"))
    degrees_result = materialize(degrees, lumped=F.expr("count_if(out_degree = 0)"))
    nodes = degrees_result.read()
    node_count = max(degrees_result.row_count, 1)

    edges = edges.selectExpr("source AS node", "target").union(
        nodes.selectExpr(f"{spare_node}L", "node")
    )
    adjacency = materialize(
        _build_adjacency_lists(edges, nodes, spare_node, node_count)
    ).read()
    join_incoming_scores = prepare_skew_join(
        adjacency, nodes, "node", "left", keys_like=edges, broadcast=False
    )
    multiplicity = f"IF(node = {spare_node}, {degrees_result.metrics['lumped']}, 1)"

    # A node's score is the sum of its incoming contributions plus a base score that is the same for all nodes.
    incoming_scores = nodes.selectExpr("node", "0D AS received").limit(0)
    base_score = sql_literal(1 / node_count)
    for iteration in range(1, iterations + 1):
        contributions = join_incoming_scores(incoming_scores).selectExpr(
            f"explode({'targets' if iteration == iterations else 'lumped_targets'}) AS node",
            f"{sql_literal(damping)} * (coalesce(received, 0) + {base_score} * {multiplicity}) / out_degree AS share",
        )
        incoming_scores = contributions.groupBy("node").agg(
            F.expr("sum(share) AS received")
        )
        base_score = sql_literal((1 - damping) / node_count)
        if iteration % ITERATIONS_PER_WRITE == 0:
            incoming_scores = materialize(incoming_scores).read()
    ranked = nodes.join(incoming_scores.hint("merge"), "node", "left")
    return ranked.selectExpr(
        "node", "out_degree", f"coalesce(received, 0) + {base_score} AS score"
    )


def _build_adjacency_lists(
    edges: DataFrame, out_degrees: DataFrame, virtual_node: int, node_count: int
) -> DataFrame:
    """Return ``node``, ``out_degree``, ``targets`` and ``lumped_targets``, splitting high-degree nodes across rows."""
    with_degrees = lookup_join(
        lookup_join(edges, "target", out_degrees, "onward"),
        "node",
        out_degrees,
        "out_degree",
        edges,
    )
    salt = F.expr(
        f"pmod(xxhash64(target), out_degree div {TARGETS_PER_ROW} + 1) AS piece"
    )
    return (
        with_degrees.withColumn(
            "out_degree", F.coalesce("out_degree", F.lit(node_count))
        )
        .groupBy("node", "out_degree", salt)
        .agg(
            F.expr("collect_list(target) AS targets"),
            F.expr(
                f"collect_list(IF(onward = 0, {virtual_node}, target)) AS lumped_targets"
            ),
        )
        .drop("piece")
    )
