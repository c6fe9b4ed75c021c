"""Tests comparing account clusters and PageRank scores with brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from strongroom.operators import graphs
from strongroom.plans.analytics import account_clusters, account_rank
from tests.awkward import generate_edge_case_reports
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_df
from tests.settings import settings

Edges = list[tuple[int, int]]


def reference_components(edges: Edges) -> list[tuple]:
    components = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def reference_pagerank(edges: Edges, iterations: int) -> list[tuple]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in set(edges))
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in set(edges):
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, out_degree[node], scores[node]) for node in nodes]


def get_completed_edges(transaction_type: str | None = None) -> Edges:
    completed_rows = [
        row
        for row in generate_edge_case_reports()
        if row.status == "done" and transaction_type in (None, row.kind)
    ]
    return [
        (row.sender, row.receiver)
        for row in completed_rows
        if len({row.sender, row.receiver} - {None, -1}) == 2
    ]


def test_account_clusters_match_reference_on_edge_cases(spark, awkward):
    assert_same_rows(
        collect_sorted_rows(account_clusters(spark, awkward)),
        reference_components(get_completed_edges("p2p_transfer")),
    )


def test_connected_components_with_small_chunks(spark, either_size, monkeypatch):
    monkeypatch.setattr(graphs, "BATCHES_PER_CHUNK", 2)
    rng = random.Random(1)
    path_nodes = rng.sample(range(300), 300)
    star_edges = [(2**63 - 1, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        (-(2**63), 5000),
        (5000, -(2**63)),
        (6000, 6000),
    ]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "15"}):
        actual_df = graphs.connected_components(
            make_df(spark, edges, source="bigint", target="bigint")
        )
    assert_same_rows(collect_sorted_rows(actual_df), reference_components(edges))


def test_account_rank_matches_reference_on_edge_cases(spark, awkward):
    assert_same_rows(
        collect_sorted_rows(account_rank(spark, awkward)),
        reference_pagerank(get_completed_edges(), 20),
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_hub_and_dangling_nodes(
    spark, as_if_large, monkeypatch, iterations
):
    monkeypatch.setattr(graphs, "TARGETS_PER_ROW", 10)
    rng = random.Random(1)
    edges = [(0, leaf) for leaf in range(1, 100)] + [
        (rng.randrange(40), rng.randrange(120)) for _ in range(200)
    ]
    actual = collect_sorted_rows(
        graphs.page_rank(
            make_df(spark, edges, source="bigint", target="bigint"),
            iterations,
            spare_node=-1,
        )
    )
    assert_same_rows(actual, reference_pagerank(edges, iterations))
    assert sum(score for *_, score in actual) == pytest.approx(1)


def test_page_rank_scores_are_not_broadcast_even_below_size_threshold(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = graphs.materialize

    def record_and_materialize(df, **metrics):
        materialized_dfs.append(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(graphs, "materialize", record_and_materialize)
    edges = [(node, node * node % 31) for node in range(2, 20)]
    ranks_df = graphs.page_rank(
        make_df(spark, edges, source="bigint", target="bigint"), 7, spare_node=-1
    )
    assert_same_rows(collect_sorted_rows(ranks_df), reference_pagerank(edges, 7))
    (contributions_df,) = (df for df in materialized_dfs if "received" in df.columns)
    for scores_df in (contributions_df, ranks_df):
        scores_df.collect()
        assert (
            "Broadcast" not in scores_df._jdf.queryExecution().executedPlan().toString()
        )
