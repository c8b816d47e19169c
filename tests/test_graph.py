"""Tests comparing PageRank with a linear solver and connected components with a pure Python reference."""

import random

import numpy as np
import pytest

from footfall.operators.graph import connected_components, pagerank
from footfall.plans.mining import item_pagerank
from footfall.plans.sql import load_sql
from footfall.session import session_settings
from footfall.workspace import materialize
from tests.builders import collect_rows, count_shuffled_rows, make_df
from tests.compare import run_duckdb_query


def solve_exact_pagerank(edges: list[tuple]) -> dict[str, float]:
    node_index = {
        node: n
        for n, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for node, target, weight in edges:
        weights[node_index[target], node_index[node]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def assert_pagerank_converged(scores: list[tuple], edges: list[tuple]) -> None:
    assert dict(scores) == pytest.approx(solve_exact_pagerank(edges), rel=0.01)
    assert sum(score for _, score in scores) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("hub_degree", [4, 1000], ids=["sharded hub", "whole hub"])
def test_pagerank_handles_hub_dangling_nodes_and_rank_sink(spark, hub_degree):
    hub_edges = [("hub", f"end{n}", n + 1) for n in range(20)]
    chain_edges = [(f"link{n}", f"link{n + 1}", 1) for n in range(12)]
    edges = [
        *hub_edges,
        *chain_edges,
        ("link12", "link11", 500),
        ("", "hub", 1),
        ("end0", "link0", 2),
    ]
    scores_df = pagerank(
        make_df(spark, edges, "node string, target string, weight bigint"),
        hub_degree=hub_degree,
    )
    assert_pagerank_converged(collect_rows(scores_df), edges)


def test_item_pagerank_matches_exact_solution(spark, any_shop):
    transitions = run_duckdb_query(
        any_shop, load_sql("next_item_transitions")
    ).to_pylist()
    edges = [(row["from_item"], row["to_item"], row["n_moves"]) for row in transitions]
    assert_pagerank_converged(collect_rows(item_pagerank(spark, any_shop)), edges)


def test_iteration_shuffles_one_partial_sum_per_target_per_core_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    shuffled_row_counts = []
    n_sources, n_targets = 10 * n_cores, 40
    edges = [
        (f"from{a}", f"to{b}", 1 + a * b % 3)
        for a in range(n_sources)
        for b in range(n_targets)
    ]

    def materialize_spy(df):
        if "mass" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df)[0])
        return materialize(df)

    monkeypatch.setattr("footfall.operators.graph.materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(4 * n_cores)}):
        scores_df = pagerank(
            make_df(spark, edges, "node string, target string, weight bigint")
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(4 * n_cores)
    assert_pagerank_converged(collect_rows(scores_df), edges)
    assert max(shuffled_row_counts) <= n_sources + n_targets * (n_cores + 1)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("star", f"ray{n}") for n in range(30)
    ]
    edges += [tuple(map(str, rng.sample(range(80), 2))) for _ in range(40)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(make_df(spark, edges, "a string, b string"))
    assert collect_rows(components_df) == sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def test_pagerank_raises_when_not_converged(spark):
    edges_df = make_df(
        spark,
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)],
        "node string, target string, weight int",
    )
    with pytest.raises(RuntimeError, match="did not reach"):
        pagerank(edges_df, tolerance=1e-12, most_passes=6)
