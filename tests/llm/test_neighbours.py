import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.learning import softmax
from footfall.llm.neighbours import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
)
from footfall.llm.queries import read_table, similar_vectors
from footfall.llm.routing import (
    partition_graph,
    normalize_vectors,
    fit_router,
    build_knn_graph,
)
from tests.llm.corpus import with_extra_columns

VECTORS = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 12))[np.arange(count) % 16] + 0.3 * rng.normal(
        size=(count, 12)
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> set[tuple]:
    neighbours = set()
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], vectors[vec_id]))[-1]
            for vec_id in candidate_ids
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours |= {
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        }
    return neighbours


def test_partitions_are_balanced_and_preserve_most_edges():
    unit_vectors = normalize_vectors(make_clustered_vectors(800))
    graph = build_knn_graph(unit_vectors)
    partition_ids = partition_graph(graph, softmax(unit_vectors @ unit_vectors[:8].T))
    assert np.bincount(partition_ids).tolist() == [100] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_unclustered_vectors_are_partitioned_by_knn_graph():
    unit_vectors = normalize_vectors(np.random.default_rng(0).normal(size=(4096, 64)))
    partition_ids = (
        fit_router(unit_vectors, 64).probabilities(unit_vectors).argmax(axis=1)
    )
    assert (
        partition_ids[build_knn_graph(unit_vectors)] == partition_ids[:, None]
    ).mean() > 0.2 and np.bincount(partition_ids).max() < 128


def test_recall_against_brute_force(spark, shop):
    vectors = {
        row.vec_id: row.embedding
        for row in read_table(spark, shop, "embeddings").collect()
    }
    exact = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(
            vectors, list(vectors)[::20], 20
        )
    }
    approximate = similar_vectors(spark, shop).collect()
    recall = len(
        exact & {(row.query_id, row.vec_id, row.score) for row in approximate}
    ) / len(exact)
    assert (
        len(approximate) == len(exact)
        and recall >= 0.95
        and recall == pytest.approx(approximate[0].recall)
    )


def test_clustered_vectors_need_few_probes(spark):
    vectors = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(2000).tolist())), VECTORS
    )
    index = build_index(vectors, partitions=16, sample_size=1024)
    assert index.sizes.sum() == 2000
    assert recall_by_probes(index, vectors, k=10)[2] > 0.95


def test_tiled_search_with_duplicate_vectors_matches_brute_force(spark):
    points = make_clustered_vectors(300)
    points[::3] = points[0]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS)
    neighbours = search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") < 40),
        k=7,
        probes=4,
        tile_rows=25,
    )
    assert set(map(tuple, neighbours.collect())) == brute_force_neighbours(
        dict(enumerate(points)), list(range(40)), 7
    )


def test_search_probes_more_partitions_to_reach_k_candidates(spark):
    vectors = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(256).tolist())), VECTORS
    )
    assert (
        search(
            build_index(vectors), vectors.filter(F.col("vec_id") == 0), k=200, probes=1
        ).count()
        == 200
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_embedding_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (12, [5.0, 5.0, 9.0]),
        (12, [4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = with_extra_columns(
        spark.createDataFrame(
            [*enumerate(invalid_embeddings), *valid_embedding_rows], VECTORS
        ),
        "partition",
        "score",
        "rank",
    )
    neighbours = nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") <= 10)
    )
    assert sorted(map(tuple, neighbours.collect())) == [
        (10, 1, 12, 15.0, 1, 1.0),
        (10, 2, 11, -3.0, 1, 1.0),
    ]


def test_handles_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTORS)
    assert nearest_neighbours(build_index(empty_df), empty_df).isEmpty()
