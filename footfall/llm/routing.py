"""Learned space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A classifier is then trained
to predict which partitions contain the nearest neighbours of any vector.
"""

import math
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import group_indices
from footfall.llm.learning import fit_softmax, predict_softmax, softmax

GRAPH_DEGREE = 15
ROWS_PER_BATCH = 512
NUM_ITERATIONS = 12


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalized vectors to partitions."""

    weights: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.weights) - 1

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return predict_softmax(normalize_vectors(vectors), self.weights)


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Partition the sample's k-NN graph and fit a router to each vector's distribution of neighbours over partitions."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)))
    unit_vectors = normalize_vectors(sample).astype(np.float32)
    graph = build_knn_graph(unit_vectors)
    seeds = unit_vectors[:: len(unit_vectors) // num_partitions][:num_partitions]
    one_hot = np.eye(num_partitions, dtype=np.float32)
    assignments = partition_graph(
        graph, one_hot[(unit_vectors @ seeds.T).argmax(axis=1)]
    )
    targets = _average_neighbours(graph, one_hot[assignments])
    return Router(fit_softmax(unit_vectors, targets, steps=80, penalty=0.001))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return one row of indices per unit vector: its own and those of its `GRAPH_DEGREE` nearest neighbours."""
    k = min(GRAPH_DEGREE, len(unit_vectors) - 1)
    batches = (
        unit_vectors[start : start + ROWS_PER_BATCH]
        for start in range(0, len(unit_vectors), ROWS_PER_BATCH)
    )
    return np.vstack(
        [
            np.argpartition(-batch @ unit_vectors.T, k)[:, : k + 1].copy()
            for batch in batches
        ]
    )


def partition_graph(graph: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    """Assign nodes to partitions from initial `memberships`, capping each partition at the mean size rounded up.

    Runs label propagation, rescaling the memberships to give all partitions the same mass. Each partition then
    accepts its highest-scoring candidates up to capacity, and the remaining nodes are retried in the next round.
    """
    num_nodes, num_partitions = memberships.shape
    # One neighbour's vote must outweigh all partitions with no votes, or the memberships would become uniform.
    inverse_temperature = graph.shape[1] * math.log(num_partitions)
    for _ in range(NUM_ITERATIONS):
        memberships = (
            softmax(inverse_temperature * _average_neighbours(graph, memberships))
            + 1e-30
        )
        for _ in range(4):
            memberships /= memberships.sum(axis=0)
            memberships /= memberships.sum(axis=1, keepdims=True)

    assignments = np.full(num_nodes, -1)
    capacity = np.full(num_partitions, math.ceil(num_nodes / num_partitions))
    while len(pending := np.flatnonzero(assignments < 0)):
        for partition, indices in group_indices(
            np.where(capacity > 0, memberships[pending], -1).argmax(axis=1)
        ):
            accepted = pending[indices][
                np.argsort(-memberships[pending[indices], partition], kind="stable")[
                    : capacity[partition]
                ]
            ]
            assignments[accepted] = partition
            capacity[partition] -= len(accepted)
    return assignments


def _average_neighbours(graph: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sum(values[column] for column in graph.T) / graph.shape[1]
