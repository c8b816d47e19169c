"""A pairwise conditional random field on any graph, with loopy belief propagation (Sutton and McCallum, 2004)."""

from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import group_indices
from footfall.llm.learning import minimize_adam, softmax

NUM_ITERATIONS = 6


@dataclass(frozen=True)
class Graph:
    """CRF graph: `features` has a column of feature ids per node, `edges` a (source, target, type) column per edge.

    `shares` holds the per-edge weight applied to the message that the source node receives.
    """

    features: np.ndarray
    edges: np.ndarray
    shares: np.ndarray | float = 1.0


@dataclass(frozen=True)
class Potentials:
    """Log-potentials: `nodes` is indexed by (feature, label), `edges` by (edge type, source label, target label)."""

    nodes: np.ndarray
    edges: np.ndarray


def propagate_beliefs(
    graph: Graph, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Run `NUM_ITERATIONS` rounds of synchronous sum-product message passing.

    Returns the node marginals and each edge's cavity distributions: its endpoint beliefs without its own message.
    """
    node_scores = sum(
        potentials.nodes.take(features, axis=0) for features in graph.features
    )
    endpoints = graph.edges[:2]
    factors = np.exp(potentials.edges)
    edges_by_type = list(group_indices(graph.edges[2]))
    connected_nodes, belief_indices = np.unique(endpoints, return_inverse=True)
    beliefs, messages = node_scores[connected_nodes], np.zeros(
        (*endpoints.shape, node_scores.shape[1])
    )

    def compute_cavity_distributions() -> np.ndarray:
        return np.stack(
            [softmax(beliefs[belief_indices[side]] - messages[side]) for side in (0, 1)]
        )

    for _ in range(NUM_ITERATIONS):
        source_probs, target_probs = compute_cavity_distributions()
        for edge_type, edge_indices in edges_by_type:
            messages[0, edge_indices] = np.log(
                target_probs[edge_indices] @ factors[edge_type].T
            )
            messages[1, edge_indices] = np.log(
                source_probs[edge_indices] @ factors[edge_type]
            )
        messages[0] *= np.reshape(graph.shares, (-1, 1))
        message_sums = (
            np.bincount(belief_indices.ravel(), label_messages.ravel())
            for label_messages in np.moveaxis(messages, 2, 0)
        )
        beliefs = node_scores[connected_nodes] + np.column_stack(list(message_sums))
    node_scores[connected_nodes] = beliefs
    return softmax(node_scores), compute_cavity_distributions()


def fit(
    graph: Graph,
    labels: np.ndarray,
    potentials: Potentials,
    steps: int = 60,
    l2_penalty: float = 0.05,
) -> None:
    """Fit `potentials` in place by maximising the L2-regularised likelihood, approximating marginals with beliefs."""
    one_hot_labels = np.eye(potentials.nodes.shape[1])[labels]
    sources, targets, edge_types = graph.edges
    observed = np.zeros_like(potentials.edges)
    np.add.at(observed, (edge_types, labels[sources], labels[targets]), 1)

    def compute_gradients() -> list[np.ndarray]:
        marginals, (source_probs, target_probs) = propagate_beliefs(graph, potentials)
        errors = np.tile((marginals - one_hot_labels).T, len(graph.features))
        node_gradients = [
            np.bincount(graph.features.ravel(), error, len(potentials.nodes))
            for error in errors
        ]
        expected = np.zeros_like(observed)
        for edge_type, edge_indices in group_indices(edge_types):
            factor = np.exp(potentials.edges[edge_type])
            normalisers = (
                source_probs[edge_indices] @ factor * target_probs[edge_indices]
            ).sum(axis=1, keepdims=True)
            expected[edge_type] = factor * (
                (source_probs[edge_indices] / normalisers).T
                @ target_probs[edge_indices]
            )
        return [
            np.column_stack(node_gradients) + l2_penalty * potentials.nodes,
            expected - observed + l2_penalty * potentials.edges,
        ]

    minimize_adam(
        [potentials.nodes, potentials.edges], compute_gradients, steps, rate=0.4
    )
