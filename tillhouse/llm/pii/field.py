"""Conditional random field (CRF) with inference by sum-product loopy belief propagation.

See Sutton and McCallum, "Collective segmentation and labeling of distant entities in information
extraction".
"""

from typing import NamedTuple

import numpy as np

# A fixed iteration count keeps a document's labels independent of the others in its batch.
_MESSAGE_PASSING_ITERATIONS = 8
_DAMPING = 0.25
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.8
_L2_PENALTY = 0.05


class Graph(NamedTuple):
    """CRF graph with one row of feature IDs per node and one ``(src, dst, kind)`` row per edge."""

    features: np.ndarray
    edges: np.ndarray


class Potentials(NamedTuple):
    """Log-potentials: ``unary[label, feature]`` and ``pairwise[kind, src_label, dst_label]``."""

    unary: np.ndarray
    pairwise: np.ndarray


def compute_marginals(potentials: Potentials, graph: Graph) -> np.ndarray:
    """Return the marginal probability of each label (rows) at each node (columns)."""
    return _pass_messages(potentials, graph)[0]


def train(graph: Graph, labels: np.ndarray, initial: Potentials) -> Potentials:
    """Maximize the label likelihood with RMSProp, using belief propagation for the expectations."""
    potentials = Potentials(*map(np.copy, initial))
    num_labels, num_features = potentials.unary.shape
    src, dst, kinds = graph.edges.T
    one_hot_labels = np.eye(num_labels)[:, labels]
    edge_counts = np.zeros_like(potentials.pairwise)
    np.add.at(edge_counts, (kinds, labels[src], labels[dst]), 1)

    squared_grads = [np.full_like(weights, 1.0) for weights in potentials]
    # Decay the learning rate to zero; otherwise the potentials oscillate on graphs with cycles.
    for learning_rate in (
        _LEARNING_RATE * np.linspace(1, 0, _TRAINING_STEPS, endpoint=False) ** 2
    ):
        beliefs, cavities = _pass_messages(potentials, graph)
        errors = one_hot_labels - beliefs
        unary_grad = sum(
            _scatter_add(feature_ids, errors, num_features)
            for feature_ids in graph.features.T
        )
        pairwise_grad = edge_counts.copy()
        for kind, factor in enumerate(np.exp(potentials.pairwise)):
            left, right = (
                side[:, kinds == kind] for side in np.split(cavities, 2, axis=1)
            )
            pairwise_grad[kind] -= factor * (
                left / (left * (factor @ right)).sum(axis=0) @ right.T
            )
        for weights, grad, squared_grad in zip(
            potentials, (unary_grad, pairwise_grad), squared_grads
        ):
            grad -= _L2_PENALTY * weights
            squared_grad *= 0.9
            squared_grad += grad**2
            weights += learning_rate * grad / np.sqrt(squared_grad + 1e-3)
    return potentials


def _pass_messages(
    potentials: Potentials, graph: Graph
) -> tuple[np.ndarray, np.ndarray]:
    """Run belief propagation and return the node beliefs and cavity distributions.

    A cavity distribution is an edge endpoint's belief excluding the other endpoint's message.
    """
    unary_scores = sum(
        potentials.unary[:, feature_ids] for feature_ids in graph.features.T
    )
    src, dst, kinds = graph.edges.T
    senders = np.append(src, dst)
    receivers = np.append(dst, src)
    factors = np.exp(
        np.concatenate([potentials.pairwise.transpose(0, 2, 1), potentials.pairwise])
    )
    directed_kinds = np.append(kinds, kinds + len(potentials.pairwise))
    edges_by_kind = [
        np.flatnonzero(directed_kinds == kind) for kind in range(len(factors))
    ]

    def compute_cavities() -> np.ndarray:
        return _softmax(
            beliefs.take(senders, axis=1) - np.roll(messages, len(kinds), axis=1)
        )

    beliefs, messages = unary_scores, np.zeros((len(unary_scores), len(senders)))
    for _ in range(_MESSAGE_PASSING_ITERATIONS):
        outgoing = compute_cavities()
        for factor, edges in zip(factors, edges_by_kind):
            outgoing[:, edges] = factor @ outgoing.take(edges, axis=1)
        messages = _DAMPING * messages + (1 - _DAMPING) * np.log(outgoing)
        beliefs = unary_scores + _scatter_add(
            receivers, messages, unary_scores.shape[1]
        )
    return _softmax(beliefs), compute_cavities()


def _scatter_add(columns: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    return np.stack([np.bincount(columns, row, width) for row in values])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
