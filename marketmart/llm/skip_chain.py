"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorised over a batch of texts.

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same term. Together they form
cycles, so marginals are estimated by loopy belief propagation. Edges only penalise disagreement and never reward
agreement; otherwise a frequently repeated word could acquire a label through self-reinforcement alone.
"""

from dataclasses import dataclass

import numpy as np

# Adam's epsilon for weights, transitions and disagreement, which keeps updates small when the evidence is weak.
DAMPING = (1.0, 1.0, 1e-6)


@dataclass(frozen=True)
class Graph:
    """A token graph with one row of hashed ``features`` per token.

    ``chain`` has two rows: the left and right endpoints of the chain edges. ``first_mention`` maps each token to the
    first occurrence of its term in the same text, which may be itself. A skip edge connects the two, so n mentions
    need n - 1 edges and a message reaches all of them in two hops.
    """

    features: np.ndarray
    chain: np.ndarray
    first_mention: np.ndarray

    @property
    def skip(self) -> np.ndarray:
        """The left and right endpoints of the skip edges."""
        later_mentions = np.flatnonzero(
            self.first_mention != np.arange(len(self.first_mention))
        )
        return np.stack([self.first_mention[later_mentions], later_mentions])


@dataclass(frozen=True)
class SkipChainModel:
    """The parameters of a skip-chain CRF.

    ``weights`` has a row for each of the sorted ``features``, then a zero row for unknown features. ``transitions``
    scores the label pair of a chain edge, and ``disagreement`` is the penalty for a skip edge whose labels differ.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    disagreement: float

    def marginals(
        self, graph: Graph, max_rounds: int = 10, tolerance: float = 1e-2
    ) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _propagate_beliefs(
            self, _Evidence(self.features, graph), max_rounds, tolerance
        )[0].T


def fit_skip_chain(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    min_support: int = 5,
    steps: int = 80,
    l2_penalty: float = 0.02,
) -> SkipChainModel:
    """Maximise the conditional likelihood of ``labels`` with Adam, using gradients from belief propagation.

    A feature is learned only if it occurs at least ``min_support`` times, counting each term once per text.
    ``l2_penalty`` is the regularisation strength for the weights and transitions.
    """
    pairs = np.unique(
        np.column_stack(
            [
                graph.features.ravel(),
                _first_mention_per_feature(graph).astype(np.uint64),
            ]
        ),
        axis=0,
    )
    features, support = np.unique(pairs[:, 0], return_counts=True)
    features = features[support >= min_support]
    evidence = _Evidence(features, graph)
    one_hot = np.eye(n_labels)[:, labels]
    off_diagonal = 1 - np.eye(n_labels)
    observed = [
        one_hot[:, left] @ one_hot[:, right].T for left, right in evidence.edges
    ]

    parameters = [np.zeros((len(features) + 1, n_labels)), -off_diagonal, np.array(4.0)]
    first_moments = [0.0] * 3
    second_moments = [0.0] * 3
    for step in range(1, steps + 1):
        beliefs, expected = _propagate_beliefs(
            SkipChainModel(features, *parameters), evidence, max_rounds=4, tolerance=0
        )
        gradients = [
            evidence.spread(one_hot - beliefs) - l2_penalty * parameters[0],
            observed[0] - expected[0] - l2_penalty * parameters[1],
            ((expected[1] - observed[1]) * off_diagonal).sum(),
        ]
        for i, gradient in enumerate(gradients):
            first_moments[i] = 0.8 * first_moments[i] + 0.2 * gradient
            second_moments[i] = 0.9 * second_moments[i] + 0.1 * gradient**2
            learning_rate = 0.5 * (1 - step / (steps + 1))
            parameters[i] = parameters[i] + learning_rate * first_moments[i] / (
                np.sqrt(second_moments[i]) + DAMPING[i]
            )
        parameters[0][-1] = 0
        parameters[1] = np.minimum(parameters[1], 0) * off_diagonal
    return SkipChainModel(
        features, parameters[0], parameters[1], max(float(parameters[2]), 0)
    )


class _Evidence:
    """A graph's features, mapped to rows of the weight matrix.

    Mentions share their potentials: a feature present in k mentions of a term is weighted 1/k in each, and only the
    first chain edge between two terms is kept. Repeating a phrase therefore adds no evidence.
    """

    def __init__(self, vocabulary: np.ndarray, graph: Graph) -> None:
        left, right = graph.first_mention[graph.chain]
        first_edges = np.unique(
            left * len(graph.first_mention) + right, return_index=True
        )[1]
        self.size = len(vocabulary) + 1
        self.edges = (
            graph.chain[:, first_edges[left[first_edges] != right[first_edges]]],
            graph.skip,
        )
        self.rows = np.searchsorted(vocabulary, graph.features)
        self.rows[np.append(vocabulary, np.uint64(0))[self.rows] != graph.features] = (
            len(vocabulary)
        )
        keys = _first_mention_per_feature(graph) * self.size + self.rows.ravel()
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.shares = (1 / counts)[inverse].reshape(self.rows.shape)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the log potentials, with one row per label and one column per token."""
        return np.ascontiguousarray(
            np.einsum("tfl,tf->lt", weights[self.rows], self.shares)
        )

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate each token's errors to its feature weights (the transpose of ``scores``)."""
        contributions = ((self.shares * row[:, None]).ravel() for row in errors)
        return np.column_stack(
            [
                np.bincount(self.rows.ravel(), values, self.size)
                for values in contributions
            ]
        )


def _first_mention_per_feature(graph: Graph) -> np.ndarray:
    return np.repeat(graph.first_mention, graph.features.shape[1])


def _propagate_beliefs(
    model: SkipChainModel, evidence: _Evidence, max_rounds: int, tolerance: float
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product message passing and return the beliefs and expected label-pair counts per edge type.

    A message is updated only if it changes by more than ``tolerance``. A converged text therefore stays fixed while
    others keep iterating, so its beliefs don't depend on the other texts in its batch.
    """
    scores = evidence.scores(model.weights)
    factors = np.exp(model.transitions), np.exp(
        -model.disagreement * (1 - np.eye(len(scores)))
    )
    # For each edge type, the latest log messages received by the left and right endpoints.
    received = [
        np.zeros((2, len(scores), endpoints.shape[1])) for endpoints in evidence.edges
    ]

    def cavity_beliefs(edge_type: int, side: int) -> np.ndarray:
        return _softmax(
            scores.take(evidence.edges[edge_type][side], axis=1)
            - received[edge_type][side]
        )

    for _ in range(max_rounds):
        converged = True
        for edge_type, side in (0, 1), (0, 0), (1, 0), (1, 1):
            message = np.log(
                (factors[edge_type].T if side else factors[edge_type])
                @ cavity_beliefs(edge_type, 1 - side)
            )
            delta = message - received[edge_type][side]
            changed = np.abs(delta).max(axis=0) > tolerance
            delta *= changed
            for row, values in zip(scores, delta, strict=True):
                np.add.at(row, evidence.edges[edge_type][side], values)
            received[edge_type][side] += delta
            converged &= not changed.any()
        if converged:
            break

    pair_counts = []
    for edge_type, factor in enumerate(factors):
        left = cavity_beliefs(edge_type, 0)
        right = cavity_beliefs(edge_type, 1)
        pair_counts.append(
            factor * (left / (left * (factor @ right)).sum(axis=0) @ right.T)
        )
    return _softmax(scores), pair_counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
