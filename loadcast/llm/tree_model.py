"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node takes one of a few states. Its features define a unary potential per state, and a pairwise
potential links its state to its parent's. Messages pass from the leaves to the root and back, one
level at a time, vectorized across trees.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from loadcast.llm.html_tree import Node


class Forest:
    """A batch of trees flattened into arrays. Features not in ``vocabulary`` are dropped."""

    def __init__(self, trees: Sequence[Sequence[Node]], vocabulary: Mapping[str, int]):
        nodes = [node for tree in trees for node in tree]
        offsets = accumulate(map(len, trees), initial=0)
        self.size = len(nodes)
        self.parents = np.array(
            [
                offset + node.parent
                for offset, tree in zip(offsets, trees)
                for node in tree
            ],
            np.intp,
        )
        depths = np.array([node.depth for node in nodes], np.intp)
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )
        self.levels = by_depth[1:-1]
        self.children = np.flatnonzero(depths)
        feature_ids = np.array(
            [vocabulary.get(name, -1) for node in nodes for name in node.features],
            np.intp,
        )
        node_idx = np.repeat(
            np.arange(self.size), [len(node.features) for node in nodes]
        )
        self.features = feature_ids[feature_ids >= 0]
        self.owners = node_idx[feature_ids >= 0]


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``weights`` by feature and state, ``couplings`` by parent and child state."""

    vocabulary: Mapping[str, int]
    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, trees: Sequence[Sequence[Node]]) -> np.ndarray:
        """Return the marginal state probabilities of every node, in input order."""
        return _infer_marginals(
            Forest(trees, self.vocabulary), self.weights, self.couplings
        )[0]


def _sum_by(
    groups: np.ndarray, values: np.ndarray, rows: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum ``values[rows]`` by group."""
    return np.stack(
        [np.bincount(groups, column.take(rows), group_count) for column in values.T],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def _infer_marginals(
    forest: Forest, weights: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the node marginals and the expected count of each (parent, child) state pair."""
    potentials = np.exp(couplings)
    logits = _sum_by(forest.owners, weights, forest.features, forest.size).astype(float)
    for level in reversed(forest.levels):
        upward_messages = _softmax(logits[level]) @ potentials.T
        np.add.at(logits, forest.parents[level], np.log(upward_messages))

    beliefs = _softmax(logits)
    expected_pairs = np.zeros_like(potentials)
    for level in forest.levels:
        subtree_beliefs = beliefs[level]
        # Divide this child's upward message out of the parent's belief.
        cavity_beliefs = beliefs[forest.parents[level]] / (
            subtree_beliefs @ potentials.T
        )
        expected_pairs += potentials * (cavity_beliefs.T @ subtree_beliefs)
        beliefs[level] = subtree_beliefs * (cavity_beliefs @ potentials)
    return beliefs, expected_pairs


def fit_tree_model(
    trees: Sequence[Sequence[Node]],
    labels: Sequence[int],
    state_count: int,
    l2_penalty: float = 0.3,
    steps: int = 150,
) -> TreeModel:
    """Fit the model by maximizing the L2-regularized log-likelihood of ``labels`` with Adam.

    The log-likelihood gradient is the observed counts minus the model's expected counts.
    """
    feature_names = sorted(
        {name for tree in trees for node in tree for name in node.features}
    )
    vocabulary = {name: idx for idx, name in enumerate(feature_names)}
    forest = Forest(trees, vocabulary)
    one_hot = np.eye(state_count)[list(labels)]
    observed_pairs = (
        one_hot[forest.parents[forest.children]].T @ one_hot[forest.children]
    )

    parameters = np.zeros((len(feature_names) + state_count, state_count))
    weights = parameters[: len(feature_names)]
    couplings = parameters[len(feature_names) :]
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        beliefs, expected_pairs = _infer_marginals(forest, weights, couplings)
        weight_grad = _sum_by(
            forest.features, one_hot - beliefs, forest.owners, len(feature_names)
        )
        gradient = (
            np.vstack([weight_grad, observed_pairs - expected_pairs])
            - l2_penalty * parameters
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8)
        )
        parameters += 0.2 * (1 - step / (steps + 1)) * direction
    return TreeModel(vocabulary, weights, couplings)
