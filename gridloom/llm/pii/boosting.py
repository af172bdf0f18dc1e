"""Gradient-boosted trees over binary features, trained on aggregated counts and evaluated in SQL."""

from dataclasses import dataclass

import numpy as np

from gridloom.llm.calibration import sigmoid
from gridloom.llm.pii.sql import let

_TREE_DEPTH = 5
_NUM_NODES = 1 << _TREE_DEPTH
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per row.

    Node 1 is the root. Node n branches to 2n if its feature bit is 0, and to 2n + 1 otherwise.
    """

    splits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        n_trees: int = 60,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss, given the positive and negative counts for each feature bitmask."""
        feature_matrix = _unpack_bits(features)
        splits = np.zeros((n_trees, _NUM_NODES), int)
        leaves = np.zeros((n_trees, _NUM_NODES))
        margin = np.zeros(len(features))
        for tree in range(n_trees):
            probability = sigmoid(margin)
            residual = positives - (positives + negatives) * probability
            hessian = (positives + negatives) * probability * (1 - probability)
            node = np.ones(len(features), int)
            for parent in range(1, _NUM_NODES):
                node_mask = node == parent
                splits[tree, parent] = _find_best_split(
                    feature_matrix[node_mask], residual[node_mask], hessian[node_mask]
                )
                node[node_mask] = (
                    2 * parent + feature_matrix[node_mask, splits[tree, parent]]
                )
            leaf = node - _NUM_NODES
            leaves[tree] = (
                learning_rate
                * np.bincount(leaf, residual, _NUM_NODES)
                / (np.bincount(leaf, hessian, _NUM_NODES) + _L2_PENALTY)
            )
            margin += leaves[tree, leaf]
        return cls(splits, leaves.round(4))

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each feature bitmask."""
        tree_indices = np.arange(len(self.splits))[:, None]
        node = np.ones((len(tree_indices), len(features)), int)
        for _ in range(_TREE_DEPTH):
            node = 2 * node + (features >> self.splits[tree_indices, node] & 1)
        return self.leaves[tree_indices, node - _NUM_NODES].sum(axis=0)

    def sql(self, features: str) -> str:
        """Build SQL for `margin`. The trees are encoded as two constant arrays, so more trees add no plan nodes."""
        next_node_sql = (
            f"(node, level) -> 2 * node + getbit({features}, splits[root + node])"
        )
        leaf_sql = f"leaves[root + aggregate(sequence(1, {_TREE_DEPTH}), 1, {next_node_sql}) - {_NUM_NODES}]"
        return let(
            f"aggregate(sequence(0, {self.splits.size - 1}, {_NUM_NODES}), 0D, (margin, root) -> margin + {leaf_sql})",
            splits=_array_literal_sql(self.splits, "int"),
            leaves=_array_literal_sql(self.leaves, "double"),
        )


def _unpack_bits(masks: np.ndarray) -> np.ndarray:
    return masks[:, None] >> np.arange(63) & 1


def _find_best_split(
    feature_matrix: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> int:
    residual_right = residual @ feature_matrix
    hessian_right = hessian @ feature_matrix
    residual_left = residual.sum() - residual_right
    hessian_left = hessian.sum() - hessian_right
    return np.argmax(
        residual_right**2 / (hessian_right + _L2_PENALTY)
        + residual_left**2 / (hessian_left + _L2_PENALTY)
    )


def _array_literal_sql(values: np.ndarray, kind: str) -> str:
    return f"cast(split('{' '.join(map(str, values.ravel().tolist()))}', ' ') AS array<{kind}>)"
