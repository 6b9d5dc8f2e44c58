"""Array representation of fitted trees, with leaf lookup and pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablelearn.learners.arrays import gather, add_threshold_tolerance, to_list_array
from tablelearn.learners.cart.rules import TIE_TOLERANCE, impurity

# Node i has children 2i (feature <= threshold) and 2i + 1. Leaves have their feature set to LEAF.
LEAF = -1


@dataclass(frozen=True)
class Forest:
    """The nodes of one or more trees, sorted by depth, tree and node ID.

    In this order the roots come first, followed by the children of each split node in pairs.
    """

    tree: np.ndarray
    node_id: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_roots(cls, tree_ids: np.ndarray, n_classes: int) -> Forest:
        """Create a forest of single-leaf trees with zero class weights."""
        zeros = np.zeros(len(tree_ids), np.int64)
        weights = np.zeros((len(tree_ids), n_classes))
        return cls(tree_ids, zeros + 1, zeros, zeros + LEAF, zeros + 0.0, weights)

    @classmethod
    def join(cls, forests: Sequence[Forest]) -> Forest:
        """Merge forests, dropping trees whose bootstrap sample was empty."""
        merged = cls(
            *map(np.concatenate, zip(*(forest._columns for forest in forests)))
        )
        order = np.lexsort((merged.node_id, merged.tree, merged.depth))
        return cls(
            *(column[order[merged.sizes[order] > 0]] for column in merged._columns)
        )

    def with_weights(self, node_indices: np.ndarray, weights: np.ndarray) -> Forest:
        """Return a copy with the class weights of the given nodes replaced."""
        updated_weights = self.weights.copy()
        updated_weights[node_indices] = weights
        return replace(self, weights=updated_weights)

    def with_splits(
        self,
        leaves: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        left_weights: np.ndarray,
    ) -> Forest:
        """Return a copy with the given leaves split. The leaves must be at the deepest level."""
        parents = np.repeat(leaves, 2)
        expanded = Forest(
            *(np.concatenate([column, column[parents]]) for column in self._columns)
        )
        children = slice(len(self.tree), None)
        expanded.feature[leaves], expanded.threshold[leaves] = features, thresholds
        expanded.node_id[children] = (
            2 * self.node_id[parents] + np.arange(len(parents)) % 2
        )
        expanded.depth[children] += 1
        expanded.weights[children][::2] = left_weights
        expanded.weights[children][1::2] -= left_weights
        return expanded

    def to_table(self) -> pa.Table:
        """Convert to an Arrow table with one row per node."""
        return pa.table(
            {
                "tree": self.tree.astype(np.int32),
                "node_id": self.node_id.astype(np.int64),
                "depth": self.depth.astype(np.int32),
                "feature": self.feature.astype(np.int32),
                "threshold": self.threshold,
                "weights": to_list_array(self.weights),
            }
        )

    @cached_property
    def roots(self) -> np.ndarray:
        """Indices of the root nodes. A tree whose bootstrap sample was empty has no root."""
        return np.flatnonzero(self.depth == 0)

    @cached_property
    def left(self) -> np.ndarray:
        """Index of each node's left child. Only valid for split nodes."""
        return len(self.roots) + 2 * (np.cumsum(self.feature != LEAF) - 1)

    @cached_property
    def sizes(self) -> np.ndarray:
        """Number of training rows in each node."""
        return self.weights.sum(axis=1)

    @cached_property
    def shares(self) -> np.ndarray:
        """Class proportions in each node."""
        return self.weights / self.sizes[:, None]

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row."""
        return self.descend(self.roots[:, None], np.arange(len(values)), values)

    def descend(
        self, roots: np.ndarray, row_indices: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Route each row from its corresponding root and return the index of the leaf it reaches."""
        is_leaf = self.feature == LEAF
        left_or_self = np.where(is_leaf, np.arange(len(is_leaf)), self.left)
        thresholds = np.where(is_leaf, np.inf, add_threshold_tolerance(self.threshold))
        nodes, row_offsets = np.broadcast_arrays(roots, row_indices * values.shape[1])
        for _ in self._splits_by_depth:
            goes_right = gather(
                values, row_offsets + gather(self.feature, nodes)
            ) > gather(thresholds, nodes)
            nodes = gather(left_or_self, nodes) + goes_right
        return nodes

    def costs(self, criterion: str) -> np.ndarray:
        """Return each node's impurity, weighted by its fraction of the tree's rows."""
        tree_sizes = self.sizes[np.searchsorted(self.tree[self.roots], self.tree)]
        return self.sizes / tree_sizes * impurity(self.weights.T, criterion)

    def stand_ins(
        self,
        costs: np.ndarray,
        max_depth: int,
        min_samples_split: int,
        ccp_alpha: float,
    ) -> np.ndarray:
        """Map each node to itself or, if it is pruned, to the ancestor that becomes a leaf.

        Splits that violate ``max_depth`` or ``min_samples_split`` are removed first. Then, if
        ``ccp_alpha`` is positive, cost-complexity pruning keeps the smallest subtree that
        minimises total leaf cost plus ``ccp_alpha`` per leaf.
        """
        keep_split = (
            (self.feature != LEAF)
            & (self.depth < max_depth)
            & (self.sizes >= min_samples_split)
        )
        if ccp_alpha > 0:
            min_cost = costs + ccp_alpha
            for splits in reversed(self._splits_by_depth):
                subtree_cost = (
                    min_cost[self.left[splits]] + min_cost[self.left[splits] + 1]
                )
                keep_split[splits] &= subtree_cost < min_cost[splits] - TIE_TOLERANCE
                min_cost[splits] = np.where(
                    keep_split[splits], subtree_cost, min_cost[splits]
                )
        node_map = np.arange(len(keep_split))
        for splits in self._splits_by_depth:
            pruned_splits = splits[~keep_split[splits] | (node_map[splits] != splits)]
            node_map[self.left[pruned_splits]] = node_map[
                self.left[pruned_splits] + 1
            ] = node_map[pruned_splits]
        return node_map

    def cut_back(self, node_map: np.ndarray) -> Forest:
        """Return the pruned forest for a node mapping produced by ``stand_ins``."""
        keep_node = node_map == np.arange(len(node_map))
        feature = self.feature.copy()
        feature[node_map[~keep_node]] = LEAF
        return Forest(
            *(column[keep_node] for column in replace(self, feature=feature)._columns)
        )

    @property
    def _columns(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    @cached_property
    def _splits_by_depth(self) -> list[np.ndarray]:
        splits = np.flatnonzero(self.feature != LEAF)
        return [
            splits[self.depth[splits] == depth]
            for depth in range(self.depth.max(initial=0))
        ]
