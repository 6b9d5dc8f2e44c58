"""Presorted attribute lists and per-partition split search, based on SLIQ and SPRINT.

For each fold and feature, the cells (distinct feature rows) are globally sorted by that feature
once and never reshuffled. Each pass derives a cell's node and bootstrap weight from the current
trees.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tablelearn.learners.arrays import midpoints, to_matrix, to_vector
from tablelearn.learners.blocks import iter_tables_by_key, unpack_blocks
from tablelearn.learners.cart.forest import Forest
from tablelearn.learners.cart.rules import TIE_TOLERANCE, TreeParams, split_impurity
from tablelearn.limits import BLOCK_ROWS
from tablelearn.session import ship_package

# Number of (tree, cell) pairs processed per batch. Bounds memory usage per task.
ENTRY_BATCH_SIZE = 200_000


class Cells(NamedTuple):
    """Distinct feature rows, each with per-class row counts and a pseudo-random number."""

    values: np.ndarray
    counts: np.ndarray
    draws: np.ndarray


class Frontier(NamedTuple):
    """A partially grown forest and the node indices of its open (still splittable) leaves."""

    rules: TreeParams
    forest: Forest
    open_leaves: np.ndarray


class LeafEntries(NamedTuple):
    """Leaf index, feature value and class weights of each tree's sampled cells in open leaves."""

    leaves: np.ndarray
    values: np.ndarray
    weights: np.ndarray


class LeafStats(NamedTuple):
    """Class weights (one row per class) and min/max feature values for each open leaf."""

    weights: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def empty(cls, frontier: Frontier) -> LeafStats:
        """Create empty statistics for the frontier's open leaves."""
        n_leaves = len(frontier.open_leaves)
        weights = np.zeros((frontier.forest.weights.shape[1], n_leaves))
        return cls(weights, np.full(n_leaves, math.inf), np.full(n_leaves, -math.inf))

    def add(self, entries: LeafEntries) -> None:
        """Accumulate a batch of entries in place."""
        for totals, weights in zip(self.weights, entries.weights):
            np.add.at(totals, entries.leaves, weights)
        np.minimum.at(self.lowest, entries.leaves, entries.values)
        np.maximum.at(self.highest, entries.leaves, entries.values)

    def plus(self, other: LeafStats) -> LeafStats:
        """Return these statistics merged with ``other``."""
        bounds = np.minimum(self.lowest, other.lowest), np.maximum(
            self.highest, other.highest
        )
        return LeafStats(self.weights + other.weights, *bounds)


class BestSplits(NamedTuple):
    """The best split so far for each open leaf, with its impurity and left-child class weights."""

    scores: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray

    @classmethod
    def empty(cls, totals: np.ndarray) -> BestSplits:
        """Create the initial state, with no splits, for leaves with the given class weights."""
        n = totals.shape[1]
        return cls(
            np.full(n, math.inf), np.zeros(n, int), np.zeros(n), np.zeros_like(totals)
        )

    def found(self) -> tuple[np.ndarray, BestSplits]:
        """Return the indices of the leaves that have a split, along with those splits."""
        leaves = np.flatnonzero(np.isfinite(self.scores))
        return leaves, BestSplits(*(field[..., leaves] for field in self))

    def improve(self, leaves: np.ndarray, candidates: BestSplits) -> None:
        """Replace these leaves' splits where a candidate is better by over ``TIE_TOLERANCE``."""
        is_better = candidates.scores < self.scores[leaves] - TIE_TOLERANCE
        for current, candidate in zip(self, candidates):
            current[..., leaves[is_better]] = candidate[..., is_better]


class SplitScanner:
    """Scans part of an attribute list, evaluating a split before each new value in a leaf."""

    def __init__(
        self, params: TreeParams, feature: int, before: LeafStats, totals: np.ndarray
    ):
        self.rules = params
        self.feature = feature
        self.totals = totals
        self.passed = LeafStats(*map(np.copy, before))
        self.best = BestSplits.empty(totals)

    def add(self, entries: LeafEntries) -> None:
        """Scan the next batch of entries, which must be sorted by value within each tree."""
        sort_keys = entries.leaves.astype(np.min_scalar_type(self.totals.shape[1]))
        order = np.argsort(sort_keys, kind="stable")
        leaves, values, weights = (field.take(order, axis=-1) for field in entries)
        leaf_starts = np.flatnonzero(np.diff(leaves, prepend=-1))
        prev_values = np.roll(values, 1)
        prev_values[leaf_starts] = self.passed.highest[leaves[leaf_starts]]
        prefix_sums = np.cumsum(weights, axis=1) - weights
        offsets = self.passed.weights.copy()
        offsets[:, leaves[leaf_starts]] -= prefix_sums[:, leaf_starts]
        self.passed.add(entries)

        split_idx = np.flatnonzero(prev_values < values)
        left = prefix_sums.take(split_idx, axis=1) + offsets.take(
            leaves[split_idx], axis=1
        )
        right = self.totals.take(leaves[split_idx], axis=1) - left
        valid = (
            np.minimum(left.sum(axis=0), right.sum(axis=0))
            >= self.rules.min_samples_leaf
        )
        split_idx, left, right = (
            arr.compress(valid, axis=-1) for arr in (split_idx, left, right)
        )
        scores = split_impurity(left, right, self.rules.criterion)
        leaves = leaves[split_idx]
        min_scores = np.full(self.totals.shape[1], math.inf)
        np.minimum.at(min_scores, leaves, scores)
        tied = np.flatnonzero(scores <= min_scores[leaves] + TIE_TOLERANCE)
        best = tied[np.diff(leaves[tied], prepend=-1) > 0]
        thresholds = midpoints(prev_values[split_idx[best]], values[split_idx[best]])
        features = np.full(len(best), self.feature)
        self.best.improve(
            leaves[best], BestSplits(scores[best], features, thresholds, left[:, best])
        )


def build_attribute_lists(
    cells: DataFrame, n_tasks: int, n_features: int, n_classes: int
) -> RDD:
    """Build an RDD of ``((fold, feature), cells)`` blocks sorted by fold, feature and value."""
    ship_package(cells.sparkSession)
    block_rows = BLOCK_ROWS.of(cells.sparkSession)

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, table in iter_tables_by_key(batches, ["fold", "feature"], block_rows):
            values = to_matrix(table["vector"], n_features)
            counts = to_matrix(table["weights"], n_classes)
            block = key, Cells(values, counts, to_vector(table["draw"]))
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    sort_cols = ["fold", "feature", "value", "draw"]
    exploded_df = cells.select("*", posexplode("vector").alias("feature", "value"))
    sorted_df = exploded_df.repartitionByRange(
        n_tasks, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return unpack_blocks(sorted_df.mapInArrow(serialise_blocks, "block binary"))


def iter_leaf_entries(
    blocks: Iterable[Cells],
    feature: int,
    frontiers: Mapping[int, Frontier],
    leaf_masks: Mapping[int, np.ndarray] | None = None,
) -> Iterator[tuple[int, LeafEntries]]:
    """Yield each frontier's entries batch by batch, optionally filtered by ``leaf_masks``."""
    leaf_lookups = {}
    for key, (_, forest, open_leaves) in frontiers.items():
        selected = (
            np.arange(len(open_leaves))
            if leaf_masks is None
            else np.flatnonzero(leaf_masks[key])
        )
        if len(selected):
            leaf_lookups[key] = np.full(len(forest.tree), -1)
            leaf_lookups[key][open_leaves[selected]] = selected
    if not leaf_lookups:
        return
    batch_size = max(
        ENTRY_BATCH_SIZE
        // max(len(frontiers[key].forest.roots) for key in leaf_lookups),
        1,
    )
    for block in blocks:
        for start in range(0, len(block.draws), batch_size):
            values, counts, draws = (
                field[start : start + batch_size] for field in block
            )
            sample_cache = {}
            for key, node_to_leaf in leaf_lookups.items():
                params, forest, _ = frontiers[key]
                trees = forest.tree[forest.roots]
                if (cache_key := (params.seed, trees.tobytes())) not in sample_cache:
                    weights = (
                        params.resample(trees, draws, counts)
                        .reshape(-1, counts.shape[1])
                        .T
                    )
                    sampled = np.flatnonzero(weights.any(axis=0))
                    sample_cache[cache_key] = *np.divmod(
                        sampled, len(draws)
                    ), weights.take(sampled, axis=1)
                root_idx, cell_idx, weights = sample_cache[cache_key]
                leaves = node_to_leaf[forest.descend(root_idx, cell_idx, values)]
                active = np.flatnonzero(leaves >= 0)
                yield key, LeafEntries(
                    leaves[active],
                    values[cell_idx[active], feature],
                    weights[:, active],
                )
