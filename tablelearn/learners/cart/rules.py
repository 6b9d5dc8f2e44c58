"""Tree hyperparameters, impurity criteria, and row and feature sampling for random forests."""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from tablelearn.learners.arrays import hash_uniform

CRITERIA = ("gini", "entropy")

# Impurities or costs within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-12

# Poisson sampling uses a lookup table up to this mean. Larger means each use a seeded generator.
POISSON_TABLE_MAX_MEAN = 64

_ROW_DRAW, _FEATURE_DRAW = range(2)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for ``n_trees`` trees. A ``seed`` enables row and feature sampling."""

    criterion: str
    max_depth: int
    min_samples_split: int
    min_samples_leaf: int
    n_trees: int = 1
    seed: int | None = None

    def resample(
        self, trees: np.ndarray, draws: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each tree's bootstrap weights, given the row counts per cell and class.

        In a large bootstrap sample, each row appears Poisson(1) times. So ``m`` identical rows
        appear Poisson(m) times in total, and one draw per cell covers all of them.
        """
        if self.seed is None:
            return np.broadcast_to(counts, (len(trees), *counts.shape))
        cells, classes = np.nonzero(counts)
        means = counts[cells, classes].astype(np.int64)
        capped_means = np.minimum(means, POISSON_TABLE_MAX_MEAN)
        cdf = _build_poisson_cdf_table()
        uniform = hash_uniform(
            self.seed, _ROW_DRAW, classes, draws[cells], trees[:, None]
        )
        samples = (
            np.searchsorted(cdf.ravel(), 2 * capped_means + uniform)
            - capped_means * cdf.shape[1]
        )
        for i in np.flatnonzero(means > POISSON_TABLE_MAX_MEAN):
            rng_seed = np.array([self.seed, classes[i], draws[cells[i]]]).view(
                np.uint64
            )
            per_tree = np.random.default_rng(rng_seed).poisson(
                means[i], trees.max() + 1
            )
            samples[:, i] = per_tree[trees]
        weights = np.zeros((len(trees), *counts.shape))
        weights[:, cells, classes] = samples
        return weights

    def may_split(self, weights: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Flag impure nodes within the size and depth limits. ``weights`` has one row per node."""
        impure = np.count_nonzero(weights, axis=1) > 1
        return (
            impure
            & (weights.sum(axis=1) >= self.min_samples_split)
            & (depths < self.max_depth)
        )

    def allowed_features(
        self, trees: np.ndarray, node_ids: np.ndarray, non_constant: np.ndarray
    ) -> np.ndarray:
        """Select each node's non-constant features: all, or ``floor(sqrt(d))`` random if seeded."""
        if self.seed is None:
            return non_constant
        n_features = non_constant.shape[1]
        hash_keys = (trees[:, None], node_ids[:, None], np.arange(n_features))
        ranks = (
            (hash_uniform(self.seed, _FEATURE_DRAW, *hash_keys) - non_constant)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        return non_constant & (ranks < math.isqrt(n_features))


def impurity(weights: np.ndarray, criterion: str) -> np.ndarray:
    """Compute Gini impurity, or entropy in bits, from class weights with one row per class."""
    probs = weights / weights.sum(axis=0)
    if criterion == "gini":
        return 1 - (probs * probs).sum(axis=0)
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=0)


def split_impurity(left: np.ndarray, right: np.ndarray, criterion: str) -> np.ndarray:
    """Compute the size-weighted mean ``impurity`` of the left and right children."""
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    weighted = n_left * impurity(left, criterion) + n_right * impurity(right, criterion)
    return weighted / (n_left + n_right)


@cache
def _build_poisson_cdf_table() -> np.ndarray:
    """Build a table whose row ``m`` is the Poisson(m) CDF, offset by ``2 m`` to avoid overlap."""
    means = np.arange(POISSON_TABLE_MAX_MEAN + 1)[:, None]
    ratios = means / np.arange(1, 3 * POISSON_TABLE_MAX_MEAN)
    pmf = np.cumprod(np.hstack([np.exp(-means), ratios]), axis=1)
    cdf = np.cumsum(pmf, axis=1)
    return 2 * means + cdf / cdf[:, -1:]
