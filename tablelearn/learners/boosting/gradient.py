"""Boosters that fit regression trees to the negative gradient of a loss in each round.

Values are quantized before summation, with a step based on the magnitude of a single value and
never on the row count. Sums within a block are therefore exact, so splits that partition its rows
identically tie exactly. Larger sums are added in a fixed order and keep double relative precision.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar

import numpy as np

from tablelearn.learners.arrays import hash_uniform
from tablelearn.learners.boosting.binning import Block
from tablelearn.learners.boosting.booster import Booster
from tablelearn.learners.boosting.passes import ProblemMetadata, StepPlan
from tablelearn.learners.boosting.probes import (
    MIN_CHILD_COVER,
    ClassPriorProbe,
    Derivatives,
    LeafProbe,
    MeanProbe,
    Probe,
    SplitProbe,
    quantize,
)
from tablelearn.learners.boosting.steps import Cuts, Level, Start, Step, Trees
from tablelearn.metrics.classification import MIN_PROBABILITY
from tablelearn.operators.splits import SEED

# Upper bound on max_depth. Node slots double with each level, even when they are empty.
DEEPEST = 12

# Bits of precision for the largest value. A double's other 17 bits are headroom for block sums.
GRID_BITS = 36

# Cache a level's histograms for the next level only within these limits: maximum total bins, and
# minimum entries (rows x outputs) per bin. Otherwise transfer costs more than re-aggregating.
KEPT_BINS = 65_536
ENTRIES_PER_KEPT_BIN = 32


def compute_quantization_step(largest: float) -> float:
    """Return the quantization step for values with magnitude up to ``largest``."""
    return math.ldexp(1.0, math.frexp(largest)[1] - GRID_BITS)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores with one row per class to probabilities."""
    probs = scores - scores.max(axis=0)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=0)
    return probs


@dataclass(frozen=True)
class TreeBooster(Booster):
    """Booster that grows one tree per output and round on a ``subsample`` fraction of the rows.

    With ``G`` a node's negative gradient sum and ``H`` its Hessian sum, each split
    maximises the gain in ``G^2 / (H + penalty)`` over up to ``max_bins`` quantiles per feature.
    """

    max_depth: int = 3
    subsample: float = 1.0
    max_bins: int = 256
    seed: int = SEED

    penalty: ClassVar[float] = 1.0

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= DEEPEST or not 0 < self.subsample <= 1:
            raise ValueError(
                f"max_depth must be 1 to {DEEPEST}, and subsample in (0, 1]"
            )

    @abstractmethod
    def plan_start(self, problem: ProblemMetadata) -> StepPlan:
        """Compute the base scores and the quantization step."""

    @abstractmethod
    def slope_and_curvature(
        self, scores: np.ndarray, target: np.ndarray, grid: float
    ) -> tuple[np.ndarray, np.ndarray | float]:
        """Return the negative gradient and Hessian used to fit the trees, per output and row."""

    @property
    def effort(self) -> float:
        return self.max_depth

    def derivatives(
        self, grid: float, block: Block, scores: np.ndarray, round_no: int
    ) -> np.ndarray:
        """Return ``-gradient + 1j * hessian``, with 0 for rows outside this round's subsample."""
        grad_hess = np.empty(scores.shape, complex)
        grad_hess.real, grad_hess.imag = self.slope_and_curvature(
            scores, block.target, grid
        )
        if self.subsample < 1:
            grad_hess *= hash_uniform(self.seed, round_no, block.draw) < self.subsample
        return grad_hess

    def recall(self, history: Sequence[Step]) -> Sequence[Step]:
        return history[:1]

    def plan_step(self, problem: ProblemMetadata, history: Sequence[Step]) -> StepPlan:
        if not history:
            return (yield from self.plan_start(problem))
        grid = history[0].grid
        levels, totals = yield from self._grow(partial(self.derivatives, grid), problem)
        leaf_values = yield from self.plan_leaves(levels, totals, grid)
        return Trees(levels, self.learning_rate * leaf_values, totals.imag.copy())

    def plan_leaves(
        self, levels: tuple[Level, ...], totals: np.ndarray, grid: float
    ) -> Generator[Probe, np.ndarray, np.ndarray]:
        """Return the leaf values before shrinkage, ``G / (H + penalty)``, with no extra pass."""
        yield from ()
        return totals.real / (totals.imag + self.penalty)

    def _grow(
        self, derivatives: Derivatives, problem: ProblemMetadata
    ) -> Generator[Probe, Any, tuple[tuple[Level, ...], np.ndarray]]:
        """Grow one round's trees in one pass per level, and return the levels and leaf totals.

        When parent histograms are cached, only the child with the smaller cover is aggregated.
        """
        bins = problem.bins
        levels = ()
        parent_histograms = None
        slots = np.arange(problem.outputs)
        totals = np.zeros(problem.outputs, complex)
        max_cached_bins = min(
            problem.n_rows * problem.outputs // ENTRIES_PER_KEPT_BIN, KEPT_BINS
        )
        while len(slots) and len(levels) < self.max_depth:
            probe = SplitProbe(
                derivatives,
                bins.starts,
                _extract_cuts(levels),
                slots,
                self.penalty,
                parent_histograms,
            )
            if parent_histograms is not None:
                slots = np.concatenate([slots, slots ^ 1])
            should_cache = (
                len(levels) + 1 < self.max_depth
                and len(slots) * bins.starts[-1] <= max_cached_bins
            )
            splits = yield probe._replace(keeps_histograms=should_cache)
            totals[slots] = splits.totals
            split_idx = np.flatnonzero(splits.gains)
            if not len(split_idx):
                break
            parents = slots[split_idx]
            left = splits.lefts[split_idx]
            right = totals[parents] - left

            bin_idx = np.full(len(totals), bins.starts[1] - 1)
            gain = np.zeros(len(totals))
            bin_idx[parents], gain[parents] = (
                splits.places[split_idx],
                splits.gains[split_idx],
            )
            feature, cut = bins.locate(bin_idx)
            levels += (
                Level(feature, cut.astype(bins.dtype), gain, totals.imag.copy()),
            )
            totals = np.outer(totals, [1, 0]).ravel()
            totals[2 * parents], totals[2 * parents + 1] = left, right
            if should_cache:
                slots = 2 * parents + (right.imag < left.imag)
                parent_histograms = splits.histograms[split_idx]
            else:
                children = np.concatenate([2 * parents, 2 * parents + 1])
                slots = children[totals.imag[children] >= 2 * MIN_CHILD_COVER]
                parent_histograms = None
        return levels, totals


@dataclass(frozen=True)
class NewtonRegressor(TreeBooster):
    """Second-order boosting of squared error from the target mean, with an L2 leaf penalty of 1."""

    def plan_start(self, problem: ProblemMetadata) -> StepPlan:
        grid = compute_quantization_step(problem.largest_target)
        return Start(np.array([(yield MeanProbe(grid))]), grid)

    def slope_and_curvature(
        self, scores: np.ndarray, target: np.ndarray, grid: float
    ) -> tuple[np.ndarray, float]:
        return quantize(target - scores, grid), 1.0

    def link(self, scores: np.ndarray, history: Sequence[Step]) -> np.ndarray:
        return scores.copy()

    def condensed(self, target: np.ndarray, outputs: np.ndarray) -> tuple:
        """Return a single weighted row whose error equals the RMSE of all rows."""
        rmse = np.sqrt(np.mean(np.square(target - outputs[:, 0])))
        return np.array([rmse]), len(target), np.zeros((1, 1))


@dataclass(frozen=True)
class NewtonBoosting(TreeBooster):
    """Second-order boosting of softmax loss from zero base scores, with an L2 leaf penalty of 1."""

    def plan_start(self, problem: ProblemMetadata) -> StepPlan:
        yield from ()
        return Start(np.zeros(problem.outputs), compute_quantization_step(1))

    def slope_and_curvature(
        self, scores: np.ndarray, target: np.ndarray, grid: float
    ) -> tuple[np.ndarray, np.ndarray]:
        p = quantize(softmax(scores), grid)
        return _one_hot_encode(target, len(p)) - p, quantize(2 * p * (1 - p), grid)

    def link(self, scores: np.ndarray, history: Sequence[Step]) -> np.ndarray:
        return softmax(scores)


@dataclass(frozen=True)
class GradientBoosting(TreeBooster):
    """Friedman's multiclass gradient boosting, initialized with the log class priors.

    Trees are fitted by least squares to the residual ``r``, the one-hot label minus the probability
    ``p``. The leaf value is ``(K - 1) / K * sum(r) / sum(p (1 - p))``. Split search is exact unless
    a feature has more than ``max_bins`` distinct values.
    """

    max_bins: int = 65_536

    penalty: ClassVar[float] = 0.0

    def plan_start(self, problem: ProblemMetadata) -> StepPlan:
        priors = yield ClassPriorProbe(problem.outputs)
        return Start(
            np.log(np.maximum(priors, MIN_PROBABILITY)), compute_quantization_step(1)
        )

    def slope_and_curvature(
        self, scores: np.ndarray, target: np.ndarray, grid: float
    ) -> tuple[np.ndarray, float]:
        return (
            _one_hot_encode(target, len(scores)) - quantize(softmax(scores), grid),
            1.0,
        )

    def plan_leaves(
        self, levels: tuple[Level, ...], totals: np.ndarray, grid: float
    ) -> Generator[Probe, np.ndarray, np.ndarray]:
        derivatives = partial(self.derivatives, grid)
        n_classes = len(totals) >> len(levels)
        variance_fn = partial(_bernoulli_variance, grid)
        variances = yield LeafProbe(
            derivatives, variance_fn, _extract_cuts(levels), len(totals)
        )
        leaf_values = np.divide(
            totals.real, variances, out=np.zeros(len(totals)), where=variances > 0
        )
        return (n_classes - 1) / n_classes * leaf_values

    def link(self, scores: np.ndarray, history: Sequence[Step]) -> np.ndarray:
        return softmax(scores)


def _extract_cuts(levels: Sequence[Level]) -> tuple[Cuts, ...]:
    return tuple(Cuts(level.feature, level.cut) for level in levels)


def _one_hot_encode(class_ids: np.ndarray, n_classes: int) -> np.ndarray:
    return class_ids == np.arange(n_classes, dtype=class_ids.dtype)[:, None]


def _bernoulli_variance(grid: float, derivatives: np.ndarray) -> np.ndarray:
    """Compute ``p (1 - p)`` from the gradient alone, as its magnitude is ``p`` or ``1 - p``."""
    abs_gradient = np.abs(derivatives.real)
    return quantize(abs_gradient * (1 - abs_gradient), grid)
