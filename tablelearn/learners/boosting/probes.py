"""Probes: aggregations that a booster runs over the training rows.

Each block adds its partial sums to an accumulator array. The probe is finalized wherever a fit's
sums are fully reduced, and only the result is sent back to the booster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import Any, NamedTuple, Protocol

import numpy as np

from tablelearn.learners.arrays import gather
from tablelearn.learners.boosting.binning import Block
from tablelearn.learners.boosting.bundles import FeatureBundle
from tablelearn.learners.boosting.steps import Cuts, TreeRouter, Step, Stump
from tablelearn.learners.cart.rules import TIE_TOLERANCE, split_impurity

Derivatives = Callable[[Block, np.ndarray, int], np.ndarray]

# Minimum Hessian sum of a child node; under squared error this is its row count.
MIN_CHILD_COVER = 1.0

# Gains this small relative to the scores they are computed from are treated as rounding error.
NOISE = 1e-12

# Number of bins scored per batch, sized so the arrays fit in CPU cache.
BINS_AT_ONCE = 65_536

# Gather a block's selected entries up to this fraction. Above it, zeroing the rest is cheaper.
PICKED_SHARE = 0.6


class FitState:
    """One fit's scores on one block, plus intermediate results cached for the current round."""

    def __init__(
        self,
        block: Block,
        scores: np.ndarray,
        round_no: int = 0,
        bundle: FeatureBundle | None = None,
    ):
        self.block = block
        self.bundle = bundle
        self.scores = scores
        self.round_no = round_no
        self._derivatives = None

    @cached_property
    def router(self) -> TreeRouter:
        """Router that tracks each row's node in the trees being grown."""
        return TreeRouter(self.block.bins, len(self.scores))

    def derivatives(self, derivatives_fn: Derivatives) -> np.ndarray:
        """Return the loss's ``-gradient + 1j * hessian`` per output and row, cached for the round.

        Packing both into a complex number lets a single scatter-add update the histogram.
        """
        if self._derivatives is None:
            self._derivatives = derivatives_fn(self.block, self.scores, self.round_no)
        return self._derivatives

    def after(self, step: Step) -> FitState:
        """Apply the step and return the next state. This object must not be reused.

        For stumps, only the votes for each row's true class are kept, as they determine its weight.
        """
        if isinstance(step, Stump):
            is_correct = step.classes(self.router) == self.block.target
            self.scores = self.scores[:1] + step.alpha * is_correct
        else:
            step.add_to(self.scores, self.router)
        return FitState(self.block, self.scores, self.round_no + 1, self.bundle)


class Probe(Protocol):
    """An aggregation over the training rows."""

    @property
    def size(self) -> int:
        """Number of doubles in the accumulator array."""

    def add_to(self, sums: np.ndarray, state: FitState) -> None:
        """Add one block's partial sums to ``sums`` in place."""

    def conclude(self, sums: np.ndarray) -> Any:
        """Compute the final result from the sums over all rows."""


class MeanProbe(NamedTuple):
    """Computes the target mean."""

    grid: float
    size: int = 2

    def add_to(self, sums: np.ndarray, state: FitState) -> None:
        sums += len(state.block.target), quantize(state.block.target, self.grid).sum()

    def conclude(self, sums: np.ndarray) -> float:
        return sums[1] / sums[0]


class ClassPriorProbe(NamedTuple):
    """Computes the fraction of rows in each of ``size`` classes."""

    size: int

    def add_to(self, sums: np.ndarray, state: FitState) -> None:
        sums += np.bincount(state.block.target, minlength=self.size)

    def conclude(self, sums: np.ndarray) -> np.ndarray:
        return sums / sums.sum()


class Splits(NamedTuple):
    """Best split per node: the first histogram index with the maximum gain, and that gain or 0.

    ``lefts`` and ``totals`` are the derivative sums up to that index and for the whole node.
    ``histograms`` is included only if the probe requests it.
    """

    places: np.ndarray
    gains: np.ndarray
    lefts: np.ndarray
    totals: np.ndarray
    histograms: np.ndarray | None = None


class SplitProbe(NamedTuple):
    """Builds histograms for the node ``slots`` below ``levels`` and finds their best ``Splits``.

    If the ``parents`` histograms are given, results for the slots' siblings are appended.
    Sibling histograms come from histogram subtraction, so their rows need not be aggregated.
    """

    derivatives: Derivatives
    starts: np.ndarray
    levels: tuple[Cuts, ...]
    slots: np.ndarray
    penalty: float
    parents: np.ndarray | None = None
    keeps_histograms: bool = False

    @property
    def size(self) -> int:
        return 2 * len(self.slots) * int(self.starts[-1])

    def add_to(self, sums: np.ndarray, state: FitState) -> None:
        block = state.block
        values = state.derivatives(self.derivatives)
        node_by_slot = np.full(len(values) << len(self.levels), -1)
        node_by_slot[self.slots] = np.arange(len(self.slots))
        nodes = gather(node_by_slot, state.router.slots(self.levels))
        rows = None
        is_selected = nodes >= 0
        if np.count_nonzero(is_selected) <= PICKED_SHARE * is_selected.size:
            selected_idx = np.flatnonzero(is_selected)
            rows = selected_idx - selected_idx // len(block.target) * len(block.target)
            nodes = gather(nodes, selected_idx)
            values = gather(values, selected_idx)
        elif not is_selected.all():
            nodes = nodes * is_selected
            values = np.where(is_selected, values, 0)
        histograms = sums.view(complex).reshape(len(self.slots), -1)
        features = dict(enumerate(zip(self.starts, block.bins)))
        bundle = state.bundle
        if bundle and len(self.slots) * bundle.combinations.size <= values.size:
            joint_histograms = np.zeros(
                (len(self.slots), bundle.combinations.shape[1]), complex
            )
            _scatter(joint_histograms, nodes, rows, values, [(0, bundle.code)])
            starts = [features.pop(feature)[0] for feature in bundle.features]
            all_nodes = np.arange(len(joint_histograms))[:, None]
            _scatter(
                histograms,
                all_nodes,
                None,
                joint_histograms,
                zip(starts, bundle.combinations),
            )
        _scatter(histograms, nodes, rows, values, features.values())

    def conclude(self, sums: np.ndarray) -> Splits:
        histograms = sums.view(complex).reshape(len(self.slots), -1)
        if self.parents is not None:
            histograms = np.concatenate([histograms, self.parents - histograms])
        batch_size = max(BINS_AT_ONCE // histograms.shape[1], 1)
        batch_splits = [
            self._best(histograms[i : i + batch_size])
            for i in range(0, len(histograms), batch_size)
        ]
        cached_histograms = histograms if self.keeps_histograms else None
        return Splits(*map(np.concatenate, zip(*batch_splits)), cached_histograms)

    @np.errstate(divide="ignore", invalid="ignore")
    def _best(self, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find each node's best split.

        Only non-empty bins are scored, plus each feature's last bin, which ends its cumulative sum.
        """
        n_nodes, n_bins = histograms.shape
        is_candidate = histograms != 0
        is_candidate[:, self.starts[1:] - 1] = True
        bin_idx = np.flatnonzero(is_candidate)
        ends = bin_idx.searchsorted(
            np.arange(n_nodes)[:, None] * n_bins + self.starts[1:]
        )
        totals = histograms[:, : self.starts[1]].sum(axis=1)

        # Subtract the total at each feature's end so large nodes don't cost small ones precision.
        lefts = gather(histograms, bin_idx)
        lefts[ends - 1] -= totals[:, None]
        np.cumsum(lefts, out=lefts)
        if (rounding_errors := lefts[ends.ravel() - 1]).any():
            lefts[ends[0, 0] :] -= np.repeat(
                rounding_errors[:-1], np.diff(ends.ravel())
            )

        counts = np.diff(ends[:, -1], prepend=0)
        rights = np.repeat(totals, counts) - lefts
        scores = sum(
            side.real**2 / (side.imag + self.penalty) for side in (lefts, rights)
        )
        scores[np.minimum(lefts.imag, rights.imag) < MIN_CHILD_COVER] = 0
        node_starts = ends[:, -1] - counts
        best_scores = np.maximum.reduceat(scores, node_starts)
        tied_idx = np.flatnonzero(scores == np.repeat(best_scores, counts))
        best_idx = tied_idx[tied_idx.searchsorted(node_starts)]
        gains = best_scores - totals.real**2 / np.maximum(
            totals.imag + self.penalty, MIN_CHILD_COVER
        )
        gains[gains <= NOISE * best_scores] = 0
        return bin_idx[best_idx] % n_bins, gains, lefts[best_idx], totals


class LeafProbe(NamedTuple):
    """Sums a function of the rows' derivatives for each of the ``size`` slots below ``levels``."""

    derivatives: Derivatives
    summand: Callable[[np.ndarray], np.ndarray]
    levels: tuple[Cuts, ...]
    size: int

    def add_to(self, sums: np.ndarray, state: FitState) -> None:
        values = self.summand(state.derivatives(self.derivatives))
        np.add.at(sums, state.router.slots(self.levels).ravel(), values.ravel())

    def conclude(self, sums: np.ndarray) -> np.ndarray:
        return sums


class StumpSplit(NamedTuple):
    """A split between two non-empty bins of a feature, with the class weights on each side."""

    feature: int
    bins: np.ndarray
    left: np.ndarray
    right: np.ndarray


class StumpProbe(NamedTuple):
    """Finds the first ``StumpSplit`` with the lowest weighted Gini impurity, if any.

    A row's weight is ``exp(shift - votes)``; the votes for its true class are its first score.
    """

    n_classes: int
    starts: np.ndarray
    shift: float

    @property
    def size(self) -> int:
        return self.n_classes * int(self.starts[-1])

    def add_to(self, sums: np.ndarray, state: FitState) -> None:
        class_ids = state.block.target.astype(np.intp)
        weights = np.exp(self.shift - state.scores[0])
        offsets = class_ids * self.starts[-1]
        for start, feature_bins in zip(self.starts, state.block.bins):
            np.add.at(sums[start:], offsets + feature_bins, weights)

    def conclude(self, sums: np.ndarray) -> StumpSplit | None:
        histograms = np.split(
            sums.reshape(self.n_classes, -1), self.starts[1:-1], axis=1
        )
        nonempty_bins = [np.flatnonzero(hist.any(axis=0)) for hist in histograms]
        side_weights = [
            _compute_left_right_weights(hist.take(idx, axis=1))
            for hist, idx in zip(histograms, nonempty_bins)
        ]
        impurities = [
            split_impurity(left, right, "gini") for left, right in side_weights
        ]
        min_impurities = [impurity.min(initial=math.inf) for impurity in impurities]
        if min(min_impurities) == math.inf:
            return None
        feature = int(
            np.argmax(np.array(min_impurities) <= min(min_impurities) + TIE_TOLERANCE)
        )
        split_idx = np.argmax(
            impurities[feature] <= min(min_impurities) + TIE_TOLERANCE
        )
        left, right = side_weights[feature]
        return StumpSplit(
            feature,
            nonempty_bins[feature][split_idx : split_idx + 2],
            left[:, split_idx],
            right[:, split_idx],
        )


def strip_probe_for_tasks(probe: Probe) -> Probe:
    """Return the probe without the data that only ``conclude`` needs."""
    return probe._replace(parents=None) if isinstance(probe, SplitProbe) else probe


def quantize(values: np.ndarray, grid: float) -> np.ndarray:
    """Round values to the nearest multiple of ``grid``."""
    quantized = values * (1 / grid)
    np.rint(quantized, out=quantized)
    quantized *= grid
    return quantized


def _scatter(
    histograms: np.ndarray,
    nodes: np.ndarray,
    rows: np.ndarray | None,
    values: np.ndarray,
    features: Iterable[tuple[int, np.ndarray]],
) -> None:
    """Scatter-add the values of ``rows`` (all if None) into node histograms, for each feature."""
    offsets = nodes * histograms.shape[1]
    flat_histograms = histograms.reshape(-1)
    indices = np.empty(values.shape, np.intp)
    for start, bins in features:
        np.add(
            offsets,
            (bins if rows is None else gather(bins, rows)).astype(np.intp),
            out=indices,
        )
        np.add.at(flat_histograms[start:], indices.ravel(), values.ravel())


def _compute_left_right_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class weights left and right of each candidate split between adjacent bins."""
    return (
        np.cumsum(weights[:, :-1], axis=1),
        np.cumsum(weights[:, :0:-1], axis=1)[:, ::-1],
    )
