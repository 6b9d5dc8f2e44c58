"""Additive steps of a boosted model. Each updates a score matrix with one row per output.

During training, cuts are bin indices and steps operate on binned features. ``on_values`` converts
the cuts to thresholds, so the same code can score raw feature values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablelearn.learners.arrays import gather, add_threshold_tolerance
from tablelearn.learners.boosting.binning import Bins

# If a tree level reads at most this many bytes per row, evaluate all of its cuts on all rows.
# That takes a few vector instructions, which is cheaper than a per-row lookup of the cut.
COMPARED_BYTES = 8


class Cuts(NamedTuple):
    """The subset of ``Level`` fields needed to route rows."""

    feature: np.ndarray
    cut: np.ndarray


class Level(NamedTuple):
    """One depth level of a boosting round's trees, with one entry per node slot.

    At depth 0, slot ``k`` is the root of the tree for output ``k``. A row in slot ``s`` moves to
    slot ``2s``, or to ``2s + 1`` if its feature value exceeds the cut. An unsplit slot has no gain
    and a cut that no value exceeds. ``cover`` is the sum of the Hessians of the slot's rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    cover: np.ndarray


class TreeRouter:
    """Routes rows through a boosting round's trees, caching the levels already traversed."""

    def __init__(self, features: np.ndarray, outputs: int):
        self.features = features
        self._slots = np.arange(outputs, dtype=np.min_scalar_type(outputs))[:, None]
        self._turns: list[np.ndarray] = []

    def slots(self, levels: Sequence[Cuts | Level]) -> np.ndarray:
        """Return the slot index for each output and row after traversing ``levels``."""
        for level in levels[len(self._turns) :]:
            is_narrow = self.features.itemsize << len(self._turns) <= COMPARED_BYTES
            goes_right = (
                self._by_all_cuts(level) if is_narrow else self._by_own_cut(level)
            )
            parent_slots = self._slots.astype(
                np.min_scalar_type(2 * len(level.cut)), copy=False
            )
            self._slots = parent_slots + parent_slots + goes_right.view(np.uint8)
            self._turns.append(goes_right)
        slots = self._slots.astype(np.intp)
        return slots if levels else slots.repeat(self.features.shape[1], axis=1)

    def _by_all_cuts(self, level: Cuts | Level) -> np.ndarray:
        """Evaluate every cut, then select each row's result by halving on each previous branch."""
        exceeds = self.features[level.feature] > level.cut[:, None]
        exceeds = exceeds.reshape(
            len(self._slots), 1 << len(self._turns), exceeds.shape[1]
        )
        for went_right in self._turns:
            half = exceeds.shape[1] // 2
            left = exceeds[:, :half]
            exceeds = left ^ exceeds[:, half:]
            exceeds &= went_right[:, None]
            exceeds ^= left
        return exceeds[:, 0]

    def _by_own_cut(self, level: Cuts | Level) -> np.ndarray:
        slots = self._slots.astype(np.intp)
        n_rows = self.features.shape[1]
        flat_indices = gather(level.feature * n_rows, slots)
        flat_indices += np.arange(n_rows)
        return gather(self.features, flat_indices) > gather(level.cut, slots)


class Start(NamedTuple):
    """The initial step: a constant base score. Also sets the ``grid`` for sums during training."""

    values: np.ndarray
    grid: float | None = None

    def add_to(self, scores: np.ndarray, router: TreeRouter) -> None:
        """Add the base score to ``scores`` in place."""
        scores += self.values[:, None]

    def on_values(self, bins: Bins) -> Start:
        """Return this step unchanged, since it does not depend on binning."""
        return self


class Trees(NamedTuple):
    """One tree per output, with the ``values`` and ``cover`` of the leaf slots."""

    levels: tuple[Level, ...]
    values: np.ndarray
    cover: np.ndarray

    def add_to(self, scores: np.ndarray, router: TreeRouter) -> None:
        """Add each row's leaf values to ``scores`` in place."""
        scores += gather(self.values, router.slots(self.levels))

    def on_values(self, bins: Bins) -> Trees:
        """Return a copy with bin indices converted to raw feature thresholds."""
        levels = (
            level._replace(cut=bins.threshold(level.feature, level.cut))
            for level in self.levels
        )
        return self._replace(levels=tuple(levels))


class Stump(NamedTuple):
    """A decision stump that votes for class ``left`` or ``right`` with weight ``alpha``."""

    feature: int
    cut: float
    left: int
    right: int
    error: float
    alpha: float

    def add_to(self, scores: np.ndarray, router: TreeRouter) -> None:
        """Add each row's weighted vote to ``scores`` in place."""
        goes_right = router.features[self.feature] > add_threshold_tolerance(self.cut)
        scores[self.left] += self.alpha * ~goes_right
        scores[self.right] += self.alpha * goes_right

    def classes(self, router: TreeRouter) -> np.ndarray:
        """Return the predicted class for each of the router's rows."""
        goes_right = router.features[self.feature] > add_threshold_tolerance(self.cut)
        return self.left + (self.right - self.left) * goes_right

    def on_values(self, bins: Bins) -> Stump:
        """Return a copy with the bin index converted to a raw feature threshold."""
        return self._replace(cut=float(bins.threshold(self.feature, self.cut)))


Step = Start | Trees | Stump
