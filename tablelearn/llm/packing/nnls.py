"""Non-negative least squares (NNLS) for a wide matrix with sparse columns."""

import numpy as np


def fit_repeats(
    patterns: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a repeat count per pattern so that the usage of each row best matches ``target``.

    A pattern lists the row indices it uses, one entry per use. This minimises the sum of
    ``weights * (usage - target) ** 2`` with the Lawson-Hanson active-set method. The solution has
    at most one positive count per row, so rounding the counts introduces little error.
    """
    active = _ActiveSet(patterns, weights)
    row_indices = np.ascontiguousarray(patterns.T)
    rhs = (weights * target)[row_indices].sum(axis=0)
    norms = np.sqrt(
        sum(weights[a] * (a == b) for a in row_indices for b in row_indices)
    )
    tolerance = 1e-9 * (rhs / norms).max(initial=0)
    counts = np.zeros(0)
    for _ in range(10 * len(target)):
        active_patterns = patterns[active.members]
        usage = np.bincount(
            active_patterns.ravel(),
            np.repeat(counts, active_patterns.shape[1]),
            len(target),
        )
        neg_gradient = (weights * (target - usage))[row_indices].sum(axis=0) / norms
        neg_gradient[active.members] = 0
        if neg_gradient.max(initial=0) <= tolerance or not active.add(
            int(neg_gradient.argmax())
        ):
            break
        counts = np.append(counts, 0.0)
        # Step towards the unconstrained optimum, removing each pattern whose count reaches 0.
        while ((optimum := active.solve(rhs)) < 0).any():
            negative_indices = np.flatnonzero(optimum < 0)
            step_sizes = counts[negative_indices] / (
                counts[negative_indices] - optimum[negative_indices]
            )
            counts = np.maximum(counts + step_sizes.min() * (optimum - counts), 0)
            drop_index = negative_indices[step_sizes.argmin()]
            active.swap_out(drop_index)
            counts[drop_index] = counts[-1]
            counts = counts[:-1]
        counts = optimum
    repeats = np.zeros(len(patterns))
    repeats[active.members] = counts
    return repeats


class _ActiveSet:
    """The active patterns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray) -> None:
        self.patterns, self.weights = patterns, weights
        self.members = np.zeros(0, np.int64)
        self.storage = np.zeros((len(weights) + 1, len(weights) + 1))

    @property
    def inverse(self) -> np.ndarray:
        return self.storage[: len(self.members), : len(self.members)]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        return self.inverse @ rhs[self.members]

    def add(self, pattern_index: int) -> bool:
        """Add a pattern, or return False if it is linearly dependent on the active patterns."""
        rows = self.patterns[pattern_index]
        column = np.bincount(rows, minlength=len(self.weights)) * self.weights
        inner_products = column[self.patterns[self.members]].sum(axis=1)
        squared_norm = column[rows].sum()
        nonzero = np.flatnonzero(inner_products)
        projection = inner_products[nonzero] @ self.inverse[nonzero]
        schur_complement = squared_norm - inner_products @ projection
        if schur_complement <= 1e-10 * squared_norm:
            return False
        self.members = np.append(self.members, pattern_index)
        inverse = self.inverse
        direction = np.append(projection, -1.0)
        inverse[-1, :] = inverse[:, -1] = 0
        _add_outer_product(inverse, direction, 1 / schur_complement)
        return True

    def swap_out(self, index: int) -> None:
        """Remove the member at ``index`` by replacing it with the last member."""
        inverse = self.inverse
        _add_outer_product(inverse, inverse[index].copy(), -1 / inverse[index, index])
        inverse[index, :] = inverse[-1, :]
        inverse[:, index] = inverse[:, -1]
        self.members[index] = self.members[-1]
        self.members = self.members[:-1]


def _add_outer_product(matrix: np.ndarray, vector: np.ndarray, scale: float) -> None:
    """Add ``scale`` times the vector's outer product in place, in blocks that fit the CPU cache."""
    for start in range(0, len(vector), 64):
        matrix[start : start + 64] += np.outer(
            scale * vector[start : start + 64], vector
        )
