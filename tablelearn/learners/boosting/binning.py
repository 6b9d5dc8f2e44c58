"""Feature binning: candidate split thresholds and blocks of binned training rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelearn.learners.arrays import midpoints, to_matrix, to_vector
from tablelearn.learners.boosting.parcels import pack_row_batches
from tablelearn.learners.boosting.value_counts import RANGE_KEYS, compute_value_counts
from tablelearn.limits import BROADCAST_ROWS
from tablelearn.session import checkpoint

# Gaps smaller than this, relative to a feature's typical magnitude, are treated as rounding error.
ROUNDING_TOLERANCE = 1e-9

# Fractional position of a threshold between two adjacent values. Measurements are quantized and
# can fall exactly on the midpoint, where floating-point error would decide the side of the split.
GAP_FRACTION = math.sqrt(2) / 3


class TooManyValuesError(Exception):
    """One bin per distinct value was requested, but that exceeds the histogram size limit."""


@dataclass(frozen=True)
class Bins:
    """Ascending ``thresholds`` per feature, where threshold ``b`` is the upper bound of bin ``b``.

    If each bin holds a single value, ``values`` lists them.
    """

    thresholds: list[np.ndarray]
    values: list[np.ndarray] | None = None

    @classmethod
    def of_values(cls, values: np.ndarray, max_bins: int) -> Bins:
        """Compute the same bins as ``compute_bins_per_problem`` for an in-memory feature matrix."""
        feature_bounds = []
        for column in values.T:
            distinct, counts = np.unique(column, return_counts=True)
            _, *bounds = _compute_bin_bounds(
                distinct, counts, (0, 0), (len(column), len(distinct)), max_bins
            )
            feature_bounds.append(bounds)
        return cls.between(feature_bounds)

    @classmethod
    def between(cls, feature_bounds: Sequence[tuple[np.ndarray, np.ndarray]]) -> Bins:
        """Build thresholds from the minimum and maximum values of each feature's ascending bins."""
        thresholds = []
        for bin_mins, bin_maxs in feature_bounds:
            gaps = bin_mins[1:] - bin_maxs[:-1]
            exceeds_tolerance = gaps > ROUNDING_TOLERANCE * np.quantile(
                np.abs(bin_mins), 0.5, method="lower"
            )
            thresholds.append((bin_maxs[:-1] + GAP_FRACTION * gaps)[exceeds_tolerance])
        return cls(thresholds)

    @classmethod
    def by_value(cls, values: Sequence[np.ndarray]) -> Bins:
        """Build one bin per value from each feature's sorted distinct values."""
        return cls(
            [midpoints(distinct[:-1], distinct[1:]) for distinct in values],
            list(values),
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """Each feature's start offset in the flattened histogram, followed by the total size."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.thresholds)])

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(map(len, self.thresholds)))

    def assign(self, values: np.ndarray) -> np.ndarray:
        """Map ``(n_rows, n_features)`` values to ``(n_features, n_rows)`` bin indices."""
        pairs = zip(self.thresholds, values.T)
        return np.array(
            [np.searchsorted(edges, column) for edges, column in pairs], self.dtype
        )

    def locate(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat histogram indices to feature and bin indices."""
        features = np.searchsorted(self.starts, flat_indices, side="right") - 1
        return features, flat_indices - self.starts[features]

    def threshold(self, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the upper bound of each bin, which is infinity for a feature's last bin."""
        return self._upper_ends[self.starts[features] + bins]

    @cached_property
    def _upper_ends(self) -> np.ndarray:
        return np.concatenate([np.append(edges, math.inf) for edges in self.thresholds])


def compute_bins_per_problem(
    df: DataFrame, max_bins: int | None, row_counts: Mapping[int, int] | None = None
) -> dict[int, Bins]:
    """Compute the bins for each ``problem`` from exact value counts of the ``vector`` column.

    A feature with at most ``max_bins`` distinct values gets one bin per value, however rare.
    Otherwise it gets equal-frequency bins, with each value assigned by its midrank.
    Pass ``row_counts`` if the number of rows per problem is already known.
    """
    packed_df = pack_row_batches(df)
    row_counts = row_counts or dict(packed_df.groupBy("problem").sum("n").collect())
    counts_df = checkpoint(compute_value_counts(packed_df, row_counts))
    n_rows = Counter()
    n_values = Counter()
    offsets = {}
    for problem, feature, range_id, n, n_distinct in sorted(
        counts_df[*RANGE_KEYS, "n", "n_values"].collect()
    ):
        offsets[problem, feature, range_id] = (
            n_rows[problem, feature],
            n_values[problem, feature],
        )
        n_rows[problem, feature] += n
        n_values[problem, feature] += n_distinct
    if max_bins is None and n_values.total() > BROADCAST_ROWS.of(df.sparkSession):
        raise TooManyValuesError

    def compute_range_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, key in enumerate(
                zip(*(batch[name].to_pylist() for name in RANGE_KEYS))
            ):
                values, counts = (
                    to_vector(batch[name][i].values) for name in ("values", "counts")
                )
                totals = n_rows[key[:2]], n_values[key[:2]]
                range_bins = _compute_bin_bounds(
                    values, counts, offsets[key], totals, max_bins
                )
                key_cols = [
                    np.full(len(range_bins[0]), key_value) for key_value in key[:2]
                ]
                yield pa.record_batch(
                    [*key_cols, *range_bins], [*RANGE_KEYS[:2], "number", "low", "high"]
                )

    schema = "problem long, feature long, number long, low double, high double"
    bounds_pdf = counts_df.mapInArrow(compute_range_bins, schema).toArrow().to_pandas()
    bounds_by_problem = defaultdict(list)
    for (problem, _), group in bounds_pdf.sort_values("low").groupby(
        ["problem", "feature"]
    ):
        _, *bounds = _merge_ranges_by_bin(
            *(group[name].to_numpy() for name in ("number", "low", "high"))
        )
        bounds_by_problem[int(problem)].append(bounds)
    return {
        problem: (
            Bins.between(bounds)
            if max_bins
            else Bins.by_value([low for low, _ in bounds])
        )
        for problem, bounds in bounds_by_problem.items()
    }


def _compute_bin_bounds(
    values: np.ndarray,
    counts: np.ndarray,
    offsets: tuple[int, int],
    totals: tuple[int, int],
    max_bins: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bin's index, minimum and maximum within one range of a feature's sorted values.

    ``offsets`` holds the row count and distinct count below the range, and ``totals`` holds the
    same counts for the whole feature.
    """
    bin_indices = offsets[1] + np.arange(len(values))
    if max_bins is not None and totals[1] > max_bins:
        bin_indices = (
            (2 * (offsets[0] + np.cumsum(counts)) - counts)
            * max_bins
            // (2 * totals[0])
        )
    return _merge_ranges_by_bin(bin_indices, values, values)


def _merge_ranges_by_bin(
    bin_indices: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent value ranges that share a bin index. The ranges must be in ascending order."""
    group_starts = np.flatnonzero(np.diff(bin_indices, prepend=-1))
    return (
        bin_indices[group_starts],
        low[group_starts],
        np.maximum.reduceat(high, group_starts),
    )


class Block(NamedTuple):
    """A block of binned training rows. The last axis of every array indexes the rows."""

    bins: np.ndarray
    target: np.ndarray
    draw: np.ndarray

    @classmethod
    def from_table(cls, bins: Bins, table: pa.Table) -> Block:
        """Build a block from an Arrow table with ``vector``, ``target`` and ``draw`` columns."""
        binned = bins.assign(to_matrix(table["vector"], len(bins.thresholds)))
        return cls(
            binned,
            to_vector(table["target"]),
            to_vector(table["draw"]).astype(np.int32),
        )

    def pieces(self, max_rows: int) -> list[Block]:
        """Split into evenly sized blocks of at most ``max_rows`` rows."""
        n_chunks = max(1, math.ceil(len(self.target) / max_rows))
        field_chunks = (np.array_split(values, n_chunks, axis=-1) for values in self)
        return [
            Block(*map(np.ascontiguousarray, chunk)) for chunk in zip(*field_chunks)
        ]
