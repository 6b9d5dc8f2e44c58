"""Exact value counts for every feature, shuffled as sorted arrays instead of individual rows."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablelearn.learners.arrays import to_list_array, to_matrix, to_vector
from tablelearn.learners.boosting.parcels import pack_row_batches, opened
from tablelearn.limits import GROUP_ROWS
from tablelearn.operators.groups import spread

RANGE_KEYS = ("problem", "feature", "part")

_COUNTS_SCHEMA = (
    "problem long, feature long, part long, values array<double>, counts array<long>"
)

# Rows sampled per range to estimate range boundaries. Affects partitioning only, not the counts.
SAMPLES_PER_RANGE = 32


def compute_value_counts(df: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
    """Count the feature values in ``vector``, returning one row per ``RANGE_KEYS`` combination.

    ``row_counts`` maps each problem to its number of rows. Each output row has the sorted distinct
    ``values``, their ``counts``, the row count ``n`` and the distinct count ``n_values``. Ranges
    are numbered by ``part`` in ascending value order, and each covers about ``GROUP_ROWS`` rows.
    """
    parcels = pack_row_batches(df)
    boundaries_bc = df.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(parcels, row_counts)
    )

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for problem, parcel in opened(batches):
            feature_counts = [
                _count_values_by_range(
                    problem,
                    feature,
                    column,
                    boundaries_bc.value.get((problem, feature), ()),
                )
                for feature, column in enumerate(parcel["vector"].T)
            ]
            yield from pa.Table.from_batches(
                feature_counts
            ).combine_chunks().to_batches()

    partial_counts_df = spread(
        parcels.mapInArrow(count_partition_values, _COUNTS_SCHEMA),
        sum(row_counts.values()),
        *RANGE_KEYS,
    )
    return partial_counts_df.groupBy(*RANGE_KEYS).applyInArrow(
        _merge_value_counts, f"{_COUNTS_SCHEMA}, n long, n_values long"
    )


def _sample_range_boundaries(
    parcels: DataFrame, row_counts: Mapping[int, int]
) -> dict[tuple[int, int], np.ndarray]:
    """Estimate range boundaries per ``(problem, feature)``, omitting single-range problems."""
    rows_per_range = GROUP_ROWS.of(parcels.sparkSession)
    range_counts = {
        problem: math.ceil(n / rows_per_range)
        for problem, n in row_counts.items()
        if n > rows_per_range
    }
    if not range_counts:
        return {}

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for problem, parcel in opened(batches):
            if problem in range_counts:
                values = parcel["vector"]
                values = values[
                    rng.random(len(values)) < SAMPLES_PER_RANGE / rows_per_range
                ]
                columns = {
                    "problem": np.full(len(values), problem),
                    "vector": to_list_array(values),
                }
                yield pa.record_batch(columns)

    sample_table = parcels.mapInArrow(
        sample_partition, "problem long, vector array<double>"
    ).toArrow()
    return {
        (problem, feature): column[
            np.arange(1, range_counts[problem]) * len(column) // range_counts[problem]
        ]
        for problem, columns in _iter_columns_by_problem(sample_table)
        for feature, column in enumerate(np.sort(columns))
    }


def _iter_columns_by_problem(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    if table.num_rows:
        problem_ids = to_vector(table["problem"])
        values = to_matrix(table["vector"], len(table["vector"][0]))
        for problem in np.unique(problem_ids).tolist():
            yield problem, values[problem_ids == problem].T


def _count_values_by_range(
    problem: int, feature: int, column: np.ndarray, boundaries: np.ndarray
) -> pa.RecordBatch:
    """Count one feature's values in a batch, by range. Adding 0.0 normalises -0.0 to 0.0."""
    values, counts = np.unique(column + 0.0, return_counts=True)
    offsets = np.array([0, *values.searchsorted(boundaries), len(values)], np.int32)
    range_ids = np.flatnonzero(np.diff(offsets))
    list_columns = [
        pa.ListArray.from_arrays(np.unique(offsets), array)
        for array in (values, counts)
    ]
    key_columns = [np.full(len(range_ids), key) for key in (problem, feature)]
    return pa.record_batch(
        [*key_columns, range_ids, *list_columns], [*RANGE_KEYS, "values", "counts"]
    )


def _merge_value_counts(blocks: pa.Table) -> pa.Table:
    list_columns = blocks["values"], blocks["counts"]
    flat_values, flat_counts = (
        to_vector(column.combine_chunks().flatten()) for column in list_columns
    )
    order = np.argsort(flat_values)
    values, run_lengths = np.unique(flat_values[order], return_counts=True)
    counts = np.add.reduceat(flat_counts[order], np.cumsum(run_lengths) - run_lengths)
    list_columns = [
        pa.ListArray.from_arrays([0, len(values)], array) for array in (values, counts)
    ]
    columns = [
        *blocks.select(RANGE_KEYS)[:1].columns,
        *list_columns,
        [counts.sum()],
        [len(values)],
    ]
    return pa.table(columns, [*RANGE_KEYS, "values", "counts", "n", "n_values"])
