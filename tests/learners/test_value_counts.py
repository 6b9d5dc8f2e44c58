"""Test exact value counts stored in value ranges of bounded size."""

import numpy as np
import pandas as pd

from tablelearn.learners.boosting.value_counts import RANGE_KEYS, compute_value_counts
from tests.support.limits import limits


def test_value_counts_are_exact_with_bounded_row_count_and_size(spark):
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [rng.normal(size=9_000), rng.choice([-0.0, 0.0, 1.0], 9_000)]
    )
    problem_ids = (np.arange(9_000) < 500).astype(int)
    df = spark.createDataFrame(
        pd.DataFrame({"problem": problem_ids, "vector": values.tolist()})
    )
    with limits(spark, group_rows=1_000, block_rows=700):
        actual = (
            compute_value_counts(df, {0: 8_500, 1: 500}).orderBy(*RANGE_KEYS).toPandas()
        )
    assert (
        len(actual) <= 13
        and actual.n_values.max() < 2_000
        and actual.n.sum() == values.size
    )
    for (problem_id, feature), group in actual.groupby(["problem", "feature"]):
        expected = np.unique(
            values[problem_ids == problem_id, feature], return_counts=True
        )
        for column, expected_array in zip(("values", "counts"), expected):
            np.testing.assert_array_equal(
                np.concatenate(group[column].tolist()), expected_array
            )
