"""Tests for how often a fit persists its blocks."""

import numpy as np
from pyspark import RDD

from tablelearn.learners.boosting import NewtonRegressor
from tests.support import plain
from tests.support.limits import limits


def test_persists_every_second_step_for_shallow_trees(
    spark, examples, rows, values, monkeypatch
):
    persisted_rdds, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda *args: persisted_rdds.append(args[0]) or original_persist(*args),
    )
    with limits(spark, block_rows=200):
        model = NewtonRegressor(5, 0.3, 2).fit(examples("amount"))
    expected = plain.newton_regression(values, rows["amount"].to_numpy(), 5, 0.3, 2)
    np.testing.assert_allclose(model.outputs(values)[:, 0], expected, atol=1e-8)
    assert [rdd.is_cached for rdd in persisted_rdds] == [False] * 4
