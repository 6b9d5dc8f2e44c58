"""Tests for bundling low-cardinality features into a single histogram."""

import numpy as np

from tablelearn.learners.boosting import BoostedModel, NewtonRegressor
from tablelearn.learners.boosting.binning import Bins, Block
from tablelearn.learners.boosting.passes import (
    ProblemMetadata,
    init_fit_states,
    fit_booster_locally,
)
from tests.support import plain


def test_bundles_low_cardinality_features_and_matches_reference():
    rng = np.random.default_rng(0)
    shift, flag, high_cardinality = (rng.integers(n, size=3_000) for n in (8, 2, 100))
    values = np.column_stack([high_cardinality, shift, flag, shift * 3 % 8]).astype(
        float
    )
    target = values @ [0.05, 1, 3, -1] + rng.normal(size=3_000)
    bins = Bins.of_values(values, 256)
    booster = NewtonRegressor(4, 0.3, 3)
    block = Block(bins.assign(values), target, np.arange(3_000))
    assert sorted(init_fit_states(block, [(0, 0)], 1)[0][0, 0].bundle.features) == [
        1,
        2,
        3,
    ]
    steps = fit_booster_locally(
        booster, ProblemMetadata(3_000, bins, 1, np.abs(target).max()), block
    )
    actual = BoostedModel((), None, booster, steps).outputs(values)[:, 0]
    np.testing.assert_allclose(
        actual, plain.newton_regression(values, target, 4, 0.3, 3), atol=1e-8
    )
