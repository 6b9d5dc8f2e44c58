"""Tests for routing rows through the trees of a boosting round."""

import numpy as np
import pytest

from tablelearn.learners.boosting import steps
from tablelearn.learners.boosting.steps import Cuts, TreeRouter


@pytest.mark.parametrize(("kind", "top"), [(np.uint8, 4), (np.uint16, 3), (float, 1)])
def test_routes_rows_to_nodes_and_skips_gather_at_top_levels(kind, top, monkeypatch):
    gather_calls, original_gather = [], steps.gather
    monkeypatch.setattr(
        steps, "gather", lambda *args: gather_calls.append(1) or original_gather(*args)
    )
    rng = np.random.default_rng(0)
    features = rng.integers(200, size=(5, 300)).astype(kind)
    router = TreeRouter(features, 6)
    levels = []
    expected = np.arange(6)[:, None]
    for depth in range(9):
        feature, threshold = (rng.integers(n, size=6 << depth) for n in (5, 200))
        levels.append(Cuts(feature, threshold.astype(kind)))
        expected = 2 * expected + (
            features[feature[expected], np.arange(300)] > threshold[expected]
        )
        np.testing.assert_array_equal(router.slots(levels), expected)
        assert bool(gather_calls) == (depth >= top)
