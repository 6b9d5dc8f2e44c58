"""Tests for histogram subtraction: a node's histogram is its parent's minus its sibling's."""

import numpy as np
import pytest

from tablelearn.learners import blocks
from tablelearn.learners.boosting import (
    BoostedModel,
    GradientBoosting,
    NewtonBoosting,
    NewtonRegressor,
    gradient,
)
from tablelearn.learners.boosting.binning import Bins, Block
from tablelearn.learners.boosting.passes import ProblemMetadata, fit_booster_locally
from tablelearn.learners.boosting.probes import SplitProbe
from tests.support import plain
from tests.support.limits import limits


@pytest.mark.parametrize("kind", [GradientBoosting, NewtonBoosting])
def test_aggregates_one_child_per_split_and_matches_reference(kind, monkeypatch):
    def spy_add_to(probe, *args):
        nodes_by_depth.add((len(probe.levels), len(probe.slots)))
        original_add_to(probe, *args)

    nodes_by_depth = set()
    original_add_to = SplitProbe.add_to
    monkeypatch.setattr(SplitProbe, "add_to", spy_add_to)
    rng = np.random.default_rng(0)
    values = rng.integers(10, size=(4_000, 3)).astype(float)
    labels = np.digitize(values.sum(axis=1) + 3 * rng.normal(size=4_000), [11, 16])
    bins = Bins.of_values(values, 256)
    booster = kind(3, 0.3, 3)
    block = Block(bins.assign(values), labels, np.arange(4_000))
    steps = fit_booster_locally(booster, ProblemMetadata(4_000, bins, 3, 2), block)
    model = BoostedModel((), None, booster, steps)
    expected = plain.softmax_boosting(
        values, labels, 3, 0.3, 3, newton=kind is NewtonBoosting
    )
    np.testing.assert_allclose(model.outputs(values), expected, atol=1e-9)
    assert nodes_by_depth == {(0, 3), (1, 3), (2, 6)}


def test_histogram_subtraction_with_shuffle_aggregation(spark, examples, monkeypatch):
    booster = NewtonRegressor(2, max_depth=5, subsample=0.8)
    data = examples("amount")
    expected = booster.fit(data).nodes(spark).collect()
    monkeypatch.setattr(gradient, "ENTRIES_PER_KEPT_BIN", 1)
    monkeypatch.setattr(blocks, "COLLECTED_BYTES", 100)
    with limits(spark, block_rows=200):
        assert booster.fit(data).nodes(spark).collect() == expected
