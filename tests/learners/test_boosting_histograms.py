"""Tests for building histograms for a subset of the nodes in a tree level."""

import numpy as np
import pytest

from tablelearn.learners.boosting import probes
from tablelearn.learners.boosting.binning import Block
from tablelearn.learners.boosting.steps import Cuts


@pytest.mark.parametrize(("slot", "is_picked"), [(0, False), (1, True)])
def test_filters_rows_only_for_small_nodes(slot, is_picked, monkeypatch):
    row_filters = []
    original_scatter = probes._scatter
    monkeypatch.setattr(
        probes,
        "_scatter",
        lambda *args: row_filters.append(args[2]) or original_scatter(*args),
    )
    bins = np.arange(100) % 10
    values = np.arange(100) + 1j
    state = probes.FitState(
        Block(bins[None], np.zeros(100), np.arange(100)), np.zeros((1, 100))
    )
    levels = (Cuts(np.array([0]), np.array([8])),)
    probe = probes.SplitProbe(
        lambda *_: values[None], np.array([0, 10]), levels, [slot], 1.0
    )
    histogram = np.zeros(probe.size)
    probe.add_to(histogram, state)
    expected = [
        values[bins == bin_id].sum() * ((bin_id > 8) == slot) for bin_id in range(10)
    ]
    assert histogram.view(complex).tolist() == expected
    assert [rows is not None for rows in row_filters] == [is_picked]
