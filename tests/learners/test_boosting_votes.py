"""Tests for the state that AdaBoost keeps between decision stumps."""

import numpy as np

from tablelearn.learners.boosting.binning import Block
from tablelearn.learners.boosting.probes import FitState
from tablelearn.learners.boosting.steps import TreeRouter, Stump


def test_fit_state_keeps_only_true_class_votes():
    rng = np.random.default_rng(0)
    block = Block(
        rng.integers(9, size=(2, 200)), rng.integers(4, size=200), np.arange(200)
    )
    state = FitState(block, np.zeros((4, 200)))
    votes = np.zeros((4, 200))
    for feature, left, right, alpha in [(0, 3, 1, 0.7), (1, 2, 2, 0.1), (1, 0, 3, 0.3)]:
        stump = Stump(feature, 4, left, right, 0.2, alpha)
        state = state.after(stump)
        stump.add_to(votes, TreeRouter(block.bins, 4))
    assert state.scores.tolist() == [votes[block.target, np.arange(200)].tolist()]
