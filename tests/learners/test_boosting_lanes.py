"""Tests for running a large grid search as concurrent batches."""

import threading

from tablelearn.learners.boosting import GradientBoosting, together
from tablelearn.learners.tuning import ACCURACY, grid_search
from tests.support.limits import limits


def test_concurrent_batches_match_single_batch_scores(spark, examples, monkeypatch):
    def boost_after_barrier(boosters, *args):
        batch_sizes.append(len(boosters))
        barrier.wait(timeout=120 if len(boosters) < 4 else 0)
        return original_boost(boosters, *args)

    grid = {"learning_rate": (0.1, 0.5), "subsample": (0.8, 1.0)}
    search_args = GradientBoosting(2, max_depth=2), examples("grade"), grid, ACCURACY
    expected = grid_search(*search_args).fold_scores
    batch_sizes = []
    barrier = threading.Barrier(2)
    original_boost = together.boost
    monkeypatch.setattr(together, "boost", boost_after_barrier)
    with limits(
        spark, task_rows=8_000 // spark.sparkContext.defaultParallelism, block_rows=200
    ):
        assert grid_search(*search_args).fold_scores == expected
    assert batch_sizes == [2, 2]
