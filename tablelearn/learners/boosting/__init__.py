"""Boosted trees for regression and for binary or multiclass classification.

Features are binned once. Each boosting round then makes a few passes over the data, in which
every block of rows contributes to a small histogram and Spark aggregates the histograms and
selects the best splits.
"""

from tablelearn.learners.boosting.adaptive import AdaptiveBoosting
from tablelearn.learners.boosting.gradient import (
    GradientBoosting,
    NewtonBoosting,
    NewtonRegressor,
)
from tablelearn.learners.boosting.model import BoostedModel

__all__ = [
    "AdaptiveBoosting",
    "BoostedModel",
    "GradientBoosting",
    "NewtonBoosting",
    "NewtonRegressor",
]
