"""Multiclass AdaBoost (SAMME) with decision stumps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, exp, get, lit, when

from tablelearn.learners.arrays import add_threshold_tolerance, midpoints
from tablelearn.learners.boosting.binning import TooManyValuesError
from tablelearn.learners.boosting.booster import Booster, plan_booster_runs
from tablelearn.learners.boosting.gradient import softmax
from tablelearn.learners.boosting.model import BoostedModel
from tablelearn.learners.boosting.passes import ProblemMetadata, StepPlan
from tablelearn.learners.boosting.probes import StumpProbe
from tablelearn.learners.boosting.sorted_stump import find_best_stump_split
from tablelearn.learners.boosting.steps import Start, Step, Stump
from tablelearn.learners.cart.rules import TIE_TOLERANCE
from tablelearn.learners.examples import Examples
from tablelearn.operators.frames import create_local_df, union_all
from tablelearn.operators.splits import Folds


@dataclass(frozen=True)
class AdaptiveBoosting(Booster):
    """AdaBoost classifier whose stumps minimize weighted Gini impurity over all exact midpoints.

    Each stump has weight ``alpha = learning_rate * (ln((1 - error) / error) + ln(K - 1))``, and
    the weights of the rows it misclassifies are multiplied by ``exp(alpha)``. Training stops early
    at a stump with zero error, which is kept, or one no better than chance, which is discarded.

    Every distinct value gets its own bin. If the cardinality is too high for that, each round
    falls back to a distributed sort, which produces the same stumps.
    """

    def plan_step(self, problem: ProblemMetadata, steps: Sequence[Step]) -> StepPlan:
        if not steps:
            return Start(np.zeros(problem.outputs))
        if _has_zero_error(steps):
            return None
        split = yield StumpProbe(
            problem.outputs, problem.bins.starts, _compute_weight_shift(steps)
        )
        if split is None:
            return None
        values = problem.bins.values[split.feature]
        threshold = midpoints(*values[split.bins])
        split_bin = (
            int(
                np.searchsorted(
                    values, add_threshold_tolerance(threshold), side="right"
                )
            )
            - 1
        )
        return self._stump(split.feature, split_bin, split.left, split.right)

    def link(self, scores: np.ndarray, steps: Sequence[Step]) -> np.ndarray:
        """Convert raw scores to class probabilities.

        Each stump adds ``alpha`` to its predicted class and subtracts ``alpha / (K - 1)`` from
        every other class.
        """
        n_classes = len(scores)
        scale = (n_classes - 1) ** 2 * sum(stump.alpha for stump in steps[1:])
        return softmax(scores * (n_classes / scale if scale else 0.0))

    def fit(self, examples: Examples) -> BoostedModel:
        try:
            return super().fit(examples)
        except TooManyValuesError:
            return self.fit_by_sorting(examples)

    @staticmethod
    def held_out(
        candidates: Mapping[int, AdaptiveBoosting], examples: Examples, folds: Folds
    ) -> DataFrame:
        try:
            return Booster.held_out(candidates, examples, folds)
        except TooManyValuesError:
            return _predict_held_out_by_sorting(candidates, examples, folds)

    def fit_by_sorting(self, examples: Examples) -> BoostedModel:
        """Fit by sorting instead of binning, which supports features of any cardinality."""
        n_classes = examples.outputs
        label_index = examples.target
        initial_step = Start(np.zeros(n_classes))
        model = BoostedModel(examples.features, examples.labels, self, (initial_step,))
        while len(model.steps) <= self.n_estimators and not _has_zero_error(
            model.steps
        ):
            weight = exp(
                _compute_weight_shift(model.steps) - get("_votes", label_index)
            )
            class_weights = [
                when(label_index == k, weight).otherwise(0.0) for k in range(n_classes)
            ]
            weighted_df = model.with_scores(examples.rows, "_votes").select(
                examples.vector.alias("vector"), array(*class_weights).alias("weights")
            )
            best_split = find_best_stump_split(weighted_df, n_classes)
            stump = best_split and self._stump(*best_split)
            if stump is None:
                break
            model = replace(model, steps=(*model.steps, stump))
        return model

    def _stump(
        self, feature: int, threshold: float, left: np.ndarray, right: np.ndarray
    ) -> Stump | None:
        """Build a stump from a split's class weights, or return None if no better than chance."""
        n_classes = len(left)
        total_weight = left.sum() + right.sum()
        leaf_classes = [
            int(np.argmax(side >= side.max() - TIE_TOLERANCE * total_weight))
            for side in (left, right)
        ]
        error = float(
            (
                np.delete(left, leaf_classes[0]).sum()
                + np.delete(right, leaf_classes[1]).sum()
            )
            / total_weight
        )
        if error <= 0:
            return Stump(feature, threshold, *leaf_classes, error=0.0, alpha=1.0)
        if error >= 1 - 1 / n_classes - TIE_TOLERANCE:
            return None
        alpha = self.learning_rate * (
            math.log((1 - error) / error) + math.log(n_classes - 1)
        )
        return Stump(feature, threshold, *leaf_classes, error, alpha)


def _predict_held_out_by_sorting(
    candidates: Mapping[int, AdaptiveBoosting], examples: Examples, folds: Folds
) -> DataFrame:
    df, fold_dfs = examples.rows, []
    for run in plan_booster_runs(candidates):
        config_rows = [
            (n_rounds, i) for n_rounds, ids in run.config_ids.items() for i in ids
        ]
        configs_df = create_local_df(
            df.sparkSession, config_rows, "round_no int, config_id int"
        )
        for fold in folds.numbers:
            training = examples.with_rows(
                df.filter(folds.trains_on(folds.assigned, fold))
            )
            validation = examples.with_rows(df.filter(folds.assigned == fold))
            staged_df = run.booster.fit_by_sorting(training).staged(
                validation, run.config_ids
            )
            scored_df = staged_df.join(broadcast(configs_df), "round_no").drop(
                "round_no"
            )
            fold_dfs.append(
                scored_df.withColumns({"fold": lit(fold), "weight": lit(1)})
            )
    return union_all(*fold_dfs)


def _has_zero_error(steps: Sequence[Step]) -> bool:
    return len(steps) > 1 and steps[-1].error == 0


def _compute_weight_shift(steps: Sequence[Step]) -> float:
    """Return the shift that normalizes ``exp(shift - votes for the true class)`` to mean 1."""
    return -sum(
        math.log(s.error + (1 - s.error) * math.exp(-s.alpha)) for s in steps[1:]
    )
