"""Base class for boosters, with shared fitting and cross-validation logic."""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tablelearn.errors import NothingToLearn
from tablelearn.learners.arrays import to_matrix, to_vector
from tablelearn.learners.boosting.model import BoostedModel, iter_staged_outputs
from tablelearn.learners.boosting.passes import ProblemMetadata, StepPlan
from tablelearn.learners.boosting.steps import Step
from tablelearn.learners.boosting.together import fit_boosters
from tablelearn.learners.examples import Examples
from tablelearn.learners.models import Learner, build_held_out_batch, score_folds
from tablelearn.operators.splits import Folds


@dataclass(frozen=True)
class Booster(Learner):
    """Base learner that runs up to ``n_estimators`` rounds, each scaled by ``learning_rate``."""

    n_estimators: int = 50
    learning_rate: float = 0.1

    # Candidates with the same max_bins share binned data. None means one bin per distinct value.
    max_bins = None

    @abstractmethod
    def plan_step(self, problem: ProblemMetadata, history: Sequence[Step]) -> StepPlan:
        """Yield probes, receive their results, and return the next step or None to stop."""

    @abstractmethod
    def link(self, scores: np.ndarray, history: Sequence[Step]) -> np.ndarray:
        """Convert the raw scores accumulated over ``history`` to model outputs."""

    @property
    def effort(self) -> float:
        """Estimated cost per row and round, used to balance fits across tasks."""
        return 1

    def recall(self, history: Sequence[Step]) -> Sequence[Step]:
        """Return the previous steps that ``plan_step`` needs."""
        return history

    def fit(self, examples: Examples) -> BoostedModel:
        """Fit on all rows without collecting them to the driver."""
        fitted = fit_boosters(
            [self], to_problem_rows(examples, lit(0)), examples.outputs
        )
        if not fitted:
            raise NothingToLearn("Boosting needs training rows")
        return BoostedModel(examples.features, examples.labels, self, fitted[0, 0])

    @staticmethod
    def held_out(
        candidates: Mapping[int, Booster], examples: Examples, folds: Folds
    ) -> DataFrame:
        """Return out-of-fold predictions, sharing fits that differ only in ``n_estimators``.

        Only the longest such candidate is fitted; the others are prefixes of its steps.
        Each fold is a separate problem, so validation rows never leak into its model.
        """
        runs = plan_booster_runs(candidates)
        n_features = len(examples.features)
        train_folds = F.filter(
            lit(list(folds.numbers)), lambda f: folds.trains_on(folds.assigned, f)
        )
        train_df = to_problem_rows(examples, explode(train_folds))
        fitted = fit_boosters([run.booster for run in runs], train_df, examples.outputs)
        models_by_fold = defaultdict(list)
        for (fold, run_idx), steps in fitted.items():
            models_by_fold[fold].append((runs[run_idx], steps))

        def score_fold(
            fold: int, fits: list, table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            features = np.ascontiguousarray(to_matrix(table["vector"], n_features).T)
            for (booster, config_ids), steps in fits:
                for n_rounds, outputs in iter_staged_outputs(
                    booster, steps, features, config_ids
                ):
                    scored = booster.condensed(to_vector(table["target"]), outputs)
                    yield from (
                        build_held_out_batch(config_id, fold, *scored)
                        for config_id in config_ids[n_rounds]
                    )

        validation_df = to_problem_rows(examples, folds.assigned).withColumnRenamed(
            "problem", "fold"
        )
        return score_folds(validation_df, models_by_fold, score_fold)

    def condensed(self, target: np.ndarray, outputs: np.ndarray) -> tuple:
        """Reduce held-out rows to a minimal (target, weight, outputs) with the same score."""
        return target, 1, outputs


class BoosterRun(NamedTuple):
    """A booster to fit and the IDs of the candidates it covers, keyed by number of rounds."""

    booster: Booster
    config_ids: dict[int, list[int]]


def plan_booster_runs(candidates: Mapping[int, Booster]) -> list[BoosterRun]:
    """Group the candidates into the fewest fits that cover them all."""
    ids_by_booster = defaultdict(lambda: defaultdict(list))
    for config_id, booster in candidates.items():
        ids_by_booster[replace(booster, n_estimators=0)][booster.n_estimators].append(
            config_id
        )
    return [
        BoosterRun(replace(booster, n_estimators=max(ids)), dict(ids))
        for booster, ids in ids_by_booster.items()
    ]


def to_problem_rows(examples: Examples, problem_col: Column) -> DataFrame:
    """Project the examples to the input schema of ``fit_boosters``."""
    return examples.rows.select(
        problem_col.alias("problem"),
        examples.vector.alias("vector"),
        examples.target.alias("target"),
        examples.draw.alias("draw"),
    )
