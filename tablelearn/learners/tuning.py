"""Cross-validated grid search."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, get, lit, sqrt, xxhash64

from tablelearn.functions.numbers import array_argmax
from tablelearn.learners.examples import Examples
from tablelearn.learners.models import Learner, Model
from tablelearn.metrics.classification import accuracy
from tablelearn.metrics.ranking import roc_auc, roc_auc_ovr
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.groups import Groups
from tablelearn.operators.splits import Folds
from tablelearn.session import run_concurrently
from tablelearn.sources import files

ParamGrid = Mapping[str, Sequence[Any]]
FoldScores = dict[tuple[int, int], float | None]

PARAM_SQL_TYPES = {int: "int", float: "double", str: "string"}

# Folds evaluated concurrently in a checkpointed search. An interruption loses at most this many.
FOLDS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class Scoring:
    """The metric used to compare candidates.

    ``measure`` computes a ``score`` per candidate and fold from held-out predictions. Mean scores
    that are equal when rounded to ``decimals`` places tie. A fold without a score makes the mean
    null, unless ``skips_unscored_folds`` is set.
    """

    name: str
    measure: Callable[[DataFrame, Groups, Examples], DataFrame]
    higher_is_better: bool = True
    decimals: int | None = None
    skips_unscored_folds: bool = False

    def mean(self, scores: Sequence[float | None]) -> float | None:
        """Return the unweighted mean of the fold scores."""
        valid_scores = [score for score in scores if score is not None]
        has_mean = valid_scores and (
            self.skips_unscored_folds or len(valid_scores) == len(scores)
        )
        return fmean(valid_scores) if has_mean else None

    def merit(self, score: float | None) -> float:
        """Convert a score to a sort key where higher is always better."""
        if score is None:
            return float("-inf")
        rounded = score if self.decimals is None else round(score, self.decimals)
        return rounded if self.higher_is_better else -rounded


def _accuracy(held_out: DataFrame, groups: Groups, examples: Examples) -> DataFrame:
    predictions_df = held_out.withColumn("predicted", array_argmax("outputs"))
    score = accuracy("target", "predicted", "weight")
    return predictions_df.groupBy(*groups.keys).agg(score.alias("score"))


def _binary_auc(held_out: DataFrame, groups: Groups, examples: Examples) -> DataFrame:
    auc_df = roc_auc(held_out, col("target") == 1, get("outputs", 1), groups, "weight")
    return auc_df.withColumnRenamed("roc_auc", "score")


def _weighted_auc(held_out: DataFrame, groups: Groups, examples: Examples) -> DataFrame:
    auc_df = roc_auc_ovr(
        held_out, "target", "outputs", range(examples.outputs), groups, "weight"
    )
    return auc_df.filter(col("item") == "weighted").withColumnRenamed(
        "roc_auc", "score"
    )


def _rmse(held_out: DataFrame, groups: Groups, examples: Examples) -> DataFrame:
    error = col("target") - get("outputs", 0)
    mse = F.sum(col("weight") * error * error) / F.sum("weight")
    return held_out.groupBy(*groups.keys).agg(sqrt(mse).alias("score"))


ACCURACY = Scoring("cv_accuracy", _accuracy, decimals=12, skips_unscored_folds=True)
BINARY_AUC = Scoring("cv_auc", _binary_auc)
WEIGHTED_AUC = Scoring("cv_auc", _weighted_auc)
RMSE = Scoring("cv_rmse", _rmse, higher_is_better=False)


def combinations(grid: ParamGrid) -> list[dict[str, Any]]:
    """List all parameter combinations, with names sorted and the last varying fastest."""
    names = sorted(grid)
    return [
        dict(zip(names, values)) for values in product(*(grid[name] for name in names))
    ]


@dataclass(frozen=True)
class Search:
    """Scores for all parameter combinations. Each ``config_id`` is an index into ``settings``."""

    learner: Learner
    settings: list[dict[str, Any]]
    scoring: Scoring
    fold_sizes: dict[int, int]
    fold_scores: FoldScores

    @cached_property
    def scores(self) -> list[float | None]:
        """Each combination's mean score over the folds."""
        return [
            self.scoring.mean(
                [self.fold_scores.get((i, fold)) for fold in self.fold_sizes]
            )
            for i in range(len(self.settings))
        ]

    @property
    def n_rows(self) -> int:
        """The total number of validation rows."""
        return sum(self.fold_sizes.values())

    def row_total(self, config_id: int) -> float:
        """Sum the fold scores weighted by fold size. For accuracy, this counts correct rows."""
        sizes = self.fold_sizes.items()
        return sum(
            n * (self.fold_scores.get((config_id, fold)) or 0) for fold, n in sizes
        )

    @property
    def best_id(self) -> int:
        """The id of the best-scoring combination. Ties go to the lowest id."""
        return max(
            range(len(self.scores)), key=lambda i: self.scoring.merit(self.scores[i])
        )

    @property
    def best_settings(self) -> dict[str, Any]:
        """The parameters of the best combination."""
        return self.settings[self.best_id]

    @property
    def best_score(self) -> float | None:
        """The mean score of the best combination."""
        return self.scores[self.best_id]

    def summary(self) -> dict[str, Any]:
        """Return the best parameters and their score for reporting."""
        return {**self.best_settings, self.scoring.name: self.best_score}

    def best_columns(self) -> dict[str, Column]:
        """Return the best parameters and their score as literal columns."""
        param_cols = {name: lit(value) for name, value in self.best_settings.items()}
        return {**param_cols, self.scoring.name: lit(self.best_score).cast("double")}

    def refit_best(self, examples: Examples) -> Model:
        """Fit the best combination on all given rows."""
        return replace(self.learner, **self.best_settings).fit(examples)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per combination: ``config_id``, parameters, score and ``is_best``."""
        best_id = self.best_id
        param_fields = [
            f"{name} {PARAM_SQL_TYPES[type(v)]}"
            for name, v in self.best_settings.items()
        ]
        schema = f"config_id int, {', '.join(param_fields)}, {self.scoring.name} double, is_best boolean"
        rows = [
            (config_id, *params.values(), score, config_id == best_id)
            for config_id, (params, score) in enumerate(zip(self.settings, self.scores))
        ]
        return create_local_df(spark, rows, schema)


def grid_search(
    learner: Learner,
    examples: Examples,
    grid: ParamGrid,
    scoring: Scoring,
    folds: Folds = Folds(),
    checkpoint_dir: str | None = None,
) -> Search:
    """Score every parameter combination on every fold. The rows must have a ``fold`` column.

    If ``checkpoint_dir`` is set, each fold's scores are saved as soon as they are computed, and
    rerunning the search on the same data computes only the missing scores.
    """
    param_sets = combinations(grid)
    candidates = {
        config_id: replace(learner, **params)
        for config_id, params in enumerate(param_sets)
    }
    row_counts = dict(examples.rows.groupBy(folds.assigned).count().collect())
    if checkpoint_dir is None:
        fold_scores = _compute_fold_scores(
            candidates, examples, folds, scoring, sum(row_counts.values())
        )
    else:
        fold_scores = _load_or_compute_fold_scores(
            candidates, examples, folds, scoring, checkpoint_dir
        )
    fold_sizes = {fold: row_counts.get(fold, 0) for fold in folds.numbers}
    return Search(learner, param_sets, scoring, fold_sizes, fold_scores)


def _compute_fold_scores(
    candidates: Mapping[int, Learner],
    examples: Examples,
    folds: Folds,
    scoring: Scoring,
    n_rows: int,
) -> FoldScores:
    if not n_rows:
        return {}
    held_out = next(iter(candidates.values())).held_out(candidates, examples, folds)
    groups = Groups.at_most(held_out.sparkSession, ["config_id", "fold"], n_rows)
    scores_df = scoring.measure(held_out, groups, examples).select(
        "config_id", "fold", "score"
    )
    return {(config_id, fold): score for config_id, fold, score in scores_df.collect()}


def _load_or_compute_fold_scores(
    candidates: Mapping[int, Learner],
    examples: Examples,
    folds: Folds,
    scoring: Scoring,
    checkpoint_dir: str,
) -> FoldScores:
    """Cache fold scores under a checksum of the rows, so they are never reused for other data."""
    spark = examples.rows.sparkSession
    float_vector = examples.vector.cast("array<float>")
    row_hash = xxhash64(examples.draw, float_vector, examples.target, folds.assigned)
    n_rows, checksum = examples.rows.agg(count("*"), bit_xor(row_hash)).first()
    cache_key = (n_rows, checksum, folds.expanding, scoring.measure.__name__)
    cache_dir = (
        f"{checkpoint_dir}/{hashlib.sha256(repr(cache_key).encode()).hexdigest()[:32]}"
    )

    def evaluate_fold(fold: int) -> FoldScores:
        path = f"{cache_dir}/fold-{fold}.json"
        cached = files.read_json(spark, path) if files.exists(spark, path) else {}
        missing = {
            i: learner
            for i, learner in candidates.items()
            if repr(learner) not in cached
        }
        if missing:
            computed = _compute_fold_scores(
                missing, examples, replace(folds, numbers=(fold,)), scoring, n_rows
            )
            cached.update(
                {
                    repr(learner): computed.get((i, fold))
                    for i, learner in missing.items()
                }
            )
            files.write_json(spark, path, cached)
        return {(i, fold): cached[repr(learner)] for i, learner in candidates.items()}

    fold_results = run_concurrently(
        spark, evaluate_fold, folds.numbers, FOLDS_PER_CHECKPOINT
    )
    return {key: score for result in fold_results for key, score in result.items()}
