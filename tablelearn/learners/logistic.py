"""Binary logistic regression with an L2 penalty, fitted by Newton's method.

Each iteration sums the loss, gradient and Hessian in one pass over the data. All regularisation
strengths and folds in a search share each pass, so fifty fits need the same dozen or so passes as
a single fit.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, exp, lit, when

from tablelearn.errors import NothingToLearn
from tablelearn.functions.columns import column
from tablelearn.learners.arrays import to_matrix, to_vector
from tablelearn.learners.blocks import (
    ArraySums,
    pack_blocks,
    sum_over_blocks,
    unpack_blocks,
)
from tablelearn.learners.examples import Examples
from tablelearn.learners.models import Learner, Model
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.splits import Folds, fold_column

MAX_STEPS = 200
STEP_TOLERANCE = 1e-7
LOSS_TOLERANCE = 1e-11

# Log odds used as the intercept when it has no finite optimum.
SATURATION_MARGIN = 40.0


@dataclass(frozen=True)
class LogisticModel(Model):
    """Predicts the higher label with probability ``1 / (1 + exp(-(intercept + weights . x)))``."""

    weights: tuple[float, ...]
    intercept: float

    def with_outputs(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = [
            column(feature) * weight
            for feature, weight in zip(self.features, self.weights)
        ]
        proba = _margin_to_probabilities(
            reduce(operator.add, terms, lit(self.intercept))
        )
        return df.withColumn(output_col, when(self._is_complete(), proba))


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimises half the squared L2 norm of the weights plus ``c`` times the summed log loss.

    The intercept is not penalised.
    """

    c: float = 1.0

    def fit(self, examples: Examples) -> LogisticModel:
        """Fit on all rows. If only one of two known classes is present, always predict it."""
        (solution,) = _solve([_Problem(self.c, None)], examples, None)
        if solution is None:
            first_row = examples.rows.select(examples.target).first()
            if first_row is None or examples.outputs < 2:
                raise NothingToLearn(
                    "A logistic model needs training rows, and two classes"
                )
            solution = [0.0] * len(examples.features) + [
                SATURATION_MARGIN if first_row[0] else -SATURATION_MARGIN
            ]
        *weights, intercept = solution
        return LogisticModel(
            examples.features, examples.labels, tuple(weights), intercept
        )

    @staticmethod
    def held_out(
        candidates: Mapping[int, LogisticRegression], examples: Examples, folds: Folds
    ) -> DataFrame:
        """Fit all candidates and folds together, and score each fold's validation rows."""
        fit_keys = [
            (config_id, fold) for config_id in candidates for fold in folds.numbers
        ]
        solutions = _solve(
            [_Problem(candidates[i].c, fold) for i, fold in fit_keys], examples, folds
        )
        coefs_df = create_local_df(
            examples.rows.sparkSession,
            [
                (*key, coefs)
                for key, coefs in zip(fit_keys, solutions)
                if coefs is not None
            ],
            "config_id int, fold int, terms array<double>",
        )
        width = len(examples.features)
        products = [col("vector")[i] * col("terms")[i] for i in range(width)]
        outputs = _margin_to_probabilities(
            reduce(operator.add, products, col("terms")[width])
        )
        return (
            _aggregate_duplicate_rows(examples, folds)
            .join(broadcast(coefs_df), "fold")
            .select("config_id", "fold", "target", "weight", outputs.alias("outputs"))
        )


class _Problem(NamedTuple):
    c: float
    fold: int | None


class _Block(NamedTuple):
    design: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    fold: np.ndarray


class _NewtonSolver:
    """Newton's method for one problem, halving any step that increases the objective."""

    def __init__(self, c: float, n_coefs: int):
        self.penalty = np.append(np.full(n_coefs - 1, 1 / c), 0.0)
        self.accepted = self.trial = np.zeros(n_coefs)
        self.objective = math.inf
        self.done = False
        self.solvable = True

    def step(self, sums: np.ndarray) -> None:
        """Advance ``trial`` using the ``_compute_loss_and_derivatives`` sums evaluated at it."""
        n_coefs = len(self.trial)
        (n_rows, n_positive, loss), gradient, hessian = np.split(sums, [3, 3 + n_coefs])
        if not 0 < n_positive < n_rows:
            self.done, self.solvable = True, False
            return
        objective = loss + self.penalty @ self.trial**2 / 2
        if objective > self.objective * (1 + LOSS_TOLERANCE):
            self.trial = (self.accepted + self.trial) / 2
        else:
            self.accepted, self.objective = self.trial, objective
            penalised_hessian = hessian.reshape(n_coefs, n_coefs) + np.diag(
                self.penalty
            )
            penalised_gradient = gradient + self.penalty * self.trial
            self.trial = self.trial - np.linalg.solve(
                penalised_hessian, penalised_gradient
            )
        self.done = np.abs(self.trial - self.accepted).max() < STEP_TOLERANCE


def _solve(
    problems: Sequence[_Problem], examples: Examples, folds: Folds | None
) -> list[list[float] | None]:
    """Return each problem's weights and intercept, or None if its training rows lack a class."""
    if examples.outputs > 2:
        raise ValueError(
            f"A logistic model tells two classes apart, not {examples.outputs}"
        )
    width = len(examples.features)
    weighted_df = _aggregate_duplicate_rows(examples, folds)
    workload = examples.rows.count() * len(problems)
    blocks = unpack_blocks(
        pack_blocks(weighted_df, workload, partial(_pack_block, width))
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    solvers = [_NewtonSolver(problem.c, width + 1) for problem in problems]
    zero_sums = np.zeros(3 + (width + 1) * (width + 2))
    try:
        for _ in range(MAX_STEPS):
            trials = {
                i: (problems[i].fold, s.trial)
                for i, s in enumerate(solvers)
                if not s.done
            }
            if not trials:
                return [s.trial.tolist() if s.solvable else None for s in solvers]
            compute_sums = partial(_compute_loss_and_derivatives, trials, folds)
            sums = sum_over_blocks(blocks, compute_sums, zero_sums.nbytes * len(trials))
            for i in trials:
                solvers[i].step(sums.get(i, zero_sums))
    finally:
        blocks.unpersist()
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_STEPS} steps")


def _aggregate_duplicate_rows(examples: Examples, folds: Folds | None) -> DataFrame:
    return examples.rows.groupBy(
        examples.vector.alias("vector"),
        examples.target.cast("double").alias("target"),
        fold_column(folds).alias("fold"),
    ).agg(count("*").alias("weight"), F.min(examples.draw).alias("draw"))


def _pack_block(width: int, table: pa.Table) -> _Block:
    design = np.column_stack(
        [to_matrix(table["vector"], width), np.ones(table.num_rows)]
    )
    return _Block(
        design, *(to_vector(table[name]) for name in ("target", "weight", "fold"))
    )


def _compute_loss_and_derivatives(
    trials: Mapping[int, tuple[int | None, np.ndarray]],
    folds: Folds | None,
    block: _Block,
) -> ArraySums:
    """Return one array per problem: row count, positive count, log loss, gradient and Hessian."""
    sums = {}
    sign = 1 - 2 * block.target
    for i, (fold, coefs) in trials.items():
        weight = (
            block.weight
            if fold is None
            else block.weight * folds.trains_on(block.fold, fold)
        )
        neg_margin = sign * (block.design @ coefs)
        loss = np.logaddexp(0, neg_margin)
        p_error = np.exp(neg_margin - loss)
        gradient = (weight * sign * p_error) @ block.design
        hessian = (block.design.T * (weight * p_error * np.exp(-loss))) @ block.design
        totals = [weight.sum(), weight @ block.target, weight @ loss]
        sums[i] = np.concatenate([totals, gradient, hessian.ravel()])
    return sums


def _margin_to_probabilities(margin: Column) -> Column:
    p_positive = 1 / (1 + exp(-margin))
    return array(1 - p_positive, p_positive)
