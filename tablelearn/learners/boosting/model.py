"""Fitted boosted model, with methods to score rows and export the model as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from tablelearn.learners.arrays import to_list_array, to_matrix
from tablelearn.learners.boosting.steps import TreeRouter, Step, Trees
from tablelearn.learners.examples import Examples, feature_vector
from tablelearn.learners.models import Model
from tablelearn.operators.frames import create_local_df
from tablelearn.session import ship_package

if TYPE_CHECKING:
    from tablelearn.learners.boosting.booster import Booster

NODES_SCHEMA = (
    "tree_no int, output int, node_id int, feature string, threshold double, gain double, "
    "leaf_value double, cover double"
)


def iter_staged_outputs(
    booster: Booster,
    steps: Sequence[Step],
    features: np.ndarray,
    round_counts: Iterable[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n_rounds, outputs)`` for each round count, in a single pass over the steps."""
    n_outputs = len(steps[0].values)
    scores = np.zeros((n_outputs, features.shape[1]))
    n_applied = 0
    for n_rounds in sorted(round_counts):
        for step in steps[n_applied : n_rounds + 1]:
            step.add_to(scores, TreeRouter(features, n_outputs))
        n_applied = n_rounds + 1
        yield n_rounds, booster.link(scores, steps[:n_applied]).T


@dataclass(frozen=True)
class BoostedModel(Model):
    """A ``booster`` configuration and its fitted ``steps``: the initial one, then one per round."""

    booster: Booster
    steps: tuple[Step, ...]

    def scores(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the raw scores summed over all steps, with shape (outputs, rows)."""
        features = np.ascontiguousarray(feature_matrix.T)
        scores = np.zeros((len(self.steps[0].values), len(feature_matrix)))
        for step in self.steps:
            step.add_to(scores, TreeRouter(features, len(scores)))
        return scores

    def outputs(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the class probabilities or the single predicted value for each row."""
        return self.booster.link(self.scores(feature_matrix), self.steps).T

    def with_outputs(self, df: DataFrame, output_col: str) -> DataFrame:
        return self._with_numpy(df, output_col, self.outputs)

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of raw scores."""
        return self._with_numpy(df, output_col, lambda matrix: self.scores(matrix).T)

    def staged(self, examples: Examples, rounds: Iterable[int]) -> DataFrame:
        """Return ``target`` and ``outputs`` per example and ``round_no``; 0 is the initial step."""
        ship_package(examples.rows.sparkSession)
        rounds = list(rounds)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = np.ascontiguousarray(
                    to_matrix(batch["vector"], len(self.features)).T
                )
                for round_no, outputs in iter_staged_outputs(
                    self.booster, self.steps, features, rounds
                ):
                    columns = {
                        "round_no": np.full(len(outputs), round_no, np.int32),
                        "target": batch["target"],
                        "outputs": to_list_array(outputs),
                    }
                    yield pa.record_batch(columns)

        input_df = examples.rows.select(
            feature_vector(self.features).alias("vector"),
            examples.target.cast("double").alias("target"),
        )
        return input_df.mapInArrow(
            score_batches, "round_no int, target double, outputs array<double>"
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return a tree model's nodes as ``NODES_SCHEMA`` plus the initial score, ``base_value``.

        Node ``i`` has the children ``2i`` (feature <= threshold) and ``2i + 1``.
        """
        rows = [
            (tree_no, *node)
            for tree_no, trees in enumerate(self.steps[1:], start=1)
            for node in self._nodes_of(trees)
        ]
        base_value = get(lit(self.steps[0].values.tolist()), col("output"))
        return create_local_df(spark, rows, NODES_SCHEMA).withColumn(
            "base_value", base_value
        )

    def stumps(self, spark: SparkSession) -> DataFrame:
        """Return one row per round of a stump model, with the class predicted on each side."""
        rows = [
            (round_no, *stump) for round_no, stump in enumerate(self.steps[1:], start=1)
        ]
        schema = (
            "round_no int, feature int, threshold double, left_class int, right_class int, "
            "error double, alpha double"
        )
        decoded_cols = {
            name: self.labels.decode(name) for name in ("left_class", "right_class")
        }
        decoded_cols["feature"] = get(lit(list(self.features)), col("feature"))
        return create_local_df(spark, rows, schema).withColumns(decoded_cols)

    def feature_importance(self, spark: SparkSession, top: int = 10) -> DataFrame:
        """Return a tree model's ``top`` features by mean split gain, breaking ties by name.

        Importances sum to 1 across all features, and unused features get 0.
        """
        n_splits, gains = np.zeros((2, len(self.features)))
        for level in (level for trees in self.steps[1:] for level in trees.levels):
            np.add.at(n_splits, level.feature, level.gain > 0)
            np.add.at(gains, level.feature, level.gain)
        mean_gains = gains / np.maximum(n_splits, 1)
        importances = mean_gains / (mean_gains.sum() or 1)
        order = sorted(
            range(len(importances)), key=lambda i: (-importances[i], self.features[i])
        )
        rows = [
            (self.features[i], rank, int(n_splits[i]), float(importances[i]))
            for rank, i in enumerate(order[:top], start=1)
        ]
        schema = "feature string, importance_rank int, n_splits int, importance double"
        return create_local_df(spark, rows, schema)

    def _nodes_of(self, trees: Trees) -> Iterator[tuple]:
        max_depth = len(trees.levels)
        stack = [(0, output) for output in range(len(trees.values) >> max_depth)]
        while stack:
            depth, slot = stack.pop()
            output, offset = divmod(slot, 1 << depth)
            node = (output, (1 << depth) + offset)
            if depth < max_depth and trees.levels[depth].gain[slot] > 0:
                feature, cut, gain, cover = (
                    field[slot].item() for field in trees.levels[depth]
                )
                yield *node, self.features[feature], cut, gain, None, cover
                stack += [(depth + 1, 2 * slot + 1), (depth + 1, 2 * slot)]
            else:
                leaf = slot << (max_depth - depth)
                yield *node, None, None, None, trees.values[leaf].item(), trees.cover[
                    leaf
                ].item()
