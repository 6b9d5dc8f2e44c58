"""Base classes and shared scoring helpers for learners and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, get, lit, pmod, when

from tablelearn.functions.numbers import all_of, array_argmax, is_finite
from tablelearn.learners.arrays import to_list_array, to_matrix
from tablelearn.learners.blocks import iter_tables_by_key
from tablelearn.learners.examples import Examples, feature_vector
from tablelearn.limits import get_task_count
from tablelearn.operators.encoding import LabelEncoder
from tablelearn.operators.frames import create_local_df, require_columns
from tablelearn.operators.splits import Folds
from tablelearn.session import ship_package

# Schema of a candidate's predictions on a fold's validation rows. Each row represents ``weight``
# identically scored rows; ``outputs`` holds the class probabilities or the regression prediction.
HELD_OUT_SCHEMA = (
    "config_id int, fold int, target double, weight long, outputs array<double>"
)

# Number of validation rows scored per batch.
SCORING_BATCH_ROWS = 8_192


@dataclass(frozen=True)
class Model(ABC):
    """A fitted model. Features are resolved by name, so input column order does not matter."""

    features: tuple[str, ...]
    labels: LabelEncoder | None

    @abstractmethod
    def with_outputs(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column holding the class probabilities or the regression prediction."""

    def transform(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the prediction column, which is null for rows with a non-finite feature.

        Classifiers also add ``proba``, in ascending class order, and predict the most probable
        class, decoded to its original label. Ties go to the lower label.
        """
        require_columns(df, self.features, "The model")
        if self.labels is None:
            return self.with_outputs(df, output_col).withColumn(
                output_col, get(output_col, 0)
            )
        scored_df = self.with_outputs(df, "proba")
        return scored_df.withColumn(
            output_col, self.labels.decode(array_argmax("proba"))
        )

    def _is_complete(self) -> Column:
        return all_of(map(is_finite, self.features))

    def _with_numpy(
        self,
        df: DataFrame,
        output_col: str,
        predict_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Implement ``with_outputs`` with a function from a feature matrix to an output matrix."""
        ship_package(df.sparkSession)
        n_features = len(self.features)

        @arrow_udf("array<double>")
        def score(vectors: pa.Array) -> pa.Array:
            return to_list_array(predict_fn(to_matrix(vectors, n_features)))

        scores = score(feature_vector(self.features))
        return df.withColumn(output_col, when(self._is_complete(), scores))


class Learner(ABC):
    """A frozen dataclass of hyperparameters that can be fitted and cross-validated."""

    @abstractmethod
    def fit(self, examples: Examples) -> Model:
        """Fit on all rows."""

    @staticmethod
    @abstractmethod
    def held_out(
        candidates: Mapping[int, Self], examples: Examples, folds: Folds
    ) -> DataFrame:
        """Fit every candidate on every fold, sharing work, and return ``HELD_OUT_SCHEMA`` rows."""


def score_folds(
    df: DataFrame,
    models: Mapping[int, Any],
    score_fn: Callable[[int, Any, pa.Table], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``score_fn`` to each fold's models and row batches, returning ``HELD_OUT_SCHEMA`` rows.

    ``df`` must have ``fold`` and ``draw`` columns. Each fold's models are broadcast separately,
    and a task loads the models of only one or two folds.
    """
    spark = df.sparkSession
    ship_package(spark)
    if not models:
        return create_local_df(spark, [], HELD_OUT_SCHEMA)
    broadcasts = {
        fold: spark.sparkContext.broadcast(model) for fold, model in models.items()
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (fold,), table in iter_tables_by_key(batches, ["fold"], SCORING_BATCH_ROWS):
            yield from score_fn(fold, broadcasts[fold].value, table)

    n_tasks = get_task_count(spark)
    fold_idx = array_position(lit(sorted(models)), col("fold")) - 1
    partition_id = (
        (fold_idx * n_tasks + pmod("draw", lit(n_tasks))) / len(models)
    ).cast("int")
    partitioned_df = df.filter(fold_idx >= 0).repartitionById(n_tasks, partition_id)
    return partitioned_df.sortWithinPartitions("fold", "draw").mapInArrow(
        score_partition, HELD_OUT_SCHEMA
    )


def build_held_out_batch(
    config_id: int,
    fold: int,
    target: np.ndarray,
    weight: int | np.ndarray,
    outputs: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``HELD_OUT_SCHEMA`` record batch from arrays, repeating scalars for every row."""
    return pa.record_batch(
        {
            "config_id": np.full(len(outputs), config_id, np.int32),
            "fold": np.full(len(outputs), fold, np.int32),
            "target": target.astype(np.float64),
            "weight": np.full(len(outputs), weight, np.int64),
            "outputs": to_list_array(outputs),
        }
    )
