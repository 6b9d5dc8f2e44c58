"""Adapters for using this package's transformers and learners as MLlib ``Pipeline`` stages."""

from collections.abc import Callable
from typing import Protocol

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame


class Fitted(Protocol):
    """Any fitted transformer or model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformer or model to a DataFrame."""


class FittedStage(Transformer):
    """Wraps the result of fitting a ``Stage``. To persist it, pass ``fitted`` to ``save_model``."""

    def __init__(self, fitted: Fitted):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)


class Stage(Estimator):
    """An estimator wrapping a fit function, e.g. ``lambda df: StandardScaler.fit(df, ["age"])``."""

    def __init__(self, fit_fn: Callable[[DataFrame], Fitted]):
        super().__init__()
        self._learn = fit_fn

    def _fit(self, dataset: DataFrame) -> FittedStage:
        return FittedStage(self._learn(dataset))
