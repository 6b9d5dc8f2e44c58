"""Feature standardisation for training, and a model wrapper that scores unscaled rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablelearn.functions.columns import column
from tablelearn.learners.examples import Examples
from tablelearn.learners.models import Model
from tablelearn.operators.encoding import StandardScaler


def standardise(examples: Examples) -> tuple[StandardScaler, Examples]:
    """Fit a scaler on the examples and return it with the scaled examples."""
    scaler = StandardScaler.fit(examples.rows, examples.features)
    return scaler, examples.with_rows(scaler.transform(examples.rows))


@dataclass(frozen=True)
class ScaledModel(Model):
    """A model bundled with its training scaler. Output rows keep their unscaled feature values."""

    scaler: StandardScaler
    model: Model

    @classmethod
    def of(cls, scaler: StandardScaler, model: Model) -> ScaledModel:
        """Wrap a model so that its inputs are scaled before scoring."""
        return cls(model.features, model.labels, scaler, model)

    def with_outputs(self, df: DataFrame, output_col: str) -> DataFrame:
        backup_cols = {
            f"_unscaled_{i}": feature for i, feature in enumerate(self.features)
        }
        backup_df = df.withColumns(
            {backup: column(feature) for backup, feature in backup_cols.items()}
        )
        scored_df = self.model.with_outputs(
            self.scaler.transform(backup_df), output_col
        )
        restored_df = scored_df.withColumns(
            {feature: column(backup) for backup, feature in backup_cols.items()}
        )
        return restored_df.drop(*backup_cols)
