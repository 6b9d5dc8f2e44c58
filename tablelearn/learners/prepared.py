"""A model bundled with its fitted preprocessing steps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablelearn.learners.models import Model
from tablelearn.operators.encoding import MedianImputer, OneHotEncoder

Preprocessors = tuple[MedianImputer | OneHotEncoder, ...]


@dataclass(frozen=True)
class PreparedModel:
    """Scores raw rows using the medians and categories from training. Saved as a single file."""

    preparation: Preprocessors
    model: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the preprocessing steps and add the model's prediction."""
        for step in self.preparation:
            df = step.transform(df)
        return self.model.transform(df)
