"""Training datasets: a DataFrame with designated key, feature and label columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from tablelearn.functions.columns import column
from tablelearn.functions.numbers import all_of, is_finite
from tablelearn.operators.encoding import LabelEncoder
from tablelearn.operators.frames import require_columns


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return array(*[column(name).cast("double") for name in features])


@dataclass(frozen=True)
class Examples:
    """Labelled rows with no missing features, plus their key, feature and label column names.

    ``labels`` encodes the classes, and is None for regression.
    Learners scan ``rows`` several times, so a DataFrame that is expensive to compute should be
    checkpointed first.
    """

    rows: DataFrame
    key: tuple[str, ...]
    features: tuple[str, ...]
    label: str
    labels: LabelEncoder | None = None

    @property
    def outputs(self) -> int:
        """The number of model outputs per row: one per class, or one for regression."""
        return 1 if self.labels is None else len(self.labels.classes)

    @property
    def vector(self) -> Column:
        """The features as an array column."""
        return feature_vector(self.features)

    @property
    def target(self) -> Column:
        """The encoded class label, or the numeric label for regression."""
        if self.labels is None:
            return column(self.label).cast("double")
        return self.labels.encode(self.label)

    @property
    def draw(self) -> Column:
        """A deterministic pseudo-random long per row, independent of the holdout split's hash."""
        return xxhash64(lit("draw"), *map(column, self.key))

    def with_rows(self, df: DataFrame) -> Examples:
        """Return a copy backed by ``df``, with the same column names and label encoder."""
        return replace(self, rows=df)


def build_examples(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    features: Sequence[str] | None = None,
    classify: bool = True,
) -> Examples:
    """Keep labelled rows with finite features, which default to all but the key and label."""
    if features is None:
        features = [name for name in df.columns if name != label and name not in key]
    require_columns(df, dict.fromkeys([*key, *features, label]))
    has_label = column(label).isNotNull() if classify else is_finite(label)
    valid_df = df.filter(has_label & all_of(map(is_finite, features)))
    label_encoder = LabelEncoder.fit(valid_df, label) if classify else None
    return Examples(valid_df, tuple(key), tuple(features), label, label_encoder)
