"""Feature transformers that are fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    get,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from tablelearn.errors import TooManyCategories
from tablelearn.functions.columns import ColumnLike, column
from tablelearn.functions.numbers import finite_or_null
from tablelearn.limits import CATEGORIES
from tablelearn.operators.cleaning import get_string_columns
from tablelearn.operators.frames import require_columns
from tablelearn.operators.quantiles import describe_columns


def count_categories(df: DataFrame, name: str) -> dict[Any, int]:
    """Count rows per distinct non-null value, in ascending value order (strings by code point)."""
    limit = CATEGORIES.of(df.sparkSession)
    counts = (
        df.filter(column(name).isNotNull())
        .groupBy(column(name))
        .count()
        .take(limit + 1)
    )
    if len(counts) > limit:
        raise TooManyCategories(
            f"Column {name} has over {limit} distinct values; raise {CATEGORIES.key} to allow that"
        )
    return dict(sorted(counts))


@dataclass(frozen=True)
class MedianImputer:
    """Imputes null and non-finite values with the exact median of the finite values."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Compute each column's median, averaging the two middle values for an even count."""
        require_columns(df, columns)
        return cls(
            dict(describe_columns(df, columns).select("column_name", "p50").collect())
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their imputed values."""
        require_columns(df, self.medians)
        imputed = {
            name: coalesce(finite_or_null(name), lit(median).cast("double"))
            for name, median in self.medians.items()
        }
        return df.withColumns(imputed)


@dataclass(frozen=True)
class StandardScaler:
    """Centres columns and divides them by their population standard deviation (1 if constant)."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScaler:
        """Compute the mean and standard deviation of the finite values in a single aggregation."""
        require_columns(df, columns)
        agg_exprs = []
        for name in columns:
            value = finite_or_null(name).cast("double")
            has_variance = F.min(value) < F.max(value)
            agg_exprs.append(when(has_variance, avg(value)).otherwise(F.min(value)))
            agg_exprs.append(when(has_variance, stddev_pop(value)))
        stats = df.agg(*agg_exprs).first()
        stddevs = [stddev or 1.0 for stddev in stats[1::2]]
        return cls(dict(zip(columns, stats[::2])), dict(zip(columns, stddevs)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values. Non-finite values become null."""
        require_columns(df, self.means)
        scaled = {
            name: (finite_or_null(name) - lit(mean).cast("double"))
            / self.deviations[name]
            for name, mean in self.means.items()
        }
        return df.withColumns(scaled)


class Indicator(NamedTuple):
    """One-hot indicator for a single category of a string column.

    ``column_name`` equals ``name`` unless that would collide with another column. Spark column names
    are case-insensitive, so the indicators for ``Male`` and ``male`` would otherwise conflict.
    """

    source: str
    value: str
    column_name: str

    @property
    def name(self) -> str:
        """The indicator name, formatted as ``<column>_<value>``."""
        return f"{self.source}_{self.value}"

    @property
    def flag(self) -> Column:
        """An expression that is 1 where the source column equals this value and 0 otherwise."""
        return column(self.source).eqNullSafe(self.value).cast("int")


@dataclass(frozen=True)
class OneHotEncoder:
    """Replaces string columns with 0/1 indicators. Nulls and unseen values encode as all zeros."""

    sources: tuple[str, ...]
    indicators: tuple[Indicator, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        drop: Iterable[str] = (),
    ) -> OneHotEncoder:
        """Learn the categories of ``columns`` (default: all string columns).

        ``drop`` lists the names of indicators to omit.
        """
        sources = tuple(get_string_columns(df) if columns is None else columns)
        require_columns(df, sources)
        dropped = set(drop)
        used_names = {name.casefold() for name in df.columns}
        indicators = []
        for source in sources:
            for value in count_categories(df, source):
                column_name = f"{source}_{value}"
                if column_name in dropped:
                    continue
                while column_name.casefold() in used_names:
                    column_name += "_"
                used_names.add(column_name.casefold())
                indicators.append(Indicator(source, value, column_name))
        return cls(sources, tuple(indicators))

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode in wide format: one column per indicator, with all other columns unchanged."""
        require_columns(df, self.sources)
        flags = [
            indicator.flag.alias(indicator.column_name) for indicator in self.indicators
        ]
        return df.select("*", *flags).drop(*self.sources)

    def transform_long(self, df: DataFrame) -> DataFrame:
        """Encode in long format: one row per input row and indicator, including zeros."""
        require_columns(df, self.sources)
        flags = array(*[struct(lit(ind.name), ind.flag) for ind in self.indicators])
        flags = flags.cast("array<struct<indicator: string, flag: int>>")
        exploded_df = df.select("*", posexplode(flags).alias("indicator_no", "_entry"))
        return exploded_df.select("*", "_entry.*").drop("_entry", *self.sources)


@dataclass(frozen=True)
class LabelEncoder:
    """Maps labels to and from the indices 0 to K-1, in the ascending order of the label's type."""

    classes: tuple[Any, ...]
    label_type: str

    @classmethod
    def fit(cls, df: DataFrame, label: str) -> LabelEncoder:
        """Learn the distinct non-null labels."""
        require_columns(df, [label])
        return cls(
            tuple(count_categories(df, label)), df.schema[label].dataType.simpleString()
        )

    def encode(self, label: ColumnLike) -> Column:
        """Return the label's index, or null for a null or unseen label."""
        position = array_position(self._lookup(), column(label))
        return when(position > 0, position - 1).cast("int")

    def decode(self, label_index: ColumnLike) -> Column:
        """Return the original label for an index."""
        return get(self._lookup(), column(label_index))

    def _lookup(self) -> Column:
        return lit(list(self.classes)).cast(f"array<{self.label_type}>")
