"""Helpers for selecting columns and for creating, combining and splitting DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size, when
from pyspark.sql.types import StructType

from tablelearn.errors import MissingColumns
from tablelearn.functions.columns import ColumnLike, column
from tablelearn.functions.numbers import all_of, finite_or_null
from tablelearn.functions.times import timestamp_ntz_lit


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reads start no Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    if not rows:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(null_cols)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema.names), schema
    )


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str = "The input"
) -> None:
    """Fail before any job starts if columns are missing, listing the required and missing ones."""
    required = list(required)
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumns(
            f"{input_name} needs the columns {', '.join(required)} but lacks {', '.join(missing)}"
        )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order."""
    require_columns(df, columns)
    return df.select([column(name) for name in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise an error for an unknown column."""
    require_columns(df, columns)
    return df.drop(*columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all columns, treating nulls as equal."""
    return df.distinct()


def head(df: DataFrame, order_by: Sequence[ColumnLike], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given sort order."""
    return df.orderBy(*order_by).limit(n)


def filter_before_cutoff(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Return the rows strictly before the cutoff."""
    return df.filter(column(time_col) < timestamp_ntz_lit(cutoff))


def filter_from_cutoff(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Return the rows at or after the cutoff."""
    return df.filter(column(time_col) >= timestamp_ntz_lit(cutoff))


def split_at_time(
    df: DataFrame, time_col: str, *cutoffs: datetime
) -> tuple[DataFrame, ...]:
    """Split rows at ascending cutoffs. A row exactly at a cutoff goes to the later split."""
    splits = []
    for cutoff in cutoffs:
        splits.append(filter_before_cutoff(df, time_col, cutoff))
        df = filter_from_cutoff(df, time_col, cutoff)
    return *splits, df


def expand_array_column(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace an array column with one named column per element.

    If the array length does not match ``output_cols``, every output is null. Otherwise only
    non-finite elements become null.
    """
    values = column(array_col)
    size_matches = size(values) == len(output_cols)
    elements = {
        name: when(size_matches, finite_or_null(get(values, i)))
        for i, name in enumerate(output_cols)
    }
    return df.withColumns(elements).drop(array_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
