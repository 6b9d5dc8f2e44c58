"""Missing value handling, numeric casting and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    explode,
    isnan,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tablelearn.functions.columns import column
from tablelearn.functions.numbers import all_of, is_numeric_text
from tablelearn.limits import BLOCK_ROWS, get_task_count
from tablelearn.operators.frames import require_columns, select_columns
from tablelearn.session import checkpoint

# Placeholder used in laboratory data for a value that was not measured.
SENTINEL = "?"


def is_not_missing(field: StructField) -> Column:
    """Return a condition that is true where the column is neither null nor NaN."""
    col = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return col.isNotNull() & ~isnan(col)
    return col.isNotNull()


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def replace_sentinel(
    df: DataFrame, sentinels: Sequence[str] = (SENTINEL, "")
) -> DataFrame:
    """Replace string values that exactly match one of the sentinels with null."""
    return df.withColumns(
        {
            name: when(~column(name).isin(*sentinels), column(name))
            for name in get_string_columns(df)
        }
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the ``subset`` columns (default: all columns)."""
    columns = df.columns if subset is None else subset
    require_columns(df, columns)
    return df.filter(all_of(is_not_missing(df.schema[name]) for name in columns))


def cast_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, strict: bool = True
) -> DataFrame:
    """Cast columns to double. Non-numeric strings fail the job if ``strict``, else become null."""
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    string_cols = get_string_columns(df)

    def cast_to_double(name: str) -> Column:
        col = column(name)
        if name not in string_cols:
            return col.cast("double")
        parsed = when(col.isNull() | is_numeric_text(col), col.try_cast("double"))
        error_message = concat(
            lit(f"Column {name} holds text that is no number: "), col
        )
        return parsed.otherwise(raise_error(error_message)) if strict else parsed

    return df.withColumns({name: cast_to_double(name) for name in columns})


def number_duplicates(df: DataFrame, output_col: str = "copy_no") -> DataFrame:
    """Number duplicate rows 1, 2, ... so that the columns plus ``output_col`` form a unique key.

    To avoid skew, duplicates are counted before the shuffle and expanded again in blocks, so even a
    row that makes up much of the table is distributed across many tasks.
    """
    block_rows = BLOCK_ROWS.of(df.sparkSession)
    cols = [column(name) for name in df.columns]
    block_start = F.col("_first")
    n_copies = F.col("_copies")
    return (
        df.groupBy(*cols)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(sequence(lit(1), n_copies, lit(block_rows))))
        .repartition(get_task_count(df.sparkSession), *cols, block_start)
        .withColumn(
            output_col,
            explode(
                sequence(block_start, least(block_start + block_rows - 1, n_copies))
            ),
        )
        .drop("_first", "_copies")
    )


def select_with_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Select the key and the given columns.

    If the key column is absent, a surrogate key is built from each row's values and its duplicate
    number. These keys sort in a pseudo-random order that is independent of the input row order.
    """
    if key in df.columns:
        return select_columns(df, [key, *columns])
    numbered_df = checkpoint(number_duplicates(select_columns(df, columns)))
    cols = [column(name) for name in numbered_df.columns]
    return numbered_df.select(
        struct(xxhash64(*cols).alias("_hash"), *cols).alias(key), *cols[:-1]
    )
