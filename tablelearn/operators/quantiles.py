"""Summary statistics with exact or approximate quartiles, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    element_at,
    floor,
    greatest,
    percentile_approx,
    stddev_samp,
    when,
)

from tablelearn.functions.columns import column
from tablelearn.functions.numbers import finite_or_null, is_finite
from tablelearn.operators.frames import null_safe_join, create_local_df
from tablelearn.operators.groups import Groups, join_lookup_table
from tablelearn.operators.ordering import add_running_totals
from tablelearn.session import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_COLUMNS = ("n", "mean", "std", "min", *QUARTILES, "max")

# At this accuracy, the quantile sketch's rank error is at most 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000

# Approximate quantiles at +/- this margin bracket the exact quantile, provided the group is large
# enough for the margin to cover the sketch's rank error plus a few rows.
BRACKET_MARGIN = 0.001
MIN_ROWS_FOR_BRACKETING = 5_000


def describe_column(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles of finite values.

    Spark's exact ``percentile`` holds all of a group's values in one task. Instead, a first pass
    brackets each quartile with a sketch, and a second counts values after clamping those outside
    the brackets to a bracket boundary. Less than 1% of a large group is shuffled and ranked.
    """
    if not by:
        return describe_columns(df, [name]).drop("column_name")
    return _describe_values(
        df.select(*by, column(name).cast("double").alias("_value")), by
    )


def describe_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Run ``describe_column`` on several columns in the same two passes, keyed by ``column_name``."""
    numeric_cols = [column(name).cast("double").alias(name) for name in names]
    values_df = df.unpivot([], numeric_cols, "column_name", "_value")
    placeholders_df = create_local_df(
        df.sparkSession, [(name, None) for name in names], values_df.schema
    )
    return _describe_values(values_df.unionByName(placeholders_df), ["column_name"])


def approximate_quartiles(
    df: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact count, min and max, and quartiles from a bounded-size sketch, in one pass."""
    value = column(name)
    sketch = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
    quartiles = [sketch[i].alias(quartile) for i, quartile in enumerate(QUARTILES)]
    return (
        df.filter(is_finite(value))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min(value).alias("min"),
            *quartiles,
            F.max(value).alias("max"),
        )
    )


def _describe_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values_df = values_df.withColumn("_value", finite_or_null("_value"))
    bracket_quantiles = [
        q + margin
        for q in QUARTILES.values()
        for margin in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]
    stats_df = checkpoint(
        values_df.groupBy(*keys).agg(
            count("_value").alias("n"),
            avg("_value").alias("mean"),
            stddev_samp("_value").alias("std"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
            percentile_approx("_value", bracket_quantiles, SKETCH_ACCURACY).alias(
                "_brackets"
            ),
        )
    )
    non_null_df = values_df.filter(col("_value").isNotNull())
    value_counts_df = (
        join_lookup_table(non_null_df, stats_df.select(*keys, "n", "_brackets"), keys)
        .groupBy(*keys, "n", _clamp_to_brackets().alias("_value"))
        .agg(count("*").alias("_rows"))
    )
    groups = Groups.from_sizes(stats_df, keys, "n")
    quartiles_df = (
        add_running_totals(
            value_counts_df, groups, ["_value"], {"_rows_so_far": "_rows"}
        )
        .groupBy(*keys)
        .agg(*[_interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()])
    )
    return null_safe_join(stats_df, quartiles_df, keys, "left").select(
        *keys, *SUMMARY_COLUMNS
    )


def _clamp_to_brackets() -> Column:
    """Clamp values outside the brackets to a boundary, preserving the ranks of values inside."""
    value = col("_value")
    brackets = col("_brackets")
    clamped = when(col("n") < MIN_ROWS_FOR_BRACKETING, value)
    for i in range(len(QUARTILES)):
        lower = brackets[2 * i]
        upper = brackets[2 * i + 1]
        clamped = clamped.when(value <= upper, greatest(value, lower))
    return clamped.otherwise(element_at(brackets, -1))


def _interpolate_quantile(q: float) -> Column:
    """Linearly interpolate the value at 0-based position ``(n - 1) * q`` of the sorted values."""
    position = (col("n") - 1) * q

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("_rows_so_far") > rank, col("_value")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
