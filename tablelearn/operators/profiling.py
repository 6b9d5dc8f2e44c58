"""Profiles of tables, and the numbers behind histograms, scatter matrices and density curves."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    hour,
    inline,
    least,
    lit,
    map_from_entries,
    month,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablelearn.functions.columns import column
from tablelearn.functions.numbers import all_of, is_finite
from tablelearn.functions.times import day_type_label
from tablelearn.limits import get_task_count
from tablelearn.operators.cleaning import is_not_missing
from tablelearn.operators.frames import require_columns, union_all
from tablelearn.operators.groups import join_lookup_table
from tablelearn.operators.quantiles import SUMMARY_COLUMNS, describe_column

TYPE_FAMILIES = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column with its type and filled cells, and the table's shape, in one scan."""
    fields = df.schema.fields
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(number).alias("column_no"),
            lit(_get_type_family(field.dataType)).alias("data_type"),
            count("*").alias("n_rows"),
            lit(len(fields)).alias("n_columns"),
            count_if(is_not_missing(field)).alias("n_filled"),
        )
        for number, field in enumerate(fields, start=1)
    ]
    return df.agg(array(*columns).alias("columns")).select(inline("columns"))


def count_classes(df: DataFrame, label: str) -> DataFrame:
    """Each label's rows and share of the labelled rows, and the exact number of labels."""
    sizes = (
        df.filter(column(label).isNotNull())
        .groupBy(column(label).alias("label"))
        .agg(count("*").alias("n"))
    )
    whole = sizes.agg(
        struct(F.sum("n").alias("rows"), count("*").alias("classes"))
    ).scalar()
    return sizes.withColumns(
        {"share": col("n") / whole["rows"], "n_classes": whole["classes"]}
    )


def seasonal_totals(
    df: DataFrame, time: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n`` and ``total`` of the target by month, by hour and by day type, years pooled.

    Rows are summed once per calendar cell, and only those sums are spread over the sections.
    """
    sections = {
        "month": month(time),
        "hour": hour(time),
        "day_type": day_type_label(time),
    }
    cells = (
        df.filter(column(time).isNotNull() & is_finite(target))
        .groupBy(*by, *[item.alias(f"_{name}") for name, item in sections.items()])
        .agg(count("*").alias("n"), F.sum(column(target)).alias("total"))
    )
    items = [col(f"_{name}").cast("string").alias(name) for name in sections]
    return (
        cells.unpivot([*by, "n", "total"], items, "section", "item")
        .groupBy(*by, "section", "item")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def seasonal_means(
    df: DataFrame, time: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """The ``mean`` of the target by month, by hour, and on workdays against rest days."""
    totals = seasonal_totals(df, time, target, by)
    return totals.withColumn("mean", col("total") / col("n")).drop("total")


def histogram(
    df: DataFrame, name: str, bins: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Counts of finite values in equal-width bins from least to greatest, empty bins included.

    The last bin holds the maximum. Equal values get the range from 0.5 below to 0.5 above them.
    """
    values = df.filter(is_finite(name)).select(
        *by, column(name).cast("double").alias("_value")
    )
    ranges = values.groupBy(*by).agg(_bin_range("_value").alias("_range"))
    ranged = (
        join_lookup_table(values, ranges, by)
        if by
        else values.withColumn("_range", ranges.scalar())
    )
    low = col("_range.low")
    high = col("_range.high")
    counts = (
        ranged.groupBy(
            *by, "_range", _bin_index(col("_value"), low, high, bins).alias("bin")
        )
        .agg(count("*").alias("n"))
        .groupBy(*by)
        .agg(
            first("_range").alias("_range"),
            map_from_entries(collect_list(struct("bin", "n"))).alias("_counts"),
        )
    )

    def edge(number: Column) -> Column:
        return low + number * (high - low) / bins

    number = col("bin")
    return counts.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        *by,
        number,
        edge(number).alias("bin_start"),
        edge(number + 1).alias("bin_end"),
        coalesce(try_element_at("_counts", number), lit(0)).alias("n"),
    )


def profile_series(df: DataFrame, time: str, target: str, bins: int = 50) -> DataFrame:
    """Summary, histogram and seasonal means of a series, as ``section``, ``item`` and ``value``."""
    require_columns(df, [time, target])
    statistics = [
        col(s).cast("double").alias("count" if s == "n" else s) for s in SUMMARY_COLUMNS
    ]
    summary = describe_column(df, target).unpivot([], statistics, "item", "value")
    counts = histogram(df, target, bins).select(
        col("bin").cast("string").alias("item"), col("n").cast("double").alias("value")
    )
    return union_all(
        summary.select(lit("summary").alias("section"), "item", "value"),
        counts.withColumn("section", lit("histogram")),
        seasonal_means(df, time, target).select(
            "section", "item", col("mean").alias("value")
        ),
    )


def pair_grid(
    df: DataFrame, features: Sequence[str], label: str, bins: int = 20
) -> DataFrame:
    """Per pair of features and class, the row counts of the occupied cells of a square grid."""
    rows = _filter_complete_rows(df, features, label)
    spans = zip(features, rows.agg(*map(_bin_range, features)).first())
    binned = {
        name: _bin_index(column(name), *map(lit, span), bins) for name, span in spans
    }
    cells = [
        struct(
            lit(x).alias("feature_x"),
            lit(y).alias("feature_y"),
            column(x).alias("bin_x"),
            column(y).alias("bin_y"),
        )
        for x, y in combinations(features, 2)
    ]
    return (
        rows.withColumns(binned)
        .select(label, inline(array(*cells)))
        .groupBy("feature_x", "feature_y", label, "bin_x", "bin_y")
        .agg(count("*").alias("n"))
    )


def class_density(
    df: DataFrame, features: Sequence[str], label: str, points: int = 200
) -> DataFrame:
    """A Gaussian kernel density curve per feature and class, whose area is the class's share.

    The bandwidth follows Scott's rule, and the curve runs three bandwidths past the extremes.
    Equal values are counted first, so each distinct value meets the curve's points only once.
    """
    rows = _filter_complete_rows(df, features, label)
    keys = ["feature", label]
    numbers = [column(name).cast("double").alias(name) for name in features]
    values = rows.unpivot([label], numbers, "feature", "value")
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    curves = (
        values.groupBy(*keys)
        .agg(
            bandwidth.alias("bandwidth"),
            (F.min("value") - 3 * bandwidth).alias("start"),
            (F.max("value") + 3 * bandwidth).alias("end"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
    )
    x = col("start") + (col("end") - col("start")) * col("point") / (points - 1)
    z = (col("x") - col("value")) / col("bandwidth")
    height = col("count") * exp(-z * z / 2) / col("bandwidth")
    counted = values.groupBy(*keys, "value").count()
    return (
        join_lookup_table(
            counted.repartition(get_task_count(df.sparkSession), "value"), curves, keys
        )
        .withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("x", x)
        .groupBy(*keys, "point", "x")
        .agg((F.sum(height) / (rows.count() * math.sqrt(2 * math.pi))).alias("density"))
    )


def _get_type_family(data_type: DataType) -> str:
    families = (
        name for name, kinds in TYPE_FAMILIES.items() if isinstance(data_type, kinds)
    )
    return next(families, data_type.simpleString())


def _filter_complete_rows(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return df.filter(column(label).isNotNull() & all_of(map(is_finite, features)))


def _bin_range(name: str) -> Column:
    value = column(name).cast("double")
    low, high = F.min(value), F.max(value)
    widening = when(low == high, 0.5).otherwise(0.0)
    return struct((low - widening).alias("low"), (high + widening).alias("high"))


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    number = floor(try_divide((value - low) * bins, high - low))
    return least(number, lit(bins - 1)).cast("int")
