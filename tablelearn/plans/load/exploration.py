"""Exploratory analysis of the load, grid-wide and per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tablelearn.functions.columns import column
from tablelearn.functions.times import format_timestamp
from tablelearn.operators import profiling, quantiles
from tablelearn.operators.frames import distinct_rows, require_columns
from tablelearn.plans.load.readings import (
    FEEDER_KEY,
    LOAD,
    TIME,
    ZONE_FEEDER_KEY,
    parse_finite_readings,
)
from tablelearn.session import checkpoint, new_temp_path
from tablelearn.sources.sinks import write_report, write_parquet
from tablelearn.sources.tables import LOAD_READINGS

ZONE_KEY = ("zone_id",)


def explore_load(
    raw: DataFrame, output: str, time: str = "reading_time", target: str = LOAD
) -> DataFrame:
    """Write the summary, histogram and seasonal means of the deduplicated readings to ``profile``.

    ``time`` and ``target`` are input column names. Input without ``feeder_id`` is a single series.
    """
    require_columns(raw, [time, target])
    key_columns = [name for name in FEEDER_KEY if name in raw.columns]
    is_string_time = isinstance(raw.schema[time].dataType, StringType)
    time_string = column(time) if is_string_time else format_timestamp(time)
    renamed = raw.select(
        *key_columns, time_string.alias("reading_time"), column(target).alias(LOAD)
    )
    readings = checkpoint(
        distinct_rows(parse_finite_readings(renamed, key_columns)).select(TIME, LOAD)
    )
    shape = {"n_rows": raw.count(), "n_columns": len(raw.columns)}
    write_report(raw.sparkSession, {"input": shape}, output)
    return write_parquet(
        profiling.profile_series(readings, TIME, LOAD), f"{output}/profile"
    )


def load_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the four exploration charts, as written by ``explore_load``."""
    return explore_load(
        LOAD_READINGS.load(spark, data_dir), new_temp_path(spark, "explore-load")
    )


def zone_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's load count, mean, standard deviation, min, max and exact quartiles."""
    readings = checkpoint(_load_zone_readings(spark, data_dir).select(*ZONE_KEY, LOAD))
    return quantiles.describe_column(readings, LOAD, ZONE_KEY)


def zone_load_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's load quartiles with a sketch, which takes one pass instead of two."""
    return quantiles.approximate_quartiles(
        _load_zone_readings(spark, data_dir), LOAD, ZONE_KEY
    )


def zone_load_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each zone's load with 50 equal-width bins."""
    readings = checkpoint(_load_zone_readings(spark, data_dir).select(*ZONE_KEY, LOAD))
    return profiling.histogram(readings, LOAD, by=ZONE_KEY)


def zone_seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean load by month, by hour and by day type (workday or rest day)."""
    means = profiling.seasonal_means(
        _load_zone_readings(spark, data_dir), TIME, LOAD, ZONE_KEY
    )
    return means.select(
        *ZONE_KEY, "section", "item", "n", col("mean").alias("mean_load")
    )


def _load_zone_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(
        parse_finite_readings(LOAD_READINGS.load(spark, data_dir), ZONE_FEEDER_KEY)
    )
