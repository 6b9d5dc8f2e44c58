"""Cleaning, ordering and data quality audits for the feeder time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from tablelearn.functions.numbers import finite_or_null
from tablelearn.functions.times import parse_timestamp
from tablelearn.operators.frames import distinct_rows
from tablelearn.operators.groups import Groups
from tablelearn.operators.ordering import (
    add_row_number,
    sort_by_time,
    add_trailing_windows,
)
from tablelearn.operators.series import clean_series
from tablelearn.plans.load.readings import (
    LOAD,
    TIME,
    ZONE_FEEDER_KEY,
    measure_feeder_groups,
    parse_readings,
    filter_invalid_timestamps,
)
from tablelearn.session import new_temp_path
from tablelearn.sources.sinks import write_parquet
from tablelearn.sources.tables import LOAD_READINGS


def clean_load(raw: DataFrame, output: str) -> DataFrame:
    """Write deduplicated readings to ``series`` and rows with invalid times to ``quarantine``."""
    series = clean_series(parse_readings(raw), TIME, LOAD, measure_feeder_groups(raw))
    write_parquet(filter_invalid_timestamps(raw), f"{output}/quarantine")
    columns = ["feeder_id", "seq", TIME, "time_text", LOAD]
    return write_parquet(series.select(columns), f"{output}/series")


def load_series_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of ``clean_load``: deduplicated readings numbered by time per feeder."""
    return clean_load(
        LOAD_READINGS.load(spark, data_dir), new_temp_path(spark, "clean-load")
    )


def load_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the deduplicated readings in time order, both grid-wide and within each zone."""
    raw = LOAD_READINGS.load(spark, data_dir)
    readings = distinct_rows(parse_readings(raw, ZONE_FEEDER_KEY))
    with_grid_seq = sort_by_time(
        readings, TIME, [*ZONE_FEEDER_KEY, LOAD], name="grid_seq"
    )
    with_zone_seq = add_row_number(
        with_grid_seq, Groups.measure(raw, ["zone_id"]), ["grid_seq"], "zone_seq"
    )
    return with_zone_seq.select("grid_seq", "zone_seq", *ZONE_FEEDER_KEY, TIME, LOAD)


def load_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per feeder the duplicates, conflicts, nulls and gaps that distort row-based lags."""
    raw = LOAD_READINGS.load(spark, data_dir)
    parsed = raw.select(
        "feeder_id",
        parse_timestamp("reading_time").alias(TIME),
        finite_or_null(LOAD).alias(LOAD),
    )
    timestamp_counts = add_trailing_windows(
        parsed,
        measure_feeder_groups(raw),
        [TIME],
        lambda window: {"previous": lag(TIME).over(window)},
        lookback=1,
        condense=_count_per_timestamp,
    )
    has_timestamp = col(TIME).isNotNull().cast("int")
    n_readings = F.sum(has_timestamp * col("loads"))
    return timestamp_counts.groupBy("feeder_id").agg(
        F.sum("rows").alias("n_raw"),
        F.sum((1 - has_timestamp) * col("rows")).alias("n_unreadable"),
        n_readings.alias("n_readings"),
        (F.sum(has_timestamp * col("rows")) - n_readings).alias("n_repeats"),
        F.sum(has_timestamp * col("null_loads")).alias("n_null_loads"),
        count_if(has_timestamp * col("loads") > 1).alias("n_conflicts"),
        count_if(expr("ts > previous + INTERVAL 1 HOUR")).alias("n_gaps"),
        F.min(TIME).alias("first_ts"),
        F.max(TIME).alias("last_ts"),
    )


def _count_per_timestamp(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("feeder_id", TIME, LOAD)
        .count()
        .groupBy("feeder_id", TIME)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("loads"),
            count_if(col(LOAD).isNull()).alias("null_loads"),
        )
    )
