"""Feature engineering and cross-validation folds for the load forecaster."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tablelearn.functions.times import calendar_parts, timestamp_ntz_lit
from tablelearn.limits import TASK_ROWS
from tablelearn.operators import series
from tablelearn.operators.frames import (
    distinct_rows,
    filter_before_cutoff,
    select_columns,
    union_all,
)
from tablelearn.operators.groups import spread
from tablelearn.operators.splits import FOLD_COUNT, assign_time_series_folds
from tablelearn.plans.load.readings import (
    CUTOFF,
    LOAD,
    TIME,
    build_feature_rows,
    measure_feeder_groups,
    parse_finite_readings,
    parse_readings,
)
from tablelearn.session import checkpoint
from tablelearn.sources.tables import LOAD_READINGS


def build_training_rows(
    raw: DataFrame, cutoff: datetime = CUTOFF, include_current: bool = True
) -> DataFrame:
    """Build feature rows before the cutoff. Windows only look back, so later rows are not needed."""
    history = filter_before_cutoff(parse_readings(raw), TIME, cutoff)
    return series.build_forecast_features(
        history, TIME, LOAD, measure_feeder_groups(raw), include_current
    )


def with_time_folds(rows: DataFrame, folds: int = FOLD_COUNT) -> DataFrame:
    """Assign feature rows to expanding-window folds, pooling all feeders."""
    return assign_time_series_folds(checkpoint(rows), [TIME, "feeder_id", "seq"], folds)


def build_scoring_input(
    history: DataFrame, horizon: DataFrame | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build feature rows at or after the cutoff from one or two tables of raw readings."""
    inputs = [history] if horizon is None else [history, horizon]
    raw = union_all(
        *[select_columns(df, ["feeder_id", "reading_time", LOAD]) for df in inputs]
    )
    return series.build_horizon_features(
        parse_readings(raw), TIME, LOAD, cutoff, measure_feeder_groups(raw)
    )


def load_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten calendar, lag and rolling features, dropping incomplete rows."""
    features = build_feature_rows(LOAD_READINGS.load(spark, data_dir))
    return features.select("feeder_id", "seq", TIME, LOAD, *series.FEATURES)


def load_leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features with rolling windows that exclude the current row to avoid leakage."""
    features = build_feature_rows(
        LOAD_READINGS.load(spark, data_dir), include_current=False
    )
    return features.select("feeder_id", "seq", TIME, LOAD, *series.FEATURES)


def load_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar fields, day type and cyclical hour encoding for each feeder and hour."""
    feeder_hours = distinct_rows(
        parse_readings(LOAD_READINGS.load(spark, data_dir)).drop(LOAD)
    )
    return feeder_hours.withColumns(calendar_parts(TIME))


def load_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its feeder's load lagged by 1, 24 and 48 rows."""
    raw = LOAD_READINGS.load(spark, data_dir)
    features = series.add_lag_features(
        parse_readings(raw), TIME, LOAD, measure_feeder_groups(raw)
    )
    return features.select("feeder_id", "seq", TIME, LOAD, "lag_1", "lag_24", "lag_48")


def load_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feeder's rolling mean and sample standard deviation over 24 readings."""
    raw = LOAD_READINGS.load(spark, data_dir)
    features = series.add_rolling_stats(
        parse_readings(raw), TIME, LOAD, measure_feeder_groups(raw)
    )
    return features.select(
        "feeder_id", "seq", TIME, LOAD, "rolling_mean_24", "rolling_std_24"
    )


def load_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows for the forecast horizon."""
    return build_scoring_input(LOAD_READINGS.load(spark, data_dir))


def load_horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feeder's horizon rows that are scorable, in warm-up or incomplete."""
    raw = LOAD_READINGS.load(spark, data_dir)
    flagged = series.add_series_windows(
        parse_readings(raw),
        TIME,
        LOAD,
        measure_feeder_groups(raw),
        lambda window: {"is_complete": series.can_compute_features(LOAD, window)},
    )
    in_horizon = col(TIME) >= timestamp_ntz_lit(CUTOFF)
    in_warm_up = col("seq") <= series.LOOKBACK
    is_scorable = in_horizon & col("is_complete")
    return flagged.groupBy("feeder_id").agg(
        count_if(~in_horizon).alias("n_history"),
        count_if(in_horizon).alias("n_horizon"),
        count_if(in_horizon & in_warm_up).alias("n_warm_up"),
        count_if(is_scorable).alias("n_scored"),
        count_if(in_horizon & ~in_warm_up & ~is_scorable).alias("n_incomplete"),
        F.min(when(is_scorable, col(TIME))).alias("first_scored_ts"),
    )


def system_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten features for grid-wide load, the sum of the feeders' means per timestamp."""
    raw = LOAD_READINGS.load(spark, data_dir)
    readings = parse_finite_readings(raw)
    n_raw = raw.count()
    if n_raw > TASK_ROWS.of(spark):
        readings = spread(readings, n_raw, "feeder_id", TIME)
    system_load = (
        distinct_rows(readings)
        .groupBy("feeder_id", TIME)
        .agg(avg(LOAD).alias(LOAD))
        .groupBy(TIME)
        .agg(count("*").alias("n_feeders"), F.sum(LOAD).alias(LOAD))
    )
    return series.build_forecast_features(checkpoint(system_load), TIME, LOAD).drop(
        "seq"
    )


def load_time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecaster's training rows with their validation fold."""
    training_rows = build_training_rows(LOAD_READINGS.load(spark, data_dir)).select(
        "feeder_id", "seq", TIME
    )
    return with_time_folds(training_rows).withColumnRenamed("fold", "valid_fold")
