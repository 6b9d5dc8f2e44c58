"""Evaluation of a dispatch office's forecasts against the actual load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, struct

from tablelearn.functions.numbers import is_finite
from tablelearn.functions.times import day_type_label
from tablelearn.metrics.regression import align_predictions, regression_errors
from tablelearn.operators.groups import GroupSpec
from tablelearn.plans.load.readings import (
    FEEDER_KEY,
    LOAD,
    TIME,
    ZONE_FEEDER_KEY,
    measure_feeder_groups,
    parse_finite_readings,
)
from tablelearn.session import new_temp_path
from tablelearn.sources.sinks import write_csv, write_metrics_json
from tablelearn.sources.tables import LOAD_READINGS, OUTSIDE_FORECASTS

FEEDER_HOUR_KEY = ("feeder_id", TIME)


def filter_finite_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the finite forecasts, with the value as ``y_pred`` and the target hour as ``ts``."""
    return forecasts.filter(is_finite("forecast_load")).select(
        "feeder_id",
        col("valid_at").cast("timestamp_ntz").alias(TIME),
        col("forecast_load").alias("y_pred"),
        "issued_at",
    )


def latest_value_aggs(value_col: str, time_col: str) -> dict[str, Column]:
    """Build aggregates that select the latest value and its time, breaking ties by larger value."""
    latest = F.max(struct(time_col, value_col))
    return {value_col: latest[value_col], time_col: latest[time_col]}


def join_actuals_to_forecasts(
    actuals: DataFrame, latest_forecasts: DataFrame, by: GroupSpec | None = None
) -> DataFrame:
    """Join each distinct reading, as ``y_true``, to the single forecast for its feeder and hour."""
    ground_truth = actuals.withColumnRenamed(LOAD, "y_true")
    return align_predictions(
        ground_truth,
        latest_forecasts.select(*FEEDER_HOUR_KEY, "y_pred"),
        FEEDER_HOUR_KEY,
        by,
    )


def build_forecast_pairs(
    raw: DataFrame, forecasts: DataFrame, keep: Sequence[str] = FEEDER_KEY
) -> DataFrame:
    """Parse raw readings and join them to the latest finite forecast for each feeder and hour."""
    latest_prediction = latest_value_aggs("y_pred", "issued_at")["y_pred"]
    latest_forecasts = (
        filter_finite_forecasts(forecasts)
        .groupBy(*FEEDER_HOUR_KEY)
        .agg(latest_prediction.alias("y_pred"))
    )
    return join_actuals_to_forecasts(
        parse_finite_readings(raw, keep), latest_forecasts, measure_feeder_groups(raw)
    )


def export_forecasts(raw: DataFrame, forecasts: DataFrame, output: str) -> DataFrame:
    """Write the actual/forecast pairs to ``predictions`` as CSV and read them back."""
    pairs = build_forecast_pairs(raw, forecasts).withColumnRenamed(TIME, "time")
    exported = pairs.select("feeder_id", "time", "y_true", "y_pred")
    return write_csv(exported, f"{output}/predictions").withColumnRenamed("time", TIME)


def publish_forecast_errors(
    raw: DataFrame, forecasts: DataFrame, output: str
) -> DataFrame:
    """Write the overall error metrics to ``metrics.json`` and read them back."""
    metrics = regression_errors(
        build_forecast_pairs(raw, forecasts), "y_true", "y_pred"
    )
    return write_metrics_json(metrics, f"{output}/metrics.json")


def forecast_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast load after a CSV round trip."""
    return export_forecasts(
        *_load_inputs(spark, data_dir), new_temp_path(spark, "export-forecasts")
    )


def forecast_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall MAE, RMSE, MAPE and R2 after a JSON round trip."""
    return publish_forecast_errors(
        *_load_inputs(spark, data_dir), new_temp_path(spark, "forecast-errors")
    )


def feeder_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, RMSE, MAPE and R2 of each feeder's forecasts."""
    return regression_errors(
        build_forecast_pairs(*_load_inputs(spark, data_dir)),
        "y_true",
        "y_pred",
        FEEDER_KEY,
    )


def forecast_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error metrics by zone, day type and hour of day."""
    pairs = build_forecast_pairs(*_load_inputs(spark, data_dir), keep=ZONE_FEEDER_KEY)
    with_calendar = pairs.withColumns(
        {"day_type": day_type_label(TIME), "hour": hour(TIME)}
    )
    return regression_errors(
        with_calendar, "y_true", "y_pred", ["zone_id", "day_type", "hour"]
    ).drop("r2")


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return LOAD_READINGS.load(spark, data_dir), OUTSIDE_FORECASTS.load(spark, data_dir)
