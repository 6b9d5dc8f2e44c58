"""Helpers for parsing raw load readings and building the forecaster's feature rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablelearn.functions.columns import column, evaluate_once
from tablelearn.functions.numbers import finite_or_null, is_finite
from tablelearn.functions.times import parse_timestamp
from tablelearn.operators.frames import require_columns
from tablelearn.operators.groups import Groups
from tablelearn.operators.series import build_forecast_features

# Models are trained on readings before this time and tested on readings at or after it.
CUTOFF = datetime(2015, 8, 1)

FEEDER_KEY = ("feeder_id",)
ZONE_FEEDER_KEY = ("zone_id", "feeder_id")
TIME, LOAD = "ts", "power_load"
READING_SCHEMA = "feeder_id bigint, ts timestamp_ntz, power_load double"


def to_single_feeder_readings(series: DataFrame) -> DataFrame:
    """Convert a single series with ``time`` and ``power_load`` columns to the raw readings schema."""
    renamed = series.withColumnRenamed("time", "reading_time")
    return renamed.withColumn("feeder_id", lit(0).cast("bigint"))


def with_target(raw: DataFrame, target: str) -> DataFrame:
    """Copy the ``target`` column of the raw readings into the load column."""
    require_columns(raw, [target], "The table of load readings")
    return raw.withColumn(LOAD, column(target))


def parse_readings(raw: DataFrame, keep: Sequence[str] = FEEDER_KEY) -> DataFrame:
    """Parse ``reading_time`` into ``ts``, drop unparseable rows and set non-finite loads to null.

    Duplicates are retained because deduplication is cheapest as part of the next shuffle.
    """
    require_columns(raw, [*keep, "reading_time", LOAD], "The table of load readings")
    timestamp = evaluate_once(parse_timestamp("reading_time"))
    load = finite_or_null(LOAD).cast("double")
    return raw.select(*keep, timestamp.alias(TIME), load.alias(LOAD)).filter(
        col(TIME).isNotNull()
    )


def parse_finite_readings(
    raw: DataFrame, keep: Sequence[str] = FEEDER_KEY
) -> DataFrame:
    """Apply ``parse_readings`` to the rows with a finite load."""
    require_columns(raw, [LOAD], "The table of load readings")
    return parse_readings(raw.filter(is_finite(LOAD)), keep)


def filter_invalid_timestamps(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose timestamp is null, invalid or in an unsupported format."""
    return raw.filter(parse_timestamp("reading_time").isNull())


def measure_feeder_groups(raw: DataFrame) -> Groups:
    """Measure the feeder group sizes on the raw rows, which requires scanning only one column."""
    require_columns(raw, FEEDER_KEY, "The table of load readings")
    return Groups.measure(raw, FEEDER_KEY)


def build_feature_rows(raw: DataFrame, include_current: bool = True) -> DataFrame:
    """Build each feeder's feature rows, keeping those with a load and all ten features."""
    return build_forecast_features(
        parse_readings(raw), TIME, LOAD, measure_feeder_groups(raw), include_current
    )
