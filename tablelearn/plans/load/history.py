"""Persisted tables updated incrementally from batches of new readings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablelearn.operators.frames import split_at_time
from tablelearn.plans.load.errors import FEEDER_HOUR_KEY, latest_value_aggs
from tablelearn.plans.load.feature_table import KEY, FeatureTable, feeder_table
from tablelearn.plans.load.readings import (
    CUTOFF,
    LOAD,
    READING_SCHEMA,
    TIME,
    parse_finite_readings,
    parse_readings,
)
from tablelearn.session import new_temp_path
from tablelearn.sources.batch_table import Footprint, Maintained
from tablelearn.sources.tables import LOAD_READINGS

DELIVERY_COLUMNS = ("feeder_id", "received_at")

# The ``received_at`` boundaries between consecutive batches.
BATCH_CUTOFFS = (CUTOFF, CUTOFF + timedelta(days=4))


class LoadHistory:
    """Table of deduplicated readings, each with its first arrival time and delivery count."""

    def __init__(self, spark: SparkSession, base_path: str, period: str = "month"):
        schema = (
            f"{READING_SCHEMA}, first_received_at timestamp_ntz, n_deliveries bigint"
        )
        self._table = feeder_table(
            spark, f"{base_path}/history", schema, KEY, TIME, period
        )

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Merge a batch. Late-arriving rows are stored by event time, regardless of age."""
        readings = parse_readings(raw, DELIVERY_COLUMNS).withColumnRenamed(
            "received_at", "first_received_at"
        )
        merge_aggs = {
            "first_received_at": F.min("first_received_at"),
            "n_deliveries": F.sum("n_deliveries"),
        }
        self._table.merge(
            batch_id, readings.withColumn("n_deliveries", lit(1)), merge_aggs
        )

    def result(self) -> DataFrame:
        """Return the current snapshot of the history table."""
        return self._table.read()


class CurrentLoad:
    """Table of the last received load per feeder and hour, with ties broken by larger load."""

    def __init__(self, spark: SparkSession, base_path: str, period: str = "month"):
        schema = f"{READING_SCHEMA}, received_at timestamp_ntz"
        self._table = feeder_table(
            spark, f"{base_path}/current", schema, FEEDER_HOUR_KEY, TIME, period
        )

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Upsert new and corrected readings. A missing load never overwrites a stored value."""
        self._table.merge(
            batch_id,
            parse_finite_readings(raw, DELIVERY_COLUMNS),
            latest_value_aggs(LOAD, "received_at"),
        )

    def result(self) -> DataFrame:
        """Return the current snapshot of the load table."""
        return self._table.read()


class ForecastFeatures(FeatureTable):
    """Table of all ten forecast features, plus the ``first_batch`` that inserted each row."""

    COLUMNS = (
        "hour int, month int, is_workday int, hour_sin double, hour_cos double, "
        f"{FeatureTable.COLUMNS}, first_batch bigint"
    )

    def finish(
        self, changes: DataFrame, batch_id: int, footprint: Footprint
    ) -> DataFrame:
        existing = self.table.read(footprint).select(*KEY, "first_batch")
        return changes.join(existing, list(KEY), "left").fillna(
            {"first_batch": batch_id}
        )


def apply_in_batches(
    table: Maintained, raw: DataFrame, cutoffs: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Apply raw readings to a table in batches, in arrival order. Rerun to resume if interrupted."""
    for batch_id, batch in enumerate(split_at_time(raw, "received_at", *cutoffs)):
        table.apply(batch, batch_id)
    return table.result()


def load_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after merging all batches."""
    history = LoadHistory(spark, new_temp_path(spark, "load-history"))
    return apply_in_batches(history, LOAD_READINGS.load(spark, data_dir))


def load_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current load per feeder and hour after upserting all corrections."""
    current_load = CurrentLoad(spark, new_temp_path(spark, "current-load"))
    return apply_in_batches(current_load, LOAD_READINGS.load(spark, data_dir))


def load_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table as of the cutoff, then refresh it; ``is_new`` flags inserted rows."""
    feature_table = ForecastFeatures(spark, new_temp_path(spark, "forecast-features"))
    refreshed = apply_in_batches(
        feature_table, LOAD_READINGS.load(spark, data_dir), [CUTOFF]
    )
    return refreshed.withColumn("is_new", col("first_batch") > 0).drop("first_batch")
