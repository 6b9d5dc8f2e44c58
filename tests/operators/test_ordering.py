"""Tests that row numbers, running totals and windows are unaffected by key skew."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lag, lit, spark_partition_id

from tablelearn.operators import series
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.groups import Groups, join_lookup_table
from tablelearn.operators.ordering import (
    add_row_number,
    add_running_totals,
    add_trailing_windows,
)
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.support.limits import limits

START = datetime(2015, 7, 1)

SKEW_CONFIGS = {
    "no group hot": {},
    "one group hot": {"group_rows": 100, "block_rows": 7},
    "too many hot to list": {"group_rows": 1, "block_rows": 7, "broadcast_rows": 2},
}


@pytest.fixture
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    keys = rng.choice(np.array([None, "a", "b", "c"]), 400, p=[0.7, 0.1, 0.1, 0.1])
    columns = {"key": keys, "at": rng.permutation(400), "x": rng.integers(9, size=400)}
    return pd.DataFrame(columns)


def make_hourly_df(spark, loads):
    rows = [(START + timedelta(hours=hour), load) for hour, load in enumerate(loads)]
    return create_local_df(spark, rows, "time timestamp_ntz, load double")


@pytest.mark.parametrize("route", SKEW_CONFIGS)
def test_window_operators_match_pandas_for_each_skew_config(spark, skewed, route):
    def build_lag_columns(window):
        return {"lag": lag("x", 5).over(window)}

    by_key = skewed.sort_values("at").groupby("key", dropna=False).x
    df = spark.createDataFrame(skewed)
    with limits(spark, **SKEW_CONFIGS[route]):
        expected = skewed.assign(seq=by_key.cumcount() + 1)
        assert_same_rows(add_row_number(df, ["key"], ["at"]), expected)
        result = add_trailing_windows(
            df, ["key"], ["at"], build_lag_columns, lookback=5
        )
        assert_same_rows(result, expected.assign(lag=by_key.shift(5)))
        result = add_running_totals(df, ["key"], ["at"], {"total": "x"})
        assert_same_rows(result, skewed.assign(total=by_key.cumsum()))


def test_hot_key_is_detected_and_split_across_partitions(spark, skewed):
    df = spark.createDataFrame(skewed)
    with limits(spark, group_rows=100):
        assert collect_sorted_rows(Groups.measure(df, ["key"]).hot_keys) == [(None,)]
        partitions_df = add_row_number(df, ["key"], ["at"]).select(
            "key", spark_partition_id().alias("task")
        )
        assert partitions_df.where("key IS NULL").distinct().count() > 4


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(lit(1).alias("x"))
    with limits(spark, group_rows=100):
        rows = collect_sorted_rows(
            add_row_number(duplicates_df, (), ["x"]).select("seq", spark_partition_id())
        )
    assert [seq for seq, _ in rows] == list(range(1, 801))
    assert len({partition_id for _, partition_id in rows}) > 4


def test_lookup_join_does_not_broadcast_large_table(spark, skewed):
    lookup = pd.DataFrame(
        {"key": [None, "a", "b", "z"], "name": ["none", "A", "B", "Z"]}
    )
    with limits(spark, broadcast_rows=3, group_rows=100):
        result = join_lookup_table(
            spark.createDataFrame(skewed),
            spark.createDataFrame(lookup),
            ["key"],
            "left",
        )
        assert "SortMergeJoin" in get_executed_plan(result)
        assert_same_rows(
            result, skewed.assign(name=[dict(lookup.values).get(k) for k in skewed.key])
        )


def test_rolling_stats_are_null_for_incomplete_windows(spark):
    result = series.add_rolling_stats(
        make_hourly_df(spark, [1.0, None, 3.0, 4.0, 5.0]), "time", "load", n=3
    )
    assert [row[-2:] for row in collect_sorted_rows(result)] == [(None, None)] * 4 + [
        (4.0, 1.0)
    ]


@pytest.mark.parametrize(("length", "expected"), [(48, 0), (49, 1)])
def test_forecast_features_drop_first_48_rows(spark, length, expected):
    features = series.build_forecast_features(
        make_hourly_df(spark, [1.0] * length), "time", "load"
    )
    assert features.count() == expected
    assert "SinglePartition" not in get_executed_plan(features)


def test_horizon_features_drop_first_day_given_one_day_of_history(spark):
    hourly_df = make_hourly_df(spark, [1.0] * 768)
    cutoff = START + timedelta(days=1)
    assert (
        series.build_horizon_features(hourly_df, "time", "load", cutoff).count() == 720
    )


@pytest.mark.parametrize("group_rows", [10**6, 100])
def test_sort_partition_size_is_bounded(spark, group_rows):
    n = 4_000 * spark.sparkContext.defaultParallelism
    df = spark.range(n).withColumn("key", col("id") % (n // 125))
    with limits(spark, task_rows=1_000, group_rows=group_rows):
        for result in add_row_number(df, ["key"], ["id"]), series.add_lag_features(
            df, "id", "id", ["key"]
        ):
            partition_sizes = [
                size
                for _, size in result.groupBy(spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == n and max(partition_sizes) < 3_000
