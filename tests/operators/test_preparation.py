"""Tests for cleaning, profiling, encoding and splitting on easily verified inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tablelearn.errors import MissingColumns, TooManyCategories
from tablelearn.operators import cleaning, frames, profiling, quantiles, splits
from tablelearn.operators.encoding import (
    LabelEncoder,
    MedianImputer,
    OneHotEncoder,
    StandardScaler,
)
from tablelearn.operators.frames import create_local_df
from tests.support.frames import assert_same_rows, collect_sorted_rows, to_pandas
from tests.support.limits import limits


def make_single_column_df(spark, values, data_type="double"):
    return create_local_df(spark, [(value,) for value in values], f"x {data_type}")


def collect_values(df) -> list:
    return [row[0] for row in df.collect()]


def test_cleaning_drops_missing_values_and_casts_to_numeric(spark):
    raw_df = create_local_df(
        spark, [("1", 2.0), ("?", 2.0), ("3", math.nan)], "a string, b double"
    )
    clean_df = cleaning.cast_numeric(
        cleaning.drop_missing(cleaning.replace_sentinel(raw_df))
    )
    assert collect_sorted_rows(clean_df) == [(1.0, 2.0)]


def test_cast_numeric_raises_on_malformed_text(spark):
    with pytest.raises(
        SparkRuntimeException, match="Column x holds text that is no number: 1O"
    ):
        cleaning.cast_numeric(
            make_single_column_df(spark, ["1", "1O"], "string")
        ).collect()


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(MissingColumns, match="lacks y"):
        frames.drop_columns(make_single_column_df(spark, [1.0]), ["y"])


def test_duplicates_are_numbered_across_blocks(spark):
    with limits(spark, block_rows=3):
        numbered_df = cleaning.number_duplicates(
            make_single_column_df(spark, [None] * 7 + [1.0])
        )
        assert collect_sorted_rows(numbered_df) == [
            (1.0, 1),
            *((None, number) for number in range(1, 8)),
        ]


@pytest.mark.parametrize("shape", ["spread", "tied", "two heaps"])
def test_quartiles_of_large_groups_are_exact(spark, shape):
    rng = np.random.default_rng(1)
    values = {
        "spread": rng.lognormal(size=30_002),
        "tied": rng.integers(3, size=30_002).astype(float),
        "two heaps": np.repeat([0.0, 1e6], 15_001),
    }[shape]
    result = quantiles.describe_column(
        spark.createDataFrame(pd.DataFrame({"x": values})), "x"
    )
    assert list(result.first()) == pytest.approx(
        list(pd.Series(values).describe()), rel=1e-12
    )


def test_approximate_quartiles_have_small_rank_error(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS side", "double(id div 2) AS x")
    for row in quantiles.approximate_quartiles(df, "x", ["side"]).collect():
        assert (row.n, row.min, row.max) == (100_000, 0, 99_999)
        assert row[3:6] == pytest.approx((25_000, 50_000, 75_000), abs=11)


def test_histogram_of_constant_column_has_unit_range(spark):
    result = profiling.histogram(make_single_column_df(spark, [1.0, 1.0]), "x", bins=2)
    assert collect_sorted_rows(result) == [(0, 0.5, 1.0, 0), (1, 1.0, 1.5, 2)]


def test_median_imputer_interpolates_for_even_count(spark):
    imputer = MedianImputer.fit(
        make_single_column_df(spark, [1.0, 2.0, 3.0, 4.0, math.inf]), ["x"]
    )
    assert collect_values(
        imputer.transform(make_single_column_df(spark, [None, math.nan, 7.0]))
    ) == [2.5, 2.5, 7.0]


def test_scaler_uses_population_stddev_or_one_for_constant_column(spark):
    assert StandardScaler.fit(
        make_single_column_df(spark, [1.0, 2.0, 3.0, 4.0]), ["x"]
    ).deviations == {"x": pytest.approx(1.118034)}
    constant_scaler = StandardScaler.fit(make_single_column_df(spark, [0.1] * 7), ["x"])
    assert collect_values(
        constant_scaler.transform(make_single_column_df(spark, [0.1, 2.1]))
    ) == [0.0, 2.0]


def test_one_hot_encodes_nulls_and_unseen_categories_as_zeros(spark):
    encoder = OneHotEncoder.fit(
        make_single_column_df(spark, ["m", "f", None], "string")
    )
    encoded_df = encoder.transform(
        make_single_column_df(spark, ["m", None, "new"], "string")
    )
    assert encoded_df.columns == ["x_f", "x_m"]
    assert [tuple(row) for row in encoded_df.collect()] == [(0, 1), (0, 0), (0, 0)]


def test_labels_are_encoded_in_numeric_order(spark):
    labels = make_single_column_df(spark, [3, 10, 9, None], "int")
    encoder = LabelEncoder.fit(labels, "x")
    assert collect_values(labels.select(encoder.encode("x"))) == [0, 2, 1, None]
    assert collect_values(labels.select(encoder.decode(encoder.encode("x")))) == [
        3,
        10,
        9,
        None,
    ]
    with limits(spark, categories=2), pytest.raises(TooManyCategories):
        LabelEncoder.fit(labels, "x")


def test_holdout_sizes_use_largest_remainder_method():
    assert splits.compute_test_sizes({2: 444, 4: 239}, 0.2) == {2: 89, 4: 48}
    assert splits.compute_test_sizes({0: 5, 1: 5}, 0.3) == {0: 1, 1: 2}
    assert splits.compute_test_sizes({0: 100}, 0.07) == {0: 7}


def test_stratified_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).selectExpr("id", "int(id % 7 = 0) AS label")
    baseline_df = splits.stratified_split(df, ["id"], "label", 0.2)
    shuffled_df = df.orderBy(df.id.desc()).repartition(3)
    with limits(spark, group_rows=100):
        assert_same_rows(
            splits.stratified_split(shuffled_df, ["id"], "label", 0.2), baseline_df
        )
    assert collect_sorted_rows(
        splits.stratified_split(df, ["id"], "label", 0.2, seed=1)
    ) != collect_sorted_rows(baseline_df)


def test_time_series_folds_use_expanding_window_without_lookahead(spark):
    rows = to_pandas(
        splits.assign_time_series_folds(spark.range(20), ["id"])
    ).sort_values("id")
    fold_ids = rows.fold.fillna(-1).to_numpy()
    folds = splits.Folds(expanding=True)
    assert list(fold_ids) == sorted(fold_ids)
    assert [folds.trains_on(fold_ids, fold).sum() for fold in folds.numbers] == [
        5,
        8,
        11,
        14,
        17,
    ]
