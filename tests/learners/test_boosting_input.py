"""Tests for how many times a fit scans its training data."""

from pyspark.sql.functions import col

from tablelearn.learners.boosting import NewtonRegressor
from tablelearn.learners.examples import Examples
from tests.support.limits import limits


def test_fit_scans_input_once_regardless_of_partitioning(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(900).withColumns({"x": col("id") % 300, "y": col("id") % 300 % 70})
    examples = Examples(df, ("id",), ("x",), "y")
    booster = NewtonRegressor(2, max_depth=2)
    with limits(spark, group_rows=200, block_rows=300):
        model = booster.fit(examples.with_rows(df.mapInArrow(count_rows, df.schema)))
    assert rows_read.value == 900
    assert model.nodes(spark).collect() == booster.fit(examples).nodes(spark).collect()
