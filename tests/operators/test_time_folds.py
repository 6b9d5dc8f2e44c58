"""Tests that the sort for time series folds scales by adding partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from tablelearn.operators.splits import assign_time_series_folds
from tests.support.limits import limits


def test_fold_assignment_partition_size_is_bounded(spark):
    n = 4_000 * spark.sparkContext.defaultParallelism
    with limits(spark, task_rows=1_000):
        folds_df = assign_time_series_folds(spark.range(n), ["id"]).filter(
            "row_no = id"
        )
        partition_sizes = [
            size for _, size in folds_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == n and max(partition_sizes) < 2_000
