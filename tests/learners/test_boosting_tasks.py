"""Tests for the number of tasks launched by each training pass."""

from tablelearn.learners import blocks
from tablelearn.learners.boosting import NewtonRegressor, passes
from tests.support.limits import limits


def test_task_count_depends_on_cores_and_rows_not_shuffle_partitions(
    spark, examples, monkeypatch
):
    def spy_add_parts(rdd, *args):
        task_counts.append(rdd.getNumPartitions())
        return blocks.add_parts(rdd, *args)

    task_counts = []
    num_cores = spark.sparkContext.defaultParallelism
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(passes, "add_parts", spy_add_parts)
    spark.conf.set("spark.sql.shuffle.partitions", 4 * num_cores)
    try:
        for task_rows in (1_000, max(60 // num_cores, 1)):
            with limits(spark, block_rows=2, task_rows=task_rows):
                NewtonRegressor(0).fit(examples("amount"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert task_counts[0] == num_cores < task_counts[1]
