"""Test that aggregating load across feeders scales by adding tasks, not rows per task."""

from pyspark.sql.functions import col, lit

from tablelearn.plans.load import features
from tablelearn.session import checkpoint
from tests.support.frames import get_executed_plan
from tests.support.limits import limits


def test_deduplication_uses_bounded_partitions(spark, tmp_path, monkeypatch):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    checkpointed_dfs = []
    spark.range(100 * n_tasks).select(
        col("id").alias("feeder_id"),
        lit(1).cast("long").alias("zone_id"),
        lit("2015/7/1 0:00").alias("reading_time"),
        lit(2.0).alias("power_load"),
        lit("2015-07-01").cast("timestamp_ntz").alias("received_at"),
    ).write.parquet(str(tmp_path / "load_readings.parquet"))
    monkeypatch.setattr(
        features, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    with limits(spark, task_rows=100):
        features.system_load_features(spark, str(tmp_path))
        assert f", {n_tasks}), REPARTITION_BY_NUM" in get_executed_plan(
            checkpointed_dfs[0]
        )
    assert checkpointed_dfs[0].select("n_feeders", "power_load").collect() == [
        (100 * n_tasks, 200 * n_tasks)
    ]
