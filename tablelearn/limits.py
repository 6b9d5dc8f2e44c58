"""Size thresholds that control partitioning and execution strategy.

Above a threshold, an operator switches to a more distributed strategy with the same result; no
limit ever drops rows. Each can be overridden through its Spark session config key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key that one task may sort or hold. Larger groups are split as hot keys.
GROUP_ROWS = IntSetting("spark.tablelearn.groupRows", 500_000)

# Target rows, across all keys, for one task to sort or aggregate. Larger inputs use more tasks.
TASK_ROWS = IntSetting("spark.tablelearn.taskRows", 500_000)

# Rows per block when splitting hot-key groups and training sets.
BLOCK_ROWS = IntSetting("spark.tablelearn.blockRows", 131_072)

# Maximum rows in a narrow table that may be broadcast.
BROADCAST_ROWS = IntSetting("spark.tablelearn.broadcastRows", 1_000_000)

# Maximum bytes of running scores cached per task. Above this, boosters run in sequential batches.
SCORE_BYTES = IntSetting("spark.tablelearn.scoreBytes", 256 << 20)

# Number of series buckets in a new stored table, so a batch reads only the buckets it touches.
BUCKETS = IntSetting("spark.tablelearn.buckets", 4)

# Maximum classes or categories per column. They define a model's shape, so more raises an error.
CATEGORIES = IntSetting("spark.tablelearn.categories", 10_000)


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, whose data size understates its cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(spark: SparkSession, rows: float) -> int:
    """Return the smallest multiple of the core count giving at most ``TASK_ROWS`` rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows / (cores * TASK_ROWS.of(spark))), 1)
