"""Override size limits so that small tables exercise the code paths for large ones."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

import tablelearn.limits


@contextmanager
def limits(spark: SparkSession, **values: int) -> Iterator[None]:
    """Set limits, given by their lowercase names, for the duration of a ``with`` block.

    Setting any limit also disables AQE partition coalescing, so small partitions stay separate.
    """
    settings = {
        getattr(tablelearn.limits, name.upper()).key: str(v)
        for name, v in values.items()
    }
    if settings:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
