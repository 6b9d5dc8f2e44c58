"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.session import ship_package

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit the Arrow batch size unless already set."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))


def release_memory() -> None:
    """Release freed memory to the operating system.

    Workers are reused across tasks. The Arrow and libc allocators each retain freed memory and
    cannot share it, so a worker would otherwise accumulate the peak usage of every stage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def compute_text_slices(texts: pa.Array) -> list[slice]:
    """Split a text column into row slices that exceed ``SLICE_BYTES`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def slice_batches(batches: Batches) -> Batches:
    """Split batches into slices based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in compute_text_slices(batch["text"]):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column lists matching ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of a DataFrame with a ``text`` column."""
    return map_partitions(df, lambda batches: map(func, slice_batches(batches)), schema)
