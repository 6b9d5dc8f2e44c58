"""Pack training rows into NumPy blocks and aggregate across blocks.

An iterative learner makes hundreds of passes over the same rows, each of which returns a small
array. The rows are packed once and every pass runs on an RDD of the packed blocks, which avoids
repeated query planning and row conversion.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from tablelearn.limits import BLOCK_ROWS, get_task_count
from tablelearn.session import ship_package

ArraySums = dict[Hashable, np.ndarray]

# Limits on the partial sums merged per tree aggregation node and the bytes collected to the driver.
FAN_IN = 32
COLLECTED_BYTES = 8 << 20


def pack_blocks(
    rows: DataFrame, workload: int, pack_fn: Callable[[pa.Table], Any]
) -> DataFrame:
    """Pack the input into pickled blocks of about ``BLOCK_ROWS`` rows, one ``block`` per output row.

    Rows are repartitioned and sorted by ``draw``, which balances the tasks and makes sums bitwise
    reproducible. ``workload`` is the row count times the number of outputs or fits that share a
    pass, and determines the partition count.
    """
    spark = rows.sparkSession
    ship_package(spark)
    block_rows = BLOCK_ROWS.of(spark)
    n_partitions = max(1, min(math.ceil(workload / block_rows), get_task_count(spark)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, block_rows):
            yield pa.record_batch({"block": [pickle.dumps(pack_fn(table))]})

    partitioned_df = rows.repartition(n_partitions, "draw").sortWithinPartitions("draw")
    return partitioned_df.mapInArrow(pack_partition, "block binary")


def unpack_blocks(packed_df: DataFrame) -> RDD:
    """Deserialize the output of ``pack_blocks`` into an RDD of blocks."""
    return packed_df.rdd.map(lambda row: pickle.loads(row.block))


def sum_by_key(partials: Iterable[ArraySums]) -> ArraySums:
    """Sum arrays by key in input order, accumulating in place into each key's first array."""
    sums: ArraySums = {}
    for partial in partials:
        for key, values in partial.items():
            if key in sums:
                sums[key] += values
            else:
                sums[key] = values
    return sums


def sum_over_blocks(
    blocks: RDD, stats_fn: Callable[[Any], ArraySums], n_bytes: int
) -> ArraySums:
    """Sum ``stats_fn`` over all blocks. ``n_bytes`` is the approximate size of one result."""
    partials = blocks.mapPartitionsWithIndex(
        lambda index, partition: (
            ((key, index), v) for key, v in sum_by_key(map(stats_fn, partition)).items()
        )
    )
    return add_parts(partials, blocks.getNumPartitions(), n_bytes, lambda _, sums: sums)


def add_parts(
    partials: RDD,
    n_partials: int,
    n_bytes: int,
    finalize: Callable[[Hashable, np.ndarray], Any],
) -> dict[Hashable, Any]:
    """Sum ``((key, index), array)`` records by key and apply ``finalize`` to each total.

    Indices must be less than ``n_partials``. While the partial sums are too many or too large to
    collect, a tree aggregation merges adjacent ones in a deterministic order. Totals completed on
    an executor are finalized there. Shuffle files are cleaned up immediately because a fit makes
    thousands of passes.
    """
    n_tasks = partials.getNumPartitions()
    while n_partials > 1 and (
        n_partials > FAN_IN or n_partials * n_bytes > COLLECTED_BYTES
    ):
        n_tasks = min(
            n_tasks,
            math.ceil(max(n_partials / FAN_IN, n_partials * n_bytes / COLLECTED_BYTES)),
        )
        n_partials = math.ceil(n_partials / FAN_IN)
        partials = (
            partials.map(_to_sparse_partial)
            .partitionBy(n_tasks)
            .mapPartitions(_merge_sparse_partials)
        )
    if n_partials == 1:
        partials = partials.map(lambda kv: (kv[0][0], finalize(kv[0][0], kv[1])))
    collected = partials.collect()
    partials.cleanShuffleDependencies()
    if n_partials == 1:
        return dict(collected)
    sums = sum_by_key(
        {key: values} for (key, _), values in sorted(collected, key=lambda kv: kv[0][1])
    )
    return {key: finalize(key, values) for key, values in sums.items()}


def iter_tables_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], rows: int
) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Split batches sorted by integer key columns into single-key tables of about ``rows`` rows."""

    def iter_key_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in key])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start].tolist()), batch[start:end]

    for key_values, group in groupby(iter_key_slices(), itemgetter(0)):
        for table in coalesce_batches(map(itemgetter(1), group), rows):
            yield key_values, table


def _to_sparse_partial(entry: tuple[tuple[Hashable, int], np.ndarray]) -> tuple:
    """Encode a partial sum sparsely for the shuffle, since most bins are empty deep in a tree."""
    (key, index), values = entry
    nonzero_mask = values != 0
    return (key, index // FAN_IN), (
        index,
        values.shape,
        np.packbits(nonzero_mask),
        values[nonzero_mask],
    )


def _merge_sparse_partials(entries: Iterable[tuple]) -> Iterator[tuple]:
    partials_by_parent = defaultdict(list)
    for parent_key, partial in entries:
        partials_by_parent[parent_key].append(partial)
    for parent_key, partials in partials_by_parent.items():
        sums = np.zeros(partials[0][1])
        for _, _, bitmask, values in sorted(partials, key=itemgetter(0)):
            sums.reshape(-1)[
                np.flatnonzero(np.unpackbits(bitmask).view(bool))
            ] += values
        yield parent_key, sums


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Concatenate batches into tables of at least ``rows`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
