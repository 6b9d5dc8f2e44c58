"""Pack training rows into serialized columnar batches, which are much cheaper to rescan.

A fit scans its data for row counts, value ranges, value counts and binning. Only packing is per row.
"""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelearn.learners.arrays import to_matrix, to_vector
from tablelearn.learners.blocks import coalesce_batches
from tablelearn.limits import BLOCK_ROWS
from tablelearn.session import checkpoint, ship_package

# A columnar batch of rows from one problem; ``vector`` is a (rows, features) matrix.
RowBatch = dict[str, np.ndarray]


def pack_row_batches(df: DataFrame) -> DataFrame:
    """Pack rows into a checkpointed DataFrame with one pickled batch (``parcel``) per row.

    Each row also has the batch's ``problem``, row count ``n`` and ``largest`` absolute target.
    Rows are not shuffled. An already packed DataFrame is returned unchanged.
    """
    if "parcel" in df.columns:
        return df
    ship_package(df.sparkSession)
    block_rows = BLOCK_ROWS.of(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, block_rows):
            for problem_id, row_batch in _split_by_problem(table):
                columns = {
                    "problem": [problem_id],
                    "n": [len(row_batch["vector"])],
                    "largest": [float(np.abs(row_batch.get("target", 0)).max())],
                    "parcel": [pickle.dumps(row_batch, pickle.HIGHEST_PROTOCOL)],
                }
                yield pa.record_batch(columns)

    return checkpoint(
        df.mapInArrow(
            pack_partition, "problem long, n long, largest double, parcel binary"
        )
    )


def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, RowBatch]]:
    """Deserialize the output of ``pack_row_batches`` into (problem ID, row batch) pairs."""
    for batch in batches:
        for problem_id, payload in zip(batch["problem"].to_pylist(), batch["parcel"]):
            yield problem_id, pickle.loads(payload.as_buffer())


def _split_by_problem(table: pa.Table) -> Iterator[tuple[int, RowBatch]]:
    columns = {
        name: to_vector(table[name]) for name in table.column_names if name != "vector"
    }
    columns["vector"] = to_matrix(table["vector"], len(table["vector"][0]))
    problem_ids = columns.pop("problem")
    for problem_id in np.unique(problem_ids).tolist():
        row_idx = np.flatnonzero(problem_ids == problem_id)
        yield problem_id, {
            name: values.take(row_idx, axis=0) for name, values in columns.items()
        }
