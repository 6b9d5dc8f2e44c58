"""Means and deviations over sliding frames.

A window function goes through its whole frame again for every row. On a large table, the same
operations in the same order are applied to batches of rows at once, which gives the same doubles.
"""

from collections.abc import Iterator, Mapping
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_samp, when

from tablelearn.session import ship_package


class RollingStat(NamedTuple):
    """A statistic of ``rows`` values, up to ``lag`` rows back; null unless all of them exist."""

    statistic: Literal["mean", "std"]
    source: str
    rows: int
    lag: int

    def over(self, window: WindowSpec) -> Column:
        """As a window function."""
        frame = window.rowsBetween(1 - self.rows - self.lag, -self.lag)
        value = (
            avg(self.source) if self.statistic == "mean" else stddev_samp(self.source)
        )
        return when(F.count(self.source).over(frame) == self.rows, value.over(frame))

    def suits_batches(self, df: DataFrame) -> bool:
        """Whether ``with_rolling`` can compute it: from several values, which are doubles."""
        return self.rows > 1 and (self.source, "double") in df.dtypes

    @np.errstate(invalid="ignore", over="ignore")
    def of_batch(self, values: pa.Array, seq: np.ndarray) -> pa.Array:
        """For the rows at these positions, from their values and the ``rows + lag - 1`` before."""
        frames, missing = (
            sliding_window_view(each.to_numpy(zero_copy_only=False), len(seq))[
                : self.rows
            ]
            for each in (values, values.is_null())
        )
        found = (
            sum(frames, 0.0) / self.rows
            if self.statistic == "mean"
            else _sample_stddev(frames)
        )
        return pa.array(found, mask=missing.any(axis=0) | (seq < self.rows + self.lag))


def with_rolling(df: DataFrame, columns: Mapping[str, RollingStat]) -> DataFrame:
    """Add the columns to rows that lie in the order of their series, where ``seq`` numbers them.

    A row's values hold only if the rows that it looks back on come right before it.
    """
    ship_package(df.sparkSession)
    schema = df.withColumns(dict.fromkeys(columns, lit(None).cast("double"))).schema

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = {
            name: pa.nulls(of.rows + of.lag - 1, "double")
            for name, of in columns.items()
        }
        for batch in filter(len, batches):
            found = dict(zip(batch.column_names, batch.columns))
            for name, rolling in columns.items():
                values = pa.concat_arrays([before[name], batch[rolling.source]])
                found[name] = rolling.of_batch(values, batch["seq"].to_numpy())
                before[name] = values[len(batch) :]
            yield pa.record_batch({name: found[name] for name in schema.names})

    return df.mapInArrow(roll, schema)


def _sample_stddev(frames: np.ndarray) -> np.ndarray:
    """The sample deviation of each column, by Welford's updates."""
    mean = squares = 0.0
    for count, values in enumerate(frames, start=1):
        offset = values - mean
        move = offset / count
        mean += move
        squares += offset * (offset - move)
    return np.sqrt(squares / (len(frames) - 1))
