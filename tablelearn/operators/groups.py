"""Data skew handling: detect hot groups and process them separately from ordinary groups.

An ordinary group is shuffled to a single task, which is cheapest. A hot group, one with more rows
than ``GROUP_ROWS``, is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, when

from tablelearn.limits import (
    BROADCAST_ROWS,
    GROUP_ROWS,
    TASK_ROWS,
    get_task_count_for_rows,
)
from tablelearn.operators.frames import null_safe_join, create_local_df
from tablelearn.session import checkpoint

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Grouping columns, their hot keys, and the ordinary and hot row counts (0 if unknown).

    Operators that take ``by`` compute group sizes from their input when given column names.
    Passing groups measured on the raw table avoids evaluating an expensive input twice; any
    DataFrame with at least as many rows per group can be used.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None = None
    all_hot: bool = False
    n_ordinary: int = 0
    n_hot: int = 0

    @classmethod
    def measure(cls, df: DataFrame, by: GroupSpec) -> Groups:
        """Detect hot keys by counting rows per group, reading only the grouping columns."""
        if isinstance(by, Groups):
            return by
        return cls.from_sizes(
            df.groupBy(*by).agg(count("*").alias("_rows")), by, "_rows"
        )

    @classmethod
    def from_sizes(
        cls, sizes_df: DataFrame, keys: Sequence[str], count_col: str
    ) -> Groups:
        """Build from per-group row counts. Without keys, the table is always one hot group."""
        keys = tuple(keys)
        if not keys:
            return cls(keys, all_hot=True)
        spark = sizes_df.sparkSession
        broadcast_limit = BROADCAST_ROWS.of(spark)
        hot_key = when(col(count_col) > GROUP_ROWS.of(spark), struct(*keys))
        totals = (
            sizes_df.groupBy(hot_key).agg(F.sum(count_col)).take(broadcast_limit + 2)
        )
        hot_keys = [key for key, _ in totals if key is not None]
        if len(hot_keys) > broadcast_limit:
            return cls(
                keys, all_hot=True, n_hot=sizes_df.agg(F.sum(count_col)).first()[0]
            )
        return cls(
            keys,
            (
                create_local_df(spark, hot_keys, sizes_df.select(*keys).schema)
                if hot_keys
                else None
            ),
            n_ordinary=sum(n for key, n in totals if key is None),
            n_hot=sum(n for key, n in totals if key is not None),
        )

    @classmethod
    def at_most(cls, spark: SparkSession, keys: Sequence[str], max_rows: int) -> Groups:
        """Build from a known upper bound of ``max_rows`` rows per group."""
        return cls(tuple(keys), all_hot=not keys or max_rows > GROUP_ROWS.of(spark))

    def subdivided(self, *keys: str) -> Groups:
        """Add grouping keys. Each subgroup is treated as hot if its parent group is hot."""
        return replace(self, keys=(*self.keys, *keys))

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to hot groups."""
        if self.hot_keys is None:
            return df if self.all_hot else df.limit(0)
        return null_safe_join(
            df, broadcast(self.hot_keys), self.hot_keys.columns, "left_semi"
        )

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply the ``ordinary`` or ``hot`` transform to each group and union the results."""
        if self.hot_keys is None:
            return hot(df) if self.all_hot else ordinary(df)
        ordinary_df = null_safe_join(
            df, broadcast(self.hot_keys), self.hot_keys.columns, "left_anti"
        )
        return ordinary(ordinary_df).unionByName(hot(self.hot_rows(df)))


GroupSpec = Sequence[str] | Groups


def spread(
    df: DataFrame, n_rows: int, *keys: str | Column, by_range: bool = False
) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated row count ``n_rows``.

    Spark sizes partitions by compressed bytes, and a regular series needs many times that in a
    sort or aggregation. Spark only chooses the partition count when the rows fit in one task.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    return (
        repartition(get_task_count_for_rows(spark, n_rows), *keys)
        if n_rows > TASK_ROWS.of(spark)
        else repartition(*keys)
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per join key, avoiding skew from hot keys.

    The lookup table is checkpointed and counted, unless the caller has done so and passes ``size``.
    A small table is broadcast. Otherwise only its rows for hot keys are broadcast, and the rest use
    a sort-merge join. If there are too many hot keys to broadcast, the join relies on Spark's
    adaptive query execution to split skewed partitions.
    """
    if size is None:
        lookup_df = checkpoint(lookup_df)
        size = lookup_df.count()
    if size <= BROADCAST_ROWS.of(df.sparkSession):
        return null_safe_join(df, broadcast(lookup_df), on, how)
    groups = Groups.measure(df, on)
    if groups.all_hot:
        return null_safe_join(df, lookup_df.hint("merge"), on, how)
    return groups.route(
        df,
        ordinary=lambda ordinary_df: null_safe_join(
            ordinary_df, lookup_df.hint("merge"), on, how
        ),
        hot=lambda hot_df: null_safe_join(
            hot_df, broadcast(groups.hot_rows(lookup_df)), on, how
        ),
    )
