"""Row numbers, running totals and trailing windows over groups of any size.

A window function sorts an entire group in one task, so it is only applied directly to ordinary
groups. Hot groups are range-partitioned into chunks; each chunk is processed independently, and
the cumulative total of the preceding chunks is joined in from a small lookup table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tablelearn.functions.columns import ColumnLike, column
from tablelearn.limits import BLOCK_ROWS, TASK_ROWS, get_task_count
from tablelearn.operators.groups import (
    GroupSpec,
    Groups,
    Transform,
    join_lookup_table,
    spread,
)
from tablelearn.operators.rolling import RollingStat, with_rolling
from tablelearn.session import checkpoint

SortOrder = Sequence[ColumnLike]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column | RollingStat]]

_CHUNK_COLUMNS = ("_table", "_chunk", "_place")


def unchanged(df: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return df


def add_row_number(
    df: DataFrame,
    by: GroupSpec,
    order: SortOrder,
    name: str = "seq",
    condense: Transform = unchanged,
) -> DataFrame:
    """Add a 1-based row number within each group, in the given sort order.

    ``condense`` is applied first. It may deduplicate or aggregate within a group, and for ordinary
    groups it reuses the window's shuffle.
    """
    groups = Groups.measure(df, by)

    def process_ordinary_groups(ordinary_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*groups.keys).orderBy(*order)
        )
        ordinary_df = condense(spread(ordinary_df, groups.n_ordinary, *groups.keys))
        return ordinary_df.withColumn(name, row_number.cast("long"))

    def process_hot_groups(hot_df: DataFrame) -> DataFrame:
        chunked_df = _sort_into_chunks(condense(hot_df), groups, order)
        chunk_keys = ["_table", *groups.keys, "_chunk"]
        sizes_df = chunked_df.groupBy(*chunk_keys).agg(
            count("*").alias("_size"), F.min("_place").alias("_first")
        )
        offset = _sum_preceding_chunks("_size", groups.keys) - F.col("_first") + 1
        offsets_df = sizes_df.select(*chunk_keys, offset.alias("_shift"))
        return (
            join_lookup_table(chunked_df, offsets_df, chunk_keys)
            .withColumn(name, F.col("_place") + F.col("_shift"))
            .drop("_shift", *_CHUNK_COLUMNS)
        )

    return groups.route(df, process_ordinary_groups, process_hot_groups)


def add_running_totals(
    df: DataFrame, by: GroupSpec, order: SortOrder, totals: Mapping[str, str]
) -> DataFrame:
    """For each ``name: source``, add the group's cumulative sum of ``source``, current row included."""
    groups = Groups.measure(df, by)

    def add_cumulative_sums(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(source).over(window) for name, source in totals.items()}
        )

    def process_hot_groups(hot_df: DataFrame) -> DataFrame:
        chunked_df = _sort_into_chunks(hot_df, groups, order)
        chunk_keys = ["_table", *groups.keys, "_chunk"]
        offset_cols = {name: f"_carry_{name}" for name in totals}
        offsets_df = (
            chunked_df.groupBy(*chunk_keys)
            .agg(
                *[
                    F.sum(source).alias(offset_cols[name])
                    for name, source in totals.items()
                ]
            )
            .withColumns(
                {
                    col: _sum_preceding_chunks(col, groups.keys)
                    for col in offset_cols.values()
                }
            )
        )
        repartitioned_df = chunked_df.repartitionById(
            get_task_count(df.sparkSession), "_chunk"
        )
        return (
            join_lookup_table(
                add_cumulative_sums(repartitioned_df, chunk_keys),
                offsets_df,
                chunk_keys,
            )
            .withColumns(
                {name: F.col(name) + F.col(offset_cols[name]) for name in totals}
            )
            .drop(*offset_cols.values(), *_CHUNK_COLUMNS)
        )

    return groups.route(
        df,
        lambda ordinary_df: add_cumulative_sums(ordinary_df, groups.keys),
        process_hot_groups,
    )


def add_trailing_windows(
    df: DataFrame,
    by: GroupSpec,
    order: SortOrder,
    build_columns: WindowColumns,
    lookback: int,
    condense: Transform = unchanged,
) -> DataFrame:
    """Add ``seq`` and window columns that read at most ``lookback`` preceding rows.

    A hot group is split into blocks by row number. The ``lookback`` rows preceding each block are
    replicated into it to fill its windows, then dropped. See ``add_row_number`` for ``condense``.
    """
    groups = Groups.measure(df, by)

    def add_window_columns(
        input_df: DataFrame,
        n_rows: int,
        keys: SortOrder,
        order: SortOrder,
        **extra_cols: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        new_cols = {**extra_cols, **build_columns(window)}
        vectorized_stats = {}
        for name, expr in new_cols.items():
            if not isinstance(expr, RollingStat):
                continue
            if n_rows > TASK_ROWS.of(df.sparkSession) and expr.suits_batches(input_df):
                new_cols[name], vectorized_stats[name] = lit(None).cast("double"), expr
            else:
                new_cols[name] = expr.over(window)
        input_df = input_df.withColumns(new_cols)
        if not vectorized_stats:
            return input_df
        # The window already sorted the rows in this order, so Spark skips this sort.
        return with_rolling(
            input_df.sortWithinPartitions(*keys, *order), vectorized_stats
        )

    def process_ordinary_groups(ordinary_df: DataFrame) -> DataFrame:
        seq = (
            F.row_number()
            .over(Window.partitionBy(*groups.keys).orderBy(*order))
            .cast("long")
        )
        ordinary_df = condense(spread(ordinary_df, groups.n_ordinary, *groups.keys))
        return add_window_columns(
            ordinary_df, groups.n_ordinary, groups.keys, order, seq=seq
        )

    def process_hot_groups(hot_df: DataFrame) -> DataFrame:
        block_size = max(BLOCK_ROWS.of(df.sparkSession), lookback)
        source_block = F.expr(f"(seq - 1) div {block_size}")
        last_target_block = F.expr(f"(seq - 1 + {lookback}) div {block_size}")
        block_keys = [*groups.keys, "_block"]
        hot_groups = Groups(groups.keys, all_hot=True, n_hot=groups.n_hot)
        hot_df = add_row_number(hot_df, hot_groups, order, condense=condense)
        replicated_df = hot_df.withColumn(
            "_block", explode(sequence(source_block, last_target_block))
        )
        return (
            add_window_columns(
                spread(replicated_df, groups.n_hot, *block_keys),
                groups.n_hot,
                block_keys,
                ["seq"],
            )
            .filter(F.col("_block") == source_block)
            .drop("_block")
        )

    return groups.route(df, process_ordinary_groups, process_hot_groups)


def time_order(time: str, *tiebreakers: str) -> list[Column]:
    """Return sort expressions for the time and then the tiebreakers, ascending with nulls last."""
    return [column(name).asc_nulls_last() for name in (time, *tiebreakers)]


def sort_by_time(
    df: DataFrame,
    time: str,
    tiebreakers: Sequence[str] = (),
    by: GroupSpec = (),
    name: str = "seq",
) -> DataFrame:
    """Add a row number in time order, since tables do not preserve row order."""
    return add_row_number(df, by, time_order(time, *tiebreakers), name)


def _sort_into_chunks(df: DataFrame, groups: Groups, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows by ascending ``_chunk``, with consecutive ``_place`` IDs in each.

    Ties are broken by source partition ID, so even duplicate rows are distributed across chunks.
    The checkpoint freezes the sampled range boundaries for all downstream reads. The constant
    ``_table`` column provides a grouping key when the table has none.
    """
    tagged_df = df.withColumn("_chunk", spark_partition_id())
    partitioned_df = spread(
        tagged_df, groups.n_hot, *groups.keys, *order, "_chunk", by_range=True
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*groups.keys, *order)
    chunk_exprs = (lit(0), spark_partition_id(), monotonically_increasing_id())
    return checkpoint(
        partitioned_df.withColumns(dict(zip(_CHUNK_COLUMNS, chunk_exprs)))
    )


def _sum_preceding_chunks(total_col: str, keys: Sequence[str]) -> Column:
    """Sum ``total_col`` over the group's preceding chunks. Expects one row per group and chunk."""
    window = Window.partitionBy("_table", *keys).orderBy("_chunk")
    preceding_sum = F.sum(total_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(preceding_sum, lit(0))
