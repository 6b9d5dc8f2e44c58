"""Compute group sizes in Spark, bin-pack their histogram and assign rows to shards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
)

from tablelearn.llm.frames import (
    nest_columns,
    content_hash,
    salted_join,
    unnest_columns,
)
from tablelearn.llm.sharding.best_fit import (
    RankRange,
    best_fit_decreasing,
    find_min_capacity,
)
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.groups import Groups, join_lookup_table
from tablelearn.operators.ordering import add_row_number
from tablelearn.session import checkpoint

# Group sizes are rounded up to this many significant bits for packing, which is exact below 4,096
# and within 0.05% above. This keeps the histogram under 110,000 rows for any table.
SIZE_BITS = 12


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, co-locating rows with the same ``group``.

    Given ``capacity``, groups are packed into shards of that capacity with best-fit-decreasing.
    Given ``shards``, the smallest capacity that needs at most that many shards is used, which
    balances their sizes. A group larger than the capacity gets its own shard, and some shards stay
    empty if there are too few groups.

    Slots are consecutive, and a group's rows are contiguous and ordered by ``doc_id``. Null group
    keys form one group, null sizes count as 0, and duplicate rows each get a slot. Empty input
    produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    group_key = coalesce(content_hash(group.cast("string")), lit(b""))
    size = greatest(size.cast("long"), lit(0))
    keyed_df = checkpoint(
        nest_columns(df, group=group_key, size=size, doc_id=col("doc_id"))
    )
    totals = keyed_df.groupBy("group").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    groups = checkpoint(totals.withColumn("size", _round_up_size(col("size"))))

    histogram = dict(groups.groupBy("size").count().collect())
    ranges = list(
        best_fit_decreasing(histogram, capacity or find_min_capacity(histogram, shards))
    )
    group_shards = _assign_groups_to_shards(groups, ranges)
    assigned_df = salted_join(
        keyed_df,
        group_shards,
        "group",
        spread_by="doc_id",
        sizes=groups["group", "rows"],
    )
    numbered_df = add_row_number(
        assigned_df, Groups(("shard",), all_hot=True), ["group", "doc_id"], "slot"
    )
    return unnest_columns(
        numbered_df.withColumn("slot", col("slot") - 1), "shard", "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard, with file names and rows in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    step = call_function("shiftleft", lit(1).cast("long"), excess_bits)
    return size + pmod(-size, step)


def _assign_groups_to_shards(groups: DataFrame, ranges: list[RankRange]) -> DataFrame:
    """Return ``(group, shard)`` by range-joining on each group's rank among groups of its size.

    Ranks are split into buckets as wide as the longest range for that size. A group is compared
    only with the ranges that overlap its bucket, regardless of how many shards the size spans.
    """
    schema = "size long, first_rank long, end_rank long, shard int"
    plan_df = create_local_df(groups.sparkSession, ranges, schema)
    bucket_widths = plan_df.groupBy("size").agg(
        expr("max(end_rank - first_rank) AS width")
    )
    bucket = explode(expr("sequence(first_rank div width, (end_rank - 1) div width)"))
    plan_df = (
        plan_df.join(broadcast(bucket_widths), "size")
        .withColumn("stretch", bucket)
        .drop("width")
    )
    ranked_df = (
        add_row_number(groups, Groups(("size",), all_hot=True), ["group"], "rank")
        .join(broadcast(bucket_widths), "size")
        .withColumn("stretch", expr("(rank - 1) div width"))
    )
    joined_df = join_lookup_table(ranked_df, plan_df, ["size", "stretch"])
    return joined_df.filter("rank > first_rank AND rank <= end_rank").select(
        "group", "shard"
    )
