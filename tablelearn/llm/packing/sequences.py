"""Assignment of pieces to sequence slots, and assembly of the packed sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tablelearn.llm.frames import nest_columns, unnest_columns
from tablelearn.llm.packing.patterns import SlotRange, plan_patterns, iter_slot_ranges
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.groups import join_lookup_table
from tablelearn.session import checkpoint


def pack_pieces(pieces: DataFrame, max_length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to a DataFrame with a ``length`` column.

    A single packing plan is computed from the length histogram, which has at most ``max_length``
    rows. Pieces of each length fill that length's slots in partition order, avoiding a global sort.
    Duplicate rows get separate slots, and offsets are contiguous from 0. Empty input produces empty
    output.
    """
    position_columns = {
        "partition": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    rows = nest_columns(pieces, length=col("length").cast("long")).sortWithinPartitions(
        "length"
    )
    rows = checkpoint(rows.withColumns(position_columns))
    runs = rows.groupBy("length", "partition")
    runs = checkpoint(
        runs.agg(count("*").alias("pieces"), F.min("number").alias("first"))
    )
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(runs.groupBy(valid_length).sum("pieces").collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {max_length}")

    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    slots = create_local_df(
        rows.sparkSession,
        iter_slot_ranges(plan_patterns(histogram, max_length)),
        schema,
    )
    running_total = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("partition")
    )
    rank_offset = (running_total - col("pieces") - col("first")).alias("shift")
    assigned = (
        join_lookup_table(
            rows,
            runs.select("length", "partition", rank_offset),
            ["length", "partition"],
        )
        .withColumn("rank", col("number") + col("shift"))
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("place", col("rank") - col("first_rank"))
        .withColumn("sequence_id", expr("first_sequence + place div per_sequence"))
        .withColumn("offset", expr("first_offset + place % per_sequence * length"))
    )
    return unnest_columns(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with binary ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
