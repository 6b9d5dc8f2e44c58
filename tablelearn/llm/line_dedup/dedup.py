"""Line deduplication: probe the line index and rewrite documents that contain frequent lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from tablelearn.limits import GROUP_ROWS
from tablelearn.llm.frames import (
    nest_columns,
    content_hash,
    let,
    normalize_id,
    row_join_key,
    unnest_columns,
    sanitize_text,
)
from tablelearn.llm.line_dedup.index import (
    BYTES_PER_LINE,
    HashedLines,
    LineIndex,
    LineIndexShard,
    extract_keys,
)
from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.sieve import split_by_bloom_filter
from tablelearn.llm.tasks import map_slices, compute_text_slices
from tablelearn.operators.groups import join_lookup_table
from tablelearn.session import checkpoint


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    index: LineIndex | None = None,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove long lines found in at least ``min_documents`` rows, except from the largest ``doc_id``.

    Replaces ``text`` with the remaining lines and adds ``n_lines`` (the original count) and
    ``n_dropped``. Null or empty text counts as one empty line and is left unchanged. Duplicate rows
    count as separate documents, and all rows with the largest id keep the line. Null ids sort first.

    An index of up to ``broadcast_bytes`` is broadcast, so the documents are not shuffled. For a
    larger index, line hashes are shuffled to its shards instead. A Bloom filter then lets
    documents with no lines to drop skip the shuffle.
    """
    index = index or LineIndex.build(docs)
    rows = nest_columns(docs, doc_id=normalize_id(), text=sanitize_text())
    can_broadcast = index.lines * BYTES_PER_LINE <= broadcast_bytes
    probed_df = (_lookup_by_broadcast if can_broadcast else _lookup_by_shuffle)(
        rows, index, min_documents
    )
    lines = split("text", "\n")
    dropped = col("dropped")
    deduped_text = when(size(dropped) > 0, _drop_lines(lines, dropped)).otherwise(
        col("row.text")
    )
    output_cols = {
        "text": deduped_text,
        "n_lines": size(lines).cast("long"),
        "n_dropped": size(dropped).cast("long"),
    }
    return unnest_columns(probed_df.withColumns(output_cols), *output_cols)


def _drop_lines(lines: Column, dropped_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return let(lines, join_remaining)


def _lookup_by_broadcast(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped``, the line numbers to remove, by probing a broadcast copy of the shards."""
    shards_by_id = {
        row.shard: LineIndexShard.from_row(row) for row in index.shards.collect()
    }
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(shards_by_id)
    shard_count = index.shard_count
    min_chars = index.min_chars

    def probe(ids: np.ndarray, texts: pa.Array) -> RaggedArray:
        lines = HashedLines.of(texts, min_chars)
        shard_ids = lines.halves[0] % shard_count
        doc_ids = ids[lines.rows]
        drop_mask = np.zeros(len(lines.rows), bool)
        for shard_id, shard in broadcast_shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[indices] = shard.owned_elsewhere(
                lines.keys[indices], doc_ids[indices], min_documents
            )
        counts = np.bincount(lines.rows[drop_mask], minlength=len(texts))
        return RaggedArray.from_lengths(
            lines.numbers[drop_mask].astype(np.int32), counts
        )

    @arrow_udf("array<int>")
    def find_lines_to_drop(ids: pa.Array, texts: pa.Array) -> pa.Array:
        results = [
            probe(ids[chunk].to_numpy(), texts[chunk])
            for chunk in compute_text_slices(texts)
        ]
        return RaggedArray.concatenate(results).to_arrow()

    return rows.withColumn("dropped", find_lines_to_drop("doc_id", "text"))


def _lookup_by_shuffle(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped`` by shuffling line hashes to the shards. Hot shards are replicated."""
    rows = rows.withColumn(
        "address", row_join_key(col("doc_id"), content_hash(col("text")))
    )
    min_chars = index.min_chars

    def hash_lines(batch: pa.RecordBatch) -> list:
        lines = HashedLines.of(batch["text"], min_chars)
        doc_keys = batch.select(["address", "doc_id"]).take(lines.rows)
        return [*doc_keys.columns, lines.numbers, *lines.halves]

    def probe(lines: pa.Table, shard_rows: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        for shard in map(LineIndexShard.from_row, shard_rows.to_pylist()):
            drop_mask = shard.owned_elsewhere(
                extract_keys(lines), lines["doc_id"].to_numpy(), min_documents
            )
        return lines.select(["address", "number"]).filter(drop_mask)

    schema = "address binary, doc_id long, number int, high long, low long"
    probes = checkpoint(
        map_slices(rows.select("address", "doc_id", "text"), hash_lines, schema)
    )
    probes = probes.withColumn("shard", pmod("high", lit(index.shard_count)))
    num_replicas = ceil(count("*") / GROUP_ROWS.of(rows.sparkSession)).alias("replicas")
    replica_counts = checkpoint(probes.groupBy("shard").agg(num_replicas))
    assigned_replica = pmod(
        xxhash64("address", "number", spark_partition_id()), "replicas"
    )
    all_replicas = explode(sequence(lit(0), col("replicas") - 1))
    grouped_probes, grouped_shards = (
        join_lookup_table(df, replica_counts, ["shard"], size=index.shard_count)
        .withColumn("replica", replica)
        .drop("replicas")
        .groupBy("shard", "replica")
        for df, replica in ((probes, assigned_replica), (index.shards, all_replicas))
    )
    hits = grouped_probes.cogroup(grouped_shards).applyInArrow(
        probe, "address binary, number int"
    )
    dropped_df = checkpoint(
        hits.groupBy("address").agg(collect_set("number").alias("dropped"))
    )
    candidates_df, unmatched_df = split_by_bloom_filter(rows, dropped_df, "address")
    joined_df = candidates_df.join(dropped_df.hint("merge"), "address", "left")
    joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.withColumn("dropped", coalesce("dropped", array()))
