"""Near-duplicate detection with an n-gram Jaccard self-join.

Identical texts are first deduplicated into one *node*. Nodes are shuffled by LSH band hash, and
nodes in the same *bucket* are candidates. Candidate pairs are never materialised: each candidate
is assigned to one *cell* of bounded size along with its likely matches, and two cells that share a
bucket form a *tile*, which is verified by a single task. Every pair belongs to exactly one tile, so
links are counted once and even a heavily skewed bucket is distributed across many tasks.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from tablelearn.llm.frames import (
    NULL_ID,
    nest_columns,
    content_hash,
    normalize_id,
    row_join_key,
    salted_join,
    unnest_columns,
    sanitize_text,
)
from tablelearn.llm.near_duplicates.components import connected_components
from tablelearn.llm.near_duplicates.minhash import Similarity
from tablelearn.llm.near_duplicates.verify import VERIFIED_SCHEMA, verify_tile
from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.sieve import split_by_bloom_filter
from tablelearn.llm.tasks import map_slices
from tablelearn.session import checkpoint

# Approximate limits per cell. A cell holds fewer texts if their n-grams would exceed the limit.
MAX_TEXTS_PER_CELL = 256
MAX_NGRAMS_PER_CELL = 400_000


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_texts: int = MAX_TEXTS_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each ``(doc_id, text)`` row.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. A class is a connected component of the similarity graph, identified by its
    minimum ``doc_id``; a null id is treated as the minimum long value. Texts without words all
    match each other. Empty input produces empty output.
    """
    candidates = _Candidates.find(docs, similarity, cell_texts)
    verified = candidates.verify(checkpoint(candidates.all_tiles()))
    link_counts = verified.groupBy("node").agg(
        F.sum("linked_documents").alias("linked")
    )
    labeled_nodes = (
        candidates.classes(connected_components(verified))
        .join(link_counts.hint("merge"), "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("linked", lit(0)))
    )
    return salted_join(
        candidates.rows.select("doc_id", "content"),
        labeled_nodes.select("content", "class_id", "n_links"),
        "content",
        spread_by="doc_id",
        sizes=candidates.nodes.select("content", "copies"),
    ).select(nullif("doc_id", lit(NULL_ID)).alias("doc_id"), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_texts: int = MAX_TEXTS_PER_CELL,
) -> DataFrame:
    """Keep one row with the minimum id per ``jaccard_join`` class, preserving all columns.

    Deduplication does not need the links within a known class. Each cell is first compared with
    one cell from each of its buckets, and then only with cells that are still in another class, so
    the cost is linear in the size of a large near-duplicate group. Rows that a Bloom filter shows
    will be retained skip the shuffle.
    """
    candidates = _Candidates.find(docs, similarity, cell_texts)
    initial_tiles = checkpoint(candidates.star_tiles())
    roots = connected_components(candidates.verify(initial_tiles))
    pending_tiles = checkpoint(
        candidates.tiles_between_classes(roots).exceptAll(initial_tiles)
    )
    if not pending_tiles.isEmpty():
        roots = connected_components(
            roots.union(candidates.verify(pending_tiles)[roots.columns])
        )
    representatives = checkpoint(
        candidates.classes(roots).filter("leads").select("doc_id", "address")
    )

    input_counts, output_counts = (
        df.groupBy("doc_id").count() for df in (candidates.rows, representatives)
    )
    affected_ids = checkpoint(
        input_counts.join(output_counts.hint("merge"), ["doc_id", "count"], "anti")
    )
    flagged, unaffected = split_by_bloom_filter(
        nest_columns(docs, doc_id=normalize_id()), affected_ids, "doc_id"
    )
    join_key = row_join_key(col("doc_id"), content_hash(sanitize_text("row.text")))
    flagged = flagged.withColumn("address", join_key).dropDuplicates(["address"])
    retained = flagged.join(
        representatives.select("address").hint("merge"), "address", "semi"
    )
    return unnest_columns(unaffected).union(unnest_columns(retained))


@dataclass(frozen=True)
class _Candidates:
    """Checkpointed DataFrames holding the LSH candidates and their texts."""

    similarity: Similarity
    rows: DataFrame  # doc_id, content, ngrams, bands
    nodes: DataFrame  # content, doc_id, copies, ngrams, bands, node, address
    texts: DataFrame  # text, node, copies, bands, cell; only nodes that share a bucket
    buckets: DataFrame  # bucket, node, cell

    @classmethod
    def find(
        cls, docs: DataFrame, similarity: Similarity, cell_texts: int
    ) -> "_Candidates":
        texts = docs.select(
            normalize_id().alias("doc_id"), sanitize_text().alias("text")
        )
        text_hash = content_hash(col("text"))
        rows = checkpoint(
            _compute_signatures(texts.withColumn("content", text_hash), similarity)
        )
        join_key = row_join_key(col("doc_id"), col("content"))
        nodes = checkpoint(
            rows.groupBy("content")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("ngrams").alias("ngrams"),
                first("bands").alias("bands"),
            )
            .withColumn("node", monotonically_increasing_id())
        ).withColumn("address", join_key)
        members = checkpoint(_get_bucket_members(nodes))
        assignments = checkpoint(_assign_cells(nodes, members, cell_texts))
        buckets = members.join(assignments.hint("merge"), "node").select(
            "bucket", "node", "cell"
        )
        texts = split_by_bloom_filter(texts, assignments, "doc_id").suspects.withColumn(
            "content", text_hash
        )
        texts = texts.select(join_key.alias("address"), "text").dropDuplicates(
            ["address"]
        )
        texts = texts.join(assignments.drop("doc_id").hint("merge"), "address").drop(
            "address"
        )
        return cls(similarity, rows, nodes, checkpoint(texts), checkpoint(buckets))

    def all_tiles(self) -> DataFrame:
        """Pair each cell with itself and with every cell that shares a bucket with it."""
        return self._tiles_around(self.buckets)

    def star_tiles(self) -> DataFrame:
        """Pair each cell with itself and with the minimum cell of each of its buckets."""
        cells = self.buckets.select("bucket", "cell").distinct()
        min_cells = cells.groupBy("bucket").agg(F.min("cell").alias("other"))
        pairs = salted_join(cells, min_cells, "bucket", spread_by="cell")
        return _get_distinct_tiles(
            pairs.withColumn("other", explode(array("cell", "other")))
        )

    def tiles_between_classes(self, roots: DataFrame) -> DataFrame:
        """Return the tiles of cells that contain a node outside its bucket's largest class."""
        cell_roots = checkpoint(
            self.buckets.join(roots.hint("merge"), "node", "left")
            .select("bucket", "cell", coalesce("root", "node").alias("root"))
            .distinct()
        )
        class_sizes = cell_roots.groupBy("bucket", "root").count().groupBy("bucket")
        largest = class_sizes.agg(F.max(struct("count", "root")).root.alias("largest"))
        minority_cells = salted_join(
            cell_roots, largest, "bucket", spread_by="cell"
        ).filter("root != largest")
        return self._tiles_around(minority_cells)

    def verify(self, tiles: DataFrame) -> DataFrame:
        """Join each tile to the texts of its cells and verify its candidate pairs."""
        cell = explode(array_distinct(array("first", "second")))
        tile_cells = tiles.withColumn("tile", xxhash64("first", "second")).withColumn(
            "cell", cell
        )
        similarity = self.similarity
        return checkpoint(
            salted_join(tile_cells, self.texts, "cell", spread_by="tile")
            .groupBy("first", "second")
            .applyInArrow(lambda tile: verify_tile(tile, similarity), VERIFIED_SCHEMA)
        )

    def classes(self, roots: DataFrame) -> DataFrame:
        """Return the nodes with their ``class_id`` and a ``leads`` flag for class representatives."""
        nodes = self.nodes.drop("bands").join(roots.hint("merge"), "node", "left")
        nodes = nodes.withColumn("root", coalesce("root", "node"))
        representatives = nodes.groupBy("root").agg(
            F.min(struct("doc_id", "content")).alias("leader")
        )
        class_sizes = roots.groupBy("root").count()
        return (
            salted_join(
                nodes, representatives, "root", spread_by="node", sizes=class_sizes
            )
            .withColumn("class_id", col("leader.doc_id"))
            .withColumn("leads", col("leader.content") == col("content"))
        )

    def _tiles_around(self, members: DataFrame) -> DataFrame:
        cells = checkpoint(members.select("bucket", "cell").distinct())
        other_cells = self.buckets.select(
            "bucket", col("cell").alias("other")
        ).distinct()
        return _get_distinct_tiles(
            salted_join(cells, other_cells, "bucket", spread_by="cell")
        )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    band_count = similarity.banding.bands

    def hash_batch(batch: pa.RecordBatch) -> list:
        ngrams = similarity.ngrams(batch["text"])
        hashes = similarity.band_hashes(ngrams)
        bands = RaggedArray.from_lengths(hashes.ravel(), [band_count] * len(batch))
        return [batch["doc_id"], batch["content"], ngrams.lengths, bands.to_arrow()]

    return map_slices(
        texts, hash_batch, "doc_id long, content binary, ngrams long, bands array<long>"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node)`` for multi-node buckets, with ``size`` and ``pivot`` (minimum node)."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    size = count("*").alias("size")
    pivot = F.min("node").alias("pivot")
    shared_buckets = checkpoint(
        members.groupBy("bucket").agg(size, pivot).filter(col("size") > 1)
    )
    return salted_join(
        members,
        shared_buckets,
        "bucket",
        spread_by="node",
        sizes=shared_buckets["bucket", "size"],
    )


def _assign_cells(nodes: DataFrame, members: DataFrame, cell_texts: int) -> DataFrame:
    """Group nodes by the pivot of their largest bucket, and hash-partition each group into cells."""
    pivot = F.max(struct("size", -col("pivot"), "pivot")).pivot.alias("pivot")
    node_pivots = checkpoint(
        members.groupBy("node").agg(pivot).join(nodes.hint("merge"), "node")
    )
    cells_needed = greatest(
        count("*") / cell_texts, F.sum("ngrams") / MAX_NGRAMS_PER_CELL
    )
    cell_counts = node_pivots.groupBy("pivot").agg(ceil(cells_needed).alias("cells"))
    cell = xxhash64("pivot", pmod(xxhash64("node"), col("cells")))
    return salted_join(node_pivots, cell_counts, "pivot", spread_by="node").select(
        "node", "doc_id", "address", "copies", "bands", cell.alias("cell")
    )


def _get_distinct_tiles(pairs: DataFrame) -> DataFrame:
    ordered_pair = least("cell", "other").alias("first"), greatest(
        "cell", "other"
    ).alias("second")
    return pairs.select(*ordered_pair).distinct()
