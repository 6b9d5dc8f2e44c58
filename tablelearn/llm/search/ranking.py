"""Run blocks of queries against every shard and merge the per-shard hits."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tablelearn.llm.frames import NULL_ID, normalize_id, sanitize_text
from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.search.index import (
    SearchIndex,
    IndexShard,
    TermCounts,
    iter_shard_arrays,
)
from tablelearn.llm.search.wand import BM25, ShardSearcher, TopK
from tablelearn.llm.tasks import Batches, map_partitions, map_slices
from tablelearn.operators.frames import create_local_df
from tablelearn.session import checkpoint, new_temp_path

HITS_SCHEMA = "query_id long, rank int, doc_id long, score double"

# Target number of shards per task. A task reuses each query's score threshold across its shards.
SHARDS_PER_TASK = 32

# Number of queries whose short posting lists are fetched from a shard in one batch.
QUERY_BATCH_SIZE = 32


class _CorpusStats(NamedTuple):
    documents: int
    tokens: int
    shards: int


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: BM25 = BM25(),
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the exact top ``k`` documents per ``(query_id, text)`` row, with a 1-based ``rank``.

    Scores use the document frequencies and mean length of the whole index, so they do not depend
    on the sharding. Ties are broken by ascending ``doc_id``, nulls first. A hit must share a term
    with the query, so an empty or null query has no hits. Duplicate queries each get their results.

    Queries are broadcast in blocks of about ``block_terms`` terms, and the index is not shuffled.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    stats = _CorpusStats(
        *index.shards.agg(F.sum("documents"), F.sum("tokens"), count("*")).first()
    )
    terms_df = checkpoint(
        _extract_query_terms(queries).withColumn("n", monotonically_increasing_id())
    )
    num_blocks = math.ceil(
        (terms_df.agg(F.sum(size("terms") + k)).first()[0] or 0) / block_terms
    )
    if not num_blocks or not stats.tokens:
        return create_local_df(spark, [], HITS_SCHEMA)
    output_dir = new_temp_path(spark, "hits")
    for block_id in range(num_blocks):
        block = terms_df.filter(
            pmod(xxhash64("n"), lit(num_blocks)) == block_id
        ).toArrow()
        _search_query_block(index, block, stats, k, bm25, output_dir)
    return spark.read.schema(HITS_SCHEMA).parquet(output_dir)


def get_search_task_count(num_shards: int, num_cores: int) -> int:
    """Return a multiple of the core count: tasks are long, so a partial wave leaves cores idle."""
    return num_cores * max(round(num_shards / (num_cores * SHARDS_PER_TASK)), 1)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def extract_terms(batch: pa.RecordBatch) -> list:
        term_counts = TermCounts.of(batch["text"])
        hashes = term_counts.vocabulary.view(np.int64)[term_counts.terms.values]
        return [
            batch["query_id"],
            RaggedArray(hashes, term_counts.terms.offsets).to_arrow(),
        ]

    texts = queries.select(
        normalize_id("query_id").alias("query_id"), sanitize_text().alias("text")
    )
    return map_slices(texts, extract_terms, "query_id long, terms array<long>")


def _search_query_block(
    index: SearchIndex,
    block: pa.Table,
    stats: _CorpusStats,
    k: int,
    bm25: BM25,
    output_dir: str,
) -> None:
    sc = index.shards.sparkSession.sparkContext
    shards = index.shards.coalesce(
        get_search_task_count(stats.shards, sc.defaultParallelism)
    )
    hashes = RaggedArray.from_arrow(block["terms"].combine_chunks())
    vocabulary, term_ids = np.unique(hashes.values.view(np.uint64), return_inverse=True)
    idf = bm25.idf(_compute_document_frequencies(shards, vocabulary), stats.documents)
    terms = RaggedArray(term_ids.astype(np.int32), hashes.offsets)
    queries_bc = sc.broadcast((block["query_id"].to_numpy(), terms, vocabulary, idf))

    def search_shards(batches: Batches) -> Iterator[list]:
        query_ids, terms, vocabulary, idf = queries_bc.value
        collectors = [TopK(k) for _ in query_ids]
        for arrays in iter_shard_arrays(batches):
            _search_shard(
                IndexShard(*arrays), terms, vocabulary, idf, stats, bm25, collectors
            )
        if collectors:
            query_idx = np.repeat(
                np.arange(len(collectors)), [len(c.scores) for c in collectors]
            )
            doc_ids = np.concatenate([c.doc_ids for c in collectors])
            yield [
                query_idx,
                query_ids[query_idx],
                doc_ids,
                np.concatenate([c.scores for c in collectors]),
            ]

    schema = "query long, query_id long, doc_id long, score double"
    hits_df = map_partitions(shards.select(*IndexShard._fields), search_shards, schema)
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    top_k_df = hits_df.withColumn("rank", rank).filter(col("rank") <= k)
    result_df = top_k_df.withColumns(
        {c: nullif(c, lit(NULL_ID)) for c in ("query_id", "doc_id")}
    )
    result_df.select("query_id", "rank", "doc_id", "score").write.parquet(
        output_dir, mode="append"
    )
    queries_bc.destroy()


def _search_shard(
    shard: IndexShard,
    terms: RaggedArray,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    stats: _CorpusStats,
    bm25: BM25,
    collectors: list[TopK],
) -> None:
    vocab_idx, shard_idx = _intersect_indices(vocabulary, shard.terms)
    weights = np.zeros(len(shard.terms))
    vocab_to_shard = np.full(len(vocabulary), -1)
    weights[shard_idx], vocab_to_shard[vocab_idx] = idf[vocab_idx], shard_idx
    searcher = ShardSearcher(
        shard, bm25.gains(shard, weights, stats.tokens / stats.documents)
    )
    for start in range(0, len(collectors), QUERY_BATCH_SIZE):
        offsets = terms.offsets[start : start + QUERY_BATCH_SIZE + 1]
        shard_term_ids = vocab_to_shard[terms.values[offsets[0] : offsets[-1]]]
        batch = RaggedArray(shard_term_ids, offsets - offsets[0])
        searcher.search_batch(batch, collectors[start : start + QUERY_BATCH_SIZE])


def _compute_document_frequencies(
    shards: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute each term's document frequency across all shards, without reading any postings."""
    vocabulary_bc = shards.sparkSession.sparkContext.broadcast(vocabulary)

    def count_docs(batches: Batches) -> Iterator[list]:
        doc_freqs = np.zeros(len(vocabulary_bc.value), np.int64)
        for terms, list_lengths in iter_shard_arrays(batches):
            vocab_idx, shard_idx = _intersect_indices(vocabulary_bc.value, terms)
            doc_freqs[vocab_idx] += list_lengths[shard_idx]
        yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    counts = map_partitions(
        shards.select("terms", "list_lengths"), count_docs, "term long, n long"
    )
    term_ids, doc_freqs = map(np.asarray, counts.groupBy("term").sum("n").toArrow())
    vocabulary_bc.destroy()
    return np.bincount(term_ids, doc_freqs, len(vocabulary))


def _intersect_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two arrays sorted in ascending order."""
    positions = right.searchsorted(left)
    in_bounds = np.flatnonzero(positions < len(right))
    matches = in_bounds[right[positions[in_bounds]] == left[in_bounds]]
    return matches, positions[matches]
