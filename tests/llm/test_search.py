"""Tests for pruned BM25 search against a brute-force reference."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex

from tablelearn.llm.queries import DOCUMENTS, related_documents
from tablelearn.llm.search import BM25, SearchIndex, search, wand
from tablelearn.llm.search.index import TermCounts, build_inverted_index
from tablelearn.llm.search.ranking import get_search_task_count
from tablelearn.llm.search.wand import ShardSearcher, TopK
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_search(docs, queries, k):
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    term_counts = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(counts.total() for _, counts in term_counts) / len(docs)
    for query_id, text in queries:
        query_terms, scored_docs = count_terms(text).keys(), []
        for doc_id, tf in term_counts:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            score = math.fsum(
                idf[t] * 2.2 * tf[t] / (tf[t] + length_norm)
                for t in query_terms & tf.keys()
            )
            scored_docs += [(-score, doc_id is not None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scored_docs)[:k], 1):
            yield query_id, rank, doc_id, -score


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(hits, key=lambda hit: str(hit[:2])) for hits in (actual, expected)
    )
    assert [tuple(hit[:3]) for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-5
    )


def make_queries_df(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "query_id")
    )


@pytest.mark.parametrize("partitions, block_terms", [(1, 10**6), (19, 400)])
def test_search_matches_brute_force_across_shard_and_block_sizes(
    spark, tmp_path, partitions, block_terms
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 5 + n * 7 % 200) for n in range(900)),
        *[generate_text(1, 40)] * 25,
    ]
    docs = [
        *enumerate(texts),
        (None, generate_text(1, 40)),
        (20, texts[20]),
        (9_999, generate_text(2, 40_000)),
    ]
    queries = [
        *docs[:12],
        *docs[100:900:90],
        (-1, generate_text(1, 40)),
        (None, "WB, wc!"),
        (-2, "unknown"),
    ]
    queries += [(-3, "wb")] * 2
    docs_df = with_conflicting_columns(documents(spark, docs, partitions))
    index = SearchIndex.build(docs_df, str(tmp_path / "index"))
    hits = search(index, make_queries_df(spark, queries), k=7, block_terms=block_terms)
    assert_same_hits(hits.collect(), brute_force_search(docs, queries, 7))


def test_search_combines_separately_built_indexes(spark, tmp_path):
    docs = [(n, generate_text(n, 30)) for n in range(40)]
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for path, batch in zip(paths, (docs[:30], docs[30:])):
        SearchIndex.build(documents(spark, batch), path)
    hits = search(
        SearchIndex.load(spark, *paths), make_queries_df(spark, docs[:2]), k=100
    )
    assert_same_hits(hits.collect(), brute_force_search(docs, docs[:2], 100))


def test_pruning_skips_full_scoring_for_most_documents():
    texts = pa.array([generate_text(n, 20 + n % 300) for n in range(4_000)])
    shard = build_inverted_index(np.arange(len(texts)), [TermCounts.of(texts)])
    idf = BM25().idf(shard.list_lengths, len(texts))
    gains = BM25().gains(shard, idf, shard.doc_lengths.mean())
    terms = shard.terms.searchsorted(TermCounts.of(texts[50:51]).vocabulary)
    query_mask = np.repeat(
        np.isin(np.arange(len(shard.terms)), terms), shard.list_lengths
    )
    top_k = TopK(10)
    assert ShardSearcher(shard, gains).search(terms, top_k) < len(texts) / 20
    assert (
        top_k.scores.tolist()
        == sorted(np.bincount(shard.posted_docs, gains * query_mask))[:-11:-1]
    )


@pytest.mark.parametrize(
    "docs, asked", [([], [(1, "a")]), ([(1, "?")], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_queries_return_no_hits(spark, tmp_path, docs, asked):
    index = SearchIndex.build(documents(spark, docs), str(tmp_path / "index"))
    assert search(index, make_queries_df(spark, asked)).isEmpty()


def test_related_documents_uses_every_fiftieth_document_as_query(spark, usual_tables):
    docs = DOCUMENTS.load(spark, usual_tables).select("doc_id", "text").collect()
    expected = brute_force_search(
        docs, [row for row in docs if row.doc_id % 50 == 0], 10
    )
    assert_same_hits(related_documents(spark, usual_tables).collect(), expected)


def make_synthetic_shard():
    texts = pa.array([generate_text(n, 20 + n % 300) for n in range(2_000)])
    shard = build_inverted_index(
        np.arange(len(texts)), [term_counts := TermCounts.of(texts)]
    )
    idf = BM25().idf(shard.list_lengths, len(texts))
    queries = [
        shard.terms.searchsorted(term_counts.vocabulary[term_counts.terms[n]])
        for n in range(300)
    ]
    return shard, BM25().gains(shard, idf, shard.doc_lengths.mean()), queries


def test_long_query_reads_small_fraction_of_postings():
    shard, gains, (*_, terms) = make_synthetic_shard()
    searcher = ShardSearcher(shard, gains)
    read_terms = []
    posting_lists = searcher.lists
    searcher.lists = SimpleNamespace(
        take=lambda indices: read_terms.extend(indices) or posting_lists.take(indices)
    )
    searcher.search(terms, TopK(10))
    assert shard.list_lengths[read_terms].sum() < shard.list_lengths[terms].sum() / 50


@pytest.mark.parametrize("maxima_bytes", [0, 50_000, 1 << 30])
def test_quantized_block_maxima_preserve_top_k(monkeypatch, maxima_bytes):
    monkeypatch.setattr(wand, "MAXIMA_BYTES", maxima_bytes)
    shard, gains, queries = make_synthetic_shard()
    searcher = ShardSearcher(shard, gains)
    for terms in queries:
        query_mask = np.repeat(
            np.isin(np.arange(len(shard.terms)), terms), shard.list_lengths
        )
        scores = np.bincount(shard.posted_docs, gains * query_mask)
        searcher.search(terms, top_k := TopK(3))
        searcher.search(terms, top_k)
        assert top_k.scores.tolist() == np.sort(scores.repeat(2))[:-4:-1].tolist()


def test_search_task_count_is_multiple_of_parallelism():
    assert [
        get_search_task_count(num_shards, 12) for num_shards in (1, 450, 1_200)
    ] == [12, 12, 36]
