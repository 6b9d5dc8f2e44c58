"""Tests for best-fit-decreasing sharding against a sequential bin-packing reference."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, length, lit, octet_length

from tablelearn.llm.queries import DOCUMENTS, document_shards
from tablelearn.llm.sharding import assign_shards, write_shards
from tablelearn.llm.sharding.best_fit import best_fit_decreasing, find_min_capacity
from tablelearn.llm.sharding.tree import Bin, insert, pop_best_fit
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows

SIZES_STRATEGY = st.lists(st.integers(0, 60), max_size=60)


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            items for items in bins if sum(items) + size <= max(capacity, items[0])
        ]
        if candidate_bins:
            min(
                candidate_bins, key=lambda items: max(capacity, items[0]) - sum(items)
            ).append(size)
        else:
            bins.append([size])
    return bins


def validate_and_get_shard_sizes(rows):
    """Assert that slots are contiguous and identical texts share a shard, then return shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
        shard_sizes[row.shard] += len((row.text or "").encode()) + 16
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


@given(SIZES_STRATEGY, st.integers(1, 100))
@settings(database=None, deadline=None)
def test_best_fit_decreasing_matches_reference(sizes, capacity):
    bins = defaultdict(list)
    for run in best_fit_decreasing(Counter(sizes), capacity):
        bins[run.shard] += [run.size] * (run.end_rank - run.first_rank)
    assert list(bins.values()) == reference_bin_packing(sizes, capacity)


@given(SIZES_STRATEGY, st.integers(1, 8))
@settings(database=None, deadline=None)
def test_min_capacity_respects_shard_count_and_upper_bound(sizes, shards):
    capacity = find_min_capacity(Counter(sizes), shards)
    assert len(reference_bin_packing(sizes, capacity)) <= shards
    assert capacity <= math.ceil(sum(sizes) / shards) + max(sizes, default=0)


def test_tree_stays_balanced_and_returns_best_fit_bin():
    tree = None
    for free_space in range(0, 4_000, 2):
        tree = insert(tree, Bin(free_space, free_space))
    for size in range(1, 2_000, 2):
        best_bin, tree = pop_best_fit(tree, size)
        assert best_bin.room == size + 1 and tree.height <= 1.45 * math.log2(2_002)
    assert pop_best_fit(tree, 4_000)[0] is None


def test_fixed_capacity_sharding_handles_edge_cases_and_skew(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 1 + n % 90) for n in range(600)),
        *["one hot text"] * 300,
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, texts[9])]
    docs = with_conflicting_columns(documents(spark, rows))
    size = coalesce(octet_length("text"), lit(0)) + 16
    assigned_df = assign_shards(docs, col("text"), size, capacity=4_000)
    text_counts = Counter(text for _, text in rows)
    sizes = [n * (len((text or "").encode()) + 16) for text, n in text_counts.items()]
    assert validate_and_get_shard_sizes(assigned_df.collect()) == list(
        map(sum, reference_bin_packing(sizes, 4_000))
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    reassigned_df = assign_shards(
        docs.repartition(5), col("text"), size, capacity=4_000
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).toPandas()[reassigned_df.columns],
        reassigned_df,
    )


def test_assign_shards_handles_empty_input_and_requires_capacity_or_shards(spark):
    docs = documents(spark, [])
    assert assign_shards(docs, docs.text, length("text"), shards=3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(docs, docs.text, length("text"))


def test_document_shards_produces_forty_balanced_shards(spark, usual_tables):
    docs = DOCUMENTS.load(spark, usual_tables)
    rows = document_shards(spark, usual_tables).join(docs, "doc_id").collect()
    shard_sizes = sorted(validate_and_get_shard_sizes(rows))
    assert (
        len(rows) == docs.count()
        and len(shard_sizes) == 40
        and shard_sizes[0] >= 0.97 * shard_sizes[20]
    )
    for row in rows:
        content = (row.text or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
