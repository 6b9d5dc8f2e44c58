"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tablelearn.llm.frames import NULL_ID
from tablelearn.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    jaccard_join,
)
from tablelearn.llm.near_duplicates.components import connected_components
from tablelearn.llm.near_duplicates.minhash import Banding
from tablelearn.llm.queries import DOCUMENTS, near_duplicate_classes
from tablelearn.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import collect_sorted_rows


def brute_force_clusters(rows, shingle_size=5, threshold=0.8):
    """Compute ``(doc_id, class_id, n_links)`` rows by comparing every pair of documents."""
    word_lists = [split_words(text) for _, text in rows]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in word_lists
    ]
    adjacency = [
        [n for n, b in enumerate(shingles) if len(a & b) / len(a | b) >= threshold]
        for a in shingles
    ]
    labels = [NULL_ID if doc_id is None else doc_id for doc_id, _ in rows]
    while (
        propagated := [min(labels[j] for j in neighbours) for neighbours in adjacency]
    ) != labels:
        labels = propagated
    result = [
        (row[0], class_id, len(neighbours) - 1)
        for row, class_id, neighbours in zip(rows, labels, adjacency)
    ]
    return sorted(result, key=lambda row: [(value is None, value) for value in row])


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 30_000)
    chain_words = generate_text(2, 700).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 120,
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 60)}"
            for seed in range(100, 130)
        ),
        long_text,
        apply_random_edits(long_text, 0, 300),
        " ".join(long_text.split()[:15_000] + generate_text(4, 15_000).split()),
        "a b c d e f g h",
        "a b c d e f g h i",
        "one two",
        "one\ttwo ",
    ]
    doc_ids = random.Random(0).sample(range(10_000), len(texts))
    return [
        *zip(doc_ids, texts),
        *[(-1, "twice over")] * 2,
        (-1, "same id"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("cell_texts", [256, 6])
def test_clusters_and_link_counts_match_brute_force(spark, rows, cell_texts):
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        jaccard_join(docs_df, cell_texts=cell_texts)
    ) == brute_force_clusters(rows)


def test_dedup_retains_one_row_per_cluster_and_preserves_schema(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df, cell_texts=6)
    canonical_ids = {
        doc_id
        for doc_id, class_id, _ in brute_force_clusters(rows)
        if doc_id in (class_id, None)
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*canonical_ids, -1]
    )


def test_full_table_matches_brute_force(spark, small_tables):
    rows = DOCUMENTS.load(spark, small_tables).select("doc_id", "text").collect()
    assert collect_sorted_rows(
        near_duplicate_classes(spark, small_tables)
    ) == brute_force_clusters(rows)


def test_empty_input_returns_empty_output(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)])
def test_uses_most_selective_lsh_banding_that_meets_recall(threshold, recall):
    bands, rows_per_band = Similarity(
        threshold=threshold, recall=recall, max_hashes=192
    ).banding
    assert (
        bands * rows_per_band <= 192
        and Banding(bands, rows_per_band).recall(threshold) >= recall
    )
    assert Banding(bands - 1, rows_per_band).recall(threshold) < recall
    assert (
        Banding(192 // (rows_per_band + 1), rows_per_band + 1).recall(threshold)
        < recall
    )


def test_long_randomly_ordered_path_forms_single_component(spark):
    path = random.Random(1).sample(range(5_000), 5_000)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (9_001, 9_000),
        (7, 7),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, root long")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 5_000)),
        (9_001, 9_000),
    ]
