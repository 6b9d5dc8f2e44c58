"""Test tokenisation, packing pattern planning and sequence packing."""

import itertools
import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelearn.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces
from tablelearn.llm.packing.nnls import fit_repeats
from tablelearn.llm.packing.patterns import (
    pack_best_fit,
    enumerate_full_patterns,
    plan_patterns,
)
from tablelearn.llm.packing.pieces import CachingEncoder
from tablelearn.llm.queries import DOCUMENTS, TOKENIZER_FILE, packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\x85\xa0 　éŀ漢😀.7", "  ", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request, tokenizer_file):
    return CachingEncoder(tokenizer_file.with_name(request.param).read_text("utf-8"))


def reference_pieces(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(
            (len(token_ids) - 1) % max_length + 1, len(token_ids) + 1, max_length
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assert_contiguous(pieces, max_length):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


def count_packed_lengths(patterns):
    counts = Counter()
    for lengths, repeats in patterns:
        for length in lengths:
            counts[length] += repeats
    return counts


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
@settings(database=None, deadline=None, max_examples=300)
def test_caching_encoder_matches_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [actual[i].tolist() for i in range(len(actual))] == expected


def test_enumerates_each_full_pattern_of_up_to_three_pieces_once():
    candidates = itertools.combinations_with_replacement(range(13, -1, -1), 3)
    assert sorted(map(tuple, enumerate_full_patterns(13))) == sorted(
        p for p in candidates if sum(p) == 13
    )


@pytest.mark.parametrize("seed", range(4))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    target_counts = (
        np.random.default_rng(seed).integers(0, 900, 65) * np.linspace(0, 1, 65) ** seed
    )
    patterns = enumerate_full_patterns(64)
    weights = np.arange(65) / 64
    repeats = fit_repeats(patterns, target_counts, weights)
    fitted_counts = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    neg_gradient = (weights * (target_counts - fitted_counts))[patterns].sum(axis=1)
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 64
    assert neg_gradient.max() < 1e-4 and np.abs(neg_gradient[repeats > 0]).max() < 1e-4


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12) | st.integers(1, 5)))
@settings(database=None, deadline=None)
def test_plan_matches_length_histogram_exactly(histogram):
    patterns = plan_patterns(histogram, 32)
    assert count_packed_lengths(patterns) == histogram and all(
        sum(p.lengths) <= 32 for p in patterns
    )


def test_long_sequences_are_planned_at_coarser_granularity():
    histogram = {length: 1 + length % 5 for length in range(1, 4_100, 37)}
    patterns = plan_patterns(histogram, 4_099)
    assert count_packed_lengths(patterns) == histogram and all(
        sum(p.lengths) <= 4_099 for p in patterns
    )


def test_fitted_patterns_outperform_best_fit_on_adversarial_input():
    histogram = {51: 6_000, 27: 6_000, 22: 6_000, 38: 4_000, 31: 8_000}
    assert count_sequences(plan_patterns(histogram, 100)) == 10_000
    assert count_sequences(pack_best_fit([], histogram, 100)) > 10_500


def test_packed_sequences_preserve_all_pieces(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(n, n % 60) for n in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, texts[7])] * 100]
    pieces_df = cut_into_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file, 2, 64
    )
    conflicting_df = with_conflicting_columns(
        pieces_df.withColumnRenamed("length", "own")
    )
    packed_df = pack_pieces(conflicting_df.withColumn("length", conflicting_df.own), 64)
    actual = packed_df.select(*pieces_df.columns, "sequence_id", "offset").collect()
    expected = Counter(reference_pieces(rows, tokenizer_file, 64))
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == expected

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == assert_contiguous(actual, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(
    spark, tokenizer_file
):
    assert pack_pieces(
        cut_into_pieces(documents(spark, []), tokenizer_file, 2)
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            cut_into_pieces(documents(spark, [(1, "a b c")]), tokenizer_file, 2), 3
        )


def test_full_table_sequence_count_is_near_lower_bound(
    spark, usual_tables, tokenizer_file
):
    rows = DOCUMENTS.load(spark, usual_tables).select("doc_id", "text").collect()
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in reference_pieces(rows, tokenizer_file, 1_024)
    ]
    actual = packed_pieces(spark, usual_tables).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert assert_contiguous(actual, 1_024) <= 1.01 * math.ceil(
        sum(p[3] for p in expected) / 1_024
    )
