"""Tests for batch tokenization against a per-text reference."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from tablelearn.llm.tasks import SLICE_BYTES, compute_text_slices
from tablelearn.llm.words import hash_terms, hash_words
from tests.llm.corpora import split_words

TEXTS_STRATEGY = st.lists(
    st.text("aB9 .'\n\t\r\x0b\x1c\x85\xa0 　éŀ漢😀", max_size=30), max_size=6
)


def rows(ragged):
    return [ragged[row].tolist() for row in range(len(ragged))]


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_hash_words_splits_on_ascii_whitespace(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [
        [xxh3_64_intdigest(word.encode()) for word in split_words(text)]
        for text in texts
    ]
    assert rows(hash_words(column)) == expected


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_hash_terms_extracts_lowercase_alphanumeric_tokens(texts):
    terms = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    expected = [[xxh3_64_intdigest(term.encode()) for term in row] for row in terms]
    assert rows(hash_terms(pa.array(texts, pa.string()))) == expected


def test_word_variants_share_stem_hash():
    walker, walked, walk = rows(
        hash_terms(pa.array(["Walker", "walked", "walk"]), stem_letters=4)
    )
    assert walker[0] == walked[0] == walk[0]
    assert walker[1] != walked[1] and len(walk) == 1


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * (SLICE_BYTES + 1), "", "b", "c" * SLICE_BYTES, "d"])
    assert compute_text_slices(texts) == [slice(0, 1), slice(1, 4), slice(4, 5)]
    assert compute_text_slices(texts[:0]) == []
