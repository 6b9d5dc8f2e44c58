"""Batch tokenization and hashing that runs the expensive steps once per distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablelearn.llm.ragged import RaggedArray

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def encode_by_chunk(
    texts: pa.Array, encode: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Apply ``encode`` to the distinct chunks of the texts and concatenate the results per text.

    Texts are split only where whitespace follows non-whitespace, so a chunk is almost always one
    word with its leading space. ``texts`` must not contain nulls.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = prev_bytes > ord(" ")
    after_multibyte = spaces[prev_bytes >= 0x80]
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)

    chunks = (
        RaggedArray(data, chunk_offsets)
        .to_binary()
        .view(pa.large_string())
        .dictionary_encode()
    )
    encoded = encode(chunks.dictionary).take(chunks.indices.to_numpy())
    return RaggedArray(
        encoded.values, encoded.offsets[np.searchsorted(chunk_offsets, offsets)]
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace and return a 64-bit hash of each word."""
    return encode_by_chunk(
        texts, lambda chunks: _hash_token_lists(pc.ascii_split_whitespace(chunks))
    )


def hash_terms(texts: pa.Array, stem_letters: int | None = None) -> RaggedArray:
    """Return a 64-bit hash of each lower-cased alphanumeric term.

    If ``stem_letters`` is set, a term longer than that produces two hashes: stem and suffix.
    """

    def encode(chunks: pa.Array) -> RaggedArray:
        terms = pc.split_pattern_regex(pc.utf8_lower(chunks), _TERM_SEPARATOR_PATTERN)
        return _hash_token_lists(terms, stem_letters)

    return encode_by_chunk(texts, encode)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_token_lists(
    token_lists: pa.Array, stem_letters: int | None = None
) -> RaggedArray:
    """Hash the non-empty tokens of each list, either whole or as a stem and a suffix."""
    tokens = token_lists.flatten()
    parts = [tokens]
    if stem_letters:
        suffixes = pc.utf8_slice_codeunits(tokens, stem_letters)
        parts = [pc.utf8_slice_codeunits(tokens, 0, stem_letters), suffixes]
    hashes = np.column_stack([_hash_strings(part) + i for i, part in enumerate(parts)])
    non_empty = np.column_stack(
        [pc.binary_length(part).to_numpy() > 0 for part in parts]
    )
    row_ids = np.repeat(
        token_lists.value_parent_indices().to_numpy(), non_empty.sum(axis=1)
    )
    return RaggedArray.from_lengths(
        hashes[non_empty], np.bincount(row_ids, minlength=len(token_lists))
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(strings))
