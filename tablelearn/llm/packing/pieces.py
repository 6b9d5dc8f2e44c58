"""Tokenisation of documents and splitting of their token ids into pieces that fit a sequence."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tablelearn.llm.frames import sanitize_text
from tablelearn.llm.ragged import RaggedArray, concat_ranges
from tablelearn.llm.tasks import Batches, map_partitions, release_memory, slice_batches
from tablelearn.llm.words import encode_by_chunk

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Per-worker memory budget for caching the token ids of words.
MAX_CACHE_BYTES = 48 << 20

_TEXTS_PER_CALL = 4096


def cut_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, max_length: int = 1024
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split it only if it exceeds ``max_length``.

    The first piece holds the remainder and the others are full length. ``start`` is the piece's
    token offset in the document, and ``ids`` holds its token ids as little-endian uint32 values.
    A null or empty text yields one piece with only ``end_id``. Duplicate rows get separate pieces.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(batches: Batches) -> Iterator[list]:
        encoder = _get_encoder(definition.value)
        for batch in slice_batches(batches):
            tokens = encoder.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            num_full_pieces, remainder = np.divmod(tokens.lengths, max_length)
            doc_index = np.repeat(np.arange(len(batch)), num_full_pieces + 1)
            piece_index = concat_ranges(0, num_full_pieces + 1)
            end = remainder[doc_index] + 1 + piece_index * max_length
            length = np.minimum(end, max_length)
            binary_ids = RaggedArray.from_lengths(ids, length).to_binary()
            yield [
                batch["doc_id"].take(doc_index),
                piece_index,
                end - length,
                length,
                binary_ids,
            ]

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_partitions(texts, tokenize_and_split, PIECES_SCHEMA)


class CachingEncoder:
    """Equivalent of ``Tokenizer.encode`` without special tokens that caches token ids per word.

    A byte-level tokenizer never merges a character with the whitespace after it, so a text's ids
    are the concatenated ids of its chunks. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_chunk = _splits_before_spaces(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text."""
        return (
            encode_by_chunk(texts, self._recall)
            if self.by_chunk
            else self._tokenize(texts)
        )

    def _forget(self) -> None:
        self.chunks, self.ids = pa.array([], pa.large_string()), RaggedArray.from_lists(
            [], np.uint32
        )

    def _recall(self, chunks: pa.Array) -> RaggedArray:
        if (
            self.chunks.nbytes + self.ids.values.nbytes + self.ids.offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self.chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(
            len(cache_misses)
        )
        self.ids = RaggedArray.concatenate([self.ids, self._tokenize(cache_misses)])
        self.chunks = pa.concat_arrays([self.chunks, cache_misses])
        # Each copy of the cache is larger than the last, so it cannot reuse the freed allocation.
        release_memory()
        return self.ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> RaggedArray:
        id_batches = [RaggedArray.from_lists([], np.uint32)]
        batch_size = _TEXTS_PER_CALL if self.by_chunk else 1
        for start in range(0, len(texts), batch_size):
            strings = (
                texts[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                RaggedArray.from_lists(
                    [encoding.ids for encoding in encodings], np.uint32
                )
            )
        return RaggedArray.concatenate(id_batches)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return the worker's shared encoder, so that its cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in definition.get("added_tokens", ())
        )
    )
