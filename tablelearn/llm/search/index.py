"""An inverted index, stored as a Parquet table with one row per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelearn.llm.frames import normalize_id, sanitize_text
from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.tasks import Batches, map_partitions, slice_batches
from tablelearn.llm.words import hash_terms
from tablelearn.sources.sinks import write_parquet


class IndexShard(NamedTuple):
    """Documents numbered by descending length, with posting lists sorted by ascending term hash.

    Documents of similar length have similar scores, which keeps the block-max bounds tight.
    """

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    posted_docs: np.ndarray
    posted_counts: np.ndarray


SHARD_DTYPES = dict(zip(IndexShard._fields, ("<i8", "<i4", "<u8", "<i4", "<i4", "<i4")))


def iter_shard_arrays(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Yield each shard row as a list of NumPy arrays, in the order of the selected columns."""
    for batch in batches:
        for row in range(len(batch)):
            buffers = (
                (name, batch[name][row].as_buffer()) for name in batch.column_names
            )
            yield [
                np.frombuffer(buffer, SHARD_DTYPES[name]) for name, buffer in buffers
            ]


class TermCounts(NamedTuple):
    """Each text's distinct terms, as indices into ``vocabulary``, and their term frequencies."""

    vocabulary: np.ndarray
    terms: RaggedArray
    counts: np.ndarray
    doc_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count each text's terms: lowercased alphanumeric tokens, identified by 64-bit hashes."""
        tokens = hash_terms(texts)
        codes, vocabulary = pd.factorize(tokens.values)
        doc_term_keys, counts = np.unique(
            tokens.row_of_value << 32 | codes, return_counts=True
        )
        terms_per_doc = np.bincount(doc_term_keys >> 32, minlength=len(texts))
        terms = RaggedArray.from_lengths(doc_term_keys.astype(np.int32), terms_per_doc)
        return cls(vocabulary, terms, counts.astype(np.int32), tokens.lengths)


@dataclass(frozen=True)
class SearchIndex:
    """A sharded index. Shards store raw counts only, so they stay valid when others are added."""

    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, shard_bytes: int = 32 << 20
    ) -> SearchIndex:
        """Index every row of ``(doc_id, text)`` and write the index to ``path``.

        Each shard covers about ``shard_bytes`` of consecutive rows, so no shuffle is needed. Rows
        without terms count as documents of length 0, and duplicate rows are indexed separately.
        """

        def build_shards(batches: Batches) -> Iterator[list]:
            doc_ids, term_counts, buffered_bytes = [], [], 0
            for batch in slice_batches(batches):
                doc_ids.append(batch["doc_id"].to_numpy().copy())
                term_counts.append(TermCounts.of(batch["text"]))
                buffered_bytes += batch.nbytes
                if buffered_bytes >= shard_bytes:
                    yield _shard_to_columns(
                        build_inverted_index(np.concatenate(doc_ids), term_counts)
                    )
                    doc_ids, term_counts, buffered_bytes = [], [], 0
            if doc_ids:
                yield _shard_to_columns(
                    build_inverted_index(np.concatenate(doc_ids), term_counts)
                )

        texts = docs.select(
            normalize_id().alias("doc_id"), sanitize_text().alias("text")
        )
        array_ddl = ", ".join(f"{name} binary" for name in IndexShard._fields)
        shards = map_partitions(
            texts, build_shards, f"documents long, tokens long, {array_ddl}"
        )
        return cls(write_parquet(shards, path))

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> SearchIndex:
        """Load the shards stored at ``paths`` as a single index."""
        return cls(spark.read.parquet(*paths))


def build_inverted_index(
    doc_ids: np.ndarray, batches: Sequence[TermCounts]
) -> IndexShard:
    """Build posting lists from the term counts of consecutive document batches."""
    doc_lengths = np.concatenate([batch.doc_lengths for batch in batches])
    longest_first = np.argsort(-doc_lengths, kind="stable")
    local_doc_ids = np.argsort(longest_first).astype(np.int32)
    terms, term_ids = np.unique(
        np.concatenate([b.vocabulary for b in batches]), return_inverse=True
    )
    term_ids = RaggedArray.from_lengths(
        term_ids, [len(batch.vocabulary) for batch in batches]
    )

    postings = np.concatenate(
        [term_ids[i][batch.terms.values] for i, batch in enumerate(batches)]
    )
    list_lengths = np.bincount(postings, minlength=len(terms))
    docs = np.repeat(
        local_doc_ids, np.concatenate([batch.terms.lengths for batch in batches])
    )
    postings <<= 32
    postings |= docs
    order = np.argsort(postings)
    counts = np.concatenate([batch.counts for batch in batches])[order]
    return IndexShard(
        doc_ids[longest_first],
        doc_lengths[longest_first],
        terms,
        list_lengths,
        docs[order],
        counts,
    )


def _shard_to_columns(shard: IndexShard) -> list:
    arrays = (
        np.asarray(array, dtype) for array, dtype in zip(shard, SHARD_DTYPES.values())
    )
    binary_columns = [
        RaggedArray.from_lengths(array, [len(array)]).to_binary() for array in arrays
    ]
    return [[len(shard.doc_ids)], [int(shard.doc_lengths.sum())], *binary_columns]
