"""A sharded index of line document frequencies, stored as flat arrays keyed by a minimal perfect hash."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from xxhash import xxh3_128_digest

from tablelearn.llm.frames import normalize_id, sanitize_text
from tablelearn.llm.line_dedup.perfect_hash import PerfectHash
from tablelearn.llm.tasks import map_slices
from tablelearn.session import checkpoint

# The dtypes of a shard's serialized arrays, which total 21 bytes per line.
_ARRAY_DTYPES = {
    "bits": "<u8",
    "levels": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
BYTES_PER_LINE = 21


class HashedLines(NamedTuple):
    """The row index, line number and key hash of each long line in a batch."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> HashedLines:
        """Hash each long line's key: the line with ASCII whitespace trimmed and A-Z lowercased."""
        positions, digests = [], []
        for row_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                    positions += (row_idx, line_number)
                    digests.append(xxh3_128_digest(key))
        row_indices, line_numbers = np.array(positions, np.int64).reshape(-1, 2).T
        return cls(
            row_indices,
            line_numbers,
            np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
        )

    @property
    def halves(self) -> list[np.ndarray]:
        """The 128-bit keys split into the 64-bit ``high`` and ``low`` columns."""
        return list(self.keys.view(np.int64).T)


def extract_keys(table: pa.Table) -> np.ndarray:
    """Combine a table's ``high`` and ``low`` columns into 128-bit keys."""
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


@dataclass(frozen=True)
class LineIndexShard:
    """An index shard. Each slot stores a line's fingerprint, document count and largest document id."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> LineIndexShard:
        """Deserialize a shard from a row of the index."""
        bits, levels, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(PerfectHash(bits, levels), *arrays)

    def owned_elsewhere(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines found in at least ``min_documents`` documents whose owner (largest id) differs."""
        slots = self.perfect_hash.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """An index of a corpus's distinct line hashes, with one row in ``shards`` per non-empty shard.

    Lines found in only one document are not stored: a fingerprint mismatch implies a count of one.
    """

    shards: DataFrame
    shard_count: int
    lines: int
    min_chars: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 40, shard_lines: int = 500_000
    ) -> LineIndex:
        """Index lines whose keys have at least ``min_chars`` code points. Only hashes are shuffled."""

        def hash_distinct_lines(batch: pa.RecordBatch) -> list:
            lines = HashedLines.of(batch["text"], min_chars)
            hashes = pa.table([*lines.halves, lines.rows], ["high", "low", "row"])
            high, low, row_indices = map(
                np.asarray, hashes.group_by(hashes.column_names).aggregate([])
            )
            return [high, low, batch["doc_id"].take(row_indices)]

        texts = docs.select(
            normalize_id().alias("doc_id"), sanitize_text().alias("text")
        )
        repeated_df = checkpoint(
            map_slices(texts, hash_distinct_lines, "high long, low long, doc_id long")
            .groupBy("high", "low")
            .agg(count("*").alias("documents"), F.max("doc_id").alias("owner"))
            .filter(col("documents") > 1)
        )
        line_count = repeated_df.count()
        shard_count = max(math.ceil(line_count / shard_lines), 1)
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _ARRAY_DTYPES)]
        )
        by_shard = repeated_df.withColumn(
            "shard", pmod("high", lit(shard_count))
        ).groupBy("shard")
        shards = checkpoint(by_shard.applyInArrow(_build_shard, schema))
        return cls(shards, shard_count, line_count, min_chars)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = extract_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = (
        perfect_hash.bits,
        perfect_hash.level_sizes,
        keys[slot_order, 1],
        np.minimum(lines["documents"].to_numpy(), 2**32 - 1)[slot_order],
        lines["owner"].to_numpy()[slot_order],
    )
    serialized = {
        name: [a.astype(dtype).tobytes()]
        for (name, dtype), a in zip(_ARRAY_DTYPES.items(), arrays)
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})
