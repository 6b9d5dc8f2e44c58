"""Block-max WAND (Ding and Suel, 2011) over one shard, with variable-size blocks.

A query's short posting lists (the *lead*) are scanned in full. Its long lists (the *tail*) are
never scanned. A document becomes a pivot if its partial score plus the tail's upper bounds reaches
the threshold, and is fully scored only if it still does with the tail's maxima for its block. The
threshold rises as pivots are scored. Each check is vectorized over an array of documents, since
advancing one cursor at a time would be dominated by interpreter overhead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.search.index import IndexShard

# Target block length, as a multiple of the shard's mean document length. A much larger block would
# contain most terms of a long query and could never be skipped.
BLOCK_LENGTH = 1.0

# Posting lists covering at least this fraction of a shard get block maxima and random access,
# longest first, up to MAXIMA_BYTES of maxima. Skipping shorter lists costs more than scanning them.
LONG_LIST_SHARE = 1 / 64
MAXIMA_BYTES = 48 << 20

# Block maxima are quantized, rounding up, so that summing several lists cannot overflow a byte.
LISTS_PER_BYTE = 4
LEVELS = 255 // LISTS_PER_BYTE

# If pivots are below this fraction of documents, gather their maxima instead of summing whole rows.
FEW_PIVOTS = 1 / 64

# Documents are scored in batches that grow up to this size, highest upper bound first.
SCORED_AT_ONCE = 256

# Term scores are multiples of this step, so sums are exact and identical texts tie across shards.
GAIN_STEP = 2.0**-30


@dataclass(frozen=True)
class BM25:
    """The BM25 ranking function. Each distinct query term counts once."""

    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Compute each term's inverse document frequency, which is always positive."""
        return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def gains(
        self, shard: IndexShard, idf: np.ndarray, avg_doc_length: float
    ) -> np.ndarray:
        """Compute each posting's impact, i.e. its contribution to the document's score."""
        length_norm = self.k1 * (
            1 - self.b + self.b * shard.doc_lengths / avg_doc_length
        )
        impacts = length_norm[shard.posted_docs]
        impacts += shard.posted_counts
        np.divide(shard.posted_counts, impacts, out=impacts)
        impacts *= np.repeat(idf * (self.k1 + 1) / GAIN_STEP, shard.list_lengths)
        np.ceil(impacts, out=impacts)
        impacts *= GAIN_STEP
        return impacts


class TopK:
    """Collector for one query's top-k hits, ordered by descending score, then ascending ID."""

    __slots__ = ("doc_ids", "k", "scores")

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores = np.empty(0)
        self.doc_ids = np.empty(0, np.int64)

    @property
    def threshold(self) -> float:
        """The minimum score a document needs to enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else GAIN_STEP

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge fully scored documents into the top k."""
        is_competitive = scores >= self.threshold
        if is_competitive.any():
            scores = np.concatenate((self.scores, scores[is_competitive]))
            doc_ids = np.concatenate((self.doc_ids, doc_ids[is_competitive]))
            top_idx = np.lexsort((doc_ids, -scores))[: self.k]
            self.scores, self.doc_ids = scores[top_idx], doc_ids[top_idx]


class LongPostingLists:
    """Score bounds and random access for a shard's longest posting lists, indexed by ``rank``."""

    def __init__(
        self, shard: IndexShard, impacts: np.ndarray, doc_to_block: np.ndarray
    ) -> None:
        num_blocks = doc_to_block[-1] + 1
        lengths = shard.list_lengths
        long_terms = np.flatnonzero(lengths >= LONG_LIST_SHARE * len(doc_to_block))
        long_terms = np.sort(
            long_terms[np.argsort(-lengths[long_terms])[: MAXIMA_BYTES // num_blocks]]
        )
        self.rank = np.full(len(lengths), -1, np.int32)
        self.rank[long_terms] = np.arange(len(long_terms))
        in_long_list = np.repeat(self.rank >= 0, lengths)
        docs = shard.posted_docs[in_long_list]
        impacts = impacts[in_long_list]
        ranks = np.repeat(np.arange(len(long_terms)), lengths[long_terms])
        block_ids = doc_to_block[docs]

        self.upper_bounds = _scatter_max(impacts, ranks, len(long_terms))
        steps = (
            np.floor(
                _scatter_max(impacts, block_ids, num_blocks) / (LEVELS * GAIN_STEP)
            )
            + 1
        )
        self._units = steps * GAIN_STEP
        levels = np.ceil(impacts / self._units[block_ids]).astype(np.uint8)
        maxima = _scatter_max(
            levels, ranks * num_blocks + block_ids, (len(long_terms) + 1) * num_blocks
        )
        self._maxima = maxima.reshape(-1, num_blocks)
        self._blanks = np.full(LISTS_PER_BYTE, len(long_terms))

        # Bitmap with one bit per list and document. A posting's index is the popcount before its bit.
        self._words_per_list = -(-len(doc_to_block) // 64)
        self._bits = np.zeros(len(long_terms) * self._words_per_list, np.uint64)
        np.add.at(
            self._bits, ranks * self._words_per_list + (docs >> 6), _doc_bitmask(docs)
        )
        popcounts = np.bitwise_count(self._bits)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self._gains = np.append(impacts, 0.0)

    def block_bounds(
        self, ranks: np.ndarray, block_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an upper bound on these lists' total impact for each block (default: all)."""
        if block_ids is not None:
            return (
                self._maxima[ranks[:, None], block_ids].sum(axis=0)
                * self._units[block_ids]
            )
        ranks = np.concatenate((ranks, self._blanks[len(ranks) % LISTS_PER_BYTE :]))
        sums, *rest = self._maxima.take(ranks.reshape(LISTS_PER_BYTE, -1), axis=0)
        for maxima in rest:
            sums += maxima
        return (
            np.add.reduce(sums, dtype=np.min_scalar_type(LEVELS * len(ranks)))
            * self._units
        )

    def look_up(self, ranks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return these lists' total contribution to each document's score."""
        word_idx = ranks * self._words_per_list + (docs >> 6)[:, None]
        bits = self._bits.take(word_idx)
        doc_mask = _doc_bitmask(docs)[:, None]
        posting_idx = self._before.take(word_idx) + np.bitwise_count(
            bits & (doc_mask - 1)
        )
        return self._gains.take(np.where(bits & doc_mask, posting_idx, -1)).sum(axis=1)


class ShardSearcher:
    """Searches one shard using impacts and score bounds derived from corpus-wide statistics."""

    def __init__(self, shard: IndexShard, impacts: np.ndarray) -> None:
        self.doc_ids = shard.doc_ids
        docs = RaggedArray.from_lengths(shard.posted_docs, shard.list_lengths)
        columns = [docs.to_binary(), RaggedArray(impacts, docs.offsets).to_binary()]
        self.lists = pa.record_batch(columns, ["docs", "gains"])
        block_sizes = _compute_block_sizes(shard.doc_lengths)
        self.block_of = np.repeat(np.arange(len(block_sizes)), block_sizes)
        self.long = LongPostingLists(shard, impacts, self.block_of)

    def search(self, terms: np.ndarray, collector: TopK) -> int:
        """Pass all competitive documents to ``collector`` and return how many were fully scored.

        ``terms`` are indices into the shard's term array.
        """
        return self.search_batch(
            RaggedArray.from_lengths(terms, [len(terms)]), [collector]
        )

    def search_batch(self, terms: RaggedArray, collectors: Sequence[TopK]) -> int:
        """Run ``search`` for several queries with one posting list fetch. Missing terms are -1."""
        matched = _filter_ragged(terms, terms.values >= 0)
        ranks = self.long.rank.take(matched.values)
        tails = _filter_ragged(RaggedArray(ranks, matched.offsets), ranks >= 0)
        leads = _filter_ragged(matched, ranks < 0)
        docs, impacts = self.lists.take(leads.values).columns
        docs, impacts = _concat_cells(docs, "<i4", leads.offsets), _concat_cells(
            impacts, "<f8", leads.offsets
        )
        return sum(
            self._search(docs[i], impacts[i], tails[i], c)
            for i, c in enumerate(collectors)
        )

    def _search(
        self,
        lead_docs: np.ndarray,
        impacts: np.ndarray,
        tail: np.ndarray,
        collector: TopK,
    ) -> int:
        """Run one query, given the documents and impacts in its lead lists."""
        threshold = collector.threshold
        partial_scores = np.zeros(len(self.doc_ids))
        np.add.at(partial_scores, lead_docs, impacts)
        pivots, bounds = self._pivots(partial_scores, tail, threshold)
        num_scored, batch_size = 0, 2 * collector.k
        while (is_competitive := bounds >= threshold).any():
            pivots = pivots[is_competitive]
            bounds = bounds[is_competitive]
            top_idx = (
                np.argpartition(-bounds, batch_size)[:batch_size]
                if len(bounds) > batch_size
                else slice(None)
            )
            docs = pivots[top_idx]
            collector.offer(
                partial_scores[docs] + self.long.look_up(tail, docs), self.doc_ids[docs]
            )
            threshold, bounds[top_idx] = collector.threshold, 0
            num_scored = num_scored + len(docs)
            batch_size = min(2 * batch_size, max(batch_size, SCORED_AT_ONCE))
        return num_scored

    def _pivots(
        self, partial_scores: np.ndarray, tail: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that may reach the threshold and upper bounds on their scores."""
        is_pivot = partial_scores >= threshold - self.long.upper_bounds.take(tail).sum()
        if np.count_nonzero(is_pivot) < FEW_PIVOTS * len(partial_scores):
            pivots = np.flatnonzero(is_pivot)
            return pivots, partial_scores[pivots] + self.long.block_bounds(
                tail, self.block_of[pivots]
            )
        bounds = self.long.block_bounds(tail).take(self.block_of)
        bounds += partial_scores
        pivots = np.flatnonzero(bounds >= threshold)
        return pivots, bounds[pivots]


def _compute_block_sizes(doc_lengths: np.ndarray) -> np.ndarray:
    """Return the number of documents per block, given document lengths in descending order."""
    capacities = BLOCK_LENGTH * doc_lengths.mean() // np.maximum(doc_lengths, 1)
    capacities = np.maximum(capacities, 1).astype(int).tolist()
    sizes = []
    start = 0
    while start < len(capacities):
        sizes.append(min(capacities[start], len(capacities) - start))
        start += sizes[-1]
    return np.array(sizes)


def _scatter_max(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    maxima = np.zeros(size, values.dtype)
    np.maximum.at(maxima, indices, values)
    return maxima


def _doc_bitmask(docs: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (docs & 63).astype(np.uint64)


def _filter_ragged(rows: RaggedArray, mask: np.ndarray) -> RaggedArray:
    indices = np.flatnonzero(mask)
    return RaggedArray(rows.values.take(indices), indices.searchsorted(rows.offsets))


def _concat_cells(
    binary_array: pa.Array, dtype: str, offsets: np.ndarray
) -> RaggedArray:
    """Decode the binary values between each pair of consecutive offsets into a single row."""
    _, byte_offsets, data = binary_array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[offsets]
    values = np.frombuffer(data[: byte_offsets[-1]], dtype)
    return RaggedArray(values, byte_offsets // values.itemsize)
