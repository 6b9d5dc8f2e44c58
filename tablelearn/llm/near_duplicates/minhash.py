"""Word n-gram hashing, MinHash signatures and locality-sensitive hashing (LSH) bands."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelearn.llm.ragged import RaggedArray, concat_ranges
from tablelearn.llm.words import splitmix64, hash_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Banding(NamedTuple):
    """LSH layout of ``bands`` bands of ``rows`` hashes. Texts are candidates if any band matches."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def reaching(cls, recall: float, similarity: float, max_hashes: int) -> "Banding":
        """Choose the longest bands that achieve the target recall, to minimise false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )


@dataclass(frozen=True)
class Similarity:
    """Settings that link texts whose n-gram sets have a Jaccard index of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it rises steeply above
    it. Each n-gram has ``words`` words, split on ASCII whitespace without normalisation.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 42

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def banding(self) -> Banding:
        """The band and row counts that achieve the target recall."""
        return Banding.reaching(self.recall, self.threshold, self.max_hashes)

    def ngrams(self, texts: pa.Array) -> RaggedArray:
        """Return a 64-bit hash per n-gram, keeping duplicates. A text under n words is one n-gram."""
        word_hashes = hash_words(texts)
        ngram_counts = np.maximum(word_hashes.lengths - self.words + 1, 1)
        starts = concat_ranges(word_hashes.offsets[:-1], ngram_counts)
        word_counts = np.repeat(word_hashes.lengths, ngram_counts)
        padded = np.pad(word_hashes.values, (0, self.words))
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.words):
            hashes = hashes * _ODD_MULTIPLIER + padded[starts + offset] * (
                offset < word_counts
            )
        return RaggedArray.from_lengths(splitmix64(hashes), ngram_counts)

    def band_hashes(self, ngrams: RaggedArray) -> np.ndarray:
        """Return a matrix of 64-bit hashes with one row per text and one column per band."""
        bands, rows = self.banding
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(2**32, size=(bands, rows), dtype=np.uint32) | 1
        ngrams_u32 = ngrams.values.astype(np.uint32)
        permuted = np.empty_like(ngrams_u32)
        hashes = np.empty((len(ngrams), bands), np.uint64)
        for band in range(bands):
            band_hash = splitmix64(np.full(len(ngrams), band + 1, np.uint64))
            for multiplier in multipliers[band]:
                np.multiply(ngrams_u32, multiplier, out=permuted)
                band_hash = splitmix64(
                    band_hash + np.minimum.reduceat(permuted, ngrams.offsets[:-1])
                )
            hashes[:, band] = band_hash
        return hashes.view(np.int64)

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether sets with these intersection and union sizes meet the threshold."""
        return intersection / union >= math.nextafter(self.threshold, 0)
