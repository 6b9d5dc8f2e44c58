"""Interpolated Kneser-Ney language models, one per class, estimated from shared n-gram counts.

Counts from both classes are pooled and discounted, and lower orders use continuation counts. Each
count is then split between the classes. An n-gram with enough document-level evidence of toxicity
is split by its observed toxic rate. A rarer one inherits the rate of its backoff n-gram, so the
many rare words in a text add no noise to the likelihood ratio.

In two-column arrays, column 0 is the non-toxic class and column 1 is the toxic class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from tablelearn.llm.ragged import RaggedArray

# Id of an out-of-vocabulary n-gram, and key of any n-gram whose context or backoff is unknown.
UNKNOWN_ID = -1


class NgramCounts(NamedTuple):
    """Per-class occurrence counts and document frequencies for the n-grams of one order.

    A unigram's key is its token hash. A higher-order key packs two ids from the previous order: the
    context (upper 32 bits) and the backoff, which is the n-gram without its first token.
    """

    keys: np.ndarray
    occurrences: np.ndarray
    documents: np.ndarray


class NgramLevel(NamedTuple):
    """Parameters of both models for one order. The last row of each array is for ``UNKNOWN_ID``."""

    discounted: np.ndarray
    backoff_weights: np.ndarray


def walk(
    tokens: RaggedArray, vocabs: Sequence[pd.Index]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each order, the context id and the id of the n-gram ending at each token."""
    contexts = np.zeros(len(tokens.values), np.int64)
    keys = tokens.values.view(np.int64)
    for vocab in vocabs:
        ids = vocab.get_indexer(keys)
        yield contexts, ids
        contexts, keys = _extend_ngrams(ids, tokens)


def compute_next_order_keys(
    tokens: RaggedArray, vocabs: Sequence[pd.Index]
) -> np.ndarray:
    """Return the key of the n-gram of order ``len(vocabs) + 1`` ending at each token."""
    if not vocabs:
        return tokens.values.view(np.int64)
    *_, (_, ids) = walk(tokens, vocabs)
    return _extend_ngrams(ids, tokens)[1]


@dataclass(frozen=True)
class ClassModels:
    """The non-toxic and toxic language models."""

    known: list[pd.Index]
    levels: list[NgramLevel]

    @classmethod
    def estimate(
        cls,
        ngram_counts: Sequence[NgramCounts],
        token_totals: np.ndarray,
        discount: float,
    ) -> ClassModels:
        """Estimate both models from each order's frequent n-grams and each class's token count.

        The probability mass of pruned n-grams goes entirely to the backoff.
        """
        prior = token_totals[1] / token_totals.sum()
        lower_counts = np.array([token_totals.sum()])
        lower_rates = np.array([prior])
        levels = []
        for order, counts in enumerate(ngram_counts):
            contexts, backoffs = np.divmod(counts.keys * (order > 0), 2**32)
            raw_counts = counts.occurrences.sum(axis=1)
            adjusted = raw_counts - _continuation_adjustment(
                ngram_counts[order + 1 : order + 2], len(raw_counts)
            )
            toxic_rates = _smooth_toxic_rates(counts, lower_rates[backoffs], prior)
            class_rates = np.column_stack([1 - toxic_rates, toxic_rates])

            pruned_counts = lower_counts - np.bincount(
                contexts, raw_counts, len(lower_counts)
            )
            backoff_mass = np.outer(pruned_counts, [1 - prior, prior])
            np.add.at(backoff_mass, contexts, discount * class_rates)
            discounted_counts = (adjusted - discount)[:, None] * class_rates
            total_mass = backoff_mass.copy()
            np.add.at(total_mass, contexts, discounted_counts)
            discounted_probs = np.vstack(
                [discounted_counts / total_mass[contexts], [0, 0]]
            )
            levels.append(
                NgramLevel(
                    discounted_probs, np.vstack([backoff_mass / total_mass, [1, 1]])
                )
            )
            lower_counts = raw_counts
            lower_rates = toxic_rates
        return cls([pd.Index(counts.keys) for counts in ngram_counts], levels)

    def probabilities(self, tokens: RaggedArray) -> np.ndarray:
        """Return each token's probability given its context. Unknown tokens share one entry."""
        probs = np.full((len(tokens.values), 2), 1 / (len(self.known[0]) + 1))
        for level, (contexts, ids) in zip(self.levels, walk(tokens, self.known)):
            probs *= level.backoff_weights.take(contexts, axis=0)
            probs += level.discounted.take(ids, axis=0)
        return probs

    def log_likelihoods(self, tokens: RaggedArray) -> np.ndarray:
        """Return the log-likelihood under each model, with one row per text."""
        log_probs = np.log(self.probabilities(tokens))
        row_ids = tokens.row_of_value
        return np.column_stack(
            [np.bincount(row_ids, col, len(tokens)) for col in log_probs.T]
        )


def _extend_ngrams(
    ids: np.ndarray, tokens: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context ids and keys of the next order. N-grams never cross text boundaries."""
    contexts = np.roll(ids, 1)
    contexts[tokens.offsets[:-1][tokens.lengths > 0]] = UNKNOWN_ID
    return contexts, np.where(
        np.minimum(contexts, ids) == UNKNOWN_ID, UNKNOWN_ID, contexts << 32 | ids
    )


def _continuation_adjustment(
    higher_orders: Sequence[NgramCounts], vocab_size: int
) -> np.ndarray:
    """Return the amount to subtract from raw counts to get continuation counts.

    After the subtraction, each higher-order n-gram in the vocabulary is counted only once.
    """
    adjustment = np.zeros(vocab_size)
    for counts in higher_orders:
        np.add.at(adjustment, counts.keys % 2**32, counts.occurrences.sum(axis=1) - 1)
    return adjustment


def _smooth_toxic_rates(
    counts: NgramCounts, backoff_rates: np.ndarray, prior: float
) -> np.ndarray:
    """Interpolate each n-gram's toxic rate with its backoff's, weighted by the odds they differ.

    The evidence is based on document frequencies and must outweigh the number of n-grams tested,
    which corrects for multiple comparisons. Rates are floored at the prior so that common harmless
    phrases cannot mask an insult.
    """
    expected = counts.documents.sum(axis=1)[:, None] * np.column_stack(
        [1 - backoff_rates, backoff_rates]
    )
    log_ratio = (
        counts.documents * np.log(np.maximum(counts.documents, 1) / expected)
    ).sum(axis=1)
    weight = 1 / (1 + len(backoff_rates) * np.exp(-log_ratio))
    observed_rates = (counts.occurrences[:, 1] + backoff_rates) / (
        counts.occurrences.sum(axis=1) + 1
    )
    return np.clip(
        weight * observed_rates + (1 - weight) * backoff_rates, prior, 1 - 1e-9
    )
