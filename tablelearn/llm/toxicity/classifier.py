"""Toxicity classifier that counts n-grams of labelled documents in Spark and scores any document."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from tablelearn.llm.frames import (
    bounded_sample,
    nest_columns,
    unnest_columns,
    sanitize_text,
)
from tablelearn.llm.near_duplicates import Similarity
from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.tasks import map_slices, compute_text_slices
from tablelearn.llm.toxicity.kneser_ney import (
    UNKNOWN_ID,
    ClassModels,
    NgramCounts,
    compute_next_order_keys,
)
from tablelearn.llm.words import hash_terms
from tablelearn.session import cached

# Longer words are split into a stem and a suffix so that inflected forms share statistics.
STEM_LENGTH = 5

# Added to the token count when normalising, so that one unusual word cannot dominate a short text.
LENGTH_PRIOR = 30

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Calibration:
    """Monotonic mapping from the log-likelihood margin to a probability (Platt scaling)."""

    centre: float
    spread: float
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, toxic: np.ndarray) -> Calibration:
        """Minimise log loss with Newton's method, smoothing the targets so that a minimum exists."""
        centre = float(np.median(margins))
        spread = float(np.abs(margins - centre).mean()) + 1e-6
        features = np.column_stack(
            [np.arcsinh((margins - centre) / spread), np.ones(len(margins))]
        )
        targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
        weights = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(features @ weights)
            hessian = (features.T * probs * (1 - probs)) @ features + 1e-3 * np.eye(2)
            weights -= np.linalg.solve(hessian, features.T @ (probs - targets))
        return cls(centre, spread, max(float(weights[0]), 0.0), float(weights[1]))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        scaled = np.arcsinh((margins - self.centre) / self.spread)
        return _sigmoid(self.slope * scaled + self.intercept)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifies text by its per-token log-likelihood under toxic and non-toxic language models."""

    models: Broadcast[ClassModels] | None = None
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        order: int = 2,
        discount: float = 0.75,
        min_documents: int = 3,
        max_labelled: int = 100_000,
        max_ngrams: int = 1_000_000,
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        At most ``max_labelled`` ids are sampled. An id with conflicting labels is treated as toxic.
        Exact duplicates and most near duplicates are removed, because a frequently reposted toxic
        text would otherwise make all its harmless words look toxic.

        To bound the model size, each order keeps at most the ``max_ngrams`` most frequent n-grams
        that occur in at least ``min_documents`` documents. Pruned n-grams are handled by backoff.
        If either class has no tokens, no model is trained and every text scores 0.
        """
        with cached(_build_training_examples(docs, labels, max_labelled)) as examples:
            token_totals = _count_symbols_by_class(examples)
            if not token_totals.all():
                logger.warning(
                    "No labelled words of both classes: every text will score 0"
                )
                return cls()
            ngram_counts = []
            for _ in range(order):
                ngram_counts.append(
                    _count_next_order(examples, ngram_counts, min_documents, max_ngrams)
                )
            sc = docs.sparkSession.sparkContext
            models = sc.broadcast(
                ClassModels.estimate(ngram_counts, token_totals, discount)
            )
            margin = _log_likelihood_margin(models, np.asarray).alias("margin")
            scored = examples.select(margin, "toxic").orderBy(
                xxhash64("margin", "toxic")
            )
            margins, toxic = map(np.asarray, scored.limit(max_labelled).toArrow())
        return cls(models, Calibration.fit(margins, toxic == 1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 if score >= 0.5.

        The score depends only on ``text``, which is not truncated, so identical texts get identical
        scores. A null or empty text gets the calibrated score for a margin of 0.
        """
        score = lit(0.0)
        if self.models is not None:
            score = _log_likelihood_margin(self.models, self.calibration)
        scored = nest_columns(docs, score=score).withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )
        return unnest_columns(scored, "score", "predicted")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, leaving the schema unchanged."""
        if self.models is None:
            return docs
        return docs.where(_log_likelihood_margin(self.models, self.calibration) < 0.5)


def tokenize_texts(texts: pa.Array) -> RaggedArray:
    """Tokenize texts into the hashed stems and suffixes of their lower-cased words."""
    return hash_terms(texts, STEM_LENGTH)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Join texts to sampled labels and deduplicate each class by the MinHash of the n-grams."""

    def compute_minhash(batch: pa.RecordBatch) -> list:
        ngrams = Similarity().ngrams(batch["text"])
        min_hashes = np.minimum.reduceat(ngrams.values, ngrams.offsets[:-1])
        return [batch["text"], batch["toxic"], min_hashes.view(np.int64)]

    toxic = col("toxic").cast("int")
    valid_labels = labels.where(col("doc_id").isNotNull() & toxic.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    sampled_labels = broadcast(bounded_sample(doc_labels, max_labelled, "doc_id"))
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    hashed = map_slices(texts, compute_minhash, "text string, toxic int, sketch long")
    return (
        hashed.groupBy("sketch", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("sketch")
    )


def _count_symbols_by_class(examples: DataFrame) -> np.ndarray:
    def count_tokens(batch: pa.RecordBatch) -> list:
        return [batch["toxic"], tokenize_texts(batch["text"]).lengths]

    lengths = map_slices(examples, count_tokens, "toxic int, n long")
    totals = dict(lengths.groupBy("toxic").sum("n").collect())
    return np.array([totals.get(0, 0), totals.get(1, 0)], float)


def _count_next_order(
    examples: DataFrame,
    lower_orders: Sequence[NgramCounts],
    min_documents: int,
    max_ngrams: int,
) -> NgramCounts:
    """Count the n-grams whose context and backoff are both in the previous order's vocabulary.

    Tasks emit keys in ascending order, which improves shuffle compression.
    """
    vocabs = examples.sparkSession.sparkContext.broadcast(
        [pd.Index(c.keys) for c in lower_orders]
    )
    count_cols = ["ordinary", "toxic", "ordinary_documents", "toxic_documents"]

    def count_ngrams(batch: pa.RecordBatch) -> list:
        tokens = tokenize_texts(batch["text"])
        toxic = batch["toxic"].to_numpy()
        keys = compute_next_order_keys(tokens, vocabs.value)
        codes, unique_keys = pd.factorize(keys[keys != UNKNOWN_ID], sort=True)
        ngram_doc_ids = codes * len(batch) + tokens.row_of_value[keys != UNKNOWN_ID]
        ngram_doc_ids, term_freqs = np.unique(ngram_doc_ids, return_counts=True)
        bins = toxic[ngram_doc_ids % len(batch)] * len(
            unique_keys
        ) + ngram_doc_ids // len(batch)
        occurrences, doc_counts = (
            np.bincount(bins, weights, 2 * len(unique_keys))
            .astype(np.int32)
            .reshape(2, -1)
            for weights in (term_freqs, None)
        )
        return [unique_keys, *occurrences, *doc_counts]

    schema = ", ".join(["key long", *(f"{name} int" for name in count_cols)])
    doc_freq = col("ordinary_documents") + col("toxic_documents")
    counts = (
        map_slices(examples, count_ngrams, schema)
        .groupBy("key")
        .sum(*count_cols)
        .toDF("key", *count_cols)
    )
    with cached(counts.where(doc_freq >= min_documents)) as frequent:
        top_ngrams = frequent.where(
            doc_freq > _find_pruning_threshold(frequent, doc_freq, max_ngrams)
        ).toArrow()
    vocabs.unpersist()
    keys, *columns = map(np.asarray, top_ngrams.sort_by("key"))
    return NgramCounts(keys, np.column_stack(columns[:2]), np.column_stack(columns[2:]))


def _find_pruning_threshold(
    ngrams: DataFrame, doc_freq: Column, max_ngrams: int
) -> int:
    """Return the lowest document frequency that at most ``max_ngrams`` n-grams exceed."""
    running_total = 0
    for freq, num_ngrams in sorted(
        ngrams.groupBy(doc_freq).count().collect(), reverse=True
    ):
        running_total += num_ngrams
        if running_total > max_ngrams:
            return freq
    return 0


def _log_likelihood_margin(
    models: Broadcast[ClassModels], postprocess: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``postprocess`` to the per-token toxic minus non-toxic log-likelihood of ``text``."""

    def compute_margins(texts: pa.Array) -> np.ndarray:
        tokens = tokenize_texts(texts)
        non_toxic, toxic = models.value.log_likelihoods(tokens).T
        return (toxic - non_toxic) / (tokens.lengths + LENGTH_PRIOR)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        margins = [
            compute_margins(texts[text_slice])
            for text_slice in compute_text_slices(texts)
        ]
        return pa.array(postprocess(np.concatenate(margins)))

    return toxicity(sanitize_text())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
