"""Maximum-subarray scoring of page tokens, and training of the token weights."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tablelearn.llm.extraction.tokens import BLOCK_SEPARATOR, TokenKind, TokenizedPage

Weights = Mapping[TokenKind, float]

# Relative to a plain word. Kinds with no signal in the training data keep these values.
INITIAL_WEIGHTS: Weights = {
    TokenKind.WORD: 1.0,
    TokenKind.LINK_WORD: 0.2,
    TokenKind.TITLE_WORD: 3.0,
    TokenKind.OUTLYING_WORD: 0.25,
    TokenKind.INLINE_TAG: -0.1,
    TokenKind.LINK_TAG: -0.5,
    TokenKind.PARAGRAPH_TAG: -0.3,
    TokenKind.LIST_TAG: -0.4,
    TokenKind.TEXT_BOX_TAG: -2.0,
    TokenKind.LAYOUT_TAG: -10.0,
    TokenKind.SECTION_TAG: -0.2,
    TokenKind.ARTICLE_TAG: -60.0,
    TokenKind.FURNITURE: -3.0,
}

# Per-word margin by which the labelled span should outscore any span that includes other words.
MARGIN = 0.25


class LabelledPage(NamedTuple):
    """A training example: a page's tokens and the span that contains its main text."""

    kinds: np.ndarray
    counts: np.ndarray
    start: int
    end: int


def find_max_subarray(scores: np.ndarray) -> tuple[int, int]:
    """Return the contiguous range with the largest sum, in linear time using prefix sums.

    Ties go to the earliest end, then the shortest range. The range is empty if no score is positive.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    end = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    return end - int(np.argmin(prefix_sums[end::-1])), end


def extract_page_text(page: TokenizedPage, weights: np.ndarray) -> str:
    """Return the text of the blocks overlapping the top-scoring span, given one weight per kind."""
    start, end = find_max_subarray(weights[page.kinds] * page.counts)
    while 0 < start < end and page.texts[start - 1] != BLOCK_SEPARATOR:
        start -= 1
    while start < end < len(page.texts) and page.texts[end] != BLOCK_SEPARATOR:
        end += 1
    return page.text(start, end)


def label(page: TokenizedPage, text: str) -> LabelledPage:
    """Label a page with the token span that best matches its ground-truth main text."""
    target_text = " ".join(text.split())
    kinds = np.array(page.kinds, np.int64)
    counts = np.array(page.counts, np.int64)
    agreement = np.where(
        [token_text.strip() in target_text for token_text in page.texts], 1, -1
    )
    return LabelledPage(
        kinds,
        counts,
        *find_max_subarray(agreement * counts * (kinds < TokenKind.INLINE_TAG)),
    )


def train_weights(
    examples: Sequence[LabelledPage], epochs: int = 8, step: float = 0.2
) -> Weights:
    """Train a structured perceptron whose multiplicative updates keep words positive and tags negative.

    When the predicted span outscores the labelled span, weights increase for kinds that are more
    frequent in the labelled span and decrease for the others, in proportion to their share of the
    score difference. The plain word weight stays fixed at 1. Returns the weights averaged over
    the best epoch, which makes the result robust to a few noisy labels.
    """
    weights = np.array([INITIAL_WEIGHTS[kind] for kind in TokenKind])
    best_weights = weights.copy()
    min_errors = _count_misclassified_words(examples, weights)
    for epoch in range(epochs if examples else 0):
        mean_weights = np.zeros(len(TokenKind))
        for example in examples:
            target = _count_token_kinds(example, example.start, example.end)
            delta = weights * (
                target
                - _count_token_kinds(
                    example, *_find_loss_augmented_span(example, weights)
                )
            )
            delta[TokenKind.WORD] = 0
            if delta.any():
                weights *= np.exp(step / (1 + epoch) * delta / np.abs(delta).sum())
            mean_weights += weights / len(examples)
        if (errors := _count_misclassified_words(examples, mean_weights)) < min_errors:
            best_weights, min_errors = mean_weights, errors
    return dict(zip(TokenKind, best_weights.tolist()))


def _find_loss_augmented_span(
    example: LabelledPage, weights: np.ndarray
) -> tuple[int, int]:
    """Return the top-scoring span after adding ``MARGIN`` to each word outside the labelled span."""
    is_outside_word = example.kinds < TokenKind.INLINE_TAG
    is_outside_word[example.start : example.end] = False
    return find_max_subarray(
        (weights[example.kinds] + MARGIN * is_outside_word) * example.counts
    )


def _count_token_kinds(example: LabelledPage, start: int, end: int) -> np.ndarray:
    return np.bincount(
        example.kinds[start:end], example.counts[start:end], len(TokenKind)
    )


def _count_misclassified_words(
    examples: Sequence[LabelledPage], weights: np.ndarray
) -> int:
    """Count the words in either the loss-augmented span or the labelled span, but not both."""
    errors = 0
    for example in examples:
        mismatch = np.zeros(len(example.kinds), bool)
        mismatch[example.start : example.end] = True
        mismatch[slice(*_find_loss_augmented_span(example, weights))] ^= True
        errors += example.counts[
            mismatch & (example.kinds < TokenKind.INLINE_TAG)
        ].sum()
    return errors
