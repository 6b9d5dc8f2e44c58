"""Tests for the toxicity models. The toxic phrases are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tablelearn.llm.queries import DOCUMENTS, LABELS, is_held_out, toxicity_scores
from tablelearn.llm.ragged import RaggedArray
from tablelearn.llm.toxicity import ToxicityModel
from tablelearn.llm.toxicity.classifier import tokenize_texts
from tablelearn.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows

TOXIC_PHRASES = ("grubnik", "snarfed", "vorpish", "go boil")
BENIGN_PHRASES = ("go", "boil", "boil go")


def generate_text_with_phrases(seed, phrases, num_words=120):
    rng = random.Random(seed)
    tokens = generate_text(seed, num_words).split()
    for _ in range(num_words // 30):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(phrases))
    return " ".join(tokens)


def fit(spark, rows, **fit_kwargs):
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    labels = create_local_df(
        spark, [row[::2] for row in rows], "doc_id long, toxic int"
    )
    return ToxicityModel.fit(docs, with_conflicting_columns(labels), **fit_kwargs)


def predict_labels(spark, model, texts):
    scored_df = model.score(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    return [row.predicted for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_text_with_phrases(n, BENIGN_PHRASES if n % 5 else TOXIC_PHRASES),
            int(n % 5 == 0),
        )
        for n in range(600)
    ]
    edge_case_rows = [(1_000 + n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    return fit(
        spark,
        [*rows, *rows[:9], *edge_case_rows, (None, "wb", 1), (2_000, "wc", None)],
        order=3,
    )


def test_classifies_unseen_texts_by_words_stems_and_phrases(spark, model):
    toxic_texts = [
        generate_text_with_phrases(n, [phrase])
        for n, phrase in enumerate([*TOXIC_PHRASES, "GRUBNIKS!"], 900)
    ]
    benign_texts = [
        generate_text_with_phrases(n, BENIGN_PHRASES[:2]) for n in range(950, 970)
    ]
    assert (
        predict_labels(spark, model, toxic_texts + benign_texts) == [1] * 5 + [0] * 20
    )


def test_long_texts_are_not_truncated_and_edge_cases_are_not_toxic(spark, model):
    long_toxic_text = f"{generate_text(1, 10_000)} {generate_text_with_phrases(2, TOXIC_PHRASES, 30_000)}"
    assert predict_labels(spark, model, [long_toxic_text, *EDGE_CASE_TEXTS]) == [1] + [
        0
    ] * len(EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(
        documents(spark, [(1, long_toxic_text), (None, None), (2, "wb"), (2, "wb")])
    )
    assert_same_rows(model.drop_toxic(docs), docs.filter("doc_id IS DISTINCT FROM 1"))
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("context", ["", "wb", "go", "wb wb", "grubnik", "never seen"])
def test_next_token_probabilities_are_positive_and_sum_to_one(model, context):
    prefix = tokenize_texts(pa.array([context])).values.tolist()
    next_tokens = [
        *model.models.value.known[0].to_numpy().view(np.uint64).tolist(),
        12345,
    ]
    texts = RaggedArray.from_lists(
        [[*prefix, token] for token in next_tokens], np.uint64
    )
    next_token_probs = model.models.value.probabilities(texts)[texts.offsets[1:] - 1]
    assert next_token_probs.min() > 0 and next_token_probs.sum(axis=0) == pytest.approx(
        [1, 1]
    )


def test_identical_classes_match_kneser_ney_bigram_reference(spark):
    texts = [generate_text(n, 40, vocabulary=12).split() for n in range(10)]
    rows = [
        (2 * n + y, " ".join(text), y) for n, text in enumerate(texts) for y in (0, 1)
    ]
    models = fit(spark, rows, min_documents=1).models.value

    bigram_counts = Counter(
        bigram for text in texts * 2 for bigram in zip(text, text[1:])
    )
    unigram_counts = Counter(word for text in texts * 2 for word in text)
    continuation_counts = Counter(word for _, word in bigram_counts) + Counter(
        text[0] for text in texts * 2
    )

    def reference_probability(prev_word, word):
        uniform_mass = 0.75 * len(unigram_counts) / (len(unigram_counts) + 1)
        lower_order_prob = (
            continuation_counts[word] - 0.75 + uniform_mass
        ) / continuation_counts.total()
        discounted = {
            b: n - 0.75 for (a, b), n in bigram_counts.items() if a == prev_word
        }
        return (
            discounted.get(word, 0)
            + (unigram_counts[prev_word] - sum(discounted.values())) * lower_order_prob
        ) / unigram_counts[prev_word]

    words = generate_text(99, 50, vocabulary=12).split()
    actual = models.probabilities(tokenize_texts(pa.array([" ".join(words)])))[1:]
    for class_probs in actual.T:
        assert class_probs == pytest.approx(
            [reference_probability(*bigram) for bigram in zip(words, words[1:])]
        )


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    topic_words = [f"t{n}" for n in range(400)]
    rows = [
        (
            n,
            generate_text_with_phrases(n, BENIGN_PHRASES if n % 5 else TOXIC_PHRASES),
            int(n % 5 == 0),
        )
        for n in range(300)
    ]
    near_duplicates = [
        (1_000 + n, " ".join([*TOXIC_PHRASES, *topic_words, f"r{n}"]), 1)
        for n in range(40)
    ]
    texts = [
        " ".join(topic_words[:120]),
        generate_text_with_phrases(900, TOXIC_PHRASES),
    ]
    assert predict_labels(spark, fit(spark, rows + near_duplicates), texts) == [0, 1]


def test_max_ngrams_limits_model_size(spark):
    rows = [(n, generate_text(n, 200), n % 2) for n in range(40)]
    models = fit(spark, rows, max_ngrams=50).models.value
    assert all(0 < len(ngrams) <= 50 for ngrams in models.known)


@pytest.mark.parametrize("rows", [[], [(1, "wb", 0)], [(1, "wb", 0), (2, None, 1)]])
def test_predicts_non_toxic_when_a_class_has_no_training_text(spark, rows):
    assert predict_labels(spark, fit(spark, rows), ["grubnik", None]) == [0, 0]


def test_falls_back_to_class_prior_when_no_ngram_is_frequent_enough(spark):
    rows = [(1, "wb", 0), (2, "wc", 0), (3, "wd", 0), (4, "we", 1)]
    assert predict_labels(spark, fit(spark, rows), ["we", "wb"]) == [0, 0]


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, usual_tables, tmp_path
):
    scores = toxicity_scores(spark, usual_tables)
    labels = LABELS.load(spark, usual_tables)
    is_correct = (col("predicted") == col("toxic")).cast("int")
    assert (
        scores.join(labels, "doc_id").filter("held_out").agg(avg(is_correct)).first()[0]
        >= 0.95
    )

    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(LABELS.path(str(tmp_path)))
    DOCUMENTS.load(spark, usual_tables).repartition(3).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
