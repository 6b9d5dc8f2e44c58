"""Tests for classification and ranking metrics against known values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tablelearn.metrics import classification, ranking
from tablelearn.operators.frames import create_local_df
from tests.support.frames import collect_sorted_rows


def make_confusion_df(spark, matrix):
    counts = [
        (actual, predicted, int(n))
        for (actual, predicted), n in np.ndenumerate(matrix)
        if n
    ]
    return create_local_df(spark, counts, "label int, guess int, rows int")


@pytest.mark.parametrize(
    ("matrix", "item", "expected"),
    [
        (
            [[15, 0, 0], [0, 15, 0], [0, 2, 13]],
            "macro",
            (0.9556, 0.9608, 0.9556, 0.9554),
        ),
        ([[85, 4], [1, 47]], "weighted", (0.9635, 0.9650, 0.9635, 0.9637)),
        ([[135, 30], [36, 67]], "1", (0.7537, 0.6907, 0.6505, 0.6700)),
        ([[136, 29], [34, 69]], "1", (0.7649, 0.7041, 0.6699, 0.6866)),
        ([[3, 0], [1, 0]], "1", (0.75, 0, 0, 0)),
    ],
)
def test_accuracy_precision_recall_and_f1(spark, matrix, item, expected):
    counts_df = make_confusion_df(spark, matrix)
    report = classification.classification_report(
        counts_df, "label", "guess", weight="rows"
    )
    rows_by_item = {row.item: row for row in report.collect()}
    assert (rows_by_item["accuracy"].f1, *rows_by_item[item][1:4]) == pytest.approx(
        expected, abs=5e-5
    )


def test_hard_label_auc_equals_mean_recall(spark):
    counts_df = make_confusion_df(spark, [[85, 4], [1, 47]])
    metrics = classification.binary_metrics(
        counts_df, "label", "guess", weight="rows"
    ).first()
    auc_row = ranking.roc_auc(
        counts_df, col("label") == 1, "guess", weight="rows"
    ).first()
    assert (metrics.label_auc, auc_row.roc_auc) == pytest.approx((0.9671114, 0.9671114))


def test_confusion_matrix_includes_zero_count_cells(spark):
    result = classification.confusion_matrix(
        make_confusion_df(spark, [[0, 2]]), "label", "guess", (), "rows"
    )
    assert collect_sorted_rows(result) == [(0, 0, 0), (0, 1, 2), (1, 0, 0), (1, 1, 0)]


def test_approximate_auc_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(2)
    labels = rng.random(30_000) < 0.3
    scores = rng.normal(size=len(labels)) + labels
    distributions = [
        scores,
        scores.round(),
        0.5 + scores * 1e-12,
        np.exp(40 * scores),
        scores.clip(0.5),
    ]
    predictions = [
        pd.DataFrame({"model": i, "actual": labels, "score": s})
        for i, s in enumerate(distributions)
    ]
    df = spark.createDataFrame(
        pd.concat([*predictions, predictions[0].head(7).assign(model=9)])
    )
    exact_auc = collect_sorted_rows(
        ranking.roc_auc(df, col("actual"), "score", ["model"])
    )
    approx_auc = collect_sorted_rows(
        ranking.roc_auc_approx(df, col("actual"), "score", ["model"])
    )
    np.testing.assert_allclose(approx_auc, exact_auc, rtol=0, atol=0.0012)
