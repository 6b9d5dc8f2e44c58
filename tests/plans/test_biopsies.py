"""Tests for the biopsy split and logistic regression models against a NumPy reference."""

import json

import numpy as np
import pandas as pd
import pytest

from tablelearn.errors import MissingColumns
from tablelearn.plans.biopsy import diagnosis, preparation
from tablelearn.sources.tables import BIOPSIES, BIOPSY_SCORE_COLUMNS
from tests.support import plain
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.holdouts import assert_stratified

SCORE_COLUMNS = list(BIOPSY_SCORE_COLUMNS)


def load_scored_biopsies(tables: str) -> pd.DataFrame:
    rows = pd.read_parquet(BIOPSIES.path(tables)).dropna(subset=SCORE_COLUMNS)
    rows = rows[rows.bare_nuclei.str.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *")]
    return rows.astype(dict.fromkeys(SCORE_COLUMNS, float)).sort_values(
        ["sample_code", *SCORE_COLUMNS]
    )


def load_features_and_labels(tables: str) -> tuple[np.ndarray, np.ndarray]:
    rows = load_scored_biopsies(tables).query("diagnosis in (2, 4)")
    return rows[SCORE_COLUMNS].to_numpy(), rows.diagnosis.to_numpy() == 4


def test_coefficients_match_reference(spark, tables):
    features, is_malignant = load_features_and_labels(tables)
    coefficients = plain.fit_logistic_regression(
        plain.standardise(features, features), is_malignant, c=1
    )
    actual = dict(diagnosis.biopsy_logistic_fit(spark, tables).collect())
    assert actual == pytest.approx(
        dict(zip([*SCORE_COLUMNS, "intercept"], coefficients)), abs=1e-8
    )


def test_unlabeled_biopsies_are_scored_by_model_fit_on_labeled_rows(spark, tables):
    features, is_malignant = load_features_and_labels(tables)
    coefficients = plain.fit_logistic_regression(
        plain.standardise(features, features), is_malignant, c=1
    )
    unlabeled = (
        load_scored_biopsies(tables).query("diagnosis.isna()").drop(columns="diagnosis")
    )
    p = plain.logistic_proba(
        plain.standardise(unlabeled[SCORE_COLUMNS].to_numpy(), features), coefficients
    )
    expected = unlabeled.assign(p_malignant=p, predicted=np.where(p > 0.5, 4, 2))
    assert_same_rows(diagnosis.biopsy_logistic_scores(spark, tables), expected)


def test_cross_validation_scores_each_regularization_strength(spark, tables):
    features, is_malignant = load_features_and_labels(tables)
    features, folds = plain.standardise(features, features), plain.stratified_folds(
        is_malignant
    )

    def compute_fold_auc(c: float, val_mask: np.ndarray) -> float:
        coefficients = plain.fit_logistic_regression(
            features[~val_mask], is_malignant[~val_mask], c
        )
        return plain.auc(
            is_malignant[val_mask], (features[val_mask] * coefficients[:-1]).sum(axis=1)
        )

    result = to_pandas(diagnosis.biopsy_logistic_cv(spark, tables))
    expected = [
        np.mean([compute_fold_auc(c, folds == f) for f in range(5)]) for c in result.c
    ]
    np.testing.assert_allclose(result.c, np.logspace(-4, 4, 10))
    np.testing.assert_allclose(result.cv_auc, expected, atol=1e-9)
    assert list(result.c_index[result.is_best]) == [result.cv_auc.idxmax()]


def test_job_fits_training_split_with_best_c(spark, job_tables, usual_tables):
    rows = to_pandas(diagnosis.biopsy_logistic_job(spark, job_tables))
    expected = load_scored_biopsies(job_tables).query("diagnosis in (2, 4)")
    assert_same_rows(rows[expected.columns], expected)
    assert_stratified(rows, "diagnosis", tenths=2)
    is_training = (rows.split == "train").to_numpy()
    features = plain.standardise(
        rows[SCORE_COLUMNS].to_numpy(), rows[SCORE_COLUMNS].to_numpy()[is_training]
    )
    is_malignant = rows.diagnosis.to_numpy() == 4
    coefficients = plain.fit_logistic_regression(
        features[is_training], is_malignant[is_training], rows.best_c[0]
    )
    np.testing.assert_allclose(
        rows.p_malignant, plain.logistic_proba(features, coefficients), atol=1e-8
    )
    assert (rows.predicted == np.where(rows.p_malignant > 0.5, 4, 2)).all()
    if job_tables == usual_tables:
        assert (rows.predicted == rows.diagnosis)[~is_training].mean() >= 0.91


def test_split_preserves_rows_and_is_uncorrelated_with_features(spark, tables):
    rows = to_pandas(preparation.biopsy_stratified_split(spark, tables))
    assert_same_rows(rows.drop(columns="split"), load_scored_biopsies(tables).dropna())
    assert_stratified(rows, "diagnosis", tenths=2)
    assert (
        rows[["sample_code", *SCORE_COLUMNS]].corrwith(rows.split == "test").abs().max()
        < 0.1
    )
    assert_same_rows(preparation.biopsy_stratified_split(spark, tables), rows)


def test_cleaning_quarantines_malformed_rows_and_reports_counts(spark, tmp_path):
    # The malformed values are synthetic test data.
    raw_values = ["3", " 3.0 ", "?", "", None, " ?", "1O"]
    rows = [(1, 1, 1, 1, 1, 1, value, 1, 1, 1, 2) for value in raw_values]
    preparation.clean_biopsies(
        spark.createDataFrame(rows, BIOPSIES.schema), str(tmp_path)
    )
    assert sorted(pd.read_parquet(tmp_path / "quarantine").bare_nuclei) == [" ?", "1O"]
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {"rows": {"before": 7, "quarantined": 2, "after": 2}}


def test_job_raises_on_missing_column(spark, small_tables, tmp_path):
    biopsies_df = BIOPSIES.load(spark, small_tables).drop("mitoses")
    with pytest.raises(MissingColumns, match="lacks mitoses"):
        diagnosis.diagnose_biopsies(biopsies_df, str(tmp_path))


def test_single_class_input_produces_no_model(spark, small_tables, tmp_path):
    benign_df = BIOPSIES.load(spark, small_tables).where("diagnosis IS DISTINCT FROM 4")
    benign_df.write.parquet(BIOPSIES.path(str(tmp_path)))
    assert diagnosis.biopsy_logistic_fit(spark, str(tmp_path)).isEmpty()
    assert diagnosis.biopsy_logistic_scores(spark, str(tmp_path)).isEmpty()
    assert (
        to_pandas(diagnosis.biopsy_logistic_cv(spark, str(tmp_path)))
        .cv_auc.isna()
        .all()
    )


def test_job_predicts_constant_label_for_single_class_input(
    spark, small_tables, tmp_path
):
    malignant_df = BIOPSIES.load(spark, small_tables).where("diagnosis = 4")
    predictions = diagnosis.diagnose_biopsies(malignant_df, str(tmp_path))
    rows = to_pandas(predictions)
    assert len(rows) == len(load_scored_biopsies(small_tables).query("diagnosis == 4"))
    assert set(rows.predicted) == {4} and rows.p_malignant.min() > 0.999
    report = to_pandas(diagnosis.build_holdout_report(predictions))
    assert list(report.item) == ["4", "accuracy", "macro", "weighted"]
    assert report.label_auc.isna().all()


def test_holdout_report_matches_job_predictions(spark, usual_tables):
    test_rows = to_pandas(diagnosis.biopsy_logistic_job(spark, usual_tables)).query(
        "split == 'test'"
    )
    matrix = pd.crosstab(test_rows.diagnosis, test_rows.predicted).to_numpy()
    support = matrix.sum(axis=1)
    correct = np.diag(matrix)
    precision = correct / matrix.sum(axis=0)
    recall = correct / support
    metrics = np.column_stack([precision, recall, 2 / (1 / precision + 1 / recall)])
    totals = len(test_rows), *matrix.sum(axis=0)
    expected_rows = [
        ("2", support[0], *matrix[0], *metrics[0]),
        ("4", support[1], *matrix[1], *metrics[1]),
        ("macro", *totals, *metrics.mean(axis=0)),
        ("weighted", *totals, *(support @ metrics / len(test_rows))),
        ("accuracy", *totals, *[correct.sum() / len(test_rows)] * 3),
    ]
    result = diagnosis.biopsy_holdout_report(spark, usual_tables)
    expected = pd.DataFrame(expected_rows, columns=result.columns[:-1]).assign(
        label_auc=recall.mean()
    )
    assert_same_rows(result, expected)
