"""Tests for the nearest-neighbor queries against a brute-force reference."""

import json

import numpy as np
import pandas as pd
import pytest

from tablelearn.plans.flower import identification, sql
from tablelearn.sources.tables import (
    FLOWER_MEASUREMENT_COLUMNS,
    FLOWER_SPECIES,
    FLOWER_SPECIMENS,
)
from tests.support import plain
from tests.support.frames import assert_same_rows, run_sql, to_pandas
from tests.support.holdouts import assert_stratified

MEASUREMENT_COLUMNS = list(FLOWER_MEASUREMENT_COLUMNS)


def load_specimens(tables: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the labeled and unlabeled specimens with complete measurements, sorted by ID."""
    rows = to_pandas(run_sql(sql.NAMED_SPECIMENS, tables)).dropna(
        subset=MEASUREMENT_COLUMNS
    )
    rows = rows.sort_values("specimen_id")
    return rows[rows.species_code.notna()], rows[rows.species_code.isna()]


def find_scaled_neighbors(
    labeled: pd.DataFrame, queries: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    points, query_points = (
        rows[MEASUREMENT_COLUMNS].to_numpy() for rows in (labeled, queries)
    )
    return plain.find_nearest_neighbors(
        plain.standardise(points, points), plain.standardise(query_points, points), k
    )


def reference_cross_validation(labeled: pd.DataFrame) -> pd.DataFrame:
    features = labeled[MEASUREMENT_COLUMNS].to_numpy()
    labels = labeled.species_code.to_numpy()
    features = plain.standardise(features, features)
    folds = plain.stratified_folds(labels)
    correct_by_fold = []
    for val_mask in (folds == fold for fold in range(5)):
        neighbor_labels = labels[~val_mask][
            plain.find_nearest_neighbors(features[~val_mask], features[val_mask], 20)[0]
        ]
        correct_by_fold.append(
            np.array(
                [
                    plain.majority_vote(neighbor_labels[:, :k]) == labels[val_mask]
                    for k in range(2, 21)
                ]
            )
        )
    accuracy = np.mean(
        [is_correct.mean(axis=1) for is_correct in correct_by_fold], axis=0
    )
    return pd.DataFrame(
        {
            "k": range(2, 21),
            "n_correct": np.hstack(correct_by_fold).sum(axis=1),
            "cv_accuracy": accuracy,
            "is_best": np.arange(19) == accuracy.round(12).argmax(),
        }
    )


def test_nearest_neighbors_match_brute_force(spark, tables):
    labeled, queries = load_specimens(tables)
    indices, distances = find_scaled_neighbors(labeled, queries, 5)
    expected = {
        "specimen_id": queries.specimen_id.to_numpy().repeat(5),
        "neighbour_rank": np.tile(range(1, 6), len(queries)),
        "neighbour_id": labeled.specimen_id.to_numpy()[indices].ravel(),
        "neighbour_species": labeled.species_code.to_numpy()[indices].ravel(),
        "distance": distances.ravel(),
    }
    result = identification.flower_nearest_neighbours(spark, tables)
    assert_same_rows(result, pd.DataFrame(expected))


def test_approximate_neighbors_have_high_recall(spark, tables):
    labeled, queries = load_specimens(tables)
    result = to_pandas(identification.flower_neighbours_approx(spark, tables))
    result = result.sort_values(["specimen_id", "neighbour_rank"])
    assert list(result.specimen_id) == list(queries.specimen_id.repeat(5))
    assert not result.duplicated(["specimen_id", "neighbour_id"]).any()
    distances = result.distance.to_numpy().reshape(-1, 5)
    assert (np.diff(distances) >= 0).all()
    assert (
        distances <= find_scaled_neighbors(labeled, queries, 5)[1][:, -1:] + 1e-9
    ).mean() >= 0.9


def test_knn_predicts_species_by_majority_vote(spark, tables):
    labeled, queries = load_specimens(tables)
    neighbor_labels = labeled.species_code.to_numpy()[
        find_scaled_neighbors(labeled, queries, 5)[0]
    ]
    predictions = plain.majority_vote(neighbor_labels)
    species_names = dict(zip(labeled.species_code, labeled.species_name))
    expected = queries[["specimen_id"]].assign(
        predicted=predictions,
        species_name=[species_names[code] for code in predictions],
        votes=(neighbor_labels == predictions[:, None]).sum(axis=1),
    )
    assert_same_rows(identification.flower_knn_classify(spark, tables), expected)


def test_grid_search_scores_each_k(spark, tables):
    result = identification.flower_knn_grid_search(spark, tables)
    assert_same_rows(result, reference_cross_validation(load_specimens(tables)[0]))


def test_job_classifies_test_rows_with_best_k(
    spark, job_tables, usual_tables, tmp_path
):
    inputs = (
        table.load(spark, job_tables) for table in (FLOWER_SPECIMENS, FLOWER_SPECIES)
    )
    rows = to_pandas(identification.identify_flowers(*inputs, str(tmp_path)))
    rows = rows.sort_values("specimen_id")
    labeled, _ = load_specimens(job_tables)
    assert list(rows.specimen_id) == list(labeled.specimen_id)
    assert_stratified(rows, "species_code", tenths=3)

    train_rows = rows[rows.split == "train"]
    test_rows = rows[rows.split == "test"]
    best = reference_cross_validation(train_rows).query("is_best").iloc[0]
    assert set(rows.best_k) == {best.k}
    np.testing.assert_allclose(rows.cv_accuracy, best.cv_accuracy)
    neighbor_labels = train_rows.species_code.to_numpy()[
        find_scaled_neighbors(train_rows, test_rows, best.k)[0]
    ]
    assert train_rows.predicted.isna().all()
    assert list(test_rows.predicted) == list(plain.majority_vote(neighbor_labels))

    report = json.loads((tmp_path / "report.json").read_text())
    metrics_by_item = {entry["item"]: entry for entry in report["test_report"]}
    assert set(metrics_by_item) == {
        "accuracy",
        "macro",
        "weighted",
        *labeled.species_name.dropna(),
    }
    assert metrics_by_item["accuracy"]["f1"] == pytest.approx(
        (test_rows.predicted == test_rows.species_code).mean()
    )
    if job_tables == usual_tables:
        assert metrics_by_item["accuracy"]["f1"] >= 0.92
    assert sum(cell["n"] for cell in report["test_confusion_matrix"]) == len(test_rows)
    assert len(report["first_specimens"]) == 5
