"""Tests for the load forecasters, using features computed in DuckDB as the reference."""

import json
import os
import subprocess
import sys
from functools import cache

import numpy as np
import pandas as pd
import pytest

import tablelearn
from tablelearn.operators.series import FEATURES
from tablelearn.plans.load import sql
from tablelearn.plans.load.features import (
    load_forecast_features,
    build_scoring_input,
)
from tablelearn.plans.load.readings import CUTOFF
from tablelearn.sources.tables import LOAD_READINGS
from tests.support.frames import assert_same_rows, get_executed_plan, run_sql, to_pandas
from tests.support.plain import rmse

READING_KEYS = ["feeder_id", "seq", "ts"]


@cache
def history_and_horizon(tables: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    features_pdf = to_pandas(run_sql(sql.FORECAST_FEATURES, tables))
    features_pdf = features_pdf.rename(columns={"power_load": "y_true"})
    return (
        features_pdf[features_pdf.ts < CUTOFF],
        features_pdf[features_pdf.ts >= CUTOFF],
    )


def with_features(scored, horizon: pd.DataFrame) -> pd.DataFrame:
    """Assert that the scored rows match the horizon rows, then join them to their features."""
    scored = to_pandas(scored)
    assert_same_rows(
        scored[[*READING_KEYS, "y_true"]], horizon[[*READING_KEYS, "y_true"]]
    )
    return scored.merge(horizon.drop(columns="y_true"), on=READING_KEYS)


def predict_from_nodes(
    nodes: pd.DataFrame, rows: pd.DataFrame, validate: bool
) -> np.ndarray:
    """Predict from a node table. Set ``validate`` on training data to verify node statistics."""
    predicted = np.full(len(rows), nodes.base_value[0])
    for _, tree in nodes.sort_values(["tree_no", "node_id"]).groupby("tree_no"):
        residuals, node_masks = rows.y_true.to_numpy() - predicted, {
            1: np.ones(len(rows), bool)
        }

        def node_score(mask: np.ndarray) -> float:
            return residuals[mask].sum() ** 2 / (mask.sum() + 1)

        for node in tree.itertuples():
            mask = node_masks.pop(node.node_id)
            assert not validate or node.n == mask.sum() > 0
            if node.feature is None:
                expected_value = 0.1 * residuals[mask].sum() / (node.n + 1)
                assert not validate or node.leaf_value == pytest.approx(
                    expected_value, abs=1e-8
                )
                predicted[mask] += node.leaf_value
                continue
            goes_left = rows[node.feature].to_numpy() <= node.threshold
            left, right = mask & goes_left, mask & ~goes_left
            node_masks |= {2 * node.node_id: left, 2 * node.node_id + 1: right}
            assert not validate or node.gain == pytest.approx(
                node_score(left) + node_score(right) - node_score(mask)
            )
        assert not node_masks
    return predicted


def test_feature_plan_shuffles_once_and_reads_three_columns(spark, small_tables):
    plan = get_executed_plan(load_forecast_features(spark, small_tables))
    assert (plan.count("Exchange"), plan.count("Window ")) == (1, 1)
    assert "struct<feeder_id:bigint,reading_time:string,power_load:double>" in plan


def test_scoring_input_accepts_separate_tables_and_custom_cutoff(spark, small_tables):
    raw_df = LOAD_READINGS.load(spark, small_tables)
    cutoff = CUTOFF.replace(day=4)
    horizon_df = (
        raw_df.where(f"received_at >= '{cutoff}'")
        .select(raw_df.columns[::-1])
        .drop("zone_id")
    )
    actual = build_scoring_input(
        raw_df.where(f"received_at < '{cutoff}'"), horizon_df, cutoff
    )
    expected = to_pandas(run_sql(sql.HORIZON_FEATURES, small_tables))
    assert_same_rows(actual, expected[expected.ts >= cutoff])
