"""Shared assertions for stratified train/test splits."""

import math

import pandas as pd


def assert_stratified(df: pd.DataFrame, label_col: str, tenths: int) -> None:
    """Assert the test set is ``tenths``/10 of rows, rounded up, and within one row per class."""
    is_test = df.split == "test"
    assert set(df.split) == {"train", "test"}
    assert is_test.sum() == math.ceil(len(df) * tenths / 10)
    for _, class_is_test in is_test.groupby(df[label_col]):
        assert abs(class_is_test.sum() - is_test.mean() * len(class_is_test)) < 1
