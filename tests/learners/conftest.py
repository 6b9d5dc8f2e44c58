"""Small synthetic training sets with many tied values and a constant feature."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest

from tablelearn.learners.examples import Examples, build_examples

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="session")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    a, b, c, noise = (rng.normal(size=(4, 400)) * 4).round() / 4
    signal = a - b * (c > 0) + noise / 2
    features = {"a": a + 0.0, "b": b + 0.0, "c": c + 0.0, "constant": 1.0}
    labels = {
        "amount": signal,
        "flag": (signal > 0) * 1,
        "grade": np.digitize(signal, [-1, 0.5]),
    }
    return pd.DataFrame(
        {"id": range(400), "fold": np.arange(400) % 5, **features, **labels}
    )


@pytest.fixture(scope="session")
def values(rows: pd.DataFrame) -> np.ndarray:
    return rows[FEATURES].to_numpy()


@pytest.fixture(scope="session")
def examples(spark, rows: pd.DataFrame) -> Callable[[str], Examples]:
    """Return a factory that builds ``Examples`` labeled by ``amount``, ``flag`` or ``grade``."""
    df = spark.createDataFrame(rows).cache()
    return lambda label: build_examples(df, ["id"], label, FEATURES, label != "amount")
