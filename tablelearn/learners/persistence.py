"""Save fitted transformers and models as plain JSON, and load them in a later job."""

import dataclasses
import math
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tablelearn.errors import ModelNotFound
from tablelearn.learners.boosting import (
    AdaptiveBoosting,
    BoostedModel,
    GradientBoosting,
    NewtonBoosting,
    NewtonRegressor,
)
from tablelearn.learners.boosting.steps import Level, Start, Stump, Trees
from tablelearn.learners.cart import ForestModel
from tablelearn.learners.cart.forest import Forest
from tablelearn.learners.logistic import LogisticModel
from tablelearn.learners.prepared import PreparedModel
from tablelearn.learners.scaled import ScaledModel
from tablelearn.operators.encoding import (
    Indicator,
    LabelEncoder,
    MedianImputer,
    OneHotEncoder,
    StandardScaler,
)
from tablelearn.sources import files

MODEL_FILE = "model.json"
FORMAT_VERSION = 1

# Allowlist of the classes that can be instantiated during deserialisation.
TRANSFORMERS = (Indicator, LabelEncoder, MedianImputer, OneHotEncoder, StandardScaler)
MODELS = (BoostedModel, ForestModel, LogisticModel, PreparedModel, ScaledModel)
BOOSTERS = (AdaptiveBoosting, GradientBoosting, NewtonBoosting, NewtonRegressor)
MODEL_COMPONENTS = (Forest, Level, Start, Stump, Trees)
CLASS_REGISTRY = {
    cls.__name__: cls for cls in (*TRANSFORMERS, *MODELS, *BOOSTERS, *MODEL_COMPONENTS)
}


def save_model(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save a model with its parameters and feature order, atomically replacing any existing one."""
    document = {"format_version": FORMAT_VERSION, "model": _encode(model)}
    files.write_json(spark, f"{model_dir}/{MODEL_FILE}", document, indent=None)


def model_exists(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a saved model."""
    return files.exists(spark, f"{model_dir}/{MODEL_FILE}")


def load_model(spark: SparkSession, model_dir: str) -> Any:
    """Load a model from its self-contained JSON file."""
    if not model_exists(spark, model_dir):
        raise ModelNotFound(f"No model has been saved to {model_dir}")
    document = files.read_json(spark, f"{model_dir}/{MODEL_FILE}")
    if document["format_version"] != FORMAT_VERSION:
        raise ValueError(
            f"The model in {model_dir} is not of format version {FORMAT_VERSION}"
        )
    return _decode(document["model"])


def _encode(value: Any) -> Any:
    type_name = type(value).__name__
    if CLASS_REGISTRY.get(type_name) is type(value):
        field_names = getattr(value, "_fields", None) or [
            field.name for field in dataclasses.fields(value)
        ]
        return {
            "kind": type_name,
            **{name: _encode(getattr(value, name)) for name in field_names},
        }
    if isinstance(value, np.ndarray):
        return {
            "kind": "array",
            "dtype": value.dtype.name,
            "values": _encode_infinities(value.tolist()),
        }
    if isinstance(value, dict):
        return {"kind": "mapping", "entries": value}
    if isinstance(value, (list, tuple)):
        return [_encode(item) for item in value]
    if value is None or isinstance(value, (str, int, float)):
        return value
    raise TypeError(f"A {type_name} cannot be saved")


def _encode_infinities(values: Any) -> Any:
    """Encode non-finite values, which JSON does not support, as strings that NumPy can parse."""
    if isinstance(values, list):
        return [_encode_infinities(item) for item in values]
    return values if math.isfinite(values) else str(values)


def _decode(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(_decode(item) for item in value)
    if not isinstance(value, dict):
        return value
    payload = dict(value)
    type_name = payload.pop("kind")
    if type_name == "array":
        return np.array(payload["values"], payload["dtype"])
    if type_name == "mapping":
        return payload["entries"]
    return CLASS_REGISTRY[type_name](
        **{name: _decode(item) for name, item in payload.items()}
    )
