"""Passenger preprocessing: age imputation and one-hot encoding of categorical columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, posexplode

from tablelearn.functions.numbers import is_finite
from tablelearn.learners.examples import feature_vector
from tablelearn.learners.prepared import Preprocessors
from tablelearn.operators.cleaning import select_with_key
from tablelearn.operators.encoding import MedianImputer, OneHotEncoder, StandardScaler
from tablelearn.operators.frames import select_columns
from tablelearn.session import new_temp_path
from tablelearn.sources.sinks import write_parquet
from tablelearn.sources.tables import PASSENGERS

KEY, LABEL = "passenger_id", "survived"
INPUT_COLUMNS = ("pclass", "age", "sex")

# Dropped as the reference category, since the other sex indicators imply it.
REDUNDANT_INDICATORS = ("sex_female",)


class ModelInput(NamedTuple):
    """Rows with a non-null ``pclass``, a column-to-feature-name map and the fitted preprocessors."""

    rows: DataFrame
    features: dict[str, str]
    preparation: Preprocessors


def has_label() -> Column:
    """Return a predicate that is true for passengers with a valid training label (0 or 1)."""
    return coalesce(col(LABEL).isin(0, 1), lit(False))


def filter_valid_pclass(passengers: DataFrame) -> DataFrame:
    """Keep passengers with a non-null ``pclass``, which is required for scoring."""
    return passengers.filter(col("pclass").isNotNull())


def build_model_input(passengers: DataFrame) -> ModelInput:
    """Build the features: ``pclass``, imputed ``age`` and one-hot encoded ``sex``.

    The imputer and encoder are fitted on the whole input table. The ID column is optional.
    """
    selected_df = select_with_key(passengers, KEY, [LABEL, *INPUT_COLUMNS])
    imputer = MedianImputer.fit(selected_df, ["age"])
    encoder = OneHotEncoder.fit(selected_df, ["sex"], REDUNDANT_INDICATORS)
    encoded_df = encoder.transform(imputer.transform(filter_valid_pclass(selected_df)))
    indicators = {
        indicator.column_name: indicator.name for indicator in encoder.indicators
    }
    return ModelInput(
        encoded_df, {"pclass": "pclass", "age": "age", **indicators}, (imputer, encoder)
    )


def encode_passengers(passengers: DataFrame, output: str) -> DataFrame:
    """One-hot encode sex and port, write the wide format to ``wide`` and return the long format."""
    selected_df = select_columns(passengers, [KEY, "pclass", "age", "sex", "embarked"])
    encoder = OneHotEncoder.fit(selected_df, ["sex", "embarked"], REDUNDANT_INDICATORS)
    write_parquet(encoder.transform(selected_df), f"{output}/wide")
    return encoder.transform_long(selected_df.drop("pclass", "age"))


def passenger_age_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's age, imputing missing values with the exact median."""
    ages_df = PASSENGERS.load(spark, data_dir).select(KEY, "age")
    flagged_df = ages_df.withColumn("was_missing", ~is_finite("age"))
    return MedianImputer.fit(ages_df, ["age"]).transform(flagged_df)


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger and sex or port indicator, including zeros."""
    passengers = PASSENGERS.load(spark, data_dir)
    return encode_passengers(passengers, new_temp_path(spark, "encode-passengers"))


def passenger_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and scaled values per passenger and feature, fitting the scaler on labelled rows."""
    encoded_df, features, _ = build_model_input(PASSENGERS.load(spark, data_dir))
    scaler = StandardScaler.fit(encoded_df.filter(has_label()), list(features))
    vector = feature_vector(list(features))
    feature_index = col("feature_no")
    return (
        scaler.transform(encoded_df.withColumn("raw", vector))
        .select("*", posexplode(vector).alias("feature_no", "scaled_value"))
        .select(
            KEY,
            feature_index,
            get(lit(list(features.values())), feature_index).alias("feature"),
            has_label().alias("is_train"),
            get("raw", feature_index).alias("raw_value"),
            "scaled_value",
        )
    )
