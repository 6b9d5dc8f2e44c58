"""Batch scoring of raw passenger records with a previously saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablelearn.errors import NothingToLearn
from tablelearn.learners.persistence import load_model
from tablelearn.operators.encoding import MedianImputer
from tablelearn.operators.frames import require_columns
from tablelearn.plans.passenger.preparation import INPUT_COLUMNS, filter_valid_pclass
from tablelearn.plans.passenger.survival import (
    TREE_PARAMS_SCHEMA,
    train_survival_tree,
    with_predictions,
)
from tablelearn.plans.queries import model_query
from tablelearn.plans.uploads.ingestion import passenger_csv_ingest
from tablelearn.session import new_temp_path
from tablelearn.sources.sinks import write_parquet
from tablelearn.sources.tables import PASSENGERS


def score_passengers(passengers: DataFrame, output: str, model: str) -> DataFrame:
    """Write ``predictions`` for passengers with a ``pclass``, using only the saved model artifacts.

    Missing ages are imputed with the training median. Values of ``sex`` not seen in training
    are encoded as all zeros.
    """
    require_columns(passengers, INPUT_COLUMNS, "Scoring passengers")
    scored_df = load_model(passengers.sparkSession, model).transform(
        filter_valid_pclass(passengers)
    )
    return write_parquet(with_predictions(scored_df), f"{output}/predictions")


def _fallback_imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    imputer = MedianImputer.fit(passenger_csv_ingest(spark, data_dir), ["age"])
    imputed_df = imputer.transform(
        filter_valid_pclass(PASSENGERS.load(spark, data_dir))
    )
    return imputed_df.withColumn("n_train", lit(0))


@model_query(
    "passenger_id bigint, survived int, age double, p_survived double, predicted int, "
    f"n_train bigint, {TREE_PARAMS_SCHEMA}, cv_auc double",
    unscored=_fallback_imputed_rows,
)
def passenger_upload_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a tree on the uploaded passenger files, then score the passenger table."""
    output_dir = new_temp_path(spark, "upload-model")
    search = train_survival_tree(passenger_csv_ingest(spark, data_dir), output_dir)
    if not search.n_rows:
        raise NothingToLearn(
            "The uploaded lists hold no passenger with a class and an outcome"
        )
    scored_df = score_passengers(
        PASSENGERS.load(spark, data_dir), output_dir, f"{output_dir}/model"
    )
    return scored_df.withColumns(
        {"n_train": lit(search.n_rows), **search.best_columns()}
    )
