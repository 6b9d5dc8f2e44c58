"""Batch scoring of uploaded wine assays with a previously saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tablelearn.functions.numbers import all_of, is_numeric_text, parse_number
from tablelearn.learners.persistence import load_model, save_model
from tablelearn.operators.groups import Transform
from tablelearn.operators.ordering import unchanged
from tablelearn.plans.queries import model_query
from tablelearn.plans.uploads.ingestion import ingest_files
from tablelearn.plans.wine.grading import GRADIENT, graded_examples
from tablelearn.plans.wine.preparation import LABEL
from tablelearn.session import new_temp_path
from tablelearn.sources.tables import CSV_UPLOADS, WINE_ASSAYS, WINE_MEASUREMENT_COLUMNS


def train_grader(assays: DataFrame, output: str) -> None:
    """Fit untuned gradient boosting and save it to ``model`` with its feature order and classes."""
    save_model(
        assays.sparkSession, GRADIENT.fit(graded_examples(assays)), f"{output}/model"
    )


def grade_wine_files(uploads: DataFrame, output: str, model: str) -> DataFrame:
    """Predict grades for records with eleven numeric measurements and write them to ``accepted``.

    All other records, and files missing a measurement column, go to ``quarantine`` with a reason.
    """
    return _ingest_wine_files(
        uploads, output, load_model(uploads.sparkSession, model).transform
    )


def _ingest_wine_files(
    uploads: DataFrame, output: str, postprocess: Transform
) -> DataFrame:
    reject_reason = when(
        ~all_of(map(is_numeric_text, WINE_MEASUREMENT_COLUMNS)),
        "measurement is no number",
    )

    def parse_records(records_df: DataFrame) -> DataFrame:
        numeric_columns = [
            parse_number(name).alias(name)
            for name in (*WINE_MEASUREMENT_COLUMNS, LABEL)
        ]
        return postprocess(
            records_df.select("upload_id", "record_no", *numeric_columns)
        )

    return ingest_files(
        uploads, "wine", reject_reason, parse_records, output, optional=[LABEL]
    )


def _fallback_unscored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = CSV_UPLOADS.load(spark, data_dir)
    return _ingest_wine_files(uploads, new_temp_path(spark, "wine-files"), unchanged)


@model_query(
    "upload_id bigint, record_no bigint, quality double, proba array<double>, predicted int",
    unscored=_fallback_unscored_rows,
)
def wine_upload_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the assay table, then use it to grade the uploaded assays."""
    output_dir = new_temp_path(spark, "wine-files")
    train_grader(WINE_ASSAYS.load(spark, data_dir), output_dir)
    return grade_wine_files(
        CSV_UPLOADS.load(spark, data_dir), output_dir, f"{output_dir}/model"
    )
