"""Streaming jobs for classifiers: monitoring prediction logs and scoring files as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, size, trim
from pyspark.sql.streaming import StreamingQuery

from tablelearn.functions.numbers import all_of, is_numeric_text
from tablelearn.learners.persistence import load_model, save_model
from tablelearn.metrics.classification import (
    BINARY_COUNTS,
    binary_counts,
    binary_metric_columns,
)
from tablelearn.plans.biopsy.diagnosis import (
    SCORE_SCHEMA,
    predict_diagnosis,
    fit_diagnosis_model,
)
from tablelearn.plans.monitoring.logs import clean_screening_log
from tablelearn.plans.queries import model_query
from tablelearn.session import new_temp_path
from tablelearn.sources import documents
from tablelearn.sources.batch_table import BatchTable
from tablelearn.sources.tables import (
    BIOPSIES,
    BIOPSY_SCORE_COLUMNS,
    CSV_UPLOADS,
    SCREENING_SCORES,
)
from tablelearn.streaming.running import maintain, replay, start

MODEL_DAY_KEYS = ("model_id", "day")
FILE_SCORES_SCHEMA = f"upload_id bigint, sample_code string, {SCORE_SCHEMA}, p_malignant double, predicted int"


class DailyConfusion:
    """Maintains daily confusion matrix counts for each screening model."""

    def __init__(self, spark: SparkSession, base_dir: str, period: str = "week"):
        entry_schema = (
            "score_id bigint, model_id bigint, day date, actual int, predicted int"
        )
        counts_schema = (
            "model_id bigint, day date, tp bigint, fp bigint, fn bigint, tn bigint"
        )
        self._seen = BatchTable(
            spark, f"{base_dir}/entries", entry_schema, (), "day", period
        )
        self._counts = BatchTable(
            spark, f"{base_dir}/counts", counts_schema, MODEL_DAY_KEYS, "day", period
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch against earlier entries and merge its counts by event date."""
        dated_df = batch_df.withColumn("day", col("scored_at").cast("date"))
        new_df = self._seen.insert_new(
            batch_id, clean_screening_log(dated_df, ["day", "predicted"])
        )
        counts_df = binary_counts(new_df, "actual", "predicted", MODEL_DAY_KEYS)
        self._counts.merge(
            batch_id, counts_df, {name: F.sum(name) for name in BINARY_COUNTS}
        )

    def result(self) -> DataFrame:
        """Return the current counts with accuracy and F1."""
        metrics_df = self._counts.read().withColumns(binary_metric_columns())
        return metrics_df.select(*MODEL_DAY_KEYS, *BINARY_COUNTS, "accuracy", "f1")


def score_biopsy_files(
    uploads: DataFrame, output_dir: str, model: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a streaming query that scores each complete uploaded record with a saved model.

    Predictions are appended to ``scores`` by Spark's file sink, which writes batches exactly once.
    """
    required_cols = ["sample_code", *BIOPSY_SCORE_COLUMNS]
    files_df = documents.with_header(uploads.filter(col("dataset") == "biopsy"))
    valid_files_df = files_df.filter(
        size(documents.missing_columns(lit(required_cols))) == 0
    )
    records_df = (
        documents.explode_records(valid_files_df, required_cols)
        .filter(~col("is_ragged") & all_of(map(is_numeric_text, BIOPSY_SCORE_COLUMNS)))
        .select(
            "upload_id",
            nullif(trim("sample_code"), lit("")).alias("sample_code"),
            *[col(name).try_cast("double") for name in BIOPSY_SCORE_COLUMNS],
        )
    )
    scored_df = predict_diagnosis(load_model(uploads.sparkSession, model), records_df)
    writer = scored_df.select(
        *records_df.columns, "p_malignant", "predicted"
    ).writeStream
    return start(
        writer.format("parquet").option("path", f"{output_dir}/scores"),
        output_dir,
        every,
    )


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full screening log as a stream and return the daily confusion counts."""
    temp_dir = new_temp_path(spark, "stream")
    daily_confusion = DailyConfusion(spark, temp_dir)
    sources = {"scored_at": SCREENING_SCORES.load(spark, data_dir)}
    replay(sources, lambda log_df: maintain(log_df, daily_confusion, temp_dir))
    return daily_confusion.result()


@model_query(FILE_SCORES_SCHEMA)
def stream_biopsy_file_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lab uploads as a stream and return the saved diagnosis model's predictions."""
    temp_dir = new_temp_path(spark, "stream")
    save_model(
        spark, fit_diagnosis_model(BIOPSIES.load(spark, data_dir)), f"{temp_dir}/model"
    )
    sources = {"uploaded_at": CSV_UPLOADS.load(spark, data_dir)}
    replay(
        sources,
        lambda uploads: score_biopsy_files(uploads, temp_dir, f"{temp_dir}/model"),
    )
    return spark.read.schema(FILE_SCORES_SCHEMA).parquet(f"{temp_dir}/scores")
