"""Per-model metrics from the prediction logs of binary screening and six-class grading models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get

from tablelearn.functions.numbers import array_argmax, is_finite, is_finite_vector
from tablelearn.metrics import classification, ranking
from tablelearn.operators.frames import distinct_rows
from tablelearn.operators.groups import Groups
from tablelearn.sources.tables import GRADING_SCORES, SCREENING_SCORES

MODEL_KEY = ("model_id",)
GRADES = (3, 4, 5, 6, 7, 8)

# A screening score above this threshold predicts class 1.
DECISION_THRESHOLD = 0.5


def clean_screening_log(log_df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Return deduplicated log entries with a valid label and a finite ``score``.

    ``extra_columns`` may include the derived ``predicted`` column. Redelivered entries are
    identical in every column, so only the selected columns need to be shuffled.
    """
    valid_df = log_df.filter(col("actual").isin(0, 1) & is_finite("score"))
    predictions_df = valid_df.withColumn(
        "predicted", (col("score") > DECISION_THRESHOLD).cast("int")
    )
    return distinct_rows(
        predictions_df.select("score_id", *MODEL_KEY, "actual", *extra_columns)
    )


def clean_grading_log(log_df: DataFrame, extra_column: Column) -> DataFrame:
    """Return deduplicated log entries with a valid grade and six finite probabilities."""
    valid_df = log_df.filter(
        col("actual").isin(*GRADES) & is_finite_vector("proba", len(GRADES))
    )
    return distinct_rows(
        valid_df.select("score_id", *MODEL_KEY, "actual", extra_column)
    )


def screening_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and hard-label ROC-AUC per model."""
    entries_df = clean_screening_log(
        SCREENING_SCORES.load(spark, data_dir), ["predicted"]
    )
    return classification.binary_metrics(entries_df, "actual", "predicted", MODEL_KEY)


def screening_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC over all its scores."""
    log_df = SCREENING_SCORES.load(spark, data_dir)
    entries_df = clean_screening_log(log_df, ["score"])
    return ranking.roc_auc(
        entries_df, col("actual") == 1, "score", Groups.measure(log_df, MODEL_KEY)
    )


def screening_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC to within 0.0012, without sorting its scores."""
    entries_df = clean_screening_log(SCREENING_SCORES.load(spark, data_dir), ["score"])
    return ranking.roc_auc_approx(entries_df, col("actual") == 1, "score", MODEL_KEY)


def grading_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    entries_df = _load_grading_predictions(spark, data_dir)
    return classification.confusion_matrix(entries_df, "actual", "predicted", MODEL_KEY)


def grading_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and grade, plus their averages."""
    entries_df = _load_grading_predictions(spark, data_dir)
    return classification.classification_report(
        entries_df, "actual", "predicted", MODEL_KEY
    )


def grading_ovr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC-AUC per model and grade, plus its averages."""
    log_df = GRADING_SCORES.load(spark, data_dir)
    entries_df = clean_grading_log(log_df, col("proba"))
    return ranking.roc_auc_ovr(
        entries_df, _grade_code(), "proba", GRADES, Groups.measure(log_df, MODEL_KEY)
    )


def grading_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and count the near-zero true-class probabilities clipped."""
    log_df = GRADING_SCORES.load(spark, data_dir)
    p_true = col("p_true")
    return (
        clean_grading_log(log_df, get("proba", _grade_code()).alias("p_true"))
        .groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("n"),
            count_if(p_true < classification.MIN_PROBABILITY).alias("n_clipped"),
            classification.log_loss(p_true).alias("log_loss"),
        )
    )


def _grade_code() -> Column:
    return col("actual") - GRADES[0]


def _load_grading_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predicted = array_argmax("proba") + GRADES[0]
    return clean_grading_log(
        GRADING_SCORES.load(spark, data_dir), predicted.alias("predicted")
    )
