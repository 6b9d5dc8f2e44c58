"""Classification metrics for predicted labels and probabilities.

The classes are all values that occur as a true or predicted label. Precision, recall and F1 are 0
when their denominator is zero. ``weight`` names a column of frequency weights, so the metrics can
also be computed from pre-aggregated counts.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tablelearn.functions.numbers import safe_divide

CLASS_METRICS = ("precision", "recall", "f1")
BINARY_COUNTS = ("tp", "fp", "fn", "tn")

# Probabilities are clipped to this minimum so that a confident wrong prediction has a finite loss.
MIN_PROBABILITY = 1e-16


def row_count(weight: str | None, condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted row count, optionally filtered by ``condition``."""
    row_weight = lit(1) if weight is None else col(weight)
    return coalesce(
        F.sum(row_weight if condition is None else when(condition, row_weight)), lit(0)
    )


def accuracy(label: str, prediction: str, weight: str | None = None) -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return try_divide(
        row_count(weight, col(label) == col(prediction)), row_count(weight)
    )


def log_loss(p_true: Column) -> Column:
    """Return an aggregate for the mean negative log-probability of the true class."""
    return avg(-log(greatest(p_true, lit(MIN_PROBABILITY))))


def binary_counts(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    positive: Any = 1,
    weight: str | None = None,
) -> DataFrame:
    """Count true positives, false positives, false negatives and true negatives per group."""
    actual = col(label) == positive
    predicted = col(prediction) == positive
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return df.groupBy(*by).agg(
        *[
            row_count(weight, cond).alias(name)
            for name, cond in zip(BINARY_COUNTS, conditions)
        ]
    )


def binary_metric_columns() -> dict[str, Column]:
    """Return the metric expressions derived from the ``BINARY_COUNTS`` columns.

    ``label_auc`` is the ROC-AUC of the hard labels, which equals the mean recall of the two classes.
    """
    tp, fp, fn, tn = map(col, BINARY_COUNTS)
    return {
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "label_auc": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
    }


def binary_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    positive: Any = 1,
    weight: str | None = None,
) -> DataFrame:
    """Return ``binary_counts`` with the metrics from ``binary_metric_columns`` added."""
    return binary_counts(df, label, prediction, by, positive, weight).withColumns(
        binary_metric_columns()
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` of every (``actual``, ``predicted``) pair per group, including zeros."""
    cell_key = struct("actual", "predicted")
    matrices = (
        _count_confusion_cells(df, label, prediction, by, weight)
        .groupBy(*by)
        .agg(
            array_union(collect_set("actual"), collect_set("predicted")).alias(
                "classes"
            ),
            map_from_entries(collect_list(struct(cell_key, "n"))).alias("counts"),
        )
    )
    n = coalesce(try_element_at("counts", cell_key), lit(0))
    return (
        matrices.withColumn("actual", explode("classes"))
        .withColumn("predicted", explode("classes"))
        .select(*by, "actual", "predicted", n.alias("n"))
    )


def classification_report(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    class_names: Mapping[Any, str] | None = None,
) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus three summary rows.

    The ``macro`` row holds the unweighted means over the classes and the ``weighted`` row the
    support-weighted means. The ``accuracy`` row repeats overall accuracy in all three metric columns.
    """
    per_class = _aggregate_per_class(
        _count_confusion_cells(df, label, prediction, by, weight), by
    )
    class_name = col("class").cast("string")
    for value, display_name in (class_names or {}).items():
        class_name = when(col("class") == value, display_name).otherwise(class_name)
    total_support = F.sum("support")

    def build_row(item: Column, metrics: Sequence[Column], support: Column) -> Column:
        fields = [metric.alias(name) for name, metric in zip(CLASS_METRICS, metrics)]
        return struct(item.alias("item"), *fields, support.alias("support"))

    metrics = [col(name) for name in CLASS_METRICS]
    summary_rows = array(
        build_row(
            lit("accuracy"),
            [F.sum("correct") / total_support] * len(metrics),
            total_support,
        ),
        build_row(lit("macro"), [avg(metric) for metric in metrics], total_support),
        build_row(
            lit("weighted"),
            [F.sum(m * col("support")) / total_support for m in metrics],
            total_support,
        ),
    )
    class_rows = sort_array(
        collect_list(build_row(class_name, metrics, col("support")))
    )
    report_rows = concat(class_rows, summary_rows)
    return (
        per_class.groupBy(*by)
        .agg(report_rows.alias("lines"))
        .select(*by, inline("lines"))
    )


def _count_confusion_cells(
    df: DataFrame, label: str, prediction: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    cell_keys = (col(label).alias("actual"), col(prediction).alias("predicted"))
    non_null_df = df.filter(col(label).isNotNull() & col(prediction).isNotNull())
    return non_null_df.groupBy(*by, *cell_keys).agg(row_count(weight).alias("n"))


def _aggregate_per_class(cell_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    is_actual, is_predicted = (
        col("class") == col(name) for name in ("actual", "predicted")
    )
    n_correct, support, n_predicted = map(col, ("correct", "support", "claimed"))
    return (
        cell_counts.withColumn(
            "class", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy(*by, "class")
        .agg(
            row_count("n", is_actual & is_predicted).alias("correct"),
            row_count("n", is_actual).alias("support"),
            row_count("n", is_predicted).alias("claimed"),
        )
        .withColumns(
            {
                "precision": safe_divide(n_correct, n_predicted),
                "recall": safe_divide(n_correct, support),
                "f1": safe_divide(2 * n_correct, support + n_predicted),
            }
        )
    )
