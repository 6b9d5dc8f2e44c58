"""Sort-based stump search for features with more distinct values than the histogram bin limit."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, posexplode, try_divide

from tablelearn.learners.arrays import midpoints
from tablelearn.learners.cart.rules import TIE_TOLERANCE
from tablelearn.operators.ordering import add_running_totals
from tablelearn.session import checkpoint


def find_best_stump_split(
    df: DataFrame, n_classes: int
) -> tuple[int, float, np.ndarray, np.ndarray] | None:
    """Return the feature, threshold and left/right class weights that minimise Gini impurity.

    ``df`` must have ``vector`` and class ``weights`` columns. Candidate thresholds are midpoints
    between adjacent values, found with a distributed sort. Ties are broken by lowest feature
    index, then lowest threshold. Returns ``None`` if there is no valid split.
    """
    weight_aggs = {
        f"weight_{class_idx}": F.sum(col("weights")[class_idx])
        for class_idx in range(n_classes)
    }
    running_total_cols = {
        f"left_{class_idx}": name for class_idx, name in enumerate(weight_aggs)
    }
    value_weights_df = checkpoint(
        df.select("weights", posexplode("vector").alias("feature", "value"))
        .groupBy("feature", "value")
        .agg(*(agg_expr.alias(name) for name, agg_expr in weight_aggs.items()))
    )
    feature_stats_df = value_weights_df.groupBy("feature").agg(
        array(*map(F.sum, weight_aggs)).alias("whole"), F.max("value").alias("largest")
    )
    left = [col(name) for name in running_total_cols]
    right = [col("whole")[class_idx] - weight for class_idx, weight in enumerate(left)]
    score = try_divide(_weighted_gini(left) + _weighted_gini(right), sum(left + right))
    scored_df = checkpoint(
        add_running_totals(value_weights_df, ["feature"], ["value"], running_total_cols)
        .join(broadcast(feature_stats_df), "feature")
        .filter(col("value") < col("largest"))
        .select("feature", "value", array(left), array(right), score.alias("score"))
    )
    (min_score,) = scored_df.agg(F.min("score")).first()
    if min_score is None:
        return None
    best_splits_df = scored_df.filter(col("score") <= min_score + TIE_TOLERANCE)
    feature, lower_value, *child_weights, _ = best_splits_df.orderBy(
        "feature", "value"
    ).first()
    higher_values_df = value_weights_df.filter(
        (col("feature") == feature) & (col("value") > lower_value)
    )
    (upper_value,) = higher_values_df.agg(F.min("value")).first()
    return (
        feature,
        float(midpoints(lower_value, upper_value)),
        *map(np.array, child_weights),
    )


def _weighted_gini(weights: list[Column]) -> Column:
    return sum(weights) - try_divide(
        sum(weight * weight for weight in weights), sum(weights)
    )
