"""ROC-AUC: the fraction of (positive, negative) pairs that a score ranks correctly.

Ties count as one half, and the result is null if either class is absent. Pairs are never
materialised: the number of positives at each score is multiplied by the cumulative count of
negatives below it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tablelearn.functions.columns import ColumnLike, column
from tablelearn.metrics.classification import row_count
from tablelearn.operators.groups import GroupSpec, Groups
from tablelearn.operators.ordering import add_running_totals
from tablelearn.operators.quantiles import SKETCH_ACCURACY


def roc_auc(
    df: DataFrame,
    is_positive: Column,
    score: ColumnLike,
    by: GroupSpec = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``roc_auc`` per group."""
    groups = Groups.measure(df, by)
    score_counts = df.groupBy(*groups.keys, column(score).alias("_score")).agg(
        row_count(weight, is_positive).alias("_positives"),
        row_count(weight, ~is_positive).alias("_negatives"),
    )
    negatives_below = col("_negatives_so_far") - col("_negatives") / 2
    n_positive = row_count("_positives")
    n_negative = row_count("_negatives")
    n_pairs = n_positive.cast("double") * n_negative
    return (
        add_running_totals(
            score_counts, groups, ["_score"], {"_negatives_so_far": "_negatives"}
        )
        .groupBy(*groups.keys)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(F.sum(col("_positives") * negatives_below), n_pairs).alias(
                "roc_auc"
            ),
        )
    )


def roc_auc_ovr(
    df: DataFrame,
    label_index: ColumnLike,
    proba: str,
    classes: Sequence,
    by: GroupSpec = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``support`` and the exact one-vs-rest ``roc_auc``, with one ``item`` row per class.

    ``label_index`` is the index of the true class in ``classes`` and ``proba``. The ``macro`` and
    ``weighted`` rows hold the unweighted and support-weighted means of the non-null values.
    """
    groups = Groups.measure(df, by)
    scores = df.select("*", posexplode(proba).alias("_class", "_proba"))
    per_class = roc_auc(
        scores,
        col("_class") == column(label_index),
        "_proba",
        groups.subdivided("_class"),
        weight,
    )

    def build_row(item: Column, support: Column, auc: Column) -> Column:
        return struct(
            item.alias("item"), support.alias("support"), auc.alias("roc_auc")
        )

    support = col("n_positive")
    auc = col("roc_auc")
    class_name = get(lit([str(value) for value in classes]), col("_class"))
    weighted_auc = try_divide(
        F.sum(auc * support), F.sum(when(auc.isNotNull(), support))
    )
    summary_rows = array(
        build_row(lit("macro"), F.sum(support), avg(auc)),
        build_row(lit("weighted"), F.sum(support), weighted_auc),
    )
    report_rows = concat(
        collect_list(build_row(class_name, support, auc)), summary_rows
    )
    reports = per_class.groupBy(*groups.keys).agg(report_rows.alias("lines"))
    return reports.select(*groups.keys, inline("lines"))


def roc_auc_approx(
    df: DataFrame,
    is_positive: Column,
    score: str,
    by: Sequence[str] = (),
    n_quantiles: int = 1000,
) -> DataFrame:
    """Approximate ``roc_auc`` in a single aggregation, without sorting the input.

    The error is at most ``1 / n_quantiles + 2 / SKETCH_ACCURACY``. Each class's scores are
    summarised by evenly spaced quantiles from a sketch, which shifts its CDF by at most half a
    quantile step plus the sketch error. The ROC-AUC error is bounded by the sum of the two shifts,
    regardless of the score distribution or ties.
    """
    percentages = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )

    def approx_quantiles(in_class: Column) -> Column:
        return percentile_approx(
            when(in_class, col(score)), percentages, SKETCH_ACCURACY
        )

    def count_greater_pairs(left: str, right: str) -> Column:
        """Count the pairs whose ``left`` value is strictly greater, using the rank sum."""
        merged = sort_array(concat(_tag_values(left, 0), _tag_values(right, 1)))
        ranks = transform(
            merged, lambda entry, rank: (1 - entry["side"]) * rank.cast("long")
        )
        rank_sum = aggregate(ranks, lit(0).cast("long"), lambda acc, rank: acc + rank)
        return rank_sum - n_quantiles * (n_quantiles - 1) // 2

    sketches = df.groupBy(*by).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        approx_quantiles(is_positive).alias("positives"),
        approx_quantiles(~is_positive).alias("negatives"),
    )
    net_concordant = count_greater_pairs(
        "positives", "negatives"
    ) - count_greater_pairs("negatives", "positives")
    auc = 0.5 + net_concordant / (2 * n_quantiles * n_quantiles)
    return sketches.select(*by, "n_positive", "n_negative", auc.alias("roc_auc"))


def _tag_values(values: str, side: int) -> Column:
    return transform(
        values, lambda v: struct(v.alias("value"), lit(side).alias("side"))
    )
