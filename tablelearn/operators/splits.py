"""Holdout splits and cross-validation folds that do not depend on row order or partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when, xxhash64

from tablelearn.errors import BadSetting
from tablelearn.functions.columns import column
from tablelearn.operators.encoding import count_categories
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.groups import Groups
from tablelearn.operators.ordering import SortOrder, add_row_number

SEED = 42
FOLD_COUNT = 5

Assigned = TypeVar("Assigned", Column, np.ndarray)


@dataclass(frozen=True)
class Folds:
    """Cross-validation scheme for a ``fold`` column: the validation folds and their training sets.

    Each fold trains on all other rows, or only on earlier folds if ``expanding``. Rows
    with a null fold belong to every training set.
    """

    numbers: tuple[int, ...] = tuple(range(FOLD_COUNT))
    expanding: bool = False

    @classmethod
    def over_time(cls, n_folds: int) -> "Folds":
        """Create ``n_folds`` expanding-window folds."""
        if n_folds < 2:
            raise BadSetting(f"The fold count must be at least 2, not {n_folds}")
        return cls(tuple(range(n_folds)), expanding=True)

    @property
    def assigned(self) -> Column:
        """Each row's fold index, with null mapped to -1."""
        return coalesce(col("fold").cast("int"), lit(-1))

    def trains_on(self, row_folds: Assigned, fold: int | Column) -> Assigned:
        """Return a mask of the rows in the training set of ``fold``, given their fold indices."""
        return row_folds < fold if self.expanding else row_folds != fold


def fold_column(folds: Folds | None) -> Column:
    """Return each row's fold index, or a constant 0 when fitting without cross-validation."""
    return lit(0) if folds is None else folds.assigned


def compute_test_sizes(class_sizes: dict[Any, int], test_size: float) -> dict[Any, int]:
    """Return the number of test rows per class, ``ceil(test_size * n)`` in total.

    Training rows are allocated by the largest remainder method, with ties to the earlier class.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not at {test_size}")
    n = sum(class_sizes.values())
    n_train = n - math.ceil(Fraction(str(test_size)) * n)
    train_sizes = {label: size * n_train // n for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: -(class_sizes[label] * n_train % n)
    )
    for label in labels_by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return {label: size - train_sizes[label] for label, size in class_sizes.items()}


def stratified_split(
    df: DataFrame, key: Sequence[str], label: str, test_size: float, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with ``split`` (``train`` or ``test``) at exact class proportions.

    Within each class, the test rows are those with the smallest hash of the seed and their key.
    """
    class_sizes = count_categories(df, label)
    boundaries = {
        value: [n_test]
        for value, n_test in compute_test_sizes(class_sizes, test_size).items()
    }
    key_cols = [column(name) for name in key]
    split_df = _split_classes_by_rank(
        df,
        label,
        [xxhash64(lit(seed), *key_cols), *key_cols],
        class_sizes,
        boundaries,
        "split",
    )
    return split_df.withColumn(
        "split", when(col("split") == 0, "test").otherwise("train")
    )


def assign_stratified_folds(
    df: DataFrame, order: SortOrder, label: str, k: int = FOLD_COUNT
) -> DataFrame:
    """Return the labelled rows with ``fold``; each fold is a contiguous range of every class.

    The ranges are sized as if the rows were sorted by label and assigned to folds round-robin, so
    fold sizes differ by at most one, overall and per class.
    """
    class_sizes = count_categories(df, label)
    boundaries, n_assigned = {}, 0
    for value, size in class_sizes.items():
        fold_sizes = [
            size // k + ((fold - n_assigned) % k < size % k) for fold in range(k)
        ]
        boundaries[value] = list(accumulate(fold_sizes))
        n_assigned += size
    return _split_classes_by_rank(df, label, order, class_sizes, boundaries, "fold")


def assign_time_series_folds(
    df: DataFrame, order: SortOrder, k: int = FOLD_COUNT
) -> DataFrame:
    """Add a 0-based ``row_no`` and each row's validation ``fold`` for expanding-window CV.

    The folds are the last ``k`` blocks of ``n // (k + 1)`` rows. Earlier rows are only used
    for training and have a null fold.
    """
    n = df.count()
    numbered_df = add_row_number(df, Groups((), all_hot=True, n_hot=n), order, "row_no")
    numbered_df = numbered_df.withColumn("row_no", col("row_no") - 1)
    fold_size = n // (k + 1)
    first_fold_start = n - k * fold_size
    fold = when(
        col("row_no") >= first_fold_start,
        expr(f"(row_no - {first_fold_start}) div {max(fold_size, 1)}"),
    )
    return numbered_df.withColumn("fold", fold.cast("int"))


def _split_classes_by_rank(
    df: DataFrame,
    label: str,
    order: SortOrder,
    class_sizes: dict[Any, int],
    boundaries: dict[Any, list[int]],
    output_col: str,
) -> DataFrame:
    """Rank rows within each class and assign buckets 0, 1, ... that end at the boundary ranks.

    The classes are safe to broadcast because ``count_categories`` has checked their cardinality.
    """
    label_type = df.schema[label].dataType.simpleString()
    classes_df = create_local_df(
        df.sparkSession,
        [(value, size, boundaries[value]) for value, size in class_sizes.items()],
        f"_class {label_type}, _size long, _ends array<long>",
    )
    labelled_df = df.withColumn("_class", column(label)).filter(
        col("_class").isNotNull()
    )
    ranked_df = add_row_number(
        labelled_df, Groups.from_sizes(classes_df, ["_class"], "_size"), order, "_rank"
    )
    bucket = F.size(F.filter("_ends", lambda boundary: boundary < col("_rank")))
    return ranked_df.join(broadcast(classes_df), "_class").select(
        *map(column, df.columns), bucket.alias(output_col)
    )
