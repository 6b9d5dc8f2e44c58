"""Decision tree and random forest learners.

Rows with identical feature vectors are first aggregated into cells of per-class counts, since a
tree cannot distinguish them. Hyperparameter search grows one set of the deepest, least constrained
trees per criterion and leaf size. Other depths, split sizes and pruning levels are derived by
pruning that set, and smaller forests use its first trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, get, lit, when

from tablelearn.errors import NothingToLearn
from tablelearn.learners.arrays import to_matrix
from tablelearn.learners.cart.forest import LEAF, Forest
from tablelearn.learners.cart.levels import grow_forests
from tablelearn.learners.cart.rules import CRITERIA, TreeParams, impurity
from tablelearn.learners.examples import Examples
from tablelearn.learners.models import Learner, Model, build_held_out_batch, score_folds
from tablelearn.operators.splits import SEED, Folds, fold_column
from tablelearn.session import checkpoint

# Node IDs double with each level and must fit in a long.
MAX_TREE_DEPTH = 60


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted tree or forest. Probabilities are leaf class proportions averaged over the trees."""

    forest: Forest
    criterion: str

    def with_outputs(self, df: DataFrame, name: str) -> DataFrame:
        forest = self.forest

        def predict_proba(values: np.ndarray) -> np.ndarray:
            unique_rows, inverse = np.unique(values, axis=0, return_inverse=True)
            return forest.shares[forest.leaves(unique_rows)].mean(axis=0)[
                inverse.ravel()
            ]

        return self._with_numpy(df, name, predict_proba)

    def pruned(self, ccp_alpha: float) -> ForestModel:
        """Prune each tree to the smallest subtree minimising impurity plus ``ccp_alpha`` per leaf."""
        node_map = self.forest.stand_ins(
            self.forest.costs(self.criterion), MAX_TREE_DEPTH, 0, ccp_alpha
        )
        return replace(self, forest=self.forest.cut_back(node_map))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with its row count ``n``, class ``weights`` and ``impurity``."""
        impurities = pa.array(impurity(self.forest.weights.T, self.criterion))
        table = self.forest.to_table().append_column("impurity", impurities)
        table = table.append_column("n", pa.array(self.forest.sizes.astype(np.int64)))
        return spark.createDataFrame(table).withColumns(
            {
                "feature": get(lit(list(self.features)), col("feature")),
                "threshold": when(col("feature") != LEAF, col("threshold")),
            }
        )


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A classification tree that evaluates every midpoint between adjacent values in a node.

    A node is split, even with zero gain, if its depth is less than ``max_depth``, it has at least
    two classes and ``min_samples_split`` rows, and both children get at least ``min_samples_leaf``
    rows.
    """

    criterion: str = "gini"
    max_depth: int = 5
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    ccp_alpha: float = 0.0

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"criterion must be one of {CRITERIA}, not {self.criterion!r}"
            )
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH or self.min_samples_leaf < 1:
            raise ValueError(
                f"max_depth must be 0 to {MAX_TREE_DEPTH}, and min_samples_leaf at least 1"
            )

    @property
    def rules(self) -> TreeParams:
        """The hyperparameters that control tree growth."""
        return TreeParams(
            self.criterion,
            self.max_depth,
            self.min_samples_split,
            self.min_samples_leaf,
        )

    def fit(self, examples: Examples) -> ForestModel:
        """Fit on all rows, then apply cost-complexity pruning."""
        cells_df = checkpoint(_aggregate_cells(examples, None))
        forests_by_fold = grow_forests(
            cells_df, [self.rules], len(examples.features), examples.outputs
        )
        if not forests_by_fold:
            raise NothingToLearn("A tree needs training rows")
        model = ForestModel(
            examples.features, examples.labels, forests_by_fold[0][0], self.criterion
        )
        return model.pruned(self.ccp_alpha)

    @staticmethod
    def held_out(
        candidates: Mapping[int, DecisionTree], examples: Examples, folds: Folds
    ) -> DataFrame:
        """Fit each family of compatible candidates once per fold and score the validation cells."""
        families = _group_compatible_candidates(candidates)
        n_features = len(examples.features)
        n_classes = examples.outputs
        cells_df = checkpoint(_aggregate_cells(examples, folds))
        train_df = checkpoint(_select_training_cells(cells_df, folds, n_classes))
        forests_by_fold = grow_forests(
            train_df, list(map(_merge_tree_params, families)), n_features, n_classes
        )

        def score_fold(
            fold: int, forests: list[Forest], table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            values = to_matrix(table["vector"], n_features)
            counts = to_matrix(table["weights"], n_classes)
            for family, forest in zip(families, forests):
                yield from _score_candidate_group(family, fold, forest, values, counts)

        return score_folds(cells_df, forests_by_fold, score_fold)


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """Trees fitted on bootstrap samples. Each node samples ``floor(sqrt(d))`` non-constant features."""

    n_estimators: int = 100
    seed: int = SEED

    @property
    def rules(self) -> TreeParams:
        return replace(super().rules, n_trees=self.n_estimators, seed=self.seed)


def _aggregate_cells(examples: Examples, folds: Folds | None) -> DataFrame:
    """Group rows by ``fold`` and ``vector``, with per-class counts and the minimum ``draw``."""
    class_counts = [
        count_if(col("code") == class_idx).cast("double")
        for class_idx in range(examples.outputs)
    ]
    return (
        examples.rows.select(
            fold_column(folds).alias("fold"),
            examples.vector.alias("vector"),
            examples.target.alias("code"),
            examples.draw.alias("draw"),
        )
        .groupBy("fold", "vector")
        .agg(array(*class_counts).alias("weights"), F.min("draw").alias("draw"))
    )


def _select_training_cells(
    cells_df: DataFrame, folds: Folds, n_classes: int
) -> DataFrame:
    """Return the aggregated training cells for each fold."""
    weight_sums = [F.sum(col("weights")[class_idx]) for class_idx in range(n_classes)]
    return (
        cells_df.withColumnRenamed("fold", "assigned")
        .withColumn("fold", explode(lit(list(folds.numbers))))
        .filter(folds.trains_on(col("assigned"), col("fold")))
        .groupBy("fold", "vector")
        .agg(array(*weight_sums).alias("weights"), F.min("draw").alias("draw"))
    )


def _group_compatible_candidates(
    candidates: Mapping[int, DecisionTree],
) -> list[dict[int, DecisionTree]]:
    """Group candidates into families whose trees can all be derived by pruning the same forest."""
    families = defaultdict(dict)
    for config_id, candidate in candidates.items():
        families[candidate.criterion, candidate.min_samples_leaf, candidate.rules.seed][
            config_id
        ] = candidate
    return list(families.values())


def _merge_tree_params(family: Mapping[int, DecisionTree]) -> TreeParams:
    candidate_params = [candidate.rules for candidate in family.values()]
    return replace(
        candidate_params[0],
        max_depth=max(params.max_depth for params in candidate_params),
        min_samples_split=min(params.min_samples_split for params in candidate_params),
        n_trees=max(params.n_trees for params in candidate_params),
    )


def _score_candidate_group(
    family: Mapping[int, DecisionTree],
    fold: int,
    forest: Forest,
    values: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield held-out predictions for all candidates from one traversal of the unpruned trees.

    Cells that reach the same leaves are merged, since no candidate can distinguish them.
    """
    leaves, inverse = np.unique(forest.leaves(values), axis=1, return_inverse=True)
    weights = np.column_stack(
        [np.bincount(inverse.ravel(), class_weights) for class_weights in weights.T]
    )
    cell_idx, class_idx = np.nonzero(weights)
    costs = forest.costs(_merge_tree_params(family).criterion)
    tree_counts_by_pruning = defaultdict(dict)
    for config_id, candidate in family.items():
        pruning_params = (
            candidate.max_depth,
            candidate.min_samples_split,
            candidate.ccp_alpha,
        )
        tree_counts_by_pruning[pruning_params][config_id] = np.sum(
            forest.tree[forest.roots] < candidate.rules.n_trees
        )
    for pruning_params, tree_counts in tree_counts_by_pruning.items():
        tree_probs = forest.shares.take(
            forest.stand_ins(costs, *pruning_params), axis=0
        ).take(leaves, axis=0)
        batches = [
            build_held_out_batch(
                config_id,
                fold,
                class_idx,
                weights[cell_idx, class_idx],
                tree_probs[:n_trees].mean(axis=0)[cell_idx],
            )
            for config_id, n_trees in tree_counts.items()
            if n_trees
        ]
        if batches:
            yield from pa.Table.from_batches(batches).combine_chunks().to_batches()
