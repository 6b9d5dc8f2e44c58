"""Distributed level-wise growth of exact trees, with two Spark jobs per level shared by all trees.

The first job computes statistics per open leaf for each segment of the attribute lists. The second
uses the cumulative statistics of the preceding segments to find the best split in each segment.
Only those statistics and splits are collected to the driver.
"""

import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tablelearn.learners.cart.forest import Forest
from tablelearn.learners.cart.lists import (
    Cells,
    BestSplits,
    Frontier,
    SplitScanner,
    LeafStats,
    build_attribute_lists,
    iter_leaf_entries,
)
from tablelearn.learners.cart.rules import TreeParams
from tablelearn.limits import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    get_task_count,
    get_task_count_for_rows,
)

# Limit on segments times open leaves per level. Trees are grown in batches to stay within it.
TALLIES_AT_ONCE = 4_000_000

# Keyed by fold, then by the index of the trees' parameters in ``variants``.
Frontiers = dict[int, dict[int, Frontier]]


class ListSegment(NamedTuple):
    """The part of a fold's attribute list for one feature that is stored in one partition."""

    fold: int
    feature: int
    partition: int


class FrontierStats(NamedTuple):
    """Totals and allowed features of the open leaves, plus cumulative stats before each segment."""

    totals: np.ndarray
    allowed: np.ndarray
    before: dict[ListSegment, LeafStats]


def grow_forests(
    cells_df: DataFrame, variants: Sequence[TreeParams], n_features: int, n_classes: int
) -> dict[int, list[Forest]]:
    """Grow one forest per fold and parameter variant.

    ``cells_df`` must have ``fold``, ``vector``, class ``weights`` and ``draw`` columns.
    """
    spark = cells_df.sparkSession
    fold_sizes = dict(cells_df.groupBy("fold").agg(count("*")).collect())
    if not fold_sizes:
        return {}
    trees = sorted(
        (tree, variant_idx)
        for variant_idx, params in enumerate(variants)
        for tree in range(params.n_trees)
    )
    n_entries = sum(fold_sizes.values()) * n_features
    max_tasks = min(
        math.ceil(n_entries * len(trees) / BLOCK_ROWS.of(spark)), get_task_count(spark)
    )
    # Every segment returns stats for all open leaves, so split short lists only to fill the cores.
    n_tasks = min(max_tasks, get_task_count_for_rows(spark, n_entries))
    max_open_leaves = min(
        2 ** max(max(params.max_depth for params in variants) - 1, 0),
        max(fold_sizes.values()),
    )
    batch_size = max(
        TALLIES_AT_ONCE // ((n_tasks + len(fold_sizes) * n_features) * max_open_leaves),
        1,
    )

    lists = build_attribute_lists(cells_df, n_tasks, n_features, n_classes)
    lists.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    partial_forests = defaultdict(list)
    try:
        for start in range(0, len(trees), batch_size):
            trees_by_variant = defaultdict(list)
            for tree, variant_idx in trees[start : start + batch_size]:
                trees_by_variant[variant_idx].append(tree)
            roots = {
                variant_idx: _init_frontier(variants[variant_idx], tree_ids, n_classes)
                for variant_idx, tree_ids in trees_by_variant.items()
            }
            frontiers = {fold: dict(roots) for fold in fold_sizes}
            _grow_frontiers(lists, frontiers, n_features, BROADCAST_ROWS.of(spark))
            for fold, fold_frontiers in frontiers.items():
                for variant_idx, frontier in fold_frontiers.items():
                    partial_forests[fold, variant_idx].append(frontier.forest)
    finally:
        lists.unpersist()
    return {
        fold: [
            Forest.join(partial_forests[fold, variant_idx])
            for variant_idx in range(len(variants))
        ]
        for fold in fold_sizes
    }


def _init_frontier(
    params: TreeParams, tree_ids: Sequence[int], n_classes: int
) -> Frontier:
    return Frontier(
        params, Forest.of_roots(np.array(tree_ids), n_classes), np.arange(len(tree_ids))
    )


def _grow_frontiers(
    lists: RDD, frontiers: Frontiers, n_features: int, max_nodes: int
) -> None:
    """Update ``frontiers`` in place, one level at a time, until no open leaves remain."""
    while any(
        len(frontier.open_leaves)
        for fold_frontiers in frontiers.values()
        for frontier in fold_frontiers.values()
    ):
        segment_stats = _over_stretches(lists, _compute_segment_stats, frontiers)
        plans = {
            fold: {
                variant_idx: (
                    frontier,
                    _compute_frontier_stats(
                        frontier, fold, variant_idx, segment_stats, n_features
                    ),
                )
                for variant_idx, frontier in fold_frontiers.items()
            }
            for fold, fold_frontiers in frontiers.items()
        }
        segment_splits = _over_stretches(lists, _find_best_splits, plans)
        for fold, fold_plans in plans.items():
            for variant_idx, (frontier, frontier_stats) in fold_plans.items():
                best_splits = BestSplits.empty(frontier_stats.totals)
                for segment, splits_by_variant in segment_splits:
                    if segment.fold == fold:
                        best_splits.improve(*splits_by_variant[variant_idx])
                frontiers[fold][variant_idx] = _split_frontier(
                    frontier, frontier_stats.totals, best_splits
                )
                if len(frontiers[fold][variant_idx].forest.tree) > max_nodes:
                    raise ValueError(
                        f"The trees have over {max_nodes} nodes; lower max_depth"
                    )


def _over_stretches(
    lists: RDD,
    work: Callable[[ListSegment, Iterator[Cells], Any], Any],
    by_fold: Mapping[int, Any],
) -> list[tuple[ListSegment, Any]]:
    """Apply ``work`` to each segment and its ``by_fold`` value, collecting results in list order.

    Spark does not compress task results. These are mostly small counts and repeated feature values
    stored as doubles, so they are compressed before being sent to the driver.
    """
    broadcasts = {
        fold: lists.context.broadcast(value) for fold, value in by_fold.items()
    }

    def process_partition(
        partition: int, blocks: Iterator[tuple]
    ) -> Iterator[tuple[ListSegment, bytes]]:
        for (fold, feature), segment_blocks in groupby(blocks, itemgetter(0)):
            segment = ListSegment(fold, feature, partition)
            result = work(
                segment, map(itemgetter(1), segment_blocks), broadcasts[fold].value
            )
            yield segment, zlib.compress(pickle.dumps(result), zlib.Z_BEST_SPEED)

    compressed_results = lists.mapPartitionsWithIndex(process_partition).collect()
    for broadcast in broadcasts.values():
        broadcast.destroy()
    return [
        (segment, pickle.loads(zlib.decompress(payload)))
        for segment, payload in compressed_results
    ]


def _compute_segment_stats(
    stretch: ListSegment, blocks: Iterator[Cells], frontiers: Mapping[int, Frontier]
) -> dict[int, LeafStats]:
    stats_by_variant = {
        variant_idx: LeafStats.empty(frontier)
        for variant_idx, frontier in frontiers.items()
    }
    for variant_idx, entries in iter_leaf_entries(blocks, stretch.feature, frontiers):
        stats_by_variant[variant_idx].add(entries)
    return stats_by_variant


def _compute_frontier_stats(
    frontier: Frontier, fold: int, at: int, segment_stats: Sequence, n_features: int
) -> FrontierStats:
    feature_totals = [LeafStats.empty(frontier)] * n_features
    prefix_stats = {}
    for segment, stats_by_variant in segment_stats:
        if segment.fold == fold:
            prefix_stats[segment] = feature_totals[segment.feature]
            feature_totals[segment.feature] = feature_totals[segment.feature].plus(
                stats_by_variant[at]
            )
    params, forest, leaves = frontier
    is_splittable = np.column_stack(
        [stats.lowest < stats.highest for stats in feature_totals]
    )
    is_splittable &= params.may_split(
        feature_totals[0].weights.T, forest.depth[leaves]
    )[:, None]
    allowed = params.allowed_features(
        forest.tree[leaves], forest.node_id[leaves], is_splittable
    )
    return FrontierStats(feature_totals[0].weights, allowed, prefix_stats)


def _find_best_splits(
    stretch: ListSegment,
    blocks: Iterator[Cells],
    plans: Mapping[int, tuple[Frontier, FrontierStats]],
) -> dict[int, tuple[np.ndarray, BestSplits]]:
    frontiers, leaf_masks, scanners = {}, {}, {}
    for variant_idx, (frontier, frontier_stats) in plans.items():
        frontiers[variant_idx], leaf_masks[variant_idx] = (
            frontier,
            frontier_stats.allowed[:, stretch.feature],
        )
        scanners[variant_idx] = SplitScanner(
            frontier.rules,
            stretch.feature,
            frontier_stats.before[stretch],
            frontier_stats.totals,
        )
    for variant_idx, entries in iter_leaf_entries(
        blocks, stretch.feature, frontiers, leaf_masks
    ):
        scanners[variant_idx].add(entries)
    return {
        variant_idx: scanner.best.found() for variant_idx, scanner in scanners.items()
    }


def _split_frontier(
    frontier: Frontier, totals: np.ndarray, best_splits: BestSplits
) -> Frontier:
    params, forest, leaves = frontier
    has_split = np.isfinite(best_splits.scores)
    expanded = forest.with_weights(leaves, totals.T).with_splits(
        leaves[has_split],
        best_splits.features[has_split],
        best_splits.thresholds[has_split],
        best_splits.lefts.T[has_split],
    )
    children = np.arange(len(forest.tree), len(expanded.tree))
    is_open = params.may_split(expanded.weights[children], expanded.depth[children])
    return Frontier(params, expanded, children[is_open])
