"""Fit multiple boosters on multiple problems, such as folds or groups, in shared data passes.

Input rows have a ``problem`` ID and ``vector``, ``target`` and ``draw`` columns. Bin thresholds
are computed separately for each problem. The rows stay on the executors; only thresholds,
selected splits and leaf sums are returned to the booster.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tablelearn.learners.blocks import iter_tables_by_key, unpack_blocks
from tablelearn.learners.boosting.binning import Bins, Block, compute_bins_per_problem
from tablelearn.learners.boosting.parcels import RowBatch, pack_row_batches, opened
from tablelearn.learners.boosting.passes import (
    DistributedBlocks,
    FitId,
    ProblemMetadata,
    StepPlanner,
    init_fit_states,
    boost,
)
from tablelearn.learners.boosting.steps import Step
from tablelearn.limits import (
    BLOCK_ROWS,
    SCORE_BYTES,
    TASK_ROWS,
    get_task_count,
    get_task_count_for_rows,
)
from tablelearn.operators.frames import create_local_df
from tablelearn.session import run_concurrently

# Rows per task in a pass, as a multiple of ``TASK_ROWS``. With fewer, task startup cost dominates.
TASK_SHARES = 4

# Maximum concurrent booster batches in a large search. Merging sums and selecting splits uses few
# cores, so the other batch can process its rows on the remaining ones.
LANES = 2


class BinnedBooster(StepPlanner, Protocol):
    """The booster attributes needed to bin and shard the training data."""

    max_bins: int | None
    effort: float


class ShardLayout(NamedTuple):
    """The shard count per problem and the boosters assigned to each ``(task, problem, shard)``."""

    tasks: int
    shards: dict[int, int]
    boosters: dict[tuple[int, int, int], list[int]]


def fit_boosters(
    boosters: Sequence[BinnedBooster], rows: DataFrame, outputs: int
) -> dict[FitId, tuple[Step, ...]]:
    """Fit every booster on every non-empty problem and return the steps of each fit.

    All problems share every pass. The memory available for scores limits how many boosters run at
    once. They run in up to ``LANES`` concurrent batches, and boosters in the same batch share
    passes. The input is read once.
    """
    spark = rows.sparkSession
    parcels = pack_row_batches(rows)
    target_type = np.dtype(
        float if dict(rows.dtypes)["target"] == "double" else np.int32
    )
    problem_stats = (
        parcels.groupBy("problem").agg(F.sum("n"), F.max("largest")).collect()
    )
    if not problem_stats:
        return {}
    n_scores = outputs * sum(n_rows for _, n_rows, _ in problem_stats)
    booster_capacity = max(
        SCORE_BYTES.of(spark) * get_task_count(spark) // (8 * n_scores), 1
    )
    rows_per_wave = TASK_ROWS.of(spark) * spark.sparkContext.defaultParallelism
    steps_by_fit = {}
    for max_bins in {booster.max_bins for booster in boosters}:
        bins = compute_bins_per_problem(
            parcels, max_bins, {problem_id: n for problem_id, n, _ in problem_stats}
        )
        problems = {
            problem_id: ProblemMetadata(n, bins[problem_id], outputs, largest)
            for problem_id, n, largest in sorted(problem_stats)
        }
        booster_group = [
            (idx, booster)
            for idx, booster in enumerate(boosters)
            if booster.max_bins == max_bins
        ]
        n_active = min(booster_capacity, len(booster_group))
        concurrency = max(min(LANES, n_active, n_active * n_scores // rows_per_wave), 1)
        batch_size = min(
            math.ceil(n_active / concurrency), booster_capacity // concurrency
        )
        batches = [
            dict(booster_group[start : start + batch_size])
            for start in range(0, len(booster_group), batch_size)
        ]
        fit = partial(
            _fit_batch, problems=problems, parcels=parcels, target_type=target_type
        )
        for steps in (
            run_concurrently(spark, fit, batches, concurrency)
            if concurrency > 1
            else map(fit, batches)
        ):
            steps_by_fit |= steps
    return steps_by_fit


def plan_shard_layout(
    problems: Mapping[int, ProblemMetadata],
    booster_costs: Mapping[int, float],
    block_rows: int,
    max_tasks: int,
) -> ShardLayout:
    """Split the problems into shards and balance the work across tasks.

    Each problem gets one shard per block of rows, up to its share of the tasks. Spare tasks are
    used to parallelise over boosters, which adds no extra histograms to merge.
    """
    score_counts = {
        problem_id: problem.n_rows * problem.outputs
        for problem_id, problem in problems.items()
    }
    total_scores = sum(score_counts.values())
    n_tasks = min(math.ceil(total_scores * len(booster_costs) / block_rows), max_tasks)
    shards = {}
    assignments = defaultdict(list)
    assigned_load = 0.0
    for problem_id, problem in problems.items():
        task_share = n_tasks * score_counts[problem_id] / total_scores
        shards[problem_id] = math.ceil(
            max(
                min(problem.n_rows / block_rows, task_share),
                task_share / len(booster_costs),
            )
        )
        for shard in range(shards[problem_id]):
            for booster_idx, cost in booster_costs.items():
                load = (
                    task_share / shards[problem_id] * cost / sum(booster_costs.values())
                )
                assignments[int(assigned_load + load / 2), problem_id, shard].append(
                    booster_idx
                )
                assigned_load += load
    return ShardLayout(n_tasks, shards, dict(assignments))


def _compute_tasks_per_pass(
    spark: SparkSession, problems: Mapping[int, ProblemMetadata], boosters: int
) -> int:
    """Use one task per core unless memory requires more, as a fit runs hundreds of short passes."""
    n_rows = sum(problem.n_rows for problem in problems.values())
    score_bytes = (
        8
        * boosters
        * sum(problem.n_rows * problem.outputs for problem in problems.values())
    )
    tasks_for_scores = min(
        math.ceil(score_bytes / SCORE_BYTES.of(spark)), get_task_count(spark)
    )
    return max(get_task_count_for_rows(spark, n_rows / TASK_SHARES), tasks_for_scores)


def _fit_batch(
    boosters: Mapping[int, BinnedBooster],
    problems: Mapping[int, ProblemMetadata],
    parcels: DataFrame,
    target_type: np.dtype,
) -> dict[FitId, tuple[Step, ...]]:
    """Fit a batch of boosters. Rows are binned map-side and shuffled as compact record arrays."""
    spark = parcels.sparkSession
    block_rows = BLOCK_ROWS.of(spark)
    booster_costs = {
        booster_idx: booster.effort for booster_idx, booster in boosters.items()
    }
    max_tasks = _compute_tasks_per_pass(spark, problems, len(boosters))
    layout = plan_shard_layout(problems, booster_costs, block_rows, max_tasks)
    problems_bc = spark.sparkContext.broadcast(problems)
    shard_keys = ["task", "problem", "shard"]

    def bin_and_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for problem_id, parcel in opened(batches):
            yield _partition_by_shard(
                problem_id,
                parcel,
                problems_bc.value[problem_id].bins,
                layout.shards[problem_id],
                target_type,
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (task, problem_id, shard), shard_table in iter_tables_by_key(
            batches, shard_keys, sys.maxsize
        ):
            problem = problems_bc.value[problem_id]
            fit_ids = [
                (problem_id, booster_idx)
                for booster_idx in layout.boosters[task, problem_id, shard]
            ]
            for block in _iter_shard_blocks(
                shard_table, _build_record_dtype(problem.bins, target_type), block_rows
            ):
                keyed_block = (problem_id, shard), (block, fit_ids, problem.outputs)
                yield pa.record_batch({"block": [pickle.dumps(keyed_block)]})

    assignments_df = create_local_df(
        spark, layout.boosters, "task int, problem long, shard long"
    )
    sharded_df = (
        parcels.mapInArrow(bin_and_shard, "problem long, shard long, records binary")
        .join(broadcast(assignments_df), ["problem", "shard"])
        .repartitionById(layout.tasks, "task")
        .sortWithinPartitions(*shard_keys)
    )
    blocks_rdd = unpack_blocks(sharded_df.mapInArrow(pack_blocks, "block binary"))
    fit_states_rdd = blocks_rdd.flatMapValues(
        lambda init_args: init_fit_states(*init_args)
    )
    max_shards = max(layout.shards.values())
    is_single_block = max_shards == 1 and all(
        problem.n_rows <= block_rows for problem in problems.values()
    )
    with DistributedBlocks(
        fit_states_rdd, problems_bc, max_shards, is_single_block
    ) as blocks:
        return boost(boosters, problems, blocks)


def _build_record_dtype(bins: Bins, target_type: np.dtype) -> np.dtype:
    n_features = len(bins.thresholds)
    return np.dtype(
        [
            ("bins", bins.dtype, (n_features,)),
            ("target", target_type),
            ("draw", np.int64),
        ]
    )


def _partition_by_shard(
    problem: int, parcel: RowBatch, bins: Bins, shards: int, target_type: np.dtype
) -> pa.RecordBatch:
    """Bin a row batch and partition it by ``draw % shards``, with one ``records`` blob per shard."""
    records = np.empty(len(parcel["draw"]), _build_record_dtype(bins, target_type))
    records["bins"] = bins.assign(parcel["vector"]).T
    records["target"], records["draw"] = parcel["target"], parcel["draw"]
    row_shards = parcel["draw"] % shards
    shard_ids, shard_sizes = np.unique(row_shards, return_counts=True)
    chunks = np.split(records.take(np.argsort(row_shards)), np.cumsum(shard_sizes)[:-1])
    columns = (
        np.full(len(shard_ids), problem),
        shard_ids,
        [chunk.tobytes() for chunk in chunks],
    )
    return pa.record_batch(list(columns), ["problem", "shard", "records"])


def _iter_shard_blocks(
    shard_table: pa.Table, record_dtype: np.dtype, block_rows: int
) -> Iterator[Block]:
    """Yield a shard's rows in blocks, sorted by ``draw`` so that sums are deterministic."""
    records = np.frombuffer(b"".join(shard_table["records"].to_pylist()), record_dtype)
    order = np.argsort(records["draw"])
    for row_indices in np.array_split(order, max(len(order) // block_rows, 1)):
        block_records = records.take(row_indices)
        yield Block(
            block_records["bins"].T.copy(),
            block_records["target"].copy(),
            block_records["draw"].astype(np.int32),
        )
