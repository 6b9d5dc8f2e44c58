"""Run boosters over blocks of rows, either distributed across the cluster or local to one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from tablelearn.learners.blocks import add_parts
from tablelearn.learners.boosting.binning import Bins, Block
from tablelearn.learners.boosting.bundles import build_feature_bundle
from tablelearn.learners.boosting.probes import Probe, FitState, strip_probe_for_tasks
from tablelearn.learners.boosting.steps import Step, Trees

# Checkpoint the scores at this interval to limit recomputation after an executor is lost.
CHECKPOINT_ROUNDS = 20

# Re-caching a regression's blocks costs more than reapplying a shallow step in each pass of the
# next round, so caching is deferred until the next step for steps with up to this many leaves.
WAITING_LEAVES = 8

# Entries (rows x outputs) that a task processes at a time, sized so its arrays fit in CPU cache.
PIECE_ENTRIES = 40_000

StepPlan = Generator[Probe, Any, Step | None]

# A fit is identified by (problem ID, booster index).
FitId = tuple[int, int]
FitStates = dict[FitId, FitState]


class ProblemMetadata(NamedTuple):
    """Training set metadata that is available to a booster before any probe runs."""

    n_rows: int
    bins: Bins
    outputs: int
    largest_target: float


class StepPlanner(Protocol):
    """The step-planning interface of a booster."""

    n_estimators: int

    def recall(self, history: Sequence[Step]) -> Sequence[Step]:
        """Return the previous steps that ``plan_step`` needs."""

    def plan_step(self, problem: ProblemMetadata, history: Sequence[Step]) -> StepPlan:
        """Yield probes, receive their results, and return the next step or None to stop."""


# A booster and the previous steps it needs to plan the next one.
StepRequest = tuple[StepPlanner, Sequence[Step]]


class DistributedBlocks:
    """Blocks and their running scores in a cached RDD. Each Spark job processes all fits.

    Elements are ``((problem, shard), fits)``, and those of the same shard are contiguous.
    Each probe needs its own job to aggregate sums across tasks. If every problem fits in
    ``one_block``, no cross-task aggregation is needed and a single job runs the whole round.
    """

    def __init__(self, pieces: RDD, problems: Broadcast, shards: int, one_block: bool):
        self._problems = problems
        self._shards = shards
        self._one_block = one_block
        self._rounds = 0
        self._replaced: list[RDD] = []
        self._pieces = self._stored = pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def __enter__(self) -> DistributedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._replaced.append(self._stored)
        self._release()

    def next_steps(self, requests: Mapping[FitId, StepRequest]) -> dict[FitId, Step]:
        """Compute the next step of each fit, omitting fits that stop."""
        if self._one_block:
            compute_steps = partial(
                _compute_steps_by_shard, _serialize_per_fit(requests), self._problems
            )
            steps = self._pieces.mapPartitions(compute_steps).collectAsMap()
        else:
            steps = _run_step_plans(requests, self._problems.value, self._answer)
        self._release()
        return steps

    def advance(self, steps: Mapping[FitId, Step]) -> None:
        """Apply a step to each active fit. This is evaluated lazily, as part of the next job."""
        defer_persist = self._pieces is self._stored and all(
            map(_can_defer_step, steps.values())
        )
        self._pieces = self._pieces.mapPartitions(
            partial(_apply_steps, _serialize_per_fit(steps))
        )
        self._rounds += 1
        should_checkpoint = self._rounds % CHECKPOINT_ROUNDS == 0
        if should_checkpoint or not defer_persist:
            self._replaced.append(self._stored)
            self._stored = self._pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if should_checkpoint:
            self._pieces.checkpoint()

    def _answer(self, probes: Mapping[FitId, Probe]) -> dict[FitId, Any]:
        task_probes = _serialize_per_fit(
            {fit: strip_probe_for_tasks(probe) for fit, probe in probes.items()}
        )
        partial_sums = self._pieces.mapPartitions(partial(_sum_by_shard, task_probes))
        n_bytes = 8 * sum(probe.size for probe in probes.values())
        results = add_parts(
            partial_sums,
            self._shards,
            n_bytes,
            partial(_finalize_probe, _serialize_per_fit(probes)),
        )
        self._release()
        return results

    def _release(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()


class LocalBlocks:
    """Blocks and their running scores, held in memory by the current task."""

    def __init__(
        self, pieces: list[FitStates], problems: Mapping[int, ProblemMetadata]
    ):
        self._pieces, self._problems = pieces, problems

    def next_steps(self, requests: Mapping[FitId, StepRequest]) -> dict[FitId, Step]:
        """Compute the next step of each fit, omitting fits that stop."""
        return _run_step_plans(requests, self._problems, self._answer)

    def advance(self, steps: Mapping[FitId, Step]) -> None:
        """Apply a step to each active fit."""
        self._pieces = [
            {fit: states[fit].after(steps[fit]) for fit in steps}
            for states in self._pieces
        ]

    def _answer(self, probes: Mapping[FitId, Probe]) -> dict[FitId, Any]:
        results = {}
        for fit, probe in probes.items():
            sums = np.zeros(probe.size)
            for states in self._pieces:
                probe.add_to(sums, states[fit])
            results[fit] = probe.conclude(sums)
        return results


def boost(
    boosters: Mapping[int, StepPlanner],
    problems: Mapping[int, ProblemMetadata],
    blocks: DistributedBlocks | LocalBlocks,
) -> dict[FitId, tuple[Step, ...]]:
    """Fit each booster on each problem, returning its initial step and up to ``n_estimators`` more.

    Split thresholds in the result are feature values rather than bin indices.
    """
    active = {
        (problem_id, booster_idx): booster
        for problem_id in problems
        for booster_idx, booster in boosters.items()
    }
    history = {fit: [] for fit in active}
    while active:
        steps = blocks.next_steps(
            {fit: (b, b.recall(history[fit])) for fit, b in active.items()}
        )
        for fit, step in steps.items():
            history[fit].append(step)
        active = {
            fit: active[fit]
            for fit in steps
            if len(history[fit]) <= active[fit].n_estimators
        }
        if active:
            blocks.advance({fit: steps[fit] for fit in active})
    return {
        (problem_id, booster_idx): tuple(
            step.on_values(problems[problem_id].bins) for step in steps
        )
        for (problem_id, booster_idx), steps in history.items()
    }


def fit_booster_locally(
    booster: StepPlanner, problem: ProblemMetadata, rows: Block
) -> tuple[Step, ...]:
    """Fit one booster on a small group of rows in the current task and return its steps."""
    blocks = LocalBlocks(init_fit_states(rows, [(0, 0)], problem.outputs), {0: problem})
    return boost({0: booster}, {0: problem}, blocks)[0, 0]


def init_fit_states(
    block: Block, fit_ids: Sequence[FitId], outputs: int
) -> list[FitStates]:
    """Split a block into chunks and initialize every fit's scores to 0 on each chunk."""
    chunk_states = []
    for chunk in block.pieces(max(PIECE_ENTRIES // outputs, 1)):
        shape, bundle = (outputs, len(chunk.target)), build_feature_bundle(chunk.bins)
        chunk_states.append(
            {fit: FitState(chunk, np.zeros(shape), bundle=bundle) for fit in fit_ids}
        )
    return chunk_states


def _run_step_plans(
    requests: Mapping[FitId, StepRequest],
    problems: Mapping[int, ProblemMetadata],
    run_probes: Callable[[Mapping[FitId, Probe]], dict[FitId, Any]],
) -> dict[FitId, Step]:
    """Run the boosters' plans in lockstep, batching one probe from each per iteration."""
    plans = {
        fit: b.plan_step(problems[fit[0]], history)
        for fit, (b, history) in requests.items()
    }
    results, steps = dict.fromkeys(plans), {}
    while results:
        probes = {}
        for fit, result in results.items():
            try:
                probes[fit] = plans[fit].send(result)
            except StopIteration as stop:
                if stop.value is not None:
                    steps[fit] = stop.value
        results = run_probes(probes) if probes else {}
    return steps


def _compute_steps_by_shard(
    requests: Mapping[FitId, bytes], problems: Broadcast, pieces: Iterable[tuple]
) -> Iterator[tuple[FitId, Step]]:
    for _, shard_chunks in groupby(pieces, itemgetter(0)):
        chunk_states = [states for _, states in shard_chunks]
        for fit in chunk_states[0].keys() & requests.keys():
            blocks = LocalBlocks(
                [{fit: states.pop(fit)} for states in chunk_states], problems.value
            )
            yield from blocks.next_steps({fit: pickle.loads(requests[fit])}).items()


def _serialize_per_fit(payloads: Mapping[FitId, Any]) -> dict[FitId, bytes]:
    """Pickle each payload separately so that a task deserializes only those for its own fits."""
    return {fit: pickle.dumps(payload) for fit, payload in payloads.items()}


def _sum_by_shard(
    probes: Mapping[FitId, bytes], pieces: Iterable[tuple]
) -> Iterator[tuple]:
    for (_, shard), shard_chunks in groupby(pieces, itemgetter(0)):
        loaded_probes, sums = {}, {}
        for _, states in shard_chunks:
            for fit in states.keys() & probes.keys():
                if fit not in loaded_probes:
                    loaded_probes[fit] = pickle.loads(probes[fit])
                    sums[fit] = np.zeros(loaded_probes[fit].size)
                loaded_probes[fit].add_to(sums[fit], states.pop(fit))
        yield from (((fit, shard), sums.pop(fit)) for fit in loaded_probes)


def _finalize_probe(probes: Mapping[FitId, bytes], fit: FitId, sums: np.ndarray) -> Any:
    return pickle.loads(probes[fit]).conclude(sums)


def _can_defer_step(step: Step) -> bool:
    return isinstance(step, Trees) and len(step.values) <= WAITING_LEAVES


def _apply_steps(
    steps: Mapping[FitId, bytes], pieces: Iterable[tuple]
) -> Iterator[tuple]:
    loaded_steps = {}
    for shard_key, states in pieces:
        active = states.keys() & steps.keys()
        loaded_steps |= {
            fit: pickle.loads(steps[fit]) for fit in active - loaded_steps.keys()
        }
        yield shard_key, {fit: states[fit].after(loaded_steps[fit]) for fit in active}
