"""Best-fit-decreasing bin packing of a histogram of sizes."""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from tablelearn.llm.sharding.tree import Bin, insert, pop_best_fit


class RankRange(NamedTuple):
    """Shard assignment for groups of one size with a 0-based rank in ``[first_rank, end_rank)``."""

    size: int
    first_rank: int
    end_rank: int
    shard: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[RankRange]:
    """Assign each group, largest first, to the shard with the least free space that fits it.

    That shard remains the best fit for groups of the same size until no more fit, so they are
    assigned in bulk. A group that exceeds the capacity gets its own shard.
    """
    bins, num_shards = None, 0
    for size, count in sorted(histogram.items(), reverse=True):
        num_assigned = 0
        while num_assigned < count:
            best_bin, bins = pop_best_fit(bins, size)
            if best_bin is None:
                best_bin = Bin(max(capacity, size), num_shards)
                num_shards = num_shards + 1
            num_to_assign = (
                min(count - num_assigned, best_bin.room // size) if size else count
            )
            bins = insert(
                bins, Bin(best_bin.room - num_to_assign * size, best_bin.shard)
            )
            yield RankRange(
                size, num_assigned, num_assigned + num_to_assign, best_bin.shard
            )
            num_assigned += num_to_assign


def find_min_capacity(histogram: Mapping[int, int], num_shards: int) -> int:
    """Binary search for a capacity that fits the groups in ``num_shards`` when one less does not."""

    def is_feasible(capacity: int) -> bool:
        return all(
            r.shard < num_shards for r in best_fit_decreasing(histogram, capacity)
        )

    # Groups larger than the average remaining shard size get their own shard; others share the rest.
    remaining_size = sum(size * count for size, count in histogram.items())
    remaining_shards = num_shards
    for size, count in sorted(histogram.items(), reverse=True):
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    low = -(-remaining_size // remaining_shards)
    step = 1
    while not is_feasible(low + step - 1):
        low, step = low + step, 4 * step
    return low + bisect_left(range(low, low + step - 1), True, key=is_feasible)
