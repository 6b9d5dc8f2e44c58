"""Computation of packing patterns from a length histogram (based on Krell et al., 2021).

The cost depends only on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tablelearn.llm.packing.nnls import fit_repeats

# For longer sequences, piece lengths are rounded up into at most this many bins for the NNLS fit.
MAX_STEPS = 1024


class PackingPattern(NamedTuple):
    """An ordered list of piece lengths shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class SlotRange(NamedTuple):
    """Slots for the pieces of one length whose zero-based rank is in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` each, contiguous from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_patterns(histogram: dict[int, int], max_length: int) -> list[PackingPattern]:
    """Return packing patterns that contain exactly the pieces in the histogram.

    Repeat counts are fitted over all full patterns of up to three pieces and rounded down. Slots
    with no remaining piece stay empty. Leftover pieces are packed with best-fit decreasing.
    """
    remaining = Counter(histogram)
    bin_size = -(-max_length // MAX_STEPS)
    patterns = []
    for widths, repeats in _fit_patterns(histogram, max_length // bin_size, bin_size):
        filled = [PackingPattern((), repeats)]
        for width in filter(None, widths):
            lengths = range(width * bin_size, (width - 1) * bin_size, -1)
            filled = [
                extended
                for pattern in filled
                for extended in _fill_slot(pattern, lengths, remaining)
            ]
        patterns += [pattern for pattern in filled if pattern.lengths]
    return pack_best_fit(patterns, +remaining, max_length)


def enumerate_full_patterns(width: int) -> np.ndarray:
    """Return every split of ``width`` into three non-increasing parts, where 0 is an empty slot."""
    second, third = np.mgrid[: width // 2 + 1, : width // 3 + 1].reshape(2, -1)
    first = width - second - third
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third)
    ]


def pack_best_fit(
    patterns: list[PackingPattern], histogram: dict[int, int], max_length: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the sequence with the least free capacity that fits it.

    Identical pieces and sequences are processed in bulk, so the counts can be arbitrarily large.
    """
    by_capacity: dict[int, list[PackingPattern]] = defaultdict(list)
    capacities: list[int] = []

    def add_pattern(pattern: PackingPattern) -> None:
        capacity = max_length - sum(pattern.lengths)
        if pattern.repeats:
            if not by_capacity[capacity]:
                insort(capacities, capacity)
            by_capacity[capacity].append(pattern)

    for pattern in [*patterns, PackingPattern((), sum(histogram.values()))]:
        add_pattern(pattern)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            capacity = capacities[bisect_left(capacities, length)]
            lengths, repeats = by_capacity[capacity].pop()
            if not by_capacity[capacity]:
                capacities.remove(capacity)
            per_sequence = min(capacity // length, count)
            num_sequences = min(repeats, count // per_sequence)
            add_pattern(PackingPattern(lengths, repeats - num_sequences))
            add_pattern(
                PackingPattern(lengths + (length,) * per_sequence, num_sequences)
            )
            count -= num_sequences * per_sequence
    return [
        pattern
        for capacity in capacities
        for pattern in by_capacity[capacity]
        if pattern.lengths
    ]


def iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[SlotRange]:
    """Assign sequence ids in pattern order, and yield the slot ranges for each length's ranks."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            yield SlotRange(
                length, first_rank, next_rank[length], sequence_id, per_sequence, offset
            )
            offset += per_sequence * length
        sequence_id += repeats


def _fit_patterns(
    histogram: dict[int, int], width: int, bin_size: int
) -> list[tuple[list[int], int]]:
    """Return the used patterns, in bins, with integer repeats. Residuals are weighted by length."""
    widths = -(-np.array(list(histogram), np.int64) // bin_size)
    target = np.bincount(widths, list(histogram.values()), width + 1)[
        : width + 1
    ].astype(float)
    # Exclude full-length pieces: they have only one pattern, and their count would dominate the fit.
    target[width] = 0
    patterns = enumerate_full_patterns(width)
    patterns = patterns[target[patterns[:, 0]] > 0]
    repeats = np.floor(
        fit_repeats(patterns, target, np.arange(width + 1) / width) + 1e-6
    )
    return list(zip(patterns[repeats > 0].tolist(), map(int, repeats[repeats > 0])))


def _fill_slot(
    pattern: PackingPattern, lengths: range, remaining: Counter[int]
) -> Iterator[PackingPattern]:
    """Append one piece of these lengths to each of the pattern's sequences, while any remain."""
    unfilled = pattern.repeats
    for length in lengths:
        if num_assigned := min(unfilled, remaining[length]):
            remaining[length] -= num_assigned
            unfilled -= num_assigned
            yield PackingPattern((*pattern.lengths, length), num_assigned)
    if unfilled:
        yield PackingPattern(pattern.lengths, unfilled)
