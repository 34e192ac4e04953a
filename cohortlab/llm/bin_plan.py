"""Plan the bin packing of items into sequences from a histogram of item lengths.

Sequences with the same item lengths are stored as one pattern with a count. The plan's size and
cost therefore depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Layout of `n_sequences` sequences: `runs` of (length, item count) and free capacity `room`."""

    room: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fix patterns known to be in an optimal packing, then pack the rest by best-fit decreasing."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Apply the Martello and Toth (1990) reduction; return fixed patterns and remaining counts.

    `counts` is indexed by length, up to the capacity. A set of up to three items is fixed if it
    dominates every other feasible set containing its first item. Removing items only eliminates
    alternatives, so the set is repeated until its items run out. Stops when a pass fixes no set.
    """
    counts, capacity, fixed_patterns, prev_n_fixed = (
        counts.copy(),
        len(counts) - 1,
        [],
        None,
    )
    while prev_n_fixed != len(fixed_patterns):
        prev_n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (other_lengths := _find_dominant_set(length, counts)) is not None
            ):
                lengths, items_per_sequence = np.unique(
                    [length, *other_lengths], return_counts=True
                )
                n_sequences = int((counts[lengths] // items_per_sequence).min())
                counts[lengths] -= n_sequences * items_per_sequence
                runs = tuple(
                    zip(lengths.tolist(), items_per_sequence.tolist(), strict=True)
                )[::-1]
                fixed_patterns.append(
                    PackingPattern(
                        capacity - int(lengths @ items_per_sequence), runs, n_sequences
                    )
                )
    return fixed_patterns, counts


def _find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths that form a dominant set with an item of `length`, or None if not found."""
    free_capacity = len(counts) - 1 - length
    available_counts = counts[: free_capacity + 1] - (
        np.arange(free_capacity + 1) == length
    )
    candidates = np.repeat(
        np.arange(free_capacity + 1), np.minimum(available_counts, 3)
    )
    if not len(candidates):
        return []
    largest = candidates[-1]
    if (
        largest == free_capacity
        or len(candidates) == 1
        or candidates[:2].sum() > free_capacity
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_capacity:
        return None

    # At most two more items fit. Pair each with the largest item of equal or smaller size that fits.
    n_partners = np.minimum(
        np.searchsorted(candidates, free_capacity - candidates, "right"),
        np.arange(len(candidates)),
    )
    larger = candidates[n_partners > 0]
    smaller = candidates[n_partners[n_partners > 0] - 1]
    exceeds_largest = larger + smaller > largest
    if not exceeds_largest.any():
        return [largest]
    if larger[-1] == largest and smaller[exceeds_largest].max() <= smaller[-1]:
        return [largest, smaller[-1]]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each item, longest first, to the fullest sequence with enough free capacity.

    The selected sequence remains the best fit until no more items of that length fit, so whole
    patterns are filled at once. Each length adds at most two patterns.
    """
    capacity, patterns = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            best_idx = bisect_left(patterns, (length,))
            fits_existing = best_idx < len(patterns)
            free_capacity, runs, n_sequences = (
                patterns.pop(best_idx) if fits_existing else (capacity, (), n_remaining)
            )
            items_per_sequence = min(free_capacity // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // items_per_sequence)
            insort(
                patterns,
                PackingPattern(
                    free_capacity - items_per_sequence * length,
                    (*runs, (length, items_per_sequence)),
                    n_filled,
                ),
            )
            if fits_existing and n_filled < n_sequences:
                insort(
                    patterns,
                    PackingPattern(free_capacity, runs, n_sequences - n_filled),
                )
            n_remaining -= n_filled * items_per_sequence
    return patterns
