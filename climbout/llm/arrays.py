"""NumPy utilities for ragged arrays: many short segments stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Salt hashes so they match only within a group, allowing a single sort to cover many segments."""
    return hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal keys."""
    return np.append(np.flatnonzero(mark_run_starts(*keys)), len(keys[0]))


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The inputs must already be hashes."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        combined = left * np.uint64(pow(int(MIX_MULTIPLIERS[1]), right_width, 1 << 64))
        combined += right
        return combined

    return mix64(_reduce_windows(values, width, combine_hashes))


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Run a vectorized reduction over all sliding windows, doubling the window width on each pass."""
    if len(values) < width:
        return values[:0]
    acc, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        acc = combine(acc[:-current_width], acc[current_width:], current_width)
        current_width *= 2
        if bit == "1":
            acc = combine(acc[:-1], values[current_width:], 1)
            current_width += 1
    return acc
