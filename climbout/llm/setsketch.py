"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element generates points with exponentially distributed spacings, each hashed to a register. A
register stores its minimum point, quantized to an integer power of ``BASE``. Sketches merge by
element-wise maximum, and the register collision probability of two sets is at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from climbout.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_segment_ids

NUM_REGISTERS = 240

# The paper's parameters for two-byte registers.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 65535

BISECTION_STEPS = 12


def build_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of hashed elements. An empty set yields all zeros.

    An element's points are increasing, so it is pruned once they reach its set's largest register minimum.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws + 1, num_draws + max(num_draws // 2, 1) + 1, dtype=np.uint64
        )
        bits = mix64(elements + (draw_indices * GOLDEN_GAMMA)[:, None])
        uniform = ((bits >> np.uint64(16)).view(np.int64) + 0.5) * 2.0**-48
        points = last_points - np.log(uniform).cumsum(axis=0)
        register = (bits.view(np.int64) & 0xFFFF) * NUM_REGISTERS >> 16
        np.minimum.at(
            minima.ravel(), (set_ids * NUM_REGISTERS + register).ravel(), points.ravel()
        )

        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws = int(draw_indices[-1])
    exponents = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE))
    return exponents.clip(0, MAX_REGISTER_VALUE).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of sketches of non-empty sets.

    The counts of greater, smaller and equal registers are multinomial. Given the set sizes, their
    log-likelihood is concave in the similarity, so bisection on its derivative finds the maximum.
    """
    num_greater = np.count_nonzero(left > right, axis=1)
    num_smaller = np.count_nonzero(left < right, axis=1)
    num_equal = NUM_REGISTERS - num_greater - num_smaller
    left_share = left_size / (left_size + right_size)
    right_share = 1 - left_share

    def compute_probability_and_slope(
        share: np.ndarray, other_share: np.ndarray, similarity: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that the set with relative size ``share`` has the greater register, and its derivative."""
        log_arg = 1 - (share - other_share * similarity) * (1 - 1 / BASE)
        return -np.log(log_arg) / np.log(BASE), -other_share * (1 - 1 / BASE) / (
            log_arg * np.log(BASE)
        )

    low = np.zeros(len(left))
    high = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        p_greater, greater_slope = compute_probability_and_slope(
            left_share, right_share, middle
        )
        p_smaller, smaller_slope = compute_probability_and_slope(
            right_share, left_share, middle
        )
        equal_term = num_equal / (1 - p_greater - p_smaller)
        slope = (num_greater / p_greater - equal_term) * greater_slope + (
            num_smaller / p_smaller - equal_term
        ) * smaller_slope
        low = np.where(slope > 0, middle, low)
        high = np.where(slope > 0, high, middle)
    return high
