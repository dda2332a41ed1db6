"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021) with one-byte registers.

Each register stores the minimum of one exponential variate per element, quantized on a negative log scale with base
`BASE`. The sketch of a union is therefore the element-wise maximum of the input sketches, and the probability that two
sets collide in a register approximates their Jaccard similarity.
"""

import math

import numpy as np

from funnelworks.llm.words import GOLDEN_GAMMA, mix64

# With this base and rate, 256 register values cover sets of 1 to about 100 million elements.
BASE = 1.1
_RATE = 20
_BISECTIONS = 8


def build_sketches(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set produces all zeros.

    Each element generates ascending points with exponential spacings, assigns each to a random register, and stops
    once it can no longer lower any register's minimum. For n elements and m registers, this takes roughly
    O(n + m log m) time rather than O(n * m).
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    minima = np.full((len(sets), n_registers), np.inf, np.float32)
    last_points = np.zeros(len(elements), np.float32)
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(
            n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64
        )
        random_bits = mix64(elements + GOLDEN_GAMMA * draw_indices[:, None])
        uniform = (
            (random_bits >> 32).astype(np.uint32).astype(np.float32) + 0.5
        ) * 2.0**-32
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register_indices = (((random_bits & 0xFFFFFFFF) * n_registers) >> 32).view(
            np.int64
        )
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn += len(draw_indices)
    with np.errstate(divide="ignore"):
        register_values = np.floor(
            1 - np.log(minima / (n_registers * _RATE)) / math.log(BASE)
        )
    return register_values.clip(0, 255).astype(np.uint8)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def min_collision_probability(similarity: float) -> float:
    """Return a lower bound on the register collision probability of two sets with the given Jaccard similarity."""
    return math.log(1 + similarity * (BASE - 1), BASE)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum likelihood Jaccard similarity of one sketch to each of several others, given the set sizes.

    The likelihood is based on the counts of greater, smaller and equal registers. The log-likelihood is concave, so
    its maximum is found by bisection on the derivative.
    """
    n_unequal = np.stack(
        [
            (registers > other_registers).sum(axis=1),
            (registers < other_registers).sum(axis=1),
        ]
    )
    n_equal = len(registers) - n_unequal.sum(axis=0)
    size_fraction = size / (size + other_sizes)
    scaled_fractions = np.stack([size_fraction, 1 - size_fraction]) * (1 - 1 / BASE)
    estimate = step = np.minimum(size / other_sizes, other_sizes / size) / 2
    for _ in range(_BISECTIONS):
        log_args = 1 - scaled_fractions + scaled_fractions[::-1] * estimate
        # Probabilities of a greater and a smaller register, and their negated derivatives, all scaled by log(BASE).
        probs = -np.log(log_args)
        neg_derivatives = scaled_fractions[::-1] / log_args
        equal_term = (
            n_equal
            * (neg_derivatives[0] + neg_derivatives[1])
            / (math.log(BASE) - probs[0] - probs[1])
        )
        step = step / 2
        estimate = estimate + np.copysign(
            step, equal_term - (n_unequal * neg_derivatives / probs).sum(axis=0)
        )
    return estimate
