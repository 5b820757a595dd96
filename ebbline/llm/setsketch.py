"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element draws an exponentially distributed value per register. A register stores the set's
minimum on a logarithmic scale, truncated to 16 bits. The sketch of a union is the register-wise
maximum of the sketches, and two registers match with probability close to the Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from ebbline.llm.arrays import GOLDEN_GAMMA, scramble

# The paper's parameters for two-byte registers, which support sets of up to 10 ** 18 elements.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = 2**16 - 1


def sketch_sets(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set from element ``hashes`` and their ``set_ids``.

    Each element draws its values in ascending order using exponential spacings, assigning each to a
    random register. It stops early once it can no longer lower any of its set's minima, which for
    most elements of a large set is after one draw.
    """
    minima = np.full((num_sets, num_registers), np.inf)
    last_values = np.zeros(len(hashes))
    num_draws = 0
    while len(hashes):
        draw_indices = np.arange(num_draws, max(2 * num_draws, 1), dtype=np.uint64)
        bits = scramble(GOLDEN_GAMMA * draw_indices[:, None] + hashes).view(np.int64)
        uniform = ((bits & (2**40 - 1)) + 0.5) / 2**40
        values = last_values - np.cumsum(np.log(uniform), axis=0) / (
            RATE * num_registers
        )
        register_indices = set_ids * num_registers + (
            ((bits >> 40) + 2**23) * num_registers >> 24
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), values.reshape(-1)
        )
        is_active = values[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_values = values[-1, is_active]
        num_draws += len(draw_indices)
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, _MAX_REGISTER_VALUE)
        .astype("<u2")
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between one set and each of the others.

    All sets must be non-empty. With u and v the two sets' fractions of their summed sizes, a
    register is higher with probability u - vJ, lower with probability v - uJ and otherwise equal,
    to within ``BASE - 1``. The joint likelihood of the three counts peaks at a root of a quadratic.
    """
    frac_higher = (sketch > other_sketches).mean(axis=1)
    frac_lower = (sketch < other_sketches).mean(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u * u * (1 - frac_higher)
    v_term = v * v * (1 - frac_lower)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * frac_higher * frac_lower * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * u * v)
