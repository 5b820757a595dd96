"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

Based on Jégou et al., "Query-Adaptative Locality Sensitive Hashing", 2008. E8 cells are more
spherical than cubes, so nearby points collide more often at the same random collision rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from ebbline.llm.arrays import scramble

# The 240 lattice points nearest the origin; their bisecting hyperplanes bound its Voronoi cell.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

_RANDOM_COLLISIONS_PER_CELL = 32
_SIMULATED_PAIRS = 4000
# Rounding to this grid makes dot products exact, so a vector has the same cells in every batch.
_GRID = 2.0**20


def project(unit_vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Multiply ``unit_vectors`` by ``projection``; the result is independent of summation order."""
    return np.rint(unit_vectors * _GRID) @ np.rint(projection * _GRID) / _GRID**2


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_dims]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that randomly projects a unit vector onto ``blocks`` copies of E8 per table.

    There are ``tables`` hash tables, and the lattice is scaled by ``width``. A vector's *home cell*
    is that of its nearest lattice points. It also probes the ``probes`` neighbouring cells whose
    boundaries are closest. Two vectors *collide* in a table if the home cell of one is the home
    cell or a probed cell of the other.
    """

    tables: int = 20
    blocks: int = 2
    width: float = 1.7
    probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(cls, cosine: float, num_vectors: int, recall: float) -> LatticeHash:
        """Return settings at which pairs of exactly this ``cosine`` collide with probability ``recall``.

        Cells are sized to hold few unrelated vectors out of ``num_vectors``. With Gaussian
        projections the collision probability depends only on the cosine, so it is estimated by
        simulation without reading any data. Closer pairs are missed far less often.
        """
        width = min(max(4.5 * math.sqrt(2 - 2 * cosine), 0.5), 2.4)
        random_collision_prob = (width**2 / (4 * math.pi)) ** 4
        blocks = max(
            math.ceil(
                math.log(
                    _RANDOM_COLLISIONS_PER_CELL / max(num_vectors, 1),
                    random_collision_prob,
                )
            ),
            2,
        )
        trial = cls(tables=1, blocks=blocks, width=width)

        left, noise = np.random.default_rng(0).normal(
            size=(2, _SIMULATED_PAIRS, 8 * blocks)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        left = trial._cells_at(left / width, 0)
        right = trial._cells_at(right / width, 0)
        collision_prob = np.clip(
            (is_home_cell_in(left, right) | is_home_cell_in(right, left)).mean(),
            0.001,
            0.9,
        )
        return replace(
            trial, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's home cell key, followed by the keys of its probed cells."""
        rng = np.random.default_rng([self.seed, table])
        projection = (
            rng.normal(size=(unit_vectors.shape[1], 8 * self.blocks)) / self.width
        )
        return self._cells_at(project(unit_vectors, projection), table)

    def _cells_at(self, points: np.ndarray, table: int) -> np.ndarray:
        home_points = nearest_e8(points.reshape(-1, 8))
        probe_scores = ((points.reshape(-1, 8) - home_points) @ ROOTS.T).reshape(
            len(points), -1
        )
        # Keys are linear in the doubled coordinates, so neighbour key = home key + root key.
        multipliers = scramble(
            np.arange(8 * self.blocks, dtype=np.uint64) + np.uint64(table + 1 << 32)
        )
        multipliers = multipliers.view(np.int64)
        root_keys = (
            multipliers.reshape(-1, 8) @ (2 * ROOTS.T).astype(np.int64)
        ).reshape(-1)
        keys = [
            (2 * home_points).astype(np.int64).reshape(len(points), -1) @ multipliers
        ]
        for _ in range(self.probes):
            closest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), closest] = -np.inf
            keys.append(keys[0] + root_keys[closest])
        return np.column_stack(keys)


def is_home_cell_in(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return, for each row, whether the home cell in ``cells`` appears in ``other_cells``."""
    return (cells[:, :1] == other_cells).any(axis=1)
