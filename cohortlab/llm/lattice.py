"""Locality-sensitive hashing for cosine similarity, using the E8 lattice."""

from dataclasses import dataclass

import numpy as np


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row.

    E8 points have all-integer or all-half-integer coordinates with an even sum.
    """
    integer = _nearest_even_sum_point(points)
    half = _nearest_even_sum_point(points - 0.5) + 0.5
    is_half_closer = (
        np.einsum("ij,ij->i", half - integer, half + integer - 2 * points) < 0
    )
    return np.where(is_half_closer[:, None], half, integer)


def _nearest_even_sum_point(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    worst_dims = np.abs(error).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.copysign(
        1, error[np.arange(len(odd_rows)), worst_dims]
    )
    return rounded


def nearest_neighbour_steps(offsets: np.ndarray) -> np.ndarray:
    """Return two steps to neighbouring cells for each offset from a lattice point.

    A cell has 112 neighbours at integer steps and 128 at half-integer steps. The closest of each
    kind is returned.
    """
    rows = np.arange(len(offsets))[:, None]
    signs = np.copysign(1, offsets)
    sorted_dims = np.argsort(np.abs(offsets), axis=1, kind="stable")
    integer_steps = np.zeros_like(offsets)
    half_steps = signs / 2
    integer_steps[rows, sorted_dims[:, -2:]] = signs[rows, sorted_dims[:, -2:]]
    half_steps[rows, sorted_dims[:, :1]] *= signs.prod(axis=1, keepdims=True)
    return np.stack([integer_steps, half_steps], axis=1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` independent random projections onto `blocks` copies of E8.

    A vector hashes to one cell per table and probes the `probes` closest neighbouring cells. Two
    vectors at the similarity threshold differ by `spread` per projected coordinate. The defaults
    give 99% recall for such pairs, and nearly 100% for closer ones. More blocks reduce collisions
    in a larger corpus but need more tables for the same recall.
    """

    tables: int = 16
    blocks: int = 4
    probes: int = 4
    spread: float = 0.13
    seed: int = 42

    def cells(self, vectors: np.ndarray, table: int, threshold: float) -> np.ndarray:
        """Return each non-zero vector's cell key in one table, followed by its probe keys."""
        points = self._project(vectors, table, threshold).reshape(-1, 8)
        centres = nearest_point(points)
        steps = nearest_neighbour_steps(points - centres)
        probe_scores = np.einsum("isj,ij->is", steps, points - centres).reshape(
            len(vectors), -1
        )
        probe_indices = np.argsort(-probe_scores, axis=1, kind="stable")[
            :, : self.probes
        ]

        # Keys are linear in the coordinates, so a neighbour's key is the cell key plus a delta.
        rng = np.random.default_rng([self.seed, table, 1])
        weights = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        cell_keys = np.einsum(
            "ibj,bj->i", _to_doubled_coordinates(centres, (-1, self.blocks, 8)), weights
        )
        deltas = np.einsum(
            "ibsj,bj->ibs",
            _to_doubled_coordinates(steps, (-1, self.blocks, 2, 8)),
            weights,
        )
        deltas = np.take_along_axis(
            deltas.reshape(len(vectors), -1), probe_indices, axis=1
        )
        return (
            rng.integers(2**63) + cell_keys[:, None] + np.pad(deltas, ((0, 0), (1, 0)))
        )

    def _project(self, vectors: np.ndarray, table: int, threshold: float) -> np.ndarray:
        # Sums of small integers are exact, so a vector hashes to the same cell on every machine.
        quantised = np.rint(
            vectors / np.abs(vectors).max(axis=1, keepdims=True) * 2**15
        )
        rng = np.random.default_rng([self.seed, table, 0])
        shift = rng.uniform(0, 2, 8 * self.blocks)
        projection = np.rint(
            rng.standard_normal((quantised.shape[1], 8 * self.blocks)) * 2**12
        )
        scale = self.spread / np.sqrt(2 - 2 * threshold) / 2**12
        return (
            quantised
            @ projection
            * (scale / np.linalg.norm(quantised, axis=1, keepdims=True))
            + shift
        )


def _to_doubled_coordinates(
    coordinates: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    return (2 * coordinates).astype(np.int64).reshape(shape)
