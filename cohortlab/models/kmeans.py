"""Distributed k-means that fits multiple restarts and values of k together.

MLlib fits one restart at a time, so comparing nine values of k with ten restarts each would scan
the data about two thousand times. Here each pass updates all restarts: tasks sum the points
assigned to each centre and return only those partial sums. Initialisation and every iteration use
the full dataset, without sampling.

Neighbouring points are grouped into bounding boxes with precomputed sums. If one centre is nearest
throughout a box, the box's sum is added directly, which is exact (Kanungo et al., 2002). Per-point
distances are computed only for the remaining boxes, and only to their candidate centres. That
fraction shrinks as the dataset grows. Each such box is scanned once for all restarts that need it.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.models.blocks import held, merge_partials, pack_blocks, partitions
from cohortlab.models.trees import to_column_matrix
from cohortlab.operators.sampling import SEED, seeded_hash

STARTS = 10
MAX_PASSES = 300

# A run has converged when updating its centres would reduce inertia by less than this fraction.
_TOLERANCE = 1e-5
_OFFERS = 4
# Relative margin added to bounds to absorb floating-point error.
_SLACK = 1e-9
# Box size scales with dimensionality, as splitting saves fewer comparisons in higher dimensions.
_BOX_POINTS_PER_AXIS = 128
_POINTS_WORTH_A_TASK = 5_000
# Batch size chosen so that the distances fit in the CPU cache.
_POINTS_AT_ONCE = 4096


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and their inertia (sum of squared distances to the nearest centre)."""

    centres: list[list[float]]
    inertia: float


class _LloydStep:
    """One iteration of Lloyd's algorithm, computed from per-cluster sufficient statistics."""

    def __init__(self, centres: np.ndarray, cluster_stats: np.ndarray):
        sums = cluster_stats[:, :-2]
        counts = cluster_stats[:, -2:-1]
        self.centres = centres
        self.moved = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        self.inertia = max(float((_distance_terms(centres) * cluster_stats).sum()), 0.0)
        self.n_empty = int((counts == 0).sum())
        improvement = (counts * (self.moved - centres) ** 2).sum()
        self.settled = improvement <= _TOLERANCE * self.inertia + 1e-12


class _KMeansRun:
    """The state of one restart. Nesterov momentum roughly halves the number of passes needed.

    A momentum step that increases inertia or empties a cluster falls back to a plain Lloyd step.
    """

    def __init__(self, step: _LloydStep):
        self.step = step
        self._earlier = step.moved
        self._streak = 0

    def proposal(self) -> np.ndarray:
        momentum = self._streak / (self._streak + 2)
        return self.step.moved + momentum * (self.step.moved - self._earlier)

    def take(self, new_step: _LloydStep) -> None:
        overshot = (
            new_step.inertia > self.step.inertia or new_step.n_empty > self.step.n_empty
        )
        if self._streak and overshot:
            self._streak = 0
        else:
            self.step, self._earlier, self._streak = (
                new_step,
                self.step.moved,
                self._streak + 1,
            )


class Points:
    """Context manager that caches a materialised DataFrame of ids and coordinates for k-means."""

    def __init__(self, rows: DataFrame, id_column: str, seed: int = SEED):
        self._rows = rows
        self._id = id_column
        self._seed = seed
        self._axes = rows.drop(id_column).columns
        self._cached = ExitStack()

    def __enter__(self) -> "Points":
        id_hash = seeded_hash(self._id, self._seed, "starts").alias("_draw")
        # The spatial key co-locates nearby points; the hash salts dense grid cells to avoid skew.
        sort_keys = [_spatial_sort_key(self._axes), "_draw"]
        n_partitions = partitions(
            self._rows.sparkSession, self._rows.count(), _POINTS_WORTH_A_TASK
        )
        partitioned_df = self._rows.select(id_hash, *self._axes).repartitionByRange(
            n_partitions, *sort_keys
        )
        blocks = pack_blocks(
            partitioned_df.sortWithinPartitions(sort_keys[0]), _partition_into_boxes
        )
        self._blocks = self._cached.enter_context(held(blocks))
        return self

    def __exit__(self, *_) -> None:
        self._cached.close()

    def seeds(self, k: int, n_restarts: int = STARTS) -> list[np.ndarray]:
        """Initialise all restarts with greedy k-means++ (Arthur and Vassilvitskii, 2007).

        Takes two passes per centre. Each restart gets `k` distinct points, or all of them if there
        are fewer. A prefix of those points is a valid initialisation for a smaller k.
        """
        centre_sets = [np.zeros((0, len(self._axes)))] * n_restarts
        while len(centre_sets[0]) < k and len(candidates := self._draw(centre_sets)):
            trial_sets = [
                np.vstack([centre_sets[i // _OFFERS], point])
                for i, point in enumerate(candidates)
            ]
            # Accept the first centre without scoring it, to keep the restarts diverse.
            is_first = len(centre_sets[0]) == 0
            costs = (
                [0] * len(trial_sets)
                if is_first
                else [x.inertia for x in self._steps(trial_sets)]
            )
            best_indices = np.reshape(costs, (n_restarts, _OFFERS)).argmin(axis=1)
            centre_sets = [
                trial_sets[restart * _OFFERS + idx]
                for restart, idx in enumerate(best_indices)
            ]
        return centre_sets

    def best(self, initial_centres: Sequence[np.ndarray]) -> dict[int, Clustering]:
        """Run all restarts to convergence and return the best clustering for each k.

        Runs are ranked by fewest empty clusters, then by lowest inertia.
        """
        runs = list(map(_KMeansRun, self._steps(initial_centres)))
        for _ in range(MAX_PASSES):
            active_runs = [run for run in runs if not run.step.settled]
            new_steps = self._steps([run.proposal() for run in active_runs])
            for run, step in zip(active_runs, new_steps, strict=True):
                run.take(step)
        final_steps = [run.step for run in runs]
        worst_first = sorted(
            final_steps, key=lambda x: (x.n_empty, x.inertia), reverse=True
        )
        best_by_k = {len(step.centres): step for step in worst_first}
        return {
            k: Clustering(sorted(x.centres.tolist()), x.inertia)
            for k, x in best_by_k.items()
        }

    def _steps(self, centre_sets: Sequence[np.ndarray]) -> list[_LloydStep]:
        """Compute a Lloyd step for every set of centres in a single pass over the points."""
        if not centre_sets:
            return []
        partial_sums = self._blocks.map(
            lambda block: _sum_by_nearest_centre(block, *centre_sets)
        )
        end_offsets = np.cumsum([*map(len, centre_sets)])
        return list(
            map(
                _LloydStep,
                centre_sets,
                np.split(merge_partials(partial_sums), end_offsets),
            )
        )

    def _draw(self, centre_sets: list[np.ndarray]) -> np.ndarray:
        """Sample candidates for each restart, weighted by squared distance to its nearest centre.

        Each point's priority is its weight divided by an exponential variate, and the highest
        priority is selected. The variates come from a hash of the id, so the sample does not
        depend on partitioning.
        """
        # An empty DataFrame may have zero partitions.
        if not self._blocks.getNumPartitions():
            return np.zeros((0, len(self._axes)))
        rng = np.random.default_rng([self._seed % 2**64, len(centre_sets[0])])
        multipliers = (
            rng.integers(2**64, size=(len(centre_sets) * _OFFERS, 1), dtype=np.uint64)
            | 1
        )

        def sample_partition(blocks: Iterator[dict]) -> Iterator[np.ndarray]:
            best = np.zeros((len(multipliers), 1 + centre_sets[0].shape[1]))
            for block in blocks:
                max_weights = np.repeat(
                    [_distance_upper_bound(block, centres) for centres in centre_sets],
                    _OFFERS,
                )
                axes = _axes(block)
                for batch in _batch_slices(len(block["draws"])):
                    hashes = multipliers * block["draws"][batch]
                    eligible = (
                        hashes >= _least_luck(max_weights, best[:, 0])[:, None]
                    ).any(axis=0)
                    if eligible.any():
                        points = axes.T[batch][eligible]
                        best = _merge_candidate_centres(
                            best,
                            _sample_candidate_centres(
                                points, hashes[:, eligible], centre_sets
                            ),
                        )
            yield best

        candidates = merge_partials(
            self._blocks.mapPartitions(sample_partition), _merge_candidate_centres
        )
        return candidates[candidates[:, 0] > 0, 1:]


def _spatial_sort_key(axes: Sequence[str]) -> Column:
    """Build a sort key that groups points by unit grid cell, then by successively finer cells."""
    key = F.lit(0).cast("long")
    for cell_size, bits in ((1, 38), (0.5, 12), (0.25, 12)):
        cell = [F.floor((F.col(axis) + 0.5) / cell_size) for axis in axes]
        key = F.shiftleft(key, bits) + F.shiftrightunsigned(
            F.xxhash64(*cell), 64 - bits
        )
    return key


def _batch_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _POINTS_AT_ONCE)
        for start in range(0, length, _POINTS_AT_ONCE)
    )


def _least_luck(max_weights: np.ndarray, priorities: np.ndarray) -> np.ndarray:
    """Return the minimum hash that a point of maximum weight needs to reach each priority."""
    max_variates = np.divide(
        max_weights,
        priorities,
        out=np.full(len(priorities), np.inf),
        where=priorities > 0,
    )
    return (np.exp(-max_variates) * (1 - _SLACK) * 2.0**64).astype(np.uint64)


def _sample_candidate_centres(
    points: np.ndarray, hashes: np.ndarray, centre_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the highest sampling priority and its point for each candidate slot."""
    axes = np.ascontiguousarray(points.T)
    weights = np.repeat(
        [_min_squared_distances(axes, centres) for centres in centre_sets],
        _OFFERS,
        axis=0,
    )
    priorities = weights / -np.log(((hashes >> 12) + 0.5) / 2**52)
    return np.column_stack([priorities.max(axis=1), points[priorities.argmax(axis=1)]])


def _merge_candidate_centres(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array(list(map(max, some.tolist(), others.tolist())))


def _partition_into_boxes(table: pa.Table) -> dict:
    """Partition points into bounding boxes by bisecting oversized boxes on their longest axis."""
    hashes, axes = table[0].to_numpy().view(np.uint64), to_column_matrix(
        table.columns[1:]
    )
    offsets, positions = np.zeros(1, np.intp), np.arange(len(hashes))
    while True:
        low, high = (
            ufunc.reduceat(axes, offsets, axis=1) for ufunc in (np.minimum, np.maximum)
        )
        midpoints = low / 2 + high / 2
        half_widths = high / 2 - low / 2
        sizes = np.diff(offsets, append=len(hashes))
        boxes = np.arange(len(offsets))
        split_axes = half_widths.argmax(axis=0)
        thresholds = np.where(
            sizes > _BOX_POINTS_PER_AXIS * len(axes),
            midpoints[split_axes, boxes],
            np.inf,
        )
        is_upper = axes[split_axes.repeat(sizes), positions] > thresholds.repeat(sizes)
        if not is_upper.any():
            break
        child_ids = 2 * boxes.repeat(sizes) + is_upper
        order = child_ids.argsort(kind="stable")
        hashes, axes = hashes[order], axes.take(order, axis=1)
        offsets = np.flatnonzero(np.diff(child_ids[order], prepend=-1))
    return {
        "draws": hashes,
        "axes": [_dictionary_encode(axis) for axis in axes],
        "firsts": offsets,
        "sizes": sizes,
        "middles": _lifted(midpoints),
        "reaches": half_widths,
        "sums": np.add.reduceat(_lifted(axes), offsets, axis=1),
    }


def _dictionary_encode(axis: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Dictionary-encode a coordinate array if that reduces the bytes read on each pass."""
    encoded = pa.array(axis).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values) - 1))
    return (
        (values, codes) if values.nbytes + codes.nbytes < axis.nbytes else (axis, None)
    )


def _axes(block: dict) -> np.ndarray:
    """Decode a block's coordinates into a matrix of shape (n_axes, n_points)."""
    axes = np.empty((len(block["axes"]), len(block["draws"])))
    for axis, (values, codes) in zip(axes, block["axes"], strict=True):
        axis[:] = values if codes is None else values.take(codes)
    return axes


def _distance_upper_bound(block: dict, centres: np.ndarray) -> float:
    """Return an upper bound on `_min_squared_distances` for the points in a block."""
    midpoints = block["middles"][:-2]
    half_widths = block["reaches"]
    sq_distances = [
        ((abs(midpoints - x[:, None]) + half_widths) ** 2).sum(axis=0) for x in centres
    ]
    return np.min(sq_distances, axis=0).max() if sq_distances else 1.0


def _min_squared_distances(axes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centre.

    The result is exactly 0 at a centre, and 1 for every point if there are no centres.
    """
    sq_distances = [((axes - centre[:, None]) ** 2).sum(axis=0) for centre in centres]
    return np.min(sq_distances, axis=0) if sq_distances else np.ones(axes.shape[1])


def _lifted(axes: np.ndarray) -> np.ndarray:
    """Lift each point x to (x, 1, |x|^2), so that squared distances become dot products."""
    lifted = np.empty((len(axes) + 2, axes.shape[1]))
    lifted[:-2], lifted[-2] = axes, 1
    lifted[-1] = np.einsum("ij,ij->j", lifted[:-2], lifted[:-2])
    return lifted


def _distance_terms(centres: np.ndarray) -> np.ndarray:
    """Return the matrix that maps a lifted point to its squared distance from each centre."""
    return np.column_stack(
        [-2 * centres, (centres * centres).sum(axis=1), np.ones(len(centres))]
    )


def _candidate_centre_mask(block: dict, centres: np.ndarray) -> np.ndarray:
    """Return an (n_centres, n_boxes) mask of the centres that may be nearest within each box."""
    sq_distances = _distance_terms(centres) @ block["middles"]
    nearest = sq_distances.argmin(axis=0)
    boxes = np.arange(sq_distances.shape[1])
    # Bound how much the squared-distance gap to the midpoint's nearest centre varies within a box.
    max_variation = (2 * abs(centres[:, None] - centres) @ block["reaches"])[
        :, nearest, boxes
    ]
    tolerance = _SLACK * (sq_distances + block["middles"][-1])
    return sq_distances - sq_distances.min(axis=0) <= max_variation + tolerance


def _sum_by_nearest_centre(block: dict, *centre_sets: np.ndarray) -> np.ndarray:
    """Sum a block's lifted points by nearest centre, for each set of centres."""
    terms = _distance_terms(np.vstack(centre_sets))
    ks = np.array([*map(len, centre_sets)])
    is_candidate = np.vstack(
        [_candidate_centre_mask(block, centres) for centres in centre_sets]
    )
    n_candidates = is_candidate * np.add.reduceat(
        is_candidate, ks.cumsum() - ks
    ).repeat(ks, axis=0)
    cluster_stats = (n_candidates == 1).astype(float) @ block["sums"].T
    axes = _axes(block)
    for box in np.flatnonzero(n_candidates.max(axis=0) > 1):
        offset, size, counts = (
            block["firsts"][box],
            block["sizes"][box],
            n_candidates[:, box],
        )
        # Group centre sets with the same number of candidates in this box, one column per set.
        groups = [
            np.flatnonzero(counts == n).reshape(-1, n).T
            for n in set(counts[counts > 1])
        ]
        for batch in _batch_slices(size):
            lifted = _lifted(axes[:, offset : offset + size][:, batch])
            for centre_indices in groups:
                cluster_stats[centre_indices.ravel()] += _tally_points(
                    lifted, terms[centre_indices]
                )
    return cluster_stats


def _tally_points(lifted: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum lifted points by nearest candidate centre, using per-point distances.

    `terms` is indexed by candidate, then by centre set. Ties go to the first candidate.
    """
    sq_distances = (terms.reshape(-1, len(lifted)) @ lifted).reshape(len(terms), -1)
    is_member = sq_distances == sq_distances.min(axis=0)
    unassigned = ~is_member[0]
    for member_mask in is_member[1:]:
        member_mask &= unassigned
        unassigned ^= member_mask
    return is_member.reshape(-1, lifted.shape[1]).astype(float) @ lifted.T
