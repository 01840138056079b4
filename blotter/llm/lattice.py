"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in eight dimensions."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

_INTEGER_ROOTS = [
    root for root in product((-1.0, 0.0, 1.0), repeat=8) if root.count(0.0) == 6
]
_HALF_INTEGER_ROOTS = [
    root for root in product((-0.5, 0.5), repeat=8) if root.count(0.5) % 2 == 0
]
# The 240 root vectors: offsets from a lattice point to its nearest neighbours.
ROOTS = np.array(_INTEGER_ROOTS + _HALF_INTEGER_ROOTS)

# Projections are scaled so that vectors at the threshold differ by this much per coordinate, in lattice units.
_SPREAD_AT_THRESHOLD = 0.2
# Another block is added when a cell would hold more unrelated vectors than this.
_TARGET_CELL_SIZE = 2048
_TRIAL_PAIRS = 4096
_TRIAL_DIMENSION = 64


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_closer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table projects a unit vector onto `n_blocks` 8-dimensional blocks and decodes them to E8.

    The decoded points identify the vector's primary cell. The `n_probes` nearest neighbouring cells are also probed.
    """

    scale: float
    n_blocks: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def design(
        cls,
        threshold: float,
        n_vectors: int,
        recall: float,
        n_probes: int = 2,
        seed: int = 0,
    ) -> "LatticeHash":
        """Choose `n_blocks` to keep cells small for `n_vectors`, and `n_tables` to reach `recall` at `threshold`."""
        scale = _SPREAD_AT_THRESHOLD / math.sqrt(2 - 2 * threshold)
        # Each block partitions orthogonal vectors into roughly this many cells.
        cells_per_block = max((4 * math.pi * scale**2) ** 4, 2)
        n_blocks = max(
            1,
            math.ceil(math.log(max(n_vectors, 1) / _TARGET_CELL_SIZE, cells_per_block)),
        )
        trial = cls(scale, n_blocks, 4, n_probes, seed)
        return replace(
            trial,
            n_tables=math.ceil(
                math.log1p(-recall) / math.log1p(-trial._hit_rate(threshold))
            ),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe. Probe 0 is the primary cell.

        All values are quantized to binary fractions whose sums are exact, so keys are deterministic across tasks.
        """
        n, dimension = unit_vectors.shape
        vectors = _quantize(unit_vectors, 20)
        width = 8 * self.n_blocks
        keys = np.empty((n, self.n_tables, 1 + self.n_probes), np.int64)
        for table in range(self.n_tables):
            rng = np.random.default_rng([self.seed, table, dimension])
            projection = _quantize(
                self.scale * rng.standard_normal((dimension, width)), 12
            )
            points = (
                vectors @ projection + _quantize(rng.uniform(0, 2, width), 12)
            ).reshape(-1, 8)
            lattice_points = nearest_lattice_points(points)
            # Keys are linear in the coordinates, so each neighbour's key differs by a fixed delta.
            multipliers = rng.integers(-(1 << 63), 1 << 63, (self.n_blocks, 8)) | 1
            key_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).ravel()
            keys[:, table, 0] = (2 * lattice_points).astype(np.int64).reshape(
                n, width
            ) @ multipliers.ravel()
            probe_scores = ((points - lattice_points) @ ROOTS.T).reshape(
                n, len(key_deltas)
            )
            for probe in range(1, 1 + self.n_probes):
                nearest = probe_scores.argmax(axis=1)
                keys[:, table, probe] = keys[:, table, 0] + key_deltas[nearest]
                probe_scores[np.arange(n), nearest] = -np.inf
        return keys

    def _hit_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability of two random vectors with the given cosine similarity."""
        shape = (_TRIAL_PAIRS, _TRIAL_DIMENSION, 2)
        planes = np.linalg.qr(np.random.default_rng(self.seed).standard_normal(shape)).Q
        left = self.cells(planes[:, :, 0])
        right = self.cells(planes @ [cosine, math.sqrt(1 - cosine**2)])
        return max(
            float(
                (
                    probes_primary_cell(left, right) | probes_primary_cell(right, left)
                ).mean()
            ),
            1 / _TRIAL_PAIRS,
        )


def probes_primary_cell(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> np.ndarray:
    """Check whether the query probes the candidate's primary cell. The last axis of both arrays is the probe."""
    return (query_cells == candidate_cells[..., :1]).any(axis=-1)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row. If its sum is odd, round the coordinate with the largest error in the opposite direction."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits
