"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of two on average. In descending size order, each bucket gets the first pilot (displacement
seed) that maps its keys to free slots. Single-key buckets then take the remaining slots, which their pilots encode
directly. As a result, n keys fill exactly n slots, and a lookup reads a single pilot.
"""

import itertools

import numpy as np

from blotter.llm.batches import GOLDEN_GAMMA, lengths_to_offsets, mix64

PILOT_TYPE = np.dtype("<i4")


def count_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of `n_keys` keys."""
    return n_keys // 2 + 1


def hash_to_bucket(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's bucket index, which is also the index of its pilot."""
    return (mix64(hashes) % np.uint64(count_buckets(n_keys))).astype(np.int64)


def hash_to_slot(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's slot, given its pilot. Hashes that are not in the table map to an arbitrary slot."""
    displaced = mix64(
        hashes + (pilots.astype(np.uint64) + 1) * GOLDEN_GAMMA
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct 64-bit hashes onto slots 0 to n - 1 without collisions."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = hash_to_bucket(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=count_buckets(n_keys))
    bucketed_hashes = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_free = np.ones(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in itertools.count():
            if not len(pending):
                break
            slots = hash_to_slot(
                bucketed_hashes[offsets[pending, None] + np.arange(size)],
                np.array([pilot]),
                n_keys,
            )
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            # Each pilot is tried on all pending buckets of this size at once. On a collision, the first key gets the slot.
            is_first = np.zeros((len(candidates), size), bool)
            is_first.flat[np.unique(slots[candidates], return_index=True)[1]] = True
            assigned = candidates[is_first.all(axis=1)]
            is_free[slots[assigned]] = False
            pilots[pending[assigned]] = pilot
            pending = np.delete(pending, assigned)
    pilots[sizes == 1] = -1 - np.flatnonzero(is_free)
    return pilots
