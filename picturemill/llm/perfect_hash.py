"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from picturemill.llm.arrays import GOLDEN_RATIO, hash_values, mix64


class PerfectHash:
    """Maps ``n`` distinct keys to ``n`` slots without collisions, so a lookup is one probe and one comparison.

    Keys are hashed into buckets. Each bucket stores the seed that maps its keys to free slots. A single-key bucket
    instead stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.BinaryArray):
        self.keys = keys
        self.size = len(keys)
        hashes = hash_values(keys)
        if not self.size or len(np.unique(hashes)) < self.size:
            raise ValueError("a perfect hash needs at least one key, and distinct ones")
        buckets = (hashes % self.size).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        self.seeds = np.zeros(self.size, np.int32)
        self.key_in_slot = np.full(self.size, -1, np.int32)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == bucket_size)
            self._place(
                key_indices[np.argsort(buckets[key_indices])].reshape(-1, bucket_size),
                hashes,
                buckets,
            )
        singleton_keys = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self.key_in_slot < 0)
        self.seeds[buckets[singleton_keys]] = -1 - free_slots
        self.key_in_slot[free_slots] = singleton_keys

    def _place(
        self, pending_keys: np.ndarray, hashes: np.ndarray, buckets: np.ndarray
    ) -> None:
        """Assign collision-free seeds to equal-sized buckets, each given as a row of indices in ``pending_keys``."""
        for seed in itertools.count(1):
            if not len(pending_keys):
                return
            slots = self._displace(hashes[pending_keys], np.array([seed]))
            occupancy = np.bincount(slots.ravel(), minlength=self.size) + (
                self.key_in_slot >= 0
            )
            collision_free = (occupancy[slots] == 1).all(axis=1)
            self.seeds[buckets[pending_keys[collision_free, 0]]] = seed
            self.key_in_slot[slots[collision_free]] = pending_keys[collision_free]
            pending_keys = pending_keys[~collision_free]

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            mix64(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO) % self.size
        ).astype(np.int64)

    def slots(self, values: pa.BinaryArray) -> np.ndarray:
        hashes = hash_values(values)
        seeds = self.seeds[hashes % self.size]
        return np.where(seeds < 0, -1 - seeds, self._displace(hashes, seeds))

    def find(self, values: pa.BinaryArray) -> np.ndarray:
        """Return the index of each value in ``keys``, or -1 if it is not found."""
        candidates = self.key_in_slot[self.slots(values)]
        return np.where(
            pc.equal(self.keys.take(candidates), values).to_numpy(zero_copy_only=False),
            candidates,
            -1,
        )
