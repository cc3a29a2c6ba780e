"""Minimal perfect hashing by hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets. Each bucket gets a pilot: a seed that maps its keys to free
slots or, for a single-key bucket, the slot itself encoded as a negative number. ``n`` keys fill
slots 0 to ``n - 1``, and each lookup reads a single pilot.
"""

import numpy as np

from curbline.llm.batches import sizes_to_offsets
from curbline.llm.words import mix64

PILOT = np.dtype("<i4")


def n_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def bucket_indices(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each 64-bit key, which selects its pilot."""
    return (mix64(keys) % n_buckets(n_keys)).astype(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. Unknown keys map to arbitrary slots."""
    return np.where(
        pilots < 0, ~pilots, _displace(keys, pilots.astype(np.uint64), n_keys)
    )


def build(keys: np.ndarray) -> np.ndarray:
    """Build the pilot table for distinct 64-bit keys.

    The largest buckets are placed first, while most slots are still free.
    """
    if len(np.unique(keys)) < len(keys):
        raise ValueError("The keys of a perfect hash must be distinct")
    bucket_ids = bucket_indices(keys, len(keys))
    sizes = np.bincount(bucket_ids, minlength=n_buckets(len(keys)))
    keys_by_bucket = keys[np.argsort(bucket_ids)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(len(keys), bool)

    for size in range(sizes.max(), 1, -1):
        pending, seed = np.flatnonzero(sizes == size), 0
        while len(pending):
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = _displace(bucket_keys, np.array([seed], np.uint64), len(keys))
            is_first_in_slot = np.zeros(slots.size, bool)
            is_first_in_slot[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_in_slot.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            pilots[pending[is_placed]], occupied[slots[is_placed]] = seed, True
            pending, seed = pending[~is_placed], seed + 1

    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _displace(keys: np.ndarray, seeds: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(keys ^ mix64(seeds + 1)) % n_keys).astype(np.int64)
