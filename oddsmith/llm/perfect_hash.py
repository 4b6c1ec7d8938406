"""A minimal perfect hash function for one shard of digests (BBHash; Limasset et al., 2017).

At each level, keys are hashed into a bit array. Keys that do not collide set their bit, and
colliding keys move on to the next level. A key's slot is the rank of its bit (the number of set
bits before it), so n keys map to slots 0 to n - 1 using about 3.3 bits per key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as each level's size in bits and the packed bit arrays."""

    levels: Sequence[int]
    bits: bytes

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> "PerfectHash":
        """Build the hash function for a list of distinct keys."""
        if len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = [np.zeros(0, bool)]
        pending = np.arange(len(keys))
        while pending.size:
            size = BITS_PER_KEY * pending.size
            positions = _hash_positions(keys, pending, len(levels) - 1, size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        return cls(
            list(map(len, levels[1:])), np.packbits(np.concatenate(levels)).tobytes()
        )

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Keys outside the original key set get an arbitrary slot or -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        offset, pending = 0, np.arange(len(keys))
        for level, size in enumerate(self.levels):
            positions = offset + _hash_positions(keys, pending, level, size)
            is_set = bits[positions]
            slots[pending[is_set]] = ranks[positions[is_set]]
            offset, pending = offset + size, pending[~is_set]
        return slots


def _hash_positions(
    keys: Sequence[bytes], indices: np.ndarray, level: int, size: int
) -> np.ndarray:
    return np.fromiter(
        (xxh3_64_intdigest(keys[i], level) % size for i in indices), np.int64
    )
