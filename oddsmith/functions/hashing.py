"""Deterministic pseudorandom values computed by hashing a seed and a row key.

Unlike `rand`, the values do not depend on partitioning or row order, so they are stable across
task retries and job reruns.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.values import ColumnOrName, as_column

_MANTISSA_BITS = 53


def seeded_digest(seed: int, key: ColumnOrName) -> Column:
    """Return the hex MD5 of `seed:key`, a pseudorandom sort key that any tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))


def seeded_uniform(seed: int | str, *keys: ColumnOrName) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different seeds give independent values."""
    bits = F.xxhash64(F.xxhash64(F.lit(str(seed)), *keys))
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeded_uniform_from_hashes(seed: int, hashes: np.ndarray) -> np.ndarray:
    """Map uint64 key hashes to [0, 1). A NumPy analogue of `seeded_uniform` for use in tasks."""
    bits = splitmix64_mix(hashes + np.uint64(seed)) >> np.uint64(64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
