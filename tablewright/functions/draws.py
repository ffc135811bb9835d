"""Deterministic random values derived from a row key, a salt and a seed.

``rand(seed)`` depends on partitioning and row order, so results can change after a task retry or
cluster resize. Hashing the key avoids this. Different salts produce independent values.
"""

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 42


def ticket(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform 64-bit integer. Integer keys are permuted, so never collide."""
    digest = hashlib.sha256(f"{seed}:{salt}".encode()).digest()
    return xxhash64(lit(int.from_bytes(digest[:8], signed=True)), key)


def uniform(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(ticket(key, salt, seed), 11) * 2.0**-53


def normal(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a standard normal double using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(key, f"{salt}:radius", seed)))
    return radius * cos(math.tau * uniform(key, f"{salt}:angle", seed))
