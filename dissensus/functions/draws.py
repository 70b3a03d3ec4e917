"""Deterministic pseudorandom numbers derived by hashing a seed and a row key.

Spark's built-in generators depend on partitioning, so a retried task could produce different
values. Hash-based values are stable across retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def hash_to_int64(seed: int, *key_cols: str) -> Column:
    """Hash the seed and key columns to a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed), *key_cols)


def hash_to_uniform(seed: int, *key_cols: str) -> Column:
    """Hash the seed and key columns to a uniformly distributed double in (0, 1]."""
    return (
        F.shiftrightunsigned(hash_to_int64(seed, *key_cols), 64 - _MANTISSA_BITS) + 1
    ) / 2.0**_MANTISSA_BITS
