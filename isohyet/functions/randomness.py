"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand``, they are stable under reordering, repartitioning and recomputation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42
_MANTISSA_BITS = 53


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key, independent across salts and seeds."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
