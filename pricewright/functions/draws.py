"""Deterministic pseudorandom numbers derived from a hash of a seed and the row key.

Unlike ``rand``, the values are stable across repartitioning and task retries. ``purpose`` salts the
hash, so values for different purposes are independent even with the same seed. For example, a
sample of the holdout set is not biased by the split that produced it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53


def random_long(key_cols: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key_cols)


def random_fraction(key_cols: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(random_long(key_cols, seed, purpose), 64 - DOUBLE_BITS)
    return bits / float(2**DOUBLE_BITS)
