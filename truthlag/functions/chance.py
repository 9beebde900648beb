"""Deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11
    ) / float(2**53)


def check_probability(probability: float) -> None:
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability must lie between 0 and 1, not {probability}")
