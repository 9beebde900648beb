"""Deterministic fault injection for testing the robustness of a model and its monitoring.

The faults applied to a row depend only on the seed and its ``keys``, which must be unique.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from truthlag.functions.chance import check_probability, uniform
from truthlag.functions.parsing import quoted
from truthlag.functions.times import SECOND, to_micros


def inject_nulls(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    probability: float,
    seed: int = 0,
) -> DataFrame:
    """Set each value in ``columns`` to null with the given probability, element-wise for arrays."""
    check_probability(probability)

    def mask_value(value: Column, *extra_keys: Column) -> Column:
        return F.when(uniform(seed, *keys, *extra_keys) >= probability, value)

    def mask_column(name: str) -> Column:
        column = F.col(quoted(name))
        if isinstance(df.schema[name].dataType, ArrayType):
            return F.transform(
                column, lambda value, i: mask_value(value, F.lit(name), i)
            )
        return mask_value(column, F.lit(name))

    return (
        df.withColumns({name: mask_column(name) for name in columns})
        if probability
        else df
    )


def add_clock_skew(
    timestamp: Column | str, keys: Sequence[Column | str], seconds: int, seed: int = 0
) -> Column:
    """Shift the timestamp by a uniformly random whole number of seconds in [-seconds, seconds)."""
    if seconds < 0:
        raise ValueError("the greatest shift must not be negative")
    shift = F.floor(uniform(seed, *keys) * (2 * seconds)) - seconds if seconds else 0
    return F.timestamp_micros(F.unix_micros(timestamp) + shift * to_micros(SECOND))
