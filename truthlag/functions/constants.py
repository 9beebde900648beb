"""Helpers for embedding small Python values, such as model weights, in a query plan."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would recompute it on every use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row to select literals from. Unlike a Python list, it needs no Python worker."""
    return spark.range(0, 1, 1, 1)


def literal_df(spark: SparkSession, rows: Sequence[Mapping], schema: str) -> DataFrame:
    return single_row_df(spark).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"select inline(cast(array() as array<struct<{schema}>>)) limit 0")
