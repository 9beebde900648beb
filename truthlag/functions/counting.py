"""Weighted aggregates over rows that each represent multiple records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(weight_col: Column | str) -> Column:
    """Sum the weights, returning 0 instead of null."""
    return F.zeroifnull(F.sum(weight_col))


def sum_where(condition: Column, weight_col: str) -> Column:
    """Sum the weights of rows matching the condition, returning 0 instead of null."""
    return total(F.when(condition, F.col(weight_col)))


def is_correct(prediction_col: str = "prediction") -> Column:
    return F.col(prediction_col) == F.col("true_label")
