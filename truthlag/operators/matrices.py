"""Confusion matrices in long format: key columns, ``actual``, ``predicted`` and the count ``n``.

In this format, merging matrices with different classes is a plain sum that Spark pre-aggregates,
and new classes need no special handling. Nested maps are only used to read and write messages.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.parsing import has_valid_counts, parse_matrix
from truthlag.functions.times import enclosing_windows, window_end, window_start
from truthlag.operators.records import with_column_evaluated_once, decode, encode
from truthlag.schemas import MATRIX

WINDOW_KEYS = ("window_start", "window_end")
CELL_KEYS = ("actual", "predicted")


def count_cells(
    outcomes: DataFrame,
    width: timedelta,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count outcomes per tumbling window of ``time_stamp``, ``by`` columns and cell."""
    count_expr = F.sum(weight) if weight else F.count("*")
    cells = outcomes.groupBy(*by, window_start("time_stamp", width), *CELL_KEYS).agg(
        count_expr.alias("n")
    )
    return cells.select(
        *by, "window_start", window_end("window_start", width), *CELL_KEYS, "n"
    )


def merge_cells(
    cells: DataFrame, width: timedelta, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Sum cells into the window containing their ``window_start``, with any extra aggregates."""
    merged = (
        cells.filter(F.col("window_start").isNotNull())
        .groupBy(*by, window_start("window_start", width), *CELL_KEYS)
        .agg(
            F.sum("n").alias("n"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )
    end = window_end("window_start", width)
    return merged.select(*by, "window_start", end, *CELL_KEYS, "n", *extra_aggs)


def roll_up_windows(cells: DataFrame, widths: Sequence[timedelta]) -> DataFrame:
    """Roll up cells from the shortest window width to all widths in one small shuffle."""
    exploded = cells.select(enclosing_windows("window_start", widths), *CELL_KEYS, "n")
    return exploded.groupBy(*WINDOW_KEYS, *CELL_KEYS).agg(F.sum("n").alias("n"))


def fill_missing_cells(
    cells: DataFrame, keys: Sequence[str], square: bool = False
) -> DataFrame:
    """Add the missing cells of each matrix with a count of 0.

    The result is the cross product of the matrix's actual and predicted classes or, if ``square``,
    of all its classes. It is meant for display: metrics do not need the zeros.
    """
    exploded = cells.selectExpr(
        "*", "posexplode(array(actual, predicted)) as (side, class_key)"
    )
    classes = exploded.groupBy(*keys, "class_key").agg(
        F.expr(
            "map_from_entries(collect_list(if(side = 0, struct(predicted, n), null))) as row"
        ),
        F.expr(f"any(side = 0 or {square}) as is_row"),
        F.expr(f"any(side = 1 or {square}) as is_column"),
    )
    column_classes = F.expr("collect_list(if(is_column, class_key, null))").over(
        Window.partitionBy(*keys)
    )
    matrix_rows = classes.withColumn("columns", column_classes).filter("is_row")
    grid = matrix_rows.selectExpr(
        *keys, "row", "class_key as actual", "explode(columns) as predicted"
    )
    return grid.selectExpr(
        *keys, *CELL_KEYS, "nvl(try_element_at(row, predicted), 0) as n"
    )


def nest_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per matrix with ``total`` and ``confusion_matrix`` ({actual: {predicted: n}}).

    Classes are sorted so that equal matrices serialize identically.
    """
    matrix_rows = (
        cells.repartition(*keys)
        .groupBy(*keys, "actual")
        .agg(
            F.expr("sort_array(collect_list(struct(predicted, n))) as row"),
            F.expr("sum(n) as n"),
        )
    )
    by_actual = F.expr(
        "map_from_entries(sort_array(collect_list(struct(actual, row))))"
    )
    matrix = F.transform_values(by_actual, lambda _, row: F.map_from_entries(row))
    return matrix_rows.groupBy(*keys).agg(
        matrix.alias("confusion_matrix"), F.expr("sum(n) as total")
    )


def encode_matrices(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Serialize one matrix per window and ``by`` group to a JSON ``payload``."""
    return nest_cells(cells, [*by, *WINDOW_KEYS]).select(
        *by, *WINDOW_KEYS, encode(*WINDOW_KEYS, "confusion_matrix")
    )


def decode_matrices(messages: DataFrame) -> DataFrame:
    """Parse each message into its window and a nested ``matrix`` map, which is null if invalid."""
    parsed = with_column_evaluated_once(
        decode(messages, MATRIX), "matrix", parse_matrix("confusion_matrix")
    )
    valid_matrix = F.when(has_valid_counts("matrix"), F.col("matrix"))
    return with_column_evaluated_once(parsed, "matrix", valid_matrix).drop(
        "payload", "confusion_matrix"
    )


def matrix_total() -> Column:
    """Return the sum of all counts in the nested ``matrix``, or null if it has no cells."""
    counts = "flatten(transform(map_values(matrix), row -> map_values(row)))"
    return F.expr(
        f"reduce({counts}, bigint(null), (sum, n) -> nvl(sum, 0) + nvl(bigint(n), 0))"
    )


def matrix_diagonal() -> Column:
    """Return the number of correct predictions in the nested ``matrix``."""
    diagonal = "map_values(transform_values(matrix, (actual, row) -> try_element_at(row, actual)))"
    return F.expr(f"reduce({diagonal}, 0L, (sum, n) -> sum + nvl(bigint(n), 0))")


def explode_matrices(matrices: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``matrix`` to one row per cell, keeping explicit zeros and treating null counts as 0.

    With ``keep_empty``, a null or empty matrix or matrix row is kept with a null ``predicted``.
    """
    explode_func = "explode_outer" if keep_empty else "explode"
    matrix_rows = matrices.selectExpr(
        "* except (matrix)", f"{explode_func}(matrix) as (actual, row)"
    )
    cells = matrix_rows.selectExpr(
        "* except (row)", f"{explode_func}(row) as (predicted, n)"
    )
    return cells.withColumn("n", F.expr("bigint(nvl(n, 0))"))


def message_cells(messages: DataFrame) -> DataFrame:
    """Return the unmerged cells of all messages with a valid matrix."""
    return explode_matrices(decode_matrices(messages))
