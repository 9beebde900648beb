"""Confusion matrix analysis. Inputs are merged cells, with ``keys`` identifying each matrix."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from truthlag.operators.matrices import CELL_KEYS
from truthlag.session import ship_package


def top_misclassifications(
    cells: DataFrame, keys: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return the largest off-diagonal cells of each matrix, with their share of its errors."""
    matrix_window = Window.partitionBy(*keys)
    ranked = cells.where("n > 0 and actual != predicted").select(
        *keys,
        F.row_number()
        .over(matrix_window.orderBy(F.desc("n"), *CELL_KEYS))
        .alias("place"),
        *CELL_KEYS,
        "n",
        (F.col("n") / F.sum("n").over(matrix_window)).alias("error_share"),
    )
    return ranked.where(F.col("place") <= top_n)


def group_confused_classes(
    cells: DataFrame, keys: Sequence[str], min_count: int = 2, min_percent: int = 3
) -> DataFrame:
    """Group confused classes into connected components, each keyed by its smallest class key.

    Two classes share an edge if they are confused, in either direction, at least ``min_count``
    times and in at least ``min_percent`` of their actual outcomes. The percentage limits a matrix
    to ``100 / min_percent`` edges per class, so a single task can traverse its whole graph.
    """
    if min_percent <= 0:
        raise ValueError("min_percent must be positive")
    ship_package(cells.sparkSession)
    directed_edges = cells.repartition(*keys).select(
        *keys,
        "n",
        F.inline(
            F.array(
                F.expr(
                    "struct(actual as class_key, predicted as other, n as as_actual)"
                ),
                F.expr(
                    "struct(predicted as class_key, actual as other, 0L as as_actual)"
                ),
            )
        ),
    )
    edge_counts = directed_edges.groupBy(*keys, "class_key", "other").agg(
        F.sum("n").alias("mutual"), F.sum("as_actual").alias("as_actual")
    )
    class_window = Window.partitionBy(*keys, "class_key")
    pair_window = Window.partitionBy(*keys, F.sort_array(F.array("class_key", "other")))
    with_totals = edge_counts.withColumn(
        "own_total", F.sum("as_actual").over(class_window)
    ).withColumn("joint_total", F.sum("own_total").over(pair_window))
    meets_thresholds = (
        f"mutual >= {min_count} and mutual * 100 >= joint_total * {min_percent}"
    )
    adjacency = with_totals.groupBy(*keys, "class_key").agg(
        F.expr(
            f"collect_list(if(other != class_key and {meets_thresholds}, other, null)) as links"
        )
    )

    @F.pandas_udf(
        "array<struct<class_key string, group_key string, group_size bigint>>"
    )
    def find_components(graphs: pd.Series) -> pd.Series:
        return graphs.map(_find_connected_components)

    # Keep isolated classes, which include most spurious labels, out of their matrix's graph.
    graphs = adjacency.groupBy(
        *keys, F.expr("if(size(links) = 0, class_key, null)")
    ).agg(F.expr("collect_list(struct(class_key, links)) as graph"))
    grouped = graphs.withColumn("members", find_components("graph"))
    return grouped.select(*keys, F.inline_outer("members"))


def _find_connected_components(graph: Iterable[dict]) -> list[dict]:
    adjacency = {node["class_key"]: node["links"] for node in graph}
    unvisited = set(adjacency)
    components = defaultdict(list)
    for root in sorted(adjacency):
        frontier = {root} & unvisited
        while frontier:
            components[root] += frontier
            unvisited -= frontier
            frontier = {
                neighbour for member in frontier for neighbour in adjacency[member]
            } & unvisited
    return [
        {"class_key": member, "group_key": root, "group_size": len(members)}
        for root, members in components.items()
        for member in members
    ]
