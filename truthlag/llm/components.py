"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partially aggregated minimum and a join, so adjacency lists are never collected.
The number of iterations is logarithmic in the longest path, and each one is materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.llm.documents import prepare_skew_join
from truthlag.session import materialize_as_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``pairs`` is an edge list with two numeric id columns. Roots have no output row of their own.
    """
    edges = materialize_as_parquet(_orient_edges(pairs))
    while not _is_star_forest(edges):
        num_edges = edges.count()
        edges = materialize_as_parquet(
            _small_star(_large_star(edges, num_edges), num_edges)
        )
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    node = F.greatest(*pairs.columns).alias("node")
    root = F.least(*pairs.columns).alias("root")
    return pairs.select(node, root).filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("points").alias("points")
    )
    return degrees.filter("points and n > 1").count() == 0


def _min_roots(edges: DataFrame, num_edges: int) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("least")), num_edges
    )


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    next_roots = _min_roots(edges, num_edges).withColumnRenamed("node", "root")
    joined = edges.join(next_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_roots(edges, num_edges), "node")
    return _orient_edges(
        joined.selectExpr("if(root = least, node, root) as node", "least")
    )
