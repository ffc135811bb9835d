"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from tablewright.llm.grouping import with_group_aggregates
from tablewright.storage import drop_unused_scratch_tables, materialize, scoped


@scoped
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``edges`` has two id columns. The number of iterations is logarithmic in the longest path and
    the edge count never grows. Each iteration is materialized, so losing an executor recomputes
    at most one.
    """
    stars = materialize(_orient_edges(edges))
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
        drop_unused_scratch_tables(stars)
    return stars


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    directed = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return directed.filter(col("node") != col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", col("neighbour"), lowest=F.min("neighbour")
    )
    larger_neighbours = edges_with_min.filter(col("neighbour") > col("node"))
    return _orient_edges(
        larger_neighbours.select("neighbour", least("node", "lowest").alias("lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_aggregates(
        edges, "node", col("root"), lowest=F.min("root")
    )
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return _orient_edges(edges_with_min.select(relinked_node.alias("moved"), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other edge."""
    has_smaller_neighbour = bool_or(col("neighbour") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbour & (count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").count() == 0
