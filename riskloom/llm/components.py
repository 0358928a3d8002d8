"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from riskloom.llm.corpus import checkpoint_and_count
from riskloom.staging import Counted, broadcast_if_small


def find_connected_components(edges: DataFrame) -> Counted:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the longest path
    length, and each iteration is checkpointed. A node's adjacency list is never materialized.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    current_edges = checkpoint_and_count(
        edges.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(current_edges.rows):
        current_edges = _small_star(_large_star(current_edges.rows).rows)
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    The aggregate is checkpointed so that Spark can split skewed partitions in the join.
    """
    min_neighbours = checkpoint_and_count(
        edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("least"))
    )
    return edges.join(broadcast_if_small(min_neighbours), "node")


def _large_star(edges: DataFrame) -> Counted:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return checkpoint_and_count(
        larger_neighbours.select("neighbour", "least").toDF("node", "root").distinct()
    )


def _small_star(edges: DataFrame) -> Counted:
    smaller_neighbours = _with_min_neighbour(edges.toDF("node", "neighbour"))
    new_edges = smaller_neighbours.select(
        explode(array("node", "neighbour")), "least"
    ).toDF("node", "root")
    return checkpoint_and_count(new_edges.filter("node != root").distinct())
