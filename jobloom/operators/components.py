"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
and the number of iterations scales with the logarithm of a component's size rather than with its diameter.
Each edge links a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from jobloom.operators import salting
from jobloom.sources.scratch import checkpoint

_NEGLIGIBLE_EDGES = 100


def _with_minimum(
    pairs: DataFrame, group_col: str, member_col: str, hot_threshold: int | None
) -> DataFrame:
    if hot_threshold:
        return salting.with_group_aggregate(
            pairs, group_col, member_col, F.min, "minimum", hot_threshold
        )
    return pairs.withColumn(
        "minimum", F.min(member_col).over(Window.partitionBy(group_col))
    )


def _select_edges(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    return df.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"))


def _large_star(edges: DataFrame, hot_threshold: int | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    This can emit the same edge once per neighbour, so the result is deduplicated only if there are hot nodes.
    """
    bidirectional = edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("hub", "neighbour")
    )
    larger = _with_minimum(bidirectional, "hub", "neighbour", hot_threshold).filter(
        F.col("neighbour") > F.col("hub")
    )
    new_edges = _select_edges(
        larger.withColumn("minimum", F.least("hub", "minimum")), "neighbour", "minimum"
    )
    return new_edges.distinct() if hot_threshold else new_edges


def _small_star(edges: DataFrame, hot_threshold: int | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_minimum = _with_minimum(edges, "node", "parent", hot_threshold)
    child = F.when(F.col("parent") == F.col("minimum"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _select_edges(
        with_minimum.withColumn("moved", child), "moved", "minimum"
    ).distinct()


def _get_graph_stats(edges: DataFrame) -> Row:
    """Return the convergence status (``unfinished``) and the degree threshold for hot nodes (``hot``).

    The graph has not converged while any node has both a parent and another edge. A node is hot if it alone would
    double a task's share of the edges. ``hot`` is null if there is no such node.
    """
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = F.least(
        F.floor(F.sum("edges") / num_partitions) + _NEGLIGIBLE_EDGES,
        F.lit(salting.HOT_GROUP_ROWS),
    )
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees.agg(
        F.bool_or((F.col("has_parent") == 1) & (F.col("edges") > 1)).alias(
            "unfinished"
        ),
        F.when(F.max("edges") >= hot_threshold, hot_threshold).alias("hot"),
    ).first()


def connect(memberships: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Find the connected components of members linked, directly or transitively, by a shared group.

    Returns each linked member as ``node`` with its component's minimum member as ``parent``; that root has no row
    of its own. A group of n members produces n - 1 edges rather than all pairs.
    """
    stars = _with_minimum(
        memberships, group_col, member_col, salting.HOT_GROUP_ROWS
    ).filter(F.col(member_col) != F.col("minimum"))
    return flatten(_select_edges(stars, member_col, "minimum"))


def flatten(edges: DataFrame) -> DataFrame:
    """Link every node directly to its component's minimum node. Input edges must satisfy ``parent < node``."""
    edges = checkpoint(edges.distinct())
    while (stats := _get_graph_stats(edges)).unfinished:
        edges = checkpoint(_small_star(_large_star(edges, stats.hot), stats.hot))
    return edges
