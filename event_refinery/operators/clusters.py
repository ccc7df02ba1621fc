"""Cluster holds that are connected by a shared event id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from event_refinery.lineage import materialize
from event_refinery.operators.joins import (
    broadcast_if_small,
    join_salted,
    salt,
    build_salted_summaries,
)
from event_refinery.sources.workspace import iterate_until


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``: the minimum of each edge's ``node`` and all of that node's neighbours."""
    salt_col = salt("neighbour")
    min_node = least(F.min("neighbour"), col("node")).alias("lowest")
    return join_salted(
        edges,
        build_salted_summaries(edges, "node", salt_col, min_node),
        "node",
        salt_col,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.union(edges.select("neighbour", "node"))
    return (
        _with_min_neighbour(bidirectional_edges)
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("node"), col("lowest").alias("neighbour"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, replacing the original edges."""
    source_node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("lowest").alias("neighbour"))
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select("node", lit(1).alias("points")).union(
        edges.select("neighbour", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node.

    ``edges`` must point from a ``node`` to a smaller ``neighbour``. Alternates the large-star and
    small-star operations of Kiveris et al. (2014), which takes a logarithmic number of iterations
    on long chains and never increases the number of edges.
    """
    stars = iterate_until(
        edges.distinct(), lambda current: _small_star(_large_star(current)), _are_stars
    )
    members = stars.select("node", col("neighbour").alias("component"))
    return members.union(members.select("component", "component").distinct())


def cluster_holds_by_shared_event_id(publications: DataFrame) -> DataFrame:
    """Return the cluster id and size for each hold that shares an ``eventId`` with another hold."""
    pairs = materialize(publications.select("eventId", "holdId").dropna().distinct())
    salt_col = salt("holdId")
    shared_event_ids = build_salted_summaries(
        pairs,
        "eventId",
        salt_col,
        F.min("holdId").alias("neighbour"),
        count("*").alias("holds"),
    ).filter(col("holds") > 1)
    # Link each hold to the event's minimum hold id to connect them without generating every pair.
    edges = (
        join_salted(pairs, broadcast_if_small(shared_event_ids), "eventId", salt_col)
        .filter(col("holdId") != col("neighbour"))
        .select(col("holdId").alias("node"), "neighbour")
    )
    holds = connected_components(edges).toDF("holdId", "cluster_id")
    cluster_sizes = build_salted_summaries(
        holds, "cluster_id", salt_col, count("*").alias("cluster_size")
    )
    return join_salted(holds, cluster_sizes, "cluster_id", salt_col).select(
        "holdId", "cluster_id", "cluster_size"
    )
