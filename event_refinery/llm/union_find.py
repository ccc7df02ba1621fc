"""Find connected components of linked documents using union-find."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from event_refinery.llm.tasks import map_groups
from event_refinery.operators.clusters import connected_components

EDGES_PER_TASK = 1_000_000


def find_local_components(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Map each non-root ``doc_id`` to the smallest id in its connected component, as ``linked_to``.

    Each pass unions all edges at once, attaching the higher root to the lower, then applies path compression.
    """
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(ids))
    edges = nodes.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent < np.arange(len(ids))
    return pa.table({"doc_id": ids[is_non_root], "linked_to": ids[parent[is_non_root]]})


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run :func:`find_local_components` over a materialized edge table of ``doc_id`` and ``linked_to``.

    Each task processes a bounded partition of the edges, hashed on both endpoints to avoid skew from high-degree
    documents. Components from different partitions are then merged wherever they share a document.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    local_components = map_groups(
        edges.withColumn(
            "share", pmod(xxhash64("doc_id", "linked_to"), lit(num_partitions))
        ),
        ["share"],
        lambda partition: find_local_components(
            partition["doc_id"].to_numpy(), partition["linked_to"].to_numpy()
        ),
        "doc_id long, linked_to long",
        num_partitions,
    )
    if num_partitions == 1:
        return local_components
    components = connected_components(local_components.toDF("node", "neighbour")).toDF(
        "doc_id", "linked_to"
    )
    return components.filter(col("doc_id") != col("linked_to"))
