"""Build duplicate clusters from edges between distinct contents, without enumerating all pairs in a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.operators.components import connected_components
from tickstrata.operators.skew import salted_join
from tickstrata.sources.scratch import materialize


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` and ``component_id``, the component's smallest ``least_id``.

    ``edges`` must have ``node`` and ``centre`` columns. ``nodes`` is scanned more than once and is never broadcast.
    """
    roots = connected_components(edges, "node", "centre")
    members = roots.unionByName(
        roots.select(F.col("component").alias("node"), "component").distinct()
    )
    connected_nodes = materialize(
        members.join(nodes.select("node", "least_id").hint("merge"), "node")
    )
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labels = salted_join(
        connected_nodes.drop("least_id"),
        component_ids.hint("merge"),
        ["component"],
        "node",
    )
    return nodes.join(labels.hint("merge"), "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "least_id"),
        }
    )
