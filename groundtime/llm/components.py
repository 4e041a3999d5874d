"""Connected components of an edge list, computed across the cluster or locally within a task."""

import numpy as np
from pyspark.sql import DataFrame

from groundtime.operators import graph


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (`node`, `other`) edges with its `component`, identified by its smallest node.

    Alternates large-star and small-star steps until every component is a star, so no component is
    ever collected in one place. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    canonical_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) as node", "least(node, other) as target"
    )
    star_edges = graph.connected_components(canonical_edges)
    return star_edges.selectExpr(
        "explode(array(node, target)) as node", "target as component"
    ).distinct()


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find locally on the (`left`, `right`) row pairs and return the smallest index in each row's component."""
    while (disconnected := roots[left] != roots[right]).any():
        left = left[disconnected]
        right = right[disconnected]
        roots = roots.copy()
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
