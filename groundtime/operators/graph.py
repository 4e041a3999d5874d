"""Iterative graph algorithms built on joins. Each runs to convergence, staging its state to truncate the lineage."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.operators.skew import Lookup
from groundtime.sources.scratch import rolling_folders, stage, stage_and_measure

_HOPS_PER_STAGE = 3


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, next_label: Column
) -> DataFrame:
    """Compute the minimum `label` propagated to each `node` from `seeds` (Bellman-Ford). Unreachable nodes are omitted.

    `edges` are directed from `from_node` to `to_node` and are read at every hop, so they should be staged.
    `next_label` is the value of a `label` after traversing an edge, and must be greater than that label.
    """
    current = F.struct("node", "label", F.lit(False).alias("improved"))
    candidate = F.struct(
        F.col("to_node").alias("node"),
        next_label.alias("label"),
        F.lit(True).alias("improved"),
    )
    labels = seeds.withColumn("improved", F.lit(True))
    staging_dirs = rolling_folders(seeds.sparkSession)
    while True:
        for _ in range(_HOPS_PER_STAGE):
            labels = (
                labels.join(edges, F.expr("improved and node = from_node"), "left")
                .select(F.inline(F.array(current, candidate)))
                .filter("node is not null")
                .groupBy("node")
                .agg(F.min(F.struct("label", "improved")).alias("best"))
                .select("node", "best.*")
            )
        labels, improved_count = stage_and_measure(
            labels, F.count_if("improved"), next(staging_dirs)
        )
        if not improved_count:
            return labels.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component (`target`). These root nodes have no row of their own.

    `edges` are directed from a `node` to a smaller `target`. The small-star and large-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a star.
    The number of steps is logarithmic in the path length, and no component is ever collected in one place.
    """
    staging_dirs = rolling_folders(edges.sparkSession, live=3)
    for step in cycle([_small_star, _large_star]):
        edges = stage(edges.distinct(), next(staging_dirs))
        non_star_nodes = Lookup(_find_non_star_nodes(edges), next(staging_dirs))
        if non_star_nodes.is_empty():
            return edges
        edges = step(edges, non_star_nodes)


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that are neither the root nor a leaf of a star, each with its minimum neighbour as `lowest`."""
    return (
        edges.selectExpr("explode(array(node, target)) as end_node", "target")
        .groupBy("end_node")
        .agg(F.min("target").alias("lowest"), F.count("*").alias("degree"))
        .filter("lowest < end_node and degree > 1")
        .drop("degree")
    )


def _small_star(edges: DataFrame, unsettled: Lookup) -> DataFrame:
    """Connect each node's other targets to its minimum target."""
    joined = unsettled.join(
        edges.withColumn("end_node", F.col("node")), ["end_node"], "left"
    )
    return joined.selectExpr(
        "if(target > lowest, target, node) as node",
        "coalesce(lowest, target) as target",
    )


def _large_star(edges: DataFrame, unsettled: Lookup) -> DataFrame:
    """Reconnect each node to its target's minimum neighbour."""
    joined = unsettled.join(
        edges.withColumn("end_node", F.col("target")), ["end_node"], "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, target) as target")
