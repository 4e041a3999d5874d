"""Connect matching members of arbitrarily large groups without materializing all pairs.

Each group is hash-partitioned into task-sized tiles, and one random member, the anchor, is replicated
to every tile. If the group consists of near duplicates, they all connect to the anchor in linear time.
Only members not connected to it are then compared with the other tiles, so no connection is missed.
If there are many of those, a candidate filter first prunes the ones that provably have no further edges.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.batches import find_group_offsets, rebatch_by_key
from groundtime.llm.components import connected_components, union_components
from groundtime.operators.skew import Lookup
from groundtime.sources.scratch import stage, stage_and_measure

# Takes rows with their detail columns and returns a vectorized match predicate over two arrays of row indices.
Matcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes each `node` with its component's `root` and returns every `node` that may have an edge to another component.
# `leads` must be true for at least one endpoint of any such edge.
CandidateFilter = Callable[[DataFrame], DataFrame]

_CELL_KEY = ("group", "tile", "other_tile")
# Running the candidate filter on a member costs about as much as comparing it with this many tiles.
_TILES_PER_FILTER_PASS = 4


def find_spanning_edges(
    members: DataFrame,
    details_df: DataFrame,
    matcher: Matcher,
    candidate_filter: CandidateFilter,
    tile_weight: int,
) -> DataFrame:
    """Return edges (`node`, `other`) that connect every matching pair in a group not pruned by `candidate_filter`.

    `members` has `group`, `node` and a `weight` of at least 1; `tile_weight` is the target total per tile.
    `details_df` has `node` and the columns that `matcher` reads. Singleton groups are never joined to it.
    """
    group_lookup = Lookup(
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / tile_weight).alias("tiles"),
            F.min_by("node", F.xxhash64("group", "node")).alias("anchor"),
        )
        .filter("size > 1")
        .drop("size")
    )
    tiled_df = group_lookup.join(members, ["group"]).selectExpr(
        "*",
        "explode(if(node = anchor, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))) as tile",
    )
    remaining_tiles_expr = F.ceil(
        F.avg(F.when(F.col("tiles") > 1, F.expr("if(root = anchor, 0, tiles - 1)")))
    )
    intra_tile_df = _assign_cell_roots(
        tiled_df.selectExpr("*", "tile as other_tile", "node as root"),
        details_df,
        matcher,
    )
    roots_df, avg_remaining_tiles = stage_and_measure(
        intra_tile_df.filter("root != node or tiles > 1"), remaining_tiles_expr
    )

    edges_df = roots_df.selectExpr("node", "root as other")
    if not avg_remaining_tiles:
        return edges_df
    candidates_df = roots_df.filter("tiles > 1").selectExpr(
        "group", "node", "weight", "root", "true as leads"
    )
    if avg_remaining_tiles > _TILES_PER_FILTER_PASS:
        candidates_df = _filter_candidates(
            candidates_df.drop("root", "leads"), edges_df, candidate_filter
        )
    cross_tile_df = _assign_cell_roots(
        _remaining_cells(stage(candidates_df.distinct()), tile_weight),
        details_df,
        matcher,
    )
    return edges_df.unionByName(cross_tile_df.selectExpr("node", "root as other"))


def assign_tile_cells(members: DataFrame) -> DataFrame:
    """Hash each member to a tile (`own`) and replicate it to every cell (`tile`, `other_tile`) involving that tile.

    The `loose` members are spread over `loose_tiles` tiles, which are paired with all tiles. The other members
    need not be compared with each other, so their `tiles` are paired only with the `loose` tiles.
    """
    return members.selectExpr(
        "*",
        "if(loose, pmod(xxhash64(node), loose_tiles), loose_tiles + pmod(xxhash64(node), tiles)) as own",
        "explode(sequence(0, loose_tiles - 1 + if(loose, tiles, 0))) as met",
    ).selectExpr("*", "least(own, met) as tile", "greatest(own, met) as other_tile")


def _filter_candidates(
    members: DataFrame, edges_df: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return the `members` that pass the filter, with `root` set to their connected component across all groups."""
    nodes_df = (
        members.select("node")
        .distinct()
        .join(connected_components(edges_df), "node", "left")
    )
    roots_df = stage(nodes_df.selectExpr("node", "coalesce(component, node) as root"))
    return members.join(roots_df.join(candidate_filter(roots_df), "node"), "node")


def _remaining_cells(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign members to the cells needed to find all remaining edges.

    Each such edge has an endpoint outside the group's highest-weight component (the new `anchor`) and an endpoint
    with `leads` set. Whichever of those two sets has the lower total weight is compared with all members.
    """
    total_weight = F.sum("weight")
    leader_weight = F.sum("leading")
    non_anchor_weight = total_weight - F.max("weight")
    layout_lookup = Lookup(
        members.groupBy("group", "root")
        .agg(
            total_weight.alias("weight"), F.expr("sum(if(leads, weight, 0)) as leading")
        )
        .groupBy("group")
        .agg(
            F.max_by("root", F.struct("weight", "root")).alias("anchor"),
            (leader_weight < non_anchor_weight).alias("by_leaders"),
            F.ceil(F.least(leader_weight, non_anchor_weight) / tile_weight).alias(
                "loose_tiles"
            ),
            F.ceil(
                (total_weight - F.least(leader_weight, non_anchor_weight)) / tile_weight
            ).alias("tiles"),
        )
        .filter("loose_tiles > 0")
    )
    flagged_df = layout_lookup.join(members, ["group"]).withColumn(
        "loose", F.expr("if(by_leaders, leads, root != anchor)")
    )
    return assign_tile_cells(flagged_df).select(*_CELL_KEY, "node", "root", "anchor")


def _assign_cell_roots(
    cells_df: DataFrame, details_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Assign one `root` per connected component of each cell. The anchor is the root of its own component."""
    passthrough_columns = cells_df.drop("root").columns

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, _CELL_KEY):
            root_rows = _find_root_rows(table, matcher(table))
            yield from table.select(passthrough_columns).append_column(
                "root", table["root"].take(root_rows)
            ).to_batches()

    return (
        cells_df.join(details_df, "node")
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, F.expr("root != anchor"), "root")
        .mapInArrow(assign_roots, cells_df.select(*passthrough_columns, "root").schema)
    )


def _find_root_rows(table: pa.Table, match_pairs: Callable) -> np.ndarray:
    """Return the row index of each row's component root.

    Compares rows at offsets 1, 2, 3... within each cell, vectorized across cells, skipping already connected pairs.
    """
    cell_offsets = find_group_offsets(table, _CELL_KEY)
    component_offsets = find_group_offsets(table, [*_CELL_KEY, "root"])
    cell_ends = np.repeat(cell_offsets[1:], np.diff(cell_offsets))
    roots = np.repeat(component_offsets[:-1], np.diff(component_offsets))
    rows = np.arange(table.num_rows)
    for offset in range(1, np.diff(cell_offsets).max()):
        rows = rows[rows + offset < cell_ends[rows]]
        candidate_rows = rows[roots[rows] != roots[rows + offset]]
        if len(candidate_rows):
            matched_rows = candidate_rows[
                match_pairs(candidate_rows, candidate_rows + offset)
            ]
            roots = union_components(roots, matched_rows, matched_rows + offset)
    return roots
