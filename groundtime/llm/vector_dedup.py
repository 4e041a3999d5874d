"""Near-duplicate detection for embeddings: assign cap filters to each vector, join on them, and verify cosine similarity.

Identical vectors are deduplicated into one node. Large filters are split into tiles, and a pair is
counted only under its largest shared filter. A group of near-duplicates is therefore compared once
even if it shares many filters, links are counted exactly within tasks, and pairs are never shuffled.
The core of a large group skips comparison: by the triangle inequality, all of its pairs are linked.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.llm.batches import find_group_offsets, rebatch_by_key
from groundtime.llm.cap_filters import CapFilters, normalize_rows
from groundtime.llm.components import connected_components, union_components
from groundtime.llm.linking import assign_tile_cells
from groundtime.operators.skew import Lookup
from groundtime.sources.scratch import stage

_CELL_KEY = ("length", "filter", "tile", "other_tile")
_DECODE_BATCH_SIZE = 512
_FILTER_COMPARE_BATCH_SIZE = 512
# Well above the floating-point rounding error of a cosine similarity.
_ROUNDING_MARGIN = 1e-9


def find_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    tile_vectors: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors`.

    Two rows are linked if the double-precision cosine similarity of their `embedding` is at least
    `threshold`. Pairs at the threshold are found with probability `recall`, more similar pairs with
    higher probability, and pairs below it never. `component_id` is the smallest id in the connected
    component, and the row with that id is marked `kept`.

    Rows with a null id are never linked, nor are vectors that are null, empty, zero or contain a null
    or non-finite element. Vectors of different lengths are not linked to each other. Duplicate rows
    are linked like any identical vectors, and rows with the same id share a component. Other columns
    are ignored, and empty input gives empty output. `tile_vectors` bounds memory per task and does
    not affect the result.
    """
    hashed = _with_digest(vectors)
    nodes = stage(
        hashed.filter("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    node_count, dimensions = nodes.agg(
        F.count("*"), F.max(F.array_size("embedding"))
    ).first()
    filters = CapFilters.tuned(dimensions or 0, node_count, threshold, recall, seed)

    listed = stage(_collect_shared_filters(stage(_assign_filters(nodes, filters))))
    cores = stage(_cores(nodes, listed, threshold, tile_vectors))
    verified_edges = _verified(
        _build_comparison_cells(
            nodes, listed.join(cores, "node", "left"), tile_vectors
        ),
        threshold,
    )
    edges = stage(
        verified_edges.unionByName(_build_core_edges(nodes.join(cores, "node")))
    )
    components = connected_components(edges.selectExpr("node", "root as other"))
    duplicates = Lookup(
        nodes.join(
            edges.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
        )
        .join(components, "node", "left")
        .filter("copies > 1 or links > 0 or component is not null")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) as links",
            "coalesce(component, node) as component",
        )
    )
    return duplicates.join(hashed.drop("embedding"), ["digest"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) as n_links",
        "coalesce(component, vec_id) as component_id",
        "coalesce(component = vec_id, true) as kept",
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    is_valid = """vec_id is not null and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"""
    digest = "unhex(lpad(hex(xxhash64(0, embedding)), 16, '0') || lpad(hex(xxhash64(1, embedding)), 16, '0'))"
    return vectors.selectExpr(
        "bigint(vec_id) as vec_id",
        "embedding",
        f"if({is_valid}, {digest}, null) as digest",
    )


def _assign_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = list(filters.codebooks())
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                length_group = pa.table(batch.filter(pc.equal(lengths, length)))
                for sub_batch in length_group.to_batches(_DECODE_BATCH_SIZE):
                    unit_vectors = _to_normalized_matrix(sub_batch["embedding"])
                    for code, codebook in enumerate(codebooks):
                        row_indices, directions = filters.list_decode(
                            unit_vectors, codebook
                        )
                        filter_ids = directions * filters.codes + code
                        yield pa.record_batch(
                            {
                                "node": sub_batch["node"].take(row_indices),
                                "filter": filter_ids,
                            }
                        )

    return nodes.select("node", "embedding").mapInArrow(
        decode_partition, "node bigint, filter bigint"
    )


def _collect_shared_filters(passed: DataFrame) -> DataFrame:
    """Collect the shared `filters` of each `node`, largest first, deduplicating filters with identical members."""
    shared_filters = Lookup(
        passed.groupBy("filter")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter("size > 1")
        .groupBy("size", "first", "members")
        .agg(F.min("filter").alias("filter"))
        .select("filter", "size")
    )
    sorted_filters = F.sort_array(F.collect_set(F.struct(-F.col("size"), "filter")))[
        "filter"
    ]
    return (
        shared_filters.join(passed, ["filter"])
        .groupBy("node")
        .agg(sorted_filters.alias("filters"))
    )


def _cores(
    nodes: DataFrame, listed: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Return each `node` that belongs to a `core`. Core ids are negative so they cannot collide with filter ids.

    In a large group of nodes with the same largest filter, the core is the nodes within half the
    threshold angle of their mean direction. Any two of them are therefore within the threshold angle.
    """
    candidates = listed.selectExpr("node", "-1 - filters[0] as core")
    large_groups = Lookup(
        candidates.groupBy("core")
        .count()
        .filter(F.col("count") > tile_vectors)
        .select("core")
    )
    members = (
        large_groups.join(candidates, ["core"])
        .join(nodes, "node")
        .select("core", "node", _normalize_vector("embedding").alias("unit"))
    )
    centroids = Lookup(
        members.selectExpr("core", "posexplode(unit) as (axis, value)")
        .groupBy("core", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("core")
        .agg(F.expr("sort_array(collect_list(struct(axis, value))).value as total"))
        .select("core", _normalize_vector("total").alias("centre"))
    )
    cosine = F.expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
    is_central = (
        cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    ).eqNullSafe(True)
    flagged = (
        centroids.join(members, ["core"])
        .groupBy("node", "core")
        .agg(F.bool_and(is_central).alias("central"))
    )
    return flagged.filter("central").drop("central")


def _build_core_edges(members: DataFrame) -> DataFrame:
    """Link each node to all other rows in its core, giving the same result as `_verified` without comparisons."""
    totals = Lookup(
        members.groupBy("core").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("root")
        )
    )
    return totals.join(members.drop("embedding"), ["core"]).selectExpr(
        "digest", "node", "root", "rows - copies as links"
    )


def _build_comparison_cells(
    nodes: DataFrame, listed: DataFrame, tile_vectors: int
) -> DataFrame:
    """Return one row per vector and tile pair to compare, with the `earlier` filters in the vector's list.

    A node's home is the first filter in its list. Members of a filter that share another filter as
    their home are already compared there, so the largest such group (`crowd`) is compared only with
    the remaining (`loose`) members. A core precedes all filters and acts as the home of its nodes in
    their first filter.
    """
    members = listed.selectExpr(
        "node", "core", "filters[0] as home", "posexplode(filters) as (place, filter)"
    )
    members = members.withColumn(
        "home", F.expr("if(place = 0, coalesce(core, home), home)")
    ).drop("core")
    largest_group = F.max(
        F.when(F.col("home") != F.col("filter"), F.struct("count", "home"))
    )
    layouts = Lookup(
        members.groupBy("filter", "home")
        .count()
        .groupBy("filter")
        .agg(F.sum("count").alias("size"), largest_group.alias("crowd"))
        .selectExpr(
            "filter",
            "crowd.home as crowd_home",
            f"ceil(coalesce(crowd.count, 0) / {tile_vectors}) as tiles",
            f"ceil((size - coalesce(crowd.count, 0)) / {tile_vectors}) as loose_tiles",
        )
        .filter("loose_tiles > 0")
    )
    tiled = assign_tile_cells(
        layouts.join(members, ["filter"]).withColumn(
            "loose", F.expr("not home <=> crowd_home")
        )
    )
    return tiled.join(nodes.join(listed, "node"), "node").selectExpr(
        "array_size(embedding) as length",
        *[
            "filter",
            "tile",
            "other_tile",
            "own",
            "digest",
            "node",
            "copies",
            "embedding",
        ],
        "if(core is null, array(), array(core)) || slice(filters, 1, place) as earlier",
    )


def _verified(cells: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs, returning the linked row count and component `root` of each linked node per cell."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, _CELL_KEY):
            for start, stop in pairwise(find_group_offsets(table, ["length"])):
                length_group = table[start:stop]
                link_counts, roots = _link_cells(length_group, threshold)
                edges = length_group.select(["digest", "node"]).append_column(
                    "root", length_group["node"].take(roots)
                )
                yield from edges.append_column("links", pa.array(link_counts)).filter(
                    link_counts > 0
                ).to_batches()

    sorted_cells = cells.repartition(*_CELL_KEY).sortWithinPartitions(*_CELL_KEY, "own")
    return sorted_cells.mapInArrow(
        verify_partition, "digest binary, node bigint, root bigint, links bigint"
    )


def _link_cells(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = _to_normalized_matrix(table["embedding"].combine_chunks())
    earlier_filters = table["earlier"].combine_chunks()
    copies, own_tile, tile, other_tile = (
        table[name].to_numpy() for name in ("copies", "own", "tile", "other_tile")
    )
    link_counts = np.zeros(table.num_rows, np.int64)
    roots = np.arange(table.num_rows)
    for start, stop in pairwise(find_group_offsets(table, _CELL_KEY).tolist()):
        left, right = (
            start + np.flatnonzero(own_tile[start:stop] == side[start])
            for side in (tile, other_tile)
        )
        adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            left[:, None] < right
        )
        if adjacency.any():
            adjacency &= ~_lists_overlap(
                earlier_filters[start:stop], left - start, right - start
            )
            link_counts[left] += adjacency @ copies[right]
            link_counts[right] += copies[left] @ adjacency
            src, dst = np.nonzero(adjacency)
            roots[start:stop] = start + union_components(
                np.arange(stop - start), left[src] - start, right[dst] - start
            )
    return link_counts, roots


def _lists_overlap(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    row_indices = np.repeat(np.arange(len(lists)), np.diff(lists.offsets))
    distinct, item_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    overlaps = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(distinct), _FILTER_COMPARE_BATCH_SIZE):
        membership = np.zeros(
            (len(lists), min(len(distinct) - start, _FILTER_COMPARE_BATCH_SIZE)),
            np.float32,
        )
        in_batch = (item_indices >= start) & (
            item_indices < start + membership.shape[1]
        )
        membership[row_indices[in_batch], item_indices[in_batch] - start] = 1
        overlaps |= membership[left] @ membership[right].T > 0
    return overlaps


def _normalize_vector(column: str) -> Column:
    """L2-normalize an array column in double precision."""
    return F.aggregate(
        column,
        F.lit(0.0),
        F.hypot,
        lambda norm: F.transform(column, lambda x: F.try_divide(x, norm)),
    )


def _to_normalized_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))
