"""Exchange clustering (Kneser and Ney, 1993) with parallel updates (Uszkoreit and Brants, 2008).

Assigns items, usually words, to classes to maximize the corpus likelihood under a class bigram model.
In each step, tasks find the best class for each of their items given the current assignments.
Simultaneous moves can conflict, so only a random fraction is applied, and that fraction is halved
until the likelihood improves.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from groundtime.llm.batches import (
    repartition_by_target,
    coalesce_batches,
    release_memory,
)
from groundtime.sources.scratch import stage

# Item id of the text boundary. It is always the only member of the class with the same id.
BOUNDARY = 0

_MOVE_FRACTION = 0.6
_ITEMS_PER_ROW = 4096
_COUNT_BATCH_BYTES = 6 << 20
_MERGE_BATCH_BYTES = 2 << 20

# Extracts bigrams from a table as arrays of first items, second items and counts.
PairReader = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _read_bigram_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows["first"].to_numpy(), rows["second"].to_numpy(), rows["count"].to_numpy()


def cluster_items(
    bigrams: DataFrame,
    initial_assignments: np.ndarray,
    n_classes: int,
    max_steps: int,
    read_pairs: PairReader = _read_bigram_counts,
    shards: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster items and return their class assignments and the class bigram count matrix.

    `bigrams` has `first`, `second` and `count` columns, or rows from which `read_pairs` extracts them.
    Counts of duplicate pairs are summed. Item ids are indices into `initial_assignments`. Items are
    distributed round-robin across `shards`, and a task holds one shard at a time. `n_classes` excludes
    the boundary class. The search stops after `max_steps`, or when no move improves the likelihood.
    The result is independent of partitioning and shard count.
    """
    neighbours = stage(
        _build_neighbour_counts(bigrams, read_pairs, len(initial_assignments), shards)
    )

    rng = np.random.default_rng(0)
    assignments = initial_assignments.astype(np.min_scalar_type(n_classes))
    class_bigrams = _count_class_bigrams(neighbours, assignments, n_classes + 1)
    for _ in range(max_steps):
        best_classes = _find_best_classes(neighbours, assignments, class_bigrams)
        moves = rng.permutation(np.flatnonzero(best_classes != assignments))
        n_moves = int(np.ceil(len(moves) * _MOVE_FRACTION))
        while n_moves:
            candidate_assignments = assignments.copy()
            candidate_assignments[moves[:n_moves]] = best_classes[moves[:n_moves]]
            candidate_bigrams = _count_class_bigrams(
                neighbours, candidate_assignments, n_classes + 1
            )
            if log_likelihood(candidate_bigrams) > log_likelihood(class_bigrams):
                assignments = candidate_assignments
                class_bigrams = candidate_bigrams
                break
            n_moves //= 2
        if not n_moves:
            break
    return assignments, class_bigrams


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def insertion_gains(
    class_bigrams: np.ndarray,
    current_class: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log likelihood gain of inserting an item into each class, after removing it from `current_class`.

    `successors` and `predecessors` count the item's neighbours by class, and `self_loops` counts how often
    it follows itself. For a batch of items, these arguments and the result have one row per item.
    """
    output_shape = successors.shape
    class_totals = class_bigrams.sum(axis=1)
    current_class, self_loops = np.atleast_1d(current_class, self_loops)
    successors = np.array(successors, float, ndmin=2)
    predecessors = np.array(predecessors, float, ndmin=2)
    current_index = (np.arange(len(current_class)), current_class)
    item_totals = successors.sum(axis=1)
    same_class_successors = successors[current_index] - self_loops
    same_class_predecessors = predecessors[current_index] - self_loops
    successors[current_index] = predecessors[current_index] = 0

    same_class_counts = same_class_successors + same_class_predecessors + self_loops
    reinsertion_gains = _n_log_n_delta(
        class_bigrams[current_class, current_class] - same_class_counts,
        same_class_counts,
    ) - 2 * _n_log_n_delta(class_totals[current_class] - item_totals, item_totals)
    unique_counts, inverse = np.unique(item_totals, return_inverse=True)
    gains = _n_log_n_delta(
        class_bigrams.diagonal(), successors + predecessors + self_loops[:, None]
    )
    gains -= 2 * _n_log_n_delta(class_totals, unique_counts[:, None])[inverse]
    for matrix, context_counts, reverse_counts in [
        (class_bigrams, successors, same_class_predecessors),
        (class_bigrams.T, predecessors, same_class_successors),
    ]:
        remaining_counts = matrix[current_class] - context_counts
        baseline = _n_log_n(remaining_counts)
        reinsertion_gains += (_n_log_n(matrix)[current_class] - baseline).sum(axis=1)
        rows = np.flatnonzero(reverse_counts)
        gains[rows] += (
            _n_log_n(remaining_counts[rows] + reverse_counts[rows, None])
            - baseline[rows]
        )
        # Removing an item does not change counts between two other classes, so equal counts have equal gains there.
        for neighbour_class, counts in enumerate(context_counts.T.copy()):
            rows = np.flatnonzero(counts > 0)
            unique_counts, inverse = np.unique(counts[rows], return_inverse=True)
            deltas = _n_log_n_delta(matrix[:, neighbour_class], unique_counts[:, None])
            deltas[:, neighbour_class] = 0
            gains[rows] += deltas[inverse]
    gains[current_index] = reinsertion_gains
    return gains.reshape(output_shape)


def _build_neighbour_counts(
    bigrams: DataFrame, read_pairs: PairReader, n_items: int, shards: int
) -> DataFrame:
    """Build rows of successor (`after`) and predecessor (`before`) counts for the items in `range(start, stop, step)`.

    Both columns hold packed counts. Each key has the item's index within the row in its high bits
    and the neighbour's id in its low bits.
    """
    id_bits = n_items.bit_length()
    items_per_shard = -(-n_items // shards)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _COUNT_BATCH_BYTES):
            first, second, occurrences = read_pairs(table)
            partial_counts = {"shard": np.arange(shards, dtype=np.int32)}
            for direction, item_ids, neighbour_ids in [
                ("after", first, second),
                ("before", second, first),
            ]:
                local_indices, shard_ids = np.divmod(item_ids, shards)
                keys, counts = _sum_by_key(
                    (shard_ids.astype(np.int64) * items_per_shard + local_indices)
                    << id_bits
                    | neighbour_ids,
                    occurrences,
                )
                shard_bounds = pairwise(
                    np.searchsorted(
                        keys, np.arange(shards + 1) * items_per_shard << id_bits
                    )
                )
                partial_counts[direction] = [
                    _pack_counts(
                        keys[lo:hi] % (items_per_shard << id_bits), counts[lo:hi]
                    )
                    for lo, hi in shard_bounds
                ]
            yield pa.record_batch(partial_counts)
            release_memory()

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged_counts = dict.fromkeys(["after", "before"], np.zeros((2, 0), np.int64))
        for table in coalesce_batches(batches, _MERGE_BATCH_BYTES):
            for direction in merged_counts:
                merged_counts[direction] = _sum_by_key(
                    *map(
                        np.concatenate,
                        zip(
                            merged_counts[direction],
                            *map(_unpack_counts, table[direction])
                        ),
                    )
                )
                release_memory()
        for offset in range(0, items_per_shard, _ITEMS_PER_ROW):
            start = key[0].as_py() + offset * shards
            row = {
                "start": start,
                "stop": min(start + _ITEMS_PER_ROW * shards, n_items),
                "step": shards,
            }
            for direction, (keys, counts) in merged_counts.items():
                lo, hi = np.searchsorted(
                    keys, [offset << id_bits, (offset + _ITEMS_PER_ROW) << id_bits]
                )
                row[direction] = _pack_counts(
                    keys[lo:hi] - (offset << id_bits), counts[lo:hi]
                )
            if start < n_items:
                yield pa.RecordBatch.from_pylist([row])

    sharded_counts = repartition_by_target(
        bigrams.mapInArrow(
            compute_partial_counts, "shard int, after binary, before binary"
        ),
        "shard",
        shards,
    )
    return sharded_counts.groupBy("shard").applyInArrow(
        merge_partial_counts,
        "start long, stop long, step long, after binary, before binary",
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Most counts are 1 and need only a sort."""
    unique_keys, sums = np.unique(keys, return_counts=True)
    is_weighted = counts != 1
    np.add.at(
        sums, np.searchsorted(unique_keys, keys[is_weighted]), counts[is_weighted] - 1
    )
    return unique_keys, sums


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    options = {"column_encoding": "BYTE_STREAM_SPLIT", "compression": "zstd"}
    delta_encoded = pa.table({"gap": np.diff(keys, prepend=0), "count": counts})
    pq.write_table(
        delta_encoded,
        sink,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
        **options
    )
    return sink.getvalue().to_pybytes()


def _unpack_counts(parcel: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    delta_encoded = pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(
        use_threads=False
    )
    return np.cumsum(delta_encoded["gap"].to_numpy()), delta_encoded["count"].to_numpy()


def _count_class_bigrams(
    neighbours: DataFrame, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_bigrams = np.zeros((n_classes, n_classes))
        for item_ids, row in _iter_neighbour_rows(batches):
            successors, _ = _count_context_classes(
                item_ids, row["after"], assignments, n_classes
            )
            class_bigrams += np.eye(n_classes)[assignments[item_ids]].T @ successors
        yield pa.record_batch({"follows": [class_bigrams.tobytes()]})

    partial_counts = (
        neighbours.drop("before")
        .mapInArrow(count_partition, "follows binary")
        .collect()
    )
    return sum(
        (np.frombuffer(partial.follows) for partial in partial_counts),
        np.zeros(n_classes**2),
    ).reshape(n_classes, n_classes)


def _find_best_classes(
    neighbours: DataFrame, assignments: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_ids, row in _iter_neighbour_rows(batches):
            current_classes = assignments[item_ids]
            successors, self_loops = _count_context_classes(
                item_ids, row.pop("after"), assignments, len(class_bigrams)
            )
            predecessors, _ = _count_context_classes(
                item_ids, row.pop("before"), assignments, len(class_bigrams)
            )
            gains = insertion_gains(
                class_bigrams, current_classes, successors, predecessors, self_loops
            )
            should_move = (item_ids != BOUNDARY) & (
                gains[:, 1:].max(axis=1)
                > gains[np.arange(len(current_classes)), current_classes] + 1e-6
            )
            proposed_classes = np.where(
                should_move, 1 + gains[:, 1:].argmax(axis=1), current_classes
            ).astype(current_classes.dtype)
            yield pa.RecordBatch.from_pylist(
                [row | {"chosen": proposed_classes.tobytes()}]
            )

    best_classes = assignments.copy()
    proposals = neighbours.mapInArrow(
        propose_moves, "start long, stop long, step long, chosen binary"
    )
    for start, stop, step, proposed_classes in proposals.collect():
        best_classes[start:stop:step] = np.frombuffer(
            proposed_classes, best_classes.dtype
        )
    return best_classes


def _iter_neighbour_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the item ids and column values for each row of neighbour counts."""
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            yield np.arange(
                *(row[name].as_py() for name in ("start", "stop", "step"))
            ), row


def _count_context_classes(
    item_ids: np.ndarray,
    packed_counts: pa.BinaryScalar,
    assignments: np.ndarray,
    n_classes: int,
) -> tuple:
    """Return each item's neighbour counts by class in one direction, along with its self-loop count."""
    (keys, counts), id_bits = (
        _unpack_counts(packed_counts),
        len(assignments).bit_length(),
    )
    local_indices = keys >> id_bits
    neighbour_ids = keys & ((1 << id_bits) - 1)
    class_counts = np.bincount(
        local_indices * n_classes + assignments[neighbour_ids],
        counts,
        len(item_ids) * n_classes,
    )
    is_self_loop = neighbour_ids == item_ids[local_indices]
    return class_counts.reshape(-1, n_classes), np.bincount(
        local_indices[is_self_loop], counts[is_self_loop], len(item_ids)
    )


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
