"""Arrow batching and shuffle helpers that bound task memory in bytes, regardless of row size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from groundtime.session import shuffle_partitions

PACKED_BATCH_SCHEMA = "target int, parcel binary"

_OWN_PARTITIONS = 4096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 2 << 20) -> None:
    """Set a session-wide size limit on Arrow batches sent to Python, unless one is already configured.

    Each batch has several copies in off-heap memory, and a batch of 10,000 texts is large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, max_bytes)


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators, including from this worker's earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def repartition_by_target(rows: DataFrame, target: str, num_targets: int) -> DataFrame:
    """Repartition by `target`, a column of zero-based ids for `num_targets` equally sized groups.

    Each target gets its own partition, up to 4,096 or the session's shuffle partition count if larger. Beyond
    that, targets share partitions evenly to avoid the overhead of shuffling into millions of partitions.
    """
    return rows.repartitionById(
        min(num_targets, max(shuffle_partitions(rows.sparkSession), _OWN_PARTITIONS)),
        target,
    )


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` within both limits. A text larger than `max_bytes` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int = 16 << 20
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_bytes`. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal, non-null `keys`, followed by the final end offset."""
    is_boundary = np.zeros(table.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        values = table[key].to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `keys` so that no key spans two tables. Each key's rows must fit in memory."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        if table.num_rows:
            last_group_start = find_group_offsets(table, keys)[-2]
            pending_batches = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def pack_batches(
    table: pa.Table, targets: np.ndarray, zstd_level: int = 1
) -> pa.RecordBatch:
    """Serialize rows into one compressed Parquet payload per target, halving shuffle size for text and token ids."""
    options = {"compression": "zstd", "compression_level": zstd_level}
    sort_indices = np.argsort(targets, kind="stable")
    unique_targets, starts = np.unique(targets[sort_indices], return_index=True)
    table, payloads = table.combine_chunks(), []
    for start, stop in pairwise([*starts, len(sort_indices)]):
        sink = pa.BufferOutputStream()
        rows = table.take(sort_indices[start:stop])
        pq.write_table(
            rows, sink, use_dictionary=False, write_statistics=False, **options
        )
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            "target": pa.array(unique_targets, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_batches(packed_batches: pa.Table) -> pa.Table:
    """Deserialize one or more payloads from `pack_batches` into a single table."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in packed_batches["parcel"]
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)
