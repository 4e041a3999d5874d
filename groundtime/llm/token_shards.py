"""Write a corpus as binary token shards, pre-shuffled into training order.

Tokens are concatenated in `doc_id` order into one stream, which is split into fixed-length sequences. A
keyed permutation assigns each sequence a slot, and each range of slots is one headerless, fixed-stride
shard file. A trainer reads the files sequentially and can resume at any slot by computing its offset.

Tokens are staged in scratch files while the documents' stream offsets are computed. Each file's offsets
are then sent to the task that reads it, so the tokens are shuffled only once, to their target shard.

The output directory contains `shard-000000.bin` and so on, `documents.parquet` with each document's
stream offset, and `manifest.json`, which is written last and serves as the completion marker.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.llm.batches import (
    PACKED_BATCH_SCHEMA,
    repartition_by_target,
    coalesce_batches,
    lengths_to_offsets,
    pack_batches,
    iter_bounded_slices,
    unpack_batches,
)
from groundtime.llm.byte_pairs import BytePairs
from groundtime.llm.feistel import FeistelPermutation
from groundtime.llm.stores import new_file, open_file, require_empty_folder
from groundtime.session import shuffle_partitions
from groundtime.sources import files
from groundtime.sources.scratch import scratch_folder, stage, stage_and_measure

_MANIFEST = "manifest.json"
_READ_BATCH_BYTES = 4 << 20
_READ_BATCH_DOCUMENTS = 256
# A word encodes to only a few bytes of ids, and the fastest zstd levels miss matches that short.
_ZSTD_LEVEL = 5


@dataclass(frozen=True)
class Manifest:
    """Shard layout metadata that lets a reader locate any slot."""

    tokens: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    # End-of-document token id, also used to pad the stream's last sequence.
    end_id: int
    key: str

    @classmethod
    def read(cls, folder_uri: str) -> "Manifest":
        with open_file(f"{folder_uri}/{_MANIFEST}") as file:
            return cls(**json.loads(file.read()))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )

    @staticmethod
    def file_name(shard: int) -> str:
        return f"shard-{shard:06d}.bin"


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: BytePairs,
    key: str = "epoch 0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
) -> Manifest:
    """Tokenize the full `text` of each row and write shards to `folder`, which must be empty. `key` seeds the order.

    The output is deterministic given the rows and these arguments. Null or empty text yields only the
    end token. Null ids sort first, ties on id are broken by a hash of the tokens, and duplicate rows
    are preserved. Other columns are ignored, and empty input produces a manifest with no shards.
    Both `folder` and the session's checkpoint directory must be on filesystems that Arrow supports.
    """
    spark = docs.sparkSession
    uri = require_empty_folder(spark, folder)
    with scratch_folder(spark, "tokens") as scratch:
        encoded_df, total_tokens = stage_and_measure(
            _tokenize_documents(docs, tokenizer), F.sum("n_tokens"), scratch
        )
        manifest = Manifest(
            total_tokens,
            sequence_tokens,
            shard_sequences,
            tokenizer.dtype.str,
            tokenizer.end_id,
            key,
        )
        offsets_df = stage(_compute_stream_offsets(encoded_df))
        offsets_df.select("doc_id", "start", "n_tokens").write.parquet(
            f"{folder}/documents.parquet"
        )
        if manifest.shards:
            _write_files(_parcels(offsets_df, manifest), uri, manifest)
    with new_file(uri, _MANIFEST) as file:
        file.write(json.dumps(asdict(manifest), indent=2).encode())
    return manifest


def read_shard(
    uri: str, manifest: Manifest, shard: int, first_slot: int = 0
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield (slot range, token id matrix) batches from a shard, starting at `first_slot`. Does not require Spark."""
    slots = manifest.slots(shard)
    batch_size = math.ceil(_READ_BATCH_BYTES / manifest.stride)
    with open_file(f"{uri}/{manifest.file_name(shard)}") as file:
        for start in range(max(first_slot, slots.start), slots.stop, batch_size):
            batch_slots = range(start, min(start + batch_size, slots.stop))
            data = file.read_at(
                len(batch_slots) * manifest.stride,
                (start - slots.start) * manifest.stride,
            )
            yield batch_slots, np.frombuffer(data, manifest.dtype).reshape(
                len(batch_slots), manifest.sequence_tokens
            )


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read each `slot` from `first_slot` on, with its `shard`, `byte_offset`, `sequence` index, `n_tokens` and `data`.

    `data` holds the raw bytes, and `n_tokens` excludes the padding in the stream's last sequence.
    """
    uri = files.qualify_path(spark, folder)
    manifest = Manifest.read(uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, token_ids in read_shard(uri, manifest, shard, first_slot):
                data = [sequence.tobytes() for sequence in token_ids]
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": manifest.order.backward(slots),
                        "data": data,
                    }
                )

    shards = range(first_slot // manifest.shard_sequences, manifest.shards)
    return (
        spark.range(shards.start, shards.stop, numPartitions=max(len(shards), 1))
        .mapInArrow(read_partition, "slot bigint, sequence bigint, data binary")
        .selectExpr(
            "slot",
            f"slot div {manifest.shard_sequences} as shard",
            f"slot % {manifest.shard_sequences} * {manifest.stride} as byte_offset",
            "sequence",
            f"least({manifest.tokens} - sequence * {manifest.sequence_tokens}, {manifest.sequence_tokens}) as n_tokens",
            "data",
        )
    )


def _tokenize_documents(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            yield from pa.table(
                {"doc_id": table["doc_id"], "tokens": tokenizer.encode(table["text"])}
            ).to_batches()

    texts_df = docs.selectExpr(
        "bigint(doc_id) as doc_id", "make_valid_utf8(text) as text"
    )
    return texts_df.mapInArrow(
        encode_partition, "doc_id bigint, tokens binary"
    ).selectExpr(
        "*",
        "xxhash64(tokens) as tie_break",
        f"length(tokens) div {tokenizer.dtype.itemsize} as n_tokens",
    )


def _compute_stream_offsets(encoded_df: DataFrame) -> DataFrame:
    """Compute each document's `start` offset: a running sum within its range partition plus earlier partitions' totals.

    `file` and `row` locate the document's staged tokens. `uri` is set only on the first row of each file.
    """
    sort_cols = ["doc_id", "tie_break", "file", "row"]
    locations_df = encoded_df.selectExpr(
        *["doc_id", "tie_break", "n_tokens"],
        "xxhash64(_metadata.file_path) as file",
        "_metadata.row_index as row",
        "if(_metadata.row_index = 0, _metadata.file_path, null) as uri",
    )
    # Range boundaries are sampled, so stage the result to ensure both consumers see the same partitioning.
    partitioned_df = locations_df.repartitionByRange(
        shuffle_partitions(encoded_df.sparkSession), *sort_cols
    )
    staged_df = stage(partitioned_df.withColumn("range", F.spark_partition_id()))
    # Only one row per shuffle partition, so the unpartitioned window and the broadcast are cheap.
    totals_df = staged_df.groupBy("range").agg(F.sum("n_tokens").alias("total"))
    partition_offsets_df = F.broadcast(
        totals_df.selectExpr(
            "range", "sum(total) over (order by range) - total as earlier"
        )
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("range").orderBy(sort_cols)
    ) - F.col("n_tokens")
    return staged_df.join(partition_offsets_df, "range").select(
        "doc_id",
        (F.col("earlier") + local_offset).alias("start"),
        "n_tokens",
        "file",
        "row",
        "uri",
    )


def _parcels(offsets_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Pack the staged tokens into batches by target shard. A task loads one file's offsets and streams its tokens."""

    def pack_file_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_offsets = pa.Table.from_batches(batches).sort_by("row")
        starts = doc_offsets["start"].to_numpy()
        with open_file(doc_offsets["uri"][0].as_py()) as file:
            reader = pq.ParquetFile(
                file, buffer_size=_READ_BATCH_BYTES, pre_buffer=False
            )
            for table in coalesce_batches(
                reader.iter_batches(
                    _READ_BATCH_DOCUMENTS, columns=["tokens"], use_threads=False
                )
            ):
                batch_starts, starts = np.split(starts, [table.num_rows])
                yield pack_batches(
                    *_split_into_fragments(
                        table["tokens"].combine_chunks(), batch_starts, manifest
                    ),
                    _ZSTD_LEVEL,
                )

    # Repartition explicitly: the offset data is small, so Spark would otherwise coalesce all files into a few tasks.
    partitioned_df = offsets_df.select("file", "row", "uri", "start").repartition(
        shuffle_partitions(offsets_df.sparkSession), "file"
    )
    return partitioned_df.groupBy("file").applyInArrow(
        pack_file_tokens, PACKED_BATCH_SCHEMA
    )


def _split_into_fragments(
    tokens: pa.BinaryArray, starts: np.ndarray, manifest: Manifest
) -> tuple[pa.Table, np.ndarray]:
    """Split documents at sequence boundaries. Return each fragment's in-shard byte `offset`, `data` and shard id."""
    stride = manifest.stride
    byte_lengths = pc.binary_length(tokens).to_numpy()
    byte_starts = starts * np.dtype(manifest.dtype).itemsize
    fragment_counts = (
        (byte_starts + byte_lengths - 1) // stride - byte_starts // stride + 1
    )
    doc_idx = np.repeat(np.arange(len(tokens)), fragment_counts)
    sequence_idx = (
        byte_starts[doc_idx] // stride
        + np.arange(len(doc_idx))
        - lengths_to_offsets(fragment_counts)[doc_idx]
    )
    fragment_starts = np.maximum(byte_starts[doc_idx], sequence_idx * stride)
    fragment_ends = np.minimum(
        (byte_starts + byte_lengths)[doc_idx], (sequence_idx + 1) * stride
    )

    offsets_buffer = pa.py_buffer(
        lengths_to_offsets(fragment_ends - fragment_starts).astype(np.int32)
    )
    data = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, offsets_buffer, tokens.buffers()[2]]
    )
    shards, slots = np.divmod(
        manifest.order.forward(sequence_idx), manifest.shard_sequences
    )
    return (
        pa.table({"offset": slots * stride + fragment_starts % stride, "data": data}),
        shards,
    )


def _write_files(packed_df: DataFrame, uri: str, manifest: Manifest) -> None:
    def write_shard(key: tuple, packed_batches: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        shard_tokens = np.full(
            len(manifest.slots(shard)) * manifest.sequence_tokens,
            manifest.end_id,
            manifest.dtype,
        )
        shard_bytes = memoryview(shard_tokens.view(np.uint8))
        for row_slice in iter_bounded_slices(packed_batches["parcel"]):
            for offset, data in zip(
                *unpack_batches(packed_batches[row_slice]).to_pydict().values()
            ):
                shard_bytes[offset : offset + len(data)] = data
        with new_file(uri, manifest.file_name(shard)) as file:
            file.write(shard_bytes)
        return pa.table({"shard": [shard]})

    partitioned_df = repartition_by_target(packed_df, "target", manifest.shards)
    partitioned_df.groupBy("target").applyInArrow(
        write_shard, "shard bigint"
    ).write.format("noop").mode("overwrite").save()
