"""Look up every word of a corpus in a table that is too large to broadcast.

Joining on individual words would shuffle each occurrence twice and cause skew on common words.
Instead, documents are partitioned into blocks of bounded size. Each block requests its distinct
words once, receives only the matching lookup entries, and resolves all occurrences in memory.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundtime.llm.batches import (
    PACKED_BATCH_SCHEMA,
    repartition_by_target,
    coalesce_batches,
    limit_arrow_batch_size,
    pack_batches,
    release_memory,
    iter_bounded_slices,
    unpack_batches,
)
from groundtime.operators.skew import detect_hot_keys

BLOCK_BYTES = 16 << 20

_MIN_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_REQUEST = 4096
# Vocabulary size grows roughly with the square root of text size (Heaps' law). A text of n^2 times this many bytes
# gets n buckets, each holding tens of thousands of words.
_BUCKET_UNIT_BYTES = 50_000
_WORDS_PER_BATCH = 1 << 16
_UNPACK_BATCH_BYTES = 2 << 20
_SPLIT_BATCH_BYTES = 1 << 19

Splitter = Callable[[pa.Array], pa.ListArray]
# Takes a batch of rows, their words, and each word's lookup entry in the same order; returns the output columns.
Resolver = Callable[[pa.Table, pa.ListArray, pa.Table], dict]


class WordBlocks:
    """Rows partitioned into blocks of about `block_bytes` of `text`, which `splitter` splits into words.

    Block assignment depends only on row values, so it is deterministic across task retries,
    and duplicate texts with different ids are spread across all blocks. Rows with a hot key
    are counted first, and their duplicates are distributed round-robin across the blocks.
    """

    def __init__(
        self, rows: DataFrame, splitter: Splitter, block_bytes: int = BLOCK_BYTES
    ):
        limit_arrow_batch_size(rows.sparkSession)
        total_bytes = (
            rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
                0
            ]
            or 1
        )
        min_blocks = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _MIN_BLOCK_BYTES,
        )
        self._count = max(math.ceil(total_bytes / block_bytes), min_blocks)
        num_request_groups = math.ceil(self._count / _BLOCKS_PER_REQUEST)
        self._buckets_per_group = math.ceil(
            math.sqrt(total_bytes / num_request_groups / _BUCKET_UNIT_BYTES)
        )
        self._buckets = num_request_groups * self._buckets_per_group
        self._split = splitter
        self._parcels = self._send(_assign_blocks(rows, self._count))

    def requests(self, counted: str | None = None) -> DataFrame:
        """Return each `word`, the `blocks` containing it, and its `count` in rows where column `counted` is true.

        Each word has one row per group of 4,096 blocks. A `bucket` belongs to a single group, so its lookup
        results are shuffled in full batches at any corpus size. The output is partitioned by `bucket`, so
        grouping by it and any other column needs no additional shuffle.
        """
        splitter = self._split

        def count_block_words(key: tuple, packed_rows: pa.Table) -> pa.Table:
            vocab = pa.array([], pa.string())
            counts = np.zeros(0, np.int64)
            for rows in _unpack_block(packed_rows):
                chunks = list(_split_rows(rows, splitter))
                masks = [
                    np.repeat(chunk[counted].to_numpy(), np.diff(words.offsets))
                    for chunk, words in chunks
                    if counted
                ]
                dict_encoded = pa.concat_arrays(
                    [vocab, *(words.values for _, words in chunks)]
                ).dictionary_encode()
                # Previously seen words come first, so their dictionary indices stay the same.
                word_indices = dict_encoded.indices.to_numpy()[len(vocab) :]
                vocab = dict_encoded.dictionary
                previous_counts = counts
                counts = np.bincount(
                    word_indices[np.concatenate(masks)] if counted else word_indices,
                    minlength=len(vocab),
                )
                counts[: len(previous_counts)] += previous_counts
            word_counts = pa.table(
                {"block": pa.repeat(key[0], len(vocab)), "word": vocab, "count": counts}
            )
            return pa.Table.from_batches(
                word_counts.to_batches(_WORDS_PER_BATCH), word_counts.schema
            )

        bucket = F.col("request") * self._buckets_per_group + F.pmod(
            F.xxhash64("word"), self._buckets_per_group
        )
        requests_df = (
            self._parcels.groupBy("target")
            .applyInArrow(count_block_words, "block int, word string, count bigint")
            .withColumn("request", F.expr(f"block div {_BLOCKS_PER_REQUEST}"))
            .select("block", "word", "count", bucket.cast("int").alias("bucket"))
        )
        return (
            repartition_by_target(requests_df, "bucket", self._buckets)
            .groupBy("word", "bucket")
            .agg(F.collect_list("block").alias("blocks"), F.sum("count").alias("count"))
        )

    def resolve(
        self, lookup_df: DataFrame, resolver: Resolver, schema: StructType
    ) -> DataFrame:
        """Apply `resolver` to all rows. `lookup_df` contains each request's `word`, `blocks` and lookup values."""
        splitter = self._split
        arrow_schema = to_arrow_schema(schema)

        def resolve_block(packed_rows: pa.Table, packed_lookup: pa.Table) -> pa.Table:
            lookup = (
                unpack_batches(packed_lookup).combine_chunks()
                if packed_lookup.num_rows
                else empty_lookup
            )
            entries, results = lookup.drop_columns("word"), []
            for batch in _unpack_block(packed_rows):
                chunks = list(_split_rows(batch, splitter))
                indices = pc.index_in(
                    pa.chunked_array([words.values for _, words in chunks]),
                    lookup["word"],
                )
                for rows, words in chunks:
                    chunk_indices = indices[: len(words.values)]
                    indices = indices[len(words.values) :]
                    results.append(
                        pa.table(
                            resolver(rows, words, entries.take(chunk_indices))
                        ).cast(arrow_schema)
                    )
            return pa.concat_tables(results)

        empty_lookup = to_arrow_schema(lookup_df.drop("blocks").schema).empty_table()
        packed_lookup_df = self._send(
            lookup_df.withColumn("block", F.explode("blocks")).drop("blocks")
        )
        blocks = self._parcels.toDF("block", "parcel").groupBy("block")
        return blocks.cogroup(packed_lookup_df.groupBy("target")).applyInArrow(
            resolve_block, schema
        )

    def _send(self, rows: DataFrame) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches):
                yield pack_batches(
                    table.drop_columns("block"), table["block"].to_numpy()
                )
                release_memory()

        return repartition_by_target(
            rows.mapInArrow(pack_partition, PACKED_BATCH_SCHEMA), "target", self._count
        )


def _assign_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Add a hash-based `block` column, distributing duplicate hot-key rows round-robin."""
    base_block = F.pmod(F.xxhash64(*rows.columns), blocks)
    is_hot_key = detect_hot_keys(rows, rows.drop("text").columns)
    if is_hot_key is None:
        return rows.withColumn("block", base_block)
    salted_df = (
        rows.where(is_hot_key)
        .groupBy(rows.columns)
        .agg(F.count("*").alias("repeats"))
        .selectExpr("*", f"explode(sequence(0, least(repeats, {blocks}) - 1)) as step")
        .withColumn("block", ((base_block + F.col("step")) % blocks).cast("int"))
    )
    expanded_df = repartition_by_target(salted_df, "block", blocks).selectExpr(
        "*", f"explode(sequence(step, repeats - 1, {blocks}))"
    )
    return (
        rows.where(~is_hot_key)
        .withColumn("block", base_block)
        .unionByName(expanded_df.select(*rows.columns, "block"))
    )


def _unpack_block(packed_rows: pa.Table) -> Iterator[pa.Table]:
    """Deserialize a block's rows a few megabytes at a time."""
    for batch_slice in iter_bounded_slices(packed_rows["parcel"], _UNPACK_BATCH_BYTES):
        release_memory()
        yield unpack_batches(packed_rows[batch_slice])
    release_memory()


def _split_rows(
    rows: pa.Table, splitter: Splitter
) -> Iterator[tuple[pa.Table, pa.ListArray]]:
    for batch_slice in iter_bounded_slices(rows["text"], _SPLIT_BATCH_BYTES):
        yield rows[batch_slice], splitter(rows["text"][batch_slice].combine_chunks())
