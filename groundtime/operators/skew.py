"""Exact ranking and joins for skewed data.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Ranking and
joins do: by default they send all rows of a key to one task. Hot keys (`crowded` in the API) are detected
by sampling. The sample only affects a key's execution path and the task count, never the result.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.session import shuffle_partitions
from groundtime.sources.files import OwnFolder
from groundtime.sources.scratch import stage, stage_and_measure

Order = Sequence[Column | str]

_SAMPLED_ROWS_PER_HOT_KEY = 50
# A Bloom filter within the broadcast limit is effective for tables up to about this multiple of the limit.
_BLOOM_FILTER_MULTIPLIER = 100
# Isolating a group costs a second scan, so groups may stay unsplit up to this multiple of `task_rows`.
_WHOLE_GROUP_MULTIPLIER = 2


class Limits(NamedTuple):
    """The sizes at which a key or a table takes another route. Each can be set as `spark.groundtime.NAME`."""

    # Minimum row count for a key to be considered hot.
    crowded_rows: int = 50_000
    # Maximum rows per balanced partition, about 128 MB of Parquet for flight records.
    part_rows: int = 5_000_000
    # Lookup tables larger than this are not broadcast.
    broadcast_bytes: int = 64 * 1024 * 1024
    # Approximate row limit for tasks that process whole groups, which hold them in several sorts and hash tables.
    task_rows: int = 400_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        defaults = cls()._asdict()
        return cls(
            *[
                int(spark.conf.get(f"spark.groundtime.{name}", str(size)))
                for name, size in defaults.items()
            ]
        )


class RowCountStats(NamedTuple):
    """A table's exact row count and an upper bound on its rows per key."""

    rows: int
    most_per_key: int


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], stats: RowCountStats | None = None
) -> Column | None:
    """Return a predicate matching keys that would each overload a shuffle partition, or None if there are none.

    Hot keys cannot outnumber the partitions, and only their hashes are collected. The scan is
    skipped if `stats` already rules out hot keys.
    """
    spark = rows.sparkSession
    if stats and stats.most_per_key < max(
        Limits.of(spark).crowded_rows, stats.rows / shuffle_partitions(spark)
    ):
        return None
    is_hot, _ = _estimate_hot_keys_and_size(rows, keys)
    return is_hot


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`.

    Spark also applies the rank filter before the shuffle (a partial WindowGroupLimit), so each
    input partition shuffles at most one row per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


class Routes:
    """A table split into disjoint branches: regular groups, each in one partition, and any hot groups."""

    def __init__(self, *branches: DataFrame, crowded: Column | None = None):
        self._parts = branches
        self.crowded = crowded

    def each(self, transform: Callable[..., DataFrame], *args) -> "Routes":
        """Apply `transform` to each branch. It must not combine groups. Only hot groups need a shuffle."""
        return Routes(
            *[transform(branch, *args) for branch in self._parts], crowded=self.crowded
        )

    def each_by_route(self, transform: Callable[..., DataFrame], *args) -> "Routes":
        """Like `each`, but also pass `transform` a `crowded` flag that is true for the hot branch."""
        branches = [
            transform(branch, *args, crowded=index > 0)
            for index, branch in enumerate(self._parts)
        ]
        return Routes(*branches, crowded=self.crowded)

    def united(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._parts)


def repartition_by_group(rows: DataFrame, group_columns: Sequence[str]) -> Routes:
    """Repartition by `group_columns`, sizing partitions by row count. Hot groups are split off without a shuffle.

    Adaptive query execution uses compressed bytes and would give one task millions of narrow rows, so it
    may only coalesce partitions when the whole table fits in one task. A group too large for one task is
    treated as hot regardless of its share of the table; otherwise that task would grow with the table.
    """
    spark = rows.sparkSession
    task_rows = Limits.of(spark).task_rows
    is_hot, row_count = _estimate_hot_keys_and_size(
        rows, group_columns, most_rows=_WHOLE_GROUP_MULTIPLIER * task_rows
    )
    num_tasks = math.ceil(row_count / task_rows)

    def repartition_groups(df: DataFrame) -> DataFrame:
        if num_tasks <= 1:
            return df.repartition(*group_columns)
        return df.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism), *group_columns
        )

    if is_hot is None:
        return Routes(repartition_groups(rows))
    return Routes(
        repartition_groups(rows.filter(~is_hot)), rows.filter(is_hot), crowded=is_hot
    )


def first_per_key_in_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, group_columns: Sequence[str]
) -> Routes:
    """Run `first_per_key` partitioned by `group_columns`, a subset of `keys`, so later per-group steps need no shuffle.

    Hot groups are not co-located. They are partially deduplicated, then shuffled on the full key.
    """
    return repartition_by_group(rows, group_columns).each(first_per_key, keys, order)


def group_sizes(rows: DataFrame, group_column: str) -> pa.Table:
    """Collect the exact row count (`_rows`) of each group, sorted by group. Intended for low-cardinality columns."""
    return (
        rows.groupBy(group_column)
        .agg(F.count("*").alias("_rows"))
        .toArrow()
        .sort_by(group_column)
    )


def assign_balanced_partitions(
    rows: DataFrame,
    group_column: str,
    keys: Sequence[str],
    counts: pa.Table | None = None,
) -> tuple[DataFrame, int]:
    """Add a balanced partition ID (`_part`) and return the DataFrame with the number of partitions.

    Groups are sorted and their cumulative row count is split into equal ranges, so each partition holds
    few groups. Large groups are split by key hash, and small groups are never split. Groups are counted
    exactly, so use a low-cardinality column such as a date. Pass `counts` to reuse a `group_sizes` result.
    """
    spark = rows.sparkSession
    limits = Limits.of(spark)
    counts = group_sizes(rows, group_column) if counts is None else counts
    sizes = counts["_rows"].to_numpy()
    total_rows = max(int(sizes.sum()), 1)
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(total_rows / limits.part_rows)
    )
    offsets = spark.createDataFrame(
        counts.append_column("_start", pa.array(np.cumsum(sizes) - sizes))
    )

    is_large = F.col("_rows") > min(limits.crowded_rows, limits.part_rows)
    position = F.col("_start") + F.when(
        is_large, F.pmod(F.xxhash64(*keys), "_rows")
    ).otherwise(F.expr("_rows div 2"))
    assigned = _join(rows, F.broadcast(offsets), [group_column], "inner").withColumn(
        "_part", (position / total_rows * num_partitions).cast("int")
    )
    return assigned.drop("_rows", "_start"), num_partitions


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Order, crowded: Column | None
) -> DataFrame:
    """Add a `slice` column that splits each hot key into consecutive ranges by `order`. Other keys get slice 0."""
    if crowded is None:
        return rows.withColumn("slice", F.lit(0))
    regular_rows = rows.filter(~crowded).withColumn("slice", F.lit(0))
    return regular_rows.unionByName(
        _sort_in_slices(rows.filter(crowded), keys, order).drop("_position")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_column: str,
    crowded: Column | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `output_column` with the 1-based row number within each key, sorted by `order`.

    Hot keys are sorted across multiple tasks, and each slice is offset by the row count of the preceding
    slices. Other rows are shuffled by key or, if the key includes `_part` from
    `assign_balanced_partitions`, into those `num_partitions` partitions.
    """

    def add_row_number(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        partitioned = (
            df.repartitionById(num_partitions, "_part") if num_partitions else df
        )
        return partitioned.withColumn(output_column, row_number.cast("bigint"))

    if crowded is None:
        return add_row_number(rows)

    sliced = _sort_in_slices(rows.filter(crowded), keys, order)
    slice_stats = sliced.groupBy(*keys, "slice").agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("slice"))
    # Safe to broadcast: slices are ranges, so there are fewer offsets than hot keys plus shuffle partitions.
    offsets = F.broadcast(
        slice_stats.select(
            *keys, "slice", (cumulative_rows - F.col("_last")).alias("_shift")
        )
    )
    hot_rows = _join(sliced, offsets, [*keys, "slice"], "inner").withColumn(
        output_column, F.expr("_position + _shift")
    )
    return add_row_number(rows.filter(~crowded)).unionByName(
        hot_rows.drop("slice", "_position", "_shift")
    )


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for joins with a much larger table."""

    def __init__(self, table: DataFrame, folder: OwnFolder | None = None):
        row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * len(
            table.columns
        )
        self.table, self._bytes = stage_and_measure(table, F.sum(row_bytes), folder)

    def is_empty(self) -> bool:
        return self._bytes == 0

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to the lookup table with a null-safe inner, left, semi or anti join.

        A table within the size limit is broadcast, so `rows` is not shuffled. Otherwise both sides
        are shuffled and hot keys are salted. For semi joins, a Bloom filter drops most unmatched
        rows before that shuffle.
        """
        broadcast_limit = Limits.of(rows.sparkSession).broadcast_bytes
        if self._bytes <= broadcast_limit:
            return _join(rows, F.broadcast(self.table), keys, how)

        # Hashes depend on data types, so cast the join keys to their types in `rows`.
        table = self.table.withColumns(
            {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
        )
        is_hot = detect_hot_keys(rows, keys)
        if (
            how == "left_semi"
            and self._bytes <= _BLOOM_FILTER_MULTIPLIER * broadcast_limit
        ):
            rows = _apply_bloom_filter(
                rows, table, keys, words=math.ceil(broadcast_limit / 16)
            )
        if is_hot is None:
            return _join(rows, table.hint("merge"), keys, how)

        num_salts = F.when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
        # The input partition ID spreads exact duplicates and, unlike a random salt, is stable across retries.
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
        )
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return _join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


def _estimate_hot_keys_and_size(
    rows: DataFrame, keys: Sequence[str], most_rows: float = math.inf
) -> tuple[Column | None, int]:
    """Return the hot key predicate (see `detect_hot_keys`) and an estimated row count from a single sample.

    Keys with more than `most_rows` rows are also hot. These can outnumber the partitions, in which
    case a second query collects them all.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    limits = Limits.of(rows.sparkSession)
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HOT_KEY / min(limits.crowded_rows, limits.task_rows)
    )
    key_hash = F.xxhash64(*keys)
    top_counts = (
        rows.sample(fraction, seed=0)
        .select(key_hash.alias("digest"))
        .rollup("digest")
        .count()
        .filter(F.isnull("digest") | (F.col("count") >= limits.crowded_rows * fraction))
        .orderBy(F.desc("count"))
    )
    sample_counts = dict(top_counts.take(num_partitions + 1))
    sample_size = sample_counts.pop(None, 0)
    threshold = most_rows * fraction
    if sum(count > threshold for count in sample_counts.values()) == num_partitions:
        sample_counts = dict(
            top_counts.filter(
                F.isnotnull("digest") & (F.col("count") > threshold)
            ).collect()
        )
    hot_hashes = [
        key
        for key, count in sample_counts.items()
        if count >= sample_size / num_partitions or count > threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None, round(
        sample_size / fraction
    )


def _apply_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], words: int
) -> DataFrame:
    """Keep all `rows` whose key is in `table`, plus a few false positives.

    `words` is the filter size in 64-bit words. Each key sets three bits in one word.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"pmod({key_hash}, {words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    bloom = table.groupBy(F.expr(f"{word_index} as _word")).agg(
        F.expr(f"bit_or({bitmask}) as _bits")
    )
    return rows.join(
        F.broadcast(bloom),
        F.expr(f"{word_index} = _word and ({bitmask}) & ~_bits = 0"),
        "left_semi",
    )


def _sort_in_slices(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and sort `rows`, adding the partition ID as `slice` and a consecutive `_position` within it.

    Range boundaries are sampled, so the result is staged to give every consumer the same boundaries.
    """
    return stage(
        rows.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(
            shuffle_partitions(rows.sparkSession), *keys, *order, "_input"
        )
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
        .drop("_input")
    )


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
