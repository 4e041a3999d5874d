"""Detect duplicate business keys in source records. Tail numbers are compared with null-safe equality."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.values import total
from groundtime.operators.skew import Lookup
from groundtime.schema import BUSINESS_KEY, payload_columns, source_columns
from groundtime.sources.scratch import stage


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return the source columns of every record with a duplicate key. Only keys are shuffled to find them."""
    duplicate_keys = Lookup(
        records.groupBy(*BUSINESS_KEY).count().filter("count > 1").drop("count")
    )
    return duplicate_keys.join(
        records.select(*source_columns(records)), BUSINESS_KEY, "left_semi"
    )


def key_conflicts(records: DataFrame, label: Callable[[str], str] = str) -> DataFrame:
    """Report total and distinct row counts per duplicate key, and the conflicting columns formatted with `label`."""
    conflict_labels = [
        F.when(
            F.expr(
                f"min(`{name}`) != max(`{name}`) or count(`{name}`) between 1 and count(*) - 1"
            ),
            label(name),
        )
        for name in payload_columns(records)
    ]
    return (
        find_duplicate_records(records)
        .groupBy(*source_columns(records))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(",", *conflict_labels).alias("differing_columns"),
        )
    )


def sample_duplicate_records(records: DataFrame, sample_size: int = 50) -> DataFrame:
    """Return a deterministic, numbered sample of the first `sample_size` duplicate records in key order."""
    sort_columns = [*BUSINESS_KEY, *payload_columns(records)]
    sample_df = (
        find_duplicate_records(records).orderBy(*sort_columns).limit(sample_size)
    )
    return sample_df.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("sample_no"), "*"
    )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows not in `existing_df`. Unlike an anti join, this deduplicates before the shuffle."""
    return (
        incoming_df.unionByName(
            existing_df.withColumn("_seen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*incoming_df.columns)
        .agg(F.count("_seen").alias("_seen"))
        .filter("_seen = 0")
        .drop("_seen")
    )


def compare_candidate_keys(
    records: DataFrame, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count distinct values, duplicated values and the rows mastering would drop for each named candidate key.

    The records are scanned once and pre-aggregated by the union of all candidate key columns.
    """
    all_key_columns = dict.fromkeys(
        name for columns in candidate_keys.values() for name in columns
    )
    key_counts = stage(records.groupBy(*all_key_columns).count())
    reports = [
        key_counts.groupBy(*columns)
        .agg(F.sum("count").alias("count"))
        .agg(
            F.lit(candidate).alias("candidate"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            total(F.col("count") - 1).alias("surplus_rows"),
        )
        for candidate, columns in candidate_keys.items()
    ]
    return reduce(DataFrame.unionByName, reports)
