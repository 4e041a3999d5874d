"""Profile raw records before mastering: row counts, missing values and cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.functions.values import (
    any_blank,
    blank_conditions,
    distinct_sketch,
    concat_matching_names,
    sum_columns,
    total,
)
from groundtime.operators.availability import is_operated
from groundtime.schema import BUSINESS_KEY


def rows_per_day(records: DataFrame) -> DataFrame:
    """Count records per flight date."""
    return records.groupBy(clock.flight_date().alias("flight_date")).agg(
        F.count("*").alias("row_count")
    )


def blanks_per_column(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and blank values per column in a single pass."""
    return _unpivot_counts(
        records.agg(F.count("*").alias("row_count"), *_blank_counts(records, columns)),
        columns,
    )


def compute_profile_counts(records: DataFrame) -> DataFrame:
    """Compute the counts shared by the three profile reports, by flight date and cancelled/diverted status."""
    return records.groupBy(
        clock.flight_date().alias("flight_date"), "cancelled", "diverted"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(any_blank(records, BUSINESS_KEY)).alias("blank_key_rows"),
        *_blank_counts(
            records, [*BUSINESS_KEY, "departure_time", "arrival_time", "elapsed_time"]
        ),
    )


def blanks_per_key_column(profile_counts: DataFrame) -> DataFrame:
    """Return null and blank counts per business key column, from the output of `compute_profile_counts`."""
    count_columns = profile_counts.drop("flight_date", "cancelled", "diverted").columns
    return _unpivot_counts(
        profile_counts.agg(*[total(name).alias(name) for name in count_columns]),
        BUSINESS_KEY,
    )


def blanks_per_status(profile_counts: DataFrame) -> DataFrame:
    """Rows, blank tails and missing times for each pair of cancelled and diverted flags, from a `census`."""
    return profile_counts.groupBy("cancelled", "diverted").agg(
        *sum_columns("row_count"),
        F.sum("blank_tail_number").alias("blank_tail_rows"),
        *[
            F.sum(f"null_{name}_time").alias(f"null_{name}")
            for name in ("departure", "arrival", "elapsed")
        ],
    )


def find_incomplete_keys(records: DataFrame) -> DataFrame:
    """Return records with a blank business key value, listing the affected columns in `blank_columns`."""
    blank_columns = concat_matching_names(blank_conditions(records, BUSINESS_KEY))
    return records.filter(any_blank(records, BUSINESS_KEY)).withColumn(
        "blank_columns", blank_columns
    )


def summary(profile_counts: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Summarize volume, blank keys and duplicate keys in a single row.

    The inputs come from `compute_profile_counts` and `duplicates.key_conflicts`.
    """
    daily_counts = profile_counts.groupBy("flight_date").agg(
        F.sum("row_count").alias("day_rows"),
        F.sum("blank_tail_number").alias("blank_tail_rows"),
        *sum_columns("blank_key_rows"),
    )
    duplicate_counts = conflicts.selectExpr("row_count as key_rows", "distinct_rows")
    return daily_counts.unionByName(duplicate_counts, allowMissingColumns=True).agg(
        total("day_rows").alias("row_count"),
        F.count("flight_date").alias("day_count"),
        F.min("flight_date").alias("first_day"),
        F.max("flight_date").alias("last_day"),
        F.min("day_rows").alias("min_rows"),
        F.avg("day_rows").alias("avg_rows"),
        F.max("day_rows").alias("max_rows"),
        total("blank_tail_rows").alias("blank_tail_rows"),
        total("blank_key_rows").alias("blank_key_rows"),
        F.count("key_rows").alias("duplicate_keys"),
        total("key_rows").alias("duplicate_rows"),
        total("distinct_rows").alias("distinct_duplicate_rows"),
    )


def monthly_cardinalities(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null and approximate distinct counts per month and column in a single pass."""
    counts = [
        F.struct(
            F.count(name).alias("value_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        ).alias(name)
        for name in columns
    ]
    return (
        records.groupBy(clock.month_start(clock.flight_date()))
        .agg(*counts)
        .unpivot("month_start", list(columns), "column_name", "counts")
        .select("month_start", "column_name", "counts.*")
    )


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count bronze, silver, rejected, operated and gold rows per flight date."""
    bronze_counts = rows_per_day(bronze).withColumnRenamed("row_count", "bronze_rows")
    # Gold already excludes null flight dates. Applying the same filter here lets both reuse one shuffle.
    silver_counts = (
        silver.filter("flight_date is not null")
        .groupBy("flight_date")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(is_operated()).alias("operated_rows"),
        )
    )
    gold_counts = gold.groupBy("flight_date").agg(F.count("*").alias("gold_rows"))
    return (
        bronze_counts.join(silver_counts, "flight_date", "full")
        .join(gold_counts, "flight_date", "full")
        .fillna(0)
        .withColumn("rejected_rows", F.expr("bronze_rows - silver_rows"))
        .select(
            "flight_date",
            "bronze_rows",
            "silver_rows",
            "rejected_rows",
            "operated_rows",
            "gold_rows",
        )
    )


def _blank_counts(records: DataFrame, columns: Sequence[str]) -> list[Column]:
    counts = [
        F.count_if(is_blank).alias(f"blank_{name}")
        for name, is_blank in blank_conditions(records, columns).items()
    ]
    return [
        *counts,
        *[F.expr(f"count_if({name} is null) as null_{name}") for name in columns],
    ]


def _unpivot_counts(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', row_count, null_{name}, blank_{name}" for name in columns
    )
    return totals.selectExpr(
        f"stack({len(columns)}, {stack_args}) as (column_name, row_count, null_count, blank_count)"
    )
