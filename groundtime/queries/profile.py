"""Queries that profile the raw source records before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import availability, codes, duplicates, mastering, profiling
from groundtime.plans import history
from groundtime.queries import common
from groundtime.schema import BUSINESS_KEY, SOURCE_COLUMNS
from groundtime.sources.inputs import read_input
from groundtime.sources.lake import Lake

_RECORD_TABLES = ("flights", "flight_feed")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the history's volume, blank keys and duplicate keys."""
    return history.profile(
        Lake.temporary(spark), read_input(spark, data_dir, "flights")
    )["summary"]


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of delivered records of each flight date."""
    return profiling.rows_per_day(read_input(spark, data_dir, "flights"))


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in each source column of the history and the feed."""
    history_blanks_df, feed_blanks_df = (
        profiling.blanks_per_column(
            read_input(spark, data_dir, name), SOURCE_COLUMNS
        ).select(F.lit(name).alias("table_name"), "*")
        for name in _RECORD_TABLES
    )
    return history_blanks_df.unionByName(feed_blanks_df)


def blank_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history and feed records with an incomplete key and list their blank columns."""
    incomplete_history_df, incomplete_feed_df = (
        profiling.find_incomplete_keys(read_input(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"),
            *BUSINESS_KEY,
            "cancelled",
            "diverted",
            "source",
            "blank_columns",
        )
        for name in _RECORD_TABLES
    )
    return incomplete_history_df.unionByName(incomplete_feed_df)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down missing tail numbers and times by the cancelled and diverted flags."""
    return profiling.blanks_per_status(
        profiling.compute_profile_counts(read_input(spark, data_dir, "flights"))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality per column and month. A sudden jump suggests a change in codes or format."""
    return profiling.monthly_cardinalities(
        read_input(spark, data_dir, "flights"), SOURCE_COLUMNS
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline and airport codes that appear in flights but are missing from the lookup tables."""
    history_df, airlines_df, airports_df = (
        read_input(spark, data_dir, name)
        for name in ("flights", "airlines", "airports")
    )
    return codes.find_unlisted_codes(history_df, airlines_df, airports_df)


def airport_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unlisted airport code, such as a numeric ID, to a known airport using route distances."""
    return codes.match_airport_codes(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airports")
    )


def tail_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tail numbers in the history and the feed that are spelling variants of a more frequent one."""
    history_df, feed_df = common.read_history_and_feed(spark, data_dir)
    return codes.find_tail_number_variants(
        history_df.unionByName(feed_df.drop("run_date"), allowMissingColumns=True)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate business key has identical or conflicting records, and which columns differ."""
    return duplicates.key_conflicts(read_input(spark, data_dir, "flights"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with a duplicate business key."""
    return duplicates.find_duplicate_records(read_input(spark, data_dir, "flights"))


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 records with a duplicate business key, for manual inspection."""
    return duplicates.sample_duplicate_records(read_input(spark, data_dir, "flights"))


def business_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many records deduplication drops under the business key, one wider key and four narrower keys."""
    non_date_columns = [
        "airline",
        "flight_number",
        "tail_number",
        "scheduled_departure",
    ]
    key_columns = ["flight_date", *non_date_columns]
    candidates = {
        "business_key": key_columns,
        "plus_origin_airport": [*key_columns, "origin_airport"],
    }
    candidates |= {
        f"without_{excluded}": [name for name in key_columns if name != excluded]
        for excluded in non_date_columns
    }
    return duplicates.compare_candidate_keys(
        mastering.with_key_columns(read_input(spark, data_dir, "flights")), candidates
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per date in each layer, to verify that no records are lost between layers."""
    flights_df, date_range = common.read_flights_with_date_range(spark, data_dir)
    gold_df = availability.compute_daily_availability(flights_df, date_range)
    return profiling.layer_counts(
        read_input(spark, data_dir, "flights"), flights_df, gold_df
    )
