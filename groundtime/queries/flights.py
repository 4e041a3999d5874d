"""Queries that deduplicate flights, upsert the feed and audit the remaining data quality issues."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import (
    calendar,
    delays,
    gates,
    identity,
    mastering,
    merging,
    network,
    rotations,
    timeline,
)
from groundtime.plans import corrections, history
from groundtime.queries import common
from groundtime.session import run_concurrently
from groundtime.sources.inputs import read_input
from groundtime.sources.lake import Lake
from groundtime.sources.scratch import stage

log = logging.getLogger(__name__)


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver table, keeping the top-ranked record per business key.

    A data quality failure is logged and leaves the table empty.
    """
    lake = Lake.temporary(spark)
    try:
        history.build_silver(lake, read_input(spark, data_dir, "flights"))
    except gates.GateError as error:
        log.error("Silver was not stored. %s", error)
    return common.read_silver(lake)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records dropped by deduplication, with their rank within the business key."""
    table = Lake.temporary(spark).history_rejects
    rejected_df = mastering.get_rejected_records(
        mastering.rank_records(read_input(spark, data_dir, "flights"))
    )
    table.replace(rejected_df)
    return table.read(rejected_df.schema).withColumn(
        "row_rank", F.col("row_rank").cast("int")
    )


def key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the business key checks that must pass before Silver is written."""
    return gates.build_key_report(common.mastered(spark, data_dir))


def prepare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize feed rows like the history: add the flight date, fill missing tails and convert times to minutes."""
    prepared_df = mastering.prepare_records(read_input(spark, data_dir, "flight_feed"))
    log.info(
        "Feed rows without a real date: %d",
        prepared_df.filter("flight_date is null").count(),
    )
    return prepared_df


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mastered history after merging the whole feed as one batch."""
    history_df, feed_df = common.read_history_and_feed(spark, data_dir)
    merged_df, _ = run_concurrently(
        spark,
        lambda: merging.upsert(history_df, feed_df),
        lambda: corrections.quarantine_batch(
            Lake.temporary(spark), feed_df, "whole-feed"
        ),
    )
    return merged_df


def scoped_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the whole feed into stored Silver does to each date. Only the feed's dates are rewritten."""
    lake = common.create_lake_with_silver(spark, data_dir)
    feed_df = read_input(spark, data_dir, "flight_feed")
    merge_result, _ = run_concurrently(
        spark,
        lambda: corrections.merge_batch(lake, feed_df),
        lambda: corrections.quarantine_batch(lake, feed_df, "whole-feed"),
    )
    metric_columns = ["replaced_rows", "changed_rows", "inserted_rows"]
    return (
        lake.silver.read()
        .groupBy("flight_date")
        .agg(F.count("*").alias("rows_after"))
        .join(merge_result.outcomes, "flight_date", "left")
        .select(
            "flight_date",
            F.coalesce("rows_before", "rows_after").alias("rows_before"),
            *metric_columns,
            "rows_after",
            calendar.is_in_dates("flight_date", merge_result.dates).alias("rewritten"),
        )
        .fillna(0, metric_columns)
    )


def unknown_tail_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match merged flights with an unknown tail to the tail number under which a correction reinserted them."""
    history_df, feed_df = common.read_history_and_feed(spark, data_dir)
    combined_df = history_df.unionByName(
        mastering.usable(feed_df).drop("run_date"), allowMissingColumns=True
    )
    return identity.find_unknown_tail_candidates(
        mastering.with_key_columns(combined_df)
    )


def flight_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merged rows for the same flight whose keys differ after a tail, flight number or time correction."""
    return identity.resolve_flight_identities(
        common.read_merged(spark, data_dir, "origin_airport")
    )


def departure_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that departed on a different day than scheduled, or whose departure time contradicts their delay."""
    return delays.find_clock_discrepancies(
        common.mastered(spark, data_dir, "departure_time", "departure_delay")
    )


def overlapping_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of flights by the same aircraft that overlap because of source errors or time zone differences."""
    flights, date_range = common.read_with_date_range(
        common.known_flights, spark, data_dir
    )
    return timeline.find_overlapping_flights(flights.united(), date_range)


def rotation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most likely aircraft for flights with an unknown or double-booked tail number."""
    flights_df, date_range = common.read_flights_with_date_range(
        spark, data_dir, "arrival_time"
    )
    staged_df = stage(flights_df)
    return rotations.propose_tail_numbers(
        network.apply_clock_offsets(staged_df, network.infer_clock_offsets(staged_df)),
        date_range,
    )
