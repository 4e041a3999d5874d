"""Queries for availability metrics, their intermediate steps and their known sources of error."""

from pyspark.sql import DataFrame, SparkSession

from groundtime.operators import (
    availability,
    calendar,
    feed_history,
    fleet,
    mastering,
    merging,
    network,
    timeline,
)
from groundtime.operators.calendar import DateRange
from groundtime.plans import corrections, history
from groundtime.queries import common
from groundtime.schema import BUSINESS_KEY
from groundtime.sources import csv_files
from groundtime.sources.inputs import read_feed, read_input
from groundtime.sources.lake import Lake
from groundtime.sources.scratch import stage


def gold_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold: ground minutes per airline and date, for the full day and from 23:00 to 07:00."""
    lake = Lake.temporary(spark)
    history.build_gold(lake, *common.read_flights_with_date_range(spark, data_dir))
    return common.read_gold(lake)


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to a single sorted CSV file and return its lines."""
    export_path = Lake.temporary(spark).export_file
    history.export_gold(common.airline_days(spark, data_dir), export_path)
    return csv_files.read_record_texts(spark, export_path)


def incremental_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Gold after merging the whole feed and rebuilding only the dates near it."""
    lake = common.create_lake_with_gold(spark, data_dir)
    merge_result = corrections.merge_batch(
        lake, read_input(spark, data_dir, "flight_feed")
    )
    corrections.refresh_gold(lake, merge_result.dates)
    return common.read_gold(lake)


def availability_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published metrics change when the feed is merged, and by how much."""
    history_df, feed_df = common.read_history_and_feed(spark, data_dir)
    history_dates = calendar.collect_flight_dates(history_df)
    feed_dates = calendar.collect_flight_dates(mastering.usable(feed_df))
    affected_dates = calendar.affected_dates(feed_dates, history_dates)
    scoped_df = mastering.prune_columns(
        history_df.filter(
            calendar.flight_date_in(calendar.with_adjacent_dates(affected_dates))
        ),
        *common.TIMES
    )
    before = mastering.master_by_aircraft(scoped_df).united(), DateRange.spanning(
        history_dates
    )
    after = merging.upsert(scoped_df, feed_df), DateRange.spanning(
        history_dates + feed_dates
    )
    return fleet.diff_gold_versions(
        availability.compute_availability_for_dates(*before, affected_dates),
        availability.compute_availability_for_dates(*after, affected_dates),
    )


def availability_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the metrics each accepted run publishes for its dates, to show how long they take to stabilize."""
    history_df = read_input(spark, data_dir, "flights")
    feed = read_feed(spark, data_dir)
    accepted_df = feed.rows.filter(
        calendar.is_in_dates("run_date", common.accepted_runs(spark, data_dir, feed))
    )
    return feed_history.build_gold_snapshots(
        *[
            mastering.prune_columns(df, *common.TIMES)
            for df in (history_df, accepted_df)
        ]
    )


def flight_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operated flight's start and end, in minutes since midnight on its flight date."""
    return availability.compute_flight_spans(
        common.mastered(spark, data_dir, *common.TIMES)
    ).selectExpr(
        *BUSINESS_KEY,
        "flight_date",
        "int(start_minute) as start_minute",
        "int(end_minute) as end_minute"
    )


def midnight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flight at midnight and return its minutes per calendar date."""
    segments_df = availability.split_flights_by_day(
        *common.read_flights_with_date_range(spark, data_dir)
    )
    return segments_df.selectExpr(
        *BUSINESS_KEY, "charged_date", "int(flight_minutes) as minutes"
    )


def night_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight minutes per aircraft and night."""
    return (
        common.by_aircraft(spark, data_dir, *common.TIMES)
        .each(availability.night_totals)
        .united()
    )


def aircraft_day_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day and night ground minutes per aircraft and date, with the credited airline. Gold aggregates these rows."""
    return common.apply_per_aircraft(spark, data_dir, availability.aircraft_days)


def hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ground time per airline, to show when its fleet is available."""
    return availability.compute_hourly_availability(
        *common.read_flights_with_date_range(spark, data_dir)
    )


def shared_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days flown for multiple airlines, and the airline credited with the ground time."""
    return common.apply_per_aircraft(spark, data_dir, availability.shared_days)


def overbooked_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days with more than 24 hours of recorded flight time."""
    return common.apply_per_aircraft(spark, data_dir, availability.overbooked_days)


def minutes_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flown minutes with those counted in availability, giving the reason for each exclusion."""
    return availability.reconcile_minutes(
        *common.read_flights_with_date_range(spark, data_dir)
    )


def diversion_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where availability is overstated because diverted flights have no duration and count as ground time."""
    return availability.summarize_uncounted_diversions(
        *common.read_flights_with_date_range(spark, data_dir, "diverted")
    )


def overlap_free_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aircraft ground time, counting overlapping flight time once and heavily delayed flights in full."""
    return common.apply_per_known_aircraft(spark, data_dir, timeline.overlap_free_days)


def common_clock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold in the busiest airport's local time, so time zone differences do not shift minutes between days."""
    flights_df, date_range = common.read_flights_with_date_range(
        spark, data_dir, "arrival_time"
    )
    staged_df = stage(flights_df)
    return availability.compute_daily_availability(
        network.apply_clock_offsets(staged_df, network.infer_clock_offsets(staged_df)),
        date_range,
    )
