"""Departure delay analysis: airport statistics, delay propagation and recorded time discrepancies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.functions.values import sum_where, sum_columns
from groundtime.operators.histograms import percentile, with_cumulative_counts
from groundtime.operators.skew import slice_hot_keys
from groundtime.operators.timeline import aircraft_legs
from groundtime.schema import BUSINESS_KEY

LATE_MINUTES = 15
TURNAROUND_MINUTES = 30


def find_clock_discrepancies(flights: DataFrame) -> DataFrame:
    """Return flights that departed on a different date than scheduled, or whose recorded time is not schedule plus delay."""
    departure_offset = F.col("scheduled_departure_minute") + F.col(
        "departure_delay"
    ).cast("bigint")
    expected_minute = F.pmod(departure_offset, F.lit(clock.DAY_MINUTES)).cast("int")
    return (
        flights.filter("departure_delay is not null and departure_time is not null")
        .select(
            *BUSINESS_KEY,
            clock.minutes_to_day_offset(departure_offset).alias("day_shift"),
            F.date_add(
                "flight_date", clock.minutes_to_day_offset(departure_offset)
            ).alias("departure_date"),
            expected_minute.alias("expected_minute"),
            F.col("departure_minute").alias("recorded_minute"),
            (expected_minute == F.col("departure_minute")).alias("clock_matches"),
        )
        .filter("day_shift != 0 or not clock_matches")
    )


def monthly_disruption(flights: DataFrame) -> DataFrame:
    """Aggregate cancellations, diversions and exact delay statistics per month and origin airport."""
    group_keys = ["month_start", "origin_airport"]
    delay_histogram = (
        flights.filter("origin_airport is not null")
        .groupBy(clock.month_start(), "origin_airport", "departure_delay")
        .agg(
            F.count("*").alias("flight_count"),
            F.expr("count_if(cancelled = 1) as cancelled_flights"),
            F.expr("count_if(diverted = 1) as diverted_flights"),
            F.count("departure_delay").alias("timed_flights"),
        )
    )
    return (
        with_cumulative_counts(
            delay_histogram, group_keys, "departure_delay", "timed_flights"
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns("flight_count", "cancelled_flights", "diverted_flights"),
            sum_where(F.col("departure_delay") >= LATE_MINUTES, "flight_count").alias(
                "late_flights"
            ),
            F.expr(
                "try_divide(sum(departure_delay * timed_flights), sum(timed_flights)) as mean_delay"
            ),
            percentile("departure_delay", 50).alias("median_delay"),
            percentile("departure_delay", 95).alias("p95_delay"),
        )
    )


def find_delay_chains(flights: DataFrame, hot_tails: Column | None) -> DataFrame:
    """Find sequences of an aircraft's late flights in which each lands too late to turn around for the next.

    `hot_tails` comes from `skew.detect_hot_keys`. For those tail numbers, chains are built within
    each slice, and a second pass merges only the segments at slice boundaries.
    """
    scheduled_start = (F.col("starts") - F.col("departure_delay")).alias(
        "scheduled_start"
    )
    sort_columns = [scheduled_start, "airline", "flight_number", "scheduled_departure"]
    chain_head = F.struct(*sort_columns, "flight_date", "departure_delay")
    segments = aircraft_legs(flights).select(
        "tail_number",
        chain_head.alias("head"),
        F.when(F.col("departure_delay") >= LATE_MINUTES, F.col("ends")).alias(
            "late_until"
        ),
        F.lit(1).alias("chain_flights"),
        F.col("departure_delay").alias("delay_minutes"),
    )
    slice_window = Window.partitionBy("tail_number", "slice").orderBy("head")
    sliced_df = slice_hot_keys(
        segments, ["tail_number"], ["head"], hot_tails
    ).withColumns(
        {
            "opens_slice": F.lag("chain_flights").over(slice_window).isNull(),
            "closes_slice": F.lead("chain_flights").over(slice_window).isNull(),
        }
    )
    chains = _merge_delay_segments(
        sliced_df, ["tail_number", "slice"], may_continue=F.lit(True)
    )
    if hot_tails is not None:
        keyed_chains = chains.withColumn(
            "inner_piece",
            F.when(F.expr("not (opens_slice or closes_slice)"), F.col("head")),
        )
        chains = _merge_delay_segments(
            keyed_chains,
            ["tail_number", "inner_piece"],
            may_continue=F.col("opens_slice"),
        )
    return chains.filter("chain_flights > 1").selectExpr(
        "year(head.flight_date) as year",
        "month(head.flight_date) as month",
        "day(head.flight_date) as day",
        "head.airline",
        "head.flight_number",
        "tail_number",
        "head.scheduled_departure",
        "head.departure_delay as first_delay",
        "chain_flights",
        "delay_minutes - head.departure_delay as knock_on_minutes",
    )


def _merge_delay_segments(
    segments: DataFrame, partition_keys: Sequence[str], may_continue: Column
) -> DataFrame:
    """Merge each late segment into the previous one if that is also late and leaves too little turnaround time.

    On-time flights are kept only at slice boundaries, where they are still needed to break a chain.
    """
    segment_window = Window.partitionBy(*partition_keys).orderBy("head")
    delayed_by_previous = (
        F.lag("late_until").over(segment_window)
        > F.col("head.scheduled_start") - TURNAROUND_MINUTES
    )
    continues_chain = may_continue & F.isnotnull("late_until") & delayed_by_previous
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        segments.withColumn("begins_chain", F.when(continues_chain, 0).otherwise(1))
        .filter("late_until is not null or opens_slice or closes_slice")
        .withColumn("chain_no", F.sum("begins_chain").over(cumulative_window))
        .groupBy(*partition_keys, "chain_no")
        .agg(
            F.min("head").alias("head"),
            F.max_by("late_until", "head").alias("late_until"),
            *sum_columns("chain_flights", "delay_minutes"),
            F.bool_or("opens_slice").alias("opens_slice"),
            F.bool_or("closes_slice").alias("closes_slice"),
        )
    )
