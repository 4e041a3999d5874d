"""Per-aircraft flight timelines on a continuous time axis, with overlapping flights counted once.

Functions take mastered flights. Flights that start in the same minute are pre-aggregated, and the
first window is partitioned by date as well as tail number. Its partitions therefore stay small even
if the data is heavily skewed towards a placeholder tail number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.functions.clock import (
    DAY_MINUTES,
    NIGHT_END,
    NIGHT_MINUTES,
    NIGHT_START,
    overlap_minutes,
)
from groundtime.functions.values import sum_where
from groundtime.operators.availability import compute_flight_spans
from groundtime.operators.calendar import DateRange
from groundtime.operators.skew import Limits, Lookup
from groundtime.schema import UNKNOWN_TAIL
from groundtime.session import shuffle_partitions
from groundtime.sources.scratch import stage

# Roughly one flight duration, so each flight spans few buckets and joins few flights it does not overlap.
_BUCKET_MINUTES = 180


def flown_legs(flights: DataFrame) -> DataFrame:
    """Return the flights with a positive duration, adding `starts` and `ends` as epoch minutes."""
    midnight = clock.date_to_epoch_minute("flight_date")
    return (
        compute_flight_spans(flights)
        .filter("elapsed_time > 0")
        .withColumns(
            {
                "starts": midnight + F.col("start_minute"),
                "ends": midnight + F.col("end_minute"),
            }
        )
    )


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """Return the `flown_legs` with a known tail number."""
    return flown_legs(flights).filter(F.col("tail_number") != UNKNOWN_TAIL)


def ground_stays(flights: DataFrame) -> DataFrame:
    """Return the `stays_between_legs` for known aircraft, regardless of airline."""
    return stays_between_legs(aircraft_legs(flights)).drop("airline")


def stays_between_legs(legs: DataFrame) -> DataFrame:
    """Return the ground intervals between each aircraft's legs, from `landed` to `leaves` in epoch minutes.

    `landed_at` and `leaves_from` are the arrival and departure airports, and `airline` operates the
    departing leg. Each date is first filtered to the flights that could end a stay, plus its last flight,
    which carries the date's latest landing. Only those rows enter the cross-date window.
    """
    date_window = Window.partitionBy("tail_number", "date").orderBy("starts")
    preceding_window = (
        Window.partitionBy("tail_number")
        .orderBy("date", "starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_landing = F.greatest(
        "landed_today",
        F.max(F.greatest("landing", "landed_today")).over(preceding_window),
    )
    return (
        legs.groupBy(
            "tail_number",
            clock.epoch_minute_to_date(F.col("starts")).alias("date"),
            "starts",
        )
        .agg(
            F.max(F.struct("ends", "destination_airport")).alias("landing"),
            F.min("origin_airport").alias("origin"),
            F.min("airline").alias("airline"),
        )
        .withColumns(
            {
                "landed_today": F.max("landing").over(
                    _preceding_legs_window(["tail_number", "date"])
                ),
                "closes_date": F.lead("starts").over(date_window).isNull(),
            }
        )
        .filter("landed_today is null or landed_today.ends < starts or closes_date")
        .withColumn("last_landing", last_landing)
        .selectExpr(
            "tail_number",
            "last_landing.ends as landed",
            "starts as leaves",
            "last_landing.destination_airport as landed_at",
            "origin as leaves_from",
            "airline",
        )
        .filter("landed < leaves")
    )


def count_overnight_stays(stays: DataFrame) -> DataFrame:
    """Count the `ground_stays` that span each full night per airport, and how many are on their first night."""
    first_night = F.date_add(
        clock.epoch_minute_to_date(F.col("landed") - NIGHT_START - 1), 1
    )
    last_night = clock.epoch_minute_to_date(F.col("leaves") - NIGHT_END)
    return (
        stays.filter(F.isnotnull("leaves_from") & (first_night <= last_night))
        .groupBy(
            "leaves_from",
            first_night.alias("first_night"),
            last_night.alias("last_night"),
        )
        .agg(F.count("*").alias("stays"))
        .withColumn("night_date", F.explode(F.sequence("first_night", "last_night")))
        .groupBy("night_date", F.col("leaves_from").alias("airport"))
        .agg(
            F.sum("stays").alias("aircraft_count"),
            sum_where(F.expr("night_date = first_night"), "stays").alias(
                "first_night_aircraft"
            ),
        )
    )


def overlap_free_days(flights: DataFrame, days: DateRange) -> DataFrame:
    """Compute ground minutes and overlap minutes per aircraft and date, counting each busy minute once."""
    effective_start = F.greatest("starts", "busy_until")
    busy_minutes = F.sum(overlap_minutes(effective_start, "ends", 0, DAY_MINUTES))
    night_busy_minutes = F.sum(
        overlap_minutes(effective_start, "ends", NIGHT_START, NIGHT_END)
    )
    return (
        _daily_timelines(flights, days, ["tail_number"])
        .groupBy("flight_date", "tail_number")
        .agg(
            (DAY_MINUTES - busy_minutes).alias("availability"),
            (NIGHT_MINUTES - night_busy_minutes).alias("night_availability"),
            (F.sum("flight_minutes") - busy_minutes).alias("double_counted_minutes"),
        )
        .filter(F.col("availability") < DAY_MINUTES)
    )


def longest_night_slots(flights: DataFrame, days: DateRange) -> DataFrame:
    """Return the longest continuous ground slot in the night after each flying day. Ties go to the earliest."""

    def build_slot(free_from: Column, free_until: Column) -> Column:
        start_minute = F.greatest(free_from, F.lit(NIGHT_START))
        return F.struct(
            F.least(start_minute - free_until, F.lit(0)).alias("negated_length"),
            start_minute.alias("begins"),
        )

    longest_preflight_slot = F.min(build_slot(F.col("busy_until"), F.col("starts")))
    trailing_slot = build_slot(F.max("ends"), F.lit(NIGHT_END))
    slot_minutes = -F.col("slot.negated_length")
    slot_start = clock.epoch_minute_to_timestamp(
        clock.date_to_epoch_minute("flight_date") + F.col("slot.begins")
    )
    return (
        _daily_timelines(flights, days, ["tail_number"])
        # min() over structs uses a sort aggregate, and the timelines are already sorted in this key order.
        .groupBy("tail_number", "flight_date")
        .agg(
            F.least(longest_preflight_slot, trailing_slot).alias("slot"),
            F.sum("flight_minutes").alias("flight_minutes"),
        )
        .filter("flight_minutes > 0")
        .select(
            F.col("flight_date").alias("night_date"),
            "tail_number",
            F.when(slot_minutes > 0, slot_start).alias("slot_start"),
            slot_minutes.cast("int").alias("slot_minutes"),
        )
    )


def busy_spans(flights: DataFrame, days: DateRange, crowded: bool = True) -> DataFrame:
    """Return non-overlapping busy intervals per aircraft, airline and date.

    Among flights that start in the same minute, only the longest can add an interval. Set `crowded` to
    pre-aggregate them if tail numbers may be skewed; otherwise they are too rare to justify the hash aggregate.
    """
    group_keys = ["tail_number", "airline"]
    legs = _daily_legs(flights, days, group_keys)
    if crowded:
        legs = legs.groupBy(*group_keys, "flight_date", "starts").agg(
            F.max("ends").alias("ends")
        )
    preceding_window = _preceding_legs_window([*group_keys, "flight_date"]).orderBy(
        "starts", F.desc("ends")
    )
    effective_start = F.greatest("starts", F.max("ends").over(preceding_window)).alias(
        "starts"
    )
    return legs.select(
        "flight_date", "airline", "tail_number", effective_start, "ends"
    ).filter("starts < ends")


def daily_peak_concurrency(spans: DataFrame) -> DataFrame:
    """Return the peak number of concurrent `busy_spans` per airline and date, and the minute it is first reached."""
    deltas = (
        spans.selectExpr(
            "flight_date", "airline", "stack(2, starts, 1, ends, -1) as (minute, step)"
        )
        .filter(F.col("minute") < DAY_MINUTES)
        .groupBy("flight_date", "airline", "minute")
        .agg(F.sum("step").alias("step"))
    )
    running_total = F.sum("step").over(
        Window.partitionBy("flight_date", "airline").orderBy("minute")
    )
    return (
        deltas.withColumn("in_use", running_total)
        .groupBy("flight_date", "airline")
        .agg(
            F.max("in_use").alias("peak_aircraft"),
            F.min_by("minute", F.struct(-F.col("in_use"), "minute"))
            .cast("int")
            .alias("peak_minute"),
        )
    )


def find_overlapping_flights(flights: DataFrame, days: DateRange) -> DataFrame:
    """Return every pair of overlapping flights of the same aircraft, with the earlier flight first.

    Uses a bucketed range join. The second flight of a pair starts while the first is in progress, so the
    first is exploded across the time buckets it covers and joined to the flights that start in them. Each
    pair matches once, and an aircraft's work is distributed over its buckets. Skewed buckets are also
    salted: starting flights are hashed to one salt value, and in-progress flights are replicated to all.
    """
    min_date, max_date = days.bounds()

    def to_bucket(minute: Column) -> Column:
        """Return the minute's bucket, clamped to the date range so outlier durations explode into few rows."""
        clamped = F.least(
            F.greatest(minute, clock.date_to_epoch_minute(min_date)),
            clock.date_to_epoch_minute(max_date) + 2 * DAY_MINUTES,
        )
        return F.floor(clamped / _BUCKET_MINUTES)

    flight_columns = ["flight_date", "airline", "flight_number", "scheduled_departure"]
    leg, join_keys = F.struct("starts", *flight_columns, "ends"), [
        "tail_number",
        "bucket",
    ]
    legs = stage(
        aircraft_legs(flights).select("tail_number", "starts", *flight_columns, "ends")
    )
    covered_buckets = F.sequence(
        to_bucket(F.col("starts")), to_bucket(F.col("ends") - 1)
    )
    active_legs = legs.select(
        "tail_number", F.explode(covered_buckets).alias("bucket"), leg.alias("first")
    )
    starting_legs = legs.select(
        "tail_number", to_bucket(F.col("starts")).alias("bucket"), leg.alias("second")
    )

    num_partitions = shuffle_partitions(flights.sparkSession)
    pairs_per_salt = Limits.of(flights.sparkSession).crowded_rows
    num_salts = F.least(
        F.ceil(F.count("first") / pairs_per_salt * F.count("second")),
        F.lit(num_partitions),
    ).alias("lanes")
    skewed_buckets = Lookup(
        active_legs.unionByName(starting_legs, True)
        .groupBy(*join_keys)
        .agg(num_salts)
        .filter("lanes > 1")
    )

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        """Give each salt of a bucket its own partition. These are small in bytes but must not be coalesced."""
        salted_df = (
            skewed_buckets.join(df, join_keys, "left")
            .fillna({"lanes": 1})
            .withColumn("lane", F.expr(salt_expr))
        )
        partition_id = F.pmod(F.hash(*join_keys) + F.col("lane"), num_partitions).cast(
            "int"
        )
        return salted_df.select(
            *df.columns, partition_id.alias("part")
        ).repartitionById(num_partitions, "part")

    if not skewed_buckets.is_empty():
        starting_legs = salt_and_repartition(
            starting_legs, "pmod(xxhash64(second), lanes)"
        )
        active_legs = salt_and_repartition(
            active_legs, "explode(sequence(0, lanes - 1))"
        )
        join_keys = [*join_keys, "part"]
    return (
        active_legs.join(starting_legs.hint("merge"), join_keys)
        .filter("second.starts < first.ends and first < second")
        .selectExpr(
            "tail_number",
            *[
                f"{side}.{name} as {side}_{name}"
                for side in ("first", "second")
                for name in flight_columns
            ],
            "least(first.ends, second.ends) - second.starts as overlap_minutes",
        )
    )


def _preceding_legs_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _daily_timelines(
    flights: DataFrame, days: DateRange, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate the legs overlapping each day or its night to one row per group, date and start minute.

    `starts`, `ends` and `busy_until` (the latest end among preceding rows) are minutes since the date's
    midnight. `flight_minutes` is the total time of the row's flights that falls within the day itself.
    """
    return (
        _daily_legs(flights, days, group_keys)
        .groupBy(*group_keys, "flight_date", "starts")
        .agg(
            F.max("ends").alias("ends"),
            F.sum(overlap_minutes("starts", "ends", 0, DAY_MINUTES)).alias(
                "flight_minutes"
            ),
        )
        .withColumn(
            "busy_until",
            F.max("ends").over(_preceding_legs_window([*group_keys, "flight_date"])),
        )
    )


def _daily_legs(
    flights: DataFrame, days: DateRange, group_keys: Sequence[str]
) -> DataFrame:
    """Explode each leg to one row per date whose day or night it overlaps, with times relative to that midnight."""
    min_date, max_date = days.bounds()
    first_day = F.greatest(
        clock.minutes_to_day_offset(F.col("starts") - NIGHT_END) + 1,
        F.unix_date(min_date),
    )
    last_day = F.least(
        clock.minutes_to_day_offset(F.col("ends") - 1), F.unix_date(max_date)
    )
    midnight = F.col("day_number").cast("bigint") * DAY_MINUTES
    return (
        aircraft_legs(flights)
        .withColumn(
            "day_number",
            F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day))),
        )
        .select(
            *group_keys,
            F.date_from_unix_date("day_number").alias("flight_date"),
            F.greatest(F.col("starts") - midnight, F.lit(0)).alias("starts"),
            (F.col("ends") - midnight).alias("ends"),
        )
    )
