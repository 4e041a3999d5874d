"""Compute aircraft availability: the minutes of each day and night in which an aircraft is not flying.

Functions take mastered flights. `days` is the date range of the full source table.
Minutes outside that range are dropped, because those dates have no flight data of their own.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.clock import (
    DAY_MINUTES,
    NIGHT_MINUTES,
    NIGHT_START,
    overlap_minutes,
)
from groundtime.functions.values import sum_columns
from groundtime.operators.calendar import DateRange, is_in_dates, with_adjacent_dates

AIRCRAFT_DAY = ["tail_number", "flight_date"]
MEASURES = ["availability", "night_availability"]
GOLD_COLUMNS = ["flight_date", "airline", *MEASURES]


@dataclass(frozen=True)
class AllocationPolicy:
    """Rules for allocating a flight's minutes to days and nights. The Gold table uses the defaults.

    Shifts are day offsets from the flight date. Minutes not covered by any shift are dropped.
    `night_start` is measured in minutes from midnight on the night's date.
    """

    day_shifts: tuple[int, ...] = (-1, 0, 1)
    night_shifts: tuple[int, ...] = (-1, 0)
    night_start: int = NIGHT_START
    night_minutes: int = NIGHT_MINUTES


def is_operated() -> Column:
    """Check that a flight has a delay and an elapsed time. Status flags can contradict these and are ignored."""
    return F.expr("departure_delay is not null and elapsed_time is not null")


def compute_flight_spans(flights: DataFrame) -> DataFrame:
    """Return operated flights with `start_minute` and `end_minute` relative to midnight on the flight date.

    The recorded clock times cannot be used: the departure time has no date, and the arrival time is
    in the destination's time zone.
    """
    start = F.col("scheduled_departure_minute") + F.col("departure_delay").cast(
        "bigint"
    )
    end = start + F.col("elapsed_time").cast("bigint")
    return flights.filter(is_operated()).withColumns(
        {"start_minute": start, "end_minute": end}
    )


def allocate_flight_minutes(
    flights: DataFrame, charging: AllocationPolicy = AllocationPolicy()
) -> DataFrame:
    """Allocate each flight's minutes to its own and surrounding dates, with one row per `charged_date`.

    `flight_minutes` covers that calendar day, and `night_flight_minutes` the night that starts on it.
    `start_minute` and `end_minute` are rebased to midnight on `charged_date`. Day and night minutes
    share the same rows, so a single aggregation sums both.
    """
    shift = F.col("day_shift")
    shifted_df = (
        compute_flight_spans(flights)
        .withColumn(
            "day_shift",
            F.explode(F.lit(sorted({*charging.day_shifts, *charging.night_shifts}))),
        )
        .withColumns(
            {
                name: F.col(name) - shift * DAY_MINUTES
                for name in ("start_minute", "end_minute")
            }
        )
    )

    def allocate_minutes(
        shifts: Sequence[int], window_start: int, duration: int
    ) -> Column:
        minutes = overlap_minutes(
            "start_minute", "end_minute", window_start, window_start + duration
        )
        return F.when(shift.isin(list(shifts)), minutes).otherwise(0)

    return shifted_df.withColumns(
        {
            "charged_date": F.date_add("flight_date", shift),
            "flight_minutes": allocate_minutes(charging.day_shifts, 0, DAY_MINUTES),
            "night_flight_minutes": allocate_minutes(
                charging.night_shifts, charging.night_start, charging.night_minutes
            ),
        }
    ).filter("flight_minutes > 0 or night_flight_minutes > 0")


def split_flights_by_day(flights: DataFrame, days: DateRange) -> DataFrame:
    """Split flights at midnight, returning one row for each date in `days` that a flight overlaps."""
    return allocate_flight_minutes(flights).filter(
        (F.col("flight_minutes") > 0) & days.holds("charged_date")
    )


def night_totals(
    flights: DataFrame, charging: AllocationPolicy = AllocationPolicy()
) -> DataFrame:
    """Aggregate flight minutes and counts per aircraft and night, keyed by the night's start date."""
    return (
        allocate_flight_minutes(flights, charging)
        .filter("night_flight_minutes > 0")
        .groupBy(F.col("charged_date").alias("night_date"), "tail_number")
        .agg(*sum_columns("night_flight_minutes"), F.count("*").alias("flight_count"))
    )


def aircraft_days(
    flights: DataFrame, days: DateRange, charging: AllocationPolicy = AllocationPolicy()
) -> DataFrame:
    """Return flight minutes, ground minutes and the credited airline for each date an aircraft flew.

    Overlapping flights are summed, and ground time is clamped at zero. An aircraft that did not fly
    has no row, since maintenance is indistinguishable from missing data.
    """
    minute_columns = ["flight_minutes", "night_flight_minutes"]
    return _aggregate_by_aircraft_day(
        allocate_flight_minutes(flights, charging).filter(days.holds("charged_date")),
        minute_columns,
    ).select(
        "flight_date",
        "tail_number",
        "airline",
        *minute_columns,
        _remaining_minutes(DAY_MINUTES, "flight_minutes").alias("availability"),
        _remaining_minutes(charging.night_minutes, "night_flight_minutes").alias(
            "night_availability"
        ),
    )


def compute_daily_availability(
    flights: DataFrame, days: DateRange, charging: AllocationPolicy = AllocationPolicy()
) -> DataFrame:
    """Sum day and night ground minutes per airline and date to produce the Gold table rows."""
    return (
        aircraft_days(flights, days, charging)
        .groupBy("flight_date", "airline")
        .agg(*sum_columns(*MEASURES))
    )


def compute_availability_for_dates(
    flights: DataFrame, days: DateRange, dates: Sequence[date]
) -> DataFrame:
    """Run `compute_daily_availability` for `dates`, reading only the flights that can affect them."""
    relevant_flights = flights.filter(
        is_in_dates("flight_date", with_adjacent_dates(dates))
    )
    return compute_daily_availability(relevant_flights, days).filter(
        is_in_dates("flight_date", dates)
    )


def compute_hourly_availability(flights: DataFrame, days: DateRange) -> DataFrame:
    """Compute flight and ground minutes per airline, date and hour.

    Each aircraft-day has 24 hourly columns, so idle hours need no filler rows or join.
    """
    hour_columns = {
        f"hour_{hour}": overlap_minutes(
            "start_minute", "end_minute", 60 * hour, 60 * (hour + 1)
        )
        for hour in range(24)
    }
    return (
        _aggregate_by_aircraft_day(
            split_flights_by_day(flights, days).withColumns(hour_columns),
            ["flight_minutes", *hour_columns],
        )
        .select(
            "flight_date",
            "airline",
            F.posexplode(F.array(*hour_columns)).alias("hour_of_day", "flight_minutes"),
        )
        .groupBy("flight_date", "airline", "hour_of_day")
        .agg(
            F.count("*").alias("aircraft_count"),
            *sum_columns("flight_minutes"),
            F.sum(_remaining_minutes(60, "flight_minutes")).alias("ground_minutes"),
            F.count_if(F.col("flight_minutes") == 0).alias("idle_aircraft"),
        )
    )


def shared_days(flights: DataFrame, days: DateRange) -> DataFrame:
    """Return minutes per airline for aircraft-days shared by multiple airlines, flagging the credited one."""
    aircraft_day_window = Window.partitionBy(*AIRCRAFT_DAY)
    return (
        _aggregate_by_airline(split_flights_by_day(flights, days), ["flight_minutes"])
        .withColumns(
            {
                "airline_count": F.count("*").over(aircraft_day_window),
                "credited": _airline_priority()
                == F.min(_airline_priority()).over(aircraft_day_window),
            }
        )
        .filter("airline_count > 1")
    )


def overbooked_days(flights: DataFrame, days: DateRange) -> DataFrame:
    """Return aircraft-days with more than 24 hours of flight time, where ground time is clamped at zero."""
    return (
        split_flights_by_day(flights, days)
        .groupBy(F.col("charged_date").alias("flight_date"), "tail_number")
        .agg(
            *sum_columns("flight_minutes"),
            (F.sum("flight_minutes") - DAY_MINUTES).alias("excess_minutes"),
            F.count("*").alias("flight_count"),
        )
        .filter("excess_minutes > 0")
    )


def reconcile_minutes(flights: DataFrame, days: DateRange) -> DataFrame:
    """Reconcile minutes per scheduled date and airline: counted, outside `days`, or beyond the allocation window."""
    first_date, last_date = days.bounds()
    window_start = F.when(F.col("flight_date") > first_date, -DAY_MINUTES).otherwise(0)
    window_end = F.when(F.col("flight_date") < last_date, 2 * DAY_MINUTES).otherwise(
        DAY_MINUTES
    )
    counted_minutes = F.sum(
        overlap_minutes("start_minute", "end_minute", window_start, window_end)
    )
    allocatable_minutes = F.sum(
        overlap_minutes("start_minute", "end_minute", -DAY_MINUTES, 2 * DAY_MINUTES)
    )
    return (
        compute_flight_spans(flights)
        .filter("elapsed_time > 0")
        .groupBy("flight_date", "airline")
        .agg(
            F.count("*").alias("flight_count"),
            F.sum("elapsed_time").alias("elapsed_minutes"),
            counted_minutes.alias("counted_minutes"),
            (allocatable_minutes - counted_minutes).alias("edge_minutes"),
            (F.sum("elapsed_time") - allocatable_minutes).alias("beyond_minutes"),
        )
    )


def summarize_uncounted_diversions(flights: DataFrame, days: DateRange) -> DataFrame:
    """Summarize diversions with missing times per date and airline, and whether their aircraft count as available.

    Each is flagged and assigned the first minute of its date, so a single pass groups it with its aircraft's flights.
    """
    flagged_df = flights.withColumn(
        "uncounted", F.expr("diverted <=> 1") & ~is_operated()
    )
    placeholder_times = {
        "scheduled_departure_minute": 0,
        "departure_delay": 0,
        "elapsed_time": 1,
    }
    time_overrides = {
        name: F.expr(f"if(uncounted, {value}, {name})")
        for name, value in placeholder_times.items()
    }
    return (
        split_flights_by_day(flagged_df.withColumns(time_overrides), days)
        .groupBy(F.col("charged_date").alias("flight_date"), "tail_number", "airline")
        .agg(
            F.count_if("uncounted").alias("diverted_flights"),
            F.expr("bool_or(not uncounted) as flown"),
        )
        .withColumn("flown", F.bool_or("flown").over(Window.partitionBy(*AIRCRAFT_DAY)))
        .filter("diverted_flights > 0")
        .groupBy("flight_date", "airline")
        .agg(
            *sum_columns("diverted_flights"),
            F.expr("count_if(flown) as overstated_aircraft"),
            F.expr("count_if(not flown) as absent_aircraft"),
        )
    )


def _aggregate_by_airline(allocations: DataFrame, measures: Sequence[str]) -> DataFrame:
    return allocations.groupBy(
        F.col("charged_date").alias("flight_date"), "tail_number", "airline"
    ).agg(*sum_columns(*measures))


def _aggregate_by_aircraft_day(
    allocations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return (
        _aggregate_by_airline(allocations, measures)
        .groupBy(*AIRCRAFT_DAY)
        .agg(
            F.min(_airline_priority())["airline"].alias("airline"),
            *sum_columns(*measures),
        )
        .filter("flight_minutes > 0")
    )


def _airline_priority() -> Column:
    """Build the sort key whose minimum is credited with the aircraft-day: most day minutes, then lowest airline code."""
    return F.struct((-F.col("flight_minutes")).alias("fewer_minutes"), "airline")


def _remaining_minutes(capacity: int, used_column: str) -> Column:
    return F.greatest(capacity - F.col(used_column), F.lit(0))
