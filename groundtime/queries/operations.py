"""Reports for fleet, maintenance and airport planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.operators import availability, delays, fleet, network, timeline
from groundtime.queries import common
from groundtime.sources.inputs import read_input


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ground time per airline, with airline names and totals per month, per airline and overall."""
    airlines_df = read_input(spark, data_dir, "airlines").withColumnRenamed(
        "airline_code", "airline"
    )
    return (
        fleet.monthly_rollup(
            common.apply_per_aircraft(spark, data_dir, availability.aircraft_days)
        )
        .join(airlines_df, "airline", "left")
        .select(
            "grain",
            "month_start",
            "airline",
            "airline_name",
            "aircraft_days",
            "aircraft_count",
            "availability",
            "night_availability",
            "ground_share",
        )
    )


def availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's daily ground time with its trailing week and the same weekday a week earlier."""
    return fleet.weekly_trend(common.airline_days(spark, data_dir))


def most_available_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aircraft by ground time on flying days, per airline and month."""
    return fleet.rank_most_available_aircraft(_known_aircraft_days(spark, data_dir))


def approx_ground_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily and nightly aircraft ground minutes, per airline and month."""
    return fleet.ground_time_quantiles(_known_aircraft_days(spark, data_dir))


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft each airline flew over a rolling 28-day window."""
    return fleet.estimate_active_fleet(common.known_flights(spark, data_dir).united())


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which an aircraft has no flights, whether from maintenance or missing data."""
    return fleet.find_idle_periods(_known_aircraft_days(spark, data_dir))


def operator_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's operating airline over time, showing transfers, takeovers and loans."""
    return fleet.find_operator_periods(_known_aircraft_days(spark, data_dir))


def peak_fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of aircraft in use concurrently per airline and date, and the time of the peak."""
    flights, date_range = common.read_with_date_range(
        common.known_flights, spark, data_dir
    )
    return timeline.daily_peak_concurrency(
        flights.each_by_route(timeline.busy_spans, date_range).united()
    )


def ground_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ground stay between an aircraft's flights, with its airport and duration."""
    return _stays(spark, data_dir).select(
        "tail_number", *_stay_time_columns(), F.col("leaves_from").alias("airport")
    )


def unexplained_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ground stays that start and end at different airports, where an unrecorded flight inflates ground time."""
    moves_df = _stays(spark, data_dir).filter("landed_at != leaves_from")
    return moves_df.select(
        "tail_number", *_stay_time_columns(), "landed_at", "leaves_from"
    )


def overnight_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft parked all night at each airport, to help allocate maintenance crews."""
    return (
        timeline.count_overnight_stays(_stays(spark, data_dir))
        .join(common.read_airport_names(spark, data_dir, "airport"), "airport", "left")
        .select(
            "night_date",
            "airport",
            "airport_name",
            "aircraft_count",
            "first_night_aircraft",
        )
    )


def night_maintenance_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's longest continuous ground interval per night, which is its usable maintenance window."""
    return common.apply_per_known_aircraft(
        spark, data_dir, timeline.longest_night_slots
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how a departure delay propagates through an aircraft's subsequent flights."""
    flights = common.known_flights(spark, data_dir)
    return delays.find_delay_chains(flights.united(), flights.crowded)


def airport_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellations, diversions and departure delays per origin airport and month, with airport names."""
    keys = ["month_start", "origin_airport"]
    report_df = delays.monthly_disruption(
        common.mastered(spark, data_dir, "departure_delay", "diverted")
    )
    return report_df.join(
        common.read_airport_names(spark, data_dir, "origin_airport"),
        "origin_airport",
        "left",
    ).select(*keys, "airport_name", *report_df.drop(*keys).columns)


def airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's time zone offset relative to the busiest airport from flight times."""
    return network.infer_clock_offsets(common.mastered(spark, data_dir, "arrival_time"))


def base_return_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest flight time from each airport to an airline's main base, using only that airline's routes."""
    return network.shortest_paths_to_base(
        common.mastered(spark, data_dir, "elapsed_time")
    )


def _known_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.apply_per_known_aircraft(spark, data_dir, availability.aircraft_days)


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.known_flights(spark, data_dir).each(timeline.ground_stays).united()


def _stay_time_columns() -> list[Column]:
    return [
        clock.epoch_minute_to_timestamp(F.col("landed")).alias("ground_start"),
        clock.epoch_minute_to_timestamp(F.col("leaves")).alias("ground_end"),
        F.expr("leaves - landed as ground_minutes"),
    ]
