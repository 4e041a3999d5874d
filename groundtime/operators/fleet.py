"""Fleet reports built from aircraft-days and Gold.

The inputs have one row per date and aircraft or airline, so window partitions are bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.clock import DAY_MINUTES, month_start
from groundtime.functions.values import distinct_sketch, sum_columns
from groundtime.operators.availability import MEASURES, is_operated
from groundtime.schema import UNKNOWN_TAIL


def filter_known_aircraft(df: DataFrame) -> DataFrame:
    """Filter out rows with the unknown tail number placeholder."""
    return df.filter(F.col("tail_number") != UNKNOWN_TAIL)


def monthly_rollup(aircraft_days: DataFrame) -> DataFrame:
    """Aggregate ground time by month and airline, by month, by airline and overall. `grain` identifies the level."""
    grains = F.lit(["month_airline", "month", "airline", "total"])
    return (
        _aggregate_by_aircraft_month(aircraft_days)
        .cube("month_start", "airline")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            *sum_columns("aircraft_days", *MEASURES),
            F.count_distinct("tail_number").alias("aircraft_count"),
        )
        .withColumn(
            "ground_share",
            F.col("availability") / (F.col("aircraft_days") * DAY_MINUTES),
        )
    )


def rank_most_available_aircraft(
    aircraft_days: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` aircraft by ground time on flying days, for each month and airline."""
    rank_window = Window.partitionBy("month_start", "airline").orderBy(
        F.desc("availability"), "tail_number"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return (
        _aggregate_by_aircraft_month(filter_known_aircraft(aircraft_days))
        .select(
            "month_start", "airline", rank, "tail_number", "aircraft_days", *MEASURES
        )
        .filter(F.col("place") <= top_n)
    )


def ground_time_quantiles(aircraft_days: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of daily aircraft ground minutes per month and airline, with rank error up to 1/`accuracy`."""
    return (
        filter_known_aircraft(aircraft_days)
        .groupBy(month_start(), "airline")
        .agg(
            F.count("*").alias("aircraft_days"),
            F.percentile_approx("availability", [0.1, 0.5, 0.9], accuracy).alias(
                "by_day"
            ),
            F.percentile_approx("night_availability", 0.1, accuracy).alias("night_p10"),
        )
        .withColumns(
            {
                name: F.col("by_day")[index]
                for index, name in enumerate(["p10", "p50", "p90"])
            }
        )
        .select(
            "month_start", "airline", "aircraft_days", "p10", "p50", "p90", "night_p10"
        )
    )


def find_idle_periods(aircraft_days: DataFrame) -> DataFrame:
    """Find the gaps between each aircraft's flying days, with the airline before and after each gap."""
    aircraft_window = Window.partitionBy("tail_number").orderBy("flight_date")
    previous_flight_date = F.lag("flight_date").over(aircraft_window)
    return (
        filter_known_aircraft(aircraft_days)
        .select(
            "tail_number",
            F.date_add(previous_flight_date, 1).alias("first_idle_day"),
            F.date_sub("flight_date", 1).alias("last_idle_day"),
            (F.datediff("flight_date", previous_flight_date) - 1).alias("idle_days"),
            F.lag("airline").over(aircraft_window).alias("airline_before"),
            F.col("airline").alias("airline_after"),
        )
        .filter("idle_days > 0")
    )


def find_operator_periods(aircraft_days: DataFrame) -> DataFrame:
    """Group each aircraft's successive flying days with the same airline into sequentially numbered periods."""
    aircraft_window = Window.partitionBy("tail_number").orderBy("flight_date")
    return (
        filter_known_aircraft(aircraft_days)
        .withColumn(
            "changes_hands",
            ~F.lag("airline").over(aircraft_window).eqNullSafe(F.col("airline")),
        )
        .withColumn(
            "period_no", F.count_if("changes_hands").over(aircraft_window).cast("int")
        )
        .groupBy("tail_number", "period_no", "airline")
        .agg(
            F.min("flight_date").alias("first_day"),
            F.max("flight_date").alias("last_day"),
            F.count("*").alias("aircraft_days"),
            *sum_columns("availability"),
        )
    )


def weekly_trend(gold: DataFrame) -> DataFrame:
    """Compute the airline's 7-day rolling averages and week-over-week change for each Gold row."""
    airline_window = Window.partitionBy("airline").orderBy(F.unix_date("flight_date"))
    rolling_window = airline_window.rangeBetween(-6, 0)
    return gold.select(
        "flight_date",
        "airline",
        "availability",
        F.count("*").over(rolling_window).alias("days_present"),
        *[F.avg(name).over(rolling_window).alias(f"mean_{name}") for name in MEASURES],
        (
            F.col("availability")
            - F.max("availability").over(airline_window.rangeBetween(-7, -7))
        ).alias("week_change"),
    )


def diff_gold_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two versions of Gold, with old values, new values and deltas."""
    old = before.withColumnsRenamed({name: f"old_{name}" for name in MEASURES})
    new = after.withColumnsRenamed({name: f"new_{name}" for name in MEASURES})
    change_type = (
        F.when(F.isnull("old_availability"), "added")
        .when(F.isnull("new_availability"), "removed")
        .when(F.expr("old_availability != new_availability"), "changed")
        .when(F.expr("old_night_availability != new_night_availability"), "changed")
    )
    return (
        old.join(new, ["flight_date", "airline"], "full")
        .withColumn("change_type", change_type)
        .filter("change_type is not null")
        .selectExpr(
            "flight_date",
            "airline",
            "change_type",
            *[f"{prefix}_{name}" for name in MEASURES for prefix in ("old", "new")],
            "coalesce(new_availability, 0) - coalesce(old_availability, 0) as availability_change",
            "coalesce(new_night_availability, 0) - coalesce(old_night_availability, 0) as night_change",
        )
    )


def estimate_active_fleet(flights: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate the number of distinct aircraft each airline flew over a rolling window of `window_days`.

    Each date is aggregated into a fixed-size HyperLogLog sketch, so the window merges sketches instead of tail numbers.
    """
    rolling_window = (
        Window.partitionBy("airline")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        filter_known_aircraft(flights.filter(is_operated()))
        .groupBy("flight_date", "airline")
        .agg(
            F.count("*").alias("flight_count"),
            distinct_sketch("tail_number").alias("tails"),
        )
        .withColumn(
            "fleet_estimate",
            F.hll_sketch_estimate(F.hll_union_agg("tails").over(rolling_window)),
        )
        .drop("tails")
    )


def _aggregate_by_aircraft_month(aircraft_days: DataFrame) -> DataFrame:
    return aircraft_days.groupBy(month_start(), "airline", "tail_number").agg(
        F.count("*").alias("aircraft_days"), *sum_columns(*MEASURES)
    )
