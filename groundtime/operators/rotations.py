"""Infer the operating aircraft for flights with a missing or inconsistent tail number.

If an aircraft lands at one airport and next departs from another, its rotation is missing a flight.
A suspect flight between those two airports that fits within the gap is very likely the missing leg.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.operators.calendar import DateRange
from groundtime.operators.skew import first_per_key
from groundtime.operators.timeline import flown_legs, stays_between_legs
from groundtime.schema import FLIGHT_KEY, UNKNOWN_TAIL
from groundtime.sources.scratch import rolling_folders, stage, stage_and_measure

_ROUTE_DAY = ["airline", "origin_airport", "destination_airport", "date"]
_TAIL_DAY = ["tail_number", "date"]


def propose_tail_numbers(
    flights: DataFrame, days: DateRange, lane_size: int = 512
) -> DataFrame:
    """Return each flown flight with an unknown or double-booked tail number, and a proposed aircraft if one fits.

    `flights` must be mastered and on a common clock, or time zone differences would look like double
    bookings. It is scanned more than once. Each rotation gap is matched to at most one flight, and a
    flight stays unmatched only if no remaining gap fits it. `idle_before` and `idle_after` are the
    proposed aircraft's idle minutes around the flight. The flights and gaps of each route and date are
    matched in buckets of about `lane_size` rows.
    """
    date = clock.epoch_minute_to_date(F.col("starts")).alias("date")
    legs = flown_legs(flights).select(
        *FLIGHT_KEY, "origin_airport", "destination_airport", "starts", "ends", date
    )
    is_unknown = F.col("tail_number") == UNKNOWN_TAIL
    flagged = stage(
        _flag_misassigned_legs(legs.filter(~is_unknown)).unionByName(
            legs.filter(is_unknown).withColumn("stray", F.lit(True))
        )
    )

    suspect_legs = flagged.filter("stray").withColumn(
        "flight", F.struct("starts", "ends", *FLIGHT_KEY)
    )
    matches = _match_flights_to_gaps(
        suspect_legs.select(*_ROUTE_DAY, "flight"),
        _find_rotation_gaps(flagged.filter("not stray"), days),
        lane_size,
    )
    return suspect_legs.join(matches, "flight", "left").select(
        "flight_date",
        "airline",
        "flight_number",
        "tail_number",
        "scheduled_departure",
        "origin_airport",
        "destination_airport",
        F.when(is_unknown, "UNKNOWN_TAIL").otherwise("DOUBLE_BOOKED").alias("problem"),
        "gap.proposed_tail",
        F.expr("starts - gap.free_from as idle_before"),
        F.expr("gap.free_until - ends as idle_after"),
    )


def _flag_misassigned_legs(legs: DataFrame) -> DataFrame:
    """Add a `stray` flag marking legs that do not belong in their aircraft's rotation.

    An overlapping leg is flagged if the rotation is continuous without it, or if it connects to
    neither adjacent leg. Legs that start in the same minute cannot be ordered, so all are flagged.
    Windows over legs are partitioned by date, with one summary row per date providing cross-date context.
    """
    leg = F.struct("starts", *FLIGHT_KEY, "origin_airport", "destination_airport")
    date_window = Window.partitionBy("tail_number").orderBy("date")
    leg_window = Window.partitionBy(*_TAIL_DAY).orderBy("starts", *FLIGHT_KEY)
    date_boundaries = (
        legs.groupBy(*_TAIL_DAY)
        .agg(
            F.min(leg).alias("first"),
            F.max(leg).alias("last"),
            F.max("ends").alias("ends"),
        )
        .select(
            *_TAIL_DAY,
            F.lag("last").over(date_window).alias("before"),
            F.lead("first").over(date_window).alias("after"),
            F.max("ends")
            .over(date_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("busy_until"),
        )
    )
    neighbour_columns = {
        "before": F.coalesce(F.lag(leg).over(leg_window), "before"),
        "after": F.coalesce(F.lead(leg).over(leg_window), "after"),
        "busy_until": F.greatest(
            F.max("ends").over(leg_window.rowsBetween(Window.unboundedPreceding, -1)),
            "busy_until",
        ),
    }
    has_same_start = F.expr("starts in (before.starts, after.starts)")
    has_overlap = F.expr("starts < busy_until or ends > after.starts")
    is_redundant = F.expr("before.destination_airport = after.origin_airport")
    is_disconnected = F.expr(
        "origin_airport != before.destination_airport and destination_airport != after.origin_airport"
    )
    is_misassigned = F.coalesce(
        has_same_start | (has_overlap & (is_redundant | is_disconnected)), F.lit(False)
    )
    return (
        legs.join(date_boundaries, _TAIL_DAY)
        .withColumns(neighbour_columns)
        .select(*legs.columns, is_misassigned.alias("stray"))
    )


def _find_rotation_gaps(legs: DataFrame, days: DateRange) -> DataFrame:
    """Return ground stays that start and end at different airports, with one row per date spanned.

    The `gap` struct sorts by earliest end, then latest start, so tighter gaps come first.
    """
    range_start, range_end = days.bounds()
    first_date = F.greatest(
        clock.epoch_minute_to_date(F.col("landed")), F.date_sub(range_start, 1)
    )
    last_date = F.least(
        clock.epoch_minute_to_date(F.col("leaves")), F.date_add(range_end, 1)
    )
    return (
        stays_between_legs(legs)
        .filter("landed_at != leaves_from")
        .select(
            "airline",
            F.col("landed_at").alias("origin_airport"),
            F.col("leaves_from").alias("destination_airport"),
            F.explode(
                F.when(first_date <= last_date, F.sequence(first_date, last_date))
            ).alias("date"),
            F.expr(
                "struct(leaves as free_until, -landed, landed as free_from, tail_number as proposed_tail) as gap"
            ),
        )
    )


def _match_flights_to_gaps(
    flights: DataFrame, gaps: DataFrame, lane_size: int
) -> DataFrame:
    """Iteratively match flights to gaps until no unmatched flight fits an unmatched gap.

    One iteration resolves a route and date that fits in a single bucket (`lane`). Later iterations
    handle rows left unmatched across multiple buckets, and flights whose gap was assigned to a
    flight on another date.
    """
    unmatched = flights.unionByName(gaps, allowMissingColumns=True)
    matches = unmatched.select("flight", "gap").limit(0)
    folders = rolling_folders(flights.sparkSession)
    for iteration in count():
        unmatched, remaining_count = stage_and_measure(
            _filter_matchable(unmatched), F.count("*"), next(folders)
        )
        if not remaining_count:
            return matches
        bucket = F.pmod(
            F.xxhash64("flight", "gap", F.lit(iteration)),
            F.ceil(F.col("route_day_rows") / lane_size),
        )
        new_matches = stage(
            first_per_key(
                _match_greedily(unmatched.withColumn("lane", bucket)),
                ["gap"],
                ["flight"],
            )
        )
        matches = matches.unionByName(new_matches)
        unmatched = (
            unmatched.drop("route_day_rows")
            .join(new_matches, "flight", "left_anti")
            .join(new_matches, "gap", "left_anti")
        )


def _filter_matchable(candidates: DataFrame) -> DataFrame:
    """Keep flights and gaps that have at least one possible match. Windows run over per-minute aggregates."""
    with_minute = candidates.withColumn(
        "minute", F.coalesce("flight.starts", "gap.free_from")
    )
    route_day_window = Window.partitionBy(*_ROUTE_DAY)
    match_bounds = (
        with_minute.groupBy(*_ROUTE_DAY, "minute")
        .agg(
            F.max("gap.free_until").alias("until"),
            F.min("flight.ends").alias("ends"),
            F.count("*").alias("rows"),
        )
        .select(
            *_ROUTE_DAY,
            "minute",
            F.max("until")
            .over(route_day_window.orderBy("minute"))
            .alias("longest_open"),
            F.min("ends")
            .over(route_day_window.orderBy(F.desc("minute")))
            .alias("next_landing"),
            F.sum("rows").over(route_day_window).alias("route_day_rows"),
        )
    )
    return (
        with_minute.join(match_bounds, [*_ROUTE_DAY, "minute"])
        .filter("flight.ends <= longest_open or gap.free_until >= next_landing")
        .select(*candidates.columns, "route_day_rows")
    )


def _match_greedily(candidates: DataFrame) -> DataFrame:
    """Assign each flight, in start order, the earliest-ending gap that fits. This maximizes matches per bucket."""
    assigned_gaps = """aggregate(
        flights,
        struct(gaps as free, slice(array(get(gaps, 0)), 1, 0) as taken),
        (state, flight) -> transform(
            array(get(filter(state.free, gap -> gap.free_from <= flight.starts and flight.ends <= gap.free_until), 0)),
            pick -> struct(filter(state.free, gap -> not gap <=> pick) as free, state.taken || array(pick) as taken))[0]
    ).taken"""
    return (
        candidates.groupBy(*_ROUTE_DAY, "lane")
        .agg(
            *[
                F.sort_array(F.collect_list(name)).alias(f"{name}s")
                for name in ("flight", "gap")
            ]
        )
        .selectExpr("flights as flight", f"{assigned_gaps} as gap")
        .select(F.inline(F.arrays_zip("flight", "gap")))
        .filter("gap is not null")
    )
