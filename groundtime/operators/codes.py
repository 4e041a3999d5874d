"""Detect unknown airline and airport codes and inconsistent tail numbers, and infer the intended values.

Functions take source records and reduce them to distinct codes or routes before joining.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.operators.fleet import filter_known_aircraft
from groundtime.sources.scratch import stage

_OPPOSITE_ENDPOINT_KEY = ["airline", "far_code", "far_airport"]


def find_unlisted_codes(
    records: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return airline and airport codes that are missing from their reference tables."""
    code_usage = (
        records.withColumn("flight_date", clock.flight_date())
        .unpivot(
            "flight_date",
            ["airline", "origin_airport", "destination_airport"],
            "column_name",
            "code",
        )
        .filter("code is not null")
        .groupBy("column_name", "code")
        .agg(*_usage_aggregates())
    )
    airport_columns_expr = (
        "explode(array('origin_airport', 'destination_airport')) as column_name"
    )
    reference_codes = airlines.selectExpr(
        "'airline' as column_name", "airline_code as code"
    ).unionByName(airports.selectExpr(airport_columns_expr, "airport_code as code"))
    return code_usage.join(reference_codes, ["column_name", "code"], "left_anti")


def match_airport_codes(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Map each airline's unlisted airport codes to reference airports, or to null without a unique best match.

    A route's distance does not depend on its codes, so candidates are the airline's listed routes
    with the same distance. Each is weighted by the match it implies at the opposite endpoint, so a
    strongly matched hub disambiguates the small airports connected to it.
    """
    both_directions_expr = "stack(2, origin_airport, destination_airport, destination_airport, origin_airport) as (code, far_code)"
    routes = stage(
        records.filter("distance > 0 and origin_airport != destination_airport")
        .selectExpr("airline", "distance", both_directions_expr)
        .distinct()
    )
    reference_codes = airports.selectExpr("airport_code as code")
    unlisted_routes = routes.join(reference_codes, "code", "left_anti")
    listed_routes = (
        routes.join(reference_codes, "code", "left_semi")
        .join(reference_codes.toDF("far_code"), "far_code", "left_semi")
        .withColumnsRenamed({"code": "airport_code", "far_code": "far_airport"})
    )
    candidates = (
        unlisted_routes.join(listed_routes, ["airline", "distance"])
        .drop("distance")
        .distinct()
    )
    match_counts = candidates.groupBy("airline", "code", "airport_code").count()
    rank_window = Window.partitionBy("airline", "code").orderBy(F.desc("support"))
    best_matches = (
        candidates.join(
            match_counts.toDF(*_OPPOSITE_ENDPOINT_KEY, "far_routes"),
            _OPPOSITE_ENDPOINT_KEY,
            "left",
        )
        .filter("far_routes is not null or far_code = far_airport")
        .groupBy("airline", "code", "airport_code")
        .agg(
            F.count("*").alias("matched_routes"),
            F.expr("sum(coalesce(far_routes, 1)) as support"),
        )
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "runner_up": F.lead("support", 1, 0).over(rank_window),
            }
        )
        .filter("place = 1 and support > runner_up")
    )
    return (
        unlisted_routes.groupBy("airline", "code")
        .agg(F.count_distinct("far_code").alias("route_count"))
        .join(best_matches, ["airline", "code"], "left")
        .select("airline", "code", "airport_code", "route_count", "matched_routes")
    )


def find_tail_number_variants(records: DataFrame) -> DataFrame:
    """Return tail numbers that are spelling variants of a more frequent one, `usual_tail`.

    Variants may differ in case, whitespace or punctuation, or omit the letters of the country prefix.
    Each counts as a separate aircraft, which inflates ground time and prevents corrections from matching.
    """
    normalized_tail = F.upper(F.regexp_replace("tail_number", "[^A-Za-z0-9]", ""))
    most_frequent = F.min(F.struct(-F.col("row_count"), "tail_number"))
    same_prefix_match = most_frequent.over(Window.partitionBy("stem", "plain"))
    any_prefix_match = most_frequent.over(Window.partitionBy("stem"))
    canonical = F.when(F.expr("plain != stem"), same_prefix_match).when(
        F.expr("stem != ''"), any_prefix_match
    )
    return (
        filter_known_aircraft(records)
        .withColumn("flight_date", clock.flight_date())
        .groupBy("tail_number")
        .agg(*_usage_aggregates())
        .withColumns(
            {
                "plain": normalized_tail,
                "stem": F.regexp_replace(normalized_tail, "^[A-Z]+(?=[0-9])", ""),
            }
        )
        .select(
            "tail_number",
            canonical["tail_number"].alias("usual_tail"),
            "row_count",
            "first_day",
            "last_day",
        )
        .filter("tail_number != usual_tail")
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.min("flight_date").alias("first_day"),
        F.max("flight_date").alias("last_day"),
    ]
