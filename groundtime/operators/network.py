"""Route network analysis. Flights are aggregated to airport pairs before any graph traversal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.clock import DAY_MINUTES
from groundtime.functions.values import sum_columns
from groundtime.operators.graph import propagate_min_labels
from groundtime.operators.histograms import percentile, with_cumulative_counts
from groundtime.operators.skew import Lookup
from groundtime.sources.scratch import stage


def infer_clock_offsets(flights: DataFrame) -> DataFrame:
    """Infer how many minutes each airport's clock is ahead of the busiest airport's, or null if unreachable.

    Offsets propagate along the path with the fewest hops. Ties go to the edge with the most observations.
    """
    edges = stage(_pairwise_clock_offsets(flights))
    airports = edges.groupBy(F.col("from_node").alias("node")).agg(
        *sum_columns("departures")
    )
    root = airports.orderBy(F.desc("departures"), "node").limit(1)
    # Labels compare field by field: fewest hops, then most observations, then lowest parent.
    root_label = "struct(0 as hops, 0L as doubt, string(null) as parent, 0 as offset)"
    next_label = F.struct(
        F.expr("label.hops + 1 as hops"),
        F.expr("-observations as doubt"),
        F.expr("from_node as parent"),
        F.expr("label.offset + difference as offset"),
    )
    labels = propagate_min_labels(
        root.selectExpr("node", f"{root_label} as label"), edges, next_label
    )
    return airports.join(labels, "node", "left").selectExpr(
        "node as airport",
        "label.hops",
        "label.parent as parent_airport",
        "label.offset as offset_minutes",
    )


def apply_clock_offsets(flights: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert `scheduled_departure_minute` to the reference clock of `offsets`. Unknown origins are not adjusted."""
    offset_lookup = Lookup(
        offsets.filter("offset_minutes != 0").selectExpr(
            "airport as origin_airport", "offset_minutes"
        )
    )
    adjusted_departure = F.expr(
        "scheduled_departure_minute - coalesce(offset_minutes, 0)"
    )
    return (
        offset_lookup.join(flights, ["origin_airport"], "left")
        .withColumn("scheduled_departure_minute", adjusted_departure)
        .drop("offset_minutes")
    )


def shortest_paths_to_base(flights: DataFrame) -> DataFrame:
    """Find the shortest path from each of an airline's airports to its busiest origin, by flight time, then legs."""
    routes = stage(_aggregate_routes(flights))
    bases = (
        routes.groupBy("airline", "origin_airport")
        .agg(*sum_columns("flights"))
        .groupBy("airline")
        .agg(
            F.expr(
                "min_by(origin_airport, struct(-flights, origin_airport)) as base_airport"
            )
        )
    )
    # Reverse the edges because the search starts at the base.
    edges = routes.selectExpr(
        "struct(airline, destination_airport as airport) as from_node",
        "struct(airline, origin_airport as airport) as to_node",
        "route_minutes",
    )
    initial_labels = bases.selectExpr(
        "struct(airline, base_airport as airport) as node",
        "struct(0L as minutes, 0 as legs) as label",
    )
    next_label = F.expr(
        "struct(label.minutes + route_minutes as minutes, label.legs + 1 as legs)"
    )
    labels = propagate_min_labels(initial_labels, edges, next_label)
    return (
        edges.selectExpr("explode(array(from_node, to_node)) as node")
        .distinct()
        .join(labels, "node", "left")
        .select("node.*", "label")
        .join(bases, "airline")
        .selectExpr(
            "airline",
            "airport",
            "base_airport",
            "label.minutes as return_minutes",
            "label.legs",
        )
    )


def _pairwise_clock_offsets(flights: DataFrame) -> DataFrame:
    """Return the most frequent clock offset for each airport pair, in both directions.

    Each flight gives one observation: local arrival time minus local departure time minus elapsed time.
    """
    half_day = DAY_MINUTES // 2
    raw_offset = "bigint(arrival_minute) - departure_minute - elapsed_time"
    offset = F.expr(f"int(pmod({raw_offset} + {half_day}, {DAY_MINUTES}) - {half_day})")
    is_low_to_high = F.col("origin_airport") < F.col("destination_airport")
    return (
        flights.filter(
            offset.isNotNull()
            & (F.col("origin_airport") != F.col("destination_airport"))
        )
        .groupBy(
            F.least("origin_airport", "destination_airport").alias("low"),
            F.greatest("origin_airport", "destination_airport").alias("high"),
            F.when(is_low_to_high, offset).otherwise(-offset).alias("difference"),
        )
        .agg(
            F.count("*").alias("observations"),
            F.count_if(is_low_to_high).alias("upward"),
        )
        .groupBy("low", "high")
        .agg(
            F.expr(
                "min_by(difference, struct(-observations, difference)) as commonest"
            ),
            *sum_columns("observations", "upward"),
        )
        .selectExpr(
            "observations",
            "stack(2, low, high, commonest, upward, high, low, -commonest, observations - upward)"
            " as (from_node, to_node, difference, departures)",
        )
    )


def _aggregate_routes(flights: DataFrame) -> DataFrame:
    """Return the flight count and median duration in minutes for each airline's directed routes."""
    route_key = ["airline", "origin_airport", "destination_airport"]
    duration_counts = (
        flights.filter("elapsed_time > 0 and origin_airport != destination_airport")
        .groupBy(*route_key, "elapsed_time")
        .agg(F.count("*").alias("flights"))
    )
    return (
        with_cumulative_counts(duration_counts, route_key, "elapsed_time", "flights")
        .groupBy(*route_key)
        .agg(
            *sum_columns("flights"),
            percentile("elapsed_time", 50).alias("route_minutes"),
        )
    )
