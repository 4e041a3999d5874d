"""Entity resolution for flights that appear under multiple business keys.

Merges match on the key, so correcting a tail number, flight number or time inserts a new row and leaves the old one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.operators.graph import connected_components
from groundtime.operators.skew import Lookup
from groundtime.schema import BUSINESS_KEY, FLIGHT_KEY, UNKNOWN_TAIL
from groundtime.sources.scratch import stage

_CORRECTABLE_COLUMNS = ["flight_number", "tail_number", "scheduled_departure"]
_LINK_COLUMNS = [*BUSINESS_KEY, "flight_date", "origin_airport", "ingested_at"]


def find_unknown_tail_candidates(flights: DataFrame) -> DataFrame:
    """Count the candidate tail numbers for each flight with an unknown tail, resolving it if there is exactly one.

    Only key columns are read and duplicates count once, so the prepared `flights` need not be deduplicated.
    """
    join_keys = ["flight_date", "airline", "flight_number", "scheduled_departure"]
    unknown_tail_keys = Lookup(
        flights.filter(F.col("tail_number") == UNKNOWN_TAIL)
        .select(*join_keys)
        .distinct()
    )
    known_tail = F.nullif(F.col("tail_number"), F.lit(UNKNOWN_TAIL))
    return (
        unknown_tail_keys.join(flights.select(*FLIGHT_KEY), join_keys, "left_semi")
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count(known_tail).alias("candidate_count"),
            F.when(F.count(known_tail) == 1, F.min(known_tail)).alias("resolved_tail"),
        )
    )


def resolve_flight_identities(flights: DataFrame) -> DataFrame:
    """Group mastered rows that refer to the same flight, adding the group size and its lead (latest ingested) record.

    Rows match if they share date, airline, origin, and two of flight number, tail number and scheduled departure.
    Matches are followed transitively to any depth.
    """
    members = connected_components(_build_match_edges(flights))
    group_sizes = Lookup(
        members.groupBy("target").agg((F.count("*") + 1).alias("group_size"))
    )
    lead_records = group_sizes.table.withColumn("node", F.col("target"))
    return (
        group_sizes.join(members, ["target"])
        .unionByName(lead_records)
        .selectExpr(
            *[f"node.{name}" for name in BUSINESS_KEY],
            "group_size",
            *[f"target.{name} as lead_{name}" for name in _CORRECTABLE_COLUMNS],
        )
    )


def _build_match_edges(flights: DataFrame) -> DataFrame:
    """Build an edge from each row to the top-ranked row with the same match key, avoiding an all-pairs join.

    Nearly all match keys are unique, so their hashes are counted first and only rows with a duplicate
    hash are compared on the full key.
    """
    # Put age first so that the minimum node is the lead record.
    age = F.expr("timestamp_ntz '1970-01-01 00:00:00' - ingested_at").alias("age")
    node = F.struct(age, *_CORRECTABLE_COLUMNS, "year", "month", "day", "airline")
    keyed_nodes = (
        stage(flights.filter("origin_airport is not null").select(*_LINK_COLUMNS))
        .select(
            node.alias("node"),
            F.explode(F.array(*map(_match_key, _CORRECTABLE_COLUMNS))).alias(
                "signature"
            ),
        )
        .filter("signature is not null")
        .withColumn("digest", F.xxhash64("signature"))
    )
    duplicate_hashes = Lookup(
        keyed_nodes.groupBy("digest").count().filter("count > 1").drop("count")
    )
    candidates = stage(
        duplicate_hashes.join(keyed_nodes, ["digest"], "left_semi").drop("digest")
    )
    min_nodes = Lookup(
        candidates.groupBy("signature").agg(F.min("node").alias("target"))
    )
    return (
        min_nodes.join(candidates, ["signature"])
        .filter("node != target")
        .select("node", "target")
    )


def _match_key(corrected: str) -> Column:
    """Build a match key that ignores the `corrected` column. The key is null if it relies on an unknown tail number."""
    key_columns = [
        F.lit(None).alias(name) if name == corrected else name
        for name in _CORRECTABLE_COLUMNS
    ]
    match_key = F.struct("flight_date", "airline", "origin_airport", *key_columns)
    return (
        match_key
        if corrected == "tail_number"
        else F.when(F.col("tail_number") != UNKNOWN_TAIL, match_key)
    )
