"""Deduplicate raw records into one master row per flight. The same steps apply to the history and the feed."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.functions.values import any_blank, sum_where
from groundtime.operators import skew
from groundtime.schema import (
    FLIGHT_KEY,
    MINUTE_COLUMNS,
    UNKNOWN_TAIL,
    payload_columns,
    undeclared_columns,
)

# Reject reason codes.
DUPLICATE_KEY = "DUPLICATE_BUSINESS_KEY"
BLANK_KEY = "BLANK_BUSINESS_KEY"
NO_REAL_DATE = "NO_REAL_DATE"
MISSING_KEY_COLUMNS = "MISSING_KEY_COLUMNS"

# First tie-breakers for records with the same ingestion time: a flown record ranks above a cancelled one.
_PRIMARY_TIE_BREAKERS = ["cancelled", "origin_airport"]


def with_key_columns(records: DataFrame) -> DataFrame:
    """Fill null tail numbers with the placeholder and add `flight_date`, which is null for invalid dates."""
    tail_number = F.coalesce("tail_number", F.lit(UNKNOWN_TAIL))
    return records.withColumns(
        {"tail_number": tail_number, "flight_date": clock.flight_date()}
    )


def with_clock_minutes(records: DataFrame) -> DataFrame:
    """Add the minute of the day for each HHMM column that is present."""
    hhmm_columns = [name for name in MINUTE_COLUMNS if name in records.columns]
    return records.withColumns(
        {MINUTE_COLUMNS[name]: clock.minute_of_day(name) for name in hhmm_columns}
    )


def prepare_records(records: DataFrame) -> DataFrame:
    """Convert raw records to the Silver schema without dropping any rows."""
    return with_clock_minutes(with_key_columns(records))


def invalid_key_reason(records: DataFrame) -> Column:
    """Return the reason a raw record's key is invalid, or null if it is valid. A null tail number is allowed."""
    return _invalid_key_reason(records, clock.flight_date())


def usable(records: DataFrame) -> DataFrame:
    """Return the raw records that have a valid key."""
    return records.filter(invalid_key_reason(records).isNull())


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Prepare and return the records that have an invalid key, with a `reject_reason` and a null `row_rank`."""
    reason = invalid_key_reason(records)
    return to_rejects(records.filter(reason.isNotNull()), reason)


def to_rejects(records: DataFrame, reason: Column) -> DataFrame:
    """Convert records to the rejects schema, with the given `reject_reason` and a null `row_rank`."""
    return prepare_records(records).withColumns(
        {"row_rank": F.lit(None).cast("bigint"), "reject_reason": reason}
    )


def tie_breaker_columns(records: DataFrame) -> list[str]:
    """Return the ascending sort columns that break ties between records with the same key and ingestion time.

    All remaining columns are included, so deduplication is deterministic regardless of input order. Undeclared
    columns come last, so the same record is kept whether or not they were loaded.
    """
    undeclared = undeclared_columns(records)
    declared = [name for name in payload_columns(records) if name not in undeclared]
    primary = [name for name in _PRIMARY_TIE_BREAKERS if name in declared]
    lineage = [
        name for name in ("source", "run_date", "line_no") if name in records.columns
    ]
    return (
        primary
        + [name for name in declared if name not in primary]
        + lineage
        + undeclared
    )


def mastering_order(records: DataFrame) -> list[Column | str]:
    """Return the deduplication sort order: latest ingestion first, then `tie_breaker_columns` with nulls first."""
    return [F.desc("ingested_at"), *tie_breaker_columns(records)]


def prune_columns(records: DataFrame, *required_columns: str) -> DataFrame:
    """Drop the columns that cannot affect the deduplicated values of `required_columns`.

    Spark cannot prune sort columns. However, tie-breakers after the last required column only order
    records that are equal on all required columns, so they need not be read or shuffled.
    """
    tie_breakers = tie_breaker_columns(records)
    prefix_length = max(
        (tie_breakers.index(name) + 1 for name in required_columns), default=0
    )
    return records.drop(
        *[name for name in tie_breakers[prefix_length:] if name != "run_date"]
    )


def master(records: DataFrame) -> DataFrame:
    """Prepare and deduplicate records, keeping the top-ranked record for each business key."""
    return with_clock_minutes(
        skew.first_per_key(
            with_key_columns(records), FLIGHT_KEY, mastering_order(records)
        )
    )


def master_by_key(records: DataFrame) -> skew.Routes:
    """Like `master`, for a full history. Costs a sampling pass, but scales task count instead of task size."""
    keyed = with_key_columns(records)
    sort_order = mastering_order(records)
    return skew.first_per_key_in_groups(keyed, FLIGHT_KEY, sort_order, FLIGHT_KEY).each(
        with_clock_minutes
    )


def master_by_aircraft(records: DataFrame) -> skew.Routes:
    """Like `master`, but partitioned by aircraft so that per-aircraft operations need no further shuffle."""
    keyed = with_key_columns(records)
    sort_order = mastering_order(records)
    return skew.first_per_key_in_groups(
        keyed, FLIGHT_KEY, sort_order, ["tail_number"]
    ).each(with_clock_minutes)


def master_by_date(records: DataFrame) -> DataFrame:
    """Like `master`, but clustered by date in balanced partitions so that it can be written without another shuffle."""
    return get_surviving_records(rank_records(records))


def rank_records(records: DataFrame) -> DataFrame:
    """Prepare all records and add their `row_rank` within each business key. Rank 1 is the record `master` keeps.

    The ranking shuffle also clusters the records by date, so they can be written without another shuffle.
    """
    prepared = prepare_records(records)
    date_counts = skew.group_sizes(prepared, "flight_date")
    partitioned, num_partitions = skew.assign_balanced_partitions(
        prepared, "flight_date", FLIGHT_KEY, date_counts
    )
    # The key includes the date, so the largest per-date count is an upper bound on the records per key.
    row_counts = date_counts["_rows"].to_pylist()
    hot_keys = skew.detect_hot_keys(
        prepared,
        FLIGHT_KEY,
        skew.RowCountStats(sum(row_counts), max(row_counts, default=0)),
    )
    keys = [*FLIGHT_KEY, "_part"]
    sort_order = mastering_order(records)
    return skew.with_row_number(
        partitioned, keys, sort_order, "row_rank", hot_keys, num_partitions
    ).drop("_part")


def get_surviving_records(ranked: DataFrame) -> DataFrame:
    """Return the top-ranked record for each key."""
    return ranked.filter("row_rank = 1").drop("row_rank")


def get_rejected_records(ranked: DataFrame) -> DataFrame:
    """Return the lower-ranked duplicates, with a `reject_reason`."""
    return ranked.filter("row_rank > 1").withColumn(
        "reject_reason", F.lit(DUPLICATE_KEY)
    )


def feed_rejects(feed: DataFrame, per_run: bool = False) -> DataFrame:
    """Return the feed rows that a merge rejects: lower-ranked duplicates and rows with invalid keys.

    With `per_run`, records are deduplicated within each `run_date`. Such duplicates are rare, so only the
    key columns of unique records are shuffled. The key counts also show whether hot keys or invalid
    rows exist, so the feed is scanned for them only when needed.
    """
    keys = [*FLIGHT_KEY, "run_date"] if per_run else FLIGHT_KEY
    prepared = prepare_records(usable(feed))
    invalid_records = get_invalid_records(feed)
    row_stats = None
    if per_run:
        duplicate_keys, row_stats, has_invalid_keys = _find_duplicate_keys(feed, keys)
        prepared = duplicate_keys.join(prepared, keys, "left_semi")
        invalid_records = (
            invalid_records if has_invalid_keys else invalid_records.limit(0)
        )
    hot_keys = skew.detect_hot_keys(prepared, keys, row_stats)
    return get_rejected_records(
        skew.with_row_number(
            prepared, keys, mastering_order(feed), "row_rank", hot_keys
        )
    ).unionByName(invalid_records)


def _find_duplicate_keys(
    feed: DataFrame, keys: list[str]
) -> tuple[skew.Lookup, skew.RowCountStats, bool]:
    """Return the valid duplicate keys, their row count stats, and whether any key is invalid, in a single pass."""
    key_counts = with_key_columns(feed).groupBy(*keys).count()
    invalid_reason = _invalid_key_reason(key_counts, F.col("flight_date"))
    is_duplicate = invalid_reason.isNull() & (F.col("count") > 1)
    observation = Observation()
    observed = key_counts.observe(
        observation,
        sum_where(is_duplicate, "count").alias("rows"),
        F.max(F.when(is_duplicate, F.col("count"))).alias("most_per_key"),
        F.count(invalid_reason).alias("unusable_keys"),
    )
    duplicate_keys = skew.Lookup(observed.filter(is_duplicate).select(keys))
    metrics = observation.get
    return (
        duplicate_keys,
        skew.RowCountStats(metrics["rows"], metrics["most_per_key"] or 0),
        metrics["unusable_keys"] > 0,
    )


def _invalid_key_reason(records: DataFrame, flight_date: Column) -> Column:
    has_blank_tail = F.trim("tail_number") == ""
    has_blank_key = has_blank_tail | any_blank(
        records, ["airline", "flight_number", "scheduled_departure"]
    )
    return F.when(flight_date.isNull(), NO_REAL_DATE).when(has_blank_key, BLANK_KEY)
