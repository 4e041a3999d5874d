"""Compute the effect of merging all feed runs in order, without performing the merges.

A run upserts whole rows, so a key's state before a run comes from its previous run, or from the
history if there is none. Records are deduplicated per key and run, and a window over each key yields
every state at once, regardless of the number of runs. Functions take raw records.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.functions.values import sum_where, sum_columns, total
from groundtime.operators.availability import MEASURES, aircraft_days
from groundtime.operators.calendar import (
    DateRange,
    flight_date_in,
    collect_flight_dates,
    is_in_dates,
    with_adjacent_dates,
)
from groundtime.operators.feed_checks import FeedPolicy, change_rate
from groundtime.operators.mastering import (
    invalid_key_reason,
    master_by_key,
    mastering_order,
    prune_columns,
    prepare_records,
    usable,
    with_key_columns,
)
from groundtime.operators.skew import (
    Lookup,
    first_per_key_in_groups,
    repartition_by_group,
)
from groundtime.schema import BUSINESS_KEY, FLIGHT_KEY, payload_columns


def compute_run_outcomes(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count pre-existing, replaced, changed and inserted rows per run and flight date."""
    prior_runs_window = (
        Window.partitionBy("flight_date")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _build_run_records(history.filter(_in_feed_dates(feed)), feed)
        .groupBy("run_date", "flight_date")
        .agg(
            F.count("previous").alias("replaced_rows"),
            F.expr("count_if(previous != payload) as changed_rows"),
            F.expr("count_if(previous is null) as inserted_rows"),
        )
        .withColumn(
            "rows_before",
            F.coalesce(F.sum("inserted_rows").over(prior_runs_window), F.lit(0)),
        )
        .filter("run_date is not null")
    )


def build_change_log(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per column value changed by a run, with the old and new values as strings."""
    records = _build_run_records(history.filter(_in_feed_dates(feed)), feed)
    change_exprs = [
        f"('{name}' as column_name, string(previous.`{name}`) as old_value, string(payload.`{name}`) as new_value)"
        for name in records.schema["payload"].dataType.names
    ]
    return (
        records.filter("previous != payload")
        .selectExpr(
            "run_date", *BUSINESS_KEY, f"inline(array({', '.join(change_exprs)}))"
        )
        .filter("old_value is distinct from new_value")
    )


def build_version_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each flight's SCD Type 2 history. `valid_from` and `valid_to` are run dates; null means unbounded."""
    in_feed_dates = _in_feed_dates(feed)
    version_columns = {
        "version_no": F.row_number().over(_run_order_window()),
        "valid_from": F.col("run_date"),
        "valid_to": F.lead("run_date").over(_run_order_window()),
    }
    changes = _build_run_records(history.filter(in_feed_dates), feed).filter(
        "previous is distinct from payload"
    )
    affected = changes.withColumns(version_columns)
    unaffected = (
        master_by_key(history.filter(~in_feed_dates))
        .united()
        .withColumn("version_no", F.lit(1))
    )
    return affected.unionByName(unaffected, allowMissingColumns=True).select(
        *BUSINESS_KEY, *version_columns, *payload_columns(history)
    )


def find_omitted_flights(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Find existing flights that are missing from a run covering their date, with their stored `source`."""
    run_records = _build_run_records(history.filter(_in_feed_dates(feed)), feed)
    return (
        Lookup(_runs_by_flight_date(feed))
        .join(run_records, ["flight_date"])
        .filter(
            "(run_date is null or run_date < other_run) and (next_run is null or other_run < next_run)"
        )
        .selectExpr("other_run as run_date", *BUSINESS_KEY, "source as stored_source")
    )


def build_gold_snapshots(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Build a snapshot of Gold immediately after each run, for the dates that run covers.

    `revision` is the change in availability since the last run that published the same date and airline.
    """
    dates = collect_flight_dates(feed)
    runs_by_date = _runs_by_flight_date(feed)
    adjacent_dates = F.explode(
        F.sequence(F.date_sub("flight_date", 1), F.date_add("flight_date", 1))
    )
    run_records = _build_run_records(
        history.filter(flight_date_in(with_adjacent_dates(dates))), feed
    )
    # Add the run to the aircraft key so that each snapshot is aggregated separately.
    snapshot_records = (
        Lookup(runs_by_date.withColumn("flight_date", adjacent_dates).distinct())
        .join(run_records, ["flight_date"])
        .filter(
            "(run_date is null or run_date <= other_run) and (next_run is null or other_run < next_run)"
        )
        .withColumn("tail_number", F.struct("tail_number", "other_run"))
    )
    previous_availability = F.lag("availability").over(
        Window.partitionBy("flight_date", "airline").orderBy("run_date")
    )
    return (
        aircraft_days(snapshot_records, DateRange.spanning(dates))
        .groupBy("tail_number.other_run", "flight_date", "airline")
        .agg(*sum_columns(*MEASURES))
        .join(runs_by_date, ["other_run", "flight_date"], "left_semi")
        .withColumnRenamed("other_run", "run_date")
        .withColumn("revision", F.col("availability") - previous_availability)
    )


def filter_plausible_runs(
    history: DataFrame, feed: DataFrame, run_dates: Sequence[date], policy: FeedPolicy
) -> list[date]:
    """Exclude runs that change every existing row in their correction window, e.g. due to a unit error.

    The run after an invalid one reverts every row, so it is re-evaluated once the invalid run is excluded.
    """
    run_dates = sorted(run_dates)
    while run_dates:
        remaining_feed = feed.filter(is_in_dates("run_date", run_dates))
        change_rates = change_rate(
            compute_run_outcomes(history, remaining_feed), remaining_feed, policy
        )
        first_invalid_run = (
            change_rates.filter("change_rate = 1").agg(F.min("run_date")).first()[0]
        )
        if first_invalid_run in (None, run_dates[-1]):
            return [run_date for run_date in run_dates if run_date != first_invalid_run]
        run_dates.remove(first_invalid_run)
    return run_dates


def simulate_shorter_windows(
    history: DataFrame,
    feed: DataFrame,
    plausible_runs: Sequence[date],
    max_window_days: int,
) -> DataFrame:
    """Count shipped rows and stale or missing flights for each feed window length up to `max_window_days`.

    Rows from all runs count as shipped, and rows without a valid date count at every length. Only
    `plausible_runs` determine the expected values. A flight's age increases with each run, so under a shorter
    window its final state is its last record within that window, or missing if there is none.
    """
    age = F.coalesce(F.datediff("run_date", clock.flight_date()), F.lit(0))
    delivered_counts = feed.groupBy(age.alias("age")).agg(
        F.count("*").alias("delivered")
    )
    corrections = feed.filter(is_in_dates("run_date", plausible_runs))
    all_runs_window = _run_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_counts = (
        _build_run_records(history.filter(_in_feed_dates(corrections)), corrections)
        .select(
            F.datediff("run_date", "flight_date").alias("age"),
            F.datediff("next_run", "flight_date").alias("next_age"),
            (F.row_number().over(_run_order_window()) == 1).alias("adds_flight"),
            (F.col("payload") != F.last("payload").over(all_runs_window)).alias(
                "outdated"
            ),
        )
        .groupBy("age", "next_age", "adds_flight", "outdated")
        .agg(F.count("*").alias("records"))
    )
    misses_next_update = F.expr(
        "(age is null or age <= feed_days) and next_age > feed_days"
    )
    return (
        record_counts.unionByName(delivered_counts, allowMissingColumns=True)
        .withColumn(
            "feed_days", F.explode(F.sequence(F.lit(1), F.lit(max_window_days)))
        )
        .groupBy("feed_days")
        .agg(
            sum_where(F.expr("age <= feed_days"), "delivered").alias("shipped_rows"),
            sum_where(misses_next_update & F.col("outdated"), "records").alias(
                "stale_flights"
            ),
            sum_where(F.expr("adds_flight and age > feed_days"), "records").alias(
                "missing_flights"
            ),
        )
    )


def compute_key_quality(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each run's invalid rows and duplicate keys, and the table's rows and duplicate keys after its merge."""
    history, feed, in_feed_dates = (
        prune_columns(history),
        prune_columns(feed),
        _in_feed_dates(feed),
    )
    count_exprs = F.count("*").alias("feed_rows"), F.count("fault").alias(
        "unusable_rows"
    )
    feed_counts = (
        repartition_by_group(
            with_key_columns(feed).select(
                *FLIGHT_KEY, "run_date", invalid_key_reason(feed).alias("fault")
            ),
            FLIGHT_KEY,
        )
        .each(lambda df: df.groupBy(*FLIGHT_KEY, "run_date").agg(*count_exprs))
        .united()
    )
    stored_count = F.count("*").alias("held")
    affected_counts = (
        _build_run_records(history.filter(in_feed_dates), feed)
        .groupBy(*FLIGHT_KEY, "run_date")
        .agg(stored_count)
        .withColumn("held_before", F.lag("held").over(_run_order_window()))
    )
    unaffected_counts = (
        master_by_key(history.filter(~in_feed_dates))
        .each(lambda df: df.groupBy(*FLIGHT_KEY).agg(stored_count))
        .united()
    )
    run_counts = (
        feed_counts.unionByName(affected_counts, allowMissingColumns=True)
        .unionByName(unaffected_counts, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            total("feed_rows").alias("feed_rows"),
            total("unusable_rows").alias("unusable_rows"),
            F.expr("count_if(feed_rows - unusable_rows > 1) as feed_repeated_keys"),
            (total("held") - total("held_before")).alias("added_rows"),
            F.expr("count_if(held > 1) - count_if(held_before > 1) as added_repeats"),
        )
    )
    cumulative_window = Window.orderBy("run_date")
    return (
        run_counts.withColumn(
            "merged_rows", F.sum("added_rows").over(cumulative_window)
        )
        .withColumn(
            "merged_repeated_keys", F.sum("added_repeats").over(cumulative_window)
        )
        .withColumn("passed", F.expr("unusable_rows = 0 and merged_repeated_keys = 0"))
        .filter("run_date is not null")
        .drop("added_rows", "added_repeats")
    )


def _in_feed_dates(feed: DataFrame) -> Column:
    """Return a predicate for records whose flight date appears in the feed. Only these can be corrected."""
    return flight_date_in(collect_flight_dates(feed))


def _runs_by_flight_date(feed: DataFrame) -> DataFrame:
    """Return the distinct pairs of `flight_date` and run date (`other_run`) among valid feed rows."""
    return (
        usable(feed)
        .select(
            clock.flight_date().alias("flight_date"), F.expr("run_date as other_run")
        )
        .distinct()
    )


def _build_run_records(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate records per key and run. The history is treated as a run with a null date, which sorts first.

    Adds a `payload` struct, the key's `previous` payload, and the date of the key's `next_run`.
    """
    records = history.unionByName(usable(feed), allowMissingColumns=True)
    payload = F.struct(*payload_columns(records))
    lag_lead_columns = {
        "previous": F.lag("payload").over(_run_order_window()),
        "next_run": F.lead("run_date").over(_run_order_window()),
    }
    deduplicated = first_per_key_in_groups(
        prepare_records(records),
        [*FLIGHT_KEY, "run_date"],
        mastering_order(records),
        FLIGHT_KEY,
    )
    return deduplicated.each(
        lambda df: df.withColumn("payload", payload).withColumns(lag_lead_columns)
    ).united()


def _run_order_window() -> WindowSpec:
    return Window.partitionBy(*FLIGHT_KEY).orderBy("run_date")
