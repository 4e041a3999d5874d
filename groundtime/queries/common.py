"""Shared readers and setup helpers for queries."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from groundtime.operators import (
    availability,
    calendar,
    feed_checks,
    fleet,
    mastering,
    merging,
    profiling,
)
from groundtime.operators.calendar import DateRange
from groundtime.operators.feed_checks import VolumeBand
from groundtime.operators.skew import Routes
from groundtime.plans import landing, silver
from groundtime.plans.daily import DailyJob
from groundtime.schema import LINEAGE_COLUMNS, PREPARED_COLUMNS, SOURCE_COLUMNS
from groundtime.session import run_concurrently
from groundtime.sources.inputs import Feed, read_input
from groundtime.sources.lake import Lake

SILVER_COLUMNS = [*SOURCE_COLUMNS, *LINEAGE_COLUMNS, *PREPARED_COLUMNS]
TIMES = ("departure_delay", "elapsed_time")

AircraftTransform = Callable[[DataFrame, DateRange], DataFrame]


def read_history_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "flights"), read_input(
        spark, data_dir, "flight_feed"
    )


def by_aircraft(spark: SparkSession, data_dir: str, *needed: str) -> Routes:
    """Read and deduplicate the history for per-aircraft processing, keeping at least the key and `needed` columns."""
    return mastering.master_by_aircraft(
        mastering.prune_columns(read_input(spark, data_dir, "flights"), *needed)
    )


def known_flights(spark: SparkSession, data_dir: str) -> Routes:
    """Read the history like `by_aircraft`, with the timing columns and only known tail numbers.

    The unknown tail is always a skewed key in large tables, so filtering it at the scan can avoid a separate skew branch.
    """
    history_df = fleet.filter_known_aircraft(read_input(spark, data_dir, "flights"))
    return mastering.master_by_aircraft(mastering.prune_columns(history_df, *TIMES))


def mastered(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    """Return the deduplicated history from `by_aircraft` as a single DataFrame."""
    return by_aircraft(spark, data_dir, *needed).united()


def read_merged(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    """`mastered`, after merging the whole feed."""
    history_df, feed_df = read_history_and_feed(spark, data_dir)
    return merging.upsert(mastering.prune_columns(history_df, *needed), feed_df)


def read_history_date_range(spark: SparkSession, data_dir: str) -> DateRange:
    return DateRange.spanning(
        calendar.collect_flight_dates(read_input(spark, data_dir, "flights"))
    )


def read_with_date_range(
    reader: Callable, spark: SparkSession, data_dir: str, *needed: str
) -> tuple:
    """Return the result of `reader` and the history's date range, computed concurrently."""
    return run_concurrently(
        spark,
        lambda: reader(spark, data_dir, *needed),
        lambda: read_history_date_range(spark, data_dir),
    )


def read_flights_with_date_range(
    spark: SparkSession, data_dir: str, *needed: str
) -> tuple[DataFrame, DateRange]:
    """Return the deduplicated history, including the timing and `needed` columns, and its date range."""
    return read_with_date_range(mastered, spark, data_dir, *TIMES, *needed)


def apply_per_aircraft(
    spark: SparkSession, data_dir: str, transform: AircraftTransform
) -> DataFrame:
    """Apply `transform` to the deduplicated history and its date range. It must process each aircraft independently."""
    flights, date_range = read_with_date_range(by_aircraft, spark, data_dir, *TIMES)
    return flights.each(transform, date_range).united()


def apply_per_known_aircraft(
    spark: SparkSession, data_dir: str, transform: AircraftTransform
) -> DataFrame:
    """Apply `transform` like `apply_per_aircraft`, excluding flights with an unknown tail number."""
    flights, date_range = read_with_date_range(known_flights, spark, data_dir)
    return flights.each(transform, date_range).united()


def airline_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.compute_daily_availability(
        *read_flights_with_date_range(spark, data_dir)
    )


def baseline_volume_band(spark: SparkSession, data_dir: str) -> VolumeBand:
    return VolumeBand.around(
        profiling.rows_per_day(read_input(spark, data_dir, "flights"))
    )


def run_verdicts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return the daily job's validation result for each feed run."""
    is_keyless_run = calendar.is_in_dates("run_date", feed.keyless_runs)
    delivery_counts_df = feed_checks.count_deliveries(feed.rows.filter(~is_keyless_run))
    validation_df = feed_checks.validate_runs(
        delivery_counts_df, baseline_volume_band(spark, data_dir)
    )
    return validation_df.unionByName(
        feed_checks.reject_runs_missing_keys(feed.rows.filter(is_keyless_run))
    )


def accepted_runs(spark: SparkSession, data_dir: str, feed: Feed) -> list[date]:
    return sorted(
        row.run_date
        for row in run_verdicts(spark, data_dir, feed).filter("accepted").collect()
    )


def read_airport_names(
    spark: SparkSession, data_dir: str, code_column: str
) -> DataFrame:
    return read_input(spark, data_dir, "airports").selectExpr(
        f"airport_code as {code_column}", "airport_name"
    )


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the deduplicated history in Silver, skipping data quality checks."""
    lake = Lake.temporary(spark)
    _store_silver(lake, read_input(spark, data_dir, "flights"))
    return lake


def create_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake like `create_lake_with_silver`, with the corresponding Gold table."""
    lake = Lake.temporary(spark)
    _store_silver_and_gold(lake, data_dir)
    return lake


def create_daily_job(
    spark: SparkSession,
    data_dir: str,
    feed_df: DataFrame,
    keyless_runs: Collection[date] = (),
) -> DailyJob:
    """Create a daily job on a temporary lake with historical Silver and Gold, and `feed_df` landed and validated."""
    lake = Lake.temporary(spark)
    history_df = read_input(spark, data_dir, "flights")

    def land_and_validate_feed() -> DailyJob:
        landing.land_feed(lake, feed_df, keyless_runs)
        job = DailyJob(
            lake,
            VolumeBand.around(profiling.rows_per_day(history_df)),
            history=history_df,
        )
        job.screen()
        return job

    return run_concurrently(
        spark, lambda: _store_silver_and_gold(lake, data_dir), land_and_validate_feed
    )[-1]


def read_silver(lake: Lake) -> DataFrame:
    return lake.silver.read().select(*SILVER_COLUMNS)


def read_gold(lake: Lake) -> DataFrame:
    return lake.gold.read().select(*availability.GOLD_COLUMNS)


def _store_silver(lake: Lake, history_df: DataFrame) -> None:
    silver.overwrite_history(lake, mastering.master_by_date(history_df))


def _store_silver_and_gold(lake: Lake, data_dir: str) -> None:
    """Write Silver and Gold concurrently.

    Gold deduplicates the few columns it needs in its single shuffle by aircraft, so it does not depend on Silver.
    """
    spark = lake.spark
    run_concurrently(
        spark,
        lambda: _store_silver(lake, read_input(spark, data_dir, "flights")),
        lambda: lake.gold.replace(airline_days(spark, data_dir)),
    )
