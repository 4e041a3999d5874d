"""Queries for the daily correction feed: run validation, change tracking and the daily merge job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import feed_checks, feed_history
from groundtime.operators.availability import MEASURES
from groundtime.operators.feed_checks import FeedPolicy
from groundtime.plans import corrections
from groundtime.plans.daily import DailyJob
from groundtime.queries import common
from groundtime.sources.inputs import read_feed, read_input
from groundtime.sources.lake import Lake


def daily_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table after the daily job lands and validates every run and merges the accepted ones."""
    return common.read_gold(_run_daily_job(spark, data_dir).lake)


def feed_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the merged run with the worst key match and return row counts and availability per date and airline."""
    job = _run_daily_job(spark, data_dir)
    lake = job.lake
    keys = ["flight_date", "airline"]
    count_columns = ["removed_rows", "restored_rows", "stored_rows"]
    rollback_run_date = feed_checks.find_most_unmatched_run(lake.outcomes.read())
    if rollback_run_date:
        job.withdraw(rollback_run_date)
    return (
        lake.silver.read()
        .groupBy(*keys)
        .agg(F.count("*").alias("stored_rows"))
        .join(lake.undone.read(), keys, "full")
        .join(lake.gold.read(), keys, "full")
        .fillna(0, count_columns)
        .select(
            *keys,
            F.lit(rollback_run_date).cast("date").alias("withdrawn_run"),
            *count_columns,
            *MEASURES
        )
    )


def feed_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs the daily job would accept, with rejection reasons for the rest."""
    return common.run_verdicts(spark, data_dir, read_feed(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feed rows that merging the whole feed sets aside, each with its reason."""
    lake = Lake.temporary(spark)
    corrections.quarantine_batch(
        lake, read_input(spark, data_dir, "flight_feed"), "whole-feed"
    )
    return lake.batch_rejects("whole-feed").read()


def feed_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run covers exactly the ten days before its run date."""
    return feed_checks.check_run_windows(_delivery_counts(spark, data_dir))


def feed_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's daily row counts against the historical baseline."""
    return feed_checks.check_run_volumes(
        _delivery_counts(spark, data_dir), common.baseline_volume_band(spark, data_dir)
    )


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days covered by each run and the dates with no run, using persisted delivery counts."""
    deliveries_table = Lake.temporary(spark).deliveries
    deliveries_table.replace(_delivery_counts(spark, data_dir))
    return feed_checks.build_run_calendar(deliveries_table.read())


def replay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flight dates as final, still open to corrections, or missing corrections because of missed runs."""
    return feed_checks.compute_day_statuses(_delivery_counts(spark, data_dir))


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's merge keys are complete and that keys are unique across the table after the merge."""
    return feed_history.compute_key_quality(
        *common.read_history_and_feed(spark, data_dir)
    )


def row_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing dates whose row count grows after a run, which indicates unmatched feed keys."""
    return feed_checks.row_drift(_run_outcomes(spark, data_dir))


def change_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run updates some, but not all, existing rows from the last seven days."""
    return feed_checks.change_rate(
        _run_outcomes(spark, data_dir), read_input(spark, data_dir, "flight_feed")
    )


def correction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days between a flight and its corrections, to show whether the feed window is long enough."""
    return feed_checks.corrections_by_age(_run_outcomes(spark, data_dir))


def feed_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate feed windows of one to ten days, counting delivered rows and flights left stale or missing.

    Corrections count only from runs that the daily job accepts and that do not change every row.
    """
    history_df = read_input(spark, data_dir, "flights")
    feed = read_feed(spark, data_dir)
    policy = FeedPolicy()
    plausible_runs = feed_history.filter_plausible_runs(
        history_df, feed.rows, common.accepted_runs(spark, data_dir, feed), policy
    )
    return feed_history.simulate_shorter_windows(
        history_df, feed.rows, plausible_runs, policy.window_days
    )


def flight_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field corrected by a run."""
    return feed_history.build_change_log(*common.read_history_and_feed(spark, data_dir))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of flight versions and the range of runs in which each was valid."""
    table = Lake.temporary(spark).report("flight_versions")
    versions_df = feed_history.build_version_history(
        *common.read_history_and_feed(spark, data_dir)
    )
    table.replace(versions_df)
    return table.read(versions_df.schema)


def feed_omitted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing flights missing from a run that covers their date, either withdrawn or resent under a new key."""
    return feed_history.find_omitted_flights(
        *common.read_history_and_feed(spark, data_dir)
    )


def _run_daily_job(spark: SparkSession, data_dir: str) -> DailyJob:
    feed = read_feed(spark, data_dir)
    job = common.create_daily_job(spark, data_dir, feed.rows, feed.keyless_runs)
    job.run()
    return job


def _delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.count_deliveries(read_input(spark, data_dir, "flight_feed"))


def _run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_history.compute_run_outcomes(
        *common.read_history_and_feed(spark, data_dir)
    )
