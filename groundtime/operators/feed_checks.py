"""Data quality checks on the daily feed, before and after it is merged.

Almost all checks use row counts per run and flight date, so the feed itself is scanned only once.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.functions.values import concat_matching_names, sum_where, sum_columns
from groundtime.operators.mastering import MISSING_KEY_COLUMNS, invalid_key_reason


@dataclass(frozen=True)
class FeedPolicy:
    """Thresholds for validating the feed.

    Corrections arrive for up to `correction_days` and each run covers `window_days`. The
    difference is the number of consecutive runs that can be missed without losing corrections.
    """

    correction_days: int = 7
    window_days: int = 10
    low_volume: float = 0.5
    high_volume: float = 1.25
    max_growth: float = 0.01


class VolumeBand(NamedTuple):
    """Row count bounds for one flight date in a run. If the bounds are None, every date fails."""

    low: float | None
    high: float | None

    @classmethod
    def around(
        cls, daily_counts: DataFrame, policy: FeedPolicy = FeedPolicy()
    ) -> "VolumeBand":
        """Scale the mean of `daily_counts` (the history's `profiling.rows_per_day`) by the policy's volume ratios."""
        row_count, day_count = daily_counts.agg(
            F.sum("row_count"), F.count("flight_date")
        ).first()
        if not day_count:
            return cls(None, None)
        return cls(
            policy.low_volume * row_count / day_count,
            policy.high_volume * row_count / day_count,
        )

    def limits(self) -> tuple[Column, Column]:
        return F.lit(self.low).cast("double"), F.lit(self.high).cast("double")

    def holds(self, column: str) -> Column:
        return F.coalesce(F.col(column).between(*self.limits()), F.lit(False))


def count_deliveries(feed: DataFrame) -> DataFrame:
    """Count total and invalid rows per run and flight date. Rows without a valid date are grouped under null."""
    return feed.groupBy("run_date", clock.flight_date().alias("flight_date")).agg(
        F.count("*").alias("row_count"),
        F.count(invalid_key_reason(feed)).alias("unusable_rows"),
    )


def compute_load_metrics(
    feed: DataFrame, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Compute volume, key quality and late-arrival metrics per load date and airline. `feed` may be a stream."""
    load_date = F.col("ingested_at").cast("date")
    return feed.groupBy(load_date.alias("load_date"), "airline").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("tail_number")).alias("null_tail_rows"),
        F.count(invalid_key_reason(feed)).alias("unusable_rows"),
        F.count_if(
            F.datediff(load_date, clock.flight_date()) > policy.window_days
        ).alias("late_rows"),
    )


def check_run_windows(
    deliveries: DataFrame, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Check that each run covers exactly the dates in its window, which ends the day before the run."""
    missing_days, extra_days = _count_window_mismatches(policy)
    return deliveries.groupBy("run_date").agg(
        *_date_coverage_aggregates(),
        missing_days.alias("missing_days"),
        extra_days.alias("extra_days"),
        sum_where(F.isnull("flight_date"), "row_count").alias("undated_rows"),
        (missing_days + extra_days == 0).alias("passed"),
    )


def check_run_volumes(deliveries: DataFrame, band: VolumeBand) -> DataFrame:
    """Check row counts per run and flight date against `band` to detect truncated or duplicated loads."""
    low, high = band.limits()
    return (
        deliveries.filter("flight_date is not null")
        .select("run_date", "flight_date", "row_count")
        .withColumns(
            {"low_limit": low, "high_limit": high, "passed": band.holds("row_count")}
        )
    )


def validate_runs(
    deliveries: DataFrame, band: VolumeBand, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Determine whether each run can be merged, listing its failed checks in `reasons`."""
    missing_days, extra_days = _count_window_mismatches(policy)
    reasons = concat_matching_names(
        {
            "MISSING_DAYS": missing_days > 0,
            "EXTRA_DAYS": extra_days > 0,
            "UNUSUAL_VOLUME": F.bool_or(
                F.isnotnull("flight_date") & ~band.holds("row_count")
            ),
            "UNUSABLE_ROWS": F.sum("unusable_rows") > 0,
        }
    )
    return deliveries.groupBy("run_date").agg(
        F.sum("row_count").alias("feed_rows"),
        (reasons == "").alias("accepted"),
        reasons.alias("reasons"),
    )


def reject_runs_missing_keys(feed: DataFrame) -> DataFrame:
    """Mark every run in `feed` as rejected for missing key columns, without which the other checks cannot run."""
    return feed.groupBy("run_date").agg(
        F.count("*").alias("feed_rows"),
        F.lit(False).alias("accepted"),
        F.lit(MISSING_KEY_COLUMNS).alias("reasons"),
    )


def build_run_calendar(
    deliveries: DataFrame, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """List every date from the first run to the last, with its run's coverage or the consecutive missed run count."""
    runs = deliveries.groupBy("run_date").agg(*_date_coverage_aggregates())
    day_before_next_run = F.date_sub(
        F.lead("run_date").over(Window.orderBy("run_date")), 1
    )
    is_missed = F.col("missed_streak") > 0
    return (
        runs.withColumn("until", F.coalesce(day_before_next_run, "run_date"))
        .select(
            "*",
            F.posexplode(F.sequence("run_date", "until")).alias(
                "missed_streak", "calendar_date"
            ),
        )
        .select(
            F.col("calendar_date").alias("run_date"),
            is_missed.alias("missed"),
            F.when(is_missed, 0).otherwise(F.col("day_count")).alias("day_count"),
            *[
                F.when(~is_missed, F.col(name)).alias(name)
                for name in ("first_day", "last_day")
            ],
            "missed_streak",
            (
                F.col("missed_streak") > policy.window_days - policy.correction_days
            ).alias("beyond_buffer"),
        )
    )


def compute_day_statuses(
    deliveries: DataFrame, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Classify each flight date's corrections as 'final', 'open', or 'replay' (lost unless the feed is replayed)."""
    dates = F.sequence(
        F.date_sub(F.min("run_date"), policy.window_days),
        F.date_sub(F.max("run_date"), 1),
    )
    calendar = deliveries.agg(
        dates.alias("dates"), F.max("run_date").alias("latest_run")
    ).select(F.explode("dates").alias("flight_date"), "latest_run")
    run_coverage = deliveries.groupBy("flight_date").agg(
        F.count("*").alias("run_count"), F.max("run_date").alias("last_run_date")
    )
    status = (
        F.when(
            F.datediff("last_run_date", "flight_date") >= policy.correction_days,
            "final",
        )
        .when(F.datediff("latest_run", "flight_date") < policy.window_days, "open")
        .otherwise("replay")
    )
    return (
        calendar.join(run_coverage, "flight_date", "left")
        .fillna({"run_count": 0})
        .select("flight_date", "run_count", "last_run_date", status.alias("status"))
    )


def row_drift(outcomes: DataFrame, policy: FeedPolicy = FeedPolicy()) -> DataFrame:
    """Compute each run's row growth on existing dates. Corrections replace rows, so growth indicates unmatched keys."""
    growth = F.try_divide("inserted_rows", "rows_before")
    return outcomes.filter("rows_before > 0").select(
        "run_date",
        "flight_date",
        "rows_before",
        F.expr("rows_before + inserted_rows as rows_after"),
        growth.alias("growth"),
        (growth <= policy.max_growth).alias("passed"),
    )


def find_most_unmatched_run(outcomes: DataFrame) -> date | None:
    """Return the run that inserted the most keys into existing dates (earliest on ties); None if there are no runs."""
    insert_counts = outcomes.groupBy("run_date").agg(
        sum_where(F.col("rows_before") > 0, "inserted_rows").alias("added")
    )
    return insert_counts.agg(
        F.expr("min_by(run_date, struct(-added, run_date))")
    ).first()[0]


def change_rate(
    outcomes: DataFrame, runs: DataFrame, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Check that each `run_date` in `runs` changed some, but not all, existing rows in its correction window."""
    in_window = _age_in_days().between(1, policy.correction_days)
    compared_rows = sum_where(in_window, "replaced_rows")
    changed_rows = sum_where(in_window, "changed_rows")
    return (
        runs.select("run_date")
        .distinct()
        .unionByName(outcomes, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            compared_rows.alias("compared_rows"),
            changed_rows.alias("changed_rows"),
            F.try_divide(changed_rows, compared_rows).alias("change_rate"),
            ((changed_rows > 0) & (changed_rows < compared_rows)).alias("passed"),
        )
    )


def corrections_by_age(outcomes: DataFrame) -> DataFrame:
    """Count inserted and changed rows by days since the flight, with the cumulative share of changes."""
    counts_by_age = (
        outcomes.withColumnRenamed("replaced_rows", "compared_rows")
        .groupBy(_age_in_days().alias("age_days"))
        .agg(*sum_columns("inserted_rows", "compared_rows", "changed_rows"))
    )
    cumulative_window = Window.orderBy("age_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changed_rows = F.sum("changed_rows")
    return counts_by_age.withColumn(
        "cumulative_share",
        F.try_divide(
            changed_rows.over(cumulative_window), changed_rows.over(full_window)
        ),
    )


def _age_in_days() -> Column:
    return F.datediff("run_date", "flight_date")


def _date_coverage_aggregates() -> list[Column]:
    return [
        F.count("flight_date").alias("day_count"),
        F.min("flight_date").alias("first_day"),
        F.max("flight_date").alias("last_day"),
    ]


def _count_window_mismatches(policy: FeedPolicy) -> tuple[Column, Column]:
    """Return aggregates counting the dates missing from a run's window and the dates delivered outside it."""
    days_in_window = F.count_if(_age_in_days().between(1, policy.window_days))
    return policy.window_days - days_in_window, F.count("flight_date") - days_in_window
