"""The daily job: validate each landed feed run, merge it into Silver and refresh the affected Gold dates.

All job state is persisted in the lake. A run is complete once it is in the ledger, which is written
last, and every earlier step is idempotent. The same call therefore handles the regular daily load,
catching up on a backlog, resuming after an interruption, and replaying a missed run.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.clock import current_load_timestamp
from groundtime.operators import calendar, feed_checks, mastering, merging
from groundtime.operators.feed_checks import FeedPolicy, VolumeBand
from groundtime.plans import corrections, silver
from groundtime.schema import FLIGHT_KEY
from groundtime.session import run_concurrently
from groundtime.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyJob:
    """Processes the feed runs that `plans.landing` has stored in the lake.

    `history` provides the source records of Silver's historical load if they are not in Bronze. When
    catching up, up to `runs_per_merge` runs are merged per batch; the batch size does not affect results.
    """

    lake: Lake
    band: VolumeBand
    policy: FeedPolicy = FeedPolicy()
    history: DataFrame | None = None
    runs_per_merge: int = 30

    def run(self) -> list[date]:
        """Validate new runs, process all pending accepted runs oldest first, and return their dates."""
        for run_date in filter(
            self.lake.outcomes.has_rows_on, self.lake.withdrawals.dates()
        ):
            self.withdraw(run_date)
        self.screen()
        runs = self.open_runs()
        if not runs:
            return []
        # An interrupted run may already be in Silver, so complete it before merging any other.
        started_runs = list(filter(self.lake.outcomes.has_rows_on, runs))
        merged_runs = (
            started_runs
            if started_runs
            and silver.is_latest_change(self.lake, self.lake.feed.edition(started_runs))
            else []
        )
        unconfirmed_runs = [] if merged_runs else started_runs
        if len(unconfirmed_runs) > 1:
            # Only their combined dates reveal Silver's previous end date, and so which Gold boundary was truncated.
            corrections.refresh_gold(self.lake, self._days_of(*unconfirmed_runs))
        new_runs = [run_date for run_date in runs if run_date not in started_runs]
        batch_size = self.runs_per_merge
        batches = [[run_date] for run_date in unconfirmed_runs] + [
            new_runs[i : i + batch_size] for i in range(0, len(new_runs), batch_size)
        ]
        # Complete each batch before starting the next, as work done ahead would be redone after an interruption.
        for batch in batches:
            if merged_runs:
                self.finish(merged_runs)
            run_concurrently(
                self.lake.spark,
                partial(self.stage, batch),
                partial(self.quarantine, batch),
            )
            silver.publish(self.lake, self.lake.feed.edition(batch))
            merged_runs = batch
        run_concurrently(
            self.lake.spark,
            partial(self.report, runs),
            partial(self.finish, merged_runs),
        )
        return runs

    def screen(self) -> None:
        """Validate the schema, dates, volume and key of each unvalidated run, and store the results."""
        lake = self.lake
        landed_runs = lake.feed.dates()
        keyless_runs = [
            run_date
            for run_date in lake.keyless_feed.dates()
            if run_date not in landed_runs
        ]
        keyed_runs, keyless_runs = (
            [day for day in days if not lake.verdicts.has_rows_on(day)]
            for days in (landed_runs, keyless_runs)
        )
        if keyed_runs:
            lake.deliveries.replace_dates(
                feed_checks.count_deliveries(lake.feed.read_dates(keyed_runs)),
                keyed_runs,
            )
            validation_results = feed_checks.validate_runs(
                lake.deliveries.read_dates(keyed_runs), self.band, self.policy
            )
            lake.verdicts.replace_dates(validation_results, keyed_runs)
        if keyless_runs:
            lake.verdicts.replace_dates(
                feed_checks.reject_runs_missing_keys(
                    lake.keyless_feed.read_dates(keyless_runs)
                ),
                keyless_runs,
            )
        for run_date, reasons in self.refusals(keyed_runs + keyless_runs).items():
            log.warning("Run %s is refused: %s", run_date, reasons)

    def refusals(self, runs: Sequence[date]) -> dict[date, str]:
        """Return the rejection reasons for each of `runs` that failed validation."""
        rejected_df = (
            self.lake.verdicts.read_dates(runs)
            .filter("not accepted")
            .select("run_date", "reasons")
        )
        return dict(sorted(rejected_df.collect()))

    def open_runs(self) -> list[date]:
        """Return the accepted runs that are neither in the ledger nor withdrawn, oldest first."""
        return [
            run_date
            for run_date in self._standing_runs()
            if not self.lake.ledger.has_rows_on(run_date)
        ]

    def withdraw(self, run_date: date) -> None:
        """Roll back a run from Silver and Gold, and exclude it from future merges.

        Rows from later runs are preserved. Each row last written by this run reverts to its key's record
        from the latest earlier run, a late file or the history, or is deleted if there is none. Bronze
        retains the run. Like a merge, this is idempotent, and the next `run` completes it if interrupted.
        """
        lake, days = self.lake, self._days_of(run_date)
        if not lake.withdrawals.has_rows_on(run_date):
            withdrawal_df = lake.spark.range(1).select(
                F.lit(run_date).alias("run_date"),
                current_load_timestamp().alias("withdrawn_at"),
            )
            lake.withdrawals.replace_dates(withdrawal_df, [run_date])
        silver.ensure_load_complete(lake)
        silver_df = lake.silver.read_dates(days)
        is_from_run = F.col("run_date").eqNullSafe(run_date)
        # Outcomes are cleared last, so they reveal a rollback that was applied to Silver but not yet to Gold.
        if (
            not lake.outcomes.has_rows_on(run_date)
            and silver_df.filter(is_from_run).isEmpty()
        ):
            return

        restored_df = merging.get_rollback_records(
            silver_df, run_date, self._records_before(run_date)
        )
        silver.stage_dates(
            lake,
            silver_df.filter(~is_from_run).unionByName(
                restored_df, allowMissingColumns=True
            ),
            days,
        )
        if not lake.undone.has_rows_on(run_date):
            remaining_keys = lake.pending_merge.read().selectExpr(
                *FLIGHT_KEY, "true as _stays"
            )
            rolled_back_df = silver_df.filter(is_from_run).join(
                remaining_keys, FLIGHT_KEY, "left"
            )
            count_exprs = F.expr("count_if(_stays is null) as removed_rows"), F.count(
                "_stays"
            ).alias("restored_rows")
            lake.undone.replace_dates(
                rolled_back_df.groupBy("run_date", "flight_date", "airline").agg(
                    *count_exprs
                ),
                [run_date],
            )
        silver.publish(lake)
        corrections.refresh_gold(lake, days)
        lake.ledger.clear_dates([run_date])
        lake.outcomes.clear_dates([run_date])
        log.info("Run %s is withdrawn", run_date)

    def quarantine(self, runs: Sequence[date]) -> None:
        """Store the rows discarded by deduplication within each run."""
        self.lake.run_rejects.replace_dates(
            mastering.feed_rejects(self.lake.feed.read_dates(runs), per_run=True), runs
        )

    def stage(self, runs: Sequence[date]) -> None:
        """Stage the affected Silver partitions with the accepted `runs` merged in, preserving rows from later runs."""
        lake, days = self.lake, self._days_of(*runs)
        if len(runs) > 1:
            outcomes = silver.stage_runs(lake, runs, days, self.policy.window_days)
        else:
            outcomes = silver.stage_merge(
                lake,
                lake.feed.read_dates(runs),
                days,
                merging.MergeRule.LATEST_RUN_WINS,
            )
            outcomes = outcomes.withColumn("run_date", F.lit(runs[0]))
        # A retry may find its changes already in Silver, so keep the counts from the first attempt.
        if not lake.outcomes.has_rows_on(runs[0]):
            lake.outcomes.replace_dates(outcomes, runs)

    def finish(self, runs: Sequence[date]) -> None:
        """Refresh Gold for the merged runs and record their flight dates in the ledger."""
        lake, days = self.lake, self._days_of(*runs)
        corrections.refresh_gold(lake, days)
        outcomes = lake.outcomes.read_dates(runs)
        if len(runs) == 1:
            totals = (
                lake.gold.read_dates(days)
                .groupBy("flight_date")
                .agg(F.sum("availability").alias("published"))
            )
            outcomes = outcomes.join(totals, "flight_date", "left")
            outcomes = outcomes.withColumn(
                "availability", F.coalesce("availability", "published")
            )
        ledger_entries = outcomes.selectExpr(
            "run_date",
            "flight_date",
            "replaced_rows + inserted_rows as row_count",
            "rows_before + inserted_rows as stored_rows",
            "coalesce(availability, 0) as availability",
        )
        lake.ledger.replace_dates(ledger_entries, runs)
        log.info("Runs finished: %s", ", ".join(map(str, runs)))

    def report(self, runs: Sequence[date]) -> None:
        """Write row drift and change rate reports for all merged runs. Failures in `runs` only log a warning."""
        outcomes = self.lake.outcomes.read()
        reports = {
            "row_drift": feed_checks.row_drift(outcomes, self.policy),
            "change_rate": feed_checks.change_rate(outcomes, outcomes, self.policy),
        }

        def write_report(name: str, df: DataFrame) -> None:
            table = self.lake.report(name)
            table.replace(df)
            for failure in (
                table.read(df.schema)
                .filter(F.col("run_date").isin(runs) & ~F.col("passed"))
                .collect()
            ):
                details = ", ".join(
                    f"{column} = {value}" for column, value in failure.asDict().items()
                )
                log.warning("Check %s failed: %s", name, details)

        run_concurrently(
            self.lake.spark,
            *[partial(write_report, *report) for report in reports.items()],
        )

    def _standing_runs(self) -> list[date]:
        accepted_runs = {
            row.run_date
            for row in self.lake.verdicts.read().filter("accepted").collect()
        }
        return sorted(accepted_runs.difference(self.lake.withdrawals.dates()))

    def _records_before(self, run_date: date) -> DataFrame:
        """Return prior source records for the run's flight dates, with `_layer` in ascending order of precedence."""
        lake = self.lake
        late_files = self.lake.late_files.typed
        source_dfs = [
            lake.bronze["flights"].read() if self.history is None else self.history,
            *([late_files.read_batches()] if late_files.has_batches() else []),
            lake.feed.read_dates(
                prior_run
                for prior_run in self._standing_runs()
                if 0 < (run_date - prior_run).days < self.policy.window_days
            ),
        ]
        date_filter = calendar.flight_date_in(self._days_of(run_date))
        tagged_dfs = [
            df.filter(date_filter).withColumn("_layer", F.lit(precedence))
            for precedence, df in enumerate(source_dfs)
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )

    def _days_of(self, *runs: date) -> list[date]:
        """Return the flight dates in the runs' lookback windows. Accepted runs contain exactly these dates."""
        day_offsets = range(1, self.policy.window_days + 1)
        return sorted(
            {
                run_date - timedelta(days=offset)
                for run_date in runs
                for offset in day_offsets
            }
        )
