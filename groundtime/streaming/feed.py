"""Streaming jobs that watch a directory for Parquet feed files or CSV files of late-arriving days.

Each job checkpoints to the lake and resumes from its checkpoint on restart. None uses a
watermark, because corrections must be applied however late they arrive.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from groundtime.functions import clock
from groundtime.operators import csv_lines, feed_checks, mastering, merging
from groundtime.operators.feed_checks import FeedPolicy
from groundtime.plans import backfill, corrections, landing, silver
from groundtime.schema import FEED_SCHEMA, LINES_SCHEMA
from groundtime.sources import csv_files
from groundtime.sources.inputs import find_files_missing_keys
from groundtime.sources.lake import Lake

log = logging.getLogger(__name__)


class _Contents(NamedTuple):
    """Micro-batch summary: dates with valid rows, whether any row is invalid, and files with no complete key."""

    dates: list[date]
    any_unusable: bool
    suspect_files: list[str]

    @classmethod
    def of(cls, batch_df: DataFrame) -> "_Contents":
        """Summarize a micro-batch in a single pass, since Spark rereads all of its columns for every job."""
        is_valid = mastering.invalid_key_reason(batch_df).isNull()
        groups = (
            batch_df.withColumns(
                {"flight_date": clock.flight_date(), "_usable": is_valid}
            )
            .groupingSets([["_file"], ["flight_date"]], "_file", "flight_date")
            .agg(
                F.expr("bool_or(_usable) as any_usable"),
                F.expr("bool_or(not _usable) as any_unusable"),
                F.expr("bool_or(_usable and tail_number is not null) as any_whole_key"),
            )
            .collect()
        )
        return cls(
            sorted(
                group.flight_date
                for group in groups
                if group.flight_date and group.any_usable
            ),
            any(group.any_unusable for group in groups),
            [
                group["_file"]
                for group in groups
                if group["_file"] and not group.any_whole_key
            ],
        )


@dataclass(frozen=True)
class FeedStream:
    """Streams the feed from `inbox`, reading at most `files_per_batch` files per micro-batch.

    With a trigger `interval` such as "5 minutes", a job runs indefinitely. Without one, it processes
    the available files and stops.
    """

    lake: Lake
    inbox: str
    files_per_batch: int = 1000
    interval: str | None = None
    schema: str = FEED_SCHEMA

    def land(self) -> StreamingQuery:
        """Append every incoming row to Bronze exactly once, with a `usable` flag."""
        feed_df = self._read()
        flagged_df = feed_df.withColumn(
            "usable", mastering.invalid_key_reason(feed_df).isNull()
        )
        return self._writer(flagged_df, "land").start(
            self.lake.streamed_feed.path, "parquet", partitionBy="run_date"
        )

    def merge(self, refresh_gold: bool = True) -> StreamingQuery:
        """Upsert each micro-batch into Silver, then refresh Gold if `refresh_gold` is set.

        Each key keeps the highest-ranked feed row seen so far. The merge is idempotent and independent
        of batch order, so replaying a batch after a restart has no effect.
        Rows from files that lack a key column are rejected, and the other files are still processed.
        """

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            summary = _Contents.of(batch_df)
            rejected_files = find_files_missing_keys(
                batch_df.filter(F.col("_file").isin(*summary.suspect_files))
            )
            for file, missing_keys in rejected_files.items():
                log.warning(
                    "%s is set aside, as it lacks the columns %s",
                    file,
                    ", ".join(missing_keys),
                )
            is_rejected = F.col("_file").isin(*rejected_files)
            feed_df, keyless_df = (
                batch_df.filter(condition).drop("_file")
                for condition in (~is_rejected, is_rejected)
            )
            rejected_df = mastering.to_rejects(
                keyless_df, F.lit(mastering.MISSING_KEY_COLUMNS)
            )
            invalid_df = mastering.get_invalid_records(
                feed_df.filter(F.lit(summary.any_unusable))
            )
            self.lake.batch_rejects(batch_name).replace(
                invalid_df.unionByName(rejected_df)
            )
            # A date that appears only in a rejected file must not be rewritten.
            dates = None if rejected_files else summary.dates
            merge_result = corrections.merge_batch(
                self.lake, feed_df, merging.MergeRule.BEST_FEED_ROW_WINS, dates
            )
            if refresh_gold:
                corrections.refresh_gold(self.lake, merge_result.dates)

        return self._into_silver(
            self._read().withColumn("_file", F.col("_metadata.file_path")),
            "stream",
            process_batch,
        )

    def merge_csv_files(self, refresh_gold: bool = True) -> StreamingQuery:
        """Load each CSV file in `inbox` with `backfill.load_files`. File order and batching do not affect the result."""

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            lines = csv_lines.number_lines(csv_files.with_positions(batch_df))
            backfill.load_files(
                self.lake,
                lines,
                batch_name,
                merging.MergeRule.BEST_FILE_ROW_WINS,
                refresh_gold,
            )

        return self._into_silver(
            csv_files.with_file_metadata(self._reader().text(self.inbox)),
            "streamed_files",
            process_batch,
        )

    def merge_csv_lines(self, refresh_gold: bool = True) -> StreamingQuery:
        """Like `merge_csv_files`, but for CSV lines stored as Parquet. All lines of a CSV file must arrive together."""

        def process_batch(lines: DataFrame, batch_name: str) -> None:
            backfill.load_files(
                self.lake,
                lines,
                batch_name,
                merging.MergeRule.BEST_FILE_ROW_WINS,
                refresh_gold,
            )

        return self._into_silver(
            self._reader().schema(LINES_SCHEMA).parquet(self.inbox),
            "streamed_lines",
            process_batch,
        )

    def new_versions(self) -> StreamingQuery:
        """Append each distinct record once, dropping the unchanged duplicates that make up most of the feed.

        Duplicates can arrive at any time, so a state store would grow without bound. Each micro-batch is
        instead deduplicated against the target table, reading only the partitions for its flight dates.
        """

        def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
            landing.land_new_records(self.lake, batch_df)

        return (
            self._writer(self._read(), "new_versions")
            .foreachBatch(append_batch)
            .start()
        )

    def monitor(self, policy: FeedPolicy = FeedPolicy()) -> StreamingQuery:
        """Overwrite the `feed_loads` report on every micro-batch, with one row per load date and airline."""

        def write_report(metrics_df: DataFrame, _batch_id: int) -> None:
            self.lake.report("feed_loads").replace(metrics_df)

        metrics_df = feed_checks.compute_load_metrics(self._read(), policy)
        return (
            self._writer(metrics_df, "monitor")
            .outputMode("complete")
            .foreachBatch(write_report)
            .start()
        )

    def _reader(self) -> DataStreamReader:
        return self.lake.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )

    def _read(self) -> DataFrame:
        return self._reader().schema(self.schema).parquet(self.inbox)

    def _into_silver(
        self,
        stream_df: DataFrame,
        job_name: str,
        process_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Start a Silver merge, checkpointed per historical load. A reload drops earlier merges, so `inbox` is replayed."""

        def process_named_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                # Clear stale batch output, since a replay may use different batch boundaries.
                for table in (self.lake.other_rejects, *self.lake.late_files):
                    table.clear_batches(f"{job_name}-")
            process_batch(batch_df, f"{job_name}-{batch_id}")

        return (
            self._writer(stream_df, f"{job_name}-{silver.get_load_id(self.lake)}")
            .foreachBatch(process_named_batch)
            .start()
        )

    def _writer(self, stream_df: DataFrame, job_name: str) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.lake.stream_progress(job_name)
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
