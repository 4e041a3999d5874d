"""Incremental backfill of late-arriving CSV files after the historical load, one batch at a time.

Each file is validated against its own header and each line independently, so bad input does not fail
the load. Data is stored by batch name, so reloading a batch overwrites only that batch.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.operators import csv_lines, merging
from groundtime.plans import corrections, landing
from groundtime.session import run_concurrently
from groundtime.sources.lake import Lake

log = logging.getLogger(__name__)


def load_files(
    lake: Lake,
    lines: DataFrame,
    batch: str,
    rule: merging.MergeRule = merging.MergeRule.FEED_WINS,
    refresh_gold: bool = True,
) -> None:
    """Land the CSV `lines`, merge their records into Silver, and optionally refresh the affected Gold dates."""
    tables = lake.late_files.batch(batch)
    records = landing.land_csv_lines(tables, lines)
    merge_result, _ = run_concurrently(
        lake.spark,
        partial(corrections.merge_batch, lake, records, rule),
        partial(corrections.quarantine_batch, lake, records, batch),
    )
    if refresh_gold:
        corrections.refresh_gold(lake, merge_result.dates)
    if rejected_files := csv_lines.describe_rejected_files(tables.files.read()):
        log.warning(
            "Not loaded: %s. All files are listed in %s",
            rejected_files,
            tables.files.path,
        )


def replay_late_files(lake: Lake) -> None:
    """Merge all previously landed late files, which are missing from Silver after a full load."""
    if lake.late_files.typed.has_batches():
        corrections.merge_batch(lake, lake.late_files.typed.read_batches())


def reconcile_line_counts(lake: Lake) -> DataFrame:
    """Return each late file's acceptance status and its counts of bad, unusable, stored and duplicate lines."""
    flights = lake.silver.read()
    is_from_late_file = (
        F.isnotnull("line_no") if "line_no" in flights.columns else F.lit(False)
    )
    stored_counts = (
        flights.filter(is_from_late_file)
        .groupBy("source")
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        lake.late_files.files.read_batches()
        .distinct()
        .join(stored_counts, "source", "left")
        .fillna({"stored_rows": 0})
        .selectExpr(
            "source",
            "passed as accepted",
            "missing_columns",
            "line_count",
            "bad_lines",
            "unusable_rows",
            "stored_rows",
            "if(passed, line_count - bad_lines - unusable_rows - stored_rows, 0) as duplicate_rows",
        )
    )
