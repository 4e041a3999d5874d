"""Raw ingestion into Bronze of feed runs and of CSV files with varying headers."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.functions.clock import current_load_timestamp
from groundtime.operators import calendar, csv_lines, duplicates, mastering
from groundtime.schema import (
    BUSINESS_KEY,
    LINEAGE_COLUMNS,
    REQUIRED_HEADERS,
    SOURCE_TYPES,
    source_columns,
)
from groundtime.session import run_concurrently
from groundtime.sources import files
from groundtime.sources.csv_delivery import read_delivery
from groundtime.sources.lake import Lake, LineTables
from groundtime.sources.scratch import cached

log = logging.getLogger(__name__)

# Partition value for records without a valid flight date.
_PLACEHOLDER_DATE = date(1970, 1, 1)


def land_feed(
    lake: Lake, feed: DataFrame, keyless_runs: Collection[date] = ()
) -> list[date]:
    """Land each run in `feed`, which must already have lineage columns and `run_date`, and return the run dates.

    Runs missing a key column go to a separate table, so they are never merged and never overwrite a valid
    delivery. This applies to every run if `feed` lacks a key column, and otherwise only to `keyless_runs`.
    """
    runs = sorted(row.run_date for row in feed.select("run_date").distinct().collect())
    if not set(BUSINESS_KEY) <= set(feed.columns):
        keyless_runs = runs
    if keyless_runs:
        lake.keyless_feed.replace_dates(
            feed.filter(calendar.is_in_dates("run_date", keyless_runs))
        )
        feed = feed.filter(~calendar.is_in_dates("run_date", keyless_runs))
    if keyed_runs := [run_date for run_date in runs if run_date not in keyless_runs]:
        _replace_runs(lake, feed, keyed_runs)
    return runs


def land_feed_files(
    lake: Lake,
    paths: Mapping[date, str],
    types: Mapping[str, str] = SOURCE_TYPES,
    multiline: bool = False,
) -> None:
    """Land the CSV file or directory for each run date, with lineage.

    Columns are matched by name and given their declared `types`, so every run has the same schema
    regardless of its values. Missing declared columns are null, and undeclared columns are strings. If a
    file lacks a key column or has a malformed record, GateError is raised and nothing is written.
    Quoted fields may contain line breaks only with `multiline`.
    """
    spark = lake.spark
    files.require_paths(spark, paths.values())
    readers = [
        partial(_read_run, spark, run_date, path, types, multiline)
        for run_date, path in paths.items()
    ]
    run_dfs = run_concurrently(spark, *readers)
    _replace_runs(
        lake,
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), run_dfs),
        list(paths),
    )


def land_new_records(lake: Lake, feed: DataFrame) -> None:
    """Idempotently append the distinct records of `feed` that are not yet stored, without lineage columns.

    Identical records share a flight date, so only the partitions for the dates in `feed` are scanned.
    """
    partition_date = F.coalesce("flight_date", F.lit(_PLACEHOLDER_DATE)).alias(
        "filed_under"
    )
    incoming_df = mastering.with_key_columns(feed).select(
        *source_columns(feed), partition_date
    )
    existing_df = lake.new_versions.read_dates(
        [*calendar.collect_flight_dates(feed), _PLACEHOLDER_DATE]
    )
    lake.new_versions.append(
        duplicates.find_new_rows(incoming_df, existing_df).hint(
            "rebalance", "filed_under"
        )
    )


def land_csv_lines(tables: LineTables, lines: DataFrame) -> DataFrame:
    """Write valid CSV lines to a typed table and return it. Quarantine invalid lines with their reject reason.

    Files missing key columns add no rows to either table. A third table has each file's validation result and counts.
    """
    is_rejected = F.isnotnull("reject_reason")
    with cached(
        csv_lines.parse_records(lines).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        )
    ) as parsed_df:
        typed_df = (
            parsed_df.filter(~is_rejected)
            .drop("line_text", "reject_reason")
            .withColumn("ingested_at", current_load_timestamp())
        )
        rejected_df = parsed_df.filter(is_rejected).select(
            "source", "line_no", "line_text", "reject_reason"
        )
        typed_count = tables.typed.replace(typed_df)
        rejected_count, file_count = run_concurrently(
            lines.sparkSession,
            partial(tables.bad.replace, rejected_df),
            partial(
                tables.files.replace,
                csv_lines.validate_files(lines, typed_df, rejected_df),
            ),
        )
    log.info(
        "%d files stored as %d typed and %d bad lines",
        file_count,
        typed_count,
        rejected_count,
    )
    return tables.typed.read(typed_df.schema)


def _read_run(
    spark: SparkSession,
    run_date: date,
    path: str,
    types: Mapping[str, str],
    multiline: bool,
) -> DataFrame:
    df = read_delivery(
        spark,
        path,
        f"The feed of {run_date}",
        REQUIRED_HEADERS,
        types,
        multiline=multiline,
    )
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in types.items()
        if name not in df.columns
    }
    undeclared_columns = [name for name in source_columns(df) if name not in types]
    return df.withColumns(missing_columns).select(
        *types, *undeclared_columns, *LINEAGE_COLUMNS, F.lit(run_date).alias("run_date")
    )


def _replace_runs(lake: Lake, feed: DataFrame, runs: Sequence[date]) -> None:
    """Overwrite only the given runs and reset their state, so a redelivered run is validated and merged again.

    The validation result is cleared first, so new rows are never merged unvalidated. The ledger entry is
    cleared last, so a completed run stays complete if its redelivery cannot be written.
    """
    lake.verdicts.clear_dates(runs)
    lake.feed.replace_dates(feed, runs)
    lake.outcomes.clear_dates(runs)
    lake.ledger.clear_dates(runs)
    log.info("Feed runs landed: %s", ", ".join(map(str, runs)))
