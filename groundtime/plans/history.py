"""The historical load: source CSV files to Bronze, Silver, Gold and the CSV export."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.operators import availability, fleet, gates, mastering, profiling
from groundtime.operators.calendar import DateRange
from groundtime.operators.duplicates import key_conflicts
from groundtime.operators.tally import ObservedCounts
from groundtime.plans import backfill, silver
from groundtime.schema import REQUIRED_HEADERS, SOURCE_TYPES
from groundtime.session import run_concurrently
from groundtime.sources import csv_files, files
from groundtime.sources.csv_delivery import read_delivery
from groundtime.sources.lake import SILVER_SCHEMA, Lake
from groundtime.sources.tables import DatedTable, Table

log = logging.getLogger(__name__)

STEPS = ("bronze", "silver", "gold", "export")


def refresh(
    lake: Lake,
    steps: Collection[str] = STEPS,
    infer_types: bool = True,
    multiline: bool = False,
) -> dict[str, int]:
    """Run the named steps in order and return their row counts.

    Each step reads only the persisted output of the previous one, so any step can be rerun on its own.
    A failed data quality check raises GateError, and no later step runs.
    """
    unknown_steps = set(steps).difference(STEPS)
    if unknown_steps:
        raise ValueError(f"No such step: {', '.join(sorted(unknown_steps))}")
    counts = {}
    if "bronze" in steps:
        counts |= build_bronze(lake, infer_types, multiline)
    if "silver" in steps:
        counts |= build_silver(lake, lake.bronze["flights"].read())
        store_auxiliary_tables(lake)
        backfill.replay_late_files(lake)
    if "gold" in steps:
        silver.ensure_load_complete(lake)
        counts |= build_gold(
            lake, lake.silver.read(), DateRange.spanning(lake.silver.dates())
        )
    if "export" in steps:
        files.require_paths(lake.spark, [lake.gold.path])
        export_gold(lake.gold.read(), lake.export_file)
    return counts


def build_bronze(
    lake: Lake, infer_types: bool = True, multiline: bool = False
) -> dict[str, int]:
    """Land the three CSV sources unchanged, with lineage. Nothing is written unless every line of all three is valid.

    Without `infer_types`, undeclared flight columns are read as strings. Quoted fields may contain line
    breaks only with `multiline`; otherwise an unclosed quote fails the load. The tables are staged and
    published only after all three are written, so a failed write leaves Bronze unchanged.
    """
    spark = lake.spark
    files.require_paths(spark, lake.sources.values())

    def read_source(name: str) -> DataFrame:
        path = lake.sources[name]
        source_label = f"The {name} file"
        if name != "flights":
            return read_delivery(
                spark, path, source_label, infer_types=True, multiline=multiline
            )
        return read_delivery(
            spark,
            path,
            source_label,
            REQUIRED_HEADERS,
            SOURCE_TYPES,
            infer_types,
            multiline,
        )

    tables = dict(
        zip(
            lake.sources,
            run_concurrently(
                spark, *[partial(read_source, name) for name in lake.sources]
            ),
        )
    )
    with files.OwnFolder(spark, f"{lake.root}/bronze", "load") as staging_dir:
        write_tasks = [
            partial(Table(spark, f"{staging_dir.path}/{name}").replace, df)
            for name, df in tables.items()
        ]
        row_counts = run_concurrently(spark, *write_tasks)
        run_concurrently(
            spark,
            *[
                partial(lake.bronze[name].replace_with_draft, staging_dir, name)
                for name in tables
            ],
        )
    counts = {f"bronze_{name}": count for name, count in zip(tables, row_counts)}
    log.info("Flights schema: %s", tables["flights"].schema.simpleString())
    log.info("Bronze stored: %s", counts)
    return counts


def build_silver(lake: Lake, bronze: DataFrame) -> dict[str, int]:
    """Deduplicate by business key and quarantine the duplicates. Neither table changes if key validation fails.

    The ranked records are staged in one write: retained rows partitioned by date, rejected rows separately.
    Validation reads only the key columns, and the retained rows' files are then moved into Silver.
    """
    spark = lake.spark
    ranked_df, _ = run_concurrently(
        spark,
        lambda: mastering.rank_records(bronze),
        lambda: gates.require_complete_key(mastering.with_key_columns(bronze)),
    )
    is_top_ranked = F.col("row_rank") == 1
    staged_df = silver.mark_as_history(ranked_df).withColumns(
        {
            "_wins": is_top_ranked,
            "flight_date": F.when(is_top_ranked, F.col("flight_date")),
        }
    )
    staged_df = staged_df.withColumnRenamed("row_rank", "_row_rank")
    schema = staged_df.drop("_wins").schema
    with files.OwnFolder(spark, f"{lake.root}/silver", "load") as staging_dir:
        staged_df.write.parquet(
            staging_dir.path, mode="append", partitionBy=["_wins", "flight_date"]
        )
        deduplicated_table = DatedTable(
            spark, f"{staging_dir.path}/_wins=true", "flight_date", SILVER_SCHEMA, True
        ).knowing(schema)
        silver_count = gates.require_valid_key(deduplicated_table.read())

        rejected_paths = [
            path
            for path in [f"{staging_dir.path}/_wins=false"]
            if files.exists(spark, path)
        ]
        rejected_df = (
            spark.read.schema(schema)
            .parquet(*rejected_paths)
            .withColumnRenamed("_row_rank", "row_rank")
        )
        rejected_df = rejected_df.withColumn("flight_date", clock.flight_date()).select(
            ranked_df.columns
        )
        rejected_count = lake.history_rejects.replace(
            mastering.get_rejected_records(rejected_df)
        )
        silver.overwrite_from_staged(lake, deduplicated_table)
    counts = {
        "bronze_flights": silver_count + rejected_count,
        "silver_rows": silver_count,
        "rejected_rows": rejected_count,
    }
    log.info("Silver stored: %s", counts)
    return counts


def store_auxiliary_tables(lake: Lake) -> None:
    """Write the Bronze-derived tables for downstream jobs: historical daily row counts and Silver's lookup tables."""
    tables = {
        table: lake.bronze[name].read() for name, table in lake.silver_lists.items()
    }
    tables[lake.history_volume] = profiling.rows_per_day(lake.bronze["flights"].read())
    run_concurrently(
        lake.spark, *[partial(table.replace, df) for table, df in tables.items()]
    )


def build_gold(lake: Lake, flights: DataFrame, days: DateRange) -> dict[str, int]:
    """Overwrite Gold with the availability of the mastered `flights`, counting them in the same pass."""
    metrics = ObservedCounts(
        flights,
        F.count("*").alias("silver_rows"),
        F.count_if(availability.is_operated()).alias("flights_used"),
    )
    gold_count = lake.gold.replace(
        availability.compute_daily_availability(metrics.rows, days)
    )
    # Spark drops observed metrics when it prunes an empty stage, so recount in that case.
    counts = (metrics.observed() if gold_count else metrics.recount()) | {
        "gold_rows": gold_count
    }
    log.info("Gold stored: %s", counts)
    return counts


def export_gold(gold: DataFrame, output_path: str) -> None:
    """Export Gold as one CSV file sorted by date and airline, with one row per pair regardless of flight volume."""
    csv_files.write_sorted_file(
        gold.select(*availability.GOLD_COLUMNS), ["flight_date", "airline"], output_path
    )
    log.info("Exported %s", output_path)


def profile(lake: Lake, bronze: DataFrame) -> dict[str, DataFrame]:
    """Write and return three profiling reports on the raw history: a summary, blanks per key column and per status."""
    # Safe to collect: the profile counts have only a few rows per date, regardless of input size.
    arrow_counts, conflicts = run_concurrently(
        lake.spark,
        profiling.compute_profile_counts(bronze).toArrow,
        partial(key_conflicts, bronze),
    )
    counts = lake.spark.createDataFrame(arrow_counts).coalesce(1)
    reports = {
        "summary": profiling.summary(counts, conflicts),
        "key_blanks": profiling.blanks_per_key_column(counts),
        "status_blanks": profiling.blanks_per_status(counts),
    }
    run_concurrently(
        lake.spark,
        *[partial(lake.report(name).replace, df) for name, df in reports.items()],
    )
    log.info(
        "Reports stored: %s", ", ".join(lake.report(name).path for name in reports)
    )
    return {name: lake.report(name).read(df.schema) for name, df in reports.items()}


def audit(lake: Lake) -> None:
    """Raise GateError unless the key is valid across all of Silver and Gold matches a full rebuild.

    Merges validate and rebuild only the affected dates. This runs a full scan, so it also detects changes
    made outside the pipeline. Mismatched Gold rows are written to the `stale_gold` report.
    """
    silver.ensure_load_complete(lake)
    flights = lake.silver.read()
    report = lake.report("stale_gold")
    gates.require_valid_key(flights)
    rebuilt_df = availability.compute_daily_availability(
        flights, DateRange.spanning(lake.silver.dates())
    )
    stale_count = report.replace(fleet.diff_gold_versions(lake.gold.read(), rebuilt_df))
    if stale_count:
        raise gates.GateError(
            f"{stale_count} rows of Gold differ from a full rebuild; see {report.path}"
        )
    log.info("Silver and Gold are sound")
