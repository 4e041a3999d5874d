"""Data lake layout: the location of each table under a root directory."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from groundtime.schema import BRONZE_SCHEMA, FEED_SCHEMA, SOURCE_SCHEMA
from groundtime.sources.scratch import scratch_folder
from groundtime.sources.tables import DatedTable, Table

LOOKUP_NAMES = ("airlines", "airports")
SOURCE_NAMES = ("flights", *LOOKUP_NAMES)

# `run_date` is the feed run that last wrote the row, or null for rows from the historical load.
SILVER_SCHEMA = (
    f"{BRONZE_SCHEMA}, flight_date date, scheduled_departure_minute int, departure_minute int, "
    "arrival_minute int, run_date date"
)
REJECT_SCHEMA = f"{SILVER_SCHEMA}, row_rank bigint, reject_reason string"
VERSION_SCHEMA = f"{SOURCE_SCHEMA}, filed_under date"
GOLD_SCHEMA = (
    "flight_date date, airline string, availability bigint, night_availability bigint"
)
DELIVERY_SCHEMA = (
    "run_date date, flight_date date, row_count bigint, unusable_rows bigint"
)
VERDICT_SCHEMA = "run_date date, feed_rows bigint, accepted boolean, reasons string"
# `availability` is null for a run that was merged on its own, since it can then be read from Gold.
OUTCOME_SCHEMA = (
    "run_date date, flight_date date, rows_before bigint, replaced_rows bigint, changed_rows bigint, "
    "inserted_rows bigint, availability bigint"
)
LEDGER_SCHEMA = "run_date date, flight_date date, row_count bigint, stored_rows bigint, availability bigint"
WITHDRAWAL_SCHEMA = "run_date date, withdrawn_at timestamp_ntz"
ROLLBACK_SCHEMA = "run_date date, flight_date date, airline string, removed_rows bigint, restored_rows bigint"
FILE_SCHEMA = (
    "source string, column_count int, missing_columns string, passed boolean, line_count bigint, bad_lines bigint, "
    "unusable_rows bigint"
)


class LineTables(NamedTuple):
    """Output tables for line-by-line CSV ingestion: parsed lines, malformed lines and per-file validation results."""

    typed: Table
    bad: Table
    files: Table

    @classmethod
    def inside(cls, spark: SparkSession, base_dir: str) -> "LineTables":
        typed, bad = (
            Table(spark, f"{base_dir}/{kind}_lines.parquet")
            for kind in ("typed", "bad")
        )
        return cls(
            typed, bad, Table(spark, f"{base_dir}/delivered_files.parquet", FILE_SCHEMA)
        )

    def batch(self, name: str) -> "LineTables":
        return LineTables(*[table.batch(name) for table in self])


class Lake:
    """The tables of one deployment. Only one job may write to a lake at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = str(root).rstrip("/")

        self.sources = {name: f"{root}/source/{name}.csv" for name in SOURCE_NAMES}

        self.bronze = {
            name: Table(spark, f"{root}/bronze/{name}.parquet") for name in SOURCE_NAMES
        }
        self.feed = DatedTable(
            spark,
            f"{root}/bronze/flight_feed.parquet",
            "run_date",
            FEED_SCHEMA,
            holds_records=True,
        )
        self.keyless_feed = DatedTable(
            spark,
            f"{root}/bronze/keyless_feed.parquet",
            "run_date",
            FEED_SCHEMA,
            holds_records=True,
        )
        self.streamed_feed = Table(spark, f"{root}/bronze/streamed_feed.parquet")
        self.new_versions = DatedTable(
            spark,
            f"{root}/bronze/new_versions.parquet",
            "filed_under",
            VERSION_SCHEMA,
            holds_records=True,
        )
        self.csv_lines = LineTables.inside(spark, f"{root}/bronze")
        self.late_files = LineTables.inside(spark, f"{root}/bronze/late_files")

        self.silver = DatedTable(
            spark,
            f"{root}/silver/flights.parquet",
            "flight_date",
            SILVER_SCHEMA,
            holds_records=True,
        )
        self.silver_lists = {
            name: Table(spark, f"{root}/silver/{name}.parquet") for name in LOOKUP_NAMES
        }
        self.pending_merge = DatedTable(
            spark,
            f"{root}/silver/pending_merge",
            "flight_date",
            SILVER_SCHEMA,
            holds_records=True,
        )
        self.history_rejects = Table(spark, f"{root}/rejects/history")
        self.other_rejects = Table(spark, f"{root}/rejects/batches", REJECT_SCHEMA)
        self.run_rejects = DatedTable(
            spark, f"{root}/rejects/runs", "run_date", REJECT_SCHEMA, holds_records=True
        )

        self.gold = DatedTable(
            spark, f"{root}/gold/availability", "flight_date", GOLD_SCHEMA
        )
        self.export_file = f"{root}/export/availability.csv"

        self.history_volume = Table(spark, f"{root}/runs/history_volume")
        self.deliveries = DatedTable(
            spark, f"{root}/runs/deliveries", "run_date", DELIVERY_SCHEMA
        )
        self.verdicts = DatedTable(
            spark, f"{root}/runs/verdicts", "run_date", VERDICT_SCHEMA
        )
        self.outcomes = DatedTable(
            spark, f"{root}/runs/outcomes", "run_date", OUTCOME_SCHEMA
        )
        self.ledger = DatedTable(
            spark, f"{root}/runs/ledger", "run_date", LEDGER_SCHEMA
        )
        self.withdrawals = DatedTable(
            spark, f"{root}/runs/withdrawals", "run_date", WITHDRAWAL_SCHEMA
        )
        self.undone = DatedTable(
            spark, f"{root}/runs/undone", "run_date", ROLLBACK_SCHEMA
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark, "lake").path)

    def batch_rejects(self, batch_name: str) -> Table:
        """Return the table of rejected rows for a batch merged outside the daily job."""
        return self.other_rejects.batch(batch_name)

    def report(self, name: str) -> Table:
        """Return the table that stores the latest version of a report."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def stream_progress(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/streams/{job_name}"
