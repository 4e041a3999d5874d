"""Queries over source CSV files that have not been loaded yet, read from a table of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import csv_lines, duplicates, fleet, mastering
from groundtime.plans import backfill, landing, silver
from groundtime.queries import common
from groundtime.schema import (
    BUSINESS_KEY,
    SOURCE_COLUMNS,
    column_to_header,
    undeclared_columns,
)
from groundtime.sources.inputs import read_input
from groundtime.sources.lake import Lake, LineTables
from groundtime.sources.scratch import stage


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's header contains all business key columns and list any that are missing."""
    return csv_lines.validate_headers(read_input(spark, data_dir, "flight_csv"))


def csv_typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all files into one typed table, regardless of each file's column order."""
    return (
        _land_csv_input(spark, data_dir)
        .typed.read()
        .select("source", "line_no", *SOURCE_COLUMNS)
    )


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cannot be loaded, with their rejection reasons."""
    return _land_csv_input(spark, data_dir).bad.read()


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag those that differ from the declared schema."""
    return csv_lines.infer_column_types(read_input(spark, data_dir, "flight_csv"))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the files into the history and return Gold, with each row marked `added`, `changed` or `same`."""
    lake = common.create_lake_with_gold(spark, data_dir)
    before_df = stage(common.read_gold(lake))
    backfill.load_files(lake, read_input(spark, data_dir, "flight_csv"), "late")
    after_df = common.read_gold(lake)
    join_keys = ["flight_date", "airline"]
    changes_df = fleet.diff_gold_versions(before_df, after_df).select(
        *join_keys, "change_type"
    )
    return after_df.join(changes_df, join_keys, "left").fillna({"change_type": "same"})


def undeclared_column_mastering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into an empty Silver table and return its flights with undeclared values and key conflicts."""
    lake = Lake.temporary(spark)
    silver.overwrite_history(lake, lake.silver.read())
    backfill.load_files(
        lake, read_input(spark, data_dir, "flight_csv"), "late", refresh_gold=False
    )

    records_df = mastering.with_key_columns(
        mastering.usable(lake.late_files.typed.read_batches())
    )
    headers = {name: column_to_header(name) for name in undeclared_columns(records_df)}
    conflicts_df = duplicates.key_conflicts(
        records_df, label=lambda name: headers.get(name, name)
    )
    extras = F.concat_ws(
        ",", *[F.concat(F.lit(f"{header}="), name) for name, header in headers.items()]
    )
    return (
        lake.silver.read()
        .select(*SOURCE_COLUMNS, "source", "line_no", extras.alias("extras"))
        .join(conflicts_df, BUSINESS_KEY, "left")
        .fillna({"row_count": 1, "distinct_rows": 1, "differing_columns": ""})
        .select(
            *SOURCE_COLUMNS,
            "source",
            "line_no",
            "extras",
            "row_count",
            "distinct_rows",
            "differing_columns",
        )
    )


def _land_csv_input(spark: SparkSession, data_dir: str) -> LineTables:
    tables = Lake.temporary(spark).csv_lines
    landing.land_csv_lines(tables, read_input(spark, data_dir, "flight_csv"))
    return tables
