"""Readers for the input tables in a data directory, each stored as `NAME.parquet`."""

from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators.gates import require_columns
from groundtime.schema import (
    BRONZE_SCHEMA,
    BUSINESS_KEY,
    FEED_SCHEMA,
    LINES_SCHEMA,
    undeclared_columns,
)
from groundtime.sources import files

INPUT_SCHEMAS = {
    "flights": BRONZE_SCHEMA,
    "flight_feed": FEED_SCHEMA,
    "flight_csv": LINES_SCHEMA,
    "airlines": "airline_code string, airline_name string",
    "airports": (
        "airport_code string, airport_name string, city string, state string, country string, "
        "latitude double, longitude double"
    ),
}

# Alternative source column names for the airline and airport lookup tables.
_COLUMN_ALIASES = {
    "airline_code": "iata_code",
    "airline_name": "airline",
    "airport_code": "iata_code",
    "airport_name": "airport",
}


class Feed(NamedTuple):
    """All feed `rows`, the key columns missing from any feed file, and the run dates in the affected files."""

    rows: DataFrame
    absent_keys: set[str]
    keyless_runs: list[date]


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, filling missing columns with null. Flight records keep extra columns.

    Raises GateError if flight records lack a key column. `data_dir` may be a lake's Bronze
    directory, or its Silver directory, which has the corrected flights and no feed.
    """
    if table_name == "flight_feed":
        feed = read_feed(spark, data_dir)
        require_columns(set(BUSINESS_KEY) - feed.absent_keys, BUSINESS_KEY, "The feed")
        return feed.rows
    raw_df = _read_parquet(spark, data_dir, table_name)
    if table_name != "flights":
        return raw_df.selectExpr(*_declared_column_exprs(raw_df, table_name))
    require_columns(raw_df.columns, BUSINESS_KEY, "The flights table")
    return _conform_records(raw_df, table_name)


def read_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the feed and report missing key columns, so jobs can reject individual runs instead of the whole feed."""
    raw_df = _read_parquet(spark, data_dir, "flight_feed")
    feed_df = _conform_records(raw_df, "flight_feed")
    missing_keys = set(BUSINESS_KEY).difference(raw_df.columns)
    keyless_df = raw_df
    if not missing_keys and len(raw_df.inputFiles()) > 1:
        missing_by_file = find_files_missing_keys(
            raw_df.withColumn("_file", F.col("_metadata.file_path"))
        )
        missing_keys = set().union(*missing_by_file.values())
        keyless_df = raw_df.filter(F.col("_metadata.file_path").isin(*missing_by_file))
    keyless_runs = (
        keyless_df.select(F.col("run_date").cast("date")).distinct().collect()
        if missing_keys
        else []
    )
    return Feed(feed_df, missing_keys, sorted(run_date for (run_date,) in keyless_runs))


def find_files_missing_keys(df: DataFrame) -> dict[str, list[str]]:
    """Map each source Parquet `_file` that lacks key columns to the names of those columns.

    When files are read together, a missing column is indistinguishable from an all-null one. Only
    files with an all-null key column therefore have their schema read individually.
    """
    key_counts = df.groupBy("_file").agg(
        F.least(*map(F.count, BUSINESS_KEY)).alias("values")
    )
    suspect_files = [file for file, _ in key_counts.filter("values = 0").collect()]
    columns_by_file = {
        file: _lowercase_columns(df.sparkSession.read.parquet(unquote(file))).columns
        for file in suspect_files
    }
    missing_by_file = {
        file: [name for name in BUSINESS_KEY if name not in columns]
        for file, columns in columns_by_file.items()
    }
    return {file: names for file, names in missing_by_file.items() if names}


def _read_parquet(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = f"{data_dir}/{table_name}.parquet"
    files.require_paths(spark, [path])
    try:
        return _lowercase_columns(spark.read.parquet(path, mergeSchema=True))
    except AnalysisException as error:
        # An empty partitioned table has no files to infer the schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def _lowercase_columns(df: DataFrame) -> DataFrame:
    renames = {name: name.lower() for name in df.columns if name != name.lower()}
    return df.withColumnsRenamed(renames) if renames else df


def _conform_records(df: DataFrame, table_name: str) -> DataFrame:
    return df.selectExpr(
        *_declared_column_exprs(df, table_name),
        *[f"`{column}`" for column in undeclared_columns(df)],
    )


def _declared_column_exprs(df: DataFrame, table_name: str) -> list[str]:
    exprs = []
    for column, dtype in (
        field.split() for field in INPUT_SCHEMAS[table_name].split(",")
    ):
        matches = [
            candidate
            for candidate in (column, _COLUMN_ALIASES.get(column))
            if candidate in df.columns
        ]
        exprs.append(
            f"cast({matches[0] if matches else 'null'} as {dtype}) as {column}"
        )
    return exprs
