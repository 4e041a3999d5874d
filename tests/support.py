"""Test helpers for building small inputs and comparing results."""

import csv
import math
from collections import Counter
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from groundtime.operators.mastering import master
from groundtime.plans import history, silver
from groundtime.schema import BRONZE_SCHEMA, FEED_SCHEMA, SOURCE_COLUMNS
from groundtime.session import unless_configured
from groundtime.sources.inputs import INPUT_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def january(day):
    return date(2024, 1, day)


def make_record(day=3, at=900, delay=0, elapsed=60, tail="N1", **columns):
    """Build a raw flight record for January 2024. Keyword arguments can override any column."""
    return {
        "year": 2024,
        "month": 1,
        "day": day,
        "airline": "AA",
        "flight_number": 1,
        "tail_number": tail,
        "origin_airport": "ORG",
        "destination_airport": "DST",
        "scheduled_departure": at,
        "departure_delay": delay,
        "elapsed_time": elapsed,
        "diverted": 0,
        "cancelled": 0,
        "ingested_at": datetime(2024, 2, 1),
        "source": "history.csv",
    } | columns


def arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples and a DDL schema such as "a int, b string"."""
    fields = {
        name: ARROW_TYPES[dtype]
        for name, dtype in (field.split() for field in schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, schema=BRONZE_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_feed_df(spark, rows, run_date=january(20)):
    return make_df(spark, [{"run_date": run_date} | row for row in rows], FEED_SCHEMA)


def write_data_dir(folder, **tables):
    """Write each input table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def values(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(
        (tuple(row) for row in rows), key=lambda row: [sort_key(value) for value in row]
    )


def data_files(table):
    """Return the data file names of a date-partitioned table, keyed by partition date."""
    partition_dirs = Path(table.path).glob(f"{table.date_column}=*")
    return {
        date.fromisoformat(path.name[-10:]): sorted(
            file.name for file in path.glob("part-*")
        )
        for path in partition_dirs
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator incremented each time Spark reads one of its rows."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def limits(spark, **sizes):
    """Temporarily override the `skew.Limits` defaults."""
    with ExitStack() as stack:
        for name, size in sizes.items():
            stack.enter_context(
                unless_configured(spark, f"spark.groundtime.{name}", size)
            )
        yield


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` has the same columns, types and rows as the DuckDB query. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = sort_rows(relation.fetchall())
    actual = values(df)
    if len(actual) != len(expected) or not all(map(_rows_match, actual, expected)):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"Only in the result: {list(unexpected)[:3]}\nOnly in SQL: {list(missing)[:3]}"
        )
    return len(actual)


def _rows_match(left, right):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def write_csv(path, records, columns=SOURCE_COLUMNS):
    """Write a source CSV file with an upper-case header and return its path."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(name.upper() for name in columns)
        writer.writerows([row.get(name) for name in columns] for row in records)
    return str(path)


def write_sources(lake, records, columns=SOURCE_COLUMNS):
    """Write the flights, airlines and airports CSV files for the historical load."""
    write_csv(lake.sources["flights"], records, columns)
    airline = {"iata_code": "AA", "airline": "Alpha, Ltd."}
    airport = {"airport_code": "ORG", "latitude": 1.5}
    write_csv(lake.sources["airlines"], [airline], list(airline))
    write_csv(lake.sources["airports"], [airport], list(airport))


def store_history(lake, records):
    """Populate the Silver and Gold layers from `records`, bypassing CSV ingestion."""
    silver.overwrite_history(lake, master(make_df(lake.spark, records)))
    history.refresh(lake, ["gold"])
