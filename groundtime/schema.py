"""Schema and business key definitions for flight records."""

import re

from pyspark.sql import DataFrame

# Source columns and their types, in table order. Clock times are HHMM; delays and durations are minutes.
SOURCE_TYPES = {
    "year": "int",
    "month": "int",
    "day": "int",
    "airline": "string",
    "flight_number": "bigint",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "int",
    "departure_time": "int",
    "departure_delay": "int",
    "scheduled_time": "int",
    "elapsed_time": "int",
    "distance": "int",
    "arrival_time": "int",
    "arrival_delay": "int",
    "diverted": "int",
    "cancelled": "int",
    "cancellation_reason": "string",
    "remarks": "string",
}
SOURCE_COLUMNS = list(SOURCE_TYPES)

# The columns that identify a flight, and their header names in source files.
BUSINESS_KEY = [
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "tail_number",
    "scheduled_departure",
]
REQUIRED_HEADERS = [name.upper() for name in BUSINESS_KEY]

# The business key using the derived `flight_date`. Sorting by it puts each aircraft's flights in order,
# which keeps downstream aggregations cheap.
FLIGHT_KEY = [
    "tail_number",
    "flight_date",
    "scheduled_departure",
    "flight_number",
    "airline",
]

# Sentinel for a missing tail number, which would otherwise never match in a merge.
UNKNOWN_TAIL = "UNKNOWN"

# Maps each HHMM column to its derived minute-of-day column.
MINUTE_COLUMNS = {
    "scheduled_departure": "scheduled_departure_minute",
    "departure_time": "departure_minute",
    "arrival_time": "arrival_minute",
}

# Columns added to source records during ingestion and preparation, respectively.
LINEAGE_COLUMNS = ["ingested_at", "source"]
PREPARED_COLUMNS = ["flight_date", *MINUTE_COLUMNS.values()]

_ADDED_COLUMNS = {*LINEAGE_COLUMNS, "run_date", "line_no", *PREPARED_COLUMNS}

# Undeclared columns cannot use these names, which would collide with declared or job-generated columns.
_RESERVED_NAMES = {*SOURCE_COLUMNS, *_ADDED_COLUMNS} | set(
    "batch line_text row_rank reject_reason outcome slice payload previous next_run other_run version_no valid_from "
    "valid_to row_count distinct_rows differing_columns".split()
)
_ENCODED_NAME_PREFIX = "headed_"

SOURCE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_TYPES.items()
)
BRONZE_SCHEMA = f"{SOURCE_SCHEMA}, ingested_at timestamp_ntz, source string"
FEED_SCHEMA = f"{BRONZE_SCHEMA}, run_date date"
LINES_SCHEMA = "source string, line_no bigint, line_text string"


def source_columns(df: DataFrame) -> list[str]:
    """Return the source columns of `df`, including undeclared ones. Internal columns, prefixed with `_`, are excluded."""
    return [
        name
        for name in df.columns
        if name not in _ADDED_COLUMNS and not name.startswith("_")
    ]


def undeclared_columns(df: DataFrame) -> list[str]:
    """Return the source columns that are not in the declared schema."""
    return [name for name in source_columns(df) if name not in SOURCE_TYPES]


def header_to_column(header: str) -> str:
    """Convert an undeclared column's header to a column name, e.g. `GATE` to `gate`.

    Headers that are not plain uppercase identifiers, or that collide with a reserved name or prefix, are hex-encoded.
    """
    if (
        re.fullmatch(f"(?!{_ENCODED_NAME_PREFIX.upper()})[A-Z][A-Z0-9_]*", header)
        and header.lower() not in _RESERVED_NAMES
    ):
        return header.lower()
    return _ENCODED_NAME_PREFIX + header.encode().hex()


def column_to_header(column: str) -> str:
    """Return the original header for a column name produced by `header_to_column`."""
    if column.startswith(_ENCODED_NAME_PREFIX):
        return bytes.fromhex(column.removeprefix(_ENCODED_NAME_PREFIX)).decode()
    return column.upper()


def payload_columns(df: DataFrame) -> list[str]:
    """Return the non-key source columns, which a correction can update."""
    return [name for name in source_columns(df) if name not in BUSINESS_KEY]
