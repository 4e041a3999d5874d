"""Parse and validate source CSV files, represented as a table of `source`, `line_no` and `line_text`.

Each file has its own header. Headers are joined to the lines, so a file never has to be collected
into a single task and parsing parallelism scales with file size.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions import csv_text
from groundtime.operators.gates import MAX_REPORTED_FILES, GateError, format_file_errors
from groundtime.operators.mastering import invalid_key_reason
from groundtime.operators.skew import Lookup
from groundtime.schema import (
    REQUIRED_HEADERS,
    SOURCE_COLUMNS,
    SOURCE_TYPES,
    header_to_column,
)
from groundtime.sources.scratch import stage


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the lines from `csv_files.read_raw_lines` consecutively across the blocks of each file."""
    lines = stage(raw_lines)
    blocks = lines.groupBy("source", "block").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source").orderBy("block")
    )
    block_offsets = Lookup(
        blocks.select(
            "source", "block", (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    return block_offsets.join(lines, ["source", "block"]).selectExpr(
        "source", "position + shift as line_no", "line_text"
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Report the business key columns missing from each file's header. An absent or malformed header has no columns."""
    header_names = F.coalesce("names", F.array())
    return (
        lines.select("source")
        .distinct()
        .join(_extract_headers(lines), "source", "left")
        .select(
            "source",
            F.size(header_names).alias("column_count"),
            F.array_join(_missing_key_columns(header_names), ",").alias(
                "missing_columns"
            ),
        )
        .withColumn("passed", F.col("missing_columns") == "")
    )


def validate_files(
    lines: DataFrame, records: DataFrame, bad_lines: DataFrame
) -> DataFrame:
    """Extend `validate_headers` with per-file counts of data lines, bad lines and `records` with invalid keys."""
    count_dfs = [
        lines.groupBy("source").agg(
            F.count_if(F.col("line_no") > 1).alias("line_count")
        ),
        bad_lines.groupBy("source").agg(F.count("*").alias("bad_lines")),
        records.groupBy("source").agg(
            F.count(invalid_key_reason(records)).alias("unusable_rows")
        ),
    ]
    return reduce(
        lambda acc, df: acc.join(df, "source", "left"),
        count_dfs,
        validate_headers(lines),
    ).fillna(0)


def describe_rejected_files(validation_results: DataFrame) -> str:
    """List the first files failing `validate_headers`, their missing columns and how many more failed; empty if none."""
    failed_df = validation_results.filter("not passed")
    reported_files = failed_df.orderBy("source").take(MAX_REPORTED_FILES)
    failed_count = (
        failed_df.count()
        if len(reported_files) == MAX_REPORTED_FILES
        else len(reported_files)
    )
    return format_file_errors(
        [
            f"{file.source} lacks the columns {file.missing_columns}"
            for file in reported_files
        ],
        failed_count,
    )


def require_key_headers(validation_results: DataFrame, report_path: str) -> None:
    """Raise GateError if any file failed `validate_headers`, pointing to the full results at `report_path`."""
    if error_summary := describe_rejected_files(validation_results):
        raise GateError(f"{error_summary}. All files are listed in {report_path}")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the data lines of each file with a valid header, casting fields by column name.

    Undeclared columns from any of those files are appended as strings, sorted by header name.
    `reject_reason` holds the first failed check, or null for a valid line.
    """
    headers = _extract_headers(lines).filter(
        F.size(_missing_key_columns(F.col("names"))) == 0
    )
    declared_headers = [name.upper() for name in SOURCE_COLUMNS]
    # Safe to collect: each name becomes a column, so the result is bounded by the schema width.
    undeclared_headers = sorted(
        {name for (name,) in headers.select(F.explode("names")).distinct().collect()}
        - set(declared_headers)
    )
    positions = F.transform(
        F.lit(declared_headers + undeclared_headers),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layouts = Lookup(
        headers.select(
            "source",
            "header",
            F.size("names").alias("width"),
            positions.alias("positions"),
        )
    )
    raw_df = _with_fields(lines, layouts).withColumn(
        "texts",
        F.transform(
            "positions", lambda position: F.nullif(F.get("fields", position), F.lit(""))
        ),
    )
    extra_columns = [header_to_column(header) for header in undeclared_headers]
    raw_values = {
        name: F.get("texts", index)
        for index, name in enumerate(SOURCE_COLUMNS + extra_columns)
    }
    typed_df = raw_df.withColumns(
        {name: raw_values[name].try_cast(dtype) for name, dtype in SOURCE_TYPES.items()}
    )
    numeric_columns = [
        name for name, dtype in SOURCE_TYPES.items() if dtype != "string"
    ]
    cast_failures = [
        F.isnull(name) & raw_values[name].isNotNull() for name in numeric_columns
    ]
    reject_reason = (
        F.when(F.expr("line_text = ''"), "EMPTY_LINE")
        .when(F.expr("line_text = header"), "REPEATED_HEADER")
        .when(F.expr("fields is null or size(fields) != width"), "BAD_SHAPE")
        .when(
            reduce(or_, cast_failures)
            | ~csv_text.has_only_signs_and_digits(
                *[raw_values[name] for name in numeric_columns]
            ),
            "BAD_NUMBER",
        )
    )
    data_columns = [
        *SOURCE_COLUMNS,
        *[raw_values[name].alias(name) for name in extra_columns],
    ]
    return typed_df.select(
        "source",
        "line_no",
        "line_text",
        *data_columns,
        reject_reason.alias("reject_reason"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag drift from the declared type."""
    headers = Lookup(_extract_headers(lines).filter("names is not null"))
    well_formed_fields = F.when(
        F.expr("line_text != header and size(fields) = size(names)"), F.col("fields")
    )
    column_stats = (
        _with_fields(lines, headers)
        .select("source", F.posexplode(well_formed_fields).alias("position", "field"))
        .filter("field != ''")
        .groupBy("source", "position")
        .agg(
            F.count("*").alias("value_count"),
            F.max(csv_text.type_width(F.col("field"))).alias("width"),
        )
    )
    declared_types = F.map_from_arrays(
        F.lit([name.upper() for name in SOURCE_TYPES]), F.lit([*SOURCE_TYPES.values()])
    )
    return (
        headers.table.select(
            "source", F.posexplode("names").alias("position", "column_name")
        )
        .join(column_stats, ["source", "position"], "left")
        .select(
            "source",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
            F.coalesce(
                F.get(F.lit(csv_text.TYPES_BY_WIDTH), "width"), F.lit("string")
            ).alias("inferred_type"),
            F.try_element_at(declared_types, "column_name").alias("declared_type"),
        )
        .withColumn("drifted", F.expr("inferred_type is distinct from declared_type"))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as `header` and its fields as `names`, which is null if the quoting is malformed."""
    return lines.filter("line_no = 1 and line_text != ''").select(
        "source",
        F.col("line_text").alias("header"),
        csv_text.parse_fields(F.col("line_text")).alias("names"),
    )


def _missing_key_columns(header_names: Column) -> Column:
    return F.array_except(F.lit(REQUIRED_HEADERS), header_names)


def _with_fields(lines: DataFrame, headers: Lookup) -> DataFrame:
    records = headers.join(lines.filter("line_no > 1"), ["source"])
    return records.withColumn("fields", csv_text.parse_fields(F.col("line_text")))
