"""All-or-nothing ingestion of a delivery of CSV files with headers.

Spark's CSV reader repairs malformed quoting. In multiline mode it also reads each file in a single
task and lets an unclosed quote consume the following lines. The files are therefore read as
splittable text. A single pass over all lines validates the headers, quoting and data types,
and only a valid delivery is returned for writing.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.functions import csv_text
from groundtime.functions.clock import current_load_timestamp
from groundtime.operators.gates import GateError, raise_on_file_errors, require_columns
from groundtime.operators.skew import Lookup
from groundtime.schema import header_to_column
from groundtime.sources.csv_files import read_raw_lines
from groundtime.sources.scratch import stage

# Without a limit, two stray quotes far apart would pull everything between them into one task.
_MAX_RECORD_BYTES = 64 * 1024 * 1024


def read_delivery(
    spark: SparkSession,
    path: str,
    dataset_name: str,
    required_columns: Sequence[str] = (),
    declared: Mapping[str, str] | None = None,
    infer_types: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, lowercasing column names and adding `ingested_at` and `source`.

    Each column is cast to the type `declared` for its lowercase name, defaulting to string. With `infer_types`,
    undeclared columns and columns that fail their cast get the narrowest type that fits all their values.
    Quoted fields may contain line breaks only if `multiline` is set.

    Raises GateError, listing the files, if a header lacks any of `required_columns` or differs from
    the others, a quote is unclosed, or a record does not match its header or column types.
    """
    header = _read_first_line(spark, path)
    columns = [
        name.lower()
        for name in _validate_header(header, required_columns, dataset_name, path)
    ]
    if declared:
        columns = [
            name if name in declared else header_to_column(name.upper())
            for name in columns
        ]
    column_types = {
        name: dtype for name, dtype in (declared or {}).items() if name in columns
    }

    lines = read_raw_lines(spark, path, line_end="\n" if multiline else None)
    records = _with_fields(lines)
    file_stats = _inspect_files(records, header, columns, column_types, infer_types)
    if multiline and any(file.open_quotes for file in file_stats):
        raise_on_file_errors(
            [
                f"{file.source} has a quote that never closes"
                for file in file_stats
                if file.open_quotes % 2
            ]
        )
        records = _with_fields(_join_multiline_records(lines))
        file_stats = _inspect_files(records, header, columns, column_types, infer_types)

    for file in file_stats:
        if not file.same_header:
            _validate_header(
                _read_first_line(spark, unquote(file.source)),
                required_columns,
                dataset_name,
                file.source,
            )
            raise GateError(
                f"{file.source} has another header than the other files in {path}"
            )
    raise_on_file_errors(
        [
            f"{file.source} has a line on which a quote stays open"
            for file in file_stats
            if file.open_quotes
        ]
    )
    invalid_files = [
        file
        for file in file_stats
        if file.malformed or (file.misfits and not infer_types)
    ]
    raise_on_file_errors(
        [
            f"{file.source} has a record that does not fit its header or its types"
            for file in invalid_files
        ]
    )

    if mismatched_columns := {name for file in file_stats for name in file.misfits}:
        column_types = {
            name: dtype
            for name, dtype in column_types.items()
            if name not in mismatched_columns
        }
        file_stats = _inspect_files(records, header, columns, column_types, infer_types)
    inferred_types = [
        csv_text.narrowest_type(file.fitting[i] for file in file_stats)
        for i in range(len(columns))
    ]
    return records.filter(F.col("line_text") != header).select(
        *[
            _typed_field(i, column_types.get(name, inferred_types[i])).alias(name)
            for i, name in enumerate(columns)
        ],
        current_load_timestamp().alias("ingested_at"),
        "source",
    )


def _read_first_line(spark: SparkSession, path: str) -> str:
    first_row = (
        read_raw_lines(spark, path).filter("block = 0 and line_text != ''").first()
    )
    return first_row.line_text if first_row else ""


def _validate_header(
    header: str, required_columns: Sequence[str], dataset_name: str, path: str
) -> list[str]:
    columns = csv_text.parse_header(header)
    require_columns(columns, required_columns, f"{path}: {dataset_name}")
    if not columns or len({name.lower() for name in columns}) < len(columns):
        raise GateError(f"{path} has no header, or one that names a column twice")
    return columns


def _with_fields(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines into `fields`. A trailing carriage return is unquoted, so it is trimmed as a line ending."""
    records = lines.withColumn(
        "line_text", F.expr(r"trim(trailing '\r' from line_text)")
    ).filter("line_text != ''")
    return records.withColumn("fields", csv_text.parse_fields(F.col("line_text")))


def _typed_field(index: int, dtype: str) -> Column:
    return F.expr(f"cast(nullif(fields[{index}], '') as {dtype})")


def _inspect_files(
    records: DataFrame,
    header: str,
    columns: list[str],
    column_types: Mapping[str, str],
    infer_types: bool,
) -> list[Row]:
    """Return one row per file with its validation results and, in `fitting`, a type bitmask per inferred column."""
    is_header = F.col("line_text") == header
    parse_failed = F.col("fields").isNull()
    infer_flags = F.lit([infer_types and name not in column_types for name in columns])
    type_masks = F.zip_with(
        "fields",
        infer_flags,
        lambda text, infer: F.when(infer, csv_text.compatible_type_mask(text)),
    )
    typed_columns = {
        i: name
        for i, name in enumerate(columns)
        if column_types.get(name, "string") != "string"
    }
    mismatch_exprs = [
        f"if(bool_or(get(values, {i}) != '' and try_cast(get(values, {i}) as {column_types[name]}) is null), '{name}', null)"
        for i, name in typed_columns.items()
    ]
    line_checks = records.select(
        "source",
        F.when(F.col("block") == 0, F.col("position")).alias("in_first_block"),
        is_header.alias("is_header"),
        (parse_failed & csv_text.has_unclosed_quote(F.col("line_text"))).alias(
            "open_quote"
        ),
        (parse_failed | (F.array_size("fields") != len(columns))).alias("ragged"),
        F.when(~is_header, F.col("fields")).alias("values"),
        F.when(
            ~is_header & F.lit(infer_types and len(column_types) < len(columns)),
            type_masks,
        ).alias("fitting"),
    )
    file_stats = line_checks.groupBy("source").agg(
        F.expr(
            "min(in_first_block) <=> min(in_first_block) filter (where is_header) as same_header"
        ),
        F.expr("count_if(open_quote) as open_quotes"),
        F.expr("bool_or(ragged) or count_if(is_header) > 1 as malformed"),
        F.expr(f"array_compact(array({', '.join(mismatch_exprs)})) as misfits"),
        F.expr(
            f"array({', '.join(f'bit_and(fitting[{i}])' for i in range(len(columns)))}) as fitting"
        ),
    )
    return sorted(file_stats.collect())


def _join_multiline_records(raw_lines: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines, leaving other lines unchanged.

    A multiline record runs from one line with an odd number of quotes to the next. A running count of
    those lines within each block, offset by the count in preceding blocks, gives each line's record ID.
    """
    lines = stage(
        raw_lines.withColumn(
            "odd", csv_text.has_unclosed_quote(F.col("line_text")).cast("int")
        )
    )
    block_counts = lines.groupBy("source", "block").agg(F.sum("odd").alias("in_block"))
    block_offset = F.sum("in_block").over(
        Window.partitionBy("source").orderBy("block")
    ) - F.col("in_block")
    with_offsets = Lookup(block_counts.withColumn("earlier", block_offset)).join(
        lines, ["source", "block"]
    )

    has_no_multiline = F.expr("in_block = 0 and earlier % 2 = 0")
    running_count = F.col("earlier") + F.sum("odd").over(
        Window.partitionBy("source", "block").orderBy("position")
    )
    record_id = F.when(
        (F.col("odd") == 1) | (running_count % 2 == 1), F.ceil(running_count / 2)
    )
    with_record_ids = stage(
        with_offsets.filter(~has_no_multiline).withColumn("record", record_id)
    )
    multiline_groups = with_record_ids.filter("record is not null").groupBy(
        "source", "record"
    )

    oversized = multiline_groups.agg(
        F.sum(F.octet_length("line_text")).alias("size")
    ).filter(f"size > {_MAX_RECORD_BYTES}")
    raise_on_file_errors(
        [
            f"{source} has a quote that stays open too long"
            for source, *_ in oversized.collect()
        ]
    )
    multiline_df = multiline_groups.agg(
        F.sort_array(F.collect_list(F.struct("block", "position", "line_text"))).alias(
            "lines"
        )
    )
    single_line_df = with_offsets.filter(has_no_multiline).unionByName(
        with_record_ids.filter("record is null").drop("record")
    )
    return single_line_df.select(raw_lines.columns).unionByName(
        multiline_df.selectExpr(
            "source",
            "lines[0].block as block",
            "lines[0].position as position",
            r"array_join(lines.line_text, '\n') as line_text",
        )
    )
