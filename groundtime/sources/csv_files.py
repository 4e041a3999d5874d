"""Read CSV files as raw lines, and write RFC 4180 files with a header without altering values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.sources import files

# By default Spark uses backslash as the escape character and trims whitespace on write.
RFC_4180 = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a file or directory as lines with file metadata and positions. Defaults to any standard line ending."""
    return with_positions(with_file_metadata(spark.read.text(path, lineSep=line_end)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source as `line_text`, with its `source` file and `block` offset."""
    return text_df.selectExpr(
        "_metadata.file_path as source",
        "_metadata.file_block_start as block",
        "value as line_text",
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a `position` that is consecutive within each block. Requires unshuffled `with_file_metadata` output."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def write_sorted_file(df: DataFrame, sort_columns: Sequence[str], target: str) -> None:
    """Write a summary to the single sorted CSV file `target` with an uppercase header, overwriting any existing file.

    A single task writes the file, so use this only for tables that do not grow with the number of flights.
    """
    spark = df.sparkSession
    sorted_df = (
        df.repartition(1)
        .sortWithinPartitions(*sort_columns)
        .toDF(*[name.upper() for name in df.columns])
    )
    with files.OwnFolder(
        spark, target.rpartition("/")[0] or ".", "export"
    ) as staging_dir:
        sorted_df.write.options(**RFC_4180).csv(
            staging_dir.path, mode="append", compression="none"
        )
        (part_file,) = [
            name
            for name in files.list_child_names(spark, staging_dir.path)
            if name.startswith("part-")
        ]
        staging_dir.publish(part_file, target)


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a file written by `write_sorted_file` as a 1-based `line_no` and `line_text`."""
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\n]++|"[^"]*+")*+)\n'), 1)
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(records).alias("position", "line_text"))
        .select((F.col("position") + 1).cast("bigint").alias("line_no"), "line_text")
    )
