"""Path-based Parquet tables."""

import hashlib
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundtime.session import run_concurrently, unless_configured
from groundtime.sources import files

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Table:
    """A table that is always overwritten in full."""

    spark: SparkSession
    path: str
    # Fallback schema, used when no batch has been written.
    schema: str | None = None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the whole table. Passing `schema` avoids a schema inference job."""
        files.require_paths(self.spark, [self.path])
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self.path, mode="overwrite"
        )
        return observation.get["rows"]

    def replace_with_draft(self, staging_dir: files.OwnFolder, name: str) -> None:
        """Replace this table with table `name` in `staging_dir`. Uses a rename, so readers never see a partial write."""
        if files.exists(self.spark, self.path):
            _truncate_folders(self.spark, [self.path])
        staging_dir.publish(name, self.path)

    def batch(self, name: str) -> "Table":
        """Return a batch partition as a table that can be overwritten independently of other batches."""
        return Table(self.spark, f"{self.path}/batch={name}")

    def has_batches(self) -> bool:
        return bool(self._batch_folders())

    def read_batches(self) -> DataFrame:
        """Read all batches, merging their schemas."""
        paths = self._batch_folders()
        return (
            self.spark.read if paths else self.spark.read.schema(self.schema)
        ).parquet(*paths, mergeSchema=True)

    def clear_batches(self, prefix: str) -> None:
        """Truncate the batches whose names start with `prefix`."""
        _truncate_folders(self.spark, self._batch_folders(prefix))

    def _batch_folders(self, prefix: str = "") -> list[str]:
        names = [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith(f"batch={prefix}")
        ]
        return [
            f"{self.path}/{name}"
            for name in names
            if files.has_data_files(self.spark, f"{self.path}/{name}")
        ]


@dataclass
class DatedTable:
    """A date-partitioned table whose partitions can be read and overwritten independently.

    With `holds_records` it stores flight records, preserves columns beyond the declared `schema`,
    and writes without a shuffle: each task writes one file per date in its data. Otherwise it is a
    summary table with a few rows per date, compacted into one file per partition. Columns prefixed
    with `_` are internal metadata of the job that wrote them and are only returned on request.
    """

    spark: SparkSession
    path: str
    date_column: str
    schema: str
    holds_records: bool = False
    _written_schema: StructType | None = field(default=None, init=False, repr=False)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def dates(self) -> list[date]:
        """Return the sorted partition dates, excluding leading and trailing empty partitions. No data is read."""
        dates = self._folder_dates()
        for end in (0, -1):
            while dates and not self.has_rows_on(dates[end]):
                dates.pop(end)
        return dates

    def read(self, notes: bool = False) -> DataFrame:
        """Read the whole table, which is empty if never written. Set `notes` to include internal metadata columns."""
        return self._scan([self.path] if self.dates() else [], notes)

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for `dates` without listing the files of other partitions."""
        paths = self._folders(dates)
        return (
            self._scan(paths)
            if paths
            else self._scan(self._folders(self.dates()[:1])).limit(0)
        )

    def has_rows_on(self, day: date) -> bool:
        return files.has_data_files(self.spark, self._folder(day))

    def edition(self, dates: Iterable[date]) -> str:
        """Return a fingerprint of these partitions' file names, which changes on any rewrite. No data is read."""
        paths = [
            f"{day}/{name}"
            for day in dates
            for name in files.list_child_names(self.spark, self._folder(day))
        ]
        return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()

    def replace(self, df: DataFrame, dates: Collection[date] = ()) -> int:
        """Overwrite the whole table with `df` and return the row count. Each of `dates` gets a partition, even if empty."""
        row_count, written_dates = self._write(df, "static", self._cores())
        self._written_schema = df.schema
        for day in set(dates) - written_dates:
            files.touch(self.spark, f"{self._folder(day)}/_EMPTY_{uuid.uuid4().hex}")
        return row_count

    def replace_dates(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `dates`."""
        self._note_columns(df.schema)
        _, written_dates = self._write(
            df, "dynamic", min(len(dates), self._cores()) or self._cores()
        )
        self.clear_dates(set(dates) - written_dates)

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df` to their date partitions."""
        self._note_columns(df.schema)
        df.write.parquet(self.path, mode="append", partitionBy=self.date_column)

    def clear(self) -> None:
        """Truncate the whole table."""
        _truncate_folders(self.spark, [self.path])
        self._written_schema = StructType()

    def clear_dates(self, dates: Collection[date]) -> None:
        """Truncate the partitions for `dates`."""
        _truncate_folders(self.spark, self._folders(dates))

    def make_room_for(self, other: "DatedTable") -> None:
        """Truncate every partition that also exists in `other`."""
        self.clear_dates(other._folder_dates())

    def adopt(self, other: "DatedTable") -> None:
        """Move all files from `other` into this table without rewriting them. Safe to retry if interrupted."""
        self._note_columns(other._written_schema)
        for day in other._folder_dates():
            files.move_into(self.spark, other._folder(day), self._folder(day))

    def knowing(self, schema: StructType) -> "DatedTable":
        """Cache the schema of files just written to this table, so reads skip schema inference, and return self."""
        self._written_schema = schema
        return self

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _folder_dates(self) -> list[date]:
        prefix = f"{self.date_column}="
        names = files.list_child_names(self.spark, self.path)
        return sorted(
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def _folders(self, dates: Iterable[date]) -> list[str]:
        return [
            self._folder(day) for day in sorted(set(dates)) if self.has_rows_on(day)
        ]

    def _note_columns(self, new_schema: StructType | None) -> None:
        """Merge `new_schema` into the cached schema, which is valid only if this instance wrote every file."""
        cached_schema = self._written_schema if self.exists() else StructType()
        if cached_schema is None or new_schema is None:
            self._written_schema = None
        else:
            self._written_schema = StructType(
                [
                    *cached_schema,
                    *(
                        field
                        for field in new_schema
                        if field.name not in cached_schema.names
                    ),
                ]
            )

    def _scan(self, paths: list[str], notes: bool = False) -> DataFrame:
        # Flight records may have undeclared columns, so infer the schema from the files unless it was cached on write.
        schema = self._written_schema if self.holds_records else self.schema
        reader = (
            self.spark.read.options(basePath=self.path, mergeSchema=True)
            if paths
            else self.spark.read
        )
        if schema or not paths:
            reader = reader.schema(schema or self.schema)
        # By default, partition discovery runs one task per directory.
        with unless_configured(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            self._cores(),
        ):
            df = reader.parquet(*paths)
        internal_columns = [
            name for name in df.columns if name.startswith("_") and not notes
        ]
        return df.drop(*internal_columns) if internal_columns else df

    def _write(
        self, df: DataFrame, overwrite_mode: str, summary_tasks: int
    ) -> tuple[int, set[date]]:
        if not self.holds_records:
            df = (
                df.repartition(summary_tasks, self.date_column)
                if summary_tasks > 1
                else df.coalesce(1)
            )
        observation = Observation()
        # Observe epoch days: dates would be converted via the hybrid calendar, which skips ten days of October 1582.
        epoch_days = F.collect_set(F.unix_date(self.date_column)).alias("days")
        (
            df.observe(observation, F.count("*").alias("rows"), epoch_days)
            .write.option("partitionOverwriteMode", overwrite_mode)
            .parquet(self.path, mode="overwrite", partitionBy=self.date_column)
        )
        metrics = observation.get
        return metrics["rows"], {
            date(1970, 1, 1) + timedelta(days=epoch_day)
            for epoch_day in metrics["days"]
        }

    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism


def _truncate_folders(spark: SparkSession, paths: list[str]) -> None:
    """Truncate each directory by overwriting it with an empty partitioned write, which leaves no data files."""
    options = {"partitionOverwriteMode": "static", **_NO_SUCCESS_FILE}

    def truncate(path: str) -> None:
        empty_df = spark.sql("select 0 as value, 0 as part where false")
        empty_df.write.options(**options).parquet(
            path, mode="overwrite", partitionBy="part"
        )

    run_concurrently(spark, *[partial(truncate, path) for path in paths])
