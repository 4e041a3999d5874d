"""Data quality gates that fail a job before it writes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.values import blank_conditions, sum_where, total
from groundtime.schema import BUSINESS_KEY, FLIGHT_KEY

# Maximum number of invalid files listed in an error message. The rest are reported as a count.
MAX_REPORTED_FILES = 20


class GateError(ValueError):
    """Raised when data fails validation and must not be written."""


def require_columns(
    columns: Collection[str], required: Sequence[str], dataset_name: str
) -> None:
    """Raise GateError listing any missing required columns. Names must match exactly."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise GateError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def format_file_errors(errors: Sequence[str], file_count: int) -> str:
    """Join the `errors` of `file_count` invalid files into one message, truncated to `MAX_REPORTED_FILES` entries."""
    suffix = (
        [f"and {file_count - MAX_REPORTED_FILES} more of {file_count} files"]
        if file_count > MAX_REPORTED_FILES
        else []
    )
    return "; ".join([*errors[:MAX_REPORTED_FILES], *suffix])


def raise_on_file_errors(errors: Sequence[str]) -> None:
    """Raise GateError if there are any errors. Each error message identifies its file."""
    if errors:
        raise GateError(format_file_errors(errors, len(errors)))


def build_key_report(flights: DataFrame) -> DataFrame:
    """Report business key completeness and uniqueness for prepared flights, with one row per check.

    `failures` counts rows, except for 'repeated_keys', where it counts keys.
    """
    report = (
        _count_key_failures(flights)
        .drop("row_count")
        .unpivot([], None, "check_name", "failures")
    )
    return report.withColumn("passed", F.col("failures") == 0)


def require_complete_key(records: DataFrame) -> None:
    """Raise GateError if any prepared record has an incomplete key or invalid date. No records are shuffled."""
    blank_checks = blank_conditions(records, [*BUSINESS_KEY, "flight_date"])
    counts = records.agg(
        *[
            F.count_if(is_blank).alias(f"blank_{name}")
            for name, is_blank in blank_checks.items()
        ]
    )
    _raise_on_key_failures(counts.first().asDict())


def require_valid_key(flights: DataFrame) -> int:
    """Raise GateError unless every key is complete, is unique and has a valid date. Return the row count."""
    failures = _count_key_failures(flights).first().asDict()
    row_count = failures.pop("row_count")
    _raise_on_key_failures(failures)
    return row_count


def _count_key_failures(flights: DataFrame) -> DataFrame:
    key_counts = flights.groupBy(*dict.fromkeys(FLIGHT_KEY + BUSINESS_KEY)).agg(
        F.count("*").alias("row_count")
    )
    blank_checks = blank_conditions(flights, [*BUSINESS_KEY, "flight_date"])
    return key_counts.agg(
        *[
            sum_where(is_blank, "row_count").alias(f"blank_{name}")
            for name, is_blank in blank_checks.items()
        ],
        F.count_if(F.col("row_count") > 1).alias("repeated_keys"),
        total("row_count").alias("row_count"),
    )


def _raise_on_key_failures(failures: dict[str, int]) -> None:
    failed_checks = [f"{check} = {count}" for check, count in failures.items() if count]
    if failed_checks:
        raise GateError(
            f"The business key fails its checks: {', '.join(failed_checks)}"
        )
