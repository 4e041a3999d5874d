"""All write operations on the Silver table.

Parquet has no transactions, and a merge overwrites the same date partitions it reads. New partitions
are therefore staged and validated first, and their files are then moved into place. Marker files track
the move, so a later job can complete it before doing anything else. A separate marker records the
completion and ID of the historical load, so that nothing is built on a partial load.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.operators import calendar, catching_up, merging
from groundtime.operators.gates import GateError
from groundtime.session import run_concurrently
from groundtime.sources import files
from groundtime.sources.lake import Lake
from groundtime.sources.tables import DatedTable


def overwrite_history(lake: Lake, flights: DataFrame) -> int:
    """Overwrite Silver with the mastered history, laid out as by `mastering.rank_records`, and return the row count."""
    with _full_load_context(lake):
        return lake.silver.replace(mark_as_history(flights))


def overwrite_from_staged(lake: Lake, staged_table: DatedTable) -> None:
    """Overwrite Silver with a staged table of mastered history."""
    with _full_load_context(lake):
        lake.silver.clear()
        lake.silver.adopt(staged_table)


def mark_as_history(flights: DataFrame) -> DataFrame:
    """Set `run_date` to null to mark the flights as not coming from a feed run."""
    return flights.withColumn("run_date", F.lit(None).cast("date"))


def ensure_load_complete(lake: Lake) -> None:
    """Raise FileNotFoundError unless the historical load has finished, and complete any interrupted merge."""
    if not files.exists(lake.spark, _loaded_marker(lake)):
        raise FileNotFoundError(
            f"No finished load of the history in {lake.silver.path}"
        )
    if _is_merge_interrupted(lake):
        publish(lake)


def get_load_id(lake: Lake) -> str:
    """Return the historical load's ID. It changes on every full reload, which discards all earlier merges."""
    ensure_load_complete(lake)
    return "".join(files.list_child_names(lake.spark, _loaded_marker(lake)))


def stage_merge(
    lake: Lake, feed: DataFrame, dates: Sequence[date], rule: merging.MergeRule
) -> DataFrame:
    """Stage the merged partitions for the feed's `dates`, and return one row of outcome counts per date.

    Raises GateError if the merge would produce duplicate keys. The key includes the date and no
    other partition changes, so validating the staged rows ensures it stays unique across all of Silver.
    """
    ensure_load_complete(lake)
    stage_dates(
        lake,
        merging.merge(lake.silver.read_dates(dates), feed, rule).withColumnRenamed(
            "outcome", "_outcome"
        ),
    )
    staged_df = lake.pending_merge.read(notes=True).withColumnRenamed(
        "_outcome", "outcome"
    )
    counts_by_date = merging.count_merge_outcomes(staged_df).toArrow()
    _require_unique(sum(counts_by_date["repeated_keys"].to_pylist()))
    return lake.spark.createDataFrame(counts_by_date.drop_columns("repeated_keys"))


def stage_runs(
    lake: Lake, runs: Sequence[date], dates: Sequence[date], window_days: int
) -> DataFrame:
    """Stage several landed runs at once, like `stage_merge`. Return each run's counts and resulting `availability`."""
    spark = lake.spark
    ensure_load_complete(lake)
    stage_dates(
        lake,
        catching_up.merge_runs(
            lake.silver.read_dates(dates), lake.feed.read_dates(runs)
        ),
    )
    staged_df = lake.pending_merge.read(notes=True)
    adjacent_df = lake.silver.read_dates(
        calendar.with_adjacent_dates(dates).difference(dates)
    )
    duplicate_key_count, counts, totals = run_concurrently(
        spark,
        lambda: catching_up.find_duplicate_keys(staged_df).count(),
        lambda: catching_up.outcomes_per_run(staged_df).toArrow(),
        lambda: catching_up.availability_per_run(
            staged_df, adjacent_df, runs, window_days
        ).toArrow(),
    )
    _require_unique(duplicate_key_count)
    return spark.createDataFrame(
        counts.join(totals, ["run_date", "flight_date"])
    ).fillna({"availability": 0})


def stage_dates(lake: Lake, df: DataFrame, dates_to_clear: Sequence[date] = ()) -> None:
    """Stage `df` as the full contents of its date partitions. Any `dates_to_clear` not in `df` are staged as empty."""
    lake.pending_merge.replace(df.hint("rebalance", "flight_date"), dates_to_clear)


def publish(lake: Lake, change_id: str | None = None) -> None:
    """Replace Silver's partitions with the staged ones by moving their files rather than rewriting them.

    If a `change_id` is given, a restarted job can call `is_latest_change` to check whether it was published.
    """
    spark = lake.spark
    staged_table = lake.pending_merge
    if change_id:
        files.touch(spark, _merge_marker(lake, f"NAMED_{change_id}"))
    files.touch(spark, _merge_marker(lake, "PUBLISHING"))
    # Once the move has started, the partitions contain new rows and must not be cleared again on retry.
    if not files.exists(spark, _merge_marker(lake, "CLEARED")):
        lake.silver.make_room_for(staged_table)
        files.touch(spark, _merge_marker(lake, "CLEARED"))
    lake.silver.adopt(staged_table)
    files.touch(spark, _merge_marker(lake, "PUBLISHED"))


def is_latest_change(lake: Lake, change_id: str) -> bool:
    """Return whether the last staged change was published as `change_id`, first completing any interrupted publish."""
    ensure_load_complete(lake)
    return all(
        files.exists(lake.spark, _merge_marker(lake, step))
        for step in (f"NAMED_{change_id}", "PUBLISHED")
    )


def _require_unique(duplicate_key_count: int) -> None:
    if duplicate_key_count:
        raise GateError(
            f"The merge would leave {duplicate_key_count} repeated keys in Silver"
        )


@contextmanager
def _full_load_context(lake: Lake) -> Iterator[None]:
    """Wrap a full load. It removes all feed runs from Silver, so clear the ledger for the daily job to replay them."""
    for table in (lake.ledger, lake.outcomes):
        if table.exists():
            table.clear()
    yield
    if _is_merge_interrupted(lake):
        files.touch(lake.spark, _merge_marker(lake, "PUBLISHED"))
    files.touch(lake.spark, f"{_loaded_marker(lake)}/{uuid.uuid4().hex}")


def _is_merge_interrupted(lake: Lake) -> bool:
    started, finished = (
        files.exists(lake.spark, _merge_marker(lake, step))
        for step in ("PUBLISHING", "PUBLISHED")
    )
    return started and not finished


def _loaded_marker(lake: Lake) -> str:
    return f"{lake.silver.path}/_LOADED"


def _merge_marker(lake: Lake, step: str) -> str:
    return f"{lake.pending_merge.path}/_{step}"
