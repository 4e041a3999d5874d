"""Merge multiple feed runs in a single pass, with the same results as merging them sequentially.

Runs overlap on most of their dates, so merging each separately would rewrite those dates repeatedly.
Instead, each flight is written once and carries a compact change history in `_steps`: its stored row
and its record in each run. Per-run merge metrics and published totals are derived from that history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.values import sum_columns
from groundtime.operators.availability import aircraft_days
from groundtime.operators.calendar import DateRange
from groundtime.operators.mastering import mastering_order, prepare_records, usable
from groundtime.operators.skew import first_per_key_in_groups
from groundtime.schema import FLIGHT_KEY, payload_columns

# 1-based position of the stored row in `_steps`, or 0 if absent. Runs before it have no effect.
_STORED_STEP_POSITION = "array_position(_steps.stored, true)"


def merge_runs(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert all feed runs into `stored_df` and add `_steps`. Each run overrides historical data and earlier runs."""
    incoming_df = prepare_records(usable(feed_df))
    required_casts = {
        name: dtype
        for name, dtype in set(stored_df.dtypes) - set(incoming_df.dtypes)
        if name in incoming_df.columns
    }
    incoming_df = incoming_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in required_casts.items()}
    )
    # Unique IDs exempt stored rows from deduplication, so a key stored twice remains visible in `_steps`.
    records = stored_df.withColumn(
        "_stored", F.monotonically_increasing_id()
    ).unionByName(incoming_df, True)

    step_window = Window.partitionBy(*FLIGHT_KEY).orderBy("run_date", F.desc("_stored"))
    all_steps_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    payload = F.struct(*payload_columns(records))

    def get_latest_with_steps(df: DataFrame) -> DataFrame:
        helper_columns = {
            "_differs": payload != F.lag(payload).over(step_window),
            "_next": F.lead(F.lit(1)).over(step_window),
        }
        steps = F.collect_list(
            _build_step(F.isnotnull("_stored"), F.col("_differs"))
        ).over(all_steps_window)
        return (
            df.withColumns(helper_columns)
            .withColumn("_steps", steps)
            .filter("_next is null")
            .drop(*helper_columns)
        )

    deduplicated = first_per_key_in_groups(
        records,
        [*FLIGHT_KEY, "run_date", "_stored"],
        mastering_order(records),
        FLIGHT_KEY,
    )
    return deduplicated.each(get_latest_with_steps).united().drop("_stored")


def find_duplicate_keys(merged_df: DataFrame) -> DataFrame:
    """Return keys that are duplicated in the output of `merge_runs` or in the previously stored rows."""
    copy_count = F.expr(
        "sum(greatest(array_size(filter(_steps, step -> step.stored)), 1)) as copies"
    )
    return merged_df.groupBy(*FLIGHT_KEY).agg(copy_count).filter("copies > 1")


def outcomes_per_run(merged_df: DataFrame) -> DataFrame:
    """Count pre-existing, replaced, changed and inserted rows per run and flight date."""
    is_insert = f"(step.stored or place = 0 and {_STORED_STEP_POSITION} = 0)"
    prior_runs_window = (
        Window.partitionBy("flight_date")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        merged_df.selectExpr(
            "flight_date", "_steps", "posexplode(_steps) as (place, step)"
        )
        .groupBy(
            F.expr("if(step.stored, null, step.run_date) as run_date"), "flight_date"
        )
        .agg(
            F.expr(f"count_if(not {is_insert}) as replaced_rows"),
            F.expr(
                f"count_if(step.differs and place >= {_STORED_STEP_POSITION}) as changed_rows"
            ),
            F.expr(f"count_if({is_insert}) as inserted_rows"),
        )
        .withColumn(
            "rows_before",
            F.coalesce(F.sum("inserted_rows").over(prior_runs_window), F.lit(0)),
        )
        .filter("run_date is not null")
    )


def availability_per_run(
    merged_df: DataFrame,
    adjacent_df: DataFrame,
    run_dates: Sequence[date],
    window_days: int,
) -> DataFrame:
    """Compute total availability as of each run, for each date the run covers.

    `adjacent_df` holds stored flights from adjacent dates, whose minutes can extend into the merged dates.
    """
    unchanged_df = adjacent_df.withColumn(
        "_steps", F.array(_build_step(F.lit(True), F.lit(False)))
    )
    run_date_literals = ", ".join(f"date '{run_date}'" for run_date in run_dates)
    snapshots = (
        merged_df.unionByName(unchanged_df, allowMissingColumns=True)
        .withColumn("run_date", F.expr(f"explode(array({run_date_literals}))"))
        .filter(F.datediff("run_date", "flight_date").between(0, window_days + 1))
        .withColumn(
            "_step",
            F.expr(
                "try_element_at(filter(_steps, s -> s.stored or s.run_date <= run_date), -1)"
            ),
        )
        .withColumns(
            {name: F.col("_step")[name] for name in ("departure_delay", "elapsed_time")}
        )
        # Include the run date in the aircraft key so that each run's snapshot is aggregated separately.
        .withColumn("tail_number", F.struct("tail_number", "run_date"))
    )
    daily_df = aircraft_days(snapshots, DateRange(date.min, date.max))
    return daily_df.groupBy("tail_number.run_date", "flight_date").agg(
        *sum_columns("availability")
    )


def _build_step(is_stored: Column, is_changed: Column) -> Column:
    return F.struct(
        "run_date",
        is_stored.alias("stored"),
        is_changed.alias("differs"),
        "departure_delay",
        "elapsed_time",
    )
