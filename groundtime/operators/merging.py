"""Upsert corrections into mastered flights. Feed rows replace whole stored rows or are inserted; nothing is deleted."""

from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.values import sum_columns
from groundtime.operators.gates import require_columns
from groundtime.operators.mastering import (
    master,
    mastering_order,
    tie_breaker_columns,
    usable,
    with_clock_minutes,
    with_key_columns,
)
from groundtime.operators.skew import first_per_key, first_per_key_in_groups
from groundtime.schema import (
    BUSINESS_KEY,
    FLIGHT_KEY,
    PREPARED_COLUMNS,
    payload_columns,
)


class MergeRule(Enum):
    """SQL condition under which an `incoming` row replaces the `stored` row with the same key.

    Historical rows have a null `run_date`. `{lower}` is a placeholder for the condition that the
    incoming row sorts first on the mastering tie-breaker columns.
    """

    # The feed is the source of corrections, so its row wins even if it was ingested earlier.
    FEED_WINS = "true"
    # A run overwrites history and earlier runs, so replaying an old run cannot revert newer data.
    LATEST_RUN_WINS = "stored.run_date is null or incoming.run_date >= stored.run_date"
    # The feed overwrites history, and feed rows are ranked as in mastering, regardless of arrival order.
    BEST_FEED_ROW_WINS = """
        stored.run_date is null
        or incoming.ingested_at > stored.ingested_at
        or incoming.ingested_at = stored.ingested_at and {lower}
    """
    # The same rule for rows from late-arriving files, which have a `line_no` and are treated as equally recent.
    BEST_FILE_ROW_WINS = "stored.line_no is null or {lower}"


def merge(
    stored: DataFrame, feed: DataFrame, rule: MergeRule = MergeRule.FEED_WINS
) -> DataFrame:
    """Merge the usable rows of the raw `feed` into `stored` and add an `outcome` column.

    The outcome is 'inserted' for a new key, 'omitted' for a key missing from the feed, and otherwise
    'changed' or 'unchanged', depending on whether a payload value changed. Keys are unique on both
    sides, so the join cannot be skewed, and it reuses the shuffle from mastering the feed. A non-key
    column present on only one side is filled with nulls on the other.
    """
    require_columns(feed.columns, BUSINESS_KEY, "The feed")
    incoming = master(usable(feed))
    known_columns = {*stored.columns, "run_date"}
    new_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in feed.dtypes
        if name not in known_columns
    }
    widened = stored.withColumns(new_columns) if new_columns else stored

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        present = set(df.columns)
        values = [
            f"cast({f'`{name}`' if name in present else 'null'} as {dtype}) as `{name}`"
            for name, dtype in value_dtypes
        ]
        return df.selectExpr(*FLIGHT_KEY, f"struct({', '.join(values)}) as {side}")

    def build_comparison(columns: list[str], operator: str) -> str:
        """Build SQL comparing both sides as structs: field by field, with nulls equal and sorting first."""
        sides = (
            ", ".join(f"{side}.`{name}`" for name in columns)
            for side in ("incoming", "stored")
        )
        return f" {operator} ".join(f"struct({fields})" for fields in sides)

    value_dtypes = [
        (name, dtype) for name, dtype in widened.dtypes if name not in FLIGHT_KEY
    ]
    rule_condition = rule.value.format(
        lower=build_comparison(tie_breaker_columns(widened), "<")
    )
    use_incoming = f"incoming is not null and (stored is null or {rule_condition})"
    outcome = f"""
        case when stored is null then 'inserted'
             when incoming is null then 'omitted'
             when {use_incoming} and {build_comparison(payload_columns(widened), "!=")} then 'changed'
             else 'unchanged' end
    """
    return (
        pack_values(stored, "stored")
        .join(pack_values(incoming, "incoming"), FLIGHT_KEY, "full")
        .selectExpr(
            *FLIGHT_KEY,
            f"if({use_incoming}, incoming, stored) as kept",
            f"{outcome} as outcome",
        )
        .selectExpr(
            *[
                name if name in FLIGHT_KEY else f"kept.`{name}`"
                for name in widened.columns
            ],
            "outcome",
        )
    )


def get_rollback_records(
    stored: DataFrame, run_date: date, prior_records: DataFrame
) -> DataFrame:
    """Return the latest prior record for each key that the given run wrote to `stored`.

    `prior_records` are raw records, ranked by highest `_layer` and then by latest `run_date`.
    Keys without a prior record are omitted.
    """
    run_keys = stored.filter(F.col("run_date") == run_date).select(FLIGHT_KEY)
    order = [F.desc("_layer"), F.desc("run_date"), *mastering_order(prior_records)]
    latest = first_per_key(with_key_columns(prior_records), FLIGHT_KEY, order).drop(
        "_layer"
    )
    return with_clock_minutes(latest.join(run_keys, FLIGHT_KEY, "left_semi"))


def upsert(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The mastered `history` after merging the whole feed as one batch. Merging it again changes nothing.

    Feed rows simply rank above the history's. So the history may be mastered or as delivered, and
    mastering both sides and merging them take one shuffle together.
    """
    require_columns(feed.columns, BUSINESS_KEY, "The feed")
    raw_history = history.drop(*PREPARED_COLUMNS).withColumn("_from_feed", F.lit(False))
    corrections = (
        usable(feed)
        .drop(*{"run_date"}.difference(history.columns))
        .withColumn("_from_feed", F.lit(True))
    )
    records = with_key_columns(
        raw_history.unionByName(corrections, allowMissingColumns=True)
    )
    order = [F.desc("_from_feed"), *mastering_order(records)]
    deduplicated = first_per_key_in_groups(
        records, FLIGHT_KEY, order, ["tail_number"]
    ).united()
    return with_clock_minutes(deduplicated.drop("_from_feed"))


def count_merge_outcomes(merged: DataFrame) -> DataFrame:
    """Count `merge` outcomes and remaining duplicate keys per flight date."""
    conditions = {
        "rows_before": "outcome != 'inserted'",
        "replaced_rows": "outcome in ('changed', 'unchanged')",
        "changed_rows": "outcome = 'changed'",
        "inserted_rows": "outcome = 'inserted'",
    }
    return (
        merged.groupBy(*FLIGHT_KEY)
        .agg(
            *[
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in conditions.items()
            ]
        )
        .groupBy("flight_date")
        .agg(
            *sum_columns(*conditions),
            F.expr("count_if(rows_before + inserted_rows > 1) as repeated_keys"),
        )
    )
