"""Check every exact query against its brute-force reference SQL."""

import re

import pytest

from groundtime import queries
from groundtime.operators import feed_history
from groundtime.queries import common, sql
from tests.support import assert_matches_sql, limits, get_executed_plan

QUERIES = queries.catalog()

# Together, these queries cover every operator with special handling for hot keys or large lookup tables.
SIZE_ROUTED_QUERIES = [
    "aircraft_day_availability",
    "availability_restatement",
    "common_clock_availability",
    "csv_schema_drift",
    "csv_typed_landing",
    "duplicate_keys",
    "feed_omitted_flights",
    "feed_rejects",
    "flight_identity_groups",
    "flight_version_history",
    "knock_on_delay_chains",
    "overlapping_flights",
    "peak_fleet_in_use",
    "scoped_upsert",
    "silver_rejects",
    "unknown_tail_matches",
]


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_messy_records(spark, messy_dir, name):
    result_df = QUERIES[name](spark, messy_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )
    assert assert_matches_sql(result_df, messy_dir, sql.get_statement(name)) > 0


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, sql.get_statement(name)
    )


@pytest.mark.parametrize("name", SIZE_ROUTED_QUERIES)
def test_matches_sql_with_large_table_and_skew_handling(spark, skewed_dir, name):
    with limits(spark, crowded_rows=40, part_rows=100, broadcast_bytes=0):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, skewed_dir), skewed_dir, sql.get_statement(name)
            )
            > 0
        )


def test_gold_snapshots_match_sql_with_large_table_and_skew_handling(spark, skewed_dir):
    """Treat all runs as accepted, since the daily job would reject every run of a feed this skewed."""
    all_runs_sql = sql.get_statement("availability_vintages").replace(
        *map(sql.expand, ["${accepted_run_rows}", "${run_rows}"])
    )
    with limits(spark, crowded_rows=40, part_rows=100, broadcast_bytes=0):
        snapshots_df = feed_history.build_gold_snapshots(
            *common.read_history_and_feed(spark, skewed_dir)
        )
        assert assert_matches_sql(snapshots_df, skewed_dir, all_runs_sql) > 0
