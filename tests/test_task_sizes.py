"""Tests that partition count, not partition size, grows with the input. A low task_rows limit keeps the data small."""

import re

import pytest
from pyspark.sql import functions as F

from groundtime import queries
from groundtime.operators import feed_history, mastering, skew, timeline
from groundtime.operators.calendar import DateRange
from groundtime.queries import common, sql
from tests.support import (
    assert_matches_sql,
    make_df,
    january,
    limits,
    get_executed_plan,
    make_record,
    values,
    write_data_dir,
)

QUERIES = queries.catalog()
TASK_ROWS = 50
AIRCRAFT = 1000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with limits(spark, task_rows=TASK_ROWS):
        yield


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write two flights per aircraft: a duplicated daytime flight, and one the next night that the feed corrects."""
    flights = [
        make_record(day, at, delay=i % 90 + extra_delay, tail=f"N{i}")
        for i in range(AIRCRAFT)
        for day, at, extra_delay in [(3, 900, 0), (3, 900, 5), (4, 2300, 0)]
    ]
    feed = [
        make_record(4, 2300, tail=f"N{i}", run_date=january(5)) for i in range(AIRCRAFT)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("fleet"), flights=flights, flight_feed=feed
    )


def tasks_per_shuffle(df):
    """Return the minimum task count for each shuffle on tail_number, or 1 where AQE may coalesce partitions."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*tail_number.*, (\d+)\), (\w+)",
        get_executed_plan(df),
    )
    return [
        int(partitions) if origin == "REPARTITION_BY_NUM" else 1
        for partitions, origin in shuffles
    ]


def test_mastering_partitions_stay_within_twice_the_target_size(spark, fleet_dir):
    partition_sizes = values(
        common.mastered(spark, fleet_dir).groupBy(F.spark_partition_id()).count()
    )
    assert sum(size for _, size in partition_sizes) == 2 * AIRCRAFT
    assert max(size for _, size in partition_sizes) <= 2 * TASK_ROWS


def test_small_table_uses_single_partition(spark, fleet_dir):
    spark.conf.set("spark.groundtime.task_rows", 100 * AIRCRAFT)
    assert tasks_per_shuffle(common.mastered(spark, fleet_dir)) == [1]


@pytest.mark.parametrize(
    ("name", "records_per_aircraft"),
    [
        ("key_gate", [3]),
        # Three shuffles: the feed, the feed plus history for the same dates, and the remaining history.
        ("merge_key_check", [1, 2, 2]),
        ("night_maintenance_slots", [3]),
        ("peak_fleet_in_use", [3]),
    ],
)
def test_shuffle_partitions_scale_with_row_count(
    spark, fleet_dir, name, records_per_aircraft
):
    result_df = QUERIES[name](spark, fleet_dir)
    assert tasks_per_shuffle(result_df) == [
        records * AIRCRAFT // TASK_ROWS for records in records_per_aircraft
    ]
    assert assert_matches_sql(result_df, fleet_dir, sql.get_statement(name)) > 0


@pytest.mark.parametrize(
    "name",
    ["key_gate", "merge_key_check", "night_maintenance_slots", "peak_fleet_in_use"],
)
def test_results_match_sql_with_small_partitions_and_hot_keys(spark, skewed_dir, name):
    with limits(spark, crowded_rows=40):
        result_df = QUERIES[name](spark, skewed_dir)
    assert max(tasks_per_shuffle(result_df)) > 1
    assert assert_matches_sql(result_df, skewed_dir, sql.get_statement(name)) > 0


def test_version_history_partitions_scale_for_rows_with_and_without_feed_updates(
    spark, fleet_dir
):
    versions_df = feed_history.build_version_history(
        *common.read_history_and_feed(spark, fleet_dir)
    )
    assert tasks_per_shuffle(versions_df) == [2 * AIRCRAFT // TASK_ROWS] * 2


def test_night_slots_plan_has_no_sort_after_timeline_window(spark, fleet_dir):
    plan_after_window, _ = get_executed_plan(
        QUERIES["night_maintenance_slots"](spark, fleet_dir)
    ).split("Window ", 1)
    assert "Sort [" not in plan_after_window


@pytest.mark.parametrize(
    "large_groups", [1, 20], ids=["one", "more than there are partitions"]
)
def test_oversized_groups_are_isolated_even_below_hot_key_threshold(
    spark, large_groups
):
    oversized_rows = [
        (f"large {i:02}",)
        for i in range(large_groups)
        for _ in range(2 * TASK_ROWS + 1)
    ]
    other_rows = [("fits",)] * (2 * TASK_ROWS) + [
        (f"small {i}",) for i in range(2 * AIRCRAFT)
    ]
    df = make_df(spark, oversized_rows + other_rows, "key string")
    with limits(spark, crowded_rows=40):
        assert skew.detect_hot_keys(df, ["key"]) is None
        skew_split = skew.repartition_by_group(df, ["key"])
    assert skew_split.crowded is not None
    assert values(df.filter(skew_split.crowded)) == oversized_rows
    assert values(skew_split.united()) == values(df)


def test_placeholder_tail_with_small_row_share_is_repartitioned_and_counted_once_in_peak(
    spark, tmp_path
):
    flights = [
        make_record(day, tail=f"N{i}") for i in range(AIRCRAFT) for day in (3, 4)
    ]
    flights += [
        make_record(delay=i % 30, tail="TBD", flight_number=i)
        for i in range(4 * TASK_ROWS)
    ]
    with limits(spark, crowded_rows=40):
        peaks_df = QUERIES["peak_fleet_in_use"](
            spark, write_data_dir(tmp_path, flights=flights)
        )
    assert re.search(
        r"Exchange hashpartitioning\(.*flight_number", get_executed_plan(peaks_df)
    )
    assert re.search(
        r"Exchange hashpartitioning\(tail_number.*starts", get_executed_plan(peaks_df)
    )
    assert values(peaks_df) == [
        (january(3), "AA", AIRCRAFT + 1, 540),
        (january(4), "AA", AIRCRAFT, 540),
    ]


def test_peak_fleet_avoids_hash_aggregate_on_non_skewed_flights(spark, fleet_dir):
    assert "HashAggregate(keys=[tail_number" not in get_executed_plan(
        QUERIES["peak_fleet_in_use"](spark, fleet_dir)
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_flights_with_same_start_merge_into_one_busy_span(spark, crowded):
    times = [
        (900, 20),
        (900, 60),
        (900, 60),
        (900, 40),
        (930, 10),
        (930, 45),
        (2330, 60),
        (2350, 70),
    ]
    records = [
        make_record(at=at, elapsed=elapsed, flight_number=i)
        for i, (at, elapsed) in enumerate(times)
    ]
    spans_df = timeline.busy_spans(
        mastering.master(make_df(spark, records)),
        DateRange(january(3), january(4)),
        crowded,
    )
    assert values(spans_df, F.dayofmonth("flight_date"), "starts", "ends") == [
        (3, 540, 600),
        (3, 600, 615),
        (3, 1410, 1470),
        (3, 1470, 1500),
        (4, 0, 60),
    ]
