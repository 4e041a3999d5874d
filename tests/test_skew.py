"""Check skew handling against plain windows and joins, using low thresholds to trigger it on small data."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groundtime.operators import (
    availability,
    delays,
    feed_history,
    mastering,
    merging,
    skew,
    timeline,
)
from groundtime.operators.calendar import DateRange, collect_flight_dates
from groundtime.operators.skew import Lookup
from groundtime.queries import sql
from groundtime.session import unless_configured
from groundtime.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    make_df,
    limits,
    get_executed_plan,
    make_record,
    values,
    write_data_dir,
)

TINY_LIMITS = {"crowded_rows": 40, "broadcast_bytes": 0}


@pytest.fixture
def tiny_limits(spark):
    with limits(spark, **TINY_LIMITS):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Three hot keys (distinct rows, exact duplicates, null), one that just fits a partition, and many small ones."""
    hot_rows = [("distinct", n) for n in range(300)] + [("copies", 7)] * 200
    hot_rows += [(None, n % 9 or None) for n in range(150)]
    data = (
        hot_rows
        + [("large", n) for n in range(100)]
        + [(f"small {n % 150}", n) for n in range(300)]
    )
    random.Random(0).shuffle(data)
    return make_df(spark, data, "key string, value int")


def collect_hot_keys(df, key):
    with limits(df.sparkSession, **TINY_LIMITS):
        return values(df.filter(skew.detect_hot_keys(df, [key])).select(key).distinct())


def test_only_hot_keys_are_detected(rows):
    assert collect_hot_keys(rows, "key") == [(None,), ("copies",), ("distinct",)]
    assert skew.detect_hot_keys(rows, ["key"]) is None


def test_more_partitions_lower_hot_key_threshold(spark, rows):
    with unless_configured(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 20
    ):
        assert collect_hot_keys(rows, "key") == [
            (None,),
            ("copies",),
            ("distinct",),
            ("large",),
        ]


@pytest.mark.parametrize("sizes", [{}, TINY_LIMITS], ids=["together", "crowded apart"])
def test_first_row_per_key_matches_with_and_without_skew_handling(spark, rows, sizes):
    keyed_df = rows.withColumn("parity", F.col("value") % 2)
    keys, order = ["key", "parity"], [F.desc("value")]
    with limits(spark, **sizes):
        first_rows_df = skew.first_per_key_in_groups(
            keyed_df, keys, order, ["key"]
        ).united()
    assert values(first_rows_df) == values(
        keyed_df.groupBy(*keys).agg(F.max("value").alias("value")), *keyed_df.columns
    )


def test_only_large_groups_are_split_and_each_key_stays_in_one_partition(spark, rows):
    with limits(spark, part_rows=100):
        partitioned_df, num_partitions = skew.assign_balanced_partitions(
            rows, "key", ["value"]
        )
    assert num_partitions == 11
    assert values(partitioned_df, "key", "value") == values(rows)
    distinct_partitions = F.count_distinct("_part").alias("parts")
    assert values(
        partitioned_df.groupBy("key").agg(distinct_partitions).filter("parts > 1"),
        "key",
    ) == [(None,), ("distinct",)]
    assert (
        values(
            partitioned_df.groupBy("key", "value")
            .agg(distinct_partitions)
            .filter("parts > 1")
        )
        == []
    )


def test_ranked_records_are_balanced_across_200_partitions(spark, data_root):
    records_df = read_input(spark, str(data_root / "sf0.1"), "flights")
    with limits(spark, crowded_rows=500, part_rows=records_df.count() // 200 + 1):
        ranked_df = mastering.rank_records(mastering.prune_columns(records_df))
        partition_sizes = values(
            ranked_df.groupBy(F.spark_partition_id()).agg(
                F.count_if(F.col("row_rank") > 0)
            )
        )
    assert len(partition_sizes) >= 200
    assert max(size for _, size in partition_sizes) <= 1.2 * records_df.count() / 200


def test_hot_key_row_numbers_match_plain_window(rows, tiny_limits):
    order = [F.desc("value")]
    expected_df = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    is_hot_key = skew.detect_hot_keys(rows, ["key"])
    assert values(
        skew.with_row_number(rows, ["key"], order, "number", is_hot_key)
    ) == values(expected_df)


def test_exact_duplicates_are_split_across_slices(rows, tiny_limits):
    repartitioned_df = rows.repartition(8)
    sliced_df = skew.slice_hot_keys(
        repartitioned_df,
        ["key"],
        ["value"],
        skew.detect_hot_keys(repartitioned_df, ["key"]),
    )
    assert sliced_df.count() == rows.count()
    assert (
        max(size for *_, size in values(sliced_df.groupBy("key", "slice").count()))
        <= 120
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "sizes",
    [{}, {"broadcast_bytes": 64}, TINY_LIMITS],
    ids=["broadcast", "shuffled", "salted"],
)
def test_lookup_matches_plain_join_for_every_strategy(spark, rows, how, sizes):
    lookup_df = make_df(
        spark,
        [("copies", "a"), ("copies", "b"), (None, "c"), ("small 3", "d")],
        "key string, label string",
    )
    expected_df = rows.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    with limits(spark, **sizes):
        assert values(Lookup(lookup_df).join(rows, ["key"], how)) == values(expected_df)


def test_large_lookup_uses_sort_merge_join_and_salts_hot_keys(spark, rows, tiny_limits):
    joined_df = Lookup(rows.select("key").distinct()).join(rows.repartition(8), ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    with unless_configured(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "copies"})
        > 2
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    numbers_df = spark.range(20_000)
    lookup_df = spark.range(0, 20_000, 100)
    with limits(spark, broadcast_bytes=1000):
        joined_df = Lookup(lookup_df).join(numbers_df, ["id"], "left_semi")
    assert re.search(
        "SortMergeJoin.*BroadcastHashJoin", get_executed_plan(joined_df), re.DOTALL
    )
    assert values(joined_df) == values(lookup_df)
    assert (
        skew._apply_bloom_filter(numbers_df, lookup_df, ["id"], words=63).count()
        < 2 * lookup_df.count()
    )


def test_overlap_detection_splits_hot_bucket_across_tasks(spark):
    records = [
        make_record(at=1000 + number % 50, elapsed=30, flight_number=number)
        for number in range(60)
    ]
    flights_df = mastering.master(
        make_df(
            spark, [*records, make_record(tail="N2"), make_record(at=930, tail="N2")]
        )
    )
    date_range = DateRange.spanning(collect_flight_dates(flights_df))
    with limits(spark, crowded_rows=100):
        overlaps = (
            timeline.find_overlapping_flights(flights_df, date_range)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:-1] for row in overlaps) == values(
        timeline.find_overlapping_flights(flights_df, date_range)
    )
    assert len({row.task for row in overlaps if row.tail_number == "N1"}) > 3


def test_mastering_partially_deduplicates_before_its_only_shuffle(spark, messy_dir):
    plan = get_executed_plan(mastering.master(read_input(spark, messy_dir, "flights")))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_per_aircraft_operators_reuse_mastering_shuffle(spark, messy_dir):
    records_df, feed_df = (
        read_input(spark, messy_dir, name) for name in ("flights", "flight_feed")
    )
    flights_df = mastering.master_by_aircraft(records_df).united()
    date_range = DateRange.spanning(collect_flight_dates(records_df))
    results = [
        availability.aircraft_days(flights_df, date_range),
        timeline.ground_stays(flights_df),
        merging.upsert(records_df, feed_df),
        feed_history.build_change_log(records_df, feed_df),
        mastering.rank_records(records_df),
    ]
    assert [get_executed_plan(df).count(" Exchange") for df in results] == [1] * len(
        results
    )


def test_hot_tail_number_adds_no_shuffle_for_other_aircraft(
    spark, skewed_dir, tiny_limits
):
    flights = mastering.master_by_aircraft(read_input(spark, skewed_dir, "flights"))
    stays_df = flights.each(timeline.ground_stays).united()
    non_skewed_plan, _, _ = get_executed_plan(stays_df).split("FileScan")
    assert non_skewed_plan.count("Exchange") == 1
    assert values(stays_df) == values(timeline.ground_stays(flights.united()))


def test_skew_handling_preserves_mastering_results_for_hot_key_and_tail_number(
    spark, messy_dir
):
    hot_key_records = [
        make_record(delay=number % 7, remarks=f"copy {number % 5}")
        for number in range(300)
    ]
    hot_tail_records = [
        make_record(flight_number=number // 2, tail=None, delay=number)
        for number in range(300)
    ]
    records_df = read_input(spark, messy_dir, "flights").unionByName(
        make_df(spark, hot_key_records + hot_tail_records)
    )
    expected = values(mastering.master(records_df))
    with limits(spark, **TINY_LIMITS):
        assert values(mastering.master_by_aircraft(records_df).united()) == expected
        ranked_df = mastering.rank_records(records_df)
    assert values(mastering.get_surviving_records(ranked_df)) == expected
    assert values(ranked_df) == values(mastering.rank_records(records_df))


@pytest.mark.parametrize("late_share", [0.6, 0.99])
def test_delay_chains_span_slices_of_hot_tail_number(
    spark, tmp_path, tiny_limits, late_share
):
    rng = random.Random(0)
    records = [
        make_record(
            day=rng.choice([3, 4]),
            at=rng.randrange(24) * 100,
            delay=rng.choice([15, 40]) if rng.random() < late_share else 0,
            elapsed=rng.choice([10, 200, 200]),
            tail=rng.choice(["CROWDED"] * 20 + ["N1", "N2"]),
            flight_number=number,
        )
        for number in range(400)
    ]
    data_dir = write_data_dir(tmp_path, flights=records)
    flights_df = mastering.master(read_input(spark, data_dir, "flights"))
    assert collect_hot_keys(flights_df, "tail_number") == [("CROWDED",)]
    chains_df = delays.find_delay_chains(
        flights_df, skew.detect_hot_keys(flights_df, ["tail_number"])
    )
    assert (
        assert_matches_sql(
            chains_df, data_dir, sql.get_statement("knock_on_delay_chains")
        )
        > 0
    )
