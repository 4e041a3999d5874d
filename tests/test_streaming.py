"""Run each streaming job on shuffled batches of the messy feed, interrupt it mid-batch, and restart it."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from groundtime.operators import feed_checks, mastering
from groundtime.plans import backfill
from groundtime.queries import common, sql
from groundtime.schema import FEED_SCHEMA, SOURCE_COLUMNS
from groundtime.sources.inputs import read_input
from groundtime.sources.lake import Lake
from groundtime.streaming.feed import FeedStream
from tests.support import (
    arrow_table,
    assert_matches_sql,
    data_files,
    january,
    make_record,
    store_history,
    values,
    write_csv,
)


@pytest.fixture
def deliver(messy_dir, tmp_path):
    """Return a function that writes any of three random feed splits to the inbox and returns the inbox path."""
    feed_table = pq.read_table(f"{messy_dir}/flight_feed.parquet")
    shuffled_indices = random.Random(0).sample(range(len(feed_table)), len(feed_table))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_splits(*splits):
        for part in splits:
            pq.write_table(
                feed_table.take(shuffled_indices[part::3]),
                inbox / f"part-{part}.parquet",
            )
        return str(inbox)

    return write_splits


@pytest.fixture
def feed(spark, messy_dir):
    return read_input(spark, messy_dir, "flight_feed")


def run_with_batch_replay(lake, deliver, job):
    """Run the job, delete the second batch's commit file, and restart the job so that it replays that batch."""
    job(FeedStream(lake, deliver(0, 1), files_per_batch=1)).awaitTermination()
    commits_dir = Path(lake.stream_progress(job.__name__)) / "commits"
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    job(
        FeedStream(Lake(lake.spark, lake.root), deliver(2), files_per_batch=1)
    ).awaitTermination()


def test_every_row_is_landed_exactly_once(lake, deliver, feed):
    run_with_batch_replay(lake, deliver, FeedStream.land)
    landed_df = lake.streamed_feed.read()
    assert values(landed_df, *feed.columns) == values(feed)
    assert values(landed_df.filter("usable"), *feed.columns) == values(
        mastering.usable(feed)
    )


def test_every_distinct_record_is_emitted_exactly_once(lake, deliver, feed):
    run_with_batch_replay(lake, deliver, FeedStream.new_versions)
    distinct_df = (
        feed.fillna({"tail_number": "UNKNOWN"}).select(*SOURCE_COLUMNS).distinct()
    )
    assert values(lake.new_versions.read().drop("filed_under")) == values(distinct_df)


def test_no_row_is_counted_twice(lake, deliver, feed):
    run_with_batch_replay(lake, deliver, FeedStream.monitor)
    metrics_df = lake.report("feed_loads").read()
    assert values(metrics_df) == values(feed_checks.compute_load_metrics(feed))
    assert values(metrics_df.selectExpr("sum(row_count)", "sum(unusable_rows)")) == [
        (feed.count(), 8)
    ]


def test_silver_and_gold_match_single_batch_result_after_restart(
    spark, messy_dir, deliver
):
    lake = common.create_lake_with_gold(spark, messy_dir)
    FeedStream(lake, deliver(0)).merge().awaitTermination()

    def fail_write(*_):
        raise ConnectionError

    lake.gold.replace_dates = fail_write
    with pytest.raises(StreamingQueryException):
        FeedStream(lake, deliver(1)).merge().awaitTermination()

    restarted_lake = Lake(spark, lake.root)
    FeedStream(restarted_lake, deliver(2)).merge().awaitTermination()
    assert_matches_sql(
        common.read_silver(restarted_lake),
        messy_dir,
        sql.get_statement("flights_upsert"),
    )
    assert_matches_sql(
        common.read_gold(restarted_lake),
        messy_dir,
        sql.get_statement("incremental_availability"),
    )
    assert (
        sum(
            restarted_lake.batch_rejects(f"stream-{batch}").read().count()
            for batch in range(3)
        )
        == 8
    )


def test_file_missing_key_column_is_rejected_and_history_reload_replays_inbox(
    lake, tmp_path
):
    inbox = tmp_path / "feed inbox"
    inbox.mkdir()
    feed_table = arrow_table(
        [
            make_record(tail=None, run_date=january(9)),
            make_record(day=4, run_date=january(9)),
        ],
        FEED_SCHEMA,
    )
    pq.write_table(feed_table[:1], inbox / "sound.parquet")
    pq.write_table(
        feed_table[1:].drop_columns("tail_number"), inbox / "keyless.parquet"
    )

    for files_per_batch in (1, 2):
        store_history(lake, [make_record()])
        FeedStream(lake, str(inbox), files_per_batch).merge().awaitTermination()
        assert values(lake.silver.read(), "day", "tail_number") == [
            (3, "N1"),
            (3, "UNKNOWN"),
        ]
        assert values(lake.other_rejects.read_batches(), "day", "reject_reason") == [
            (4, "MISSING_KEY_COLUMNS")
        ]


def merge_files(lake, inbox, **tables):
    """Write the tables to the inbox, merge them as one batch, and return the number of input rows read."""
    inbox.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, inbox / f"{name}.parquet")
    query = FeedStream(lake, str(inbox)).merge()
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def feed_file(*records):
    return arrow_table([row | {"run_date": january(9)} for row in records], FEED_SCHEMA)


def test_valid_batch_is_read_only_twice(lake, tmp_path):
    store_history(lake, [make_record()])
    feed_table = feed_file(
        make_record(elapsed=90), make_record(elapsed=90), make_record(day=4, tail=None)
    )
    assert merge_files(lake, tmp_path / "inbox", sound=feed_table) == 2 * len(
        feed_table
    )
    assert values(lake.gold.read(), "flight_date", "availability") == [
        (january(3), 1350),
        (january(4), 1380),
    ]
    assert values(lake.batch_rejects("stream-0").read(), "reject_reason") == []


def test_empty_and_invalid_files_leave_partitions_unchanged(lake, tmp_path):
    store_history(lake, [make_record(3), make_record(4)])
    inbox = tmp_path / "inbox"
    files_before = [data_files(lake.silver), data_files(lake.gold)]
    merge_files(lake, inbox, empty=feed_file())
    # Synthetic data: a duplicated null key and an invalid date.
    invalid_table = feed_file(
        make_record(3, airline=None),
        make_record(3, airline=None),
        make_record(32, airline=None),
    )
    merge_files(lake, inbox, unusable=invalid_table)
    merge_files(
        lake, inbox, keyless=feed_file(make_record(4)).drop_columns("tail_number")
    )

    assert [data_files(lake.silver), data_files(lake.gold)] == files_before
    assert values(lake.other_rejects.read_batches(), "day", "reject_reason") == [
        *[(3, mastering.BLANK_KEY)] * 2,
        (4, mastering.MISSING_KEY_COLUMNS),
        (32, mastering.NO_REAL_DATE),
    ]


def test_csv_files_are_merged_incrementally_and_line_counts_reconcile(lake, tmp_path):
    store_history(lake, [make_record(delay=1)])
    inbox = tmp_path / "inbox"
    write_csv(
        inbox / "b.csv",
        [
            make_record(delay=20),
            make_record(day=4),
            make_record(day=32),
            make_record(elapsed="soon"),
        ],
    )
    write_csv(
        inbox / "keyless.csv",
        [make_record()],
        ["year", "month", "day", "airline", "flight_number"],
    )
    FeedStream(lake, str(inbox)).merge_csv_files().awaitTermination()
    write_csv(inbox / "a.csv", [make_record(delay=30), make_record(day=4)])
    restarted_lake = Lake(lake.spark, lake.root)
    FeedStream(restarted_lake, str(inbox)).merge_csv_files().awaitTermination()

    assert values(restarted_lake.silver.read(), "day", "departure_delay") == [
        (3, 20),
        (4, 0),
    ]
    assert [
        (Path(source).name, *rest)
        for source, *rest in values(backfill.reconcile_line_counts(restarted_lake))
    ] == [
        ("a.csv", True, "", 2, 0, 0, 1, 1),
        ("b.csv", True, "", 4, 1, 1, 1, 1),
        ("keyless.csv", False, "TAIL_NUMBER,SCHEDULED_DEPARTURE", 1, 0, 0, 0, 0),
    ]
