"""Tests for the daily job with a three-day feed. Recovery from any failure must match an uninterrupted run."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest

from groundtime.operators import availability
from groundtime.operators.calendar import DateRange
from groundtime.operators.feed_checks import FeedPolicy, VolumeBand
from groundtime.operators.gates import GateError
from groundtime.operators.mastering import prepare_records
from groundtime.plans import corrections, history, landing, silver
from groundtime.plans.daily import DailyJob
from groundtime.sources import files
from groundtime.sources.lake import Lake
from tests.support import (
    data_files,
    make_feed_df,
    make_df,
    january,
    make_record,
    store_history,
    values,
    write_csv,
)

HISTORY = [
    make_record(day, at=2300, elapsed=120, tail=tail)
    for day in range(1, 8)
    for tail in ("N1", "N2")
]


def run(day, elapsed, extra=(), days=(1, 2, 3)):
    """Build a feed run that updates N1's flight durations. Later runs are ingested earlier, which must not matter."""
    lineage = {
        "run_date": january(day),
        "ingested_at": datetime(2024, 1, 31 - day),
        "source": f"run {day}",
    }
    durations = {"N1": elapsed, "N2": 120}
    rows = [
        make_record(day - age, 2300, 0, minutes, tail)
        for age in days
        for tail, minutes in durations.items()
    ]
    return [row | lineage for row in [*rows, *extra]]


FIRST_RUN = run(
    8,
    elapsed=200,
    extra=[make_record(6, tail="N3"), make_record(6, tail="N3", cancelled=1)],
)
LAST_RUN = run(10, elapsed=300)
REJECTED_RUNS = run(9, elapsed=1, days=(1, 3, 4)) + run(
    11, elapsed=1, extra=[make_record(10, airline="")] * 3
)


def make_job(lake):
    return DailyJob(
        lake,
        VolumeBand(2, 4),
        FeedPolicy(correction_days=2, window_days=3),
        make_df(lake.spark, HISTORY),
    )


def land_rows(lake, rows):
    landing.land_feed(lake, make_feed_df(lake.spark, rows))


def snapshot_tables(lake):
    dfs = [
        table.read() for table in (lake.silver, lake.gold, lake.ledger, lake.outcomes)
    ]
    return [values(df, *sorted(df.columns)) for df in dfs]


def assert_gold_is_current(lake):
    expected_df = availability.compute_daily_availability(
        lake.silver.read(), DateRange.spanning(lake.silver.dates())
    )
    assert values(lake.gold.read(), *expected_df.columns) == values(expected_df)


def copy_lake(lake, target_dir):
    return Lake(lake.spark, shutil.copytree(lake.root, target_dir / "copy"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("loaded"))
    store_history(lake, HISTORY)
    return lake


@pytest.fixture(scope="module")
def unbroken(loaded, tmp_path_factory):
    lake = copy_lake(loaded, tmp_path_factory.mktemp("unbroken"))
    land_rows(lake, FIRST_RUN + REJECTED_RUNS + LAST_RUN)
    assert make_job(lake).run() == [january(8), january(10)]
    return lake


def test_every_run_is_landed_and_validated(unbroken):
    assert unbroken.feed.read().count() == len(FIRST_RUN + REJECTED_RUNS + LAST_RUN)
    assert values(unbroken.verdicts.read(), "run_date", "accepted", "reasons") == [
        (january(8), True, ""),
        (january(9), False, "MISSING_DAYS,EXTRA_DAYS"),
        (january(10), True, ""),
        (january(11), False, "UNUSUAL_VOLUME,UNUSABLE_ROWS"),
    ]


def test_accepted_runs_are_merged_in_order(unbroken):
    durations = values(
        unbroken.silver.read().filter("tail_number = 'N1'"), "day", "elapsed_time"
    )
    assert [minutes for _, minutes in durations] == [
        120,
        120,
        120,
        120,
        200,
        200,
        300,
        300,
        300,
    ]
    assert values(
        unbroken.run_rejects.read(), "run_date", "tail_number", "cancelled"
    ) == [(january(8), "N3", 1)]
    assert_gold_is_current(unbroken)


def test_unaffected_partitions_are_not_rewritten(loaded, unbroken):
    def get_unchanged_days(before, after):
        return [
            day.day
            for day, names in sorted(data_files(before).items())
            if data_files(after)[day] == names
        ]

    assert get_unchanged_days(loaded.silver, unbroken.silver) == [1, 2, 3, 4]
    assert get_unchanged_days(loaded.gold, unbroken.gold) == [1, 2, 3]


def test_ledger_and_reports_record_metrics_per_run(unbroken):
    ledger = values(
        unbroken.ledger.read().selectExpr(
            "day(run_date)", "day(flight_date)", "row_count", "stored_rows"
        )
    )
    assert ledger == [
        (8, 5, 2, 2),
        (8, 6, 3, 3),
        (8, 7, 2, 2),
        (10, 7, 2, 2),
        (10, 8, 2, 2),
        (10, 9, 2, 2),
    ]
    drift_failures_df = unbroken.report("row_drift").read().filter("not passed")
    assert values(drift_failures_df, "run_date", "flight_date", "growth") == [
        (january(8), january(6), 0.5)
    ]
    rates = values(
        unbroken.report("change_rate").read(), "run_date", "change_rate", "passed"
    )
    assert rates == [(january(8), 0.5, True), (january(10), None, False)]


def test_batched_merge_matches_sequential_merges(loaded, tmp_path_factory):
    """Pending runs fall before and after an already merged run, and one of them inserts a flight."""
    base_lake = copy_lake(loaded, tmp_path_factory.mktemp("ahead"))
    land_rows(base_lake, run(9, elapsed=250))
    make_job(base_lake).run()
    land_rows(
        base_lake,
        FIRST_RUN
        + LAST_RUN
        + run(11, elapsed=300, extra=[make_record(8, at=5, delay=-30, tail="N4")]),
    )
    make_job(base_lake).screen()

    def merge_and_snapshot(runs_per_merge):
        lake = copy_lake(base_lake, tmp_path_factory.mktemp("caught_up"))
        replace(make_job(lake), runs_per_merge=runs_per_merge).run()
        return snapshot_tables(lake)[:3], values(
            lake.outcomes.read().drop("availability")
        )

    assert merge_and_snapshot(3) == merge_and_snapshot(1)


def test_rerunning_completed_job_is_noop(spark, unbroken):
    tables = (unbroken.silver, unbroken.gold, unbroken.ledger, unbroken.verdicts)
    before = [data_files(table) for table in tables]
    assert make_job(Lake(spark, unbroken.root)).run() == []
    assert [data_files(table) for table in tables] == before


@pytest.mark.parametrize("table_name", ["silver", "gold", "ledger"])
def test_restart_after_write_failure_matches_uninterrupted_run(
    spark, loaded, unbroken, tmp_path, table_name
):
    lake = copy_lake(loaded, tmp_path)
    land_rows(lake, FIRST_RUN + LAST_RUN)
    table = getattr(lake, table_name)

    def clear_partition_and_fail(*_):
        table.clear_dates([january(6)])
        raise ConnectionError

    table.replace_dates = table.adopt = clear_partition_and_fail
    with pytest.raises(ConnectionError):
        make_job(lake).run()

    restarted_lake = Lake(spark, lake.root)
    assert make_job(restarted_lake).run() == [january(8), january(10)]
    assert snapshot_tables(restarted_lake) == snapshot_tables(unbroken)


def fail_before_gold(lake, runs_per_merge=30):
    def fail_write(*_):
        raise ConnectionError

    failing_lake = Lake(lake.spark, lake.root)
    failing_lake.gold.replace_dates = fail_write
    with pytest.raises(ConnectionError):
        replace(make_job(failing_lake), runs_per_merge=runs_per_merge).run()


def spy_on_step(step, monkeypatch):
    """Patch a DailyJob step and return a list that records every run passed to it, across all instances."""
    recorded_runs = []
    original = getattr(DailyJob, step)

    def spy(job, runs):
        recorded_runs.extend(runs)
        original(job, runs)

    monkeypatch.setattr(DailyJob, step, spy)
    return recorded_runs


@pytest.mark.parametrize("runs_per_merge", [1, 2])
def test_runs_are_merged_and_quarantined_exactly_once_across_restart(
    loaded, unbroken, tmp_path, monkeypatch, runs_per_merge
):
    lake = copy_lake(loaded, tmp_path)
    land_rows(lake, FIRST_RUN + REJECTED_RUNS + LAST_RUN)
    staged = spy_on_step("stage", monkeypatch)
    quarantined = spy_on_step("quarantine", monkeypatch)
    fail_before_gold(lake, runs_per_merge)

    assert make_job(lake).run() == staged == quarantined == [january(8), january(10)]
    assert snapshot_tables(lake)[:3] == snapshot_tables(unbroken)[:3]
    assert values(lake.run_rejects.read()) == values(unbroken.run_rejects.read())
    assert values(lake.report("row_drift").read()) == values(
        unbroken.report("row_drift").read()
    )


def test_interrupted_run_is_merged_again_after_redelivery(spark, loaded, tmp_path):
    lake = copy_lake(loaded, tmp_path)
    land_rows(lake, run(8, elapsed=200))
    fail_before_gold(lake)
    # Simulate a redelivery that only reached Bronze. It contains a duplicate flight with a null tail number.
    lake.feed.replace_dates(
        make_feed_df(spark, run(8, elapsed=250, extra=[make_record(6, tail=None)] * 2))
    )

    assert make_job(lake).run() == [january(8)]
    flights = values(
        lake.silver.read_dates([january(6)]), "tail_number", "elapsed_time"
    )
    assert flights == [("N1", 250), ("N2", 120), ("UNKNOWN", 60)]
    assert values(lake.run_rejects.read(), "tail_number") == [("UNKNOWN",)]
    assert_gold_is_current(lake)


def test_staged_but_unpublished_runs_are_merged_on_restart(loaded, unbroken, tmp_path):
    lake = copy_lake(loaded, tmp_path)
    land_rows(lake, FIRST_RUN + LAST_RUN)
    make_job(lake).stage([january(8), january(10)])

    assert make_job(lake).run() == [january(8), january(10)]
    assert snapshot_tables(lake) == snapshot_tables(unbroken)


@pytest.mark.parametrize("dates_moved", [0, 2])
def test_gold_is_not_built_from_partially_published_merge(
    spark, loaded, tmp_path, monkeypatch, dates_moved
):
    lake = copy_lake(loaded, tmp_path)
    remaining_moves = [files.move_into] * dates_moved
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move_into", lambda *args: remaining_moves.pop()(*args))
        corrections.merge_batch(lake, make_feed_df(spark, FIRST_RUN))

    restarted_lake = Lake(spark, lake.root)
    assert history.refresh(restarted_lake, ["gold"])["silver_rows"] == len(HISTORY) + 1


def test_late_arriving_run_is_merged_without_reverting_newer_runs(
    loaded, unbroken, tmp_path
):
    lake = copy_lake(loaded, tmp_path)
    land_rows(lake, LAST_RUN)
    make_job(lake).run()
    before = data_files(lake.silver)
    land_rows(lake, FIRST_RUN)
    assert make_job(lake).run() == [january(8)]

    assert snapshot_tables(lake)[:2] == snapshot_tables(unbroken)[:2]
    assert sorted(
        day.day
        for day, names in data_files(lake.silver).items()
        if names != before[day]
    ) == [5, 6, 7]
    assert make_job(lake).open_runs() == []


def test_redelivery_reopens_its_run_and_history_reload_reopens_all_runs(
    unbroken, tmp_path
):
    lake = copy_lake(unbroken, tmp_path)
    land_rows(lake, run(9, elapsed=250) + LAST_RUN)
    make_job(lake).screen()
    assert make_job(lake).open_runs() == [january(9), january(10)]
    store_history(lake, HISTORY)
    assert make_job(lake).open_runs() == [january(8), january(9), january(10)]


def test_malformed_redelivery_leaves_completed_run_unchanged(unbroken, tmp_path):
    lake = copy_lake(unbroken, tmp_path)
    before = data_files(lake.feed)
    with pytest.raises(GateError, match="again.csv has a record"):
        landing.land_feed_files(
            lake,
            {
                january(8): write_csv(
                    tmp_path / "again.csv", [make_record(elapsed="soon")]
                )
            },
        )
    assert make_job(lake).run() == []
    assert data_files(lake.feed) == before
    assert snapshot_tables(lake) == snapshot_tables(unbroken)


@pytest.mark.parametrize("keyless_first", [True, False])
@pytest.mark.parametrize("restart", [True, False])
def test_only_run_with_missing_key_column_is_rejected(
    spark, lake, keyless_first, restart
):
    feed_dfs = [
        make_feed_df(spark, FIRST_RUN).drop("tail_number"),
        make_feed_df(spark, LAST_RUN),
    ]
    for feed_df in feed_dfs if keyless_first else reversed(feed_dfs):
        landing.land_feed(lake, feed_df)
    job = make_job(Lake(spark, lake.root) if restart else lake)
    job.screen()
    assert job.refusals([january(8), january(10)]) == {
        january(8): "MISSING_KEY_COLUMNS"
    }
    assert job.open_runs() == [january(10)]

    if keyless_first and restart:
        land_rows(lake, FIRST_RUN)
        job.screen()
        assert job.open_runs() == [january(8), january(10)]


@pytest.mark.parametrize(
    ("withdrawn", "other", "undone"),
    [
        (8, LAST_RUN, [(5, 0, 2), (6, 1, 2)]),
        (10, FIRST_RUN, [(7, 0, 2), (8, 2, 0), (9, 2, 0)]),
    ],
    ids=["an earlier run", "the run that widened the table"],
)
def test_withdrawn_run_is_fully_rolled_back(
    spark, loaded, unbroken, tmp_path_factory, withdrawn, other, undone
):
    expected_lake = copy_lake(loaded, tmp_path_factory.mktemp("never"))
    land_rows(expected_lake, other)
    make_job(expected_lake).run()

    def fail_write(*_):
        raise ConnectionError

    failing_lake = copy_lake(unbroken, tmp_path_factory.mktemp("withdrawn"))
    failing_lake.gold.replace_dates = fail_write
    with pytest.raises(ConnectionError):
        make_job(failing_lake).withdraw(january(withdrawn))

    lake = Lake(spark, failing_lake.root)
    assert make_job(lake).run() == []
    assert snapshot_tables(lake)[:2] == snapshot_tables(expected_lake)[:2]
    assert (
        values(
            lake.undone.read().selectExpr(
                "day(flight_date)", "removed_rows", "restored_rows"
            )
        )
        == undone
    )
    assert data_files(lake.feed) == data_files(unbroken.feed)
    after = data_files(lake.silver)
    rewritten_days = [
        day.day
        for day, names in sorted(data_files(unbroken.silver).items())
        if names != after[day]
    ]
    assert rewritten_days == list(range(withdrawn - 3, withdrawn))

    make_job(lake).withdraw(january(withdrawn))
    land_rows(lake, [row for row in FIRST_RUN + LAST_RUN if row not in other])
    assert make_job(lake).run() == []
    assert data_files(lake.silver) == after


def test_gold_refresh_handles_dates_in_gregorian_cutover_gap(spark, lake):
    store_history(lake, [make_record(4, year=1582, month=10)])
    merged = corrections.merge_batch(
        lake,
        make_feed_df(
            spark, [make_record(day, year=1582, month=10) for day in (5, 14, 15)]
        ),
    )
    corrections.refresh_gold(lake, merged.dates)
    assert [day.day for (day,) in values(lake.gold.read(), "flight_date")] == [
        4,
        5,
        14,
        15,
    ]
    assert_gold_is_current(Lake(spark, lake.root))


def test_gold_refresh_handles_emptied_partition_and_date_range_extended_across_gap(
    spark, lake
):
    store_history(
        lake,
        [
            make_record(5, at=5, delay=-11),
            make_record(8),
            make_record(11, at=2300, elapsed=120),
        ],
    )
    merged = corrections.merge_batch(
        lake,
        make_feed_df(
            spark, [make_record(1), make_record(8, elapsed=None), make_record(20)]
        ),
    )
    corrections.refresh_gold(lake, merged.dates)
    assert [day.day for (day,) in values(lake.gold.read(), "flight_date")] == [
        1,
        4,
        5,
        11,
        12,
        20,
    ]
    assert_gold_is_current(lake)


def test_restarted_catch_up_across_gap_refreshes_gold_at_previous_date_boundary(
    spark, loaded, tmp_path
):
    lake = copy_lake(loaded, tmp_path)
    land_rows(lake, run(20, elapsed=60) + run(22, elapsed=60))

    def fail_write(*_):
        raise ConnectionError

    lake.gold.replace_dates = fail_write
    with pytest.raises(ConnectionError):
        make_job(lake).run()
    restarted_lake = Lake(spark, lake.root)
    make_job(restarted_lake).run()
    assert_gold_is_current(restarted_lake)


def test_merge_result_with_duplicate_keys_is_not_published(spark, lake):
    silver.overwrite_history(
        lake, prepare_records(make_df(spark, [make_record(), make_record()]))
    )
    before = data_files(lake.silver)
    with pytest.raises(GateError, match="1 repeated keys"):
        corrections.merge_batch(lake, make_feed_df(spark, [make_record(tail="N2")]))
    land_rows(lake, run(4, elapsed=60) + run(5, elapsed=60))
    with pytest.raises(GateError, match="1 repeated keys"):
        make_job(lake).stage([january(4), january(5)])
    assert data_files(lake.silver) == before


def test_merge_into_incomplete_load_fails(spark, loaded, tmp_path):
    lake = copy_lake(loaded, tmp_path)
    original_replace = lake.silver.replace

    def fail_after_partial_write(df):
        original_replace(df.limit(1))
        raise ConnectionError

    lake.silver.replace = fail_after_partial_write
    with pytest.raises(ConnectionError):
        store_history(lake, HISTORY)
    with pytest.raises(FileNotFoundError, match="No finished load"):
        corrections.merge_batch(Lake(spark, lake.root), make_feed_df(spark, FIRST_RUN))


def test_audit_detects_stale_gold(spark, unbroken, tmp_path):
    lake = copy_lake(unbroken, tmp_path)
    history.audit(lake)
    corrections.merge_batch(lake, make_feed_df(spark, [make_record(2)]))
    with pytest.raises(GateError, match="1 rows of Gold differ"):
        history.audit(lake)
    assert values(
        lake.report("stale_gold").read(), "flight_date", "availability_change"
    ) == [(january(2), -60)]
