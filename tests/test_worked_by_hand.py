"""Report tests on small inputs with hand-computed expected rows, covering each rule's edge cases."""

from datetime import date, datetime

import pytest

from groundtime import queries
from groundtime.queries import common
from groundtime.sources.inputs import read_input
from tests.support import january, make_record, values, write_data_dir


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given history and feed, converting result dates to day of month."""

    def run_query(name, flights=(), feed=(), columns=()):
        result_df = queries.catalog()[name](
            spark, write_data_dir(tmp_path, flights=flights, flight_feed=feed)
        )
        rows = values(result_df, *columns)
        return [
            tuple(cell.day if type(cell) is date else cell for cell in row)
            for row in rows
        ]

    return run_query


def make_feed_record(run_day, day, **columns):
    return make_record(
        day, run_date=january(run_day), source=f"run {run_day}", **columns
    )


def make_valid_run(run_day, durations=None, **columns):
    """Build a feed run that passes the daily job's validation, given a history of one flight per day."""
    days = range(run_day - 10, run_day)
    return [
        make_feed_record(
            run_day, day, elapsed=(durations or {}).get(day, 60), **columns
        )
        for day in days
    ]


def test_replay_days_are_final_at_seven_day_lag_and_open_for_nine_days(report):
    feed = [
        make_feed_record(11, 4),
        make_feed_record(11, 5),
        make_feed_record(11, 5),
        make_feed_record(12, 4),
        make_feed_record(12, 32),
        make_feed_record(16, 15),
    ]
    statuses = {day: rest for day, *rest in report("replay_days", feed=feed)}
    assert list(statuses) == list(range(1, 16))
    assert statuses[4] == [2, 12, "final"]
    assert statuses[5] == [1, 11, "replay"]
    assert [statuses[day] for day in (6, 7, 15)] == [
        [0, None, "replay"],
        [0, None, "open"],
        [1, 16, "open"],
    ]
    assert report("replay_days", feed=feed[:2])[3:5] == [
        (4, 1, 11, "final"),
        (5, 1, 11, "open"),
    ]


def test_run_coverage_buffer_is_exceeded_on_fourth_consecutive_missed_run(report):
    feed = [
        make_feed_record(11, 2),
        make_feed_record(11, 9),
        make_feed_record(11, 9),
        make_feed_record(15, None),
        make_feed_record(20, 19),
    ]
    assert report("run_coverage", feed=feed) == [
        (11, False, 2, 2, 9, 0, False),
        *[(11 + streak, True, 0, None, None, streak, False) for streak in (1, 2, 3)],
        (15, False, 0, None, None, 0, False),
        *[
            (15 + streak, True, 0, None, None, streak, streak == 4)
            for streak in (1, 2, 3, 4)
        ],
        (20, False, 1, 19, 19, 0, False),
    ]


def test_merge_key_check_counts_distinct_keys_and_treats_null_tail_as_unknown(report):
    feed = [make_feed_record(5, 3)] * 3 + [
        make_feed_record(5, 4, tail=None),
        make_feed_record(5, 4, tail="UNKNOWN"),
    ]
    feed += [make_feed_record(6, 5)] + [make_feed_record(6, 5, airline=" ")] * 2
    assert report(
        "merge_key_check", [make_record(1), make_record(3), make_record(3)], feed
    ) == [
        (5, 5, 0, 2, 3, 0, True),
        (6, 3, 2, 0, 4, 0, False),
    ]


def test_reverted_value_creates_new_version_but_unchanged_value_does_not(report):
    feed = [
        make_feed_record(run_day, 3, delay=delay)
        for run_day, delay in [(4, 0), (5, None), (6, None), (7, 0)]
    ] + [make_feed_record(6, 4)]
    columns = ["day", "version_no", "valid_from", "valid_to", "departure_delay"]
    assert report(
        "flight_version_history", [make_record(1), make_record(3)], feed, columns
    ) == [
        (1, 1, None, None, 0),
        (3, 1, None, 5, 0),
        (3, 2, 5, 7, None),
        (3, 3, 7, None, 0),
        (4, 1, 6, None, 0),
    ]


def test_omitted_flight_is_reported_for_each_run_covering_its_date(report):
    feed = [
        make_feed_record(5, 3, tail="N2"),
        make_feed_record(6, 3, tail="N3"),
        make_feed_record(7, 3, airline=""),
        make_feed_record(7, 6),
    ]
    columns = ["run_date", "tail_number", "stored_source"]
    assert report(
        "feed_omitted_flights", [make_record(2), make_record(3)], feed, columns
    ) == [
        (5, "N1", "history.csv"),
        (6, "N1", "history.csv"),
        (6, "N2", "run 5"),
    ]


def test_corrections_are_counted_by_arrival_lag(report):
    feed = [
        make_feed_record(4, 3),
        make_feed_record(5, 3, delay=5),
        make_feed_record(5, 4),
        make_feed_record(10, 3, delay=0),
        make_feed_record(11, 4, delay=None),
        make_feed_record(11, 3),
    ]
    assert report("correction_lag", [make_record(3)], feed) == [
        (1, 1, 1, 0, 0.0),
        (2, 0, 1, 1, 1 / 3),
        (7, 0, 2, 2, 1.0),
        (8, 0, 1, 0, 1.0),
    ]


def test_hourly_availability_sums_overlapping_flights_and_clamps_ground_time_at_zero(
    report,
):
    flights = [
        make_record(at=930),
        make_record(at=910, elapsed=50, flight_number=2),
        make_record(at=1000, elapsed=15, tail="N2"),
    ]
    hourly_rows = report("hourly_availability", flights)
    assert [row[:4] for row in hourly_rows] == [
        (3, "AA", hour, 2) for hour in range(24)
    ]
    assert [row[4:] for row in hourly_rows] == [(0, 120, 2)] * 9 + [
        (80, 60, 1),
        (45, 75, 0),
    ] + [(0, 120, 2)] * 13


def test_peak_fleet_counts_distinct_tails_and_excludes_arrival_minute(report):
    flights = [
        make_record(at=900),
        make_record(at=905, elapsed=20),
        make_record(at=1000, tail="N2"),
        make_record(at=1059, tail="N3"),
    ]
    flights += [
        make_record(at=900, tail=None),
        make_record(at=2350, tail="N4"),
        make_record(4, elapsed=None),
    ]
    assert report("peak_fleet_in_use", flights) == [(3, "AA", 2, 659), (4, "AA", 1, 0)]


def test_diversion_with_null_times_overstates_availability_or_omits_aircraft(report):
    flights = [make_record(at=at, elapsed=None, diverted=1) for at in (600, 700)] + [
        make_record(airline="BB")
    ]
    flights += [
        make_record(tail="N2", delay=None, diverted=1),
        make_record(tail="N3", diverted=1),
        make_record(4, elapsed=None),
    ]
    assert report("diversion_exposure", flights) == [(3, "AA", 3, 1, 1)]


def test_identity_groups_link_corrections_transitively_and_exclude_unknown_tails(
    report,
):
    feed = [
        make_feed_record(5, 3, tail="N2"),
        make_feed_record(5, 3, tail="N2", at=910, ingested_at=datetime(2024, 2, 2)),
    ]
    feed += [make_feed_record(5, 3, tail="N3", origin_airport="ELSE")] + [
        make_feed_record(5, 4, tail=None, at=at) for at in (600, 700)
    ]
    columns = [
        "tail_number",
        "scheduled_departure",
        "group_size",
        "lead_tail_number",
        "lead_scheduled_departure",
    ]
    assert report("flight_identity_groups", [make_record()], feed, columns) == [
        ("N1", 900, 3, "N2", 910),
        ("N2", 900, 3, "N2", 910),
        ("N2", 910, 3, "N2", 910),
    ]


def test_clock_offsets_accumulate_along_routes_from_busiest_airport(report):
    routes = [
        ("H", "E", 2300, 100),
        ("H", "E", 900, 1100),
        ("H", "E", 900, 1005),
        ("F", "E", 900, 800),
    ]
    routes += [("H", "W", 900, 800), ("H", "W", 900, 900), ("X", "Y", 900, 1000)]
    route_columns = [
        "origin_airport",
        "destination_airport",
        "departure_time",
        "arrival_time",
    ]
    flights = [
        make_record(flight_number=i, **dict(zip(route_columns, route)))
        for i, route in enumerate(routes)
    ]
    assert report("airport_clock_offsets", flights) == [
        ("E", 1, "H", 60),
        ("F", 2, "E", 180),
        ("H", 0, None, 0),
        ("W", 1, "H", -120),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]


def test_unexplained_move_requires_two_different_non_null_airports(report):
    legs = [
        (600, "A", "B"),
        (800, "B", "C"),
        (1000, "D", None),
        (1200, "E", "F"),
        (1300, "G", "H"),
    ]
    flights = [
        make_record(at=at, origin_airport=origin, destination_airport=dest)
        for at, origin, dest in legs
    ]
    flights += [row | {"tail_number": None} for row in flights]
    assert report("unexplained_moves", flights) == [
        ("N1", datetime(2024, 1, 3, 9), datetime(2024, 1, 3, 10), 60, "C", "D")
    ]


def test_rejected_run_does_not_publish_or_revise_vintages(report):
    feed = (
        make_valid_run(11)
        + make_valid_run(12, {10: 500}, at=1500)[1:]
        + make_valid_run(13, {10: 100})
    )
    vintages = report("availability_vintages", [make_record(1)], feed)
    assert {run_day for run_day, *_ in vintages} == {11, 13}
    jan_10_vintages = [row for row in vintages if row[1] == 10]
    assert jan_10_vintages == [
        (11, 10, "AA", 1380, 480, None),
        (13, 10, "AA", 1340, 480, -40),
    ]


def test_vintage_totals_match_daily_job_ledger(spark, messy_dir):
    job = common.create_daily_job(
        spark, messy_dir, read_input(spark, messy_dir, "flight_feed")
    )
    job.run()
    grouped_vintages = queries.ground_time.availability_vintages(
        spark, messy_dir
    ).groupBy("run_date", "flight_date")
    ledger_rows = values(
        job.lake.ledger.read(), "run_date", "flight_date", "availability"
    )
    assert values(grouped_vintages.sum("availability")) == ledger_rows


@pytest.mark.parametrize(
    "faulty",
    [[], make_valid_run(13, distance=1609) + make_valid_run(15, {5: 1, 9: 1}) * 2],
    ids=["sound", "with faulty runs"],
)
def test_rejected_or_fully_changed_run_counts_toward_feed_volume_but_not_staleness(
    report, faulty
):
    # Jan 10 is corrected with a 2-day lag and Jan 7 with a 7-day lag. Jan 12 first arrives with a 2-day lag.
    feed = (
        make_valid_run(11)
        + make_valid_run(12, {10: 70})
        + make_valid_run(14, {10: 70, 7: 80})
    )
    rows_per_day = (len(feed) + len(faulty)) // 10
    assert report(
        "feed_length_tradeoff",
        [make_record(day) for day in range(1, 11)],
        feed + faulty,
    ) == [
        (days, days * rows_per_day, (days < 2) + (days < 7), int(days < 2))
        for days in range(1, 11)
    ]
