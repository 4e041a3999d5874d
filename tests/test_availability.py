"""Check ground time against hand-calculated results for a table covering 1 to 5 January."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundtime.operators import availability, timeline
from groundtime.operators.availability import AllocationPolicy
from groundtime.operators.calendar import DateRange, affected_dates
from groundtime.operators.mastering import master
from tests.support import make_df, january, make_record, values

DAYS = DateRange(january(1), january(5))

# Flights are (day, airline, tail, scheduled HHMM, delay, elapsed).
# Expected rows are (day, airline, daily ground minutes, night ground minutes).
CASES = {
    "by day": ([(3, "AA", "N1", 900, 10, 120)], [(3, "AA", 1320, 480)]),
    "leaves before midnight": (
        [(3, "AA", "N1", 5, -11, 194)],
        [(2, "AA", 1434, 286), (3, "AA", 1252, 480)],
    ),
    "lands after midnight": (
        [(3, "AA", "N1", 2300, 30, 300)],
        [(3, "AA", 1410, 180), (4, "AA", 1170, 480)],
    ),
    "lands at midnight": ([(3, "AA", "N1", 2200, 0, 120)], [(3, "AA", 1320, 420)]),
    "night after an idle day": ([(3, "AA", "N1", 500, 0, 60)], [(3, "AA", 1380, 480)]),
    "night after a flying day": (
        [(2, "AA", "N1", 900, 0, 10), (3, "BB", "N1", 500, 0, 60)],
        [(2, "AA", 1430, 420), (3, "BB", 1380, 480)],
    ),
    "scheduled at 2400": ([(3, "AA", "N1", 2400, 0, 60)], [(3, "AA", 1380, 480)]),
    "over a day late": ([(3, "AA", "N1", 2300, 1400, 300)], [(4, "AA", 1340, 480)]),
    "day stops at zero": (
        [(3, "AA", "N1", 600, 0, 800), (3, "AA", "N1", 700, 0, 800)],
        [(3, "AA", 0, 480)],
    ),
    "night stops at zero": (
        [(3, "AA", "N1", 2300, 0, 300), (3, "AA", "N1", 2310, 0, 300)],
        [(3, "AA", 1330, 0), (4, "AA", 950, 480)],
    ),
    "most minutes wins": (
        [(3, "AA", "N1", 800, 0, 100), (3, "BB", "N1", 1200, 0, 200)],
        [(3, "BB", 1140, 480)],
    ),
    "lowest code wins": (
        [(3, "BB", "N1", 800, 0, 100), (3, "AA", "N1", 1200, 0, 100)],
        [(3, "AA", 1240, 480)],
    ),
    "a fleet adds up": (
        [(3, "AA", "N1", 900, 0, 120), (3, "AA", "N2", 1000, 0, 60)],
        [(3, "AA", 2700, 960)],
    ),
    "missing times": (
        [(3, "AA", "N1", 900, None, None), (3, "AA", "N2", 900, 5, None)],
        [],
    ),
    "no duration": ([(3, "AA", "N1", 900, 0, 0), (3, "AA", "N2", 2330, 0, -35)], []),
    "first day": ([(1, "AA", "N1", 5, -11, 194)], [(1, "AA", 1252, 480)]),
    "last day": ([(5, "AA", "N1", 2300, 30, 300)], [(5, "AA", 1410, 180)]),
    "absurd times": (
        [(5, "AA", "N1", 1200, 0, 2**31 - 1), (3, "AA", "N2", 900, 2**31 - 1, 60)],
        [(5, "AA", 720, 0)],
    ),
}


@pytest.fixture(scope="module")
def gold_of_all_cases(spark):
    """Compute Gold rows for all cases in one job, isolating each case by prefixing its airlines and tail numbers."""
    records = [
        make_record(
            day,
            scheduled,
            delay,
            elapsed,
            tail=f"{case}/{tail}",
            airline=f"{case}/{airline}",
        )
        for case, (flights, _) in CASES.items()
        for day, airline, tail, scheduled, delay, elapsed in flights
    ]
    return values(
        availability.compute_daily_availability(master(make_df(spark, records)), DAYS)
    )


@pytest.mark.parametrize("case", CASES)
def test_gold_daily_availability(gold_of_all_cases, case):
    expected = [
        (january(day), f"{case}/{airline}", *minutes)
        for day, airline, *minutes in CASES[case][1]
    ]
    assert [
        row for row in gold_of_all_cases if row[1].startswith(f"{case}/")
    ] == expected


def test_allocation_policy_supports_custom_date_offsets_and_night_window(spark):
    delayed_df = master(
        make_df(spark, [make_record(3, at=2300, delay=1400, elapsed=300)])
    )
    policy = AllocationPolicy(
        day_shifts=(0, 1, 2),
        night_shifts=(0, 1),
        night_start=22 * 60,
        night_minutes=240,
    )
    assert values(
        availability.compute_daily_availability(delayed_df, DAYS, policy)
    ) == [
        (january(4), "AA", 1340, 20),
        (january(5), "AA", 1240, 240),
    ]


def test_ground_stays_exclude_gaps_covered_by_multi_day_flight(spark):
    flights = [
        make_record(day=1, at=800),
        make_record(day=1, at=830, elapsed=3000, destination_airport="FAR"),
        make_record(day=1),
    ]
    flights += [
        make_record(day=2, at=600),
        make_record(day=2, at=1200),
        make_record(day=3, at=900),
        make_record(day=3, at=1200),
    ]
    stays_df = timeline.ground_stays(master(make_df(spark, flights)))
    assert values(
        stays_df.selectExpr("landed % 1440", "leaves - landed", "landed_at")
    ) == [(10 * 60 + 30, 90, "FAR")]


def test_nested_and_adjacent_flights_produce_no_ground_stay(spark):
    flights = [
        make_record(at=800, elapsed=300),
        make_record(at=900, elapsed=30),
        make_record(at=1300),
        make_record(at=1500),
    ]
    stays_df = timeline.ground_stays(master(make_df(spark, flights)))
    assert values(stays_df.selectExpr("landed % 1440", "leaves % 1440")) == [
        (14 * 60, 15 * 60)
    ]


def test_night_slot_ties_resolve_to_earliest_and_fully_occupied_night_has_no_slot(
    spark,
):
    flights = [
        make_record(),
        make_record(day=4, at=200, elapsed=120),
        make_record(at=2200, elapsed=540, tail="N2"),
    ]
    slots_df = timeline.longest_night_slots(
        master(make_df(spark, flights)), DateRange(january(3), january(3))
    )
    assert values(slots_df) == [
        (january(3), "N1", datetime(2024, 1, 3, 23), 180),
        (january(3), "N2", None, 0),
    ]


def test_extreme_duration_overlaps_each_later_flight_once(spark):
    flights = [
        make_record(day=1, elapsed=2**31 - 1),
        make_record(day=4),
        make_record(day=5, delay=10**6, elapsed=45),
    ]
    overlaps_df = timeline.find_overlapping_flights(
        master(make_df(spark, flights)), DAYS
    )
    assert values(overlaps_df, "second_flight_date", "overlap_minutes") == [
        (january(4), 60),
        (january(5), 45),
    ]


@settings(database=None)
@given(stored=st.sets(st.integers(2, 30)), changed=st.sets(st.integers(2, 30)))
def test_affected_dates_cover_every_date_that_can_change(stored, changed):
    def get_contributing_days(dates, day):
        return {
            other
            for other in dates
            if abs(other - day) <= 1 and min(dates) <= day <= max(dates)
        }

    merged = stored | changed
    expected_affected = {
        day
        for day in range(1, 32)
        if get_contributing_days(merged, day) & changed
        or get_contributing_days(merged, day) != get_contributing_days(stored, day)
    }
    affected = {
        day.day for day in affected_dates(map(january, changed), map(january, merged))
    }
    assert expected_affected <= affected
    assert len(affected - expected_affected) <= 2
