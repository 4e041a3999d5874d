"""Tests for approximate queries: sketches are checked against exact counts, and models against held-out days."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groundtime.models import durations, forecast, free_nights, usage
from groundtime.operators import rotations
from groundtime.operators.calendar import DateRange
from groundtime.operators.mastering import master
from groundtime.queries import catalog, flights, operations, predictions, profile, sql
from groundtime.schema import SOURCE_COLUMNS
from groundtime.sources.lake import GOLD_SCHEMA
from tests.support import (
    connect_duckdb,
    make_df,
    january,
    make_record,
    values,
    write_data_dir,
)


def query_exact_results(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            sql.expand(f"with stored as (${{silver}}) {statement}")
        ).fetchall()


def assert_estimates(result_df, expected):
    """Compare (key, key, exact count, distinct count) rows, allowing the distinct count to be off by 5% or 2."""
    for (*keys, estimate), (*expected_keys, distinct_count) in zip(
        values(result_df), sorted(expected), strict=True
    ):
        assert keys == expected_keys
        assert abs(estimate - distinct_count) <= (
            max(0.05 * distinct_count, 2) if distinct_count > 20 else 0
        )


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(set(catalog()) - set(sql.names())))
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert catalog()[name](spark, empty_dir).collect() == []


def test_distinct_values_per_column(spark, data_dir):
    queries = [
        f"select make_date(year, month, 1), '{name}', count({name}), count(distinct {name}) from flights group by 1"
        for name in SOURCE_COLUMNS
    ]
    assert_estimates(
        profile.approx_column_profile(spark, data_dir),
        query_exact_results(data_dir, " union all ".join(queries)),
    )


def test_active_fleet(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """
        , flown as (select * from (${spans}) where tail_number != 'UNKNOWN')
        select days.flight_date, airline, flight_count, count(distinct tail_number)
        from (select flight_date, airline, count(*) as flight_count from flown group by all) days
        join flown using (airline)
        where days.flight_date - flown.flight_date between 0 and 27 group by all
        """,
    )
    assert_estimates(operations.approx_active_fleet(spark, data_dir), expected)


def test_ground_time_quantiles(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """
        select date_trunc('month', flight_date)::date, airline, list(availability), list(night_availability)
        from (${aircraft_days}) where tail_number != 'UNKNOWN' group by all
        """,
    )
    result = values(operations.approx_ground_time_quantiles(spark, data_dir))
    for (*keys, count, p10, p50, p90, night_p10), (*expected_keys, days, nights) in zip(
        result, sorted(expected), strict=True
    ):
        assert (keys, count) == (expected_keys, len(days))
        quantiles = [
            (p10, 0.1, days),
            (p50, 0.5, days),
            (p90, 0.9, days),
            (night_p10, 0.1, nights),
        ]
        for estimate, probability, minutes in quantiles:
            ranks = [
                rank
                for rank, value in enumerate(sorted(minutes), start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.25), ("sf0.01", 1.25), ("sf0.1", 0.9)]
)
def test_forecast_error_against_airline_mean_baseline(spark, data_root, scale, allowed):
    gold = query_exact_results(data_root / scale, "${gold}")
    cutoff = max(gold)[0] - timedelta(days=14)
    training = defaultdict(list)
    for day, airline, *minutes in gold:
        if day <= cutoff:
            training[airline].append(minutes)

    result = values(predictions.availability_forecast(spark, str(data_root / scale)))
    assert [row[:4] for row in result] == sorted(
        row for row in gold if row[0] > cutoff and row[1] in training
    )
    actual = np.array([row[2:4] for row in result])
    forecasts = np.array([row[4:] for row in result])
    baseline = np.array([np.mean(training[row[1]], axis=0) for row in result])
    assert np.all(
        abs(forecasts - actual).sum(axis=0)
        <= allowed * abs(baseline - actual).sum(axis=0)
    )


def test_forecast_avoids_holdout_leakage_and_handles_single_training_day(spark):
    gold = [
        (january(1), "AA", 1000, 0),
        (january(30), "AA", 5, 5),
        (january(30), "NEW", 7, 7),
    ]
    assert values(forecast.backtest(make_df(spark, gold, GOLD_SCHEMA))) == [
        (january(30), "AA", 5, 5, 1000.0, 0.0)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicted_durations_outperform_schedule_baseline(spark, data_root, scale):
    ((count, schedule_mae),) = query_exact_results(
        data_root / scale,
        """
        select count(elapsed_time - scheduled_time), avg(abs(elapsed_time - scheduled_time))
        from stored where flight_date > (select max(flight_date) - 28 from stored)
        """,
    )
    result = predictions.elapsed_time_outliers(spark, str(data_root / scale)).collect()
    errors = [abs(row.elapsed_time - row.predicted_minutes) for row in result]
    assert len(result) == count
    assert np.mean(errors) <= 0.9 * schedule_mae
    assert all(
        row.implausible == (row.elapsed_time <= 0 or error > 60)
        for row, error in zip(result, errors)
    )


@pytest.mark.parametrize("overruns", [[], [5], [5, -20, 40]])
def test_predicted_duration_is_positive_for_unseen_and_null_airports(spark, overruns):
    training = [
        make_record(
            1,
            elapsed=60 + extra,
            scheduled_time=60,
            origin_airport=f"A{extra}",
            at=extra,
        )
        for extra in overruns
    ]
    held_out = [
        make_record(
            30,
            scheduled_time=60,
            origin_airport=None,
            destination_airport="",
            airline="NEW",
        ),
        make_record(31, scheduled_time=-100, elapsed=0),
    ]
    result_df = durations.backtest(
        master(make_df(spark, training + held_out)), DateRange(january(1), january(31))
    )
    (_, predicted_minutes, is_implausible), outlier_row = values(
        result_df, "day", "predicted_minutes", "implausible"
    )
    assert 40 <= predicted_minutes <= 100
    assert not is_implausible
    assert outlier_row == (31, 1.0, True)


def test_free_nights_are_ranked_above_busy_nights(spark, sample_dir):
    expected = query_exact_results(
        sample_dir,
        """
        select flight_date, tail_number, airline, night_availability = 480 from (${aircraft_days})
        where tail_number != 'UNKNOWN' and (select max(flight_date) from stored) - flight_date between 1 and 28
        """,
    )
    result = values(predictions.free_night_prediction(spark, sample_dir))
    assert [row[:4] for row in result] == sorted(expected)
    assert all(0 <= row[4] <= 1 for row in result)
    free_scores, busy_scores = (
        np.array([row[4] for row in result if row[3] is label])
        for label in (True, False)
    )
    area_under_curve = (np.sign(free_scores[:, None] - busy_scores).mean() + 1) / 2
    assert area_under_curve >= 0.7


def test_history_features_use_only_prior_nights(spark):
    schema = "flight_date date, tail_number string, airline string, night_availability bigint"
    nights = [(january(1), tail, "AA", 480) for tail in ("N1", "N2")]
    nights += [(january(8), "N1", "AA", 480), (january(8), "N2", "AA", 0)]
    examples = values(
        free_nights.build_examples(make_df(spark, nights, schema)),
        "flight_date",
        "habits",
    )
    cold_start_features, _, free_night_features, busy_night_features = (
        features for _, features in examples
    )
    assert not any(cold_start_features)
    assert (
        free_night_features
        == busy_night_features
        == pytest.approx([math.log(3)] * len(cold_start_features))
    )


def test_usage_clusters_have_low_within_cluster_variance(spark, sample_dir):
    expected = query_exact_results(
        sample_dir,
        """
        select tail_number, avg(availability) / 1440, avg(night_availability) / 480,
               count(*) / (select max(flight_date) - min(flight_date) + 1 from stored)
        from (${aircraft_days}) where tail_number != 'UNKNOWN' group by 1
        """,
    )
    result = values(predictions.aircraft_usage_clusters(spark, sample_dir))
    points = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert points == pytest.approx(np.array([row[1:] for row in sorted(expected)]))
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    quartiles = np.array_split(points[np.argsort(points[:, 2], kind="stable")], 4)
    assert ((points - centroids[labels]) ** 2).sum() <= sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in quartiles
    )


@pytest.mark.parametrize("kinds", [1, 4])
def test_few_distinct_usage_profiles_get_separate_clusters(spark, kinds):
    shares_df = make_df(
        spark,
        [(0.5,)] * 200
        + [(0.5 + offset,) for offset in (0.001, 0.002, 0.4)][: kinds - 1],
        "share double",
    )
    clustered_df = usage.cluster_aircraft(
        shares_df.withColumns({name: F.col("share") for name in usage.SHARES})
    )
    assert len(set(values(clustered_df, "cluster_id"))) == kinds


def make_leg(tail, departure, route, **columns):
    return make_record(
        at=departure,
        tail=tail,
        origin_airport=route[0],
        destination_airport=route[1],
        **columns,
    )


def proposals_for(spark, records, **options):
    return rotations.propose_tail_numbers(
        master(make_df(spark, records)), DateRange(january(2), january(4)), **options
    )


def test_suspect_flight_is_matched_to_aircraft_with_rotation_gap(spark):
    records = [
        make_leg("N1", 600, "AB"),
        make_leg(None, 800, "BC"),
        make_leg("N1", 1000, "CA"),
    ]
    records += [make_leg("N2", 600, "DE"), make_leg("N2", 1000, "FD")]
    records += [
        make_leg("N3", 730, "GH"),
        make_leg("N3", 815, "EF"),
        make_leg("N3", 900, "HG"),
        make_leg(None, 1500, "BC"),
    ]
    proposals_df = proposals_for(spark, records)
    assert values(
        proposals_df,
        "scheduled_departure",
        "problem",
        "proposed_tail",
        "idle_before",
        "idle_after",
    ) == [
        (800, "UNKNOWN_TAIL", "N1", 60, 60),
        (815, "DOUBLE_BOOKED", "N2", 75, 45),
        (1500, "UNKNOWN_TAIL", None, None, None),
    ]


def test_only_overlapping_flights_are_double_booked_regardless_of_flight_count(spark):
    frequent_legs = [
        make_leg(
            "N1", 0, ["AB", "BA"][n % 2], delay=20 * n, elapsed=10, flight_number=n
        )
        for n in range(72)
    ]
    overnight_legs = [
        make_leg("N2", 2330, "AB", day=2),
        make_leg("N2", 10, "XY"),
        make_leg("N2", 600, "BA", day=4),
    ]
    assert values(
        proposals_for(spark, frequent_legs + overnight_legs),
        "origin_airport",
        "problem",
    ) == [("X", "DOUBLE_BOOKED")]


@pytest.mark.parametrize(("aircraft", "minutes_apart"), [(5, 0), (5, 10), (150, 0)])
def test_flights_are_matched_to_distinct_aircraft_while_candidates_remain(
    spark, aircraft, minutes_apart
):
    records = [
        make_leg(
            tail, departure, route, flight_number=number, delay=number * minutes_apart
        )
        for number in range(aircraft)
        for tail, departure, route in [
            (f"N{number}", 600, "AB"),
            (None, 720, "BC"),
            (f"N{number}", 840, "CA"),
        ]
    ]
    proposed = values(proposals_for(spark, records, lane_size=32), "proposed_tail")
    assert proposed == sorted((f"N{number}",) for number in range(aircraft))


def test_flight_falls_back_to_second_candidate_when_first_is_taken(spark):
    records = [make_leg(None, 1200, "BC", day=2), make_leg(None, 1200, "BC", day=3)]
    for tail, departure in [("N1", 600), ("N2", 900)]:
        records += [
            make_leg(tail, 600, "AB", day=2),
            make_leg(tail, departure, "CA", day=4),
        ]
    proposed = values(proposals_for(spark, records), "flight_date", "proposed_tail")
    assert proposed == [(january(2), "N1"), (january(3), "N2")]


def test_match_rate_does_not_degrade_at_30x_fleet_density(
    spark, data_root, tmp_path_factory
):
    records = pq.read_table(data_root / "sf0.001" / "flights.parquet").to_pylist()
    get_key = itemgetter(
        "month", "day", "airline", "flight_number", "scheduled_departure"
    )
    records_by_key = {get_key(row): row for row in records if row["tail_number"]}
    masked_keys = set(random.Random(0).sample(sorted(records_by_key), 100))

    def compute_match_rate(copies):
        fleet = [
            row
            | {"flight_number": row["flight_number"] * 100 + copy, "tail_number": tail}
            for key, row in records_by_key.items()
            for copy in range(copies)
            for tail in [None if key in masked_keys else f"{row['tail_number']}-{copy}"]
        ]
        result_df = flights.rotation_repair(
            spark, write_data_dir(tmp_path_factory.mktemp("fleet"), flights=fleet)
        )
        return (
            result_df.filter("problem = 'UNKNOWN_TAIL'")
            .selectExpr("count(proposed_tail) / count(*)")
            .first()[0]
        )

    assert compute_match_rate(30) >= compute_match_rate(1) >= 0.8


def test_masked_and_swapped_tail_numbers_are_recovered(spark, sample_dir, tmp_path):
    records = pq.read_table(f"{sample_dir}/flights.parquet").to_pylist()
    key_columns = [
        "year",
        "month",
        "day",
        "airline",
        "flight_number",
        "scheduled_departure",
    ]
    records_by_key = {tuple(row[name] for name in key_columns): row for row in records}
    flown_keys = [
        key
        for key, row in records_by_key.items()
        if row["tail_number"] and (row["elapsed_time"] or 0) > 0
    ]
    rng = random.Random(0)
    true_tails = {
        key: records_by_key[key]["tail_number"] for key in rng.sample(flown_keys, 300)
    }
    for index, key in enumerate(true_tails):
        records_by_key[key]["tail_number"] = (
            records_by_key[rng.choice(flown_keys)]["tail_number"] if index % 2 else None
        )

    result_df = flights.rotation_repair(
        spark, write_data_dir(tmp_path, flights=list(records_by_key.values()))
    )
    is_correct = defaultdict(list)
    for row in result_df.filter("proposed_tail is not null").collect():
        key = (
            *row.flight_date.timetuple()[:3],
            row.airline,
            row.flight_number,
            row.scheduled_departure,
        )
        if key in true_tails:
            is_correct[row.problem].append(row.proposed_tail == true_tails[key])
    assert np.mean(is_correct["UNKNOWN_TAIL"] + is_correct["DOUBLE_BOOKED"]) >= 0.95
    assert sum(is_correct["UNKNOWN_TAIL"]) >= 0.8 * 150
    # A swapped tail number is only detectable if the other aircraft was flying at the same time.
    assert sum(is_correct["DOUBLE_BOOKED"]) >= 0.25 * 150
