from collections import Counter
from datetime import datetime

import pytest

from groundtime.operators import gates, mastering, merging
from groundtime.operators.gates import GateError
from groundtime.operators.merging import MergeRule
from groundtime.schema import BRONZE_SCHEMA, BUSINESS_KEY, REQUIRED_HEADERS
from groundtime.sources.inputs import read_input
from tests.support import (
    with_read_counter,
    make_feed_df,
    make_df,
    january,
    limits,
    get_executed_plan,
    make_record,
    values,
)

EARLIER = datetime(2024, 1, 31)
LATER = datetime(2024, 2, 2)


def test_keeps_top_ranked_record_regardless_of_input_order(spark):
    duplicate_pairs = [
        ({"ingested_at": LATER, "cancelled": 1}, {"cancelled": 0}),
        ({"origin_airport": "ZZZ"}, {"origin_airport": "AAA", "cancelled": 1}),
        ({"origin_airport": "ANC"}, {"origin_airport": "SEA"}),
        ({"origin_airport": None}, {"origin_airport": "AAA"}),
        ({"origin_airport": "ZZZ"}, {"origin_airport": "aaa"}),
        ({"delay": -5}, {"delay": 10}),
        ({"tail": None, "distance": 1}, {"tail": "UNKNOWN", "distance": 2}),
    ]
    records = [
        make_record(flight_number=number, remarks=remarks, **overrides)
        for number, pair in enumerate(duplicate_pairs)
        for remarks, overrides in zip(["winner", "loser"], pair)
    ]
    for ordered in (records, records[::-1]):
        assert values(mastering.master(make_df(spark, ordered)), "remarks") == [
            ("winner",)
        ] * len(duplicate_pairs)


def test_exact_duplicates_get_consecutive_ranks(spark):
    rejects_df = mastering.get_rejected_records(
        mastering.rank_records(make_df(spark, [make_record()] * 3))
    )
    assert values(rejects_df, "row_rank", "reject_reason") == [
        (rank, "DUPLICATE_BUSINESS_KEY") for rank in (2, 3)
    ]


def test_surviving_and_rejected_rows_reconcile_with_input(spark, messy_dir):
    records_df = read_input(spark, messy_dir, "flights")
    rejects_df = mastering.get_rejected_records(mastering.rank_records(records_df))
    output_rows = values(mastering.master(records_df), *records_df.columns) + values(
        rejects_df, *records_df.columns
    )
    assert Counter(output_rows) == Counter(
        values(records_df.fillna({"tail_number": "UNKNOWN"}))
    )


def test_column_pruning_preserves_surviving_values_and_narrows_scan(spark, messy_dir):
    records_df = read_input(spark, messy_dir, "flights")
    pruned_df = mastering.master(mastering.prune_columns(records_df, "elapsed_time"))
    assert "remarks" not in get_executed_plan(pruned_df)
    assert values(pruned_df) == values(mastering.master(records_df), *pruned_df.columns)


def test_undeclared_columns_pass_through_and_break_ties(spark):
    records_df = make_df(
        spark,
        [make_record(taxi_out=20), make_record(taxi_out=9)],
        f"{BRONZE_SCHEMA}, taxi_out int",
    ).drop("remarks")
    assert values(mastering.master(records_df), "taxi_out") == [(9,)]


def test_key_validation_reports_each_failed_check(spark):
    flights_df = mastering.prepare_records(
        make_df(
            spark,
            [
                make_record(tail=" "),
                make_record(day=32),
                make_record(),
                make_record(),
                make_record(tail="\t"),
            ],
        )
    )
    with pytest.raises(
        GateError,
        match="checks: blank_tail_number = 1, blank_flight_date = 1, repeated_keys = 1$",
    ):
        gates.require_valid_key(flights_df)


def test_all_missing_columns_are_reported_in_key_order():
    header = [
        "airline",
        *(name for name in REQUIRED_HEADERS if name not in ("AIRLINE", "DAY")),
    ]
    with pytest.raises(GateError, match="lacks the columns DAY, AIRLINE$"):
        gates.require_columns(header, REQUIRED_HEADERS, "The file")


def test_merge_updates_and_inserts_but_never_deletes(spark):
    history = [make_record(flight_number=number) for number in (1, 2, 3, 4)] + [
        make_record(flight_number=5, tail="UNKNOWN")
    ]
    target_df = mastering.master(make_df(spark, history))
    feed_df = make_feed_df(
        spark,
        [
            make_record(flight_number=1, delay=30, ingested_at=EARLIER),
            make_record(flight_number=2, source="resent.csv"),
            make_record(flight_number=4, delay=None),
            make_record(flight_number=5, tail=None, delay=7),
            make_record(flight_number=5, tail="N9"),
            make_record(flight_number=6, airline=" "),
        ],
    )
    assert values(
        merging.merge(target_df, feed_df),
        "flight_number",
        "tail_number",
        "departure_delay",
        "outcome",
    ) == [
        (1, "N1", 30, "changed"),
        (2, "N1", 0, "unchanged"),
        (3, "N1", 0, "omitted"),
        (4, "N1", None, "changed"),
        (5, "N9", 0, "inserted"),
        (5, "UNKNOWN", 7, "changed"),
    ]
    upserted_df = merging.upsert(target_df, feed_df)
    assert values(upserted_df) == values(
        merging.merge(target_df, feed_df).drop("outcome")
    )
    assert values(merging.upsert(upserted_df, feed_df)) == values(upserted_df)
    assert values(merging.upsert(target_df, feed_df.limit(0))) == values(target_df)


@pytest.mark.parametrize(
    ("rule", "replaced"),
    [
        (MergeRule.FEED_WINS, [1, 2, 3, 4]),
        (MergeRule.LATEST_RUN_WINS, [1, 3, 4]),
        (MergeRule.BEST_FEED_ROW_WINS, [1, 2]),
    ],
)
def test_merge_rule_determines_which_matched_rows_are_updated(spark, rule, replaced):
    target_records = [
        make_record(flight_number=1, run_date=None, ingested_at=LATER),
        make_record(flight_number=2, run_date=january(21), ingested_at=EARLIER),
        make_record(flight_number=3, run_date=january(19), ingested_at=LATER),
        make_record(flight_number=4, run_date=january(20)),
    ]
    feed_df = make_feed_df(
        spark,
        [make_record(flight_number=number, delay=99) for number in (1, 2, 3, 4)],
        january(20),
    )
    merged_df = merging.merge(
        mastering.master(make_feed_df(spark, target_records)), feed_df, rule
    )
    assert values(merged_df.filter("departure_delay = 99"), "flight_number") == [
        (number,) for number in replaced
    ]


def test_upsert_rejects_feed_missing_key_column(spark):
    with pytest.raises(GateError, match=BUSINESS_KEY[-1]):
        merging.upsert(
            mastering.master(make_df(spark, [])),
            make_feed_df(spark, []).drop(BUSINESS_KEY[-1]),
        )


def test_ranking_skips_sampling_when_each_date_fits_one_partition(spark):
    history = [
        make_record(day, flight_number=number)
        for day in range(1, 21)
        for number in (1, 1, 2)
    ]
    records_df, read_counter = with_read_counter(make_df(spark, history))
    with limits(spark, crowded_rows=2):
        assert Counter(values(mastering.rank_records(records_df), "row_rank")) == {
            (1,): 40,
            (2,): 20,
        }
    assert read_counter.value == 2 * len(history)


def test_feed_rejects_scans_valid_runs_twice(spark):
    records = [
        make_record(),
        make_record(cancelled=1),
        make_record(day=4),
        make_record(day=4, run_date=january(21)),
    ]
    feed_df, read_counter = with_read_counter(make_feed_df(spark, records))
    assert values(
        mastering.feed_rejects(feed_df, per_run=True), "day", "cancelled", "row_rank"
    ) == [(3, 1, 2)]
    assert read_counter.value == 2 * len(records)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"crowded_rows": 3, "broadcast_bytes": 0}],
    ids=["together", "crowded apart"],
)
def test_invalid_and_duplicate_rows_are_rejected_exactly_once(spark, sizes):
    # Synthetic data: blank and null keys, invalid dates, and duplicates of both.
    blank_keys = [
        make_record(airline=None),
        make_record(airline=None),
        make_record(tail=" "),
        make_record(flight_number=None),
        make_record(at=None),
    ]
    invalid_dates = [
        make_record(day=None),
        make_record(30, month=2),
        make_record(30, month=2),
    ]
    feed_df = make_feed_df(
        spark,
        [
            make_record(),
            make_record(tail="UNKNOWN"),
            *[make_record(tail=None)] * 4,
            *blank_keys,
            *invalid_dates,
        ],
    )
    with limits(spark, **sizes):
        rejects_df = mastering.feed_rejects(feed_df, per_run=True)
    assert ("slice" in get_executed_plan(rejects_df)) == bool(sizes)
    assert Counter(values(rejects_df, "reject_reason", "row_rank")) == {
        (mastering.BLANK_KEY, None): len(blank_keys),
        (mastering.NO_REAL_DATE, None): len(invalid_dates),
        **{(mastering.DUPLICATE_KEY, rank): 1 for rank in range(2, 6)},
    }
    assert values(rejects_df) == values(mastering.feed_rejects(feed_df))


@pytest.mark.parametrize(
    ("rows", "rejected"),
    [([], 0), ([make_record()], 0), ([make_record(airline="")], 1)],
)
def test_run_without_duplicate_keys_rejects_only_invalid_rows(spark, rows, rejected):
    assert (
        mastering.feed_rejects(make_feed_df(spark, rows), per_run=True).count()
        == rejected
    )
