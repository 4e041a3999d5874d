"""Tests for queries on tables with schema drift: a missing key column or extra, undeclared columns."""

import pyarrow.parquet as pq
import pytest

from groundtime.operators.gates import GateError
from groundtime.plans import backfill, history
from groundtime.queries import feed, flights, profile
from groundtime.schema import (
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    LINES_SCHEMA,
    REQUIRED_HEADERS,
    header_to_column,
    column_to_header,
)
from groundtime.sources.lake import Lake
from tests.support import (
    arrow_table,
    data_files,
    make_df,
    january,
    make_record,
    values,
    write_sources,
)


def make_valid_run(day):
    return arrow_table(
        [
            make_record(day - age, elapsed=day, run_date=january(day))
            for age in range(1, 11)
        ],
        FEED_SCHEMA,
    )


@pytest.mark.parametrize(
    "sound_days", [[], [12]], ids=["the whole feed", "one file of it"]
)
def test_feed_with_missing_key_column_is_never_merged(spark, tmp_path, sound_days):
    pq.write_table(
        arrow_table([make_record(1)], BRONZE_SCHEMA), tmp_path / "flights.parquet"
    )
    feed_dir = tmp_path / "flight_feed.parquet"
    feed_dir.mkdir()
    pq.write_table(
        make_valid_run(11).drop_columns("tail_number"), feed_dir / "keyless.parquet"
    )
    for day in sound_days:
        pq.write_table(make_valid_run(day), feed_dir / "sound.parquet")

    with pytest.raises(GateError, match="The feed lacks the columns tail_number"):
        flights.flights_upsert(spark, str(tmp_path))
    verdicts = values(
        feed.feed_run_verdicts(spark, str(tmp_path)), "run_date", "reasons"
    )
    assert verdicts == [
        (january(11), "MISSING_KEY_COLUMNS"),
        *((january(day), "") for day in sound_days),
    ]
    gold = values(feed.daily_feed_run(spark, str(tmp_path)), "availability")
    assert gold == [(1380,)] + [(1428,)] * 10 * len(sound_days)


def test_reports_compare_undeclared_columns(spark, tmp_path):
    stored = [make_record(gate="A1"), make_record(gate="B2")]
    correction = [make_record(gate="C3", fuel=9, run_date=january(5))]
    pq.write_table(
        arrow_table(stored, f"{BRONZE_SCHEMA}, gate string"),
        tmp_path / "flights.parquet",
    )
    pq.write_table(
        arrow_table(correction, f"{FEED_SCHEMA}, fuel int, gate string"),
        tmp_path / "flight_feed.parquet",
    )

    assert values(
        profile.duplicate_keys(spark, str(tmp_path)),
        "distinct_rows",
        "differing_columns",
    ) == [(2, "gate")]
    changes = values(
        feed.flight_change_log(spark, str(tmp_path)),
        "column_name",
        "old_value",
        "new_value",
    )
    assert changes == [("fuel", None, "9"), ("gate", "A1", "C3")]
    assert values(flights.flights_upsert(spark, str(tmp_path)), "gate", "fuel") == [
        ("C3", 9)
    ]


def test_headers_round_trip_through_unique_lowercase_identifiers():
    headers = [
        "GATE",
        "gate",
        "Gate",
        "",
        "a.b `c`",
        "SOURCE",
        "remarks",
        "点検",
        "_X",
        "HEADED_00",
    ]
    names = [header_to_column(header) for header in headers]
    assert names[0] == "gate"
    assert all(name.isidentifier() and name.islower() for name in names)
    assert [column_to_header(name) for name in names] == headers


def test_late_files_add_columns_only_to_their_partitions_and_survive_history_reload(
    spark, lake
):
    write_sources(lake, [make_record(1), make_record(9)])
    history.refresh(lake)
    unaffected_files = data_files(lake.silver)[january(9)]
    for day, column in [(2, "GATE"), (3, "FUEL"), (2, "GATE")]:
        lines = [",".join([*REQUIRED_HEADERS, column]), f"2024,1,{day},AA,1,N1,900,x"]
        backfill.load_files(
            lake,
            make_df(
                spark, [(column, *line) for line in enumerate(lines, 1)], LINES_SCHEMA
            ),
            column,
        )

    expected = [(1, None, None), (2, "x", None), (3, None, "x"), (9, None, None)]
    assert data_files(lake.silver)[january(9)] == unaffected_files
    assert (
        values(lake.late_files.typed.read_batches(), "day", "gate", "fuel")
        == expected[1:3]
    )
    assert (
        values(Lake(spark, lake.root).silver.read(), "day", "gate", "fuel") == expected
    )
    history.refresh(lake, ["silver"])
    assert values(lake.silver.read(), "day", "gate", "fuel") == expected
