from pathlib import Path

import pytest

from groundtime.operators import csv_lines, mastering
from groundtime.operators.gates import GateError
from groundtime.plans import history, landing
from groundtime.schema import LINES_SCHEMA, SOURCE_COLUMNS, SOURCE_TYPES
from groundtime.session import unless_configured
from groundtime.sources.csv_delivery import read_delivery
from groundtime.sources.inputs import read_input
from groundtime.sources.lake import Lake
from groundtime.sources.tables import Table
from tests.support import (
    data_files,
    make_df,
    sort_rows,
    january,
    make_record,
    values,
    write_csv,
    write_sources,
)

# Synthetic strings that a CSV reader or writer might corrupt.
EDGE_CASE_TEXTS = [" padded ", "\t", " ", 'a "quote", a comma', "back\\slash\\", '\\"']
EDGE_CASE_TEXTS += ["点検 🛠", "#", "null", "x" * 20_000, ""]


def expected_landed_rows(records):
    return sort_rows(
        [None if row.get(name) == "" else row.get(name) for name in SOURCE_COLUMNS]
        for row in records
    )


@pytest.mark.parametrize(
    "line_breaks",
    [[], ["two\nlines", "three\r\nlines\r"]],
    ids=["single lines", "line breaks"],
)
def test_bronze_preserves_source_values(lake, line_breaks):
    records = [
        make_record(remarks=text, origin_airport="00123", tail=None)
        for text in EDGE_CASE_TEXTS + line_breaks
    ] * 2
    write_sources(lake, records)
    counts = history.build_bronze(lake, multiline=bool(line_breaks))
    assert counts == {
        "bronze_flights": len(records),
        "bronze_airlines": 1,
        "bronze_airports": 1,
    }

    bronze_df = lake.bronze["flights"].read()
    assert bronze_df.dtypes == [
        *SOURCE_TYPES.items(),
        ("ingested_at", "timestamp_ntz"),
        ("source", "string"),
    ]
    assert values(bronze_df, *SOURCE_COLUMNS) == expected_landed_rows(records)
    ((ingested_at, source),) = set(values(bronze_df, "ingested_at", "source"))
    assert ingested_at is not None
    assert source.endswith("source/flights.csv")
    assert values(lake.bronze["airports"].read(), "airport_code", "latitude") == [
        ("ORG", 1.5)
    ]


def test_failed_write_leaves_all_bronze_tables_unchanged(lake, monkeypatch):
    write_sources(lake, [make_record()])
    history.build_bronze(lake)
    rows_before = [values(table.read()) for table in lake.bronze.values()]
    write_sources(lake, [make_record(day=4), make_record(day=5)])
    original_replace = Table.replace

    def fail_on_last_flight(table, df):
        return original_replace(
            table,
            (
                df.filter("day < 5 or raise_error('disk lost')")
                if "day" in df.columns
                else df
            ),
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk lost"):
        patch.setattr(Table, "replace", fail_on_last_flight)
        history.build_bronze(lake)
    assert [values(table.read()) for table in lake.bronze.values()] == rows_before

    history.build_bronze(lake)
    assert values(lake.bronze["flights"].read(), "day") == [(4,), (5,)]
    assert {str(path) for path in Path(lake.root, "bronze").iterdir()} == {
        table.path for table in lake.bronze.values()
    }


@pytest.mark.parametrize(("infer_types", "taxi_out"), [(True, 21), (False, "21")])
def test_undeclared_column_is_string_unless_types_are_inferred(
    lake, infer_types, taxi_out
):
    write_sources(
        lake, [make_record(at="0005", taxi_out=21)], [*SOURCE_COLUMNS, "taxi_out"]
    )
    history.build_bronze(lake, infer_types)
    assert values(lake.bronze["flights"].read(), "scheduled_departure", "taxi_out") == [
        (5, taxi_out)
    ]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    columns = {
        "int": ["1", "", "-2"],
        "bigint": ["1", "", str(2**40)],
        "double": ["1", "1e3", ".5"],
        "boolean": ["true", "FALSE", ""],
        "date": ["2024-01-03", "", ""],
        "timestamp_ntz": ["2024-01-03", "2024-03-10 02:30:00", ""],
        "string": ["1", "2024-01-03", "5d"],
    }
    rows = [dict(zip(columns, cells)) for cells in zip(*columns.values())]
    path = write_csv(tmp_path / "types.csv", rows, list(columns))
    typed_df = read_delivery(
        spark, path, "The file", declared={"double": "int"}, infer_types=True
    )
    assert typed_df.dtypes[:-2] == [(dtype, dtype) for dtype in columns]
    assert values(typed_df, "double", "string") == [
        (0.5, "5d"),
        (1.0, "1"),
        (1000.0, "2024-01-03"),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_large_file_is_split_across_partitions_with_or_without_multiline(
    spark, tmp_path, multiline
):
    texts = ["plain", 'a "quote"'] + [
        "\n",
        'two\r\n"lines"',
        "many\n\n" * 900,
    ] * multiline
    records = [
        make_record(flight_number=n, remarks=texts[n % len(texts)] if n < 50 else None)
        for n in range(400)
    ]
    path = write_csv(
        tmp_path / "large.csv",
        [row | {"cancellation_reason": row["remarks"]} for row in records],
    )
    with unless_configured(spark, "spark.sql.files.maxPartitionBytes", 4000):
        df = read_delivery(
            spark, path, "The file", declared=SOURCE_TYPES, multiline=multiline
        )
        actual = values(
            df.selectExpr(
                "flight_number",
                "remarks",
                "cancellation_reason",
                "spark_partition_id()",
            )
        )
    assert [row[:3] for row in actual] == [
        (row["flight_number"], row["remarks"], row["remarks"]) for row in records
    ]
    assert len({row[3] for row in actual}) > 3


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("loaded"))
    write_sources(lake, [make_record()])
    history.build_bronze(lake)
    return lake


@pytest.mark.parametrize(
    ("damage", "multiline", "message"),
    [
        (
            {"note 10.": '"late crew'},
            False,
            "second.csv has a line on which a quote stays open",
        ),
        ({"note 10.": '"late crew'}, True, "second.csv has a quote that never closes"),
        (
            {"note 10.": '"late crew', "note 20.": '"no gate'},
            True,
            "second.csv has a record that does not fit",
        ),
        (
            {"note 10.": '"two\nlines"'},
            False,
            "second.csv has a line on which a quote stays open",
        ),
        (
            {"note 10.": "cut\n2024,1"},
            False,
            "second.csv has a record that does not fit",
        ),
        (
            {"TAIL_NUMBER": "TAIL", "DAY": "D"},
            False,
            "second.csv: The flights file lacks the columns DAY, TAIL_NUMBER",
        ),
        ({"REMARKS": "NOTES"}, False, "second.csv has another header"),
    ],
)
def test_malformed_file_is_reported_and_bronze_is_unchanged(
    loaded_once, tmp_path, damage, multiline, message
):
    # Synthetic data: the second of two files is deliberately corrupted.
    write_csv(tmp_path / "first.csv", [make_record()] * 200)
    second_path = Path(
        write_csv(
            tmp_path / "second.csv",
            [make_record(remarks=f"note {number}.") for number in range(100)],
        )
    )
    for original, corrupted in damage.items():
        second_path.write_text(second_path.read_text().replace(original, corrupted))

    lake = Lake(loaded_once.spark, loaded_once.root)
    lake.sources["flights"] = str(tmp_path)
    files_before = sorted(Path(lake.root, "bronze").rglob("*"))
    with pytest.raises(GateError, match=message):
        history.refresh(lake, multiline=multiline)
    with pytest.raises(GateError, match="second.csv"):
        landing.land_feed_files(lake, {january(10): str(tmp_path)}, multiline=multiline)
    assert sorted(Path(lake.root, "bronze").rglob("*")) == files_before


def test_nothing_is_written_if_source_or_key_column_is_missing(lake):
    write_csv(lake.sources["flights"], [make_record()])
    with pytest.raises(FileNotFoundError, match="airlines.csv.*airports.csv"):
        history.refresh(lake)
    write_sources(
        lake,
        [make_record()],
        [name for name in SOURCE_COLUMNS if name not in ("airline", "day")],
    )
    with pytest.raises(GateError, match="DAY, AIRLINE"):
        history.refresh(lake)
    assert [path.name for path in Path(lake.root).iterdir()] == ["source"]


def test_blank_key_fails_load_before_silver_is_written(spark, lake):
    with pytest.raises(GateError, match="blank_tail_number = 1"):
        history.build_silver(
            lake, make_df(spark, [make_record(), make_record(), make_record(tail=" ")])
        )
    assert not Path(lake.root).exists()


def test_duplicate_key_after_deduplication_leaves_silver_and_rejects_unchanged(
    spark, lake, monkeypatch
):
    history.build_silver(lake, make_df(spark, [make_record()] * 2))
    files_before = sorted(Path(lake.root).rglob("*"))
    tied_rank_df = mastering.prepare_records(
        make_df(spark, [make_record(day=9)] * 2)
    ).selectExpr("*", "1L as row_rank")
    monkeypatch.setattr(mastering, "rank_records", lambda _: tied_rank_df)
    with pytest.raises(GateError, match="repeated_keys = 1"):
        history.build_silver(lake, make_df(spark, [make_record(day=9)] * 2))
    assert sorted(Path(lake.root).rglob("*")) == files_before


@pytest.mark.parametrize("step", ["silver", "gold", "export"])
def test_step_requires_upstream_layer(lake, step):
    with pytest.raises(FileNotFoundError):
        history.refresh(lake, [step])


def test_full_load_and_individual_steps_can_be_rerun(spark, lake):
    columns = [*(name for name in SOURCE_COLUMNS if name != "remarks"), "taxi_out"]
    flights = [
        make_record(day=2, delay=None),
        make_record(at=5, delay=-11, elapsed=194, taxi_out=21),
    ]
    write_sources(lake, [*flights, flights[1] | {"cancelled": 1}], columns)
    assert history.refresh(lake) == {
        "bronze_flights": 3,
        "bronze_airlines": 1,
        "bronze_airports": 1,
        "silver_rows": 2,
        "rejected_rows": 1,
        "flights_used": 1,
        "gold_rows": 2,
    }
    expected_csv = "FLIGHT_DATE,AIRLINE,AVAILABILITY,NIGHT_AVAILABILITY\n2024-01-02,AA,1434,286\n2024-01-03,AA,1252,480\n"
    assert Path(lake.export_file).read_text() == expected_csv

    write_sources(lake, flights, columns)
    for step in history.STEPS:
        history.refresh(Lake(spark, lake.root), [step])
    assert Path(lake.export_file).read_text() == expected_csv
    assert values(lake.silver.read(), "flight_date", "taxi_out") == [
        (january(2), None),
        (january(3), 21),
    ]
    assert lake.history_rejects.read().count() == 0


def test_small_date_partition_is_written_as_single_file(spark, lake, messy_dir):
    history.build_silver(lake, read_input(spark, messy_dir, "flights"))
    assert {len(names) for names in data_files(lake.silver).values()} == {1}


def test_relanding_run_overwrites_only_its_partition(lake, tmp_path):
    first_run = [make_record(remarks=text) for text in EDGE_CASE_TEXTS] + [
        make_record(day=None, airline=" "),
        make_record(month=2, day=30),
    ]
    second_run = [make_record(flight_number=2)] * 2
    reordered_columns = sorted(name for name in SOURCE_COLUMNS if name != "distance")
    paths = {
        january(10): write_csv(tmp_path / "first.csv", first_run),
        january(11): write_csv(tmp_path / "second.csv", second_run, reordered_columns),
    }
    landing.land_feed_files(lake, paths)
    second_run_files = data_files(lake.feed)[january(11)]
    landing.land_feed_files(lake, {january(10): paths[january(10)]})

    assert data_files(lake.feed)[january(11)] == second_run_files
    for run_date, records in zip(paths, (first_run, second_run)):
        landed_df = lake.feed.read_dates([run_date])
        assert landed_df.dtypes[: len(SOURCE_TYPES)] == list(SOURCE_TYPES.items())
        assert values(landed_df, *SOURCE_COLUMNS) == expected_landed_rows(records)
        assert landed_df.first().source.endswith(paths[run_date])


def test_feed_file_missing_key_column_is_not_landed(lake, tmp_path):
    path = write_csv(
        tmp_path / "feed.csv",
        [make_record()],
        [name for name in SOURCE_COLUMNS if name != "tail_number"],
    )
    with pytest.raises(GateError, match="2024-01-10 lacks the columns TAIL_NUMBER"):
        landing.land_feed_files(lake, {january(10): path})
    assert not lake.feed.exists()


def test_require_key_headers_raises_on_invalid_header(spark, messy_dir):
    header_checks_df = csv_lines.validate_headers(
        read_input(spark, messy_dir, "flight_csv")
    )
    csv_lines.require_key_headers(
        header_checks_df.filter("source in ('plain.csv', 'header_only.csv')"),
        "the table",
    )
    with pytest.raises(GateError, match="no_day.csv lacks the columns DAY,AIRLINE;"):
        csv_lines.require_key_headers(header_checks_df, "the table")

    invalid_headers_df = make_df(
        spark, [(f"{number}.csv", 1, "YEAR") for number in range(25)], LINES_SCHEMA
    )
    with pytest.raises(
        GateError, match="and 5 more of 25 files. All files are listed in the table$"
    ):
        csv_lines.require_key_headers(
            csv_lines.validate_headers(invalid_headers_df), "the table"
        )
