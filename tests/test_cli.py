from pathlib import Path

import pytest

from groundtime import cli
from tests.support import january, make_record, values, write_csv, write_sources


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_refresh_daily_run_and_query_end_to_end(spark, lake, tmp_path):
    write_sources(lake, [make_record(day) for day in (1, 2)])
    assert cli.main(["refresh", lake.root]) == 0

    valid_csv = write_csv(
        tmp_path / "sound.csv", [make_record(day, elapsed=100) for day in range(2, 12)]
    )
    incomplete_csv = write_csv(tmp_path / "short.csv", [make_record(12)])
    assert (
        cli.main(
            [
                "daily",
                lake.root,
                f"2024-01-12={valid_csv}",
                f"2024-01-13={incomplete_csv}",
            ]
        )
        == 1
    )
    lines = Path(lake.export_file).read_text().splitlines()
    assert lines[1:3] == ["2024-01-01,AA,1380,480", "2024-01-02,AA,1340,480"]
    assert lines[-1] == "2024-01-11,AA,1340,480"
    assert cli.main(["audit", lake.root]) == 0

    output = str(tmp_path / "calendar")
    assert (
        cli.main(
            ["query", "feed_calendar_check", f"{lake.root}/bronze", "--output", output]
        )
        == 0
    )
    assert values(spark.read.parquet(output), "run_date", "passed") == [
        (january(12), True),
        (january(13), False),
    ]

    output = str(tmp_path / "corrected")
    assert (
        cli.main(
            ["query", "availability_rollup", f"{lake.root}/silver", "--output", output]
        )
        == 0
    )
    per_airline_df = spark.read.parquet(output).filter("grain = 'airline'")
    assert values(per_airline_df, "airline_name", "availability") == [
        ("Alpha, Ltd.", 1380 + 10 * 1340)
    ]

    late_csv = write_csv(tmp_path / "late" / "first.csv", [make_record(1, elapsed=10)])
    assert cli.main(["load-late-files", lake.root, late_csv, "first"]) == 0
    assert cli.main(["withdraw", lake.root, "2024-01-20"]) == 1
    assert cli.main(["withdraw", lake.root, "2024-01-12"]) == 0
    assert Path(lake.export_file).read_text().splitlines()[1:] == [
        "2024-01-01,AA,1430,480",
        "2024-01-02,AA,1380,480",
    ]


def test_lands_valid_files_when_another_is_rejected(lake, tmp_path, caplog):
    write_csv(
        tmp_path / "inbox" / "good.csv", [make_record(), make_record(elapsed="soon")]
    )
    write_csv(tmp_path / "inbox" / "keyless.csv", [make_record()], ["year", "month"])
    assert cli.main(["land-files", lake.root, str(tmp_path / "inbox")]) == 1
    assert "keyless.csv lacks the columns DAY" in caplog.text
    parsed_df, rejected_df, validation_df = (table.read() for table in lake.csv_lines)
    assert values(parsed_df, "line_no", "elapsed_time") == [(2, 60)]
    assert values(rejected_df, "line_no", "reject_reason") == [(3, "BAD_NUMBER")]
    assert [
        Path(source).name
        for (source,) in values(validation_df.filter("not passed"), "source")
    ] == ["keyless.csv"]


@pytest.mark.parametrize("command", [["profile"], ["query", "daily_volume"]])
def test_missing_input_exits_with_error_message(lake, caplog, command):
    assert cli.main([*command, lake.root]) == 1
    assert "No such input" in caplog.text


def test_list_queries_prints_descriptions(capsys):
    assert cli.main(["list-queries"]) == 0
    assert (
        "daily_volume                  The number of delivered records"
        in capsys.readouterr().out
    )
