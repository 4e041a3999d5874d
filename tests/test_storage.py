from itertools import islice
from pathlib import Path
from types import SimpleNamespace

import pytest

from groundtime.operators import csv_lines
from groundtime.session import unless_configured
from groundtime.sources import csv_files
from groundtime.sources.scratch import rolling_folders, scratch_folder
from groundtime.sources.tables import DatedTable
from tests.support import data_files, make_df, january, values

SCHEMA = "minutes int, day date"


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "table"), "day", SCHEMA)


def test_missing_or_truncated_table_reads_as_empty(spark, table):
    assert table.read().columns == ["minutes", "day"]
    assert table.replace(make_df(spark, [(1, january(1))], SCHEMA)) == 1
    assert table.replace(make_df(spark, [], SCHEMA)) == 0
    assert values(table.read()) == []


def test_replace_dates_leaves_other_partitions_unchanged(spark, table):
    table.replace(make_df(spark, [(day, january(day)) for day in (1, 2, 3)], SCHEMA))
    files_before = data_files(table)[january(1)]
    replaced_dates = [january(day) for day in (2, 3, 4, 5)]
    table.replace_dates(
        make_df(spark, [(20, january(2)), (40, january(4))], SCHEMA), replaced_dates
    )
    assert values(table.read()) == [(1, january(1)), (20, january(2)), (40, january(4))]
    assert data_files(table)[january(1)] == files_before
    assert len(table.read_dates([january(2), january(9)]).inputFiles()) == 1


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleanup_keeps_parent(spark):
    with scratch_folder(spark, "test") as folder:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert folder.path.startswith(checkpoint_dir)
        local_path = Path(folder.path.removeprefix("file:"))
        assert local_path.exists()
    assert not local_path.exists()
    assert local_path.parent.exists()


def test_rolling_folders_retains_only_latest_two(spark):
    paths = [
        Path(folder.path.removeprefix("file:"))
        for folder in islice(rolling_folders(spark), 4)
    ]
    assert [path.exists() for path in paths] == [False, False, True, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")


def test_export_overwrites_target_with_single_sorted_file(spark, tmp_path):
    target = tmp_path / "new" / "folder" / "out.csv"
    schema = "airline string, minutes bigint"
    rows = [("b", 1), (" a ", 2), ('q"q', 3), ("c,d", 4), ("two\nlines", 5), ("É", 6)]
    rows += [("Z\\", 7), ("", 8), ("r\rr", 9)]
    csv_files.write_sorted_file(make_df(spark, rows, schema), ["airline"], str(target))
    expected_records = ["AIRLINE,MINUTES", ",8", " a ,2", "Z\\,7", "b,1"]
    expected_records += ['"c,d",4', '"q""q",3', '"r\rr",9', '"two\nlines",5', "É,6"]
    assert target.read_bytes().decode() == "\n".join(expected_records) + "\n"
    assert values(csv_files.read_record_texts(spark, str(target))) == list(
        enumerate(expected_records, start=1)
    )

    csv_files.write_sorted_file(make_df(spark, [], schema), ["airline"], str(target))
    assert target.read_text() == "AIRLINE,MINUTES\n"
    assert [path.name for path in target.parent.glob("[!.]*")] == ["out.csv"]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, line_count in (("long.csv", 500), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\r\n" for number in range(1, line_count + 1))
        )
    with unless_configured(spark, "spark.sql.files.maxPartitionBytes", 1000):
        lines = csv_lines.number_lines(
            csv_files.read_raw_lines(spark, str(tmp_path))
        ).collect()
    assert len(lines) == 503
    assert all(
        line.line_text == f"{Path(line.source).name} {line.line_no}" for line in lines
    )
