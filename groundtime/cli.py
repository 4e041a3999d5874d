"""Master flight records and measure fleet ground time."""

import argparse
import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from groundtime import queries
from groundtime.operators import csv_lines
from groundtime.operators.feed_checks import FeedPolicy, VolumeBand
from groundtime.operators.gates import GateError
from groundtime.plans import backfill, history, landing
from groundtime.plans.daily import DailyJob
from groundtime.schema import source_columns
from groundtime.session import start_session
from groundtime.sources import csv_files, files
from groundtime.sources.lake import Lake
from groundtime.streaming.feed import FeedStream

log = logging.getLogger(__name__)

_STREAM_JOBS = {
    "land": FeedStream.land,
    "merge": FeedStream.merge,
    "merge-files": FeedStream.merge_csv_files,
    "new-versions": FeedStream.new_versions,
    "monitor": FeedStream.monitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an input is missing or data is refused."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("groundtime").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (GateError, FileNotFoundError) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def refresh(arguments: argparse.Namespace) -> None:
    """Load the history from the three CSV files in LAKE/source."""
    history.refresh(
        _open_lake(arguments),
        arguments.steps,
        not arguments.declared_types,
        arguments.multiline,
    )


def profile(arguments: argparse.Namespace) -> None:
    """Store and show the profile of the Bronze flights."""
    lake = _open_lake(arguments)
    for report in history.profile(lake, lake.bronze["flights"].read()).values():
        report.orderBy(*report.columns).show(truncate=False)


def daily(arguments: argparse.Namespace) -> None:
    """Land the given feed runs, process every run that is not finished, and export Gold again."""
    lake = _open_lake(arguments)
    delivered = dict(arguments.runs)
    if delivered:
        bronze = lake.bronze["flights"].read()
        types = dict(bronze.select(*source_columns(bronze)).dtypes)
        landing.land_feed_files(lake, delivered, types, arguments.multiline)
    policy = FeedPolicy(arguments.correction_days, arguments.window_days)
    band = (
        VolumeBand(*arguments.volume)
        if arguments.volume
        else VolumeBand.around(lake.history_volume.read(), policy)
    )
    job = DailyJob(lake, band, policy)
    job.run()
    history.refresh(lake, ["export"])
    refusals = job.refusals(list(delivered))
    if refusals:
        raise GateError(f"Not merged: {', '.join(map(str, refusals))}")


def withdraw(arguments: argparse.Namespace) -> None:
    """Take a feed run out of Silver and Gold for good, keeping later corrections, and export Gold again."""
    lake = _open_lake(arguments)
    if not lake.feed.has_rows_on(arguments.run_date):
        raise FileNotFoundError(f"No run of {arguments.run_date} has been landed")
    DailyJob(
        lake, VolumeBand(None, None), FeedPolicy(window_days=arguments.window_days)
    ).withdraw(arguments.run_date)
    history.refresh(lake, ["export"])


def audit(arguments: argparse.Namespace) -> None:
    """Check the key across all of Silver, and Gold against a full rebuild."""
    history.audit(_open_lake(arguments))


def land_files(arguments: argparse.Namespace) -> None:
    """Load CSV files whose headers may differ, and quarantine their bad lines."""
    lake = _open_lake(arguments)
    landing.land_csv_lines(lake.csv_lines, _lines(lake, arguments.folder))
    csv_lines.require_key_headers(
        lake.csv_lines.files.read(), lake.csv_lines.files.path
    )


def load_late_files(arguments: argparse.Namespace) -> None:
    """Land such files as a named batch, merge them into Silver, refresh Gold near their days and export it again."""
    lake = _open_lake(arguments)
    backfill.load_files(lake, _lines(lake, arguments.folder), arguments.batch)
    history.refresh(lake, ["export"])
    verdicts = lake.late_files.batch(arguments.batch).files
    csv_lines.require_key_headers(verdicts.read(), verdicts.path)


def stream(arguments: argparse.Namespace) -> None:
    """Follow a folder of feed files with one of the streaming jobs."""
    feed = FeedStream(
        _open_lake(arguments), arguments.inbox, interval=arguments.interval
    )
    _STREAM_JOBS[arguments.job](feed).awaitTermination()


def query(arguments: argparse.Namespace) -> None:
    """Run one query on a data folder, such as LAKE/bronze or, with the corrections merged, LAKE/silver."""
    result = queries.catalog()[arguments.name](start_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def list_queries(_arguments: argparse.Namespace) -> None:
    """Name every query and say what it returns."""
    for name, function in queries.catalog().items():
        print(f"{name:30}{function.__doc__.splitlines()[0]}")


def _open_lake(arguments: argparse.Namespace) -> Lake:
    return Lake(start_session(), arguments.lake)


def _lines(lake: Lake, folder: str) -> DataFrame:
    files.require_paths(lake.spark, [folder])
    return csv_lines.number_lines(csv_files.read_raw_lines(lake.spark, folder))


def _batch_name(text: str) -> str:
    if not re.fullmatch(r"\w+", text):
        raise argparse.ArgumentTypeError(
            f"expected letters, digits and underscores, not {text!r}"
        )
    return text


def _dated_path(text: str) -> tuple[date, str]:
    try:
        day, path = text.split("=", 1)
        return date.fromisoformat(day), path
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected YYYY-MM-DD=PATH, not {text!r}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groundtime", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function, on_lake: bool = True) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(command=function)
        if on_lake:
            command.add_argument("lake", metavar="LAKE", help="the lake's root folder")
        return command

    command = add(refresh)
    command.add_argument(
        "--steps", nargs="+", choices=history.STEPS, default=history.STEPS
    )
    command.add_argument(
        "--declared-types",
        action="store_true",
        help="refuse values that do not fit their type",
    )
    command.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )

    add(profile)

    command = add(daily)
    command.add_argument(
        "runs",
        nargs="*",
        type=_dated_path,
        metavar="RUN_DATE=PATH",
        help="a CSV file or folder",
    )
    command.add_argument(
        "--volume",
        nargs=2,
        type=float,
        metavar=("LOW", "HIGH"),
        help="the rows allowed per day",
    )
    command.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    command.add_argument(
        "--window-days",
        type=int,
        default=FeedPolicy.window_days,
        help="the days in each run",
    )
    command.add_argument(
        "--correction-days",
        type=int,
        default=FeedPolicy.correction_days,
        help="the days in which corrections arrive",
    )

    command = add(withdraw)
    command.add_argument("run_date", type=date.fromisoformat, metavar="RUN_DATE")
    command.add_argument(
        "--window-days",
        type=int,
        default=FeedPolicy.window_days,
        help="the days in each run",
    )

    add(audit)
    add(land_files).add_argument("folder", metavar="FOLDER")

    command = add(load_late_files)
    command.add_argument("folder", metavar="FOLDER")
    command.add_argument(
        "batch",
        type=_batch_name,
        metavar="BATCH",
        help="using a name again replaces that batch",
    )

    command = add(stream)
    command.add_argument("job", choices=_STREAM_JOBS)
    command.add_argument("inbox", metavar="INBOX")
    command.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )

    command = add(query, on_lake=False)
    command.add_argument("name", metavar="NAME", choices=queries.catalog())
    command.add_argument("data_dir", metavar="DATA_DIR")
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    add(list_queries, on_lake=False)
    return parser
