"""The command line: the daily run, backfills, single reports and streams."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.config import DEFAULTS, Settings
from quayside.operators.lending import focal_borrowers
from quayside.plans import (
    audits,
    credit,
    daily,
    drilldown,
    estimates,
    fishing,
    merges,
    owners,
    tables,
)
from quayside.plans.fleet import Fleet
from quayside.session import build_session
from quayside.sources import sinks
from quayside.sources.inputs import Locations, build_source_locations
from quayside.sources.schemas import SOURCE_COLUMNS, SourceError
from quayside.streaming.base import StreamJob, read_stream
from quayside.streaming.catch import CatchTotals
from quayside.streaming.events import BorrowerAlerts, LatestEvents, LedgerIngest
from quayside.streaming.patterns import (
    EventBursts,
    EventWindows,
    RoleChangeAnnouncements,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        tables,
        audits,
        owners,
        credit,
        fishing,
        estimates,
        merges,
        drilldown,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each stream to its source and a job factory that takes the fleet tables and an output directory.
STREAMS: dict[str, tuple[str, Callable[[Fleet, str], StreamJob]]] = {
    "ledger_ingest": ("ledger", lambda fleet, path: LedgerIngest(fleet.spark, path)),
    "latest_events": ("ledger", lambda fleet, path: LatestEvents(fleet.spark, path)),
    "event_windows": ("ledger", lambda fleet, path: EventWindows(fleet.spark, path)),
    "event_bursts": ("ledger", lambda fleet, path: EventBursts(fleet.spark, path)),
    "role_change_announcements": (
        "ledger",
        lambda fleet, path: RoleChangeAnnouncements(fleet.spark, path),
    ),
    "borrower_alerts": (
        "ledger",
        lambda fleet, path: BorrowerAlerts(
            fleet.spark, path, focal_borrowers(fleet.bank_segments, fleet.register)
        ),
    ),
    "catch_totals": (
        "fangstdata",
        lambda fleet, path: CatchTotals(fleet.spark, path, fleet.register),
    ),
}


def _years(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def _source(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SOURCE_COLUMNS or not location:
        raise ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(SOURCE_COLUMNS)}"
        )
    return name, location


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--sources",
        metavar="FOLDER",
        help="folder that holds <source>.parquet for each source",
    )
    common.add_argument(
        "--source",
        type=_source,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="where one source lies",
    )
    common.add_argument(
        "--catch-years", type=_years, default=DEFAULTS.catch_years, metavar="FIRST-LAST"
    )
    common.add_argument(
        "--accounts-years",
        type=_years,
        default=DEFAULTS.accounts_years,
        metavar="FIRST-LAST",
    )
    common.add_argument("--report-year", type=int, default=DEFAULTS.report_year)
    common.add_argument("--age-year", type=int, default=DEFAULTS.age_year)
    common.add_argument("--ledger-files", type=int, default=DEFAULTS.ledger_files)

    parser = ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the reports")

    run = subparsers.add_parser(
        "daily", parents=[common], help="publish the gold tables and a manifest"
    )
    run.add_argument("--output", required=True)
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless it has a zone; default now",
    )
    run.add_argument(
        "--rebuild",
        action="store_true",
        help="also rebuild tables whose sources have not changed",
    )
    run.set_defaults(action=_daily)

    backfill = subparsers.add_parser(
        "backfill", parents=[common], help="rebuild the gold tables of past dates"
    )
    backfill.add_argument(
        "dates",
        nargs="*",
        type=date.fromisoformat,
        help="default: the last three snapshots",
    )
    backfill.add_argument("--output", required=True)
    backfill.set_defaults(action=_backfill)

    report = subparsers.add_parser("report", parents=[common], help="run one report")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="see the list command"
    )
    report.add_argument(
        "--output",
        help="write the result to <output>/reports/NAME; otherwise it is only shown",
    )
    report.set_defaults(action=_report)

    stream = subparsers.add_parser(
        "stream", parents=[common], help="process the files that arrive in a folder"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument(
        "--output",
        required=True,
        help="the job's own folder, for its tables and checkpoint",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )
    stream.set_defaults(action=_stream)
    return parser


def _daily(
    spark: SparkSession, locations: Locations, settings: Settings, options: Namespace
) -> DataFrame:
    run_time = options.run_time or datetime.now(UTC)
    return daily.DailyRun(
        spark, locations, options.output, run_time, settings, rebuild=options.rebuild
    ).run()


def _backfill(
    spark: SparkSession, locations: Locations, settings: Settings, options: Namespace
) -> DataFrame:
    return daily.gold_backfill(
        spark, locations, options.output, options.dates or None, settings
    )


def _report(
    spark: SparkSession, locations: Locations, settings: Settings, options: Namespace
) -> DataFrame:
    job = REPORTS[options.name]
    kwargs = {"settings": settings, "output_dir": options.output}
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        locations,
        **{name: value for name, value in kwargs.items() if name in job_params},
    )
    return (
        sinks.publish(
            result, storage.join_path(options.output, "reports", options.name)
        )
        if options.output
        else result
    )


def _stream(
    spark: SparkSession, locations: Locations, settings: Settings, options: Namespace
) -> DataFrame:
    source, job_factory = STREAMS[options.name]
    job = job_factory(Fleet(spark, locations, settings), options.output)
    job.start(
        read_stream(spark, options.inbox, source, options.files_per_batch),
        options.every,
    ).awaitTermination()
    return job.result()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{job.__doc__.splitlines()[0].replace('``', '')}"
                for name, job in REPORTS.items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    locations = (
        build_source_locations(options.sources) if options.sources else {}
    ) | dict(options.source)
    try:
        settings = Settings(
            **{
                name: value
                for name, value in vars(options).items()
                if hasattr(DEFAULTS, name)
            }
        )
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(spark, locations, settings, options).show(truncate=40)
    except SourceError as error:
        parser.exit(1, f"quayside: {error}\n")
