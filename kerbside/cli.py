"""Collect bus position feeds, summarise journeys and analyse the service, on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside import schemas
from kerbside.functions.times import utc_date
from kerbside.operators.feed import filter_by_feeds
from kerbside.operators.observed_timetable import UNKNOWN_AGENCY_URL
from kerbside.operators.reports import DETAILED_DAYS, SUMMARY_DAYS, ReportPeriod
from kerbside.plans.exports import export_observed_timetable
from kerbside.plans.ingest import ingest_poll_files, ingest_polls, load_history
from kerbside.plans.maintenance import (
    archive_old_reports,
    compact_locations,
    merge_late_reports,
)
from kerbside.plans.nightly import run_nightly_summaries
from kerbside.scale.scratch import scratch_scope
from kerbside.session import start_session
from kerbside.sources import inputs
from kerbside.sources.database import Database
from kerbside.sources.landing import (
    stream_poll_files,
    sweep_poll_files,
    write_poll_files,
)
from kerbside.sources.tables import (
    LOCATIONS,
    QUARANTINE,
    SUMMARIES,
    Table,
    superseded_paths,
)
from kerbside.streaming.collector import FeedCollector
from kerbside.streaming.fleet import (
    DeduplicatedReports,
    LastKnownPositions,
    VehicleSessions,
)
from kerbside.streaming.journeys import (
    JourneySummaries,
    OverrunAlerts,
    SignalGaps,
    median_running_times,
)
from kerbside.streaming.lines import LineActivity, LineHourReport
from kerbside.streaming.reporting import LiveReporting
from kerbside.streaming.sweeping import follow_and_sweep

_TABLE_LAYOUTS = {
    "locations": LOCATIONS,
    "summaries": SUMMARIES,
    "quarantine": QUARANTINE,
    "archive": LOCATIONS,
}
_LIVE_TABLES = {
    "distinct-reports": DeduplicatedReports,
    "last-positions": LastKnownPositions,
    "vehicle-sessions": VehicleSessions,
    "journey-summaries": JourneySummaries,
    "signal-gaps": SignalGaps,
    "overrun-alerts": OverrunAlerts,
    "line-activity": LineActivity,
    "line-hour-report": LineHourReport,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = start_session()
    with scratch_scope(spark):
        options.run(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, has_home: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        if has_home:
            subparser.add_argument(
                "home", help="folder that holds the tables, snapshots and checkpoints"
            )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load_history)
    load.add_argument("reports", help="Parquet history of position reports")
    load.add_argument("journeys", help="Parquet history of journey summaries")
    load.add_argument(
        "--jdbc",
        metavar="URL",
        help="take the two histories to be tables of this database instead",
    )

    ingest = add_command("ingest", _ingest)
    collect = add_command("collect", _collect)
    live_report = add_command("live-report", _run_live_report)
    live = add_command("live", _run_live_table)
    sweep = add_command("sweep", _announce_pending_files, has_home=False)
    replay = add_command("replay", _replay_polls, has_home=False)
    replay.add_argument("table", help="Parquet table of polls")
    for subparser in (ingest, collect, live_report, sweep, replay):
        subparser.add_argument("polls", help="where fetched polls land")
        subparser.add_argument(
            "--operators",
            nargs="+",
            default=[],
            metavar="CODE",
            help="feeds to take; all if none is given",
        )
    for subparser in (ingest, collect, live_report):
        subparser.add_argument(
            "--format",
            choices=["xml", "parquet"],
            default="xml",
            help="a landing folder, or a read-only table",
        )
    ingest.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        default=[],
        help="fetch dates to take; all if none is given",
    )
    for subparser in (collect, live_report):
        subparser.add_argument(
            "--sweep",
            type=float,
            default=600,
            help="most seconds between looks for unannounced files; 0 for no looks",
        )
    for subparser in (collect, live_report, sweep):
        subparser.add_argument(
            "--log-folder",
            help="keep the log of sweeps here, and write nothing where the polls land",
        )
    collect.add_argument(
        "--store", action="store_true", help="append reports to the location table"
    )
    collect.add_argument(
        "--publish", action="store_true", help="publish gzipped snapshots"
    )
    collect.add_argument(
        "--published-name",
        default=FeedCollector.published_name,
        help="file name of a published snapshot",
    )
    collect.add_argument(
        "--publish-interval",
        type=int,
        default=FeedCollector.publish_interval,
        help="successful polls per publication",
    )
    live.add_argument(
        "table", choices=_LIVE_TABLES, help="the table to keep, in <home>/live/<table>"
    )
    live.add_argument(
        "--source",
        metavar="FOLDER",
        help="follow the Parquet files there, not a stored table",
    )
    for subparser in (live_report, live):
        subparser.add_argument(
            "--buckets",
            type=int,
            default=argparse.SUPPRESS,
            help="cells per hour; fixed at the start",
        )
    for subparser in (collect, live_report, live):
        subparser.add_argument(
            "--pause",
            type=float,
            default=FeedCollector.pause_seconds,
            help="seconds between batches",
        )
        subparser.add_argument(
            "--once", action="store_true", help="stop after what has arrived so far"
        )

    summarise = add_command("summarise", _summarise)
    archive = add_command("archive", _archive)
    today = datetime.now(UTC).date()
    for subparser in (summarise, archive):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="the date that counts as today",
        )
    archive.add_argument(
        "--keep-days",
        type=int,
        required=True,
        help="days before the run date whose reports stay",
    )
    summarise.add_argument(
        "--backfill",
        action="store_true",
        help="summarise every date but the last in the data",
    )
    summarise.add_argument(
        "--previous-day",
        action="store_true",
        help="summarise the day before the run date",
    )
    summarise.add_argument(
        "--publish-to", metavar="FOLDER", help="publish the daily report there"
    )
    summarise.add_argument(
        "--detailed-days",
        type=int,
        default=DETAILED_DAYS,
        help="day count of the report's hourly section",
    )
    summarise.add_argument(
        "--summary-days",
        type=int,
        default=SUMMARY_DAYS,
        help="day count of its hour-of-day section",
    )

    add_command("merge-late", _merge_late).add_argument(
        "delivery", help="Parquet delivery of late reports"
    )
    compact = add_command("compact", _compact)
    compact.add_argument(
        "--delivery", help="Parquet delivery of late reports to fold in"
    )
    compact.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="departure dates to rewrite; all if none is given",
    )
    export_gtfs = add_command("export-gtfs", _export_gtfs)
    export_gtfs.add_argument("folder", help="where the GTFS files go")
    export_gtfs.add_argument(
        "--agency-url",
        default=UNKNOWN_AGENCY_URL,
        help="web address to give for every operator",
    )
    export_gtfs.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="departure dates to export; all if none is given",
    )
    add_command("superseded", _list_superseded_paths)
    return parser


def _table(spark: SparkSession, options: argparse.Namespace, name: str) -> Table:
    return Table(spark, f"{options.home}/{name}", _TABLE_LAYOUTS[name])


def _load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the tables and move an existing history into them."""
    sources = [
        (options.reports, schemas.LOCATION),
        (options.journeys, schemas.STORED_SUMMARY),
    ]
    if options.jdbc:
        history_dfs = [
            Database(options.jdbc).read(spark, table, schema)
            for table, schema in sources
        ]
    else:
        history_dfs = [spark.read.parquet(path) for path, _ in sources]
    load_history(
        *history_dfs,
        _table(spark, options, "locations"),
        _table(spark, options, "summaries"),
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a batch of polls into the location table."""
    tables = [_table(spark, options, name) for name in ("locations", "quarantine")]
    if options.format == "xml":
        ingest_poll_files(options.polls, *tables, options.operators, options.dates)
    else:
        polls = filter_by_feeds(
            inputs.read_parquet(spark, options.polls, schemas.POLL), options.operators
        )
        ingest_polls(
            (
                polls.where(utc_date("polled_at").isin(options.dates))
                if options.dates
                else polls
            ),
            *tables,
        )


def _announce_pending_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Announce the XML files and bundles that no fetcher has announced, so that running jobs take them."""
    print(
        sweep_poll_files(
            spark, options.polls, options.operators, log_folder=options.log_folder
        ),
        "files announced",
    )


def _replay_polls(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a table of polls as XML files and announce them, as a fetcher would have."""
    polls = inputs.read_parquet(spark, options.table, schemas.POLL)
    write_poll_files(filter_by_feeds(polls, options.operators), options.polls)


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow arriving polls: keep snapshots fresh, and store and publish them if asked."""
    collector = FeedCollector(
        options.home,
        options.operators,
        options.store,
        options.publish,
        options.published_name,
        None if options.once else options.pause,
        options.publish_interval,
    )
    _run_poll_stream(spark, options, collector.start)


def _run_poll_stream(
    spark: SparkSession,
    options: argparse.Namespace,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    polls_path = options.polls
    feeds = options.operators
    if options.format == "parquet" and not options.log_folder:
        start_query(
            filter_by_feeds(
                inputs.stream_parquet(spark, polls_path, schemas.POLL), feeds
            )
        ).awaitTermination()
    elif options.sweep:
        follow_and_sweep(
            spark,
            polls_path,
            start_query,
            feeds,
            options.pause,
            options.sweep,
            options.log_folder,
        )
    else:
        start_query(
            stream_poll_files(spark, polls_path, feeds, options.log_folder)
        ).awaitTermination()


def _run_live_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow arriving polls: store them, and keep journey summaries and the line-by-hour report current."""
    job = LiveReporting(options.home, **_bucket_kwargs(options))
    _run_poll_stream(
        spark,
        options,
        lambda polls: job.start(polls, None if options.once else options.pause),
    )


def _run_live_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one live table current with the location table, or the line-by-hour report with the summary table."""
    job_cls = _LIVE_TABLES[options.table]
    source_name = "summaries" if job_cls is LineHourReport else "locations"
    if options.source:
        schema = (
            schemas.STORED_SUMMARY if source_name == "summaries" else schemas.LOCATION
        )
        source = inputs.stream_parquet(spark, options.source, schema)
    else:
        source = _table(spark, options, source_name)
    baseline_args = (
        [median_running_times(_table(spark, options, "summaries").read())]
        if job_cls is OverrunAlerts
        else []
    )
    job = job_cls(
        f"{options.home}/live/{options.table}",
        *baseline_args,
        **_bucket_kwargs(options),
    )
    job.start(source, None if options.once else options.pause).awaitTermination()


def _bucket_kwargs(options: argparse.Namespace) -> dict[str, int]:
    return {"buckets": options.buckets} if "buckets" in options else {}


def _summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Summarise journeys and publish the daily report."""
    run_nightly_summaries(
        _table(spark, options, "locations").read(),
        _table(spark, options, "summaries"),
        ReportPeriod(options.run_date, options.detailed_days, options.summary_days),
        backfill=options.backfill,
        previous_day=options.previous_day,
        publish_to=options.publish_to,
    )


def _merge_late(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store a late delivery of reports and correct the summaries that it affects."""
    late_reports = inputs.read_parquet(spark, options.delivery, schemas.LOCATION)
    changes = merge_late_reports(
        late_reports,
        _table(spark, options, "locations"),
        _table(spark, options, "summaries"),
    )
    changes.groupBy("action").count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the location table into few files and without repeats."""
    locations = _table(spark, options, "locations")
    late_reports = (
        inputs.read_parquet(spark, options.delivery, schemas.LOCATION)
        if options.delivery
        else locations.read([])
    )
    compact_locations(late_reports, locations, options.dates)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Summarise old reports and move them from the location table to the archive."""
    tables = [
        _table(spark, options, name) for name in ("locations", "summaries", "archive")
    ]
    archive_old_reports(*tables, options.run_date, options.keep_days)


def _export_gtfs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the service that really ran as a GTFS timetable."""
    reports = _table(spark, options, "locations").read(options.dates)
    export_observed_timetable(reports, options.folder, options.agency_url)


def _list_superseded_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the paths that no table in the folder uses any more, for a retention job to expire."""
    for path in superseded_paths(spark, options.home):
        print(path)
