"""Queries over the fetched polls. None has a SQL equivalent because DuckDB cannot parse XML."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import feed, feed_monitoring, snapshots
from kerbside.operators.cleaning import filter_by_operators
from kerbside.plans import exports, ingest, summaries
from kerbside.queries.workspace import create_empty_table, create_table_from
from kerbside.scale.scratch import materialise, scratch_path
from kerbside.schemas import PROVENANCE, REJECT, REPORT, SUMMARY
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, QUARANTINE, SUMMARIES


def _load_parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_polls(Inputs(spark, data_dir).polls)


def scan_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw polls."""
    return Inputs(spark, data_dir).polls


def explode_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed polls into one row per activity, with fields as raw strings."""
    return (
        feed.explode_activities(Inputs(spark, data_dir).polls)
        .where("pos >= 0")
        .select(*PROVENANCE.names, *REPORT.names)
    )


def flatten_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid activities as typed reports without storing them."""
    return feed.select_valid_reports(_load_parsed_polls(spark, data_dir))


def validate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity and failed poll with its rejection reason, or null if it is valid."""
    return (
        _load_parsed_polls(spark, data_dir)
        .where("pos IS NOT NULL")
        .select(*REJECT.names)
    )


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each activity's latitude, longitude and bearing. Values that are not finite numbers become null."""
    return (
        _load_parsed_polls(spark, data_dir)
        .where("pos >= 0")
        .select(*PROVENANCE.names, *feed.NUMBER_FIELDS)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's two time fields as raw strings and as UTC timestamps (null if invalid)."""
    columns = [
        f"{name}{suffix}" for name in feed.TIME_FIELDS for suffix in ("_text", "")
    ]
    return (
        _load_parsed_polls(spark, data_dir)
        .where("pos >= 0")
        .select(*PROVENANCE.names, *columns)
    )


def filter_operator(
    spark: SparkSession, data_dir: str, operators: Sequence[str] = ("ZQXA",)
) -> DataFrame:
    """Return the fetched reports for the given operators across all feeds."""
    return filter_by_operators(flatten_activities(spark, data_dir), operators)


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls into a new location table and read it back."""
    locations = create_empty_table(spark, LOCATIONS)
    ingest.ingest_polls(
        Inputs(spark, data_dir).polls, locations, create_empty_table(spark, QUARANTINE)
    )
    return locations.read().select(*PROVENANCE.names, *REPORT.names)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that fail validation to a quarantine table and read it back."""
    return (
        create_table_from(
            feed.select_rejects(_load_parsed_polls(spark, data_dir)), QUARANTINE
        )
        .read()
        .select(*REJECT.names)
    )


def assign_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the fetched reports, continuing from the maximum stored ID."""
    (max_id,) = Inputs(spark, data_dir).locations.agg(F.max("id")).first()
    reports = materialise(
        flatten_activities(spark, data_dir).select(
            "poll_id", "pos", "entry_id", "timestamp"
        )
    )
    return feed.assign_report_ids(reports, max_id or 0).select(
        "poll_id", "pos", "id", "entry_id", "timestamp"
    )


def check_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched values that a relational database would reject as too long."""
    return feed.find_overlong_values(flatten_activities(spark, data_dir))


def polls_to_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls into a copy of the location table and summarise the journeys they reference."""
    inputs = Inputs(spark, data_dir)
    journeys = create_empty_table(spark, SUMMARIES)
    summaries.polls_to_journeys(
        inputs.polls,
        create_table_from(inputs.locations, LOCATIONS),
        create_empty_table(spark, QUARANTINE),
        journeys,
    )
    return journeys.read().select(*SUMMARY.names)


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid activities in snapshot format."""
    return snapshots.snapshot_rows(_load_parsed_polls(spark, data_dir))


def snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the snapshot of every successful poll."""
    return exports.archive_snapshots(
        Inputs(spark, data_dir).polls, scratch_path(spark, "snapshot-archive")
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's latest snapshot in batch mode and read the files back."""
    return exports.write_latest_snapshots(
        Inputs(spark, data_dir).polls, scratch_path(spark, "snapshots")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that appeared, moved or vanished at each poll."""
    return snapshots.snapshot_changes(_load_parsed_polls(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health metrics for each feed."""
    return feed_monitoring.feed_health(Inputs(spark, data_dir).polls)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a feed returned no usable response for over a minute."""
    return feed_monitoring.feed_outages(Inputs(spark, data_dir).polls)


def report_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the age of reported positions at fetch time."""
    return feed_monitoring.report_staleness(Inputs(spark, data_dir).polls)


def feed_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML elements present in each feed."""
    return feed_monitoring.feed_element_census(Inputs(spark, data_dir).polls)
