"""Streaming queries that process all available data in the input tables and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import shared_sql as sql
from kerbside.queries.journeys import LOCATIONS_TO_JOURNEYS_SQL
from kerbside.queries.reports import LINE_HOUR_REPORT_SQL
from kerbside.scale.scratch import scratch_path
from kerbside.schemas import PROVENANCE, REPORT
from kerbside.sources.inputs import Inputs
from kerbside.streaming.collector import FeedCollector
from kerbside.streaming.fleet import (
    DeduplicatedReports,
    LastKnownPositions,
    VehicleSessions,
    union_deliveries,
)
from kerbside.streaming.journeys import (
    JourneySummaries,
    OverrunAlerts,
    SignalGaps,
    median_running_times,
)
from kerbside.streaming.lines import LineActivity, LineHourReport
from kerbside.streaming.reporting import LiveReporting

_BOTH_DELIVERIES = "(SELECT *, 0 AS delivery FROM bus_location UNION ALL SELECT *, 1 FROM late_location)"


def _streaming_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        spark, data_dir, streaming=True, log_folder=scratch_path(spark, "arrivals")
    )


def _collect(spark: SparkSession, data_dir: str, **options: bool) -> FeedCollector:
    collector = FeedCollector(
        scratch_path(spark, "collector"), pause_seconds=None, **options
    )
    collector.start(_streaming_inputs(spark, data_dir).polls).awaitTermination()
    return collector


def stream_ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls with the collector and return the resulting location table."""
    location_table = _collect(spark, data_dir, store=True).table(spark, "locations")
    return location_table.read().select(
        *PROVENANCE.names, *REPORT.names, "departure_date"
    )


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the entries of its latest snapshots."""
    return _collect(spark, data_dir).snapshots(spark)


def stream_throttled_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return its log of published snapshots."""
    return _collect(spark, data_dir, publish=True).publications(spark)


def run_feed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector with storage and publishing enabled, and return the status of each feed."""
    return _collect(spark, data_dir, store=True, publish=True).status(spark)


def run_live_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into a copy of the location table and return the line-by-hour report."""
    job = LiveReporting(scratch_path(spark, "live"))
    job.locations(spark).append(Inputs(spark, data_dir).locations)
    job.start(_streaming_inputs(spark, data_dir).polls).awaitTermination()
    return job.report(spark)


def stream_dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate location reports across the live and late-arriving streams."""
    inputs = _streaming_inputs(spark, data_dir)
    return DeduplicatedReports(scratch_path(spark, "live")).catch_up(
        union_deliveries(inputs.locations, inputs.late_locations)
    )


STREAM_DEDUPE_REPORTS_SQL = f"""WITH {sql.reports(_BOTH_DELIVERIES)}
    SELECT {sql.DEDUP_KEY}, min(id) AS id FROM reports GROUP BY ALL"""


def stream_last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each vehicle."""
    inputs = _streaming_inputs(spark, data_dir)
    return LastKnownPositions(scratch_path(spark, "live")).catch_up(
        union_deliveries(inputs.locations, inputs.late_locations)
    )


STREAM_LAST_KNOWN_POSITION_SQL = f"""WITH {sql.reports(_BOTH_DELIVERIES)}
    SELECT {sql.LOCATION_COLUMNS}, min(timestamp) OVER vehicle AS first_seen FROM reports
    WHERE usable AND {sql.HAS_VEHICLE}
    WINDOW vehicle AS (PARTITION BY operator_ref, vehicle_ref)
    QUALIFY row_number() OVER (vehicle ORDER BY timestamp DESC, id DESC, delivery) = 1"""


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's reports into sessions separated by inactivity gaps."""
    return VehicleSessions(scratch_path(spark, "live")).catch_up(
        _streaming_inputs(spark, data_dir).locations
    )


STREAM_VEHICLE_SESSIONS_SQL = f"""WITH {sql.reports()},
    gaps AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY operator_ref, vehicle_ref ORDER BY timestamp,
                    id) AS gap
             FROM reports WHERE timestamp IS NOT NULL AND {sql.HAS_VEHICLE}),
    spells AS (SELECT *, count(*) FILTER (gap > INTERVAL 900 SECOND)
                         OVER (PARTITION BY operator_ref, vehicle_ref ORDER BY timestamp, id) AS spell FROM gaps)
    SELECT operator_ref, vehicle_ref, min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS reports,
           count(DISTINCT line_ref) AS num_lines
    FROM spells GROUP BY operator_ref, vehicle_ref, spell"""


def stream_line_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line-by-hour report incrementally."""
    return LineHourReport(scratch_path(spark, "live")).catch_up(
        _streaming_inputs(spark, data_dir).summaries
    )


STREAM_LINE_HOUR_REPORT_SQL = LINE_HOUR_REPORT_SQL


def stream_line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles reporting on each line in 15-minute sliding windows."""
    return LineActivity(scratch_path(spark, "live")).catch_up(
        _streaming_inputs(spark, data_dir).locations
    )


STREAM_LINE_ACTIVITY_SQL = f"""WITH {sql.reports()}
    SELECT window_start, line_ref, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS reports,
           count(DISTINCT [operator_ref, vehicle_ref]) FILTER ({sql.HAS_VEHICLE}) AS vehicles,
           max(timestamp) AS latest_report
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
          FROM reports WHERE timestamp IS NOT NULL)
    GROUP BY 1, 2"""


def stream_journey_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the journey summaries incrementally."""
    return JourneySummaries(scratch_path(spark, "live")).catch_up(
        _streaming_inputs(spark, data_dir).locations
    )


STREAM_JOURNEY_SUMMARIES_SQL = LOCATIONS_TO_JOURNEYS_SQL


def stream_signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signal gaps within journeys, with the duration and last known position of each."""
    return SignalGaps(scratch_path(spark, "live")).catch_up(
        _streaming_inputs(spark, data_dir).locations
    )


STREAM_SIGNAL_GAPS_SQL = f"""WITH {sql.reports()}
    SELECT journey_date_line_ref, timestamp AS gap_start, lead(timestamp) OVER {sql.JOURNEY_WINDOW} AS gap_end,
           {sql.seconds_between("gap_start", "gap_end")} AS seconds, vehicle_lat AS last_lat, vehicle_lon AS last_lon
    FROM (FROM reports WHERE usable AND journey_date_line_ref IS NOT NULL
          QUALIFY id = min(id) OVER (PARTITION BY journey_date_line_ref, timestamp))
    QUALIFY seconds > 180"""


def stream_overrun_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for journeys that exceed 1.5 times their route's median running time."""
    route_medians = median_running_times(Inputs(spark, data_dir).summaries)
    return OverrunAlerts(scratch_path(spark, "live"), route_medians).catch_up(
        _streaming_inputs(spark, data_dir).locations
    )


STREAM_OVERRUN_ALERTS_SQL = f"""WITH {sql.reports()},
    usual AS (SELECT {sql.ROUTE}, median(time_total_hrs) AS usual_hrs FROM journey_summary WHERE time_total_hrs > 0
              GROUP BY ALL),
    starts AS (SELECT journey_date_line_ref, {sql.ROUTE}, timestamp AS started_at FROM reports WHERE usable
               QUALIFY row_number() OVER {sql.JOURNEY_WINDOW} = 1)
    SELECT journey_date_line_ref, {sql.ROUTE}, usual_hrs, started_at, min(timestamp) AS alert_at,
           max(timestamp) AS last_seen
    FROM starts JOIN usual USING ({sql.ROUTE})
    JOIN (SELECT journey_date_line_ref, timestamp FROM reports WHERE usable) USING (journey_date_line_ref)
    WHERE {sql.seconds_between("started_at", "timestamp")} / 3600 > 1.5 * usual_hrs GROUP BY ALL"""
