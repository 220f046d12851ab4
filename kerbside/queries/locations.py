"""Queries that select, clean, audit and maintain the stored location reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.functions import keys
from kerbside.operators import cleaning, quality, snapshots
from kerbside.plans import exports, ingest, maintenance
from kerbside.queries import shared_sql as sql
from kerbside.queries.workspace import create_empty_table, create_table_from
from kerbside.scale.frames import union_all
from kerbside.scale.scratch import scratch_path
from kerbside.schemas import JOURNEY, LOCATION
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, SUMMARIES


def scan_locations(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 22),
    end: date = date(2024, 3, 2),
) -> DataFrame:
    """Return the reports for journeys departing in [start, end)."""
    return cleaning.filter_by_departure(Inputs(spark, data_dir).locations, start, end)


SCAN_LOCATIONS_SQL = f"""WITH {sql.reports()}
    SELECT {sql.LOCATION_COLUMNS} FROM reports WHERE departure >= '2024-02-22' AND departure < '2024-03-02'"""


def departure_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest scheduled departure times."""
    return cleaning.departure_bounds(Inputs(spark, data_dir).locations)


DEPARTURE_BOUNDS_SQL = f"""WITH {sql.reports()}
    SELECT min(departure) AS first_departure, max(departure) AS last_departure FROM reports"""


def departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure hour for each report."""
    return Inputs(spark, data_dir).locations.select(
        "id", keys.departure_hour().alias("hour")
    )


DEPARTURE_HOUR_SQL = f"WITH {sql.reports()} SELECT id, hour FROM reports"


def journey_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite key of date and trip code for each report."""
    return Inputs(spark, data_dir).locations.select(
        "id", keys.journey_date_key().alias("vehicle_journey_date_ref")
    )


JOURNEY_DATE_KEY_SQL = (
    f"WITH {sql.reports()} SELECT id, vehicle_journey_date_ref FROM reports"
)


def journey_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journey key for each report."""
    return Inputs(spark, data_dir).locations.select(
        "id", keys.journey_key().alias(JOURNEY)
    )


JOURNEY_KEY_SQL = f"WITH {sql.reports()} SELECT id, journey_date_line_ref FROM reports"


def abbreviate_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate each report's direction for map display."""
    return Inputs(spark, data_dir).locations.select(
        "id", snapshots.abbreviate_direction(col("direction_ref")).alias("direction")
    )


ABBREVIATE_DIRECTION_SQL = """
    SELECT id, CASE WHEN direction_ref IN ('INBOUND', 'OUTBOUND') THEN direction_ref[1]
               ELSE direction_ref END AS direction
    FROM bus_location"""


def dedupe_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the location reports."""
    return cleaning.dedupe_locations(Inputs(spark, data_dir).locations)


DEDUPE_LOCATIONS_SQL = f"""WITH {sql.reports()}
    SELECT {sql.LOCATION_COLUMNS}, count(*) OVER repeats AS copies FROM reports
    WINDOW repeats AS (PARTITION BY {sql.DEDUP_KEY}) QUALIFY id = min(id) OVER repeats"""


def drop_short_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated reports, dropping journeys with fewer than two of them."""
    return cleaning.journey_tracks(Inputs(spark, data_dir).locations).rows.select(
        *LOCATION.names, JOURNEY, "num_reports"
    )


DROP_SHORT_JOURNEYS_SQL = f"""WITH {sql.tracks_ctes()}
    SELECT {sql.LOCATION_COLUMNS}, journey_date_line_ref, num_reports FROM tracks"""


def order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each journey's cleaned reports by event time, regardless of arrival order."""
    return cleaning.journey_tracks(Inputs(spark, data_dir).locations).rows.select(
        "id", JOURNEY, "timestamp", "seq"
    )


ORDER_REPORTS_SQL = f"WITH {sql.tracks_ctes()} SELECT id, journey_date_line_ref, timestamp, seq FROM tracks"


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the location reports for analysis."""
    return cleaning.clean_locations(Inputs(spark, data_dir).locations)


CLEAN_LOCATIONS_SQL = f"""WITH {sql.tracks_ctes()}
    SELECT {sql.LOCATION_COLUMNS}, hour, vehicle_journey_date_ref, journey_date_line_ref, seq
    FROM (FROM tracks UNION ALL BY NAME FROM distinct_reports WHERE journey_date_line_ref IS NULL)"""


def journey_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each journey's reports before and after cleaning."""
    return cleaning.journey_report_counts(Inputs(spark, data_dir).locations)


JOURNEY_REPORT_COUNTS_SQL = f"""WITH {sql.tracks_ctes()}
    SELECT r.journey_date_line_ref, count(*) AS raw_reports, count(*) FILTER (r.usable) AS usable_reports,
           count(k.id) AS kept_reports,
           CASE WHEN count(k.id) < 2 THEN 'too_short' WHEN count(DISTINCT k.timestamp) = 1 THEN 'no_elapsed_time'
                ELSE 'summarised' END AS outcome
    FROM reports r LEFT JOIN distinct_reports k ON r.id = k.id WHERE r.journey_date_line_ref IS NOT NULL GROUP BY 1"""


def location_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for each operator."""
    return quality.location_quality(Inputs(spark, data_dir).locations)


LOCATION_QUALITY_SQL = f"""WITH {sql.reports()}
    SELECT operator_ref, departure::DATE AS departure_date, count(*) AS reports, count(*) FILTER (is_repeat) AS repeats,
           count(*) FILTER (NOT usable) AS unusable,
           count(*) FILTER (vehicle_lat = 0 AND vehicle_lon = 0) AS zero_positions,
           count(*) - count(journey_date_line_ref) AS keyless, count(*) - count(direction_ref) AS no_direction,
           count(*) - count(vehicle_ref) AS no_vehicle,
           count(*) FILTER (vehicle_bearing IS NULL OR isnan(vehicle_bearing) OR vehicle_bearing NOT BETWEEN 0
               AND 360) AS bad_bearings
    FROM (SELECT *, id > min(id) OVER (PARTITION BY {sql.DEDUP_KEY}) AS is_repeat FROM reports) GROUP BY 1, 2"""


def out_of_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that arrived after a newer report from the same vehicle."""
    return quality.out_of_order_reports(Inputs(spark, data_dir).locations)


OUT_OF_ORDER_REPORTS_SQL = f"""WITH {sql.reports()}
    SELECT id, operator_ref, vehicle_ref, timestamp,
           max(timestamp) OVER (PARTITION BY operator_ref, vehicle_ref ORDER BY id) AS newest_before,
           {sql.seconds_between("timestamp", "newest_before")} AS lateness_secs,
           row_number() OVER (PARTITION BY operator_ref, vehicle_ref, timestamp ORDER BY id) > 1 AS is_repeat
    FROM reports WHERE {sql.HAS_VEHICLE} QUALIFY timestamp < newest_before"""


def journey_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes of vehicle, destination or direction within each journey."""
    return quality.journey_attribute_changes(Inputs(spark, data_dir).locations)


JOURNEY_ATTRIBUTE_CHANGES_SQL = f"""WITH {sql.tracks_ctes()}
    SELECT id, attribute, journey_date_line_ref, timestamp,
           lag(new_value) OVER (PARTITION BY journey_date_line_ref, attribute ORDER BY seq) AS old_value, new_value
    FROM tracks UNPIVOT (new_value FOR attribute IN (vehicle_ref, destination_ref, direction_ref))
    QUALIFY old_value <> new_value"""


def append_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all reports, including duplicates, to a new location table, and read it back."""
    return (
        create_table_from(Inputs(spark, data_dir).locations, LOCATIONS)
        .read()
        .select(*LOCATION.names, "departure_date")
    )


APPEND_LOCATIONS_SQL = f"""WITH {sql.reports()}
    SELECT {sql.LOCATION_COLUMNS}, departure::DATE AS departure_date FROM reports"""


def create_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical data into new tables and return their statistics by departure date."""
    tables = {
        "bus_location": create_empty_table(spark, LOCATIONS),
        "journey_summary": create_empty_table(spark, SUMMARIES),
    }
    # Infer the source schemas from the files so that a schema mismatch can be rejected.
    source_dfs = [
        spark.read.parquet(Inputs(spark, data_dir).path(name)) for name in tables
    ]
    ingest.load_history(*source_dfs, *tables.values())
    return union_all(
        ingest.describe_table(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


CREATE_AND_LOAD_TABLES_SQL = f"""WITH {sql.reports()}, {sql.STORED_SUMMARIES_CTE}
    SELECT table_name, departure::DATE AS departure_date, count(*) AS num_rows, min(id) AS min_id, max(id) AS max_id,
           count(DISTINCT line_ref) AS num_lines, min(departure) AS first_departure, max(departure) AS last_departure
    FROM (SELECT 'bus_location' AS table_name, departure, id, line_ref FROM reports
          UNION ALL SELECT 'journey_summary', hour, id, line_ref FROM stored) GROUP BY 1, 2"""


def compact_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving reports into a copy of the location table and rewrite it without duplicates."""
    inputs = Inputs(spark, data_dir)
    return maintenance.compact_locations(
        inputs.late_locations, create_table_from(inputs.locations, LOCATIONS)
    )


COMPACT_LOCATIONS_SQL = f"""WITH {sql.reports(sql.WITH_LATE_REPORTS)}
    SELECT departure::DATE AS departure_date, count(*) FILTER (NOT added) AS rows_stored,
           count(*) FILTER (added) AS rows_added,
           count(*) FILTER (is_repeat) AS rows_removed, count(*) FILTER (NOT is_repeat) AS rows_after
    FROM (SELECT *, id > min(id) OVER (PARTITION BY {sql.DEDUP_KEY}) AS is_repeat FROM reports) GROUP BY 1"""


def archive_old_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 3, 1),
    retention_days: int = 3,
) -> DataFrame:
    """Summarise and archive expired reports in copies of the stored tables and return statistics by date."""
    inputs = Inputs(spark, data_dir)
    location_table = create_table_from(inputs.locations, LOCATIONS)
    summary_table = create_table_from(inputs.summaries, SUMMARIES)
    archive_table = create_empty_table(spark, LOCATIONS)
    maintenance.archive_old_reports(
        location_table, summary_table, archive_table, run_date, retention_days
    )
    return maintenance.describe_archiving(location_table, summary_table, archive_table)


ARCHIVE_OLD_REPORTS_SQL = f"""WITH {sql.computed_summaries_ctes()}, {sql.STORED_SUMMARIES_CTE},
    fresh AS (FROM computed WHERE hour < '2024-02-27'),
    totals AS (
        SELECT hour::DATE AS report_date, count(*) AS summaries, sum(dist_total_miles) AS miles
        FROM (SELECT hour, dist_total_miles FROM fresh
              UNION ALL SELECT hour, dist_total_miles FROM stored ANTI JOIN fresh USING (journey_date_line_ref))
        GROUP BY 1),
    days AS (
        SELECT coalesce(departure, timestamp)::DATE AS report_date, count(*) AS all_rows FROM reports GROUP BY 1)
    SELECT report_date, if(report_date < '2024-02-27', 0, all_rows) AS live_rows, all_rows - live_rows AS archived_rows,
           coalesce(summaries, 0) AS num_summaries, coalesce(miles, 0) AS total_miles
    FROM days LEFT JOIN totals USING (report_date)"""


def extract_operator_locations(
    spark: SparkSession,
    data_dir: str,
    operators: Sequence[str] = ("ZQXA",),
    start: date = date(2024, 2, 26),
    end: date = date(2024, 3, 1),
) -> DataFrame:
    """Export the given operators' raw reports for departures in [start, end) to a scratch directory."""
    return exports.extract_operator_locations(
        Inputs(spark, data_dir).locations,
        scratch_path(spark, "extract"),
        operators,
        start,
        end,
    )


EXTRACT_OPERATOR_LOCATIONS_SQL = f"""WITH {sql.reports()} SELECT {sql.LOCATION_COLUMNS} FROM reports
    WHERE operator_ref = 'ZQXA' AND departure >= '2024-02-26' AND departure < '2024-03-01'"""
