"""Queries that compute journey metrics and maintain the summary table."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.geodesy import geodesic_miles
from kerbside.functions.times import hours_between
from kerbside.operators import journeys
from kerbside.operators.cleaning import journey_reports
from kerbside.plans import maintenance, summaries
from kerbside.queries import shared_sql as sql
from kerbside.queries.workspace import create_empty_table, create_table_from
from kerbside.schemas import JOURNEY, JOURNEY_ATTRIBUTES, JOURNEY_MEASURES, SUMMARY
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, SUMMARIES

_PAIR_COLUMNS = [
    "id",
    "from_id",
    JOURNEY,
    "start_time",
    "start_lat",
    "start_lon",
    "timestamp",
    "vehicle_lat",
    "vehicle_lon",
]


def consecutive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each cleaned report with the previous report in its journey."""
    paired = journeys.pair_reports(journey_reports(Inputs(spark, data_dir).locations))
    return paired.rows.where("from_id IS NOT NULL").select(*_PAIR_COLUMNS)


CONSECUTIVE_PAIRS_SQL = (
    f"WITH {sql.segments()} SELECT {', '.join(_PAIR_COLUMNS)} FROM pairs"
)


def drop_zero_time_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive report pairs with a positive elapsed time."""
    return journeys.group_segments(Inputs(spark, data_dir).locations).rows.select(
        *_PAIR_COLUMNS
    )


DROP_ZERO_TIME_PAIRS_SQL = f"{CONSECUTIVE_PAIRS_SQL} WHERE secs > 0"


def elapsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed hours between consecutive reports."""
    return consecutive_pairs(spark, data_dir).select(
        "id", "from_id", hours_between("start_time", "timestamp").alias("time_hrs")
    )


ELAPSED_HOURS_SQL = (
    f"WITH {sql.segments()} SELECT id, from_id, secs / 3600 AS time_hrs FROM pairs"
)


def geodesic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geodesic distance in miles between consecutive reports."""
    dist_miles = geodesic_miles("start_lat", "start_lon", "vehicle_lat", "vehicle_lon")
    return consecutive_pairs(spark, data_dir).select(
        "id", "from_id", dist_miles.alias("dist_miles")
    )


GEODESIC_DISTANCE_SQL = f"WITH {sql.segments()} SELECT id, from_id, metres / 1609.344 AS dist_miles FROM measured_pairs"


def segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each segment in mph."""
    return journey_segments(spark, data_dir).select("to_id", "from_id", "speed_mph")


SEGMENT_SPEED_SQL = (
    f"WITH {sql.segments()} SELECT id AS to_id, from_id, speed_mph FROM segments"
)


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, distance and speed between consecutive reports."""
    return journeys.journey_segments(Inputs(spark, data_dir).locations)


JOURNEY_SEGMENTS_SQL = f"""WITH {sql.segments()}
    SELECT id AS to_id, from_id, journey_date_line_ref, start_time, timestamp AS end_time, time_hrs, dist_miles,
           speed_mph
    FROM segments"""


def stationary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journey's stationary segment count and duration at several speed thresholds."""
    return journeys.stationary_counts(Inputs(spark, data_dir).locations)


STATIONARY_COUNTS_SQL = f"""WITH {sql.segments()}
    SELECT journey_date_line_ref, threshold_mph, count(*) AS num_points,
           count(*) FILTER (speed_mph < threshold_mph) AS num_points_stationary,
           coalesce(sum(time_hrs) FILTER (speed_mph < threshold_mph), 0) AS stationary_hrs
    FROM (SELECT *, unnest([1, 2, 3, 5]) AS threshold_mph FROM segments) GROUP BY 1, 2"""


def plausible_journey_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journey's distance and speed, excluding impossible GPS jumps."""
    return journeys.plausible_journey_totals(Inputs(spark, data_dir).locations)


PLAUSIBLE_JOURNEY_TOTALS_SQL = f"""WITH {sql.segments()}
    SELECT journey_date_line_ref, count(*) AS num_points, count(*) FILTER (speed_mph > 80) AS num_jumps,
           sum(dist_miles) AS dist_total_miles,
           coalesce(sum(dist_miles) FILTER (speed_mph <= 80), 0) AS plausible_miles,
           coalesce(sum(time_hrs) FILTER (speed_mph <= 80), 0) AS plausible_hrs,
           plausible_miles / nullif(plausible_hrs, 0) AS plausible_mph
    FROM segments GROUP BY 1"""


def journey_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's attributes from its first cleaned report."""
    attribute_cols = [name for name in JOURNEY_ATTRIBUTES.names if name != JOURNEY]
    return journeys.describe_journeys(
        journey_reports(Inputs(spark, data_dir).locations), attribute_cols
    ).select(*JOURNEY_ATTRIBUTES.names)


JOURNEY_METADATA_SQL = f"WITH {sql.tracks_ctes()} SELECT {', '.join(JOURNEY_ATTRIBUTES.names)} FROM journeys"


def journey_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics for each journey."""
    return locations_to_journeys(spark, data_dir).select(
        JOURNEY, *JOURNEY_MEASURES.names
    )


JOURNEY_STATS_SQL = f"""WITH {sql.computed_summaries_ctes()}
    SELECT journey_date_line_ref, {', '.join(JOURNEY_MEASURES.names)} FROM computed"""


def summarise_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each journey, including operator_ref, which the stored schema omits."""
    return journeys.summarise_journeys(
        journey_reports(Inputs(spark, data_dir).locations)
    )


SUMMARISE_JOURNEYS_SQL = f"WITH {sql.computed_summaries_ctes()} SELECT {sql.SUMMARY_COLUMNS}, operator_ref FROM computed"


def locations_to_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports into one row per journey with duration, distance, speed and stationary count."""
    return journeys.locations_to_journeys(Inputs(spark, data_dir).locations)


LOCATIONS_TO_JOURNEYS_SQL = (
    f"WITH {sql.computed_summaries_ctes()} SELECT {sql.SUMMARY_COLUMNS} FROM computed"
)


def write_journey_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all journey summaries to a new table, assigning IDs in key order, and read it back."""
    table = create_empty_table(spark, SUMMARIES)
    summaries.merge_summaries(locations_to_journeys(spark, data_dir), table)
    return table.read()


WRITE_JOURNEY_SUMMARIES_SQL = f"""WITH {sql.computed_summaries_ctes()}
    SELECT row_number() OVER (ORDER BY journey_date_line_ref) AS id, {sql.SUMMARY_COLUMNS}, hour::DATE AS departure_date
    FROM computed"""


def summarise_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 22, 12),
    end: datetime = datetime(2024, 2, 26, 12),
) -> DataFrame:
    """Return a copy of the summary table with journeys departing in [start, end) recomputed."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from(inputs.summaries, SUMMARIES)
    summaries.summarise_range(inputs.locations, table, start, end)
    return table.read().select(*SUMMARY.names)


_RANGE_PREDICATE = "hour >= '2024-02-22 12:00' AND hour < '2024-02-26 12:00'"
SUMMARISE_RANGE_SQL = (
    f"WITH {sql.recomputed_summaries_ctes(_RANGE_PREDICATE)} FROM resummarised"
)


def summarise_previous_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Write summaries for the day before run_date to a copy of the summary table and return that day's rows."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from(inputs.summaries, SUMMARIES)
    summaries.summarise_previous_day(inputs.locations, table, run_date)
    return table.read([run_date - timedelta(days=1)]).select(*SUMMARY.names)


SUMMARISE_PREVIOUS_DAY_SQL = (
    f"{LOCATIONS_TO_JOURNEYS_SQL} WHERE hour::DATE = '2024-02-29'"
)


def backfill_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new summary table for all departure dates except the latest, and read it back."""
    table = create_empty_table(spark, SUMMARIES)
    summaries.backfill_summaries(Inputs(spark, data_dir).locations, table)
    return table.read().drop("id")


BACKFILL_SUMMARIES_SQL = f"""WITH {sql.computed_summaries_ctes()} SELECT {sql.SUMMARY_COLUMNS}, hour::DATE AS departure_date
    FROM computed WHERE hour::DATE < (SELECT max(departure)::DATE FROM reports)"""


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill on a copy of the summary table and return the status of each departure hour."""
    inputs = Inputs(spark, data_dir)
    return summaries.resume_backfill(
        inputs.locations, create_table_from(inputs.summaries, SUMMARIES)
    )


RESUME_BACKFILL_SQL = f"""WITH {sql.computed_summaries_ctes()}, {sql.STORED_SUMMARIES_CTE},
    hours AS (
        SELECT hour, count(*) AS num_reports, (SELECT count(*) FROM stored s WHERE s.hour = r.hour) AS journeys_before,
               (SELECT count(*) FROM computed c ANTI JOIN stored USING (journey_date_line_ref)
                WHERE c.hour = r.hour) AS missing
        FROM reports r WHERE hour::DATE < (SELECT max(departure)::DATE FROM reports) GROUP BY hour)
    SELECT hour, CASE WHEN journeys_before > 0 THEN 'skipped' WHEN missing > 0 THEN 'written'
               ELSE 'empty' END AS status,
           num_reports, journeys_before, CASE WHEN journeys_before > 0 THEN 0 ELSE missing END AS journeys_added
    FROM hours"""


def upsert_journey_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert summaries recomputed from all reports into a copy of the summary table and return the result."""
    inputs = Inputs(spark, data_dir)
    merged_df = summaries.upsert_summaries(
        inputs.locations, create_table_from(inputs.summaries, SUMMARIES)
    )
    return merged_df.select("id", "previous_id", "action", *SUMMARY.names)


UPSERT_JOURNEY_SUMMARIES_SQL = f"""WITH {sql.computed_summaries_ctes()}, {sql.STORED_SUMMARIES_CTE}
    SELECT id, id AS previous_id, 'kept' AS action, {sql.SUMMARY_COLUMNS}
    FROM stored ANTI JOIN computed USING (journey_date_line_ref)
    UNION ALL
    SELECT id, id, 'updated', {sql.SUMMARY_COLUMNS}
    FROM computed JOIN (SELECT id, journey_date_line_ref FROM stored) USING (journey_date_line_ref)
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM stored) + row_number() OVER (ORDER BY journey_date_line_ref), NULL,
           'inserted',
           {sql.SUMMARY_COLUMNS}
    FROM computed ANTI JOIN stored USING (journey_date_line_ref)"""


def merge_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving reports into a copy of the location table and return the summary changes."""
    inputs = Inputs(spark, data_dir)
    summary_table = create_empty_table(spark, SUMMARIES)
    summaries.merge_summaries(
        journeys.locations_to_journeys(inputs.locations), summary_table
    )
    return maintenance.merge_late_reports(
        inputs.late_locations,
        create_table_from(inputs.locations, LOCATIONS),
        summary_table,
    )


_SUMMARIES_WITH_IDS = """SELECT computed.*, ids
    FROM computed JOIN (SELECT journey_date_line_ref, list(id ORDER BY id) AS ids FROM tracks GROUP BY 1)
                                   USING (journey_date_line_ref)"""
MERGE_LATE_REPORTS_SQL = f"""
    WITH earlier AS (WITH {sql.computed_summaries_ctes()} {_SUMMARIES_WITH_IDS}),
    later AS (WITH {sql.computed_summaries_ctes(sql.WITH_LATE_REPORTS)} {_SUMMARIES_WITH_IDS})
    SELECT CASE WHEN old_ids IS NULL THEN 'inserted' WHEN ids IS NULL THEN 'deleted' ELSE 'updated' END AS action,
           num_points_before, {sql.SUMMARY_COLUMNS}
    FROM later FULL JOIN (SELECT journey_date_line_ref, ids AS old_ids, num_points AS num_points_before FROM earlier)
         USING (journey_date_line_ref)
    WHERE ids IS DISTINCT FROM old_ids"""


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored summaries against the raw reports by departure date."""
    inputs = Inputs(spark, data_dir)
    return summaries.reconcile_summaries(inputs.locations, inputs.summaries)


RECONCILE_SUMMARIES_SQL = f"""WITH {sql.computed_summaries_ctes()}, {sql.STORED_SUMMARIES_CTE},
    verdicts AS (
        SELECT hour::DATE AS departure_date,
               CASE WHEN c.num_points IS NULL THEN 'stored' WHEN s.id IS NULL THEN 'computed'
                    WHEN s.num_points = c.num_points AND s.num_points_stationary = c.num_points_stationary
                         AND abs(s.time_total_hrs - c.time_total_hrs) <= 0.001
                         AND abs(s.dist_total_miles - c.dist_total_miles) <= 0.001 THEN 'agreeing'
                    ELSE 'differing' END AS verdict
        FROM stored s FULL JOIN computed c USING (journey_date_line_ref, hour))
    SELECT departure_date, count(*) FILTER (verdict = 'stored') AS only_stored,
           count(*) FILTER (verdict = 'computed') AS only_computed,
           count(*) FILTER (verdict = 'agreeing') AS agreeing, count(*) FILTER (verdict = 'differing') AS differing,
           CASE count(*) WHEN only_stored THEN 'no_reports' WHEN only_computed THEN 'not_summarised'
                WHEN agreeing THEN 'current' ELSE 'outdated' END AS status
    FROM verdicts GROUP BY 1"""
