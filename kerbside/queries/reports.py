"""Queries that aggregate journey summaries into hourly metrics and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions import times
from kerbside.operators import hours, reports
from kerbside.operators.journeys import locations_to_journeys
from kerbside.operators.reports import ReportPeriod
from kerbside.plans import nightly
from kerbside.queries import shared_sql as sql
from kerbside.queries.workspace import create_table_from
from kerbside.scale.scratch import scratch_path
from kerbside.schemas import JOURNEY, JOURNEY_ATTRIBUTES
from kerbside.sources.gzip_blocks import read_gzip
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import SUMMARIES

REPORT_PERIOD = ReportPeriod(date(2024, 2, 23))
NIGHTLY_PERIOD = ReportPeriod(date(2024, 3, 1))

_REPORT_METRICS_SQL = "count(*) AS num_journeys, " + ", ".join(
    f"min({name}) AS {name}_min, max({name}) AS {name}_max, avg({name}) AS {name}_avg"
    for name in reports.REPORTED_COLUMNS
)
_WEEK_PREDICATE = "hour > '2024-02-16' AND hour <= '2024-02-21'"
_MONTH_PREDICATE = "hour > '2024-01-24' AND hour <= '2024-02-21'"
_HOUR_METRICS_SQL = """
    count(*) AS num_journeys,
    avg(num_points_stationary) AS num_stationary_mean, median(num_points_stationary) AS num_stationary_med,
    min(num_points_stationary) AS num_stationary_min, max(num_points_stationary) AS num_stationary_max,
    avg(num_points) AS num_points_mean, median(num_points) AS num_points_med,
    max(num_points) AS num_points_max, min(num_points) AS num_points_min,
    avg(time_total_hrs) AS time_total_mean_hrs, median(time_total_hrs) AS time_total_med_hrs,
    min(time_total_hrs) AS time_total_min_hrs, max(time_total_hrs) AS time_total_max_hrs,
    avg(time_intv_mean) AS time_intv_mean, avg(time_intv_med) AS time_intv_med,
    min(time_intv_min) AS time_intv_min, max(time_intv_max) AS time_intv_max,
    avg(dist_total_miles) AS dist_total_mean_miles, median(dist_total_miles) AS dist_total_med_miles,
    min(dist_total_miles) AS dist_total_min_miles, max(dist_total_miles) AS dist_total_max_miles,
    avg(dist_intv_med_miles) AS dist_intv_med_miles, avg(dist_intv_mean_miles) AS dist_intv_mean_miles,
    min(speed_min_mph) AS speed_min_mph, max(speed_max_mph) AS speed_max_mph,
    avg(speed_med_mph) AS speed_med_mph, avg(speed_mean_mph) AS speed_mean_mph"""


def _hours_sql(source: str) -> str:
    attributes = ", ".join(
        f"first(s.{name} ORDER BY s.journey_date_line_ref) AS {name}"
        for name in JOURNEY_ATTRIBUTES.names
    )
    return f"""SELECT {attributes}, {_HOUR_METRICS_SQL}
        FROM {source} s WHERE s.direction_ref IS NOT NULL GROUP BY s.direction_ref, s.hour"""


def _entries_sql(
    source: str, week_predicate: str, month_predicate: str, start_date: str
) -> str:
    return f"""
        SELECT *, 7 AS num_days, '{start_date}' AS start FROM (
            SELECT 'detailed' AS section, strftime(s.hour, '%Y-%m-%dT%H:%M:%S') AS hour, NULL::INT AS hour_num,
                   line_ref, direction_ref, {_REPORT_METRICS_SQL}
            FROM (FROM {source} WHERE {week_predicate}) s GROUP BY ALL
            UNION ALL
            SELECT 'summary', NULL, hour(hour)::INT, line_ref, direction_ref, {_REPORT_METRICS_SQL} FROM {source} WHERE {month_predicate}
            GROUP BY ALL)"""


def scan_journey_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored journey summaries."""
    return Inputs(spark, data_dir).summaries


SCAN_JOURNEY_SUMMARIES_SQL = f"WITH {sql.STORED_SUMMARIES_CTE} FROM stored"


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure hour of day (0-23) for each stored journey."""
    return Inputs(spark, data_dir).summaries.select(
        JOURNEY, times.hour_of_day("hour").alias("hour_num")
    )


HOUR_OF_DAY_SQL = f"WITH {sql.STORED_SUMMARIES_CTE} SELECT journey_date_line_ref, hour(hour)::INT AS hour_num FROM stored"


def format_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored journey's departure hour as the ISO 8601 string used in report documents."""
    return Inputs(spark, data_dir).summaries.select(
        JOURNEY, times.format_iso_timestamp("hour").alias("hour")
    )


FORMAT_REPORT_TIMES_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT journey_date_line_ref, strftime(hour, '%Y-%m-%dT%H:%M:%S') AS hour FROM stored"""


def summarise_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored summaries by direction and departure hour."""
    return hours.summarise_hours(Inputs(spark, data_dir).summaries)


SUMMARISE_HOURS_SQL = f"WITH {sql.STORED_SUMMARIES_CTE} {_hours_sql('stored')}"


def hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics across all directions."""
    return hours.summarise_hours(Inputs(spark, data_dir).summaries, ["hour"]).select(
        "hour", *hours.HOUR_METRICS
    )


HOUR_STATS_SQL = f"WITH {sql.STORED_SUMMARIES_CTE} SELECT hour, {_HOUR_METRICS_SQL} FROM stored GROUP BY hour"


def locations_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly summaries by direction from the raw location reports."""
    return hours.summarise_hours(
        locations_to_journeys(Inputs(spark, data_dir).locations), costly=True
    )


LOCATIONS_TO_HOURS_SQL = (
    f"WITH {sql.computed_summaries_ctes()} {_hours_sql('computed')}"
)


def report_window(
    spark: SparkSession, data_dir: str, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Filter journey summaries to the date range of the daily report's summary section."""
    return reports.report_window(
        Inputs(spark, data_dir).summaries, period.start, period.summary_days
    )


REPORT_WINDOW_SQL = (
    f"WITH {sql.STORED_SUMMARIES_CTE} FROM stored WHERE {_MONTH_PREDICATE}"
)


def line_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stops, running time and speed by line, direction and departure hour over the full history."""
    return reports.line_hour_report(Inputs(spark, data_dir).summaries)


LINE_HOUR_REPORT_SQL = f"WITH {sql.STORED_SUMMARIES_CTE} SELECT hour, line_ref, direction_ref, {_REPORT_METRICS_SQL} FROM stored GROUP BY ALL"


def line_hour_of_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stops, running time and speed by line, direction and hour of day over the full history."""
    return reports.line_hour_of_day_report(Inputs(spark, data_dir).summaries)


LINE_HOUR_OF_DAY_REPORT_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT hour(hour)::INT AS hour_num, line_ref, direction_ref, {_REPORT_METRICS_SQL} FROM stored GROUP BY ALL"""


def hour_of_day_report_history(
    spark: SparkSession,
    data_dir: str,
    first_start: date = date(2024, 2, 2),
    last_start: date = date(2024, 2, 22),
) -> DataFrame:
    """Compute the hour-of-day report for each start date from ``first_start`` to ``last_start`` inclusive."""
    return reports.hour_of_day_report_history(
        Inputs(spark, data_dir).summaries, first_start, last_start
    )


HOUR_OF_DAY_REPORT_HISTORY_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT day::DATE AS start_date, hour(hour)::INT AS hour_num, line_ref, direction_ref, {_REPORT_METRICS_SQL}
    FROM generate_series(TIMESTAMP '2024-02-02', TIMESTAMP '2024-02-22', INTERVAL 1 DAY) days(day)
    JOIN stored ON hour > day - INTERVAL 29 DAY AND hour <= day - INTERVAL 1 DAY GROUP BY ALL"""


def report_totals(
    spark: SparkSession, data_dir: str, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Compute the daily report's totals by hour, by line and by hour of day."""
    return reports.report_totals(Inputs(spark, data_dir).summaries, period)


REPORT_TOTALS_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT 'hour' AS level, hour, NULL::VARCHAR AS line_ref, NULL::INT AS hour_num, {_REPORT_METRICS_SQL} FROM stored
    WHERE {_WEEK_PREDICATE} GROUP BY 2
    UNION ALL SELECT 'line', NULL, line_ref, NULL, {_REPORT_METRICS_SQL} FROM stored WHERE {_WEEK_PREDICATE} GROUP BY 3
    UNION ALL SELECT 'hour_of_day', NULL, NULL, hour(hour)::INT, {_REPORT_METRICS_SQL} FROM stored WHERE {_MONTH_PREDICATE} GROUP BY 4"""


def operator_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily line metrics per operator from the raw location reports."""
    return reports.operator_line_report(Inputs(spark, data_dir).locations)


OPERATOR_LINE_REPORT_SQL = f"""WITH {sql.computed_summaries_ctes()}
    SELECT operator_ref, line_ref, direction_ref, hour::DATE AS departure_date, {_REPORT_METRICS_SQL},
           sum(dist_total_miles) AS total_miles, sum(time_total_hrs) AS total_hrs,
           total_miles / total_hrs AS overall_mph
    FROM computed GROUP BY 1, 2, 3, 4"""


def round_report(
    spark: SparkSession, data_dir: str, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Return the daily report entries rounded to three decimal places, without publishing them."""
    return reports.round_report(
        reports.daily_report_entries(Inputs(spark, data_dir).summaries, period)
    )


def report_document(
    spark: SparkSession, data_dir: str, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Serialise the daily report as a JSON document, with one row per line of text."""
    return reports.report_document(round_report(spark, data_dir, period), period)


def publish_json(
    spark: SparkSession, data_dir: str, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Publish the daily report as gzipped JSON and read the file's lines back."""
    output_dir = scratch_path(spark, "published")
    nightly.publish_daily_report(Inputs(spark, data_dir).summaries, output_dir, period)
    return read_gzip(spark, f"{output_dir}/{nightly.REPORT_NAME}")


def daily_report(
    spark: SparkSession, data_dir: str, period: ReportPeriod = REPORT_PERIOD
) -> DataFrame:
    """Publish the daily report and read its entries back."""
    output_dir = scratch_path(spark, "published")
    nightly.publish_daily_report(Inputs(spark, data_dir).summaries, output_dir, period)
    return nightly.read_daily_report(spark, output_dir)


_ROUNDED_MEASURES = ", ".join(
    f"round_even({name} * 1000, 0) / 1000 AS {name}"
    for name in reports.REPORT_METRICS
    if name not in reports.COUNT_METRICS
)
DAILY_REPORT_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT * REPLACE ({_ROUNDED_MEASURES}) FROM ({_entries_sql('stored', _WEEK_PREDICATE, _MONTH_PREDICATE, '2024-02-22')})"""
ROUND_REPORT_SQL = DAILY_REPORT_SQL


def run_nightly_summaries(
    spark: SparkSession, data_dir: str, period: ReportPeriod = NIGHTLY_PERIOD
) -> DataFrame:
    """Run the full nightly job on a copy of the summary table and return the unrounded report entries."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from(inputs.summaries, SUMMARIES)
    output_dir = scratch_path(spark, "published")
    nightly.run_nightly_summaries(
        inputs.locations,
        table,
        period,
        backfill=True,
        previous_day=True,
        publish_to=output_dir,
    )
    return reports.daily_report_entries(table.read(), period)


_NIGHTLY_HOURS = """hour::DATE = '2024-02-29'
    OR hour >= (SELECT min(departure)::DATE FROM reports) AND hour < (SELECT max(departure)::DATE FROM reports)"""
_NIGHTLY_WEEK = "hour > '2024-02-23' AND hour <= '2024-02-28'"
_NIGHTLY_MONTH = "hour > '2024-01-31' AND hour <= '2024-02-28'"
RUN_NIGHTLY_SUMMARIES_SQL = f"""WITH {sql.recomputed_summaries_ctes(_NIGHTLY_HOURS)}
    {_entries_sql("resummarised", _NIGHTLY_WEEK, _NIGHTLY_MONTH, "2024-02-29")}"""
