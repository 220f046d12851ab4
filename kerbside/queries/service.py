"""Service-wide queries covering journey volume, running times, terminals and networks."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import service, terminals, timetables
from kerbside.queries import shared_sql as sql
from kerbside.sources.inputs import Inputs


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service volume for each origin-destination pair."""
    return service.origin_destination_matrix(Inputs(spark, data_dir).summaries)


ORIGIN_DESTINATION_MATRIX_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE},
    matrix AS (
        SELECT origin_ref, destination_ref, count(*) AS num_journeys, count(DISTINCT hour::DATE) AS num_days,
               list_sort(list(DISTINCT line_ref)) AS lines, median(time_total_hrs) AS median_hrs,
               median(dist_total_miles) AS median_miles
        FROM stored WHERE {sql.HAS_ROUTE} GROUP BY 1, 2)
    SELECT m.*, m.num_journeys / sum(m.num_journeys) OVER (PARTITION BY m.origin_ref) AS origin_share,
           coalesce(back.num_journeys, 0) AS return_journeys
    FROM matrix m LEFT JOIN matrix back ON m.origin_ref = back.destination_ref
        AND m.destination_ref = back.origin_ref"""


def runtime_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running-time percentiles by route, day type and hour of day."""
    return service.runtime_reliability(Inputs(spark, data_dir).summaries)


RUNTIME_RELIABILITY_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT {sql.ROUTE}, if(isodow(hour) > 5, 'weekend', 'weekday') AS day_type, hour(hour)::INT AS hour_num,
           count(*) AS num_journeys,
           quantile_cont(time_total_hrs, 0.1) AS p10_hrs, median(time_total_hrs) AS p50_hrs,
           quantile_cont(time_total_hrs, 0.95) AS p95_hrs, p95_hrs / p50_hrs AS planning_ratio
    FROM stored WHERE {sql.HAS_ROUTE} AND time_total_hrs > 0 GROUP BY 1, 2, 3, 4, 5"""


def slowest_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest journeys for each line and direction."""
    return service.slowest_journeys(Inputs(spark, data_dir).summaries)


SLOWEST_JOURNEYS_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE}
    SELECT line_ref, direction_ref, (row_number() OVER (line ORDER BY speed_med_mph,
           journey_date_line_ref))::INT AS place,
           journey_date_line_ref, hour, vehicle_ref, speed_med_mph, time_total_hrs, count(*) OVER line AS group_size
    FROM stored WHERE num_points >= 10 AND speed_med_mph IS NOT NULL
    WINDOW line AS (PARTITION BY line_ref, direction_ref) QUALIFY place <= 10"""


def line_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's median speed per day, over the trailing seven days and on the same day a week earlier."""
    return service.line_speed_trend(Inputs(spark, data_dir).summaries)


LINE_SPEED_TREND_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE},
    speeds AS (SELECT line_ref, hour::DATE AS day, speed_med_mph AS mph FROM stored WHERE speed_med_mph IS NOT NULL)
    SELECT d.line_ref, d.day AS departure_date, count(*) FILTER (s.day = d.day) AS num_journeys,
           median(mph) FILTER (s.day = d.day) AS day_mph, count(*) FILTER (s.day > d.day - 7) AS week_journeys,
           median(mph) FILTER (s.day > d.day - 7) AS week_mph, median(mph) FILTER (s.day = d.day - 7) AS week_ago_mph
    FROM (SELECT DISTINCT line_ref, day FROM speeds) d
    JOIN speeds s ON s.line_ref = d.line_ref AND s.day BETWEEN d.day - 7 AND d.day GROUP BY 1, 2"""


def missing_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with fewer journeys than the median for the same slot in the previous four weeks."""
    return service.missing_service(Inputs(spark, data_dir).summaries)


MISSING_SERVICE_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE},
    counts AS (SELECT line_ref, origin_ref, hour, count(*) AS n FROM stored WHERE origin_ref IS NOT NULL GROUP BY ALL),
    slots AS (SELECT DISTINCT line_ref, origin_ref, hour + to_days(unnest([7, 14, 21, 28])) AS hour FROM counts),
    history AS (
        SELECT s.*, coalesce(c.n, 0) AS n FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS back FROM slots) s
        LEFT JOIN counts c ON c.line_ref = s.line_ref AND c.origin_ref = s.origin_ref
            AND c.hour = s.hour - to_days(s.back))
    SELECT line_ref, origin_ref, hour, max(n) FILTER (back = 0) AS observed_journeys,
           median(n) FILTER (back > 0) AS expected_journeys,
           expected_journeys - observed_journeys AS shortfall
    FROM history WHERE hour BETWEEN (SELECT min(hour) + INTERVAL 28 DAY FROM stored) AND (SELECT max(hour) FROM stored)
    GROUP BY 1, 2, 3 HAVING shortfall > 0"""


def infer_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's weekly timetable from recurring departures."""
    return timetables.infer_timetable(Inputs(spark, data_dir).summaries)


INFER_TIMETABLE_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE},
    trips AS (
        SELECT *, regexp_extract(journey_date_line_ref, pattern, 1) AS operator_ref, isodow(hour)::INT AS weekday,
               strftime(hour, '%H:') || regexp_extract(journey_date_line_ref, pattern, 2) AS departure_time
        FROM (SELECT *, '(?s)^(.*?)_' || strftime(hour, '%Y-%m-%dT%H') || ':([0-5][0-9])' AS pattern FROM stored)
        WHERE {sql.HAS_ROUTE} AND regexp_matches(journey_date_line_ref, pattern)),
    slots AS (
        SELECT operator_ref, {sql.ROUTE}, weekday, departure_time, count(DISTINCT hour::DATE) AS days_run,
               days_recorded, 60 * median(time_total_hrs) AS run_mins
        FROM (SELECT *, count(DISTINCT hour::DATE) OVER (PARTITION BY operator_ref, line_ref, weekday) AS days_recorded
              FROM trips)
        GROUP BY ALL)
    SELECT *, date_diff('minute', lag((departure_time || ':00')::TIME) OVER day, (departure_time || ':00')::TIME)::INT
              AS headway_mins
    FROM slots WHERE days_run >= 2 AND days_run > days_recorded / 2
    WINDOW day AS (PARTITION BY operator_ref, {sql.ROUTE}, weekday ORDER BY departure_time)"""


def runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journeys whose duration is an outlier for their route, using the modified z-score."""
    return service.runtime_outliers(Inputs(spark, data_dir).summaries)


RUNTIME_OUTLIERS_SQL = f"""
    SELECT journey_date_line_ref, {sql.ROUTE}, time_total_hrs, median_hrs,
           median(abs(time_total_hrs - median_hrs)) OVER (PARTITION BY {sql.ROUTE}) AS mad_hrs,
           0.6745 * (time_total_hrs - median_hrs) / mad_hrs AS score
    FROM (SELECT *, median(time_total_hrs) OVER route AS median_hrs FROM journey_summary WHERE {sql.HAS_ROUTE}
          WINDOW route AS (PARTITION BY {sql.ROUTE}) QUALIFY count(time_total_hrs) OVER route >= 10)
    QUALIFY mad_hrs > 0 AND abs(score) > 3.5"""


def stop_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each terminal's name history with validity date ranges (SCD Type 2)."""
    return terminals.stop_name_history(Inputs(spark, data_dir).summaries)


STOP_NAME_HISTORY_SQL = f"""WITH {sql.STORED_SUMMARIES_CTE},
    sightings AS (SELECT hour::DATE AS day, origin_ref AS stop_ref, origin_name AS stop_name FROM stored
                  UNION ALL SELECT hour::DATE, destination_ref, destination_name FROM stored),
    daily AS (SELECT stop_ref, day, stop_name FROM sightings WHERE stop_ref IS NOT NULL AND stop_name IS NOT NULL
              GROUP BY 1, 2, 3
              QUALIFY row_number() OVER (PARTITION BY stop_ref, day ORDER BY count(*) DESC, stop_name) = 1),
    runs AS (SELECT *, row_number() OVER (PARTITION BY stop_ref ORDER BY day)
                       - row_number() OVER (PARTITION BY stop_ref, stop_name ORDER BY day) AS run FROM daily)
    SELECT stop_ref, (row_number() OVER stop)::INT AS version, stop_name, min(day) AS valid_from,
           lead(min(day)) OVER stop AS valid_to, count(*) AS days_seen
    FROM runs GROUP BY stop_ref, stop_name, run WINDOW stop AS (PARTITION BY stop_ref ORDER BY min(day))"""


def terminal_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the terminal graph."""
    return terminals.terminal_networks(Inputs(spark, data_dir).summaries)


TERMINAL_NETWORKS_SQL = """WITH RECURSIVE
    links AS (SELECT DISTINCT unnest([origin_ref, destination_ref]) AS a, unnest([destination_ref, origin_ref]) AS b
              FROM journey_summary),
    reach(stop_ref, other) AS (
        SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
        UNION SELECT stop_ref, b FROM reach JOIN links ON other = a WHERE b IS NOT NULL)
    SELECT stop_ref, min(other) AS network_ref, count(*) AS network_stops,
           (SELECT count(*) FROM links WHERE a = stop_ref AND b <> a) AS neighbours
    FROM reach GROUP BY 1"""


def terminal_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest ride time and minimum number of rides between terminals."""
    return terminals.terminal_ride_times(Inputs(spark, data_dir).summaries)


def terminal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the coordinates of each origin stop."""
    return terminals.terminal_positions(Inputs(spark, data_dir).locations)
