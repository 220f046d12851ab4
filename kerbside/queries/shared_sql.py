"""DuckDB SQL fragments shared across queries, written for readability rather than performance."""

from kerbside.schemas import JOURNEY_ATTRIBUTES, LOCATION, SUMMARY

LOCATION_COLUMNS = ", ".join(LOCATION.names)
SUMMARY_COLUMNS = ", ".join(SUMMARY.names)
ROUTE = "line_ref, origin_ref, destination_ref"
HAS_ROUTE = (
    "line_ref IS NOT NULL AND origin_ref IS NOT NULL AND destination_ref IS NOT NULL"
)
HAS_VEHICLE = "operator_ref IS NOT NULL AND vehicle_ref IS NOT NULL"
NOT_AT_ZERO = "NOT (vehicle_lat = 0 AND vehicle_lon = 0)"
DEDUP_KEY = "hour, timestamp, line_ref, direction_ref, vehicle_lat, vehicle_lon, vehicle_bearing"
GRID_CELL = "[floor(vehicle_lat * 200)::INT, floor(vehicle_lon * 100)::INT]"
JOURNEY_WINDOW = "(PARTITION BY journey_date_line_ref ORDER BY timestamp, id)"

WITH_LATE_REPORTS = """(SELECT *, false AS added FROM bus_location
    UNION ALL SELECT DISTINCT *, true FROM late_location ANTI JOIN bus_location USING (id))"""
STORED_SUMMARIES_CTE = (
    "stored AS (SELECT * REPLACE (timezone('UTC', hour) AS hour) FROM journey_summary)"
)


def seconds_between(start: str, end: str) -> str:
    """Return a SQL expression for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def reports(source: str = "bus_location") -> str:
    """Build the ``reports`` CTE: raw reports in UTC, with ``departure``, ``hour``, both journey keys and ``usable``."""
    return f"""
    reports AS (
        SELECT *,
               origin_aimed_departure_time AS departure,
               date_trunc('hour', departure) AS hour,
               strftime(departure, '%Y-%m-%d') || '_' || vehicle_journey_ref AS vehicle_journey_date_ref,
               operator_ref || '_' || strftime(departure, '%Y-%m-%dT%H:%M') || floor(epoch(departure))::BIGINT
                   || '_' || line_ref || '_' || vehicle_journey_ref AS journey_date_line_ref,
               coalesce(timestamp IS NOT NULL AND abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180, false) AS usable
        FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp,
                                timezone('UTC', origin_aimed_departure_time) AS origin_aimed_departure_time)
              FROM {source}))"""


def tracks_ctes(source: str = "bus_location") -> str:
    """Extend ``reports`` with the ``distinct_reports``, ``tracks`` and ``journeys`` CTEs.

    ``tracks`` holds each journey's cleaned, deduplicated reports and ``journeys`` holds its first report.
    """
    return f"""{reports(source)},
    distinct_reports AS (
        SELECT * FROM reports WHERE usable AND departure IS NOT NULL
        QUALIFY id = min(id) OVER (PARTITION BY {DEDUP_KEY})),
    tracks AS (
        SELECT *, row_number() OVER {JOURNEY_WINDOW} AS seq,
               count(*) OVER (PARTITION BY journey_date_line_ref) AS num_reports,
               max(timestamp) OVER (PARTITION BY journey_date_line_ref) AS last_time
        FROM distinct_reports WHERE journey_date_line_ref IS NOT NULL QUALIFY num_reports >= 2),
    journeys AS (SELECT * FROM tracks WHERE seq = 1)"""


def with_distance_metres(
    source: str, lat1: str, lon1: str, lat2: str, lon2: str
) -> str:
    """Build a query that adds the geodesic distance column ``metres`` to ``source``.

    Always runs ten iterations of Vincenty's inverse formula, regardless of distance.
    """
    f = "(1 / 298.257223563::DOUBLE)"
    terms = """
        sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS sin_s,
        sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cos_s,
        CASE WHEN sin_s = 0 THEN 0 ELSE cos(u1) * cos(u2) * sin(lam) / sin_s END AS sin_a,
        1 - pow(sin_a, 2) AS cos2_a,
        CASE WHEN cos2_a = 0 THEN 0 ELSE cos_s - 2 * sin(u1) * sin(u2) / cos2_a END AS cos_m"""
    term_names = "sin_s, cos_s, sin_a, cos2_a, cos_m"
    c = f"({f} / 16 * cos2_a * (4 + {f} * (4 - 3 * cos2_a)))"
    query = f"""SELECT *, atan((1 - {f}) * tan(radians({lat1}))) AS u1, atan((1 - {f}) * tan(radians({lat2}))) AS u2,
                radians({lon2} - {lon1}) AS east, east AS lam FROM {source}"""
    for _ in range(10):
        query = f"""SELECT * EXCLUDE (lam, {term_names}),
            east + (1 - {c}) * {f} * sin_a
                * (atan2(sin_s, cos_s) + {c} * sin_s * (cos_m + {c} * cos_s * (2 * cos_m * cos_m - 1))) AS lam
            FROM (SELECT *, {terms} FROM ({query}))"""
    return f"""
        SELECT * EXCLUDE (u1, u2, east, lam, {term_names}, k, coef_a, coef_b),
               6378137 * (1 - {f}) * coef_a * (atan2(sin_s, cos_s) - coef_b * sin_s * (cos_m + coef_b / 4 * (
                   cos_s * (2 * cos_m * cos_m - 1) - coef_b / 6 * cos_m * (4 * sin_s * sin_s - 3)
                       * (4 * cos_m * cos_m - 3)))) AS metres
        FROM (SELECT *, 1 - 2 / (sqrt(1 + cos2_a * (1 / pow(1 - {f}, 2) - 1)) + 1) AS k,
                     (1 + k * k / 4) / (1 - k) AS coef_a, k * (1 - 3 * k * k / 8) AS coef_b
              FROM (SELECT *, {terms} FROM ({query})))"""


def segments(source: str = "bus_location") -> str:
    """Extend ``tracks_ctes`` with ``pairs`` (consecutive reports) and ``segments`` (pairs with a positive duration)."""
    return f"""{tracks_ctes(source)},
    pairs AS (
        SELECT b.*, a.id AS from_id, a.timestamp AS start_time, a.vehicle_lat AS start_lat, a.vehicle_lon AS start_lon,
               {seconds_between("a.timestamp", "b.timestamp")} AS secs
        FROM tracks a JOIN tracks b ON a.journey_date_line_ref = b.journey_date_line_ref AND a.seq + 1 = b.seq),
    measured_pairs AS MATERIALIZED ({with_distance_metres("pairs", "start_lat", "start_lon", "vehicle_lat", "vehicle_lon")}),
    segments AS (
        SELECT *, secs / 3600 AS time_hrs, metres / 1609.344 AS dist_miles, dist_miles / time_hrs AS speed_mph
        FROM measured_pairs WHERE secs > 0)"""


def computed_summaries_ctes(source: str = "bus_location") -> str:
    """Extend ``segments`` with the ``computed`` CTE: journey summaries plus a few extra columns."""
    return f"""{segments(source)},
    computed AS (
        SELECT {", ".join(f"journeys.{name}" for name in JOURNEY_ATTRIBUTES.names)},
               measures.* EXCLUDE (journey_date_line_ref),
               operator_ref, timestamp AS first_time, last_time
        FROM journeys JOIN (
            SELECT journey_date_line_ref, count(*) FILTER (speed_mph < 1) AS num_points_stationary,
                   count(*) AS num_points,
                   median(time_hrs) AS time_intv_med, sum(time_hrs) AS time_total_hrs, avg(time_hrs) AS time_intv_mean,
                   min(time_hrs) AS time_intv_min, max(time_hrs) AS time_intv_max, sum(dist_miles) AS dist_total_miles,
                   median(dist_miles) AS dist_intv_med_miles, avg(dist_miles) AS dist_intv_mean_miles,
                   min(speed_mph) AS speed_min_mph, max(speed_mph) AS speed_max_mph, median(speed_mph) AS speed_med_mph,
                   avg(speed_mph) AS speed_mean_mph, coalesce(sum(time_hrs) FILTER (speed_mph < 1), 0) AS stationary_hrs
            FROM segments GROUP BY 1) measures USING (journey_date_line_ref))"""


def recomputed_summaries_ctes(hour_predicate: str) -> str:
    """Extend ``computed_summaries_ctes`` with the ``stored``, ``fresh`` and ``resummarised`` CTEs.

    ``resummarised`` holds the stored summaries, with the hours matching ``hour_predicate`` recomputed.
    """
    return f"""{computed_summaries_ctes()}, {STORED_SUMMARIES_CTE},
    fresh AS (SELECT {SUMMARY_COLUMNS} FROM computed WHERE {hour_predicate}),
    resummarised AS (
        FROM fresh UNION ALL
        SELECT {SUMMARY_COLUMNS} FROM stored ANTI JOIN fresh USING (journey_date_line_ref)
        WHERE ({hour_predicate}) IS NOT TRUE)"""
