"""Geospatial queries on bus tracks, routes and congestion."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import (
    congestion,
    jumps,
    routes,
    similar_journeys,
    simplify,
    sketches,
    tracks,
)
from kerbside.plans import exports
from kerbside.queries import shared_sql as sql
from kerbside.scale.scratch import scratch_path
from kerbside.sources.inputs import Inputs

_ROUTE_CELLS_CTE = f"""
    routed AS (SELECT journey_date_line_ref, {sql.ROUTE}, count(*) OVER (PARTITION BY {sql.ROUTE}) AS route_journeys
               FROM journeys WHERE {sql.HAS_ROUTE}),
    visits AS (SELECT *, count(*) OVER (PARTITION BY journey_date_line_ref) AS num_cells
               FROM routed JOIN (SELECT DISTINCT journey_date_line_ref, {sql.GRID_CELL} AS cell FROM tracks)
                                            USING (journey_date_line_ref))"""


def dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's dwell episodes (runs of consecutive stationary segments)."""
    return congestion.dwell_episodes(Inputs(spark, data_dir).locations)


DWELL_EPISODES_SQL = f"""WITH {sql.segments()},
    runs AS (SELECT *, count(*) FILTER ((speed_mph < 1) IS NOT TRUE) OVER {sql.JOURNEY_WINDOW} AS moves,
                    seq = min(seq) OVER journey OR seq = max(seq) OVER journey AS at_end
             FROM segments WINDOW journey AS (PARTITION BY journey_date_line_ref))
    SELECT journey_date_line_ref, (row_number() OVER (PARTITION BY journey_date_line_ref
               ORDER BY moves))::INT AS episode,
           min(start_time) AS start_time, max(timestamp) AS end_time, sum(secs) AS seconds, count(*) AS num_segments,
           first(start_lat ORDER BY seq) AS vehicle_lat, first(start_lon ORDER BY seq) AS vehicle_lon,
           bool_or(at_end) AS at_terminal
    FROM runs WHERE speed_mph < 1 GROUP BY journey_date_line_ref, moves"""


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bus speed and stationary time by grid cell and hour of day."""
    return congestion.congestion_grid(Inputs(spark, data_dir).locations)


CONGESTION_GRID_SQL = f"""WITH {sql.segments()}
    SELECT floor(start_lat * 200)::INT AS cell_y, floor(start_lon * 100)::INT AS cell_x,
           hour(start_time)::INT AS hour_num,
           count(*) AS num_segments, count(DISTINCT journey_date_line_ref) AS num_journeys, sum(dist_miles) AS miles,
           sum(time_hrs) AS hours, sum(dist_miles) / sum(time_hrs) AS speed_mph,
           coalesce(sum(time_hrs) FILTER (s.speed_mph < 1), 0) / sum(time_hrs) AS stationary_share
    FROM segments s WHERE secs <= 300 AND s.speed_mph <= 80 GROUP BY 1, 2, 3"""


def stationary_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of grid cells where many journeys are stationary."""
    return congestion.stationary_hotspots(Inputs(spark, data_dir).locations)


STATIONARY_HOTSPOTS_SQL = f"""WITH RECURSIVE {sql.segments()},
    still AS (SELECT *, [floor(start_lat * 500)::INT, floor(start_lon * 250)::INT] AS cell FROM segments
              WHERE speed_mph < 1),
    dense AS (SELECT cell FROM still GROUP BY cell HAVING count(DISTINCT journey_date_line_ref) >= 3),
    touching AS MATERIALIZED (
        SELECT a.cell AS a, b.cell AS b FROM dense a
        JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
    reach(cell, other) AS (SELECT cell, cell FROM dense UNION SELECT cell, b FROM reach JOIN touching ON other = a)
    SELECT hotspot[1] AS cell_y, hotspot[2] AS cell_x, count(DISTINCT cell) AS num_cells, count(*) AS num_segments,
           count(DISTINCT journey_date_line_ref) AS num_journeys, sum(time_hrs) AS stationary_hrs,
           avg(start_lat) AS centre_lat, avg(start_lon) AS centre_lon
    FROM still JOIN (SELECT cell, min(other) AS hotspot FROM reach GROUP BY cell) USING (cell) GROUP BY hotspot"""


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent grid cells (heavy hitters) in each operator's reports."""
    return sketches.busiest_cells(Inputs(spark, data_dir).locations)


APPROX_BUSIEST_CELLS_SQL = f"""WITH {sql.reports()}
    SELECT operator_ref, floor(vehicle_lat * 200)::INT AS cell_y, floor(vehicle_lon * 100)::INT AS cell_x,
           (sum(count(*)) OVER (PARTITION BY operator_ref))::BIGINT AS operator_reports, count(*) AS estimated_reports
    FROM reports WHERE usable AND operator_ref IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY 50 * estimated_reports >= operator_reports"""


def route_progress_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 travel time to each half-mile mark of a route."""
    return routes.route_progress_profile(Inputs(spark, data_dir).locations)


ROUTE_PROGRESS_PROFILE_SQL = f"""WITH {sql.segments()},
    progress AS (SELECT journey_date_line_ref, seq, secs, dist_miles,
                        sum(dist_miles) OVER {sql.JOURNEY_WINDOW} AS miles_run,
                        sum(secs) OVER {sql.JOURNEY_WINDOW} AS secs_run
                 FROM segments QUALIFY max(speed_mph) OVER (PARTITION BY journey_date_line_ref) <= 80),
    reached AS (SELECT *, (secs_run - secs * (miles_run - mark * 0.5) / dist_miles) / 60 AS minutes
                FROM (SELECT *, unnest(generate_series(1, floor(miles_run * 2)::BIGINT))::INT AS mark FROM progress)
                QUALIFY seq = min(seq) OVER (PARTITION BY journey_date_line_ref, mark))
    SELECT {sql.ROUTE}, mark, count(*) AS num_journeys, median(minutes) AS median_mins,
           quantile_cont(minutes, 0.9) AS p90_mins
    FROM reached JOIN journeys USING (journey_date_line_ref) WHERE {sql.HAS_ROUTE} GROUP BY 1, 2, 3, 4"""


def off_route_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each journey's deviation from the other journeys on its route."""
    return routes.off_route_journeys(Inputs(spark, data_dir).locations)


OFF_ROUTE_JOURNEYS_SQL = f"""WITH {sql.tracks_ctes()}, {_ROUTE_CELLS_CTE}
    SELECT journey_date_line_ref, {sql.ROUTE}, route_journeys, num_cells,
           count(*) FILTER (5 * visitors <= route_journeys) AS unusual_cells, 4 * unusual_cells > num_cells AS off_route
    FROM (SELECT *, count(*) OVER (PARTITION BY {sql.ROUTE}, cell) AS visitors FROM visits)
    WHERE route_journeys >= 5 GROUP BY 1, 2, 3, 4, 5, 6"""


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each route's journeys into variants by path similarity."""
    return routes.route_variants(Inputs(spark, data_dir).locations)


ROUTE_VARIANTS_SQL = f"""WITH RECURSIVE {sql.tracks_ctes()}, {_ROUTE_CELLS_CTE},
    links AS MATERIALIZED (
        SELECT x.journey_date_line_ref AS a, y.journey_date_line_ref AS b FROM visits x
        JOIN visits y USING ({sql.ROUTE}, cell)
        GROUP BY 1, 2, x.num_cells, y.num_cells HAVING 10 * count(*) >= 7 * (x.num_cells + y.num_cells - count(*))),
    reach(start, journey_date_line_ref) AS (
        SELECT a, a FROM links GROUP BY a HAVING min(b) = a UNION SELECT start, b FROM reach
        JOIN links ON journey_date_line_ref = a),
    variants AS (SELECT journey_date_line_ref, min(start) AS variant_ref,
                        count(*) OVER (PARTITION BY min(start)) AS variant_journeys
                 FROM reach GROUP BY 1)
    SELECT journey_date_line_ref, {sql.ROUTE}, variant_ref, variant_journeys,
           rank() OVER (PARTITION BY {sql.ROUTE} ORDER BY variant_journeys DESC, variant_ref) = 1 AS is_main
    FROM routed JOIN variants USING (journey_date_line_ref)"""


def shared_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping lines by the Jaccard similarity of their grid cells."""
    return routes.shared_corridors(Inputs(spark, data_dir).locations)


SHARED_CORRIDORS_SQL = f"""WITH {sql.tracks_ctes()},
    served AS (SELECT operator_ref, line_ref, {sql.GRID_CELL} AS cell,
                      count(*) OVER (PARTITION BY operator_ref, line_ref) AS cells
               FROM tracks WHERE {sql.NOT_AT_ZERO} GROUP BY 1, 2, 3 HAVING count(DISTINCT journey_date_line_ref) >= 2)
    SELECT a.operator_ref AS operator_a, a.line_ref AS line_a, b.operator_ref AS operator_b, b.line_ref AS line_b,
           a.cells AS cells_a, b.cells AS cells_b, count(*) AS shared_cells,
           count(*) / (a.cells + b.cells - count(*)) AS similarity
    FROM served a JOIN served b USING (cell) WHERE [a.operator_ref, a.line_ref] < [b.operator_ref, b.line_ref]
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING 6 * count(*) >= a.cells + b.cells"""


def approx_similar_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each journey to an earlier journey with a similar path."""
    return similar_journeys.similar_journeys(Inputs(spark, data_dir).locations)


def resample_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all journeys at whole-minute timestamps using linear interpolation."""
    return tracks.resample_journeys(Inputs(spark, data_dir).locations)


RESAMPLE_JOURNEYS_SQL = f"""WITH {sql.segments()}
    SELECT journey_date_line_ref, sample_time,
           start_lat + (vehicle_lat - start_lat) * {sql.seconds_between("start_time", "sample_time")} / secs AS vehicle_lat,
           start_lon + (vehicle_lon - start_lon) * {sql.seconds_between("start_time", "sample_time")} / secs AS vehicle_lon,
           speed_mph
    FROM (SELECT *, unnest(generate_series(date_trunc('minute', start_time), timestamp,
                 INTERVAL 1 MINUTE)) AS sample_time
          FROM segments WHERE secs <= 300)
    WHERE sample_time >= start_time AND sample_time < timestamp"""


def export_journey_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each journey's path as GeoJSON, and read the export back."""
    return exports.export_journey_tracks(
        Inputs(spark, data_dir).locations, scratch_path(spark, "tracks")
    )


EXPORT_JOURNEY_TRACKS_SQL = f"""WITH {sql.tracks_ctes()}
    SELECT journey_date_line_ref, j.operator_ref, j.line_ref, j.destination_name, j.timestamp AS start_time,
           j.last_time AS end_time,
           j.num_reports, min(t.vehicle_lon) AS min_lon, min(t.vehicle_lat) AS min_lat, max(t.vehicle_lon) AS max_lon,
           max(t.vehicle_lat) AS max_lat, list([t.vehicle_lon, t.vehicle_lat] ORDER BY t.seq) AS coordinates
    FROM journeys j JOIN tracks t USING (journey_date_line_ref) GROUP BY 1, 2, 3, 4, 5, 6, 7"""


def sample_journeys(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Export a reproducible sample stratified by line and return the sampled journeys."""
    return exports.export_journey_sample(
        Inputs(spark, data_dir).locations, scratch_path(spark, "sample"), fraction, seed
    )


def filter_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cleaned report as a plausible position or an impossible GPS jump."""
    return jumps.filter_position_jumps(Inputs(spark, data_dir).locations)


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a 25-metre tolerance and return the retained points."""
    return simplify.simplify_tracks(Inputs(spark, data_dir).locations)
