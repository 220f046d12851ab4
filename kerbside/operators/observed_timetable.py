"""Build a GTFS timetable from observed journeys. Each journey is a trip calling at its origin and destination."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    expr,
    floor,
    format_string,
    lit,
    regexp_replace,
    unix_seconds,
    url_encode,
)

from kerbside.functions.times import HOUR, MINUTE, midnight, utc_date
from kerbside.operators.punctuality import journey_departures
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE, JOURNEY

# GTFS requires a URL for every agency, but the feed has none. The reserved .invalid domain never resolves.
UNKNOWN_AGENCY_URL = "https://agency.invalid/"

# GTFS route_type for a bus route, and exception_type for a date on which a service runs.
_BUS, _SERVICE_ADDED = 3, 1


def observed_calls(locations: DataFrame) -> DataFrame:
    """Return two stop calls for each journey with an observed departure, an origin and a destination.

    The first uses the origin and position of the first cleaned report, with the observed departure time. The second
    uses the last report's destination, position and time. ``stop_time`` counts from midnight on the date it departed.
    """
    destination_struct = (
        "struct(destination_ref, destination_name, vehicle_lat, vehicle_lon, timestamp)"
    )
    last_report = f"max_by({destination_struct}, struct(timestamp, id))"
    origin_columns = ["origin_ref", "origin_name", "vehicle_lat", "vehicle_lon"]
    journeys = journey_departures(
        locations,
        ["operator_ref", "line_ref", DEPARTURE, *origin_columns],
        last=last_report,
    )
    trips = journeys.where(
        "left_at IS NOT NULL AND origin_ref != '' AND last.destination_ref != ''"
    )
    calls = trips.selectExpr(
        f"{JOURNEY} AS trip_id",
        "operator_ref AS agency_id",
        "line_ref AS route_short_name",
        "left_at",
        f"""stack(2, 1, {", ".join(origin_columns)}, left_at,
                     2, last.destination_ref, last.destination_name, last.vehicle_lat, last.vehicle_lon, last.timestamp)
            AS (stop_sequence, stop_id, name, lat, lon, time)""",
    )
    service_date = utc_date("left_at")
    seconds = unix_seconds("time") - unix_seconds(midnight(service_date))
    stop_time = format_string(
        "%02d:%02d:%02d",
        floor(seconds / HOUR),
        floor(seconds / MINUTE) % 60,
        seconds % 60,
    )
    return calls.withColumns(
        {"service_date": service_date, "stop_time": stop_time}
    ).drop("left_at", "time")


def observed_stops(calls: DataFrame) -> DataFrame:
    """Return each stop's median position and most frequent name (ties broken by sort order), or its ID if unnamed."""
    coordinates = calls.select("stop_id", "lat", "lon")
    positions = SkewAwareGroups.by(coordinates, ["stop_id"]).aggregate(
        stop_lat=median("lat"), stop_lon=median("lon")
    )
    name_counts = calls.where("name != ''").groupBy("stop_id", "name").count()
    names = name_counts.groupBy("stop_id").agg(
        expr("min_by(name, struct(-count, name)) AS name")
    )
    stops = positions.join(names, "stop_id", "left")
    return stops.selectExpr(
        "stop_id", "coalesce(name, stop_id) AS stop_name", "stop_lat", "stop_lon"
    )


def observed_timetable(
    locations: DataFrame, agency_url: str = UNKNOWN_AGENCY_URL
) -> dict[str, DataFrame]:
    """Return the GTFS tables by name: an agency per operator, a route per operator and line, and a service per date."""
    # URL-encode the codes so that they cannot contain the colon separator and cause route ID collisions.
    route_id = concat_ws(":", url_encode("agency_id"), url_encode("route_short_name"))
    id_columns = {
        "route_id": route_id,
        "service_id": expr("replace(string(service_date), '-', '')"),
    }
    calls = materialise(observed_calls(locations).withColumns(id_columns))
    trips = calls.where("stop_sequence = 1")

    def select_distinct(*columns: str, **extra_columns: Column | str) -> DataFrame:
        return (
            trips.select(*columns).distinct().select("*", *alias_columns(extra_columns))
        )

    formatted_coordinates = {
        name: _format_plain_decimal(name) for name in ("stop_lat", "stop_lon")
    }
    return {
        "agency": select_distinct(
            "agency_id",
            agency_name="agency_id",
            agency_url=lit(agency_url),
            agency_timezone="'Etc/UTC'",
        ),
        "routes": select_distinct(
            "route_id", "agency_id", "route_short_name", route_type=lit(_BUS)
        ),
        "stops": observed_stops(calls).withColumns(formatted_coordinates),
        "trips": trips,
        "stop_times": calls.selectExpr(
            "*", "stop_time AS arrival_time", "stop_time AS departure_time"
        ),
        "calendar_dates": select_distinct(
            "service_id", date="service_id", exception_type=lit(_SERVICE_ADDED)
        ),
    }


def timetable_calls(timetable: Mapping[str, DataFrame]) -> DataFrame:
    """Join string-typed GTFS tables into one typed row per stop call, with its route, date and stop."""
    trips = (
        timetable["trips"]
        .join(timetable["routes"], "route_id")
        .join(timetable["calendar_dates"], "service_id")
    )
    calls = (
        timetable["stop_times"]
        .join(trips, "trip_id")
        .join(timetable["stops"], "stop_id")
    )
    return calls.selectExpr(
        "trip_id",
        "int(stop_sequence) AS stop_sequence",
        "agency_id",
        "route_short_name",
        "make_date(int(date) DIV 10000, int(date) DIV 100 % 100, int(date) % 100) AS service_date",
        "arrival_time AS stop_time",
        "stop_id",
        "stop_name",
        "double(stop_lat) AS stop_lat",
        "double(stop_lon) AS stop_lon",
    )


def _format_plain_decimal(column: str) -> Column:
    """Format as a plain decimal. Spark would write a longitude near Greenwich as 5.0E-4, which GTFS forbids."""
    return regexp_replace(format_string("%.24f", column), r"(?<=\.\d{1,24})0+$", "")
