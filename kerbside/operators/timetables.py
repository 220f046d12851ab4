"""Weekly timetable inference and transfer wait times at terminals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lag,
    lit,
    regexp_extract,
    unix_micros,
    weekday,
    when,
)

from kerbside.functions.times import (
    HOUR,
    format_iso_timestamp,
    plus_seconds,
    seconds_between,
    utc_date,
)
from kerbside.operators.punctuality import journey_departures
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.joins import balanced_join
from kerbside.scale.scans import last_non_null_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE, JOURNEY, ROUTE

# Matches "<summary hour> <journey key>" and captures the key's operator (group 3) and departure time (group 4).
_JOURNEY_KEY_PATTERN = r"(?s)^(\S+T)(\d\d) (.*?)_\1(\2:[0-5]\d)"


def infer_timetable(summaries: DataFrame) -> DataFrame:
    """Return, per route and weekday, the departures that run on most recorded dates and on at least two.

    Summaries store the operator and departure minute only in the journey key. Dates with no data for a
    line do not count against its departures.
    """
    hour_and_key = concat(format_iso_timestamp("hour", [HOUR]), lit(" "), JOURNEY)
    trips = summaries.dropna(subset=ROUTE).select(
        regexp_extract(hour_and_key, _JOURNEY_KEY_PATTERN, 3).alias("operator_ref"),
        *ROUTE,
        (weekday(utc_date("hour")) + 1).alias("weekday"),
        regexp_extract(hour_and_key, _JOURNEY_KEY_PATTERN, 4).alias("departure_time"),
        utc_date("hour").alias("day"),
        "time_total_hrs",
    )
    trips = trips.where("departure_time != ''")
    line_keys = ["operator_ref", "line_ref", "weekday"]
    route_keys = ["operator_ref", *ROUTE, "weekday"]
    day_count = "bigint(size(collect_set(day)))"
    slots = SkewAwareGroups.by(trips, [*route_keys, "departure_time"]).aggregate(
        days_run=day_count, hours=median("time_total_hrs")
    )
    recorded_days = trips.groupBy(*line_keys).agg(
        expr(day_count).alias("days_recorded")
    )
    regular_slots = slots.join(recorded_days, line_keys).where(
        "days_run >= 2 AND 2 * days_run > days_recorded"
    )

    minute_of_day = expr(
        "60 * int(left(departure_time, 2)) + int(right(departure_time, 2))"
    )
    # Each window partition has at most 1,440 rows, one per minute of the day.
    headway = minute_of_day - lag(minute_of_day).over(
        Window.partitionBy(*route_keys).orderBy("departure_time")
    )
    measures = [
        "days_run",
        "days_recorded",
        (60 * col("hours")).alias("run_mins"),
        headway.alias("headway_mins"),
    ]
    return regular_slots.select(*route_keys, "departure_time", *measures)


def transfer_waits(
    locations: DataFrame, min_seconds: int = 120, max_seconds: int = 3600
) -> DataFrame:
    """Compute connection counts and transfer wait times per terminal and pair of services.

    Each arrival is matched to the next departure with a union-and-sort as-of join, which avoids a pairwise join.
    """
    arrival = "max_by(struct(destination_ref AS stop_ref, timestamp AS arrived_at), struct(timestamp, id))"
    attributes = ["operator_ref", "line_ref", "origin_ref", DEPARTURE]
    journeys = materialise(journey_departures(locations, attributes, arrival=arrival))
    arrivals = journeys.selectExpr(
        JOURNEY, "operator_ref AS from_operator", "line_ref AS from_line", "arrival.*"
    )
    departure_keys = ["stop_ref", "to_operator", "to_line"]
    departures = journeys.select(
        JOURNEY, "origin_ref", "operator_ref", "line_ref", "left_at"
    )
    departures = departures.toDF(JOURNEY, *departure_keys, "left_at").dropna()

    transfers = balanced_join(
        arrivals.dropna(),
        departures.select(*departure_keys).distinct(),
        ["stop_ref"],
        JOURNEY,
    )
    transfers = transfers.where("from_operator != to_operator OR from_line != to_line")
    event_time = coalesce("left_at", plus_seconds("arrived_at", min_seconds))
    events = transfers.unionByName(departures, allowMissingColumns=True).withColumns(
        {
            "latest_first": -unix_micros(event_time),
            "is_arrival": col("left_at").isNull(),
        }
    )
    matched = SkewAwareGroups.by(events, departure_keys, costly=True).scan(
        ["latest_first", "is_arrival", JOURNEY],
        next_departure=last_non_null_before("left_at"),
    )
    wait_seconds = seconds_between("arrived_at", "next_departure")
    waits = matched.rows.where("is_arrival").withColumn(
        "wait", when(wait_seconds <= max_seconds, wait_seconds)
    )
    transfer_keys = ["stop_ref", "from_operator", "from_line", "to_operator", "to_line"]
    return SkewAwareGroups.by(
        waits.select(*transfer_keys, "wait"), transfer_keys, sized_like=transfers
    ).aggregate(
        num_arrivals="count(*)",
        num_connections="count(wait)",
        median_wait_secs=median("wait"),
        max_wait_secs="max(wait)",
    )
