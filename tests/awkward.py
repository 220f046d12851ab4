"""Small synthetic input tables for testing edge cases.

They cover nulls, NaNs and signed zeros, ties, boundary values, codes that differ only in case or
padding, two lines whose journey keys collide, a route across the date line, malformed payloads,
and one skewed journey with about a third of all reports.
"""

from datetime import datetime, timedelta
from random import Random

from kerbside import schemas
from tests.made_up import make_activity_xml, key_of, payload, make_poll, report, summary

# Operator, line, origin, destination, starting position and the degrees moved per step.
_ROUTES = [
    ("ZQXA", "1", "A", "B", (52.6, -0.02), (0.0011, 0.0021)),
    ("ZQXA", "1_2", "A", "C", (52.6, -0.02), (0.0012, 0.0018)),
    ("ZQXA", "007", "B", "A", (52.62, 0.02), (-0.0011, -0.0021)),
    ("OP_B", "7", "C", "D", (-16.5, 179.99), (0.001, 0.002)),
    ("OP_B", "1", "A", "B", (52.6, -0.02), (0.0016, 0.0012)),
    ("é𝒜", "x5", "ａ", "𝒜", (89.9, 10.0), (0.002, 1.5)),
    ("éａ", "X5 ", "E", "E", (0.0, 0.0), (0.0, 0.002)),
]
_REPORT_INTERVALS = [0, 0.5, 15, 30, 30, 30, 30, 30, 60, 60, 180, 180.5, 300, 300.5]
_OUTLIER_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (91.0, 181.0),
    (None, 1.0),
    (float("nan"), 1.0),
    (52.0, float("inf")),
    (52.9, 0.4),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "\n",
    '{"detail": "busy"}',
    "<html><hr></html>",
    payload(make_activity_xml())[:-9],
    payload(make_activity_xml()) + "junk",
]
_INVALID_FIELD_OVERRIDES = [
    {"vehicle_bearing": None},
    {"origin_name": None, "vehicle_lat": "x"},
    {"vehicle_lat": "91"},
    {"vehicle_lon": "-INF", "timestamp": ""},
    {"timestamp": "2024-02-30T08:00:00Z"},
    {"vehicle_ref": ""},
    {"origin_aimed_departure_time": "0001-01-01T00:00:00"},
    {"line_name": "𝒜" * 10},
    {"line_name": " ten chars ", "entry_id": "e" * 51},
    {"destination_name": '<![CDATA["<North>"]]> &amp; back'},
    {
        "extra": "<Occupancy/><Extensions><Till><VehicleRef> </VehicleRef></Till></Extensions>"
    },
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the four input tables, keyed by table name."""
    rng = Random(seed)
    rows = _generate_reports(rng)
    polled_rows = [row for row in rows if rng.random() < 0.1]
    late_rows = [
        row
        for row in rows
        if rng.random() < 0.04 or row["vehicle_journey_ref"] == "late"
    ]
    stored_rows = [
        row
        for row in rows
        if row not in late_rows
        or (row["vehicle_journey_ref"] != "late" and rng.random() < 0.2)
    ]
    conflicting_row = next(row for row in stored_rows if row not in late_rows) | {
        "vehicle_lat": 10.0
    }

    # A late duplicate with a lower id supersedes one of this journey's two reports, which removes its summary.
    stored_rows += [
        report(-1, 0, vehicle_journey_ref="doomed"),
        report(-2, 30, vehicle_journey_ref="doomed"),
    ]
    late_rows += [
        *late_rows[:5],
        conflicting_row,
        report(-3, 0, vehicle_journey_ref="usurper"),
    ]
    return {
        "bus_location": stored_rows,
        "late_location": late_rows,
        "feed_polls": _generate_polls(rng, polled_rows),
        "journey_summary": _generate_summaries(rng, stored_rows),
    }


def _generate_reports(rng: Random) -> list[dict]:
    rows = _generate_journey(rng, _ROUTES[0], datetime(2024, 2, 27, 12), "long", 900)
    for day in range(9):
        for route in rng.sample(_ROUTES, 3) + _ROUTES[:1]:
            hour = datetime(2024, 2, 22, rng.choice([0, 8, 11, 12, 23])) + timedelta(
                days=day
            )
            for journey_ref in rng.sample(["1", "2", "3", "4", "late", ""], 4):
                departure_time = hour + timedelta(
                    seconds=rng.choice([0, 0, 60, 90.25, 3300, 3599])
                )
                rows += _generate_journey(
                    rng,
                    route,
                    departure_time,
                    journey_ref,
                    rng.choice([1, 2, 3, 16, 18, 20, 22]),
                )
    rows += _generate_journey(rng, _ROUTES[0], datetime(2024, 2, 24, 9), "2_3", 6)
    rows += _generate_journey(rng, _ROUTES[1], datetime(2024, 2, 24, 9), "3", 6)
    rows += [report(0, 60, lat, vehicle_journey_ref="instant") for lat in (50.0, 50.1)]

    for row in rng.choices(rows, k=500):
        shifted_departure = row["origin_aimed_departure_time"] + timedelta(hours=1)
        overrides = [
            {"vehicle_journey_ref": "2"},
            {"operator_ref": "OP_B"},
            {"origin_aimed_departure_time": shifted_departure},
        ]
        rows.append(row | rng.choice(overrides + [{}] * 20))
    for row in rng.sample(rows, 300):
        row[rng.choice(schemas.REPORT.names)] = None
    rng.shuffle(rows)
    return [row | {"id": 3 * index} for index, row in enumerate(rows)]


def _generate_journey(
    rng: Random,
    route: tuple,
    departure_time: datetime,
    journey_ref: str,
    num_reports: int,
) -> list[dict]:
    operator, line, origin, destination, (lat, lon), (lat_step, lon_step) = route
    fields = {
        "operator_ref": operator,
        "line_ref": line,
        "origin_ref": origin,
        "destination_ref": destination,
        "destination_name": ' "Tŷ", <North>\\',
        "vehicle_journey_ref": journey_ref,
        "vehicle_ref": rng.choice(["V1", "V2", "v1"]),
        "direction_ref": rng.choice(["INBOUND"] * 4 + ["inbound", "OUTBOUND"]),
    }
    rows = []
    seconds = rng.choice([-120, -90, 0, 270, 600])
    for _ in range(num_reports):
        position = (
            rng.choice(_OUTLIER_COORDINATES)
            if rng.random() < 0.04 and abs(lon) < 170
            else (lat, lon)
        )
        bearing = rng.choice([0.0, 0.0, 90.0, 360.0, -1.0, float("nan")])
        rows.append(
            report(
                0, seconds, *position, departure_time, vehicle_bearing=bearing, **fields
            )
        )
        if rng.random() < 0.03:
            fields[rng.choice(["vehicle_ref", "destination_ref", "direction_ref"])] = (
                rng.choice(["V2", "B"])
            )
        seconds += (
            rng.choice(_REPORT_INTERVALS)
            if rng.random() < 0.98
            else rng.choice([900, 900.5])
        )
        if rng.random() < 0.7:
            speed_factor = rng.uniform(0.8, 1.6)
            lat = lat + lat_step * speed_factor + rng.gauss(0, 0.0002)
            lon = (lon + lon_step * speed_factor + 180) % 360 - 180
    return rows


def _generate_polls(rng: Random, reports: list[dict]) -> list[dict]:
    polls, seconds = [], 0.0
    for index in range(90):
        seconds += rng.choice([0, 20, 60, 60.5, -5, 200])
        rows = [
            row | {"vehicle_bearing": rng.choice([0.0, 45.0])}
            for row in rng.choices(reports, k=rng.randrange(7))
        ]
        activities = [
            make_activity_xml(row, **rng.choice(_INVALID_FIELD_OVERRIDES + [{}] * 25))
            for row in rows + rows[:1]
        ]
        payload_text = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.2
            else payload("".join(activities[:2]), "", "\n".join(activities[2:]))
        )
        polls.append(
            make_poll(
                7 * index,
                payload_text,
                rng.choice(["ZQXA", "ZQXA", "007", "7", "a/b c%"]),
                seconds,
            )
        )
        if rng.random() < 0.2:
            polls.append(polls[-1] | {"poll_id": 7 * index + 1})
    return [
        *polls,
        make_poll(1000, None, "never works"),
        make_poll(1001, payload(make_activity_xml()), "gone"),
        make_poll(1002, payload(), "gone"),
    ]


def _generate_summaries(rng: Random, reports: list[dict]) -> list[dict]:
    rows = []
    for index in range(900):
        _, line, origin, destination, *_ = rng.choice(_ROUTES + _ROUTES[:1] * 3)
        hour = datetime(2024, 1, 4, rng.choice([0, 0, 1, 8, 12, 17])) + timedelta(
            days=rng.randrange(50)
        )
        stop_names = {
            "origin_name": rng.choice(["Quay", "Quay", "QUAY", "Quay "]),
            "destination_name": rng.choice(["ａ", "𝒜"]),
        }
        route = {"line_ref": line, "origin_ref": origin, "destination_ref": destination}
        measures = {
            name: rng.choice([rng.randrange(1, 900) / 64] * 6 + [0.5, 0.0, 4096.0])
            for name in schemas.JOURNEY_MEASURES.names
        }
        counts = {
            "num_points": rng.choice([9, 10, 40]),
            "num_points_stationary": rng.randrange(9),
        }
        row = summary(
            5 * index,
            hour,
            direction_ref=rng.choice(["INBOUND", "inbound"]),
            **stop_names,
            **route,
            **measures | counts,
        )
        if index % 7:
            row[schemas.JOURNEY] = (
                f"OP_A_{hour:%Y-%m-%dT%H}:{('05', '05', '40', '05', '60')[index % 5]}_{index}"
            )
        nullable_columns = [
            name
            for name in row
            if name not in ("id", "hour", "line_ref", schemas.JOURNEY)
        ]
        rows.append(row | {rng.choice(nullable_columns): None})

    # Give some summaries the keys of reported journeys, leaving half of them with a mismatched hour.
    departures_by_key = {
        key_of(row): row["origin_aimed_departure_time"]
        for row in reports
        if key_of(row)
    }
    for index, (key, departure_time) in enumerate(
        rng.sample(sorted(departures_by_key.items()), 24)
    ):
        hour_override = (
            {"hour": departure_time.replace(minute=0, second=0, microsecond=0)}
            if index % 2
            else {}
        )
        rows[index] |= {schemas.JOURNEY: key} | hour_override
    return rows
