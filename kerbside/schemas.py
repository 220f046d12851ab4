"""Explicit schemas and key columns.

Schemas are never inferred, since inference would turn the line ``007`` into the number 7.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
REAL = DoubleType()
LONG = LongType()
INT = IntegerType()


def schema_of(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


DEPARTURE = "origin_aimed_departure_time"
JOURNEY = "journey_date_line_ref"
JOURNEY_PARTS = ["operator_ref", DEPARTURE, "line_ref", "vehicle_journey_ref"]
VEHICLE = ["operator_ref", "vehicle_ref"]
ROUTE = ["line_ref", "origin_ref", "destination_ref"]

POLL = schema_of(poll_id=LONG, feed=TEXT, polled_at=TIME, payload=TEXT)

REPORT = schema_of(
    entry_id=TEXT,
    timestamp=TIME,
    line_ref=TEXT,
    direction_ref=TEXT,
    line_name=TEXT,
    operator_ref=TEXT,
    origin_ref=TEXT,
    origin_name=TEXT,
    destination_ref=TEXT,
    destination_name=TEXT,
    origin_aimed_departure_time=TIME,
    vehicle_lat=REAL,
    vehicle_lon=REAL,
    vehicle_bearing=REAL,
    vehicle_journey_ref=TEXT,
    vehicle_ref=TEXT,
)
ROW_ID = schema_of(id=LONG)
LOCATION = schema_of(ROW_ID, REPORT)

# An activity's source poll and its position within that poll.
PROVENANCE = schema_of(poll_id=LONG, pos=INT, feed=TEXT)
REJECT = schema_of(PROVENANCE, polled_at=TIME, reason=TEXT)

JOURNEY_ATTRIBUTES = schema_of(
    line_ref=TEXT,
    direction_ref=TEXT,
    origin_ref=TEXT,
    origin_name=TEXT,
    destination_ref=TEXT,
    destination_name=TEXT,
    vehicle_ref=TEXT,
    vehicle_journey_date_ref=TEXT,
    journey_date_line_ref=TEXT,
    hour=TIME,
)
JOURNEY_MEASURES = schema_of(
    num_points_stationary=LONG,
    num_points=LONG,
    time_intv_med=REAL,
    time_total_hrs=REAL,
    time_intv_mean=REAL,
    time_intv_min=REAL,
    time_intv_max=REAL,
    dist_total_miles=REAL,
    dist_intv_med_miles=REAL,
    dist_intv_mean_miles=REAL,
    speed_min_mph=REAL,
    speed_max_mph=REAL,
    speed_med_mph=REAL,
    speed_mean_mph=REAL,
)
SUMMARY = schema_of(JOURNEY_ATTRIBUTES, JOURNEY_MEASURES)
STORED_SUMMARY = schema_of(ROW_ID, SUMMARY)

# Widths, in characters, of the text columns when reports are stored in a relational database.
COLUMN_WIDTHS = {
    "entry_id": 50,
    "line_ref": 10,
    "direction_ref": 20,
    "line_name": 10,
    "operator_ref": 20,
    "origin_ref": 20,
    "origin_name": 100,
    "destination_ref": 20,
    "destination_name": 100,
    "vehicle_journey_ref": 50,
    "vehicle_ref": 25,
}


def require_schema(actual: StructType, expected: StructType, name: str) -> None:
    """Raise ``ValueError`` unless ``actual`` has exactly the expected columns and types, in any order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise ValueError(
            f"{name} has the wrong schema: missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )
