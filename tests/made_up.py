"""Test data builders. All reports, summaries and payloads, whether valid or corrupted, are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside import schemas

DEPARTURE_TIME = datetime(2024, 2, 22, 8, 15)
EPOCH = datetime(1970, 1, 1)
SCHEMAS = {
    "bus_location": schemas.LOCATION,
    "late_location": schemas.LOCATION,
    "feed_polls": schemas.POLL,
    "journey_summary": schemas.STORED_SUMMARY,
}


def report(
    report_id: int,
    seconds: float = 0,
    lat: float = 52.6,
    lon: float = 1.3,
    departs: datetime = DEPARTURE_TIME,
    **overrides,
) -> dict:
    """Build a location report recorded ``seconds`` after its journey's scheduled departure."""
    return {
        "id": report_id,
        "entry_id": f"E{report_id}",
        "timestamp": departs + timedelta(seconds=seconds),
        "line_ref": "8",
        "direction_ref": "INBOUND",
        "line_name": "8",
        "operator_ref": "OPA",
        "origin_ref": "S1",
        "origin_name": "Park & Ride",
        "destination_ref": "S2",
        "destination_name": "Market",
        "origin_aimed_departure_time": departs,
        "vehicle_lat": lat,
        "vehicle_lon": lon,
        "vehicle_bearing": 0.0,
        "vehicle_journey_ref": "J1",
        "vehicle_ref": "V1",
    } | overrides


def key_of(row: dict) -> str | None:
    """Return a report's journey key, or ``None`` if any key field is null."""
    departure_time = row["origin_aimed_departure_time"]
    formatted_departure = (
        departure_time
        and f"{departure_time:%Y-%m-%dT%H:%M}{(departure_time - EPOCH) // timedelta(seconds=1)}"
    )
    parts = [
        row["operator_ref"],
        formatted_departure,
        row["line_ref"],
        row["vehicle_journey_ref"],
    ]
    return None if None in parts else "_".join(parts)


def summary(summary_id: int, hour: datetime, **overrides) -> dict:
    """Build a stored journey summary whose measures all default to 1."""
    attributes = {
        name: value
        for name, value in report(summary_id).items()
        if name in schemas.STORED_SUMMARY.names
    }
    keys = {
        "vehicle_journey_date_ref": f"{hour:%Y-%m-%d}_{summary_id}",
        "journey_date_line_ref": f"K{summary_id}",
        "hour": hour,
    }
    return (
        attributes | keys | dict.fromkeys(schemas.JOURNEY_MEASURES.names, 1) | overrides
    )


def make_activity_xml(
    row: dict | None = None, extra: str = "", **xml_overrides: str | None
) -> str:
    """Serialize a report to XML. ``xml_overrides`` sets a field's raw content; ``None`` omits the field."""
    field_xml = {
        name: escape(
            ""
            if value is None
            else value.isoformat() if isinstance(value, datetime) else str(value)
        )
        for name, value in (row or report(1)).items()
    } | xml_overrides

    def render_elements(**fields: str) -> str:
        return "".join(
            f"<{tag}>{field_xml[name]}</{tag}>"
            for tag, name in fields.items()
            if field_xml[name] is not None
        )

    return (
        f"<VehicleActivity>{render_elements(RecordedAtTime='timestamp', ItemIdentifier='entry_id')}<MonitoredVehicleJourney>"
        + render_elements(
            LineRef="line_ref",
            DirectionRef="direction_ref",
            PublishedLineName="line_name",
            OperatorRef="operator_ref",
        )
        + render_elements(
            OriginRef="origin_ref",
            OriginName="origin_name",
            DestinationRef="destination_ref",
        )
        + render_elements(
            DestinationName="destination_name",
            OriginAimedDepartureTime="origin_aimed_departure_time",
        )
        + f"<VehicleLocation>{render_elements(Longitude='vehicle_lon', Latitude='vehicle_lat')}</VehicleLocation>"
        + render_elements(
            Bearing="vehicle_bearing",
            VehicleJourneyRef="vehicle_journey_ref",
            VehicleRef="vehicle_ref",
        )
        + f"{extra}</MonitoredVehicleJourney></VehicleActivity>"
    )


def payload(*deliveries: str) -> str:
    """Build a SIRI document, wrapping each argument's activity XML in its own delivery element."""
    body = "".join(
        f"<VehicleMonitoringDelivery>{delivery}</VehicleMonitoringDelivery>"
        for delivery in deliveries
    )
    return f'<Siri xmlns="http://siri.example/siri"><ServiceDelivery>{body}</ServiceDelivery></Siri>'


def make_poll(
    poll_id: int,
    payload_xml: str | None,
    feed: str = "OPA",
    seconds: float | None = None,
) -> dict:
    """Build a poll record. By default, consecutive poll IDs are 30 seconds apart."""
    polled_at = DEPARTURE_TIME + timedelta(
        seconds=30 * poll_id if seconds is None else seconds
    )
    return {
        "poll_id": poll_id,
        "feed": feed,
        "polled_at": polled_at,
        "payload": payload_xml,
    }


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given schema. Naive timestamps are treated as UTC."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.LOCATION
) -> DataFrame:
    """Create a DataFrame from rows, using the location report schema by default."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    """Write rows to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the four input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)
