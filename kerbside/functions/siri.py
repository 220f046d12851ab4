"""Extract raw text from SIRI vehicle-monitoring documents. Casting and validation are left to Spark.

``from_xml`` is unsuitable here: it accepts documents with trailing garbage, matches names
case-insensitively, and cannot list elements that are missing from its schema.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, XMLParser, fromstring, iterparse

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# SIRI element paths: activities relative to the document root, and fields relative to an activity.
ACTIVITY_PATH = "ServiceDelivery/VehicleMonitoringDelivery/VehicleActivity"
FIELD_PATHS = {
    "entry_id": "ItemIdentifier",
    "timestamp": "RecordedAtTime",
    "line_ref": "MonitoredVehicleJourney/LineRef",
    "direction_ref": "MonitoredVehicleJourney/DirectionRef",
    "line_name": "MonitoredVehicleJourney/PublishedLineName",
    "operator_ref": "MonitoredVehicleJourney/OperatorRef",
    "origin_ref": "MonitoredVehicleJourney/OriginRef",
    "origin_name": "MonitoredVehicleJourney/OriginName",
    "destination_ref": "MonitoredVehicleJourney/DestinationRef",
    "destination_name": "MonitoredVehicleJourney/DestinationName",
    "origin_aimed_departure_time": "MonitoredVehicleJourney/OriginAimedDepartureTime",
    "vehicle_lat": "MonitoredVehicleJourney/VehicleLocation/Latitude",
    "vehicle_lon": "MonitoredVehicleJourney/VehicleLocation/Longitude",
    "vehicle_bearing": "MonitoredVehicleJourney/Bearing",
    "vehicle_journey_ref": "MonitoredVehicleJourney/VehicleJourneyRef",
    "vehicle_ref": "MonitoredVehicleJourney/VehicleRef",
}

# Element trees and Python strings use several times the memory of the raw XML, so convert to Arrow in chunks.
_CHUNK_BYTES = 256 << 10
_CHUNK_ACTIVITIES = 256

_ACTIVITY_NAMES = ACTIVITY_PATH.split("/")
_ACTIVITIES_IN_ANY_NAMESPACE = "/".join(f"{{*}}{name}" for name in _ACTIVITY_NAMES)
_FIELDS = [path.rpartition("/") for path in FIELD_PATHS.values()]
_PARENTS = {
    parent: parent.rpartition("/") for parent, _, _ in sorted(_FIELDS) if parent
}


def extract_activity_fields(payload: str) -> Column:
    """Extract each activity's field values in ``FIELD_PATHS`` order: null if missing, ``''`` if empty.

    The whole array is null if the payload is not well-formed XML.
    """
    return arrow_udf(_activity_texts, "ARRAY<ARRAY<STRING>>")(
        col(payload).cast("binary")
    )


def extract_activity_leaves(payload: str) -> Column:
    """Return one map per activity, from each leaf element's path to whether it contains text."""
    return arrow_udf(_parse_activity_leaves, "ARRAY<MAP<STRING, BOOLEAN>>")(
        col(payload).cast("binary")
    )


def is_well_formed(payload: str) -> Column:
    """Check whether the payload is well-formed XML. No tree is built, so this is much cheaper than a full parse."""
    return arrow_udf(_are_well_formed, "BOOLEAN")(col(payload).cast("binary"))


def _are_well_formed(payloads: pa.Array) -> pa.Array:
    def is_parseable(payload: bytes | None) -> bool:
        try:
            fromstring(payload or b"", XMLParser(target=object(), encoding="utf-8"))
        except ParseError:
            return False
        return True

    return pa.array([is_parseable(payload.as_py()) for payload in payloads], pa.bool_())


def _activity_texts(payloads: pa.Array) -> pa.Array:
    return _map_activities(payloads, _texts, pa.list_(pa.list_(pa.string())))


def _parse_activity_leaves(payloads: pa.Array) -> pa.Array:
    return _map_activities(
        payloads, _collect_leaves, pa.list_(pa.map_(pa.string(), pa.bool_()))
    )


def _map_activities(
    payloads: pa.Array, parse_activity: Callable[[Element], object], kind: pa.DataType
) -> pa.Array:
    chunks, buffered_rows, buffered_bytes = [], [], 0
    for payload in payloads:
        document = payload.as_buffer() or b""
        if buffered_bytes + len(document) > _CHUNK_BYTES:
            chunks.append(pa.array(buffered_rows, kind))
            buffered_rows, buffered_bytes = [], 0
        activities = map(parse_activity, _iter_activities(document))
        try:
            if len(document) > _CHUNK_BYTES:
                chunks.append(_to_single_row_array(activities, kind))
            else:
                buffered_rows.append(list(activities))
        except ParseError:
            buffered_rows.append(None)
        buffered_bytes += len(document)
    return pa.concat_arrays([*chunks, pa.array(buffered_rows, kind)])


def _to_single_row_array(activities: Iterator[object], kind: pa.DataType) -> pa.Array:
    """Build a single-row list array from ``activities``, converting them to Arrow in batches."""
    chunks = []
    while batch := list(islice(activities, _CHUNK_ACTIVITIES)):
        chunks.append(pa.array(batch, kind.value_type))
    values = pa.chunked_array(chunks, kind.value_type).combine_chunks()
    return pa.ListArray.from_arrays([0, len(values)], values, kind)


def _iter_activities(document: pa.Buffer | bytes) -> Iterator[Element]:
    """Yield activities in document order. Large documents are streamed, releasing each activity before the next."""
    parser = XMLParser(encoding="utf-8")
    if len(document) <= _CHUNK_BYTES:
        yield from fromstring(document, parser).iterfind(_ACTIVITIES_IN_ANY_NAMESPACE)
        return
    stack = []
    for event, element in iterparse(
        pa.BufferReader(document), ("start", "end"), parser
    ):
        if event == "start":
            stack.append(element)
            continue
        if len(stack) == 1 + len(_ACTIVITY_NAMES):
            if [node.tag.rpartition("}")[2] for node in stack[1:]] == _ACTIVITY_NAMES:
                yield element
            stack[-2].remove(element)
        stack.pop()


def _index_by_local_name(elements: Sequence[Element]) -> dict[str, Element]:
    return {element.tag.rpartition("}")[2]: element for element in elements[::-1]}


def _texts(activity: Element) -> list[str | None]:
    children = {"": _index_by_local_name(activity)}
    for path, (parent, _, name) in _PARENTS.items():
        children[path] = _index_by_local_name(children[parent].get(name, ()))
    fields = [children[parent].get(name) for parent, _, name in _FIELDS]
    return [
        (
            None
            if field is None
            else _get_direct_text(field) if len(field) else field.text or ""
        )
        for field in fields
    ]


def _get_direct_text(field: Element) -> str:
    """Return the field's own text, skipping any unknown child elements."""
    return "".join(filter(None, [field.text, *(child.tail for child in field)]))


def _collect_leaves(activity: Element) -> dict[str, bool]:
    has_text: dict[str, bool] = {}
    stack = [("", activity)]
    while stack:
        prefix, parent = stack.pop()
        for element in parent:
            path = prefix + element.tag.rpartition("}")[2]
            if len(element):
                stack.append((f"{path}/", element))
            else:
                has_text[path] = has_text.get(path, False) or bool(element.text)
    return has_text
