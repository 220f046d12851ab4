"""Slow, pure-Python reference implementation of poll parsing, using a different XML parser from the Spark jobs."""

import math
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from itertools import groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from kerbside.functions.siri import FIELD_PATHS
from tests.comparing import to_records

NUMERIC_FIELDS = ["vehicle_lat", "vehicle_lon", "vehicle_bearing"]
TIMESTAMP_FIELDS = ["timestamp", "origin_aimed_departure_time"]


@dataclass
class Activity:
    pos: int
    texts: dict
    values: dict
    reason: str | None
    leaves: list[tuple[str, str]]

    @property
    def vehicle(self) -> tuple:
        return self.values["operator_ref"], self.values["vehicle_ref"]

    @property
    def shown(self) -> dict:
        direction = self.values["direction_ref"]
        entry = self.values | {name: self.texts[name] for name in TIMESTAMP_FIELDS}
        entry["direction_ref"] = {"INBOUND": "I", "OUTBOUND": "O"}.get(
            direction, direction
        )
        excluded_fields = ("entry_id", "line_ref", "origin_ref", "destination_ref")
        return {
            name: value for name, value in entry.items() if name not in excluded_fields
        }


@dataclass
class Poll:
    poll_id: int
    feed: str
    polled_at: datetime
    payload: str | None

    def __post_init__(self):
        try:
            elements = [minidom.parseString(self.payload or "").documentElement]
        except ExpatError:
            elements = []
        self.successful = bool(elements)
        for name in ("ServiceDelivery", "VehicleMonitoringDelivery", "VehicleActivity"):
            elements = [
                child
                for element in elements
                for child in _get_child_elements(element)
                if child.localName == name
            ]
        self.activities = [
            _parse_activity(pos, element) for pos, element in enumerate(elements)
        ]
        self.valid = [activity for activity in self.activities if not activity.reason]
        self.document = {
            "timestamp": f"{self.polled_at:%Y-%m-%dT%H:%M:%S}",
            "data": [activity.shown for activity in self.valid],
        }


@cache
def read_polls(data_dir: str) -> list[Poll]:
    """Read and parse the polls in an input directory, in arrival order."""
    return [
        Poll(**row)
        for row in to_records(
            pq.read_table(f"{data_dir}/feed_polls.parquet").sort_by("poll_id")
        )
    ]


def group_by_key(items, key) -> list[tuple[object, list]]:
    """Group items by key, preserving input order within each group."""
    return [
        (value, list(group))
        for value, group in groupby(
            sorted(items, key=lambda item: repr(key(item))), key
        )
    ]


def group_successful_polls_by_feed(polls: list[Poll]) -> list[tuple[str, list[Poll]]]:
    """Group successful polls by feed. Feeds with no successful polls are omitted."""
    return group_by_key(
        [poll for poll in polls if poll.successful], lambda poll: poll.feed
    )


def _get_child_elements(element) -> list:
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def _get_text(element) -> str:
    return "".join(
        node.data for node in element.childNodes if isinstance(node, minidom.Text)
    )


def _extract_leaf_fields(element) -> list[tuple[str, str]]:
    leaves = []
    for child in _get_child_elements(element):
        nested_leaves = [
            (f"{child.localName}/{path}", text)
            for path, text in _extract_leaf_fields(child)
        ]
        leaves += nested_leaves or [(child.localName, _get_text(child))]
    return leaves


def _number(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(
            text if re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text or "") else ""
        )
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_activity(pos: int, element) -> Activity:
    leaves = _extract_leaf_fields(element)
    raw_values = {
        name: dict(reversed(leaves)).get(path) for name, path in FIELD_PATHS.items()
    }
    values = {name: text or None for name, text in raw_values.items()}
    values |= {name: _number(raw_values[name]) for name in NUMERIC_FIELDS} | {
        name: _parse_timestamp(raw_values[name]) for name in TIMESTAMP_FIELDS
    }
    error_flags = {
        "missing_element": None in raw_values.values(),
        "bad_number": any(values[name] is None for name in NUMERIC_FIELDS)
        or abs(values["vehicle_lat"]) > 90,
        "bad_time": any(values[name] is None for name in TIMESTAMP_FIELDS),
    }
    return Activity(
        pos,
        raw_values,
        values,
        next((reason for reason, failed in error_flags.items() if failed), None),
        leaves,
    )
