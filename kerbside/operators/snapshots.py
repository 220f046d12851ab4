"""Fleet snapshots for a map front end, and change detection between consecutive snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
)

from kerbside.functions.times import format_iso_timestamp
from kerbside.operators.feed import (
    IS_FAILED_POLL,
    NUMBER_FIELDS,
    TIME_FIELDS,
    IS_VALID,
    poll_outcomes,
)
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import lead
from kerbside.scale.scratch import materialise
from kerbside.schemas import REPORT, VEHICLE

# The map does not need report, line or stop identifiers.
SNAPSHOT_FIELDS = [
    name
    for name in REPORT.names
    if name not in ("entry_id", "line_ref", "origin_ref", "destination_ref")
]
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

_ENTRY_SCHEMA = ", ".join(
    f"{name}: {'DOUBLE' if name in NUMBER_FIELDS else 'STRING'}"
    for name in SNAPSHOT_FIELDS
)


def abbreviate_direction(direction: Column) -> Column:
    """Map ``INBOUND`` to ``I`` and ``OUTBOUND`` to ``O`` (case-sensitive), leaving other values unchanged."""
    return (
        when(direction == "INBOUND", "I")
        .when(direction == "OUTBOUND", "O")
        .otherwise(direction)
    )


def _format_snapshot_fields(parsed: DataFrame) -> DataFrame:
    raw_timestamps = {name: col(f"{name}_text") for name in TIME_FIELDS}
    return parsed.withColumns(
        raw_timestamps | {"direction_ref": abbreviate_direction(col("direction_ref"))}
    )


def snapshot_rows(parsed: DataFrame) -> DataFrame:
    """Return valid activities in snapshot format: 12 fields, raw timestamp strings and abbreviated directions."""
    return _format_snapshot_fields(parsed.where(IS_VALID)).select(
        "poll_id", "pos", "feed", *SNAPSHOT_FIELDS
    )


def snapshot_documents(parsed: DataFrame) -> DataFrame:
    """Build one ``{timestamp, data}`` JSON ``document`` per successful poll, with entries in feed order.

    A poll's entries are collected into a single row, which is smaller than the source payload.
    """
    entry = f"struct({', '.join(SNAPSHOT_FIELDS)})"
    entries = f"sort_array(collect_list(if({IS_VALID}, struct(pos, {entry} AS entry), NULL))).entry"
    polls = poll_outcomes(_format_snapshot_fields(parsed), data=entries).where(
        "successful"
    )
    return polls.select(
        "poll_id",
        "feed",
        format_iso_timestamp("polled_at").alias("snapshot_time"),
        "num_entries",
        col("data.vehicle_ref").alias("vehicle_refs"),
        col("data.direction_ref").alias("directions"),
        to_json(
            struct(format_iso_timestamp("polled_at").alias("timestamp"), "data"),
            KEEP_NULLS_OPTIONS,
        ).alias("document"),
    )


def snapshot_entries(documents: DataFrame) -> DataFrame:
    """Parse and explode each feed's ``document`` into one row per entry, with a 0-based ``entry`` index."""
    snapshot = from_json(
        "document", f"timestamp STRING, data ARRAY<STRUCT<{_ENTRY_SCHEMA}>>"
    )
    unpacked = documents.select(
        "feed", inline(array(snapshot)).alias("snapshot_time", "data")
    )
    entries = unpacked.select(
        "feed", "snapshot_time", posexplode("data").alias("entry", "fields")
    )
    return entries.select("feed", "entry", "snapshot_time", "fields.*")


def snapshot_changes(parsed: DataFrame) -> DataFrame:
    """Return the vehicles that appeared, moved or vanished between consecutive successful polls of each feed."""
    is_valid_vehicle = (
        f"{IS_VALID} AND operator_ref IS NOT NULL AND vehicle_ref IS NOT NULL"
    )
    rows = materialise(
        parsed.where(f"NOT {IS_FAILED_POLL}").selectExpr(
            "feed",
            "poll_id",
            "pos",
            *VEHICLE,
            f"if({is_valid_vehicle}, struct(vehicle_lat, vehicle_lon), NULL) AS place",
        )
    )
    polls = rows.where("coalesce(pos, 0) = 0").select("feed", "poll_id")
    next_polls = (
        SkewAwareGroups.by(polls, ["feed"])
        .scan(["poll_id"], next_poll_id=lead("poll_id"))
        .rows
    )

    keys = ["poll_id", *VEHICLE, "feed"]
    current = (
        rows.where("place IS NOT NULL")
        .groupBy(*keys)
        .agg(min_by("place", "pos").alias("new"))
    )
    with_next_poll = current.join(
        next_polls.where("next_poll_id IS NOT NULL"), ["feed", "poll_id"]
    )
    previous = with_next_poll.selectExpr(
        "next_poll_id AS poll_id", *VEHICLE, "feed", "new AS old"
    )
    return (
        current.join(previous, keys, "full")
        .where(
            "NOT (old.vehicle_lat <=> new.vehicle_lat AND old.vehicle_lon <=> new.vehicle_lon)"
        )
        .selectExpr(
            *keys,
            "CASE WHEN old IS NULL THEN 'appeared' WHEN new IS NULL THEN 'vanished' ELSE 'moved' END AS change",
            "old.vehicle_lat AS old_lat",
            "old.vehicle_lon AS old_lon",
            "new.vehicle_lat AS new_lat",
            "new.vehicle_lon AS new_lon",
        )
    )
