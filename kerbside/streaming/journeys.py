"""Live tables of journeys. Each micro-batch recomputes only the affected journeys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from kerbside.functions.keys import (
    LINE_PARTITION_SQL,
    departure_hour,
    line_hour_partition_key,
)
from kerbside.functions.times import hours_between, seconds_between
from kerbside.operators.cleaning import (
    HAS_JOURNEY,
    TIME_ORDER,
    IS_USABLE,
    with_journey_keys,
)
from kerbside.operators.journeys import locations_to_journeys
from kerbside.operators.spells import merge_intervals
from kerbside.plans.summaries import get_distinct_lanes
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scans import lead, group_first
from kerbside.scale.scratch import materialise
from kerbside.schemas import (
    DEPARTURE,
    JOURNEY,
    LOCATION,
    LONG,
    REAL,
    ROUTE,
    SUMMARY,
    TEXT,
    TIME,
    schema_of,
)
from kerbside.sources.tables import MicroBatch, Table
from kerbside.streaming.live_table import LiveTable

_KEYS = [JOURNEY, "hour"]
_JOURNEY_KEY_SCHEMA = schema_of(journey_date_line_ref=TEXT, hour=TIME)
_JOURNEY_ROUTE_SCHEMA = schema_of(_JOURNEY_KEY_SCHEMA, **dict.fromkeys(ROUTE, TEXT))

_LAST_FIX = schema_of(timestamp=TIME, seniority=LONG, lat=REAL, lon=REAL)
_SESSION = schema_of(
    _JOURNEY_KEY_SCHEMA, first_time=TIME, last_time=TIME, last_fix=_LAST_FIX
)
_GAP = schema_of(
    _JOURNEY_KEY_SCHEMA,
    gap_start=TIME,
    gap_end=TIME,
    seconds=REAL,
    last_lat=REAL,
    last_lon=REAL,
)
_SIGHTING = schema_of(_JOURNEY_ROUTE_SCHEMA, timestamp=TIME, id=LONG)
_ALERT = schema_of(
    _JOURNEY_ROUTE_SCHEMA,
    usual_hrs=REAL,
    started_at=TIME,
    alert_at=TIME,
    last_seen=TIME,
)


def _keyed_reports(df: DataFrame) -> DataFrame:
    return with_journey_keys(df.where(f"{IS_USABLE} AND {HAS_JOURNEY}"))


def _read_affected_journeys(table: Table, updates: DataFrame) -> DataFrame:
    return table.read(table.partitions_of(updates)).join(
        updates.select(JOURNEY).distinct(), JOURNEY, "left_semi"
    )


class JourneySummaries(LiveTable):
    """Incrementally maintained journey summaries, always equal to a full recompute over all reports so far.

    All reports are retained because exact medians need them. Deduplication can remove a report from another
    journey in the same lane (line and departure hour), so affected lanes are recomputed in full.
    """

    def result(self, spark: SparkSession) -> Table:
        return self._table(
            spark, "result", schema_of(SUMMARY, lane=LONG), "hour", LINE_PARTITION_SQL
        )

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        batch_df = batch_df.where(IS_USABLE).dropna(subset=[DEPARTURE, "line_ref"])
        reports_table = self._table(
            batch_df.sparkSession, "reports", LOCATION, DEPARTURE, LINE_PARTITION_SQL
        )
        reports_table.append(batch_df, batch)
        affected_lanes = get_distinct_lanes(batch_df)
        candidates = reports_table.read(
            result.partitions_of(affected_lanes)
        ).withColumn("lane", line_hour_partition_key(departure_hour()))
        summaries = locations_to_journeys(
            candidates.join(affected_lanes, "lane", "left_semi")
        )
        result.upsert(
            summaries.withColumn("lane", line_hour_partition_key()),
            ["lane"],
            affected_lanes,
            batch,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).drop("lane")


@dataclass(frozen=True)
class SignalGaps(LiveTable):
    """Reporting gaps longer than ``max_gap_seconds`` within journeys, with the last position before each gap.

    The state holds each journey's continuous reporting sessions; gaps are the intervals between them.
    """

    max_gap_seconds: int = 180

    def result(self, spark: SparkSession) -> Table:
        return self._table(spark, "result", _GAP, "hour", JOURNEY)

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        last_fix = "struct(timestamp, ~id AS seniority, vehicle_lat AS lat, vehicle_lon AS lon)"
        interval_exprs = {
            "first_time": "timestamp",
            "last_time": "timestamp",
            "last_fix": last_fix,
        }
        merged = new_sessions = materialise(
            self._merge(
                _keyed_reports(batch_df).select(*_KEYS, *alias_columns(interval_exprs))
            )
        )
        sessions_table = self._table(
            batch_df.sparkSession, "spells", _SESSION, "hour", JOURNEY
        )
        if not sessions_table.is_empty:
            merged = self._merge(
                _read_affected_journeys(sessions_table, new_sessions)
                .to(_SESSION)
                .unionByName(new_sessions)
            )
        sessions_table.upsert(merged, [JOURNEY], new_sessions, batch)

        sessions = SkewAwareGroups.by(
            _read_affected_journeys(sessions_table, new_sessions), _KEYS
        ).scan(["first_time"], gap_end=lead("first_time"))
        gap_exprs = {
            "gap_start": "last_time",
            "seconds": seconds_between("last_time", "gap_end"),
            "last_lat": "last_fix.lat",
            "last_lon": "last_fix.lon",
        }
        result.upsert(
            sessions.rows.where("gap_end IS NOT NULL").select(
                "*", *alias_columns(gap_exprs)
            ),
            [JOURNEY],
            new_sessions,
            batch,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).drop("hour")

    def _merge(self, sessions: DataFrame) -> DataFrame:
        return merge_intervals(
            sessions, _KEYS, self.max_gap_seconds, last_fix="max(last_fix)"
        )


def median_running_times(summaries: DataFrame) -> DataFrame:
    """Return each route's median running time as ``usual_hrs``, materialised for reuse across batches."""
    valid_journeys = summaries.dropna(subset=ROUTE).where("time_total_hrs > 0")
    return materialise(
        SkewAwareGroups.by(valid_journeys, ROUTE).aggregate(
            usual_hrs=median("time_total_hrs")
        )
    )


@dataclass(frozen=True)
class OverrunAlerts(LiveTable):
    """One alert per journey that has lasted more than ``factor`` times its route's ``usual`` running time.

    Report timestamps are retained because a late report can change a journey's start time and route.
    """

    usual: DataFrame
    factor: float = 1.5

    def result(self, spark: SparkSession) -> Table:
        return self._table(spark, "result", _ALERT, "hour", JOURNEY)

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        grouped = _keyed_reports(batch_df).groupBy("timestamp", *_KEYS)
        deduplicated = grouped.agg(F.min(struct("id", *ROUTE)).alias("first"))
        new_sightings = materialise(deduplicated.select(*_KEYS, "timestamp", "first.*"))
        sightings_table = self._table(
            batch_df.sparkSession, "sightings", _SIGHTING, "hour", JOURNEY
        )
        sightings_table.append(new_sightings, batch)

        journey_start = group_first(
            f"struct(timestamp AS started_at, {', '.join(ROUTE)})"
        )
        reports = (
            SkewAwareGroups.by(
                _read_affected_journeys(sightings_table, new_sightings), _KEYS
            )
            .scan(TIME_ORDER, start=journey_start)
            .rows
        )
        with_baseline = reports.select(*_KEYS, "timestamp", "start.*").join(
            self.usual, ROUTE
        )
        overdue = with_baseline.where(
            hours_between("started_at", "timestamp") > col("usual_hrs") * self.factor
        )
        agg_exprs = {"alert_at": "min(timestamp)", "last_seen": "max(timestamp)"}
        alerts = overdue.groupBy(*_KEYS, *ROUTE, "usual_hrs", "started_at").agg(
            *alias_columns(agg_exprs)
        )
        result.upsert(alerts, [JOURNEY], new_sightings.select(*_KEYS).distinct(), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).drop("hour")
