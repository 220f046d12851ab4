"""Live tables of positions and vehicles."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import ArrayType, StructType

from kerbside.functions.keys import departure_hour
from kerbside.functions.times import HOUR, floor_time, plus_seconds
from kerbside.operators.cleaning import DEDUP_KEY, IS_USABLE
from kerbside.operators.spells import merge_intervals
from kerbside.scale.frames import join_null_safe, alias_columns, union_all
from kerbside.scale.scratch import materialise
from kerbside.schemas import INT, LOCATION, LONG, TEXT, TIME, VEHICLE, schema_of
from kerbside.sources.tables import MicroBatch, Table
from kerbside.streaming.live_table import LiveTable

_FIX = StructType([column for column in LOCATION if column.name in DEDUP_KEY])
_SESSION_KEY = schema_of(operator_ref=TEXT, vehicle_ref=TEXT, first_time=TIME)
_SESSION = schema_of(_SESSION_KEY, last_time=TIME, reports=LONG, lines=ArrayType(TEXT))
_VEHICLE_KEY = ", ".join(VEHICLE)


def union_deliveries(*streams: DataFrame) -> DataFrame:
    """Union report streams, adding a ``precedence`` tie-breaker that ranks the first stream highest."""
    return union_all(
        df.withColumn("precedence", lit(-index)) for index, df in enumerate(streams)
    )


class DeduplicatedReports(LiveTable):
    """Position reports deduplicated across batches, however late the duplicates arrive."""

    def result(self, spark: SparkSession) -> Table:
        return self._table(
            spark,
            "result",
            schema_of(schema_of(hour=TIME), _FIX, id=LONG),
            "hour",
            "line_ref",
        )

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        positions = (
            batch_df.withColumn("hour", departure_hour())
            .groupBy(*DEDUP_KEY)
            .agg(F.min("id").alias("id"))
        )
        if not result.is_empty:
            positions = materialise(positions)
            existing = result.read(result.partitions_of(positions))
            # Semi-join first to avoid shuffling the stored partitions when the batch is small enough to broadcast.
            duplicates = join_null_safe(existing, positions, DEDUP_KEY, "left_semi")
            positions = join_null_safe(positions, duplicates, DEDUP_KEY, "left_anti")
        result.append(positions, batch)


@dataclass(frozen=True)
class LastKnownPositions(LiveTable):
    """The latest usable report for each vehicle. Uses more buckets because it is not partitioned by hour."""

    buckets: int = field(default=64, kw_only=True)

    def result(self, spark: SparkSession) -> Table:
        return self._table(
            spark,
            "result",
            schema_of(LOCATION, precedence=INT, first_seen=TIME),
            None,
            _VEHICLE_KEY,
        )

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        usable_reports = (
            batch_df.where(IS_USABLE)
            .dropna(subset=VEHICLE)
            .withColumn("first_seen", col("timestamp"))
        )
        updates = materialise(self._latest(usable_reports.to(result.layout.schema)))
        partitions = result.partitions_of(updates)
        result.replace(
            self._latest(result.read(partitions).drop("cell").union(updates)),
            partitions,
            batch,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).drop("precedence")

    def _latest(self, reports: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*LOCATION.names, "precedence"),
            struct("timestamp", "id", "precedence"),
        )
        per_vehicle = reports.groupBy(*VEHICLE).agg(
            latest.alias("latest"), F.min("first_seen").alias("first_seen")
        )
        return per_vehicle.select("latest.*", "first_seen")


@dataclass(frozen=True)
class VehicleSessions(LiveTable):
    """Activity sessions per vehicle, split at reporting gaps longer than ``max_gap_seconds``.

    Sessions also serve as state, so a late report can extend or merge them without raw reports being retained.
    They are partitioned by start time, and an index table maps every hour that a session spans to its key.
    """

    max_gap_seconds: int = 900

    def result(self, spark: SparkSession) -> Table:
        return self._table(spark, "result", _SESSION, "first_time", _VEHICLE_KEY)

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        spans_table = self._table(
            batch_df.sparkSession,
            "spans",
            schema_of(_SESSION_KEY, hour=TIME),
            "hour",
            _VEHICLE_KEY,
        )
        merged = new_sessions = materialise(
            self._merge(self._by_line_and_slot(batch_df))
        )
        affected_sessions = new_sessions.limit(0)
        if not result.is_empty:
            lookup_hours = self._hours(new_sessions, self.max_gap_seconds)
            session_keys = spans_table.read(
                spans_table.partitions_of(lookup_hours)
            ).join(lookup_hours, [*VEHICLE, "hour"], "left_semi")
            existing = result.read(result.partitions_of(session_keys)).drop("cell")
            affected_sessions = materialise(
                existing.join(session_keys, _SESSION_KEY.names, "left_semi")
            )
            merged = materialise(
                self._merge(affected_sessions.unionByName(new_sessions))
            )
        # The index is append-only. Stale entries for sessions that were merged into others match nothing.
        spans_table.append(
            self._hours(merged).subtract(self._hours(affected_sessions)), batch
        )
        result.upsert(merged, _SESSION_KEY.names, affected_sessions, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        columns = {
            "session_start": "first_time",
            "session_end": "last_time",
            "reports": "reports",
            "num_lines": "bigint(size(lines))",
        }
        return super().read(spark).select(*VEHICLE, *alias_columns(columns))

    def _hours(self, sessions: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Explode each session into one row per ``hour`` it overlaps, after padding both ends by the margin."""
        first_hour = unix_seconds(
            floor_time(plus_seconds("first_time", -margin_seconds), HOUR)
        )
        hours = sequence(
            first_hour, unix_seconds("last_time") + margin_seconds, lit(HOUR)
        )
        exploded = sessions.select(*_SESSION_KEY.names, explode(hours).alias("hour"))
        return exploded.withColumn("hour", timestamp_seconds("hour"))

    def _by_line_and_slot(self, batch_df: DataFrame) -> DataFrame:
        reports = batch_df.dropna(subset=[*VEHICLE, "timestamp"])
        grouped = reports.groupBy(
            *VEHICLE, "line_ref", floor_time("timestamp", self.max_gap_seconds)
        )
        agg_exprs = {
            "first_time": "min(timestamp)",
            "last_time": "max(timestamp)",
            "reports": "count(*)",
        }
        return grouped.agg(*alias_columns(agg_exprs)).withColumn(
            "lines", array_compact(array("line_ref"))
        )

    def _merge(self, sessions: DataFrame) -> DataFrame:
        lines_expr = "array_distinct(flatten(collect_set(lines)))"
        return merge_intervals(
            sessions,
            VEHICLE,
            self.max_gap_seconds,
            reports="sum(reports)",
            lines=lines_expr,
        )
