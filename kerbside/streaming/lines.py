"""Live tables of per-line aggregates."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.times import floor_time, plus_seconds
from kerbside.operators.reports import (
    LINE_AND_DIRECTION,
    merge_partial_aggregates,
    finalise_aggregates,
    line_hour_sums,
)
from kerbside.scale.frames import join_null_safe, alias_columns
from kerbside.scale.scratch import materialise
from kerbside.schemas import LONG, SUMMARY, TEXT, TIME, VEHICLE, schema_of
from kerbside.sources.tables import SUMMARIES, MicroBatch, Table
from kerbside.streaming.live_table import LiveTable
from kerbside.streaming.runner import start_stream

_PRESENCE = schema_of(
    slot=TIME,
    line_ref=TEXT,
    operator_ref=TEXT,
    vehicle_ref=TEXT,
    reports=LONG,
    latest_report=TIME,
)
_WINDOW = schema_of(
    window_start=TIME,
    line_ref=TEXT,
    window_end=TIME,
    reports=LONG,
    vehicles=LONG,
    latest_report=TIME,
)


@dataclass(frozen=True)
class LineHourReport(LiveTable):
    """The line-by-hour report over a stream of journey summaries, stored as mergeable partial aggregates.

    Each hour has only one row per line and direction, so one bucket is usually enough.
    """

    buckets: int = field(default=1, kw_only=True)

    def start(
        self, source: DataFrame | Table, pause_seconds: float | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of final summaries, or the commits of a summary table.

        Stored summaries can be updated or deleted, so each changed date is recomputed rather than accumulated.
        """
        if not isinstance(source, Table):
            return super().start(source, pause_seconds)

        def recompute_changed_dates(commits: DataFrame, _: MicroBatch) -> None:
            summaries_table = Table(commits.sparkSession, source.path, SUMMARIES)
            result = self.result(commits.sparkSession)
            batch = MicroBatch("summaries", summaries_table.version)
            changed_dates = summaries_table.changed_since(
                result.last_batch(batch.stream)
            )
            partitions = (
                None if changed_dates is None else result.layout.cells_of(changed_dates)
            )
            result.replace(
                line_hour_sums(summaries_table.read(changed_dates)), partitions, batch
            )

        return start_stream(
            source.commits(), self.folder, recompute_changed_dates, pause_seconds
        )

    def result(self, spark: SparkSession) -> Table:
        schema = line_hour_sums(spark.createDataFrame([], SUMMARY)).schema.toNullable()
        return self._table(spark, "result", schema, "hour", "line_ref")

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        partial_aggregates = materialise(line_hour_sums(batch_df))
        partitions = result.partitions_of(partial_aggregates)
        combined = result.read(partitions).drop("cell").union(partial_aggregates)
        result.replace(
            merge_partial_aggregates(combined, ["hour", *LINE_AND_DIRECTION]),
            partitions,
            batch,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return finalise_aggregates(super().read(spark))


@dataclass(frozen=True)
class LineActivity(LiveTable):
    """Report counts and exact distinct vehicle counts per line, in windows of ``slots`` slots sliding by one slot.

    Distinct counts are not additive, so a state table records which vehicles were present in each slot.
    """

    slot_seconds: int = 300
    slots: int = 3

    def result(self, spark: SparkSession) -> Table:
        return self._table(spark, "result", _WINDOW, "window_start", "line_ref")

    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        reports = batch_df.where("timestamp IS NOT NULL").withColumn(
            "slot", floor_time("timestamp", self.slot_seconds)
        )
        slot_agg_exprs = {"reports": "count(*)", "latest_report": "max(timestamp)"}
        new_presence = materialise(
            reports.groupBy("slot", "line_ref", *VEHICLE).agg(
                *alias_columns(slot_agg_exprs)
            )
        )
        presence_table = self._table(
            batch_df.sparkSession, "presence", _PRESENCE, "slot", "line_ref"
        )
        presence_table.append(new_presence, batch)

        keys = ["window_start", "line_ref"]
        window_end = plus_seconds("window_start", self.slots * self.slot_seconds)
        affected_windows = materialise(
            self._in_windows(new_presence).select(*keys).distinct()
        )
        slot_starts = [
            plus_seconds("window_start", offset * self.slot_seconds)
            for offset in range(self.slots)
        ]
        partitions = presence_table.partitions_of(
            affected_windows.withColumn("slot", explode(array(*slot_starts)))
        )
        window_rows = join_null_safe(
            self._in_windows(presence_table.read(partitions)),
            affected_windows,
            keys,
            "left_semi",
        )
        window_agg_exprs = {
            "reports": "sum(reports)",
            "vehicles": "count(DISTINCT operator_ref, vehicle_ref)",
            "latest_report": "max(latest_report)",
        }
        result.upsert(
            window_rows.groupBy(*keys)
            .agg(*alias_columns(window_agg_exprs))
            .withColumn("window_end", window_end),
            keys,
            affected_windows,
            batch,
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window_starts = [
            plus_seconds("slot", -offset * self.slot_seconds)
            for offset in range(self.slots)
        ]
        return df.withColumn("window_start", explode(array(*window_starts)))
