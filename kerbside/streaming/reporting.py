"""Live reporting job: ingest polls as location reports, then refresh journey summaries and the line-by-hour report.

Directory layout:

    locations/    stored reports, which may predate the job's first run
    quarantine/   failed polls, invalid activities and misnamed files
    live_report/  the job's checkpoint, its summaries and its line-by-hour report
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.functions.keys import LINE_PARTITION_SQL, line_hour_partition_key
from kerbside.functions.times import utc_date
from kerbside.operators.journeys import locations_to_journeys
from kerbside.operators.reports import COUNT_METRICS, REPORT_METRICS, line_hour_report
from kerbside.plans.ingest import ingest_polls
from kerbside.plans.summaries import filter_by_lanes, get_distinct_lanes
from kerbside.scale.scratch import materialise, scratch_scope
from kerbside.schemas import LONG, REAL, SUMMARY, TEXT, TIME, schema_of
from kerbside.sources.landing import deduplicate_poll_files
from kerbside.sources.tables import (
    LOCATIONS,
    QUARANTINE,
    MicroBatch,
    BucketedLayout,
    Table,
    distinct_days,
)
from kerbside.streaming.runner import start_stream

_MEASURES = {name: LONG if name in COUNT_METRICS else REAL for name in REPORT_METRICS}
_REPORT = schema_of(hour=TIME, line_ref=TEXT, direction_ref=TEXT, **_MEASURES)


@dataclass(frozen=True)
class LiveReporting:
    """Streaming job that maintains the summary and report tables. See ``LiveTable`` for ``buckets``.

    Both tables record the location table version they reflect. On startup and after each batch, every lane (line
    and departure hour) with reports written since that version is recomputed, whichever job wrote them. This clears
    a revised journey's stale values from every minimum and maximum, and removes groups with no journeys left.
    """

    folder: str
    buckets: int = 2

    def start(
        self, polls: DataFrame, pause_seconds: float | None = None
    ) -> StreamingQuery:
        """Consume polls, resuming from the checkpoint. If ``pause_seconds`` is ``None``, stop once caught up."""
        spark = polls.sparkSession
        with scratch_scope(spark):
            self._refresh(self.locations(spark))
        return start_stream(
            polls, f"{self.folder}/live_report", self._advance, pause_seconds
        )

    def locations(self, spark: SparkSession) -> Table:
        """Return the location table."""
        return Table(spark, f"{self.folder}/locations", LOCATIONS)

    def summaries(self, spark: SparkSession) -> DataFrame:
        """Read the summaries of all journeys, including those in progress."""
        return self._table(spark, "summaries", SUMMARY).read().select(*SUMMARY.names)

    def report(self, spark: SparkSession) -> DataFrame:
        """Read the line-by-hour report built from the journey summaries."""
        return self._table(spark, "report", _REPORT).read().select(*_REPORT.names)

    def _advance(self, polls: DataFrame, batch: MicroBatch) -> None:
        locations_table = self.locations(polls.sparkSession)
        polls = deduplicate_poll_files(polls) if "path" in polls.columns else polls
        ingest_polls(
            polls,
            locations_table,
            Table(polls.sparkSession, f"{self.folder}/quarantine", QUARANTINE),
            batch,
        )
        self._refresh(locations_table)

    def _refresh(self, locations_table: Table) -> None:
        summaries_table = self._table(locations_table.spark, "summaries", SUMMARY)
        report_table = self._table(locations_table.spark, "report", _REPORT)
        batch = MicroBatch("locations", locations_table.version)
        if report_table.has(batch):
            return
        # Resume from the report's version: it is written last, so it is the older of the two after an interruption.
        affected_lanes = get_distinct_lanes(
            locations_table.written_since(report_table.last_batch(batch.stream))
        )
        reports = filter_by_lanes(
            locations_table.read(distinct_days(affected_lanes, utc_date("hour"))),
            affected_lanes,
        )
        journeys = materialise(locations_to_journeys(reports))
        for table, df in (
            (summaries_table, journeys),
            (report_table, line_hour_report(journeys)),
        ):
            table.upsert(
                df.withColumn("lane", line_hour_partition_key()),
                ["lane"],
                affected_lanes,
                batch,
            )

    def _table(self, spark: SparkSession, name: str, schema: StructType) -> Table:
        layout = BucketedLayout(
            schema_of(schema, lane=LONG),
            "hour",
            key=LINE_PARTITION_SQL,
            buckets=self.buckets,
        )
        return Table(spark, f"{self.folder}/live_report/{name}", layout)
