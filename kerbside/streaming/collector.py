"""Feed collector job: parse each poll once to update the report table, live snapshots and published files.

Output directory layout:

    locations/     stored reports, if storage is enabled
    quarantine/    failed polls, invalid activities and misnamed files
    snapshots/     feed=<code>/snapshot.json, from the feed's latest successful poll
    published/     feed=<code>/<published name>, gzipped, if publishing is enabled
    publications/  one row per publication
    polls/         ids of polls ingested from files, used to deduplicate files that are announced again
    feeds/         one row per feed, with running totals and the source polls of its output files
"""

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from kerbside.operators.feed import (
    IS_VALID,
    filter_by_feeds,
    poll_outcomes,
    select_valid_reports,
)
from kerbside.operators.snapshots import (
    SNAPSHOT_FIELDS,
    snapshot_documents,
    snapshot_entries,
)
from kerbside.plans.ingest import parse_and_quarantine, store_reports
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import sum_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import INT, LONG, TEXT, TIME, schema_of
from kerbside.sources.documents import (
    SNAPSHOT_NAME,
    check_file_name,
    publish_per_feed,
    read_per_feed,
)
from kerbside.sources.files import Storage
from kerbside.sources.landing import deduplicate_poll_files
from kerbside.sources.tables import LOCATIONS, QUARANTINE, MicroBatch, Layout, Table
from kerbside.streaming.runner import start_stream

_COUNTERS = ["polls", "failed_polls", "stored_reports", "rejected_activities"]
_PUBLISHED_POLL = schema_of(poll_id=LONG, positions=ArrayType(INT))
_LAYOUTS = {
    "locations": LOCATIONS,
    "quarantine": QUARANTINE,
    "publications": Layout(
        schema_of(
            feed=TEXT,
            poll_id=LONG,
            polled_at=TIME,
            success_number=LONG,
            num_entries=LONG,
        ),
        "polled_at",
        "poll_date",
    ),
    "polls": Layout(schema_of(poll_id=LONG, batch=TEXT), ranged=["poll_id"]),
    "feeds": Layout(
        schema_of(
            feed=TEXT,
            **dict.fromkeys(_COUNTERS, LONG),
            snapshot=_PUBLISHED_POLL,
            published=_PUBLISHED_POLL,
        )
    ),
}


@dataclass(frozen=True)
class FeedCollector:
    """Streaming job that ingests feed polls and maintains a snapshot of each feed.

    If ``operator_codes`` is empty, all feeds are processed. With ``publish`` enabled, every ``publish_interval``-th
    successful poll of a feed is published. If ``pause_seconds`` is ``None``, the job stops once it has caught up.
    """

    output_path: str
    operator_codes: Sequence[str] = ()
    store: bool = False
    publish: bool = False
    published_name: str = "current_bus_locations.json"
    pause_seconds: float | None = 6
    publish_interval: int = 3

    def start(self, polls: DataFrame) -> StreamingQuery:
        """Start processing a stream of polls, resuming from the output path's checkpoint if one exists."""
        self._check(polls.sparkSession)
        return start_stream(
            filter_by_feeds(polls, self.operator_codes),
            self.output_path,
            self._collect,
            self.pause_seconds,
        )

    def table(self, spark: SparkSession, name: str) -> Table:
        """Return a table by name: ``locations``, ``quarantine``, ``publications``, ``polls`` or ``feeds``."""
        return Table(spark, f"{self.output_path}/{name}", _LAYOUTS[name])

    def status(self, spark: SparkSession) -> DataFrame:
        """Return each feed's running totals, with the poll id and entry count of its snapshot and published file."""
        file_exprs = {}
        for name in ("snapshot", "published"):
            file_exprs |= {
                f"{name}_poll_id": f"{name}.poll_id",
                f"{name}_entries": f"bigint(array_size({name}.positions))",
            }
        return (
            self.table(spark, "feeds")
            .read()
            .select("feed", *_COUNTERS, *alias_columns(file_exprs))
        )

    def publications(self, spark: SparkSession) -> DataFrame:
        """Return the publication log. ``is_current`` flags the poll currently in each feed's published file."""
        publication_log = self.table(spark, "publications").read().drop("poll_date")
        is_current = expr("poll_id = published_poll_id AS is_current")
        return publication_log.join(self.status(spark), "feed").select(
            *publication_log.columns, is_current
        )

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Return the snapshot file entries, each with its source poll id and its position in that poll."""
        entries = snapshot_entries(
            read_per_feed(spark, f"{self.output_path}/snapshots", SNAPSHOT_NAME)
        )
        state = self.table(spark, "feeds").read()
        lineage = state.selectExpr(
            "feed", "snapshot.poll_id", "posexplode(snapshot.positions) AS (entry, pos)"
        )
        joined = entries.join(lineage, ["feed", "entry"])
        return joined.select(
            "feed", "pos", "poll_id", "snapshot_time", *SNAPSHOT_FIELDS
        )

    def _check(self, spark: SparkSession) -> None:
        check_file_name(self.published_name)
        if self.publish_interval < 1:
            raise ValueError(
                f"the publish interval must be at least 1, not {self.publish_interval}"
            )
        try:
            with Storage(spark, self.output_path).temporary_folder(
                f"{self.output_path}/_probe"
            ):
                pass
        except (OSError, Py4JJavaError, IllegalArgumentException) as error:
            raise ValueError(
                f"the output path {self.output_path!r} is not a writable folder"
            ) from error

    def _collect(self, polls: DataFrame, batch: MicroBatch) -> None:
        """Write all outputs for a micro-batch. Feed state is committed last so that retries are deterministic."""
        spark = polls.sparkSession
        feeds_table = self.table(spark, "feeds")
        if feeds_table.has(batch):
            return
        polls = self._first_arrivals(polls, batch) if "path" in polls.columns else polls
        parsed = parse_and_quarantine(polls, self.table(spark, "quarantine"), batch)
        if self.store:
            store_reports(
                select_valid_reports(parsed), self.table(spark, "locations"), batch
            )

        outcomes = materialise(self._outcomes(parsed, feeds_table.read()))
        state = materialise(self._next_state(outcomes, feeds_table.read()))

        def build_documents(state_column: str) -> DataFrame:
            return snapshot_documents(
                parsed.join(
                    state.select(f"{state_column}.poll_id"), "poll_id", "left_semi"
                )
            )

        publish_per_feed(
            build_documents("snapshot"), f"{self.output_path}/snapshots", SNAPSHOT_NAME
        )
        if self.publish:
            # Write only each feed's last due publication in the batch, since it would overwrite any earlier ones.
            publish_per_feed(
                build_documents("published"),
                f"{self.output_path}/published",
                self.published_name,
                gzipped=True,
            )
            self.table(spark, "publications").append(outcomes.where("due"), batch)
        feeds_table.replace(state, batch=batch)

    def _first_arrivals(self, files: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate polls within and across batches, recording the new poll ids against this batch."""
        polls_table = self.table(files.sparkSession, "polls")
        batch_key = lit(f"{batch.stream}/{batch.number}")
        deduplicated = materialise(deduplicate_poll_files(files))
        if polls_table.has(batch):
            return deduplicated.join(
                polls_table.read().where(col("batch") != batch_key),
                "poll_id",
                "left_anti",
            )
        new_polls = polls_table.unseen(deduplicated, "poll_id")
        polls_table.append(
            new_polls.select("poll_id", batch_key.alias("batch")).dropna(), batch
        )
        return new_polls

    def _outcomes(self, parsed: DataFrame, state: DataFrame) -> DataFrame:
        """Return one row per poll, with its per-feed success number and whether it is ``due`` for publication."""
        polls = poll_outcomes(
            parsed, positions=f"sort_array(collect_list(if({IS_VALID}, pos, NULL)))"
        )
        running_counts = (
            SkewAwareGroups.by(polls, ["feed"])
            .scan(["poll_id"], earlier_in_batch=sum_before("int(successful)"))
            .rows
        )
        is_on_interval = col("success_number") % self.publish_interval == 0
        return (
            running_counts.join(
                state.selectExpr("feed", "polls - failed_polls AS earlier"),
                "feed",
                "left",
            )
            .withColumn(
                "success_number", expr("coalesce(earlier, 0) + earlier_in_batch + 1")
            )
            .withColumn("due", lit(self.publish) & col("successful") & is_on_interval)
        )

    def _next_state(self, outcomes: DataFrame, state: DataFrame) -> DataFrame:
        """Merge outcomes into the feed state. Each file uses the highest eligible poll id, whatever the arrival order."""
        changes = outcomes.selectExpr(
            "feed",
            "1 AS polls",
            "int(NOT successful) AS failed_polls",
            f"{'num_entries' if self.store else 0} AS stored_reports",
            "num_rejected AS rejected_activities",
            "if(successful, struct(poll_id, positions), NULL) AS snapshot",
            "if(due, struct(poll_id, positions), NULL) AS published",
        )
        sum_exprs = {name: f"sum({name})" for name in _COUNTERS}
        latest_exprs = {name: f"max({name})" for name in ("snapshot", "published")}
        return (
            state.unionByName(changes)
            .groupBy("feed")
            .agg(*alias_columns(sum_exprs | latest_exprs))
        )
