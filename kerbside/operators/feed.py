"""Parse polled XML payloads into typed, validated position reports with sequential ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline_outer,
    length,
    posexplode_outer,
    struct,
)

from kerbside.functions.parsing import parse_timestamp, parse_number
from kerbside.functions.siri import FIELD_PATHS, extract_activity_fields, is_well_formed
from kerbside.scale.frames import (
    with_small_arrow_batches,
    alias_columns,
    union_all,
    repartition_small_input,
)
from kerbside.scale.grouped import SkewAwareGroups, fits_in_one_task, with_global_scans
from kerbside.scale.scans import position, sum_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import COLUMN_WIDTHS, DEPARTURE, PROVENANCE, REJECT, REPORT

POLL_COLUMNS = ["poll_id", "feed", "polled_at"]
NUMBER_FIELDS = ["vehicle_lat", "vehicle_lon", "vehicle_bearing"]
TIME_FIELDS = ["timestamp", DEPARTURE]

# Predicates that classify the rows returned by ``parse_polls``.
IS_VALID = "(pos IS NOT NULL AND reason IS NULL)"
IS_REJECTED = "(pos >= 0 AND reason IS NOT NULL)"
IS_FAILED_POLL = "(pos <=> -1)"
REJECT_REASONS = ["bad_document", "missing_element", "bad_number", "bad_time"]


def filter_by_feeds(polls: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return the polls from the given feeds, or all polls if ``feeds`` is empty."""
    return polls.where(col("feed").isin(list(feeds))) if feeds else polls


def explode_activities(
    polls: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode polls into one row per activity, with its index ``pos`` in the document and 16 raw string fields.

    A field is null if its element is missing. Every poll is preserved: a malformed poll yields a row
    with ``pos`` -1, and a poll without activities yields a row with a null ``pos``. Each row includes
    its poll's id, feed and time, and the ``passthrough_columns``.
    """
    # Give a failed poll a single null activity to distinguish it from an empty poll after exploding.
    activities = coalesce(
        extract_activity_fields("payload"), expr("array(CAST(NULL AS ARRAY<STRING>))")
    )
    polls_with_size = repartition_small_input(polls).withColumn(
        "payload_bytes", expr("coalesce(octet_length(payload), 0)")
    )
    metadata_columns = [*POLL_COLUMNS, *passthrough_columns, "payload_bytes"]
    exploded = with_small_arrow_batches(polls_with_size).select(
        *metadata_columns, posexplode_outer(activities).alias("pos", "texts")
    )
    return exploded.selectExpr(
        *metadata_columns,
        "if(pos = 0 AND texts IS NULL, -1, pos) AS pos",
        *[f"texts[{index}] AS {name}" for index, name in enumerate(FIELD_PATHS)],
    )


def validate_activities(activities: DataFrame) -> DataFrame:
    """Parse the raw fields into typed columns and add a rejection ``reason``, null if the row is not rejected.

    Empty strings become null. The two raw timestamp strings are preserved as ``<name>_text``.
    """
    text_columns = {
        name: f"if({name} = '', NULL, {name})"
        for name in FIELD_PATHS
        if name not in NUMBER_FIELDS + TIME_FIELDS
    }
    text_columns |= {f"{name}_text": name for name in TIME_FIELDS}
    parsed_columns = {name: parse_number(col(name)) for name in NUMBER_FIELDS}
    parsed_columns |= {name: parse_timestamp(col(name)) for name in TIME_FIELDS}
    typed = activities.select(
        *[name for name in activities.columns if name not in FIELD_PATHS],
        *alias_columns(text_columns | {"incomplete": f"({_any_null(FIELD_PATHS)})"}),
        # The generator blocks predicate pushdown, which would re-evaluate every conversion in a later filter.
        inline_outer(array(struct(*alias_columns(parsed_columns)))),
    )
    reason = f"""CASE WHEN pos IS NULL THEN NULL
                      WHEN {IS_FAILED_POLL} THEN 'bad_document'
                      WHEN incomplete THEN 'missing_element'
                      WHEN {_any_null(NUMBER_FIELDS)} OR abs(vehicle_lat) > 90 THEN 'bad_number'
                      WHEN {_any_null(TIME_FIELDS)} THEN 'bad_time' END"""
    return typed.withColumn("reason", expr(reason)).drop("incomplete")


def _any_null(columns) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def parse_polls(polls: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Explode and validate polls. Downstream functions share the result, so payloads only need parsing once."""
    return validate_activities(explode_activities(polls, passthrough_columns))


def select_valid_reports(parsed: DataFrame) -> DataFrame:
    """Return the valid activities, including duplicates, with their provenance columns."""
    return parsed.where(IS_VALID).select(*PROVENANCE.names, *REPORT.names)


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the failed polls and invalid activities. ``poll_id`` and ``pos`` trace each to its source payload."""
    return parsed.where("reason IS NOT NULL").select(*REJECT.names)


def poll_outcomes(parsed: DataFrame, **metrics: Column | str) -> DataFrame:
    """Return one row per poll with a ``successful`` flag, activity counts and any additional ``metrics``."""
    base_metrics = {
        "successful": f"NOT max({IS_FAILED_POLL})",
        "num_entries": f"count_if({IS_VALID})",
        "num_rejected": f"count_if({IS_REJECTED})",
    }
    return parsed.groupBy(*POLL_COLUMNS).agg(*alias_columns(base_metrics | metrics))


def latest_successful_polls(polls: DataFrame) -> DataFrame:
    """Return the successful poll with the highest id for each feed.

    The newest polls are checked first. The lookback grows eightfold on each iteration, only for feeds
    with no successful poll found yet.
    """
    poll_ids = polls.selectExpr("feed", "poll_id", "~poll_id AS newest_first").where(
        "poll_id IS NOT NULL"
    )
    pending = materialise(
        SkewAwareGroups.by(poll_ids, ["feed"])
        .scan(["newest_first"], age=position())
        .rows
    )
    results, lookback = [polls.limit(0)], 2
    while (
        min_poll_id := pending.where(col("age") <= lookback)
        .agg(F.min("poll_id"))
        .first()[0]
    ) is not None:
        batch_ids = pending.where(col("age") <= lookback)
        # Materialise the batch so Spark cannot push the payload check below the join.
        batch = materialise(
            polls.where(col("poll_id") >= min_poll_id).join(
                batch_ids, "poll_id", "left_semi"
            )
        )
        successes = with_small_arrow_batches(batch).where(is_well_formed("payload"))
        latest = materialise(
            successes.groupBy("feed").agg(F.max("poll_id").alias("poll_id"))
        )
        results.append(batch.join(latest, "poll_id", "left_semi"))
        pending = pending.where(col("age") > lookback).join(latest, "feed", "left_anti")
        lookback = 8 * lookback
    return union_all(results)


def assign_report_ids(reports: DataFrame, highest_id: int) -> DataFrame:
    """Assign consecutive ids starting at ``highest_id + 1``, ordered by ``poll_id`` and then ``pos``.

    If the reports do not fit in one task, only per-poll counts are sorted globally and the reports are read twice.
    """
    if fits_in_one_task(reports):
        return with_global_scans(reports, ["poll_id", "pos"], id=position()).withColumn(
            "id", expr(f"id + {highest_id}L")
        )
    counts = reports.groupBy("poll_id").count()
    offsets = with_global_scans(counts, ["poll_id"], earlier=sum_before("count")).drop(
        "count"
    )
    row_number = F.row_number().over(Window.partitionBy("poll_id").orderBy("pos"))
    return (
        reports.join(offsets, "poll_id")
        .withColumn("id", col("earlier") + row_number + highest_id)
        .drop("earlier")
    )


def find_overlong_values(reports: DataFrame) -> DataFrame:
    """Return one row per value that exceeds its column's character limit in a relational database."""
    stack_args = ", ".join(
        f"'{name}', {name}, {width}" for name, width in COLUMN_WIDTHS.items()
    )
    stacked = reports.selectExpr(
        "*",
        f"stack({len(COLUMN_WIDTHS)}, {stack_args}) AS (column_name, value, max_length)",
    )
    overlong = stacked.withColumn("value_length", length("value")).where(
        "value_length > max_length"
    )
    return overlong.select(
        "poll_id", "pos", "column_name", "feed", "value", "value_length", "max_length"
    )
