"""Feed health monitoring: failures, outages, staleness and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr

from kerbside.functions.siri import extract_activity_leaves, is_well_formed
from kerbside.functions.times import HOUR, floor_time, seconds_between
from kerbside.operators.feed import (
    IS_FAILED_POLL,
    POLL_COLUMNS,
    IS_REJECTED,
    IS_VALID,
    parse_polls,
)
from kerbside.scale.frames import (
    with_small_arrow_batches,
    alias_columns,
    repartition_small_input,
)
from kerbside.scale.grouped import SkewAwareGroups, Quantile, median
from kerbside.scale.scans import lag, sum_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import VEHICLE

_FIRST_ROW_OF_POLL = "coalesce(pos, 0) <= 0"


def feed_health(polls: DataFrame) -> DataFrame:
    """Count failed and empty polls, rejects, vehicles and new reports per feed and hour."""
    counters = {
        "polls": f"count_if({_FIRST_ROW_OF_POLL})",
        "failed_polls": f"count_if({IS_FAILED_POLL})",
        "empty_polls": "count_if(pos IS NULL)",
        "valid_activities": f"count_if({IS_VALID})",
        "rejected_activities": f"count_if({IS_REJECTED})",
    }
    hourly_report_counts = (
        parse_polls(polls)
        .groupBy(
            "feed",
            *VEHICLE,
            "timestamp",
            floor_time("polled_at", HOUR).alias("poll_hour"),
        )
        .agg(
            *alias_columns(counters),
            expr(f"sum(if({_FIRST_ROW_OF_POLL}, payload_bytes, 0)) AS payload_bytes"),
            expr(f"min(if({IS_VALID}, poll_id, NULL)) AS first_poll_id"),
        )
    )
    # Each report now has one row per hour in which it was polled, regardless of the number of duplicates.
    is_new = col("first_poll_id") == F.min("first_poll_id").over(
        Window.partitionBy("feed", *VEHICLE, "timestamp")
    )
    return (
        hourly_report_counts.withColumn("is_new", is_new)
        .groupBy("feed", "poll_hour")
        .agg(
            *alias_columns({name: f"sum({name})" for name in counters}),
            expr(
                "count(DISTINCT operator_ref, if(valid_activities > 0, vehicle_ref, NULL)) AS vehicles"
            ),
            count_if("is_new").alias("new_reports"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def feed_outages(polls: DataFrame, min_seconds: float = 60) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive successful polls of a feed."""
    repartitioned = with_small_arrow_batches(repartition_small_input(polls))
    outcomes = repartitioned.select(
        *POLL_COLUMNS, (~is_well_formed("payload")).alias("failed")
    )
    order_by = ["polled_at", "poll_id"]
    successes = (
        SkewAwareGroups.by(outcomes, ["feed"], costly=True)
        .scan(order_by, failures=sum_before("int(failed)"))
        .where("NOT failed")
        .scan(order_by, before=lag("struct(poll_id, polled_at, failures)"))
    )
    gaps = successes.rows.withColumn(
        "seconds", seconds_between("before.polled_at", "polled_at")
    )
    return gaps.where(col("seconds") > min_seconds).selectExpr(
        "feed",
        "before.poll_id AS before_poll_id",
        "poll_id AS after_poll_id",
        "before.polled_at AS start_time",
        "polled_at AS end_time",
        "seconds",
        "failures - before.failures AS failed_polls",
    )


def report_staleness(polls: DataFrame, stale_seconds: float = 120) -> DataFrame:
    """Summarise the age of position reports at poll time, per feed and line."""
    ages = (
        parse_polls(polls)
        .where(IS_VALID)
        .select(
            "feed", "line_ref", seconds_between("timestamp", "polled_at").alias("age")
        )
    )
    return SkewAwareGroups.by(ages, ["feed", "line_ref"], costly=True).aggregate(
        activities="count(*)",
        median_secs=median("age"),
        p95_secs=Quantile("age", 0.95),
        max_secs="max(age)",
        stale=count_if(col("age") > stale_seconds),
        future="count_if(age < 0)",
    )


def feed_element_census(polls: DataFrame) -> DataFrame:
    """Profile each feed's activity leaf elements, including unknown ones, by frequency and first and last seen time."""
    repartitioned = with_small_arrow_batches(repartition_small_input(polls))
    activities = repartitioned.select(
        "feed", "polled_at", explode(extract_activity_leaves("payload")).alias("leaves")
    )
    # No element has an empty path, so it is safe to use as a sentinel for counting the activities themselves.
    leaves = activities.selectExpr(
        "feed",
        "polled_at",
        "explode(map_concat(leaves, map('', true))) AS (path, has_text)",
    )
    metrics = {
        "activities": "count(*)",
        "filled": "count_if(has_text)",
        "first_seen": "min(polled_at)",
        "last_seen": "max(polled_at)",
    }
    element_stats = materialise(
        leaves.groupBy("feed", "path").agg(*alias_columns(metrics))
    )
    totals = element_stats.where("path = ''").selectExpr(
        "feed", "activities AS feed_activities"
    )
    return (
        element_stats.where("path != ''")
        .join(totals, "feed")
        .selectExpr(
            "feed",
            "path",
            "activities",
            "filled",
            "activities / feed_activities AS share",
            "first_seen",
            "last_seen",
        )
    )
