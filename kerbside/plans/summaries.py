"""Jobs that populate and update the summary table while keeping its IDs and journey keys unique."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from kerbside.functions.keys import departure_hour, journey_key, line_hour_partition_key
from kerbside.functions.times import HOUR, as_utc, utc_date
from kerbside.operators.cleaning import filter_by_departure, departure_bounds
from kerbside.operators.journeys import locations_to_journeys
from kerbside.plans.ingest import ingest_polls
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import with_global_scans
from kerbside.scale.scans import sum_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE, JOURNEY, STORED_SUMMARY
from kerbside.sources.tables import Table, distinct_days


def merge_summaries(
    updates: DataFrame, summaries: Table, withdrawn: DataFrame | None = None
) -> DataFrame:
    """Delete the ``withdrawn`` keys and upsert ``updates`` by journey key in a single write.

    Existing journeys keep their IDs and new journeys get the next available ones. Only date partitions with
    affected rows are rewritten. Returns ``updates`` with ``id`` and the stored ``previous_id``.
    """
    if summaries.is_empty:
        summaries.append(
            _assign_summary_ids(
                updates.withColumn("previous_id", lit(None).cast("long")),
                summaries.highest_id,
            )
        )
        return summaries.read().withColumn("previous_id", lit(None).cast("long"))

    updates = materialise(updates)
    affected_keys = updates.select(JOURNEY)
    if withdrawn is not None:
        affected_keys = materialise(affected_keys.union(withdrawn.select(JOURNEY)))
    # A stored key can be in any date partition, so scan all keys once. No shuffle is needed if few are affected.
    stored_keys = summaries.read().selectExpr(
        JOURNEY, "id AS previous_id", "departure_date"
    )
    replaced = materialise(stored_keys.join(affected_keys, JOURNEY, "left_semi"))
    matched = updates.join(replaced.drop("departure_date"), JOURNEY, "left")
    updates_with_ids = materialise(_assign_summary_ids(matched, summaries.highest_id))
    affected_days = distinct_days(replaced, "departure_date")
    unchanged = summaries.read(affected_days).join(replaced, JOURNEY, "left_anti")
    summaries.replace(
        unchanged.to(STORED_SUMMARY).union(updates_with_ids.to(STORED_SUMMARY)),
        affected_days,
    )
    return updates_with_ids


def _assign_summary_ids(journeys: DataFrame, max_id: int) -> DataFrame:
    with_offsets = with_global_scans(
        journeys, [JOURNEY], new_before=sum_before("int(previous_id IS NULL)")
    )
    return with_offsets.withColumn(
        "id", coalesce("previous_id", col("new_before") + max_id + 1)
    ).drop("new_before")


def upsert_summaries(locations: DataFrame, summaries: Table) -> DataFrame:
    """Summarise ``locations``, upsert by journey key and return the table with each row's ``action``."""
    merged = merge_summaries(locations_to_journeys(locations), summaries)
    actions = merged.selectExpr(
        JOURNEY, "if(previous_id IS NULL, 'inserted', 'updated') AS action"
    )
    table = summaries.read().join(actions, JOURNEY, "left").fillna({"action": "kept"})
    return table.withColumn("previous_id", when(col("action") != "inserted", col("id")))


def summarise_range(
    locations: DataFrame, summaries: Table, start: date | datetime, end: date | datetime
) -> None:
    """Replace the stored summaries for departures in ``[start, end)``. Both bounds must be whole hours."""
    start, end = as_utc(start), as_utc(end)
    if start > end or any(
        bound.minute or bound.second or bound.microsecond for bound in (start, end)
    ):
        raise ValueError(f"{start} to {end} is not a period of whole hours")
    updates = locations_to_journeys(filter_by_departure(locations, start, end))
    merge_summaries(
        updates,
        summaries,
        withdrawn=filter_by_departure(summaries.read(), start, end, "hour"),
    )


def summarise_previous_day(
    locations: DataFrame, summaries: Table, run_date: date
) -> None:
    """Replace the stored summaries for the day before ``run_date``."""
    summarise_range(locations, summaries, run_date - timedelta(days=1), run_date)


def departure_dates(locations: DataFrame) -> tuple[date, date] | None:
    """Return the first and last departure dates, or ``None`` if no report has a departure."""
    first, last = (
        departure_bounds(locations)
        .select(utc_date("first_departure"), utc_date("last_departure"))
        .first()
    )
    return (first, last) if first else None


def backfill_summaries(
    locations: DataFrame, summaries: Table
) -> tuple[date, date] | None:
    """Summarise the full history except the last, incomplete date and return the ``departure_dates`` range."""
    date_range = departure_dates(locations)
    if date_range:
        summarise_range(locations, summaries, *date_range)
    return date_range


def resume_backfill(locations: DataFrame, summaries: Table) -> DataFrame:
    """Summarise only the completed departure hours that have no stored summary and return each hour's status."""
    stored = summaries.read()
    report_counts = locations.groupBy(departure_hour().alias("hour")).agg(
        count("*").alias("num_reports")
    )
    stored_counts = stored.groupBy("hour").agg(count("*").alias("journeys_before"))
    hours = materialise(
        report_counts.join(stored_counts, "hour", "left").fillna({"journeys_before": 0})
    )
    hours = hours.where(
        utc_date("hour") < hours.select(utc_date(F.max("hour"))).scalar()
    )

    pending = hours.where("journeys_before = 0").select("hour")
    candidate_reports = filter_by_departure_dates(
        locations, distinct_days(pending, utc_date("hour"))
    )
    reports = candidate_reports.join(
        pending, departure_hour() == col("hour"), "left_semi"
    )
    inserted = merge_summaries(
        locations_to_journeys(reports).join(stored, JOURNEY, "left_anti"), summaries
    )

    inserted_counts = inserted.groupBy("hour").agg(count("*").alias("journeys_added"))
    status = """CASE WHEN journeys_before > 0 THEN 'skipped' WHEN journeys_added > 0 THEN 'written'
                     ELSE 'empty' END AS status"""
    outcome = hours.join(inserted_counts, "hour", "left").fillna({"journeys_added": 0})
    return outcome.selectExpr(
        "hour", status, "num_reports", "journeys_before", "journeys_added"
    )


def filter_by_departure_dates(
    locations: DataFrame, days: list[date | None]
) -> DataFrame:
    """Return the reports departing on ``days``, using partition pruning if the source is partitioned."""
    date_col = (
        col("departure_date")
        if "departure_date" in locations.columns
        else utc_date(DEPARTURE)
    )
    # Pass dates as strings: PySpark cannot convert dates such as 0001-01-01, which some feeds send for "unknown".
    return locations.where(
        date_col.isin([lit(day.isoformat()).cast("date") for day in days if day])
    )


def get_distinct_lanes(reports: DataFrame) -> DataFrame:
    """Return the distinct departure ``hour`` and ``line_ref`` pairs with their line-hour partition key, ``lane``."""
    return materialise(
        reports.select(departure_hour().alias("hour"), "line_ref")
        .distinct()
        .withColumn("lane", line_hour_partition_key())
    )


def filter_by_lanes(locations: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return the reports in the given line-hour partitions.

    With ``lanes`` from ``get_distinct_lanes`` on an incoming batch, this covers every report whose cleaning or
    summary the batch can affect.
    """
    # Pushing down the departure range lets file statistics skip the rest of a day that was written incrementally.
    bounds = lanes.select(
        unix_seconds(F.min("hour")), unix_seconds(F.max("hour")) + HOUR
    ).first()
    in_range = col(DEPARTURE).between(
        *[timestamp_seconds(lit(bound or 0)) for bound in bounds]
    )
    candidate_reports = filter_by_departure_dates(
        locations, distinct_days(lanes, utc_date("hour"))
    ).where(in_range)
    return candidate_reports.join(
        lanes.select("lane"),
        line_hour_partition_key(departure_hour()) == col("lane"),
        "left_semi",
    )


def polls_to_journeys(
    polls: DataFrame, locations: Table, quarantine: Table, summaries: Table
) -> None:
    """Ingest ``polls`` and summarise every journey they reference, using both new and stored reports."""
    fetched = ingest_polls(polls, locations, quarantine)
    affected_keys = fetched.select(journey_key().alias(JOURNEY)).distinct()
    updates = locations_to_journeys(
        filter_by_lanes(locations.read(), get_distinct_lanes(fetched))
    ).join(affected_keys, JOURNEY, "left_semi")
    merge_summaries(updates, summaries, withdrawn=affected_keys)


def reconcile_summaries(
    locations: DataFrame, stored: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare the stored summaries with summaries recomputed from ``locations``, per departure date."""
    metrics = struct(
        "num_points", "num_points_stationary", "time_total_hrs", "dist_total_miles"
    )
    existing = stored.select(JOURNEY, "hour", metrics.alias("old"))
    recomputed = locations_to_journeys(locations).select(
        JOURNEY, "hour", metrics.alias("new")
    )
    is_match = f"""old.num_points = new.num_points AND old.num_points_stationary = new.num_points_stationary
        AND abs(old.time_total_hrs - new.time_total_hrs) <= {tolerance}
        AND abs(old.dist_total_miles - new.dist_total_miles) <= {tolerance}"""
    measures = {
        "only_stored": "count_if(new IS NULL)",
        "only_computed": "count_if(old IS NULL)",
        "agreeing": f"count_if({is_match})",
        "differing": f"count(old, new) - count_if({is_match})",
        "status": f"""CASE WHEN count(new) = 0 THEN 'no_reports' WHEN count(old) = 0 THEN 'not_summarised'
                           WHEN count_if({is_match}) = count(*) THEN 'current' ELSE 'outdated' END""",
    }
    compared = existing.join(recomputed, [JOURNEY, "hour"], "full")
    return compared.groupBy(utc_date("hour").alias("departure_date")).agg(
        *alias_columns(measures)
    )
