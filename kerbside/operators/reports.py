"""Line reports over journey summaries, and the daily report document."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    from_json,
    greatest,
    grouping,
    inline,
    least,
    lit,
    overlay,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
)

from kerbside.functions.times import (
    DAY,
    as_utc,
    hour_of_day,
    format_iso_timestamp,
    next_tick_index,
    utc_date,
)
from kerbside.operators.cleaning import filter_by_departure, journey_reports
from kerbside.operators.journeys import summarise_journeys
from kerbside.operators.snapshots import KEEP_NULLS_OPTIONS
from kerbside.scale.frames import alias_columns
from kerbside.scale.scratch import materialise

DETAILED_DAYS, SUMMARY_DAYS = 7, 30
LINE_AND_DIRECTION = ["line_ref", "direction_ref"]

REPORTED_COLUMNS = [
    "num_points_stationary",
    "time_total_hrs",
    "speed_mean_mph",
    "speed_med_mph",
]
REPORT_METRICS = {"num_journeys": "count(*)"} | {
    f"{column}_{function}": f"{function}({column})"
    for column in REPORTED_COLUMNS
    for function in ("min", "max", "avg")
}
COUNT_METRICS = [
    "num_journeys",
    "num_points_stationary_min",
    "num_points_stationary_max",
]
ENTRY_COLUMNS = [
    "section",
    "hour",
    "hour_num",
    *LINE_AND_DIRECTION,
    *REPORT_METRICS,
    "num_days",
    "start",
]

_PARTIAL_AGGREGATES = {"num_journeys": "count(*)"} | {
    f"{column}_{function}": f"{function}({column})"
    for column in REPORTED_COLUMNS
    for function in ("min", "max", "sum", "count")
}


@dataclass(frozen=True)
class ReportPeriod:
    """The run date of a daily report and the lookback, in days, of its two sections."""

    run_date: date
    detailed_days: int = DETAILED_DAYS
    summary_days: int = SUMMARY_DAYS

    @property
    def start(self) -> date:
        """The reference date for the lookback windows: the day before the run date."""
        return self.run_date - timedelta(days=1)


def report_window(summaries: DataFrame, start: date, days: int) -> DataFrame:
    """Filter summaries to ``start - (days - 1) < hour <= start - 1 day``, with both bounds at midnight.

    The window therefore spans ``days - 2`` days, which consumers of the published report expect.
    """
    lower_bound, upper_bound = (
        as_utc(start - timedelta(days=offset)) for offset in (days - 1, 1)
    )
    return filter_by_departure(
        summaries,
        lower_bound + timedelta.resolution,
        upper_bound + timedelta.resolution,
        "hour",
    )


def _aggregate_report(
    summaries: DataFrame, keys: Sequence[Column | str], **extra_metrics: str
) -> DataFrame:
    return summaries.groupBy(*keys).agg(*alias_columns(REPORT_METRICS | extra_metrics))


def line_hour_report(summaries: DataFrame) -> DataFrame:
    """Aggregate stops, running time and speed per departure hour, line and direction. Supports streaming input."""
    return _aggregate_report(summaries, ["hour", *LINE_AND_DIRECTION])


def line_hour_sums(summaries: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates for ``line_hour_report``, with sums and counts instead of means."""
    return summaries.groupBy("hour", *LINE_AND_DIRECTION).agg(
        *alias_columns(_PARTIAL_AGGREGATES)
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Merge the partial aggregates from ``line_hour_sums``, grouping by ``keys``."""
    merge_exprs = {
        name: f"{name[-3:] if name.endswith(('_min', '_max')) else 'sum'}({name})"
        for name in _PARTIAL_AGGREGATES
    }
    return partials.groupBy(*keys).agg(*alias_columns(merge_exprs))


def finalise_aggregates(partials: DataFrame) -> DataFrame:
    """Convert partial aggregates into the final report metrics."""
    means = {
        f"{column}_avg": f"try_divide({column}_sum, {column}_count)"
        for column in REPORTED_COLUMNS
    }
    keys = [name for name in partials.columns if name not in _PARTIAL_AGGREGATES]
    return partials.select(
        *keys, *alias_columns({name: means.get(name, name) for name in REPORT_METRICS})
    )


def line_hour_of_day_report(summaries: DataFrame) -> DataFrame:
    """Aggregate stops, running time and speed per hour of day, line and direction."""
    return _aggregate_report(
        summaries, [hour_of_day("hour").alias("hour_num"), *LINE_AND_DIRECTION]
    )


def hour_of_day_report_history(
    summaries: DataFrame, first_start: date, last_start: date, days: int = SUMMARY_DAYS
) -> DataFrame:
    """Compute the hour-of-day report over a sliding window for every start date in a range.

    Journeys are pre-aggregated by hour before being exploded into the windows that contain them.
    """
    in_any_window = report_window(
        summaries, last_start, days + (last_start - first_start).days
    )
    hourly_partials = line_hour_sums(in_any_window)

    next_midnight = date_from_unix_date(next_tick_index("hour", DAY).cast("int"))
    earliest = greatest(date_add(next_midnight, 1), lit(first_start))
    latest = least(date_add(next_midnight, days - 2), lit(last_start))
    windowed = hourly_partials.withColumn(
        "start_date", explode(sequence(earliest, latest))
    )
    return finalise_aggregates(
        merge_partial_aggregates(
            windowed,
            ["start_date", hour_of_day("hour").alias("hour_num"), *LINE_AND_DIRECTION],
        )
    )


def report_totals(summaries: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute totals per hour and per line over the detailed window, and per hour of day over the summary window."""
    detailed_window = report_window(summaries, period.start, period.detailed_days)
    level = when(grouping("hour") == 0, "hour").otherwise("line").alias("level")
    subtotals = detailed_window.groupingSets(
        [["hour"], ["line_ref"]], "hour", "line_ref"
    ).agg(level, *alias_columns(REPORT_METRICS))
    summary_window = report_window(summaries, period.start, period.summary_days)
    hourly_profile = _aggregate_report(
        summary_window, [hour_of_day("hour").alias("hour_num")]
    ).withColumn("level", lit("hour_of_day"))
    totals = subtotals.unionByName(hourly_profile, allowMissingColumns=True)
    return totals.select("level", "hour", "line_ref", "hour_num", *REPORT_METRICS)


def operator_line_report(locations: DataFrame) -> DataFrame:
    """Compute daily line metrics from raw reports, grouped by operator because operators can share a line code."""
    return _aggregate_report(
        summarise_journeys(journey_reports(locations)),
        ["operator_ref", *LINE_AND_DIRECTION, utc_date("hour").alias("departure_date")],
        total_miles="sum(dist_total_miles)",
        total_hrs="sum(time_total_hrs)",
        overall_mph="sum(dist_total_miles) / sum(time_total_hrs)",
    )


def daily_report_entries(summaries: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the unrounded entries for both sections of the daily report, with timestamps as strings."""
    detailed = line_hour_report(
        report_window(summaries, period.start, period.detailed_days)
    )
    detailed = detailed.withColumns(
        {"section": lit("detailed"), "hour": format_iso_timestamp("hour")}
    )
    summary = line_hour_of_day_report(
        report_window(summaries, period.start, period.summary_days)
    )
    entries = detailed.unionByName(
        summary.withColumn("section", lit("summary")), allowMissingColumns=True
    )
    metadata = {
        "num_days": lit(period.detailed_days),
        "start": lit(period.start.isoformat()),
    }
    return entries.withColumns(metadata).select(*ENTRY_COLUMNS)


def round_report(entries: DataFrame) -> DataFrame:
    """Round floating-point metrics to three decimals by scaling by 1000 and rounding half to even."""
    float_metrics = [name for name in REPORT_METRICS if name not in COUNT_METRICS]
    return entries.withColumns(
        {name: expr(f"rint({name} * 1000) / 1000") for name in float_metrics}
    )


def report_document(entries: DataFrame, period: ReportPeriod) -> DataFrame:
    """Render the JSON document ``{detailed, summary, num_days, start}`` as ordered text lines.

    Each entry is on its own line, so entries can be serialised and sorted in parallel.
    """

    def serialise_entry(time_column: str) -> Column:
        return to_json(
            struct(time_column, *LINE_AND_DIRECTION, *REPORT_METRICS),
            KEEP_NULLS_OPTIONS,
        )

    # The document has five parts: the two arrays (1 and 3), and the JSON envelope before, between and after them.
    is_detailed = col("section") == "detailed"
    body = entries.select(
        when(is_detailed, 1).otherwise(3).alias("part"),
        struct("hour", "hour_num", *LINE_AND_DIRECTION).alias("key"),
        when(is_detailed, serialise_entry("hour"))
        .otherwise(serialise_entry("hour_num"))
        .alias("text"),
    )
    envelope_lines = [
        '{"detailed": [',
        '], "summary": [',
        f'], "num_days": {period.detailed_days}, "start": "{period.start}"}}',
    ]
    envelope = (
        entries.sparkSession.range(0, 1, 1, 1)
        .select(posexplode(lit(envelope_lines)))
        .selectExpr("2 * pos AS part", "col AS text")
    )
    lines = materialise(body.unionByName(envelope, allowMissingColumns=True))
    first_lines = [
        text
        for _, text in lines.groupBy("part")
        .agg(F.min(struct("key", "text"))["text"])
        .collect()
    ]
    comma = when(col("text").isin(first_lines), "").otherwise(",")
    return (
        lines.withColumn("line", concat(comma, "text"))
        .orderBy("part", "key")
        .select("line")
    )


def report_document_entries(lines: DataFrame) -> DataFrame:
    """Parse the lines of a ``report_document`` back into entries."""
    metrics_ddl = ", ".join(
        f"{name} {'BIGINT' if name in COUNT_METRICS else 'DOUBLE'}"
        for name in REPORT_METRICS
    )
    schema = f"hour STRING, hour_num INT, line_ref STRING, direction_ref STRING, {metrics_ddl}"
    trimmed = lines.select(expr("trim(LEADING ',' FROM line) AS line"))
    entries = trimmed.where(col("line").startswith('{"hour')).select(
        inline(array(from_json("line", schema)))
    )
    # Replacing the leading "]," with an opening brace makes the last line a valid JSON object.
    last_line = trimmed.where(col("line").startswith('], "num_days"'))
    metadata = last_line.select(
        from_json(overlay("line", lit(" {"), 1), "num_days INT, start STRING")
    )
    section = when(col("hour").isNull(), "summary").otherwise("detailed")
    with_metadata = entries.withColumns(
        {"section": section, "heading": metadata.scalar()}
    )
    return with_metadata.select("*", "heading.*").select(*ENTRY_COLUMNS)
