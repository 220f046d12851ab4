"""Nightly job that summarises journeys and publishes the daily report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.reports import (
    ReportPeriod,
    daily_report_entries,
    report_document,
    report_document_entries,
    round_report,
)
from kerbside.plans.summaries import backfill_summaries, summarise_previous_day
from kerbside.scale.frames import repartition_small_input
from kerbside.sources.documents import publish_lines
from kerbside.sources.gzip_blocks import read_gzip
from kerbside.sources.tables import Table

REPORT_NAME = "daily_summary.json"


def publish_daily_report(
    summaries: DataFrame, folder: str, period: ReportPeriod
) -> None:
    """Publish the report as gzipped JSON, rounded to three decimals, overwriting the previous report."""
    entries = round_report(daily_report_entries(summaries, period))
    publish_lines(report_document(entries, period), folder, REPORT_NAME)


def read_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of the report published in ``folder``."""
    return report_document_entries(
        repartition_small_input(read_gzip(spark, f"{folder}/{REPORT_NAME}"))
    )


def run_nightly_summaries(
    locations: DataFrame,
    summaries: Table,
    period: ReportPeriod,
    *,
    backfill: bool = False,
    previous_day: bool = False,
    publish_to: str | None = None,
) -> None:
    """Run the enabled steps in order: backfill, summarise the previous day, publish the report."""
    backfill_range = backfill_summaries(locations, summaries) if backfill else None
    yesterday = period.run_date - timedelta(days=1)
    if previous_day and not (
        backfill_range and backfill_range[0] <= yesterday < backfill_range[1]
    ):
        summarise_previous_day(locations, summaries, period.run_date)
    if publish_to:
        publish_daily_report(summaries.read(), publish_to, period)
