"""Tests that task count grows with the input while task size stays bounded. All reports are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from kerbside.operators import cleaning
from kerbside.queries import journeys, reports, streams
from kerbside.scale.frames import SPLIT_BYTES_SETTING
from kerbside.scale.grouped import (
    MAX_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    SkewAwareGroups,
)
from tests.made_up import DEPARTURE_TIME, report, write_inputs

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(MAX_GROUP_ROWS_SETTING, TASK_ROWS)
    configure(TASK_ROWS_SETTING, TASK_ROWS)


@pytest.fixture(scope="module")
def many_lanes(tmp_path_factory) -> str:
    rows = [
        report(n, 30 * (n % 2), 52.6 + n % 2 / 100, line_ref=str(n // 2))
        for n in range(780)
    ]
    next_day_report = report(780, departs=DEPARTURE_TIME + timedelta(days=1))
    return write_inputs(
        tmp_path_factory.mktemp("lanes"), bus_location=[*rows, next_day_report]
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        (size for _, size in df.groupBy(spark_partition_id()).count().collect()),
        default=0,
    )


@pytest.mark.parametrize("count", [800, 3200])
def test_small_group_partitions_stay_bounded_alongside_oversized_group(spark, count):
    df = spark.range(count + 1000).selectExpr(
        "id", f"if(id < {count}, id DIV 2, NULL) AS key"
    )
    groups = SkewAwareGroups.dealt(df, ["key"])
    assert [part.count() for part in groups.small + groups.large] == [count, 1000]
    assert get_max_partition_rows(groups.small[0]) < 1.5 * TASK_ROWS


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_journey_summaries,
        journeys.backfill_summaries,
        reports.locations_to_hours,
        journeys.locations_to_journeys,
        journeys.reconcile_summaries,
        reports.run_nightly_summaries,
        journeys.summarise_journeys,
        journeys.upsert_journey_summaries,
        journeys.write_journey_summaries,
        reports.operator_line_report,
    ],
)
def test_reports_are_cleaned_in_tasks_of_bounded_size(
    spark, many_lanes, monkeypatch, query
):
    deduplicate = cleaning._drop_repeats
    partition_sizes = []

    def record_size_and_deduplicate(df: DataFrame) -> DataFrame:
        partition_sizes.append(get_max_partition_rows(df))
        return deduplicate(df)

    monkeypatch.setattr(cleaning, "_drop_repeats", record_size_and_deduplicate)
    query(spark, many_lanes)
    assert 0 < max(partition_sizes) < 1.5 * TASK_ROWS


@pytest.fixture
def hundreds_of_tasks(spark, configure, small_tasks):
    """Configure the session to distribute 800 rows across more than 200 tasks, with the split size unset."""
    configure(TASK_ROWS_SETTING, 3)
    configure(SPLIT_BYTES_SETTING, "1m")
    spark.conf.unset(SPLIT_BYTES_SETTING)


def test_split_size_is_unchanged_with_few_tasks_or_explicit_setting(
    spark, hundreds_of_tasks
):
    SkewAwareGroups.dealt(spark.range(500), ["id"])
    assert spark.conf.get(SPLIT_BYTES_SETTING, None) is None
    spark.conf.set(SPLIT_BYTES_SETTING, "256m")
    SkewAwareGroups.dealt(spark.range(800), ["id"])
    assert spark.conf.get(SPLIT_BYTES_SETTING) == "256m"


@pytest.mark.parametrize(
    "query",
    [
        journeys.backfill_summaries,
        reports.locations_to_hours,
        journeys.locations_to_journeys,
        journeys.reconcile_summaries,
        reports.run_nightly_summaries,
        journeys.summarise_journeys,
        journeys.upsert_journey_summaries,
        journeys.write_journey_summaries,
        reports.operator_line_report,
    ],
)
def test_split_size_is_reduced_for_high_task_count(
    spark, many_lanes, hundreds_of_tasks, query
):
    query(spark, many_lanes)
    assert spark.conf.get(SPLIT_BYTES_SETTING) == str(32 << 20)
