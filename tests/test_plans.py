"""Tests for the physical plan properties that queries rely on to scale."""

import re
from datetime import date

import pytest

from kerbside.operators.cleaning import filter_by_departure
from kerbside.queries import feed, geography, journeys, locations, reports, service
from kerbside.scale.grouped import MAX_GROUP_ROWS_SETTING, fits_in_one_task
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, Table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        journeys.locations_to_journeys,
        journeys.stationary_counts,
        locations.clean_locations,
        geography.dwell_episodes,
        reports.summarise_hours,
    ],
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_dir, plan, query
):
    operators = extract_plan_operators(plan(query(spark, sample_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [name for name in operators if "Python" in name or "Arrow" in name]


@pytest.mark.parametrize(
    ("max_group_rows", "has_busy_lanes"), [(10_000, False), (100, True)]
)
def test_input_checked_for_skew_is_scanned_once(
    spark, sample_dir, plan, configure, max_group_rows, has_busy_lanes
):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    assert not fits_in_one_task(Inputs(spark, sample_dir).locations)
    result = journeys.locations_to_journeys(spark, sample_dir)
    assert len(re.findall("Location:.*bus_location", plan(result))) == 1
    assert (len(result.inputFiles()) > 1) == has_busy_lanes


def test_journey_segments_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, plan
):
    plan_text = plan(journeys.journey_segments(spark, sample_dir))
    assert not re.search(r"ReadSchema:.*(entry_id|_name|vehicle_ref)", plan_text)
    assert re.search(r"PushedFilters:.*LessThanOrEqual\(vehicle_lat,90", plan_text)


def test_date_range_filter_prunes_partitions(spark, awkward_dir, tmp_path, plan):
    table = Table(spark, str(tmp_path), LOCATIONS)
    table.append(Inputs(spark, awkward_dir).locations)
    plan_text = plan(
        filter_by_departure(table.read(), date(2024, 2, 23), date(2024, 2, 25))
    )
    assert re.search(r"PartitionFilters:.*>= 2024-02-23.*<= 2024-02-24", plan_text)


@pytest.mark.parametrize(
    "query", [feed.flatten_activities, feed.feed_health, feed.check_column_widths]
)
def test_each_payload_is_parsed_once(spark, sample_dir, plan, query):
    assert (
        extract_plan_operators(plan(query(spark, sample_dir))).count("ArrowEvalPython")
        == 1
    )


def test_slowest_journeys_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan
):
    assert (
        extract_plan_operators(plan(service.slowest_journeys(spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )
