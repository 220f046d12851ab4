"""Test geodesic distances against known values and time arithmetic against Python's datetime."""

from datetime import datetime, timedelta
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.functions import times
from kerbside.functions.geodesy import geodesic_metres
from kerbside.queries.shared_sql import with_distance_metres
from kerbside.schemas import TIME, schema_of
from tests.comparing import assert_same_rows
from tests.made_up import EPOCH, frame

ENDPOINT_COLUMNS = ["lat1", "lon1", "lat2", "lon2"]

# Standard arcs of the WGS-84 ellipsoid, two published near-antipodal geodesics, and Flinders Peak to Buninyong.
KNOWN_DISTANCES_METRES = {
    (0.0, 0.0, 0.0, 1.0): 111319.4908,
    (0.0, 0.0, 0.0, 0.01): 1113.1949,
    (0.0, 0.0, 1.0, 0.0): 110574.3886,
    (0.0, 0.0, 90.0, 0.0): 10001965.7293,
    (-90.0, 0.0, 90.0, 0.0): 20003931.4586,
    (0.0, 0.0, 0.0, 180.0): 20003931.4586,
    (52.6, 1.3, -52.6, -178.7): 20003931.4586,
    (0.0, 0.0, 0.0, 179.0): 19926188.8520,
    (-30.0, 0.0, 29.9, 179.8): 19989832.8276,
    (0.0, 0.0, 0.5, 179.7): 19944127.421,
    (0.0, 179.5, 0.0, -179.5): 111319.4908,
    (-37.95103341667, 144.42486788889, -37.65282113889, 143.92649552778): 54972.271,
}


def compute_spark_distances(spark, segments) -> list:
    df = spark.createDataFrame(
        list(segments), ", ".join(f"{name} DOUBLE" for name in ENDPOINT_COLUMNS)
    )
    return [row[0] for row in df.select(geodesic_metres(*ENDPOINT_COLUMNS)).collect()]


def test_known_distances(spark):
    assert compute_spark_distances(spark, KNOWN_DISTANCES_METRES) == pytest.approx(
        list(KNOWN_DISTANCES_METRES.values()), abs=0.001
    )


def test_distance_handles_identical_and_null_coordinates(spark):
    assert compute_spark_distances(
        spark, [(52.6, 1.3, 52.6, 1.3), (None, 1.3, 52.6, 1.3), (0.0, None, 9.0, 9.0)]
    ) == [0.0, None, None]


def compute_duckdb_distances(segments: list[tuple]) -> list[float]:
    with duckdb.connect() as connection:
        connection.register("lines", pa.table(list(zip(*segments)), ENDPOINT_COLUMNS))
        return [
            row[-1]
            for row in connection.execute(
                with_distance_metres("lines", *ENDPOINT_COLUMNS)
            ).fetchall()
        ]


def test_short_distances_match_iterative_formula(spark):
    rng, segments = Random(0), []
    for _ in range(2000):
        lat = rng.uniform(-89.8, 89.8)
        lon = rng.uniform(-179, 179)
        max_offset = 10 ** rng.uniform(-6, -1)
        segments.append(
            (
                lat,
                lon,
                lat + rng.uniform(-max_offset, max_offset),
                lon + rng.uniform(-max_offset, max_offset),
            )
        )
    assert compute_spark_distances(spark, segments) == pytest.approx(
        compute_duckdb_distances(segments), abs=1e-6
    )


def test_long_distances_match_iterative_formula_including_poles_and_equator(spark):
    latitudes = [-90.0, -52.6, -1e-7, 0.0, 1e-13, 1e-10, 1e-7, 1e-3, 30.0, 52.6, 90.0]
    segments = list(
        product(latitudes, [-20.0], latitudes, [-20.0, -19.9, 0.0, 70.0, 140.0, -179.0])
    )
    assert compute_spark_distances(spark, segments) == pytest.approx(
        compute_duckdb_distances(segments), abs=1e-4
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=20))
@example(
    [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 4, 15),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        EPOCH,
    ]
)
def test_time_arithmetic_is_in_utc(spark, timestamps):
    actual_df = frame(
        spark, [{"t": timestamp} for timestamp in timestamps], schema_of(t=TIME)
    ).select(
        times.format_iso_timestamp("t"),
        times.floor_time("t", times.HOUR),
        times.utc_date("t"),
        times.hour_of_day("t"),
        times.is_weekend("t"),
        times.next_tick_index("t", 300),
    )
    expected = [
        (
            t.isoformat("T", "seconds"),
            datetime(*t.timetuple()[:4]),
            t.date(),
            t.hour,
            t.weekday() > 4,
            -((EPOCH - t) // timedelta(minutes=5)),
        )
        for t in timestamps
    ]
    assert_same_rows(actual_df, expected)
