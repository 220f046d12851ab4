"""Exports for downstream consumers. Each export overwrites the previous one in its output folder."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.operators.cleaning import (
    filter_by_departure,
    journey_tracks,
    filter_by_operators,
)
from kerbside.operators.feed import latest_successful_polls, parse_polls
from kerbside.operators.observed_timetable import (
    UNKNOWN_AGENCY_URL,
    observed_timetable,
    timetable_calls,
)
from kerbside.operators.sampling import sample_journeys_by_line
from kerbside.operators.snapshots import snapshot_documents
from kerbside.operators.tracks import track_features
from kerbside.scale.scratch import materialise
from kerbside.schemas import JOURNEY, LOCATION
from kerbside.sources.documents import SNAPSHOT_NAME, publish_per_feed, read_per_feed
from kerbside.sources.files import replacing_folder
from kerbside.sources.gtfs import validate_gtfs, read_gtfs, write_gtfs

_GEOJSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def extract_operator_locations(
    locations: DataFrame,
    folder: str,
    operators: Sequence[str],
    start: date | datetime,
    end: date | datetime,
) -> DataFrame:
    """Write the given operators' raw reports for a departure time range as Parquet and return the written rows."""
    extract = filter_by_operators(
        filter_by_departure(locations, start, end), operators
    ).select(*LOCATION.names)
    with replacing_folder(locations.sparkSession, folder) as path:
        extract.write.parquet(path)
    return locations.sparkSession.read.schema(LOCATION).parquet(folder)


def export_journey_tracks(locations: DataFrame, folder: str) -> DataFrame:
    """Write one GeoJSON LineString feature per journey as JSON Lines and return the written features, flattened."""
    features = track_features(locations)
    with replacing_folder(locations.sparkSession, folder) as path:
        features.write.options(**_GEOJSON_OPTIONS).json(path)
    written = (
        locations.sparkSession.read.schema(features.schema)
        .options(**_GEOJSON_OPTIONS)
        .json(folder)
    )
    return written.select("properties.*", "geometry.coordinates")


def export_observed_timetable(
    locations: DataFrame, folder: str, agency_url: str = UNKNOWN_AGENCY_URL
) -> DataFrame:
    """Write the observed service as a GTFS timetable and return the written stop times.

    The new files are read back and replace the previous export only if they pass ID uniqueness and
    referential integrity checks.
    """
    spark = locations.sparkSession
    with replacing_folder(spark, folder) as path:
        write_gtfs(observed_timetable(locations, agency_url), path)
        validate_gtfs(read_gtfs(spark, path))
    return timetable_calls(read_gtfs(spark, folder))


def export_journey_sample(
    locations: DataFrame, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Write all cleaned reports for a reproducible ``fraction`` of each line's journeys and return those journeys."""
    sampled_journeys = materialise(sample_journeys_by_line(locations, fraction, seed))
    reports = journey_tracks(locations).rows.join(
        sampled_journeys.select(JOURNEY, "weight"), JOURNEY
    )
    with replacing_folder(locations.sparkSession, folder) as path:
        reports.select(*LOCATION.names, JOURNEY, "seq", "weight").write.parquet(path)
    return sampled_journeys


def write_latest_snapshots(polls: DataFrame, folder: str) -> DataFrame:
    """Write one snapshot per feed from its latest successful poll and return the written documents."""
    documents = snapshot_documents(parse_polls(latest_successful_polls(polls)))
    publish_per_feed(documents, folder, SNAPSHOT_NAME)
    return read_per_feed(polls.sparkSession, folder, SNAPSHOT_NAME)


def archive_snapshots(polls: DataFrame, folder: str) -> DataFrame:
    """Write the snapshots of all successful polls as gzipped JSON Lines, partitioned by feed, and return them."""
    documents = materialise(snapshot_documents(parse_polls(polls)))
    sorted_documents = documents.hint("rebalance", col("feed")).sortWithinPartitions(
        "feed", "poll_id"
    )
    with replacing_folder(polls.sparkSession, folder) as path:
        sorted_documents.select("feed", "document").write.partitionBy("feed").text(
            path, compression="gzip"
        )
    return documents
