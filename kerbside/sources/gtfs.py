"""Read, write and validate timetables as General Transit Feed Specification (GTFS) CSV files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    when,
)

from kerbside.scale.frames import alias_columns, union_all
from kerbside.sources.files import Storage

# The GTFS files and columns in use, named as in the specification.
COLUMNS = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_type"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": [
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "departure_time",
    ],
    "calendar_dates": ["service_id", "date", "exception_type"],
}
# The primary key of each file. The same columns in any other file are a foreign key to it.
KEYS = {name: columns[:1] for name, columns in COLUMNS.items()} | {
    "stop_times": ["trip_id", "stop_sequence"]
}

Timetable = Mapping[str, DataFrame]


def write_gtfs(timetable: Timetable, folder: str) -> None:
    """Write each table in parallel, sorted by primary key, and concatenate the parts into a single ``<name>.txt``."""
    for name, columns in COLUMNS.items():
        df = timetable[name]
        storage = Storage(df.sparkSession, folder)
        with storage.temporary_folder(f"{folder}/_staging") as staging:
            lines_df = df.orderBy(*KEYS[name]).select(
                concat_ws(",", *map(_csv_field, columns))
            )
            lines_df.write.mode("append").text(staging, compression="none")
            storage.write_text(f"{staging}/header", ",".join(columns) + "\n")
            storage.concatenate(
                [f"{staging}/header", *storage.parts(staging)], f"{staging}/whole"
            )
            storage.move(f"{staging}/whole", f"{folder}/{name}.txt")


def read_gtfs(spark: SparkSession, folder: str) -> Timetable:
    """Read the tables written by ``write_gtfs``, with all columns as strings."""
    paths = {name: f"{folder}/{name}.txt" for name in COLUMNS}
    # A file is splittable unless a value contains a newline, which shows up as a line with unbalanced quotes.
    unbalanced_quotes_df = spark.read.text(list(paths.values()), lineSep="\n").where(
        """regexp_count(value, '"') % 2 = 1"""
    )
    multiline_files = {
        row[0]
        for row in unbalanced_quotes_df.select("_metadata.file_name")
        .distinct()
        .collect()
    }

    def read_table(name: str) -> DataFrame:
        schema = ", ".join(f"{column} STRING" for column in COLUMNS[name])
        options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "lineSep": "\n",
            "mode": "FAILFAST",
        }
        return spark.read.csv(
            paths[name], schema, multiLine=f"{name}.txt" in multiline_files, **options
        ).fillna("")

    return {name: read_table(name) for name in COLUMNS}


def validate_gtfs(timetable: Timetable) -> None:
    """Raise ``ValueError`` on a duplicate primary key or a foreign key with no matching row."""
    key_occurrences_df = union_all(
        df.select(
            lit(parent_table).alias("owner"),
            array(*key_columns).alias("key"),
            lit(name).alias("file"),
        )
        for parent_table, key_columns in KEYS.items()
        for name, df in timetable.items()
        if set(key_columns) <= set(COLUMNS[name])
    )
    key_counts_df = key_occurrences_df.groupBy("owner", "key").agg(
        *alias_columns({"rows": "count_if(file = owner)", "file": "min(file)"})
    )
    if violation := key_counts_df.where("rows != 1").first():
        reason = (
            "more than once"
            if violation.rows
            else f"nowhere, but {violation.file}.txt refers to it"
        )
        raise ValueError(
            f"{violation.owner}.txt has {', '.join(map(repr, violation.key))} {reason}"
        )


def _csv_field(column: str) -> Column:
    """Format a column as an RFC 4180 field. Also quote leading or trailing spaces, which many readers would trim."""
    text = coalesce(col(column).cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\x00-\x1f]|^ | \z'), quoted).otherwise(text)
