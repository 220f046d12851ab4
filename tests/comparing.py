"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ["bus_location", "late_location", "feed_polls", "journey_summary"]


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in to_records(result)), key=_sort_key)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Also compare column names if ``expected`` has a schema."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.columns == expected.schema.names
        expected = to_sorted_tuples(expected)
    got = to_sorted_tuples(actual)
    wanted = sorted(map(tuple, expected), key=_sort_key)
    for got_row, wanted_row in zip(got, wanted):
        assert _is_close(
            got_row, wanted_row
        ), f"\n{actual.columns}\n   got {got_row}\nwanted {wanted_row}"
    assert len(got) == len(wanted)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
