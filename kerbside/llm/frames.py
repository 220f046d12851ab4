"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, concat, explode, expr
from pyspark.sql.types import StructType

from kerbside.scale.frames import as_column
from kerbside.scale.scratch import materialise

_CHUNK_BYTES = 1 << 20
# Estimated per-row overhead on top of the text. This also caps a default-sized chunk at 2,048 rows.
_ROW_BYTES = 512
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_and_cast(rows: DataFrame, **dtypes: str) -> DataFrame:
    """Select the named columns and cast them to the given types."""
    return rows.select(
        *[col(name).cast(dtype).alias(name) for name, dtype in dtypes.items()]
    )


def stash_columns(rows: DataFrame, **dtypes: str) -> DataFrame:
    """Like ``select_and_cast``, but also keep every input column under a reserved name. See ``restore_columns``."""
    cast_columns = [col(name).cast(dtype) for name, dtype in dtypes.items()]
    return rows.select("*", *cast_columns).toDF(
        *[f"_carried_{index}" for index in range(len(rows.columns))], *dtypes
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, /, **outputs: Column | str
) -> DataFrame:
    """Restore the columns saved by ``stash_columns``. ``outputs`` replace columns of the same name or are appended."""
    new_columns = {
        name.lower(): as_column(value).alias(name) for name, value in outputs.items()
    }
    columns = []
    for index, name in enumerate(original_df.columns):
        if name.lower() in new_columns:
            columns.append(new_columns.pop(name.lower()))
        elif name.lower() not in outputs:
            columns.append(col(f"_carried_{index}").alias(name))
    return stashed_df.select(*columns, *new_columns.values())


def text_key() -> Column:
    """Return a 128-bit hash of the ``text`` column."""
    return expr("unhex(left(sha2(coalesce(text, ''), 256), 32))")


def row_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and ``text``. Duplicate texts do not skew it."""
    return concat(text_key(), expr("binary(coalesce(string(doc_id), ''))"))


def once(column: Column) -> Column:
    """Wrap ``column`` in a generator so that Spark cannot inline it into a later filter and evaluate it twice."""
    return explode(array(column))


def materialise_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and delete the job's shuffle files immediately instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunk_slices(values: pa.Array, piece_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``piece_bytes`` each, to bound the memory used by vectorised code."""
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // piece_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of ``column``. See ``chunk_slices``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch[column], piece_bytes)
    )


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, piece_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks based on the byte size of its first column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], piece_bytes)
        return pa.concat_arrays(
            [func(*[column[chunk] for column in columns]) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def transform_columns(
    rows: DataFrame,
    func: Callable[..., Sequence[pa.Array]],
    input_cols: Sequence[str],
    output_types: Mapping[str, str],
    piece_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Replace ``input_cols`` with the columns ``func`` computes from them, named and typed by ``output_types``.

    Unlike ``chunked_arrow_udf``, this yields each chunk immediately, which suits outputs much larger than their input.
    """
    added_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    )
    schema = StructType([*rows.drop(*input_cols).schema, *added_fields]).toNullable()

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, input_cols[0], piece_bytes):
            outputs = func(*chunk.select(input_cols).columns)
            yield pa.record_batch(
                [*chunk.drop_columns(input_cols).columns, *outputs], schema.names
            )

    return rows.mapInArrow(apply_in_chunks, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
