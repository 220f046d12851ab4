"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from kerbside.scale.frames import observe_metrics
from kerbside.sources.files import Storage

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="kerbside-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch folder."""
    return f"{_scope_folder.get() or get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def materialise(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back.

    Unlike a checkpoint, the written table supports column pruning, gives Spark accurate size statistics,
    and can be read from a different ``target_session``.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and also return the values of ``aggregates``, computed over all rows in the same job."""
    observed, get_metrics = observe_metrics(rows, **aggregates)
    return materialise(observed), get_metrics()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. DataFrames that read it must not be used afterwards."""
    root = get_scratch_folder(spark)
    with Storage(spark, root).temporary_folder(f"{root}/scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)
