"""Stream from a landing folder, periodically scanning for files that fetchers did not announce."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.scale.scratch import scratch_scope
from kerbside.sources.landing import stream_poll_files, sweep_poll_files

log = logging.getLogger(__name__)


def follow_and_sweep(
    spark: SparkSession,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    feeds: Collection[str] = (),
    least_seconds: float = 6,
    most_seconds: float = 600,
    log_folder: str | None = None,
) -> None:
    """Call ``start_query`` on the poll stream and sweep for unannounced files until the query terminates.

    Sweeps back off exponentially while they find nothing. This keeps up with fetchers that write no log, but rarely
    lists the folder when all of them write one. If ``log_folder`` is set, nothing is written to ``folder``.
    """

    def sweep() -> int:
        with scratch_scope(spark):
            num_files = sweep_poll_files(spark, folder, feeds, log_folder=log_folder)
        log.info("announced %d files in %s", num_files, folder)
        return num_files

    sweep()
    query = start_query(stream_poll_files(spark, folder, feeds, log_folder))
    wait_seconds = least_seconds
    try:
        while not query.awaitTermination(
            wait_seconds := min(max(wait_seconds, 1), most_seconds)
        ):
            wait_seconds = least_seconds if sweep() else 2 * wait_seconds
    finally:
        query.stop()
