"""Start streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.scale.scratch import scratch_scope
from kerbside.sources.tables import MicroBatch


def start_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    pause_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, checkpointing to ``<folder>/_checkpoint``.

    ``pause_seconds`` is the trigger interval. If it is ``None``, the query processes all available data and stops.
    On restart Spark replays the unfinished batch; tables that already committed it detect this by its ``MicroBatch``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark):
            process_batch(
                batch_df,
                MicroBatch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/_checkpoint")
    )
    if pause_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(pause_seconds * 1000)} milliseconds"
    ).start()
