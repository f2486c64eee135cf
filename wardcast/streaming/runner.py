"""Run streaming queries that update stored tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.tables import Outputs

# Spark and JVM error names that indicate interruption or cancellation rather than failure.
_CANCELLATION_MARKERS = (
    "InterruptedException",
    "InterruptedIOException",
    "ClosedByInterruptException",
    "SPARK_JOB_CANCELLED",
)


def is_cancellation(spark: SparkSession, error: Exception) -> bool:
    """Return whether ``error`` was caused by stopping the query or cancelling its jobs.

    Call this from a batch handler. ``spark`` must be the session that started the query.
    """
    query = spark.streams.get(
        spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    )
    return (
        query is None
        or not query.isActive
        or any(marker in str(error) for marker in _CANCELLATION_MARKERS)
    )


def run_stream(
    stream_df: DataFrame,
    name: str,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
) -> None:
    """Process all available data and return, or keep polling for new data if ``poll_seconds`` is set.

    The checkpoint is stored in the output directory, alongside the tables the stream updates. After a restart,
    Spark replays the unfinished batch with the same batch ID, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{outputs.folder}/streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
