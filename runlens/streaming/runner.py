"""Read the query log as a stream and pass its micro-batches to a job.

A watermark would drop runs that are logged days late, and streaming state is unbounded without
one. Jobs therefore keep their state in tables, and each batch reads only the partitions its runs
belong to. Spark may replay a batch after a failure, so every job is idempotent.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens import schemas


class StreamJob(Protocol):
    """Incrementally updates tables from micro-batches of log rows."""

    def apply(self, batch: DataFrame) -> None:
        """Process a micro-batch. Row order and duplicates must not affect the resulting tables."""

    def result(self) -> DataFrame:
        """Return the job's currently stored output."""


def read_log_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in `landing_dir` using the query log schema."""
    reader = spark.readStream.schema(schemas.QUERY_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_stream(
    stream: DataFrame,
    job: StreamJob,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `job` to each micro-batch, resuming from `checkpoint`.

    With a `trigger_interval`, such as "1 hour", the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: job.apply(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
