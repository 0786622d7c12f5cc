"""Backfill a streaming job from a stored query log."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from runlens.functions.times import timestamp_literal
from runlens.sources.files import list_names
from runlens.streaming.runner import StreamJob, start_stream, read_log_stream

_SMALL_FILE_ROWS = 10_000


def replay_log(
    history: DataFrame,
    job: StreamJob,
    base_dir: str,
    batches_per_session: tuple[int, ...] = (2, 1),
) -> None:
    """Write `history` under `base_dir` and stream it in micro-batches of roughly equal size.

    Each session writes the next `logged_at` range to the landing directory, processes it and stops.
    The next session resumes from the checkpoint, as can a later live stream on the same directory.
    """
    spark = history.sparkSession
    landing_dir = f"{base_dir}/landing"
    total_batches = sum(batches_per_session)
    quantiles = [
        cumulative / total_batches for cumulative in accumulate(batches_per_session)
    ]
    row_count, cutoffs = history.agg(
        count("*"), percentile_approx("logged_at", quantiles, 100)
    ).first()
    if not row_count:
        return
    # Target one file per core in each batch, unless that would produce very small files.
    batch_size = ceil(row_count / total_batches)
    batch_files = min(
        spark.sparkContext.defaultParallelism, ceil(batch_size / _SMALL_FILE_ROWS)
    )
    for chunk, num_batches in zip(
        _split_by_cutoffs(history, cutoffs[:-1]), batches_per_session, strict=True
    ):
        existing_files = len(list_names(spark, landing_dir))
        writer = chunk.write.option("maxRecordsPerFile", ceil(batch_size / batch_files))
        writer.mode("append").parquet(landing_dir, compression="zstd")
        new_files = len(list_names(spark, landing_dir)) - existing_files
        stream = read_log_stream(
            spark, landing_dir, files_per_batch=ceil(new_files / num_batches)
        )
        start_stream(
            stream, job, checkpoint=f"{base_dir}/checkpoint"
        ).awaitTermination()


def _split_by_cutoffs(
    history: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield the `logged_at` range ending at each cutoff (inclusive), then the remaining rows."""
    remaining = history
    for cutoff in cutoffs:
        yield remaining.filter(col("logged_at") <= timestamp_literal(cutoff))
        remaining = history.filter(col("logged_at") > timestamp_literal(cutoff))
    yield remaining
