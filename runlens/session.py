"""SparkSession setup and helpers that materialize intermediate results in a shared directory."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Split skewed join partitions even when that requires an extra shuffle.
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    _FORCE_SKEW_JOIN_SETTING: "true",
    # Clean up unreferenced checkpoints so long-running streams do not fill the directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column slows down building wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow compiled code to be reused across cycles and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also run on any other session."""
    options = {**_SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a folder that lasts until exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="runlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss.

    Skew join optimization is forced during the computation, regardless of the session config.
    """
    spark = rows.sparkSession
    get_shared_dir(spark)
    with _enable_settings(spark, _FORCE_SKEW_JOIN_SETTING):
        return rows.checkpoint()


def as_work_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` like `cut_lineage`, but as Parquet so the optimizer sees the actual size.

    A checkpoint inherits the size estimate of the plan it replaces. That prevents broadcasting a
    small join result, and in iterative joins the estimates grow until query planning hangs.
    Upstream shuffle files are cleaned up after the write, since they are no longer needed.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "table")
    with _enable_settings(spark, _SHUFFLE_CLEANUP_SETTING, _FORCE_SKEW_JOIN_SETTING):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def _enable_settings(
    spark: SparkSession, *settings: str
) -> AbstractContextManager[None]:
    return configured(spark, dict.fromkeys(settings, "true"))
