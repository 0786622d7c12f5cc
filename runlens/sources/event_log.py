"""Convert Spark event logs to a query log, so tagged Spark jobs are monitored like any query."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from runlens import schemas
from runlens.functions.tags import STRICT_JSON, WRITTEN_KEYS
from runlens.functions.text import contains_any
from runlens.functions.times import from_epoch_micros
from runlens.session import cut_lineage
from runlens.settings import DEFAULTS, Settings

_EXECUTION_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
_EXECUTION_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
_JOB_START = "SparkListenerJobStart"
_TASK_END = "SparkListenerTaskEnd"

# The fields of the four event types above that are needed to build the query log.
_EVENT_SCHEMA = """
    Event string, executionId long, time long, description string, errorMessage string,
    `Job ID` long, `Stage IDs` array<long>, Properties struct<`spark.sql.execution.id`: string>,
    `Stage ID` long,
    `Task Metrics` struct<
        `Disk Bytes Spilled`: long,
        `Input Metrics`: struct<`Bytes Read`: long>,
        `Output Metrics`: struct<`Bytes Written`: long, `Records Written`: long>>,
    malformed string
"""

# Log column -> the task metric that it sums.
_TASK_METRICS = {
    "bytes_scanned": "`Input Metrics`.`Bytes Read`",
    "bytes_written": "`Output Metrics`.`Bytes Written`",
    "rows_produced": "`Output Metrics`.`Records Written`",
    "bytes_spilled_to_local_storage": "`Disk Bytes Spilled`",
}

# Execution and stage IDs are only unique within an application.
_EXECUTION_KEY = ["app_id", "execution_id"]
_STAGE_KEY = ["app_id", "stage_id"]


@contextmanager
def tagged_as(
    spark: SparkSession,
    node_name: str,
    invocation_id: str,
    resource_type: str = "model",
    settings: Settings = DEFAULTS,
) -> Iterator[None]:
    """Tag the Spark jobs this thread runs inside the block as runs of a node in the event log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    tag_values = (settings.app, node_name, resource_type, invocation_id)
    sc.setJobDescription(json.dumps(dict(zip(WRITTEN_KEYS, tag_values, strict=True))))
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all single-file and rolling event logs in a `spark.eventLog.dir` directory.

    `line_no` uniquely identifies a line, but is not its position within the file.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    prefix_suffix_pattern = (
        r"^events_\d+_|(\.(lz4|lzf|snappy|zstd|inprogress|compact))+$"
    )
    return reader.text(folder).select(
        regexp_replace("_metadata.file_name", prefix_suffix_pattern, "").alias(
            "app_id"
        ),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line_text"),
    )


def build_query_history(lines: DataFrame) -> DataFrame:
    """Build one query log row per SQL execution. Columns with no Spark equivalent are null."""
    events = cut_lineage(_parse_events(lines))
    start_ms = col("start.time")
    end_ms = col("end.time")
    error = nullif(col("end.text"), lit(""))
    column_exprs = {
        "query_id": concat_ws(":", *_EXECUTION_KEY),
        "query_tag": col("start.text"),
        "execution_status": when(error.isNotNull(), "FAIL").when(
            isnotnull("end"), "SUCCESS"
        ),
        "error_message": error,
        "start_time": from_epoch_micros(start_ms * 1000),
        "end_time": from_epoch_micros(end_ms * 1000),
        "total_elapsed_time": end_ms - start_ms,
        "bytes_spilled_to_remote_storage": lit(0),
    } | {name: zeroifnull(name) for name in _TASK_METRICS}
    columns = [
        column_exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schemas.QUERY_LOG
    ]
    return (
        _extract_executions(events)
        .join(_aggregate_task_metrics(events), _EXECUTION_KEY, "left")
        .select(columns)
    )


def _parse_events(lines: DataFrame) -> DataFrame:
    """Parse the relevant, well-formed events, select the required fields and deduplicate."""
    event_types = (_EXECUTION_START, _EXECUTION_END, _JOB_START, _TASK_END)
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "malformed"}
    # The `inline` generator stops the optimizer from repeating the JSON parse for every field.
    fields = inline(array(from_json("line_text", _EVENT_SCHEMA, options)))
    return (
        lines.filter(contains_any(col("line_text"), event_types))
        .select("app_id", "line_no", fields)
        .filter(isnull("malformed") & col("Event").isin(*event_types))
        .selectExpr(
            "app_id",
            "line_no",
            "Event AS kind",
            f"if(Event = '{_JOB_START}', try_cast(Properties.`spark.sql.execution.id` AS long),"
            " executionId) AS execution_id",
            "time",
            f"if(Event = '{_EXECUTION_START}', description, errorMessage) AS text",
            "`Job ID` AS job_id",
            "`Stage IDs` AS stage_ids",
            "`Stage ID` AS stage_id",
            *[
                f"`Task Metrics`.{metric} AS {name}"
                for name, metric in _TASK_METRICS.items()
            ],
        )
        .distinct()
    )


def _extract_executions(events: DataFrame) -> DataFrame:
    """Return the first `start` event and first `end` event, if any, of each started execution."""

    def get_first_event(event_type: str):
        return F.min(when(col("kind") == event_type, struct("line_no", "time", "text")))

    return (
        events.filter(col("kind").isin(_EXECUTION_START, _EXECUTION_END))
        .filter("execution_id IS NOT NULL")
        .groupBy(*_EXECUTION_KEY)
        .agg(
            get_first_event(_EXECUTION_START).alias("start"),
            get_first_event(_EXECUTION_END).alias("end"),
        )
        .filter("start IS NOT NULL")
    )


def _aggregate_task_metrics(events: DataFrame) -> DataFrame:
    """Sum task metrics per SQL execution.

    Later jobs can list an already completed stage, so each stage is attributed to its first job.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _TASK_METRICS]
    stage_to_execution = (
        events.filter((col("kind") == _JOB_START) & isnotnull("job_id"))
        .withColumn("stage_id", explode("stage_ids"))
        .groupBy(*_STAGE_KEY)
        .agg(min_by("execution_id", struct("job_id", "line_no")).alias("execution_id"))
    )
    stage_metrics = (
        events.filter(col("kind") == _TASK_END).groupBy(*_STAGE_KEY).agg(*sum_exprs)
    )
    return (
        stage_metrics.join(stage_to_execution, _STAGE_KEY)
        .groupBy(*_EXECUTION_KEY)
        .agg(*sum_exprs)
    )
