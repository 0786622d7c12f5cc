"""Transform the raw query log into typed runs with status and performance flags.

A run is a statement whose query tag matches the monitored build tool and a monitored resource
type. All transformations are row-level; only deduplication requires a shuffle.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, json_tuple, row_number, to_date, when

from runlens import schemas
from runlens.functions import tags
from runlens.functions.numbers import GIGABYTES
from runlens.functions.times import timestamp_literal, start_of_hour
from runlens.settings import DEFAULTS, Settings

BYTES_PER_GB = 2**30


def stage_query_history(
    history: DataFrame,
    columns: Iterable[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per run with all staged columns, or only `query_id` and `columns`.

    Deduplication happens where rows are narrowest: before staging if the query tag is retained,
    and after staging otherwise.
    """
    if columns is not None:
        return deduplicate_statements(stage_log_rows(history, settings), columns)
    statements = deduplicate_statements(history, schemas.QUERY_LOG.names)
    return stage_log_rows(statements, settings).selectExpr(*schemas.STAGED_RUNS.names)


def stage_restatements(
    restatements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest logged version of each restated run, ignoring non-run versions."""
    latest_first_window = Window.partitionBy("query_id").orderBy(desc("logged_at"))
    return (
        stage_log_rows(restatements, settings)
        .withColumn("version", row_number().over(latest_first_window))
        .filter("version = 1")
        .select(schemas.STAGED_RUNS.names)
    )


def stage_log_rows(history: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter the query log to runs and add the staged columns, without deduplicating."""
    return (
        history.filter(tags.may_contain(col("query_tag"), settings.app))
        .transform(parse_query_tag)
        .transform(filter_tagged_runs, settings)
        .transform(durations_to_seconds)
        .transform(status_flags)
        .transform(slow_run_flag, settings)
        .transform(gb_scanned)
        .transform(spill_flag)
        .transform(queue_wait_flag, settings)
        .transform(run_time_buckets)
    )


def deduplicate_statements(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `query_id` and `columns`, removing exact duplicate log rows.

    Unlike `dropDuplicates` on the ID, `distinct` is a hash aggregate and allows predicate pushdown
    to the scan. It prevents column pruning, however, so callers list the columns they need.
    """
    return df.selectExpr(*dict.fromkeys(["query_id", *columns])).distinct()


def parse_query_tag(history: DataFrame) -> DataFrame:
    """Add the query tag's fields and `is_tag_readable`, which is true for a JSON object."""
    tag = col("query_tag")
    is_plain = expr("plain[0] != ''")
    parsed_columns = [f"parsed_{key}" for key in tags.TAG_COLUMNS]
    field_exprs = [
        f"if(plain[{index}] != '', plain[{index}], {parsed_columns[index]}) AS {column}"
        for index, column in enumerate(tags.TAG_COLUMNS.values())
    ]
    is_full_refresh = expr(
        "CASE is_full_refresh WHEN 'true' THEN true WHEN 'false' THEN false END"
    )
    # `json_tuple` is a generator, so it also stops later filters from re-evaluating earlier steps.
    json_fallback = json_tuple(
        when(col("is_tag_readable") & ~is_plain, tag), *tags.TAG_COLUMNS
    )
    return (
        history.withColumn("plain", tags.extract_plain_tag_values(tag))
        .withColumn("is_tag_readable", is_plain | tags.is_json_object(tag))
        .select("*", json_fallback.alias(*parsed_columns))
        .selectExpr(f"* EXCEPT (plain, {', '.join(parsed_columns)})", *field_exprs)
        .withColumn("is_full_refresh", is_full_refresh)
    )


def is_run(settings: Settings = DEFAULTS) -> Column:
    """Return whether a `parse_query_tag` row is a run, or null if the tag is inconclusive."""
    is_monitored = col("dbt_resource_type").isin(*settings.resource_types)
    return (col("tag_app") == settings.app) & is_monitored


def filter_tagged_runs(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter the output of `parse_query_tag` to runs."""
    return parsed.filter(is_run(settings)).drop("tag_app", "is_tag_readable")


def filter_initial_lookback(
    history: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter statements to the initial load's lookback window, with no upper bound."""
    return history.filter(
        col("start_time") >= timestamp_literal(as_of - settings.lookback)
    )


def filter_after_high_water_mark(
    history: DataFrame, high_water_mark: datetime, overlap: timedelta = timedelta(0)
) -> DataFrame:
    """Filter an incremental load to statements strictly after `high_water_mark - overlap`."""
    return history.filter(
        col("start_time") > timestamp_literal(high_water_mark - overlap)
    )


def filter_problem_runs(runs: DataFrame) -> DataFrame:
    """Return failed or slow runs. A spill alone does not qualify."""
    return runs.filter("is_failure OR slow_run_flag IS NOT NULL")


def filter_model_runs(runs: DataFrame) -> DataFrame:
    """Return model runs, excluding tests, seeds and snapshots."""
    return runs.filter("dbt_resource_type = 'model'")


def filter_succeeded_or_failed_runs(runs: DataFrame) -> DataFrame:
    """Return runs that either succeeded or failed."""
    return runs.filter("execution_status IN ('SUCCESS', 'FAIL')")


def durations_to_seconds(history: DataFrame) -> DataFrame:
    """Add each of the four durations in seconds, unrounded."""
    pairs = zip(
        schemas.DURATION_SECONDS_FIELDS.names,
        schemas.DURATION_MS_FIELDS.names,
        strict=True,
    )
    return history.withColumns(
        {seconds: expr(f"{millis} / 1000") for seconds, millis in pairs}
    )


def status_flags(runs: DataFrame) -> DataFrame:
    """Add `is_failure` and `is_success`. Other statuses set neither flag."""
    statuses = {"is_failure": "FAIL", "is_success": "SUCCESS"}
    return runs.withColumns(
        {
            flag: expr(f"execution_status = '{status}'")
            for flag, status in statuses.items()
        }
    )


def slow_run_flag(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `slow_run_flag`: `critical_slow`, `slow` or null."""
    seconds = col("total_elapsed_seconds")
    critical = when(seconds > settings.critical_seconds, "critical_slow")
    return runs.withColumn(
        "slow_run_flag", critical.when(seconds > settings.slow_seconds, "slow")
    )


def gb_scanned(runs: DataFrame) -> DataFrame:
    """Add `gb_scanned`, rounded to two decimal places. Totals sum these rounded values."""
    return runs.withColumn(
        "gb_scanned", GIGABYTES.nearest(f"bytes_scanned / {BYTES_PER_GB}")
    )


def spill_flag(runs: DataFrame) -> DataFrame:
    """Add `has_spill`, which is null if either spill metric is null and neither is positive."""
    local_bytes = col("bytes_spilled_to_local_storage")
    remote_bytes = col("bytes_spilled_to_remote_storage")
    return runs.withColumn("has_spill", (local_bytes > 0) | (remote_bytes > 0))


def queue_wait_flag(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `had_queue_wait`, which is true if queue time exceeds the configured threshold."""
    had_queue_wait = col("queued_overload_seconds") > settings.queue_wait_seconds
    return runs.withColumn("had_queue_wait", had_queue_wait)


def run_time_buckets(runs: DataFrame) -> DataFrame:
    """Add the date and the hour in which the run started."""
    start = col("start_time")
    return runs.withColumns(
        {"run_date": to_date(start), "run_hour": start_of_hour(start)}
    )


def build_query_tag(nodes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the `query_tag` that each planned node should set on its statements."""
    tag = tags.serialize_tag(
        settings.app, col("node_name"), col("resource_type"), col("invocation_id")
    )
    return nodes.withColumn("query_tag", tag)
