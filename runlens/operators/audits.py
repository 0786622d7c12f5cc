"""Audit the monitoring pipeline for coverage gaps and data loss."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, when

from runlens.functions.text import or_else
from runlens.functions.times import (
    epoch_micros,
    from_epoch_micros,
    ceil_to_interval_micros,
    seconds_between,
)
from runlens.operators.ordering import with_prefix_maxima
from runlens.operators.staging import is_run, deduplicate_statements, parse_query_tag
from runlens.session import cut_lineage
from runlens.settings import DEFAULTS, Settings


def audit_query_tags(history: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate statement count and time by day, warehouse and verdict (`run` or why excluded)."""
    verdict = (
        when(is_run(settings), "run")
        .when(col("tag_app") == settings.app, "other_type")
        .when(col("is_tag_readable"), "other_app")
        .when(or_else("query_tag", "") == "", "untagged")
        .otherwise("unreadable")
    )
    classified = parse_query_tag(history).withColumns(
        {"log_date": col("start_time").cast("date"), "verdict": verdict}
    )
    group_keys = ("log_date", "warehouse_name", "verdict")
    return (
        deduplicate_statements(classified, [*group_keys, "total_elapsed_time"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("statement_count"),
            (F.sum("total_elapsed_time") / 1000).alias("elapsed_seconds"),
        )
    )


def audit_missed_late_runs(
    runs: DataFrame, poll_interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return late-arriving runs that polling with a strict high-water mark would never load.

    A run becomes visible at the first poll at or after its `logged_at`. It is missed if an earlier
    poll loaded a run with the same or a later start. `seconds_behind` is the lookback it needs.
    """
    polled = cut_lineage(
        runs.withColumn(
            "poll", ceil_to_interval_micros(col("logged_at"), poll_interval)
        )
    )
    latest_starts = polled.groupBy("poll").agg(
        epoch_micros(F.max("start_time")).alias("newest_start")
    )
    watermarks = with_prefix_maxima(
        latest_starts, ["poll"], {"mark": "newest_start"}
    ).select(
        "poll",
        from_epoch_micros(col("poll")).alias("poll_time"),
        from_epoch_micros(col("mark")).alias("mark_time"),
    )
    return (
        polled.join(watermarks, "poll")
        .filter("start_time <= mark_time")
        .withColumn(
            "seconds_behind", seconds_between(col("start_time"), col("mark_time"))
        )
        .drop("poll", "logged_at")
    )


def find_unlogged_node_runs(
    node_runs: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return planned nodes with no logged run. A failure in the invocation suggests a skip."""
    join_keys = ["invocation_id", "node_name", "resource_type"]
    logged_nodes = cut_lineage(
        runs.groupBy("dbt_invocation_id", "dbt_model_name", "dbt_resource_type")
        .agg(bool_or("is_failure"))
        .toDF(*join_keys, "failed")
    )
    failed_invocations = (
        logged_nodes.filter("failed").select("invocation_id", "failed").distinct()
    )
    return (
        node_runs.filter(col("resource_type").isin(*settings.resource_types))
        .join(logged_nodes, join_keys, "left_anti")
        .join(failed_invocations, "invocation_id", "left")
        .select(*node_runs.columns, isnotnull("failed").alias("invocation_has_failure"))
    )
