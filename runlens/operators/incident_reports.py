"""Incident reports, either standalone or joined with health metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    sort_array,
    struct,
    substring,
    when,
)

from runlens.functions.times import epoch_micros, timestamp_literal
from runlens.operators.incidents import assign_incident_ids
from runlens.operators.marts import HEALTH_KEYS
from runlens.operators.ordering import top_n_per_group
from runlens.operators.relational import join_null_safe, move_to_front
from runlens.operators.reports import (
    health_sort_order,
    filter_recent_failures,
    filter_recent_runs,
)
from runlens.operators.staging import filter_model_runs
from runlens.session import cut_lineage

FIX_PREVIEW_LENGTH = 200

_NODE_KEYS = ("dbt_model_name", "dbt_resource_type")
_DIAGNOSIS_COLUMNS = ("failure_category", "error_message", "fix_suggestion")


def newest_first() -> list[Column]:
    """Return a deterministic sort order: `start_time` descending, with ties broken by `query_id`."""
    return [desc("start_time"), asc("query_id")]


def get_latest_with_ids(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` latest candidates with the ids they would get if all were numbered.

    The remaining rows are only counted, to compute the id offset. Excluded rows that tie with the
    earliest selected `start_time` rank after the selected rows with that time and before later ones.
    """
    latest = cut_lineage(candidates.orderBy(newest_first()).limit(k))
    selected_count, min_start_time = latest.agg(count("*"), F.min("start_time")).first()
    start_time = col("start_time")
    cutoff = timestamp_literal(min_start_time or datetime.min)
    total_count, older_count = candidates.agg(
        count("*"), count_if(start_time < cutoff)
    ).first()
    id_offset = when(start_time == cutoff, older_count).otherwise(
        total_count - selected_count
    )
    return assign_incident_ids(latest).withColumn(
        "incident_id", col("incident_id") + id_offset
    )


def latest_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` latest incidents, with a truncated `fix_preview` among the leading columns."""
    with_preview = incidents.withColumn(
        "fix_preview", substring("fix_suggestion", 1, FIX_PREVIEW_LENGTH)
    )
    leading_columns = (
        "dbt_model_name",
        "execution_status",
        "failure_category",
        "fix_preview",
    )
    return (
        move_to_front(with_preview, *leading_columns).orderBy(newest_first()).limit(k)
    )


def top_failing_model_incidents(incidents: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` latest failures of the model with the most failures."""
    failures = filter_model_runs(incidents).filter(
        "execution_status = 'FAIL' AND dbt_model_name IS NOT NULL"
    )
    top_failing_model = (
        failures.groupBy("dbt_model_name")
        .agg(count("*").alias("failure_count"))
        .orderBy(desc("failure_count"), "dbt_model_name")
        .limit(1)
    )
    model_failures = failures.join(broadcast(top_failing_model), "dbt_model_name")
    return top_n_per_group(
        model_failures, ["dbt_model_name"], newest_first(), k
    ).select(
        "dbt_model_name",
        "failure_count",
        "position",
        "query_id",
        "start_time",
        *_DIAGNOSIS_COLUMNS,
    )


def unhealthiest_model_report(
    health: DataFrame, incidents: DataFrame, k: int = 5
) -> DataFrame:
    """Return the lowest-scoring health row, left-joined with its `k` latest incidents."""
    metric_columns = (
        "health_score",
        "success_rate_pct",
        "total_runs",
        "spill_run_count",
    )
    lowest_scoring = (
        health.select(*HEALTH_KEYS, *metric_columns, "is_slowing_down")
        .orderBy(health_sort_order(asc_nulls_last("health_score")))
        .limit(1)
    )
    model_incidents = join_null_safe(
        filter_model_runs(incidents),
        broadcast(lowest_scoring),
        HEALTH_KEYS,
        "left_semi",
    )
    latest = top_n_per_group(model_incidents, HEALTH_KEYS, newest_first(), k).select(
        *HEALTH_KEYS,
        "position",
        "query_id",
        "start_time",
        "execution_status",
        *_DIAGNOSIS_COLUMNS,
    )
    return join_null_safe(lowest_scoring, latest, HEALTH_KEYS, "left")


def unreliable_spilling_models(
    health: DataFrame, incidents: DataFrame, below: float = 90
) -> DataFrame:
    """Return health rows with spills and a success rate under `below` percent, with spill fixes."""
    unreliable = health.filter(
        (col("success_rate_pct") < below) & (col("spill_run_count") > 0)
    )
    # Playbook advice varies only by category within a group, so each array has at most ten entries.
    fixes = (
        filter_model_runs(incidents)
        .filter("has_spill")
        .groupBy(*HEALTH_KEYS)
        .agg(sort_array(collect_set("fix_suggestion")).alias("fix_suggestions"))
    )
    return join_null_safe(unreliable, fixes, HEALTH_KEYS, "left").select(
        *HEALTH_KEYS,
        "success_rate_pct",
        "total_runs",
        "spill_run_count",
        coalesce("fix_suggestions", array()).alias("fix_suggestions"),
    )


def with_resolution(incidents: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `is_resolved`: whether the same dbt node has a later successful run on any warehouse."""
    last_successes = (
        runs.filter("execution_status = 'SUCCESS'")
        .groupBy(*_NODE_KEYS)
        .agg(F.max("start_time").alias("last_success_at"))
    )
    return (
        join_null_safe(incidents, last_successes, _NODE_KEYS, "left")
        .withColumn("is_resolved", expr("(last_success_at > start_time) IS TRUE"))
        .drop("last_success_at")
    )


def unresolved_failures(
    runs: DataFrame, incidents: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return recent unresolved failures with their fix suggestions."""
    failures = filter_recent_failures(incidents, as_of, days)
    return (
        with_resolution(failures, filter_recent_runs(runs, as_of, days))
        .filter("NOT is_resolved")
        .select("query_id", *_NODE_KEYS, "start_time", *_DIAGNOSIS_COLUMNS)
    )


def model_incident_digest(incidents: DataFrame) -> DataFrame:
    """Aggregate incidents by model and category: counts, first and last seen, latest error and fix."""
    age = -epoch_micros(col("start_time"))
    latest = F.min(
        struct(age.alias("age"), "query_id", "error_message", "fix_suggestion")
    )
    return incidents.groupBy("dbt_model_name", "failure_category").agg(
        count("*").alias("incident_count"),
        count_if(col("execution_status") == "FAIL").alias("failure_count"),
        F.min("start_time").alias("first_seen_at"),
        F.max("start_time").alias("last_seen_at"),
        latest["query_id"].alias("latest_query_id"),
        latest["error_message"].alias("latest_error_message"),
        latest["fix_suggestion"].alias("latest_fix_suggestion"),
    )
