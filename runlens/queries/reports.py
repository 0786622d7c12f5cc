"""Queries that report on model health, failures and incidents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import incident_reports, marts, metrics, reports
from runlens.queries.inputs import AS_OF, Inputs


def overall_health_ranking(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all models by health score, worst first."""
    return reports.overall_health_ranking(
        Inputs(spark, source_dir).health_scores(as_of)
    )


def most_unreliable_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten models with the lowest success rate among those with at least five runs."""
    return reports.most_unreliable_models(
        Inputs(spark, source_dir).health_scores(AS_OF)
    )


def slowest_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten slowest models by mean duration, with their p95 duration."""
    return reports.slowest_models(Inputs(spark, source_dir).health(AS_OF))


def most_expensive_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten models by total data scanned."""
    return reports.most_expensive_models(Inputs(spark, source_dir).health_scores(AS_OF))


def models_getting_slower(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find models that ran markedly slower over the last week than over the last month."""
    return reports.models_getting_slower(Inputs(spark, source_dir).health_scores(as_of))


def model_health_lookup(
    spark: SparkSession,
    source_dir: str,
    model: str = "fct_stall_takings",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the health metrics for the given model."""
    runs = Inputs(spark, source_dir).runs(marts.HEALTH_INPUTS)
    return marts.model_health(reports.model_health_lookup(runs, model), as_of)


def daily_health_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each model's end-of-day health score for every day it ran."""
    runs = Inputs(spark, source_dir).runs(marts.DAILY_HEALTH_INPUTS)
    return marts.daily_health_history(runs)


def failures_last_7_days(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report failures in the last seven days per model, test or other node."""
    runs = Inputs(spark, source_dir).runs(
        ["dbt_model_name", "execution_status", "start_time"]
    )
    return reports.failures_last_7_days(runs, as_of)


def failures_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the most common failure categories."""
    runs = Inputs(spark, source_dir).runs(["failure_category", "execution_status"])
    return reports.failures_by_category(runs)


def category_failure_count(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count failures per category in the last seven days."""
    runs = Inputs(spark, source_dir).runs(
        ["failure_category", "execution_status", "start_time"]
    )
    return reports.category_failure_count(runs, as_of)


def run_metric_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate duration, data scanned and failures by day, week and month."""
    columns = ["run_date", "is_failure", "total_elapsed_seconds", "gb_scanned"]
    return reports.run_metric_trend(Inputs(spark, source_dir).runs(columns))


def month_over_month_slowdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each model's mean duration with that of the previous calendar month."""
    columns = [
        "dbt_model_name",
        "dbt_resource_type",
        "run_date",
        "total_elapsed_seconds",
    ]
    return reports.month_over_month_slowdown(Inputs(spark, source_dir).runs(columns))


def health_metrics(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the saved metric requests against the health mart."""
    inputs = Inputs(spark, source_dir)
    requests = inputs.source("metric_requests")
    fields = inputs.source("semantic_fields")
    return metrics.health_metrics(inputs.health(as_of), requests, fields)


def run_level_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the saved metric requests against the run-level mart."""
    inputs = Inputs(spark, source_dir)
    requests = inputs.source("metric_requests")
    fields = inputs.source("semantic_fields")
    return metrics.run_level_metrics(inputs.runs(metrics.RUNS_INPUTS), requests, fields)


def latest_incidents(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten most recent incidents with a short preview of each fix."""
    inputs = Inputs(spark, source_dir)
    latest_candidates = incident_reports.get_latest_with_ids(inputs.candidates())
    return incident_reports.latest_incidents(inputs.as_stored(latest_candidates, as_of))


def top_failing_model_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return details of the latest failures for the model with the most failures."""
    return incident_reports.top_failing_model_incidents(
        Inputs(spark, source_dir).incidents()
    )


def unhealthiest_model_report(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the lowest-scoring model's health metrics with its latest incidents and fixes."""
    inputs = Inputs(spark, source_dir)
    health = inputs.health_scores(as_of)
    return incident_reports.unhealthiest_model_report(health, inputs.incidents())


def unreliable_spilling_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find models that both fail often and spill, with the suggested fixes for their spills."""
    inputs = Inputs(spark, source_dir)
    health = inputs.health_scores(AS_OF)
    return incident_reports.unreliable_spilling_models(health, inputs.incidents())


def unresolved_failures(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's failures that have no later successful run, with their suggested fixes."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(
        ["dbt_model_name", "dbt_resource_type", "execution_status", "start_time"]
    )
    return incident_reports.unresolved_failures(runs, inputs.incidents(), as_of)


def model_incident_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise incidents per model and category, with the latest error and fix."""
    return incident_reports.model_incident_digest(Inputs(spark, source_dir).incidents())


def recent_query_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw query log, newest first, with the query tag as the leading column."""
    return reports.recent_query_history(Inputs(spark, source_dir).log())


def inspect_run_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged runs with status, slow flag and spill flag as the leading columns."""
    return reports.inspect_run_flags(Inputs(spark, source_dir).staged_runs())
