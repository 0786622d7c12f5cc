"""Queries that analyse builds, warehouses, outages and recurring errors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import (
    builds,
    errors,
    marts,
    outages,
    reviews,
    sketches,
    trends,
    warehouses,
)
from runlens.queries.inputs import AS_OF, Inputs


def invocation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each build invocation's duration, workload, cost and first failure."""
    return builds.invocation_summary(
        Inputs(spark, source_dir).runs(builds.SUMMARY_INPUTS)
    )


def invocation_critical_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the slowest chain of dependent models in each invocation."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(builds.CRITICAL_PATH_INPUTS)
    return builds.invocation_critical_path(runs, inputs.source("model_refs"))


def retry_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify flaky nodes and nodes that keep failing on retry."""
    return builds.retry_outcomes(Inputs(spark, source_dir).runs(builds.RETRY_INPUTS))


def failure_downstream_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the downstream models left with stale input by each failing model."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs([*outages.OUTCOME_COLUMNS, "dbt_resource_type"])
    return builds.failure_downstream_impact(runs, inputs.source("model_refs"))


def failure_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each node's outage durations, from the first failure to the next success."""
    columns = [*outages.OUTCOME_COLUMNS, "dbt_resource_type", "failure_category"]
    return outages.failure_episodes(Inputs(spark, source_dir).runs(columns))


def warehouse_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify undersized or overloaded warehouses."""
    runs = Inputs(spark, source_dir).runs(warehouses.EFFICIENCY_INPUTS)
    return warehouses.warehouse_efficiency(runs)


def attribute_warehouse_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute cost to each model as its daily share of each warehouse's busy time."""
    return warehouses.attribute_warehouse_time(Inputs(spark, source_dir).log())


def queued_run_contention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the concurrent statements on the warehouse when each queued run started."""
    return warehouses.queued_run_contention(Inputs(spark, source_dir).log())


def cost_spike_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs that scanned far more data than recent runs of the same model."""
    return warehouses.cost_spike_runs(
        Inputs(spark, source_dir).runs(warehouses.SPIKE_INPUTS)
    )


def slowdown_onsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find models with a sustained slowdown and the date each slowdown began."""
    return trends.slowdown_onsets(Inputs(spark, source_dir).runs(trends.ONSET_INPUTS))


def overdue_models(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find models that are overdue relative to their usual run schedule."""
    return trends.overdue_models(
        Inputs(spark, source_dir).runs(trends.OVERDUE_INPUTS), as_of
    )


def error_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group error messages into recurring signatures."""
    return errors.error_signatures(
        Inputs(spark, source_dir).runs(errors.SIGNATURE_INPUTS)
    )


def error_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster error signatures that differ by a single word into families."""
    return errors.error_families(error_signatures(spark, source_dir))


def fixes_that_did_not_hold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find errors that recurred in the same node after an engineer recorded a fix."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(errors.SIGNATURE_INPUTS)
    return reviews.fixes_that_did_not_hold(runs, inputs.source("incident_reviews"))


def approx_model_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail durations per model using bounded memory."""
    columns = [*marts.HEALTH_KEYS, "dbt_resource_type", "total_elapsed_seconds"]
    return sketches.approx_model_percentiles(Inputs(spark, source_dir).runs(columns))


def approx_rolling_p95(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each warehouse's rolling seven-day p95 duration from persisted daily sketches."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(["warehouse_name", "run_date", "total_elapsed_seconds"])
    store = inputs.new_store()
    sketch_table = store.dated_table(
        "duration_summaries", sketches.DURATION_SKETCH_SCHEMA, "run_date"
    )
    sketch_table.overwrite(sketches.build_daily_duration_sketches(runs))
    return sketches.rolling_p95(sketch_table.read())


def approx_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct invocations, failed invocations and nodes per day, week and month."""
    columns = ["run_date", "dbt_invocation_id", "dbt_model_name", "is_failure"]
    return sketches.approx_activity_counts(Inputs(spark, source_dir).runs(columns))
