"""Failure analysis over time: current model status, outage durations and failure bursts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from runlens.functions.times import ceil_to_interval_micros, seconds_between
from runlens.operators.ordering import with_prefix_sums
from runlens.operators.relational import join_null_safe
from runlens.operators.staging import filter_succeeded_or_failed_runs, filter_model_runs

BURST_GAP = timedelta(minutes=30)
ALERT_AFTER_FAILURES = 3

OUTCOME_COLUMNS = ("dbt_model_name", "start_time", "query_id", "execution_status")


def select_model_outcomes(runs: DataFrame) -> DataFrame:
    """Select successful and failed model runs, with the columns needed to order them."""
    return filter_succeeded_or_failed_runs(filter_model_runs(runs)).select(
        *OUTCOME_COLUMNS
    )


def find_failing_models(runs: DataFrame) -> DataFrame:
    """Return the names of models whose latest outcome (success or failure) is a failure."""
    return (
        select_model_outcomes(runs)
        .filter("dbt_model_name IS NOT NULL")
        .groupBy("dbt_model_name")
        .agg(F.max(_outcome_struct()).alias("last"))
        .filter("last.execution_status = 'FAIL'")
        .select("dbt_model_name")
    )


def get_outcomes_since_last_success(outcomes: DataFrame) -> DataFrame:
    """Return each model's latest success and any subsequent failures, deduplicated.

    Late-arriving runs cannot make an earlier outcome relevant, so a stream needs no other state.
    """
    last_successes_df = (
        outcomes.filter("execution_status = 'SUCCESS'")
        .groupBy("dbt_model_name")
        .agg(F.max(_outcome_struct()).alias("success"))
    )
    failures_df = outcomes.filter("execution_status = 'FAIL'")
    open_failures_df = (
        join_null_safe(failures_df, last_successes_df, ["dbt_model_name"], "left")
        .filter(isnull("success") | (_outcome_struct() > col("success")))
        .drop("success")
        .distinct()
    )
    return last_successes_df.select("dbt_model_name", "success.*").unionByName(
        open_failures_df
    )


def model_status(
    recent_outcomes: DataFrame, alert_threshold: int = ALERT_AFTER_FAILURES
) -> DataFrame:
    """Compute each model's current status, outage start time and consecutive failure count.

    Expects the output of `get_outcomes_since_last_success`.
    """
    is_failure = col("execution_status") == "FAIL"
    start_time = col("start_time")
    failure_count = count_if(is_failure)
    return recent_outcomes.groupBy("dbt_model_name").agg(
        F.max(start_time).alias("last_run_at"),
        when(failure_count > 0, "FAIL").otherwise("SUCCESS").alias("last_status"),
        F.max(when(~is_failure, start_time)).alias("last_success_at"),
        failure_count.alias("open_failures"),
        F.min(when(is_failure, start_time)).alias("failing_since"),
        (failure_count >= alert_threshold).alias("is_alerting"),
    )


def failure_episodes(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a node, with its recovery time.

    This is a gaps-and-islands grouping: an episode's failures and the success that ends it have
    the same number of preceding successes, so that count serves as the grouping key.
    """
    node_keys = ("dbt_model_name", "dbt_resource_type")
    is_failure = col("succeeded") == 0
    outcomes_df = filter_succeeded_or_failed_runs(runs).select(
        *node_keys,
        "start_time",
        "query_id",
        "failure_category",
        (col("execution_status") == "SUCCESS").cast("int").alias("succeeded"),
    )
    first_failure = F.min(
        when(is_failure, struct("start_time", "query_id", "failure_category"))
    )
    return (
        with_prefix_sums(
            outcomes_df,
            [*node_keys, "start_time", "query_id"],
            {"episode": "succeeded"},
        )
        .groupBy("episode", *node_keys)
        .agg(
            first_failure.alias("first"),
            count_if(is_failure).alias("failure_count"),
            F.max(when(~is_failure, col("start_time"))).alias("recovered_at"),
        )
        .filter("failure_count > 0")
        .select(
            col("first.query_id").alias("first_query_id"),
            *node_keys,
            col("first.start_time").alias("started_at"),
            "first.failure_category",
            "failure_count",
            "recovered_at",
        )
        .withColumn(
            "recovery_seconds", seconds_between(col("started_at"), col("recovered_at"))
        )
    )


def failure_bursts(failures: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Return one row per burst: a series of failures on a warehouse spaced at most `gap` apart.

    Failures in the same time bucket of length `gap` always belong to one burst. Only the buckets
    need sorting, so a window partition is bounded by the time range rather than the failure count.
    """
    bucket_keys = ("warehouse_name", "slot")
    model_buckets_df = failures.groupBy(
        "warehouse_name",
        ceil_to_interval_micros(col("start_time"), gap).alias("slot"),
        "dbt_model_name",
    ).agg(
        F.min("start_time").alias("first"),
        F.max("start_time").alias("last"),
        count("*").alias("failures"),
    )
    warehouse_window = Window.partitionBy("warehouse_name").orderBy("slot")
    is_within_gap = col("first") - lag("last").over(warehouse_window) <= lit(gap)
    bucket_bursts_df = (
        model_buckets_df.groupBy(*bucket_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(is_within_gap, None).otherwise(col("first")))
        .select(
            *bucket_keys,
            F.max("opening").over(warehouse_window).alias("first_failure_at"),
        )
    )
    return (
        join_null_safe(model_buckets_df, bucket_bursts_df, bucket_keys)
        .groupBy("warehouse_name", "first_failure_at")
        .agg(
            F.max("last").alias("last_failure_at"),
            F.sum("failures").alias("failure_count"),
            count_distinct("dbt_model_name").alias("model_count"),
        )
    )


def _outcome_struct() -> Column:
    """Build a struct that sorts by start time and then query ID, regardless of arrival order."""
    return struct("start_time", "query_id", "execution_status")
