"""Standard reports on the two marts.

Rankings sort nulls last and break ties by the health keys, so their order is deterministic.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lit,
    spark_partition_id,
    when,
)

from runlens.functions.numbers import GIGABYTES, SECONDS, percent_change
from runlens.functions.times import (
    GRAINS,
    explode_periods,
    timestamp_literal,
    period_start,
    start_of_day,
)
from runlens.operators.causes import CATEGORIES
from runlens.operators.marts import HEALTH_KEYS
from runlens.operators.ordering import with_row_number
from runlens.operators.relational import move_to_front
from runlens.operators.staging import filter_model_runs


def health_sort_order(primary_sort: Column) -> list[Column]:
    """Return a deterministic sort order for health rows: `primary_sort`, then the health keys."""
    return [primary_sort, *map(asc_nulls_last, HEALTH_KEYS)]


def filter_recent_runs(runs: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep runs started since midnight `days` days before `as_of`, which spans `days + 1` dates."""
    return runs.filter(
        col("start_time")
        >= timestamp_literal(start_of_day(as_of) - timedelta(days=days))
    )


def filter_recent_failures(
    runs: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Keep failed runs that started within the lookback window."""
    return filter_recent_runs(runs, as_of, days).filter("execution_status = 'FAIL'")


def most_unreliable_models(
    health: DataFrame, min_runs: int = 5, k: int = 10
) -> DataFrame:
    """Return the `k` rows with the lowest success rate among those with at least `min_runs` runs."""
    return (
        health.filter(col("total_runs") >= min_runs)
        .orderBy(health_sort_order(asc_nulls_last("success_rate_pct")))
        .select("dbt_model_name", "success_rate_pct", "total_runs", "total_failures")
        .limit(k)
    )


def slowest_models(health: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows by mean duration, including their p95 duration."""
    return (
        health.orderBy(health_sort_order(desc_nulls_last("avg_elapsed_seconds")))
        .select(
            "dbt_model_name", "avg_elapsed_seconds", "p95_elapsed_seconds", "total_runs"
        )
        .limit(k)
    )


def most_expensive_models(health: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows by total data scanned."""
    return (
        health.orderBy(health_sort_order(desc_nulls_last("total_gb_scanned")))
        .select("dbt_model_name", "avg_gb_scanned", "total_gb_scanned", "total_runs")
        .limit(k)
    )


def models_getting_slower(health: DataFrame) -> DataFrame:
    """Return the rows flagged as slowing down with their percentage slowdown, largest first."""
    pct_change = percent_change(col("avg_elapsed_last_7d"), col("avg_elapsed_last_30d"))
    # The inner round removes floating-point noise so that exact halves round up.
    rounded = F.round(F.round(pct_change, 9), 1)
    return (
        health.filter("is_slowing_down")
        .withColumn("pct_slower", rounded)
        .orderBy(health_sort_order(desc_nulls_last("pct_slower")))
        .select(
            "dbt_model_name",
            "avg_elapsed_last_7d",
            "avg_elapsed_last_30d",
            "pct_slower",
        )
    )


def overall_health_ranking(health: DataFrame) -> DataFrame:
    """Rank all rows by health score, worst first."""
    measures = [
        "health_score",
        "success_rate_pct",
        "avg_elapsed_seconds",
        "total_runs",
        "is_slowing_down",
    ]
    order = health_sort_order(asc_nulls_last("health_score"))
    ranked = with_row_number(health.select(*HEALTH_KEYS, *measures), order, "position")
    return ranked.select("position", "dbt_model_name", *measures)


def model_health_lookup(df: DataFrame, model_name: str) -> DataFrame:
    """Filter health rows, or the runs they are computed from, by exact model name."""
    return df.filter(col("dbt_model_name") == model_name)


def failures_last_7_days(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Count the last week's failures per dbt node (model, test, etc.), highest count first."""
    return (
        filter_recent_failures(runs, as_of)
        .groupBy("dbt_model_name")
        .agg(count("*").alias("failure_count"))
        .orderBy(desc("failure_count"), asc_nulls_last("dbt_model_name"))
    )


def failures_by_category(runs: DataFrame) -> DataFrame:
    """Count failed runs per category, highest count first."""
    return (
        runs.filter("execution_status = 'FAIL' AND failure_category IS NOT NULL")
        .groupBy("failure_category")
        .count()
        .orderBy(desc("count"), "failure_category")
    )


def category_failure_count(
    runs: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count recent failures per category, zero-filling categories with no failures."""
    all_categories = explode(lit(list(CATEGORIES))).alias("failure_category")
    zero_counts = runs.sparkSession.range(1).select(
        all_categories, lit(0).alias("failures")
    )
    failures = filter_recent_failures(runs, as_of, days).select(
        "failure_category", lit(1).alias("failures")
    )
    return (
        zero_counts.unionByName(failures.filter("failure_category IS NOT NULL"))
        .groupBy("failure_category")
        .agg(F.sum("failures").alias("failure_count"))
    )


def run_metric_trend(runs: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Roll up daily totals into runs, failures, mean duration and data scanned per period."""
    daily = runs.groupBy("run_date").agg(
        count("*").alias("runs"),
        count_if("is_failure").alias("failures"),
        SECONDS.total_units("total_elapsed_seconds").alias("millis"),
        count("total_elapsed_seconds").alias("timed"),
        GIGABYTES.sum("gb_scanned").alias("gb_scanned"),
    )
    return (
        daily.select("*", explode_periods(col("run_date"), grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum("failures").alias("failure_count"),
            SECONDS.mean_of("sum(millis)", "sum(timed)").alias("avg_elapsed_seconds"),
            GIGABYTES.sum("gb_scanned").alias("gb_scanned"),
        )
    )


def month_over_month_slowdown(runs: DataFrame) -> DataFrame:
    """Compare each model's monthly mean duration with the previous calendar month."""
    monthly = (
        filter_model_runs(runs)
        .groupBy(
            "dbt_model_name", period_start(col("run_date"), "month").alias("run_month")
        )
        .agg(
            count("*").alias("run_count"),
            SECONDS.mean("total_elapsed_seconds").alias("avg_elapsed_seconds"),
        )
    )
    window = Window.partitionBy("dbt_model_name").orderBy("run_month")
    is_consecutive = lag("run_month").over(window) == add_months("run_month", -1)
    previous_avg = when(is_consecutive, lag("avg_elapsed_seconds").over(window))
    pct_change = percent_change(col("avg_elapsed_seconds"), col("previous_avg_seconds"))
    return monthly.withColumn("previous_avg_seconds", previous_avg).withColumn(
        "pct_change", pct_change
    )


def recent_query_history(history: DataFrame) -> DataFrame:
    """Return the raw query history, newest first with `query_tag` in front, to verify tagging."""
    # The partition ID only breaks ties between duplicates, spreading skewed keys across tasks.
    order = [desc("start_time"), "query_id", spark_partition_id()]
    return move_to_front(history, "query_tag").orderBy(order)


def inspect_run_flags(staged_runs: DataFrame) -> DataFrame:
    """Return the staged runs with the three columns that flag an incident moved to the front."""
    return move_to_front(staged_runs, "execution_status", "slow_run_flag", "has_spill")
