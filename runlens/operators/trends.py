"""Detect changes that a model's health score misses: sustained slowdowns and inactivity.

Runs are pre-aggregated by day, so a model's window has one row per day regardless of run volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    try_divide,
)

from runlens.functions.numbers import SECONDS, FixedPoint, percent_change
from runlens.functions.times import timestamp_literal, seconds_between
from runlens.operators.ordering import top_n_per_group
from runlens.operators.staging import filter_model_runs
from runlens.settings import DEFAULTS, Settings

_DATED_RUN_COLUMNS = ("dbt_model_name", "dbt_resource_type", "run_date")
ONSET_INPUTS = (*_DATED_RUN_COLUMNS, "is_success", "total_elapsed_seconds")
OVERDUE_INPUTS = (*_DATED_RUN_COLUMNS, "start_time")

_LOG_FIXED_POINT = FixedPoint(10_000)


def slowdown_onsets(
    runs: DataFrame,
    min_runs: int = 5,
    min_z_score: float = 3.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the onset date for each model whose successful runs show a sustained slowdown.

    The health mart stops detecting a slowdown once it dominates the 30-day mean. Here, every day
    with at least `min_runs` on each side is a candidate change point. Its `evidence` is a z-score:
    the shift in mean ln(1 + seconds), in standard errors. The highest-scoring day is the onset.
    """
    aggs = {
        "runs": count("*"),
        "millis": SECONDS.total_units("total_elapsed_seconds"),
        "logs": _LOG_FIXED_POINT.sum("log1p(total_elapsed_seconds)"),
        "squares": _LOG_FIXED_POINT.sum("pow(log1p(total_elapsed_seconds), 2)"),
    }
    daily_totals = (
        filter_model_runs(runs)
        .filter(
            "is_success AND total_elapsed_seconds >= 0 AND dbt_model_name IS NOT NULL"
        )
        .groupBy("dbt_model_name", "run_date")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggs.items()])
    )
    model_window = Window.partitionBy("dbt_model_name")
    windows = {
        "before": model_window.orderBy("run_date").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "since": model_window.orderBy(desc("run_date")),
    }
    sums = {
        f"{name}_{side}": F.sum(name).over(windows[side])
        for name in aggs
        for side in windows
    }
    mean_sql = "({0}_before + {0}_since) / (runs_before + runs_since)".format
    variance_sql = f"greatest({mean_sql('squares')} - pow({mean_sql('logs')}, 2), 0)"
    z_score = try_divide(
        expr("logs_since / runs_since - logs_before / runs_before"),
        expr(f"sqrt({variance_sql} * (1 / runs_before + 1 / runs_since))"),
    )
    candidates = (
        daily_totals.withColumns(sums)
        .filter(expr(f"runs_before >= {min_runs} AND runs_since >= {min_runs}"))
        .select(
            "dbt_model_name",
            col("run_date").alias("slower_since"),
            "runs_before",
            "runs_since",
            SECONDS.mean_of("millis_before", "runs_before").alias("avg_seconds_before"),
            SECONDS.mean_of("millis_since", "runs_since").alias("avg_seconds_since"),
            z_score.alias("evidence"),
        )
    )
    avg_before = col("avg_seconds_before")
    avg_since = col("avg_seconds_since")
    return (
        top_n_per_group(
            candidates, ["dbt_model_name"], [desc("evidence"), "slower_since"], 1
        )
        .filter(
            (col("evidence") >= min_z_score)
            & (avg_since > settings.slowdown_ratio * avg_before)
        )
        .withColumn("pct_slower", percent_change(avg_since, avg_before))
        .drop("position")
    )


def overdue_models(runs: DataFrame, as_of: datetime, min_days: int = 5) -> DataFrame:
    """Return models inactive for over a day and for longer than any previous gap between runs.

    A model that stops running never fails, so it keeps its health score. Only models that ran on
    at least `min_days` days before `as_of` have enough history to evaluate.
    """
    daily_activity = (
        filter_model_runs(runs)
        .filter(
            isnotnull("dbt_model_name")
            & (col("start_time") <= timestamp_literal(as_of))
        )
        .groupBy("dbt_model_name", "run_date")
        .agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    )
    previous_run_at = lag("last").over(
        Window.partitionBy("dbt_model_name").orderBy("run_date")
    )
    gap_threshold = greatest(
        "longest_pause_seconds", lit(timedelta(days=1).total_seconds())
    )
    return (
        daily_activity.withColumn(
            "pause", seconds_between(previous_run_at, col("first"))
        )
        .groupBy("dbt_model_name")
        .agg(
            count("*").alias("active_days"),
            F.max("last").alias("last_run_at"),
            F.max("pause").alias("longest_pause_seconds"),
        )
        .withColumn(
            "silent_seconds",
            seconds_between(col("last_run_at"), timestamp_literal(as_of)),
        )
        .filter(
            (col("active_days") >= min_days) & (col("silent_seconds") > gap_threshold)
        )
    )
