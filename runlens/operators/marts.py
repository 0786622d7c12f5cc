"""The run mart (one row per run) and health mart (one per model, materialization and warehouse)."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile, unix_date

from runlens import schemas
from runlens.functions.numbers import GIGABYTES, SECONDS
from runlens.functions.times import timestamp_literal_sql, to_naive_utc
from runlens.operators.incidents import is_incident
from runlens.operators.percentiles import exact_percentile
from runlens.operators.relational import join_null_safe
from runlens.operators.staging import filter_model_runs
from runlens.session import as_work_table
from runlens.settings import DEFAULTS, Settings

HEALTH_KEYS = ("dbt_model_name", "dbt_materialization", "warehouse_name")

# Run columns required to compute the health metrics.
HEALTH_INPUTS = (
    *HEALTH_KEYS,
    "dbt_resource_type",
    "start_time",
    "total_elapsed_seconds",
    "gb_scanned",
    "is_failure",
    "is_success",
    "has_spill",
    "had_queue_wait",
)
DAILY_HEALTH_INPUTS = (
    *HEALTH_KEYS,
    "dbt_resource_type",
    "run_date",
    "total_elapsed_seconds",
    "is_success",
    "has_spill",
)

_TRAILING_DAYS = (7, 30)
_DURATION_TOTALS = ("millis", "timed")
# Daily total column -> aggregate function that merges it across days.
_MERGE_AGGREGATIONS = {
    "total_runs": "sum",
    "total_failures": "sum",
    "total_successes": "sum",
    "spill_run_count": "sum",
    "queue_wait_count": "sum",
    "last_run_at": "max",
    "first_run_at": "min",
    "max_elapsed_seconds": "max",
    "min_elapsed_seconds": "min",
}


def run_metrics(
    staged_runs: DataFrame,
    incidents: DataFrame,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return every run with its incident's `failure_category`, or null if it has no incident.

    Most runs are healthy and cannot have an incident, so only incident runs are shuffled for the
    join. `regroup` is applied to the joined rows; healthy runs stay in their input partitions.
    """
    runs = staged_runs.selectExpr(*schemas.METRIC_RUNS.names)
    is_incident_run = is_incident().eqNullSafe(True)
    categories = incidents.select("query_id", "failure_category")
    categorised = runs.filter(is_incident_run).join(categories, "query_id", "left")
    categorised = regroup(categorised) if regroup else categorised
    return categorised.unionByName(
        runs.filter(~is_incident_run), allowMissingColumns=True
    )


def with_incident_facts(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join the mart's `runs` with incident `facts` on `query_id`.

    Few facts belong to a healthy run (those of a withdrawn incident, for example). They are
    materialized first so Spark can broadcast them and avoid shuffling the healthy majority of runs.
    """
    is_incident_run = is_incident().eqNullSafe(True)
    incident_runs = runs.filter(is_incident_run)
    healthy_runs = runs.filter(~is_incident_run)
    unmatched_facts = as_work_table(
        facts.join(incident_runs.hint("merge"), "query_id", "left_anti")
    )
    return incident_runs.join(facts.hint("merge"), "query_id", "left").union(
        healthy_runs.join(unmatched_facts, "query_id", "left")
    )


def model_health(
    runs: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    run_count: int | None = None,
) -> DataFrame:
    """Build the health mart: reliability, duration, cost, spill, slowdown and score per group.

    Passing a known `run_count` avoids a shuffle of the runs and never changes the result.
    """
    totals = compute_model_p95_duration(runs, _health_aggregates(as_of), run_count)
    return _with_health_score(totals, settings).selectExpr(*schemas.MODEL_HEALTH.names)


def health_scores(
    runs: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the health mart in a single pass by omitting p95, which most reports do not need."""
    totals = (
        filter_model_runs(runs).groupBy(*HEALTH_KEYS).agg(*_health_aggregates(as_of))
    )
    columns = [
        name for name in schemas.MODEL_HEALTH.names if name != "p95_elapsed_seconds"
    ]
    return _with_health_score(totals, settings).selectExpr(*columns)


def compute_model_p95_duration(
    runs: DataFrame,
    extra_aggregates: Sequence[Column] = (),
    run_count: int | None = None,
) -> DataFrame:
    """Compute the exact p95 duration and any `extra_aggregates` for each health group."""
    duration_col = "total_elapsed_seconds"
    output_col = "p95_elapsed_seconds"
    runs = filter_model_runs(runs)
    return exact_percentile(
        runs, HEALTH_KEYS, duration_col, 0.95, output_col, extra_aggregates, run_count
    )


def aggregate_daily_totals(runs: DataFrame) -> DataFrame:
    """Compute partial aggregates per health group and day that can be merged over any date range."""
    duration_col = "total_elapsed_seconds"
    return (
        filter_model_runs(runs)
        .groupBy(*HEALTH_KEYS, "run_date")
        .agg(
            *model_run_counts(),
            *model_spill_and_queue_counts(),
            *model_activity_span(),
            F.max(duration_col).alias("max_elapsed_seconds"),
            F.min(duration_col).alias("min_elapsed_seconds"),
            SECONDS.total_units(duration_col).alias("millis"),
            count(duration_col).alias("timed"),
            GIGABYTES.total_units("gb_scanned").alias("gb_units"),
            count("gb_scanned").alias("scans"),
        )
    )


def get_window_starts(as_of: datetime) -> list[datetime]:
    """Return the start time of each trailing-average window."""
    return [to_naive_utc(as_of) - timedelta(days=days) for days in _TRAILING_DAYS]


def filter_window_boundary_runs(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the runs on each trailing window's start date, which it only partially covers."""
    return runs.filter(
        col("run_date").isin([start.date() for start in get_window_starts(as_of)])
    )


def build_health_from_totals(
    daily_totals: DataFrame,
    duration_counts: DataFrame,
    boundary_runs: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the health mart from `aggregate_daily_totals`, the `count` of each duration per group,
    and `filter_window_boundary_runs`. In the union, a null `start_time` marks a daily total.
    """
    trailing_aggregates = []
    for days, start in zip(_TRAILING_DAYS, get_window_starts(as_of), strict=True):
        start_date = f"DATE '{start.date()}'"
        in_window = (
            f"if(start_time IS NULL, run_date > {start_date},"
            f" run_date = {start_date} AND start_time >= {timestamp_literal_sql(start)})"
        )
        window_sums = (
            f"sum(if({in_window}, {name}, NULL)) AS {name}_{days}d"
            for name in _DURATION_TOTALS
        )
        trailing_aggregates += map(expr, window_sums)
    boundary_durations = filter_model_runs(boundary_runs).selectExpr(
        *HEALTH_KEYS,
        "run_date",
        "start_time",
        f"rint(total_elapsed_seconds * {SECONDS.scale}) AS millis",
        "bigint(total_elapsed_seconds IS NOT NULL) AS timed",
    )
    full_day_sums = (
        f"sum(if(start_time IS NULL, {name}, NULL))" for name in _DURATION_TOTALS
    )
    totals = (
        daily_totals.unionByName(boundary_durations, allowMissingColumns=True)
        .groupBy(*HEALTH_KEYS)
        .agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in _MERGE_AGGREGATIONS.items()
            ),
            SECONDS.mean_of(*full_day_sums).alias("avg_elapsed_seconds"),
            GIGABYTES.mean_of("sum(gb_units)", "sum(scans)").alias("avg_gb_scanned"),
            (F.sum("gb_units") / GIGABYTES.scale).alias("total_gb_scanned"),
            *trailing_aggregates,
        )
    )
    # Each group's aggregation buffer holds one entry per distinct millisecond duration, not per run.
    p95 = percentile("total_elapsed_seconds", 0.95, col("count")).alias(
        "p95_elapsed_seconds"
    )
    with_p95 = join_null_safe(
        totals, duration_counts.groupBy(*HEALTH_KEYS).agg(p95), HEALTH_KEYS
    )
    return _with_health_score(with_p95, settings).selectExpr(
        *schemas.MODEL_HEALTH.names
    )


def with_incident_counts(health: DataFrame, categorised: DataFrame) -> DataFrame:
    """Add `incident_count`: the number of runs or incidents per group with a `failure_category`."""
    counts = (
        filter_model_runs(categorised)
        .groupBy(*HEALTH_KEYS)
        .agg(count("failure_category").alias("incident_count"))
    )
    return join_null_safe(health, counts, HEALTH_KEYS, "left").fillna(
        {"incident_count": 0}
    )


def daily_health_history(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each group's end-of-day health score for every day on which it ran.

    Runs are pre-aggregated by day, so window partitions hold one row per day at any run volume.
    """
    daily_totals = (
        filter_model_runs(runs)
        .groupBy(*HEALTH_KEYS, "run_date")
        .agg(
            count("*").alias("total_runs"),
            count_if("is_success").alias("total_successes"),
            count_if("has_spill").alias("spill_run_count"),
            SECONDS.total_units("total_elapsed_seconds").alias("millis"),
            count("total_elapsed_seconds").alias("timed"),
        )
    )
    date_window = Window.partitionBy(*HEALTH_KEYS).orderBy(unix_date("run_date"))
    cumulative = {
        name: F.sum(name).over(date_window)
        for name in ("total_runs", "total_successes", "spill_run_count")
    }
    trailing = {
        f"{name}_{days}d": F.sum(name).over(date_window.rangeBetween(1 - days, 0))
        for days in _TRAILING_DAYS
        for name in ("millis", "timed")
    }
    return _with_health_score(
        daily_totals.withColumns(cumulative | trailing), settings
    ).select(
        *HEALTH_KEYS,
        "run_date",
        "total_runs",
        "success_rate_pct",
        "spill_run_count",
        "avg_elapsed_last_7d",
        "avg_elapsed_last_30d",
        "is_slowing_down",
        "health_score",
    )


def model_run_counts() -> list[Column]:
    """Return aggregates that count total, failed and successful runs."""
    return [
        count("*").alias("total_runs"),
        count_if("is_failure").alias("total_failures"),
        count_if("is_success").alias("total_successes"),
    ]


def model_duration_stats() -> list[Column]:
    """Return aggregates for the average, maximum and minimum duration, including failed runs."""
    duration_col = "total_elapsed_seconds"
    return [
        SECONDS.mean(duration_col).alias("avg_elapsed_seconds"),
        F.max(duration_col).alias("max_elapsed_seconds"),
        F.min(duration_col).alias("min_elapsed_seconds"),
    ]


def model_scan_cost() -> list[Column]:
    """Return aggregates for the average and total gigabytes scanned."""
    return [
        GIGABYTES.mean("gb_scanned").alias("avg_gb_scanned"),
        GIGABYTES.sum("gb_scanned").alias("total_gb_scanned"),
    ]


def model_spill_and_queue_counts() -> list[Column]:
    """Return aggregates that count runs with a spill and runs with a queue wait."""
    return [
        count_if("has_spill").alias("spill_run_count"),
        count_if("had_queue_wait").alias("queue_wait_count"),
    ]


def model_activity_span() -> list[Column]:
    """Return aggregates for the latest and earliest `start_time`."""
    return [
        F.max("start_time").alias("last_run_at"),
        F.min("start_time").alias("first_run_at"),
    ]


def model_success_rate(totals: DataFrame) -> DataFrame:
    """Add `success_rate_pct`, rounded to one decimal place."""
    rate = expr("round(try_divide(100 * total_successes, total_runs), 1)")
    return totals.withColumn("success_rate_pct", rate)


def model_trailing_averages(totals: DataFrame) -> DataFrame:
    """Add the 7- and 30-day average durations; null if no run in the window has a duration."""
    averages = {
        f"avg_elapsed_last_{days}d": SECONDS.mean_of(
            f"millis_{days}d", f"timed_{days}d"
        )
        for days in _TRAILING_DAYS
    }
    return totals.withColumns(averages)


def model_slowdown(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `is_slowing_down`: whether the 7-day to 30-day average ratio exceeds `slowdown_ratio`.

    The averages are cross-multiplied as integers, so rounding error cannot flag a ratio that is
    exactly at the threshold.
    """
    ratio = Fraction(str(settings.slowdown_ratio))
    recent = f"CAST(millis_7d AS DECIMAL(38, 0)) * timed_30d * {ratio.denominator}"
    baseline = f"CAST(millis_30d AS DECIMAL(38, 0)) * timed_7d * {ratio.numerator}"
    return totals.withColumn(
        "is_slowing_down", expr(f"({recent} > {baseline}) IS TRUE")
    )


def _health_aggregates(as_of: datetime) -> list[Column]:
    return [
        *model_run_counts(),
        *model_duration_stats(),
        *model_scan_cost(),
        *model_spill_and_queue_counts(),
        *model_activity_span(),
        *_trailing_aggregates(as_of),
    ]


def _trailing_aggregates(as_of: datetime) -> list[Column]:
    totals = []
    for days in _TRAILING_DAYS:
        window_start = timestamp_literal_sql(as_of - timedelta(days=days))
        duration_expr = f"if(start_time >= {window_start}, total_elapsed_seconds, NULL)"
        totals.append(SECONDS.total_units(duration_expr).alias(f"millis_{days}d"))
        totals.append(expr(f"count({duration_expr}) AS timed_{days}d"))
    return totals


def _with_health_score(totals: DataFrame, settings: Settings) -> DataFrame:
    """Add the derived metrics and `health_score`. The score is not clamped at zero."""
    penalties = (
        f"if(spill_run_count > 0, {settings.spill_penalty}, 0)"
        f" + if(is_slowing_down, {settings.slowdown_penalty}, 0)"
    )
    return (
        totals.transform(model_success_rate)
        .transform(model_trailing_averages)
        .transform(model_slowdown, settings)
        .withColumn("health_score", expr(f"round(success_rate_pct - ({penalties}), 1)"))
    )
