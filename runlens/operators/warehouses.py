"""Warehouse load metrics: spill, queueing, contention and scan spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from runlens.functions.numbers import GIGABYTES, SECONDS
from runlens.functions.times import epoch_micros, from_epoch_micros
from runlens.operators import staging
from runlens.operators.ordering import with_prefix_sums, with_preceding_values
from runlens.operators.percentiles import exact_percentile
from runlens.session import as_work_table, cut_lineage
from runlens.settings import DEFAULTS, Settings

EFFICIENCY_INPUTS = (
    "warehouse_name",
    "warehouse_size",
    "has_spill",
    "had_queue_wait",
    "queued_overload_seconds",
    "gb_scanned",
    "total_elapsed_seconds",
    "partitions_scanned",
    "partitions_total",
)
HOURLY_LOAD_INPUTS = (
    "warehouse_name",
    "run_hour",
    "is_failure",
    "slow_run_flag",
    "has_spill",
    "had_queue_wait",
    "total_elapsed_seconds",
    "gb_scanned",
)
_SCAN_COLUMNS = (
    "query_id",
    "dbt_model_name",
    "start_time",
    "is_full_refresh",
    "bytes_scanned",
)
SPIKE_INPUTS = (*_SCAN_COLUMNS, "dbt_resource_type", "is_success")

# One hour in microseconds.
_MICROS_PER_HOUR = 3600 * 10**6


def warehouse_efficiency(runs: DataFrame) -> DataFrame:
    """Compute spill and queue rates, partition pruning and p95 duration per warehouse and size."""
    keys = ("warehouse_name", "warehouse_size")
    scanned = col("partitions_scanned")
    total = col("partitions_total")
    scan_share = try_divide(
        F.sum(when(total.isNotNull(), scanned)), F.sum(when(scanned.isNotNull(), total))
    )
    metrics = (
        count("*").alias("run_count"),
        (count_if("has_spill") / count("*")).alias("spill_share"),
        (count_if("had_queue_wait") / count("*")).alias("queue_wait_share"),
        SECONDS.sum("queued_overload_seconds").alias("queued_seconds"),
        GIGABYTES.sum("gb_scanned").alias("gb_scanned"),
        scan_share.alias("partition_scan_share"),
    )
    duration_col = "total_elapsed_seconds"
    p95_col = "p95_elapsed_seconds"
    return exact_percentile(
        runs, keys, duration_col, 0.95, p95_col, along_with=metrics
    ).selectExpr("* EXCEPT (partition_scan_share)", "partition_scan_share")


def hourly_warehouse_load(runs: DataFrame) -> DataFrame:
    """Aggregate run and issue counts, elapsed time and GB scanned per warehouse and start hour."""
    return runs.groupBy("warehouse_name", "run_hour").agg(
        count("*").alias("run_count"),
        count_if("is_failure").alias("failure_count"),
        count("slow_run_flag").alias("slow_count"),
        count_if("has_spill").alias("spill_count"),
        count_if("had_queue_wait").alias("queue_wait_count"),
        SECONDS.sum("total_elapsed_seconds").alias("elapsed_seconds"),
        GIGABYTES.sum("gb_scanned").alias("gb_scanned"),
    )


def attribute_warehouse_time(
    history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute daily warehouse busy time to nodes, split evenly among concurrent statements.

    Non-run statements are grouped into a row with null type and name. To avoid a self-join, a
    virtual clock advances at a rate of 1 / concurrency, and a statement's share is the clock delta
    between its start and end. The clock resets hourly, so a window partition holds only one hour
    of distinct timestamps regardless of warehouse load.
    """
    node_keys = ["dbt_resource_type", "dbt_model_name"]
    valid_history = history.filter(
        "warehouse_name IS NOT NULL AND end_time > start_time"
    )
    statements = (
        staging.parse_query_tag(valid_history)
        .withColumns(
            {name: when(staging.is_run(settings), col(name)) for name in node_keys}
        )
        .withColumns(
            {bound: epoch_micros(col(f"{bound}_time")) for bound in ("start", "end")}
        )
    )
    event_keys = ["warehouse_name", "hour", "time"]
    events = as_work_table(
        staging.deduplicate_statements(
            statements, ["warehouse_name", *node_keys, "start", "end"]
        )
        .selectExpr(
            "*",
            f"explode(sequence(start - pmod(start, {_MICROS_PER_HOUR}), end - 1, {_MICROS_PER_HOUR})) hour",
        )
        .selectExpr(
            "*",
            f"""stack(2,
                greatest(start - hour, 0), 1, start >= hour OR pmod(hour, 24 * {_MICROS_PER_HOUR}) = 0,
                least(end - hour, {_MICROS_PER_HOUR}), -1, false) AS (time, step, is_first_of_day)""",
        )
        .groupBy(*event_keys, *node_keys)
        .agg(
            F.sum("step").alias("step"), count_if("is_first_of_day").alias("statements")
        )
    )
    window_sql = "OVER (PARTITION BY warehouse_name, hour ORDER BY time)"
    virtual_clocks = (
        events.groupBy(event_keys)
        .agg(F.sum("step").alias("step"))
        .selectExpr(
            "*",
            f"try_divide(time - lag(time) {window_sql}, sum(step) {window_sql} - step) tick",
        )
        .selectExpr(*event_keys, f"sum(coalesce(tick, 0)) {window_sql} AS clock")
    )
    usage_date = from_epoch_micros(col("hour")).cast("date").alias("usage_date")
    return (
        events.join(virtual_clocks, event_keys)
        .groupBy("warehouse_name", usage_date, *node_keys)
        .agg(
            F.sum("statements").alias("statement_count"),
            expr("-sum(step * time) / 1000000 AS active_seconds"),
            expr("-sum(step * clock) / 1000000 AS attributed_seconds"),
        )
    )


def queued_run_contention(
    history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the other statements active on the same warehouse when each queued run started.

    A sweep line avoids self-joining overlapping statements: starts count +1, ends count -1, and
    the running sum in time order is the number of active statements. Each warehouse's deltas sum
    to zero, so a single running sum works across all warehouses.
    """
    flagged = (
        staging.parse_query_tag(history)
        .transform(staging.durations_to_seconds)
        .transform(staging.queue_wait_flag, settings)
        .withColumn("is_run", coalesce(staging.is_run(settings), lit(False)))
        .withColumn("is_waiting", expr("is_run AND had_queue_wait"))
        .withColumn(
            "span",
            expr("if(end_time > start_time AND isnotnull(warehouse_name), 1, 0)"),
        )
    )
    output_cols = [
        "dbt_model_name",
        "warehouse_name",
        "start_time",
        "queued_overload_seconds",
    ]
    statements = cut_lineage(
        staging.deduplicate_statements(
            flagged, [*output_cols, "end_time", "is_run", "is_waiting", "span"]
        )
    )

    deltas = (
        statements.filter("span = 1 OR is_waiting")
        .selectExpr(
            "warehouse_name",
            "is_run",
            "stack(2, start_time, span, is_waiting, end_time, -span, false) AS (time, step, asked)",
        )
        .groupBy("warehouse_name", "time")
        .agg(
            F.sum("step").alias("step"),
            F.sum(expr("if(is_run, 0, step)")).alias("foreign_step"),
            bool_or("asked").alias("asked"),
        )
    )
    prefix_sum_cols = {"earlier": "step", "earlier_foreign": "foreign_step"}
    concurrency = (
        with_prefix_sums(deltas, ["warehouse_name", "time"], prefix_sum_cols)
        .filter("asked")
        .selectExpr(
            "warehouse_name",
            "time AS start_time",
            "earlier + step AS active",
            "earlier_foreign + foreign_step AS active_foreign",
        )
    )
    return (
        statements.filter("is_waiting")
        .join(concurrency, ["warehouse_name", "start_time"], "left")
        .selectExpr(
            "query_id",
            *output_cols,
            "coalesce(active - span, 0) AS active_statements",
            "coalesce(active_foreign, 0) AS active_foreign",
        )
    )


def cost_spike_runs(
    runs: DataFrame,
    factor: float = 3,
    history_runs: int = 20,
    min_history_runs: int = 5,
) -> DataFrame:
    """Return successful model runs that scanned over `factor` times the median of prior runs."""
    scans = (
        staging.filter_model_runs(runs)
        .filter("is_success AND bytes_scanned > 0 AND dbt_model_name IS NOT NULL")
        .select(*_SCAN_COLUMNS)
    )
    has_history = size("earlier") >= min_history_runs
    median_sql = "(double(earlier[(size(earlier) - 1) div 2]) + earlier[size(earlier) div 2]) / 2"
    return (
        with_preceding_values(
            scans,
            keys=["dbt_model_name"],
            order=["start_time", "query_id"],
            column="bytes_scanned",
            reach=history_runs,
            name="earlier",
        )
        .withColumn("earlier", when(has_history, sort_array("earlier")))
        .withColumn("baseline_bytes", expr(median_sql))
        .filter(col("bytes_scanned") > factor * col("baseline_bytes"))
        .withColumn("spike_ratio", expr("bytes_scanned / baseline_bytes"))
        .drop("earlier")
    )
