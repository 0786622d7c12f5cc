"""Approximate aggregates from mergeable, bounded-size sketches, for datasets too large to sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    percentile_approx,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from runlens import schemas
from runlens.functions.times import explode_periods
from runlens.operators.marts import HEALTH_KEYS
from runlens.operators.staging import filter_model_runs

DURATION_SKETCH_SCHEMA = schemas.build_schema(
    warehouse_name=schemas.TEXT, run_date=schemas.DATE, durations=BinaryType()
)

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2 ** 14 registers give distinct counts a standard error of 0.8% in 8 KB.
_HLL_BITS = 14
# Keeps the rank error below 0.3% while retaining at most about 3,000 values per sketch.
_KLL_SIZE = 1000


def approx_model_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 run duration for each health group."""
    percentiles = percentile_approx(
        "total_elapsed_seconds", [0.5, 0.95, 0.99], _RANK_ACCURACY
    )
    return (
        filter_model_runs(runs)
        .groupBy(*HEALTH_KEYS)
        .agg(
            count("total_elapsed_seconds").alias("timed_runs"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p95_seconds"),
            percentiles[2].alias("p99_seconds"),
        )
    )


def build_daily_duration_sketches(runs: DataFrame) -> DataFrame:
    """Build a KLL sketch (Karnin, Lang and Liberty, 2016) of durations per warehouse and date."""
    return (
        runs.filter("total_elapsed_seconds IS NOT NULL")
        .groupBy("warehouse_name", "run_date")
        .agg(
            kll_sketch_agg_double("total_elapsed_seconds", _KLL_SIZE).alias("durations")
        )
    )


def rolling_p95(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the p95 duration over the trailing `days` for each input warehouse and date."""
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(days - 1)))
        )
        .groupBy("warehouse_name", date_add("run_date", "days_later").alias("run_date"))
        .agg(
            kll_merge_agg_double("durations", _KLL_SIZE).alias("durations"),
            (F.min("days_later") == 0).alias("ran_that_day"),
        )
        .filter("ran_that_day")
        .selectExpr(
            "warehouse_name",
            "run_date",
            "kll_sketch_get_n_double(durations) AS window_runs",
            "kll_sketch_get_quantile_double(durations, 0.95) AS p95_seconds",
        )
    )


def approx_activity_counts(runs: DataFrame) -> DataFrame:
    """Estimate distinct invocations, failed invocations and nodes per day, week and month."""
    invocation_id = col("dbt_invocation_id")
    distinct_columns = {
        "invocations": invocation_id,
        "failed_invocations": when(col("is_failure"), invocation_id),
        "active_nodes": col("dbt_model_name"),
    }
    # HLL sketches ignore empty strings, so prefix every value with a character.
    sketches = [
        hll_sketch_agg(concat(lit("="), column), _HLL_BITS).alias(name)
        for name, column in distinct_columns.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in distinct_columns
    ]
    return (
        runs.groupBy("run_date")
        .agg(count("*").alias("runs"), *sketches)
        .select("*", explode_periods(col("run_date")))
        .groupBy("grain", "period_start")
        .agg(F.sum("runs").alias("run_count"), *estimates)
    )
