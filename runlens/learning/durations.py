"""Run duration prediction, for comparing each dbt model against its own baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, log1p

from runlens.learning.shrunk_means import ShrunkMeans
from runlens.operators.staging import filter_model_runs

UNUSUALLY_SLOW_FACTOR = 3

# Use only features known before a run starts. Durations are averaged as ln(1 + seconds).
_PREDICTOR = ShrunkMeans(
    levels=(
        ("query_type",),
        ("dbt_model_name",),
        ("is_full_refresh", "warehouse_size"),
    ),
    prior_weight=0.5,
)

INPUTS = (
    "query_type",
    "dbt_model_name",
    "is_full_refresh",
    "warehouse_size",
    "dbt_resource_type",
    "is_success",
    "start_time",
    "total_elapsed_seconds",
)


def filter_timed_successes(runs: DataFrame) -> DataFrame:
    """Return successful model runs with a valid, non-negative duration."""
    return filter_model_runs(runs).filter("is_success AND total_elapsed_seconds >= 0")


def fit(training_df: DataFrame) -> DataFrame:
    """Train on `filter_timed_successes` output. Materialize the result before predicting."""
    return _PREDICTOR.fit(training_df, "log1p(total_elapsed_seconds)")


def predict(model: DataFrame, runs: DataFrame) -> DataFrame:
    """Predict each run's `expected_seconds` and flag runs that took over three times as long."""
    slow_threshold = UNUSUALLY_SLOW_FACTOR * col("expected_seconds")
    return (
        _PREDICTOR.predict(model, runs, "estimate")
        .select(
            "query_id",
            "dbt_model_name",
            "total_elapsed_seconds",
            expm1("estimate").alias("expected_seconds"),
        )
        .withColumn("is_unusually_slow", col("total_elapsed_seconds") > slow_threshold)
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the run count and the mean absolute error in ln(1 + seconds)."""
    error = F.abs(log1p("total_elapsed_seconds") - log1p("expected_seconds"))
    metrics = predictions.agg(
        count("*").alias("runs"), avg(error).alias("mean_log_error")
    )
    return metrics.first().asDict()
