"""Failure prediction for dbt model runs, using only features known at start time."""

from datetime import timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, stack

from runlens.functions.times import epoch_micros, ceil_to_interval_micros
from runlens.learning.shrunk_means import ShrunkMeans
from runlens.operators.relational import join_null_safe

INPUTS = (
    "query_type",
    "dbt_model_name",
    "dbt_resource_type",
    "execution_status",
    "is_failure",
    "start_time",
    "logged_at",
)

# Failures come in streaks, so the last known outcome is more predictive than the long-run rate.
_PREDICTOR = ShrunkMeans(
    levels=(("query_type",), ("last_failed",), ("dbt_model_name",)), prior_weight=15
)

_SNAPSHOT_INTERVAL = timedelta(minutes=5)


def with_last_outcome(runs: DataFrame) -> DataFrame:
    """Add `last_failed`: whether the model's latest run logged before this run's start failed.

    Outcomes are aggregated into five-minute snapshots, and a run uses only those strictly before
    its start. This limits each model's window to one row per snapshot, regardless of run count.
    """
    snapshot_keys = ("dbt_model_name", "tick")
    start_tick = ceil_to_interval_micros(col("start_time"), _SNAPSHOT_INTERVAL)
    # Prevent label leakage from rows whose `logged_at` precedes their own `start_time`.
    available_tick = ceil_to_interval_micros(
        greatest("logged_at", "start_time"), _SNAPSHOT_INTERVAL
    )
    # Encode as one integer that sorts by start time, with the failure flag in the lowest bit.
    encoded_outcome = epoch_micros(col("start_time")) * 2 + col("is_failure").cast(
        "long"
    )
    events = stack(lit(2), available_tick, encoded_outcome, start_tick, lit(None))
    preceding_window = (
        Window.partitionBy("dbt_model_name")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshots = (
        runs.select("dbt_model_name", events.alias("tick", "outcome"))
        .groupBy(*snapshot_keys)
        .agg(F.max("outcome").alias("outcome"))
        .select(
            *snapshot_keys,
            (F.max("outcome").over(preceding_window) % 2 != 0).alias("last_failed")
        )
    )
    return join_null_safe(
        runs.withColumn("tick", start_tick), snapshots, snapshot_keys
    ).drop("tick")


def fit(training_df: DataFrame) -> DataFrame:
    """Train on `with_last_outcome` output. Materialize the result before predicting."""
    return _PREDICTOR.fit(training_df, "int(is_failure)")


def predict(model: DataFrame, runs: DataFrame) -> DataFrame:
    """Predict `failure_risk`, between 0 and 1, for each row of `with_last_outcome` output."""
    return _PREDICTOR.predict(model, runs, "failure_risk").select(
        "query_id", "dbt_model_name", "is_failure", "failure_risk"
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return run and failure counts and the ROC AUC, which is None unless both classes occur."""
    run_count, failure_count = predictions.agg(
        count("*"), count_if("is_failure")
    ).first()
    auc = None
    if 0 < failure_count < run_count:
        scored = predictions.selectExpr(
            "failure_risk AS rawPrediction", "int(is_failure) AS label"
        )
        auc = BinaryClassificationEvaluator().evaluate(scored)
    return {"runs": run_count, "failures": failure_count, "area_under_roc": auc}
