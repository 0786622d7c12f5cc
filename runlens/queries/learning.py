"""Queries that train models on data before a cutoff and apply them to later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.learning import durations, failures
from runlens.operators import precedents
from runlens.plans import training
from runlens.queries.inputs import Inputs

TRAINING_CUTOFF = datetime(2024, 3, 1)


def learn_incident_categories(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Classify every incident with a model trained on reviewed incidents before `cutoff`."""
    inputs = Inputs(spark, source_dir)
    incidents = inputs.candidates()
    reviews = inputs.source("incident_reviews")
    return training.train_category_model(
        inputs.new_store(), incidents, reviews, cutoff
    ).predictions


def predict_run_duration(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of each model run after `cutoff` and flag unusually slow runs."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(durations.INPUTS)
    return training.train_duration_model(inputs.new_store(), runs, cutoff).predictions


def predict_run_failure(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each model run after `cutoff`, as of its start time."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(failures.INPUTS)
    return training.train_failure_model(inputs.new_store(), runs, cutoff).predictions


def similar_reviewed_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each failure without a review note, return the fix of the most similar failure with one."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(["is_failure", "error_message"])
    return precedents.similar_reviewed_failures(runs, inputs.source("incident_reviews"))
