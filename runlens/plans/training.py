"""Train predictors on historical data, persist them, and backtest them on later data."""

import json
import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from runlens.functions.times import timestamp_literal
from runlens.learning import categories, durations, failures
from runlens.operators.incidents import incident_description
from runlens.operators.reviews import reviewed_categories
from runlens.operators.staging import filter_succeeded_or_failed_runs, filter_model_runs
from runlens.session import cut_lineage
from runlens.sources.store import Store

_logger = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """A model's predictions and its evaluation metrics on the rows after the cutoff."""

    predictions: DataFrame
    quality: dict[str, float | None]


def train_category_model(
    store: Store, incidents: DataFrame, reviews: DataFrame, cutoff: datetime
) -> Backtest:
    """Train a category classifier on labelled incidents before `cutoff`, then classify all incidents."""
    is_training = isnotnull("reviewed_category") & (
        col("start_time") < timestamp_literal(cutoff)
    )
    labelled = cut_lineage(
        incidents.join(reviewed_categories(reviews), "query_id", "left").withColumn(
            "is_training", is_training
        )
    )
    model = categories.fit(labelled.filter("is_training"))
    _save_model(store, "categories", model)
    columns = (
        "query_id",
        "reviewed_category",
        "is_training",
        "predicted_category",
        "confidence",
    )
    predictions = cut_lineage(categories.predict(model, labelled).select(*columns))
    metrics = categories.evaluate(predictions.filter("NOT is_training"))
    return Backtest(predictions, _record_metrics(store, "categories", metrics))


def load_category_model(store: Store) -> PipelineModel | None:
    """Load the classifier saved by `train_category_model`, if any."""
    return _load_model(store, "categories")


def train_description_model(store: Store, reviews: DataFrame) -> None:
    """Train a category classifier on the descriptions of stored incidents labelled in `reviews`."""
    descriptions = incident_description(store.incidents.read())
    labelled = descriptions.join(reviewed_categories(reviews), "query_id")
    model = categories.fit(
        cut_lineage(
            categories.parse_description_features(labelled, "reviewed_category")
        )
    )
    _save_model(store, "descriptions", model)


def load_description_model(store: Store) -> PipelineModel | None:
    """Load the classifier saved by `train_description_model`, if any."""
    return _load_model(store, "descriptions")


def train_duration_model(store: Store, runs: DataFrame, cutoff: datetime) -> Backtest:
    """Train a duration model on runs started before `cutoff`, then predict later run durations."""
    timed_runs = durations.filter_timed_successes(runs)
    is_training = col("start_time") < timestamp_literal(cutoff)
    model = _stored(store, "durations", durations.fit(timed_runs.filter(is_training)))
    predictions = cut_lineage(durations.predict(model, timed_runs.filter(~is_training)))
    return Backtest(
        predictions,
        _record_metrics(store, "durations", durations.evaluate(predictions)),
    )


def train_failure_model(store: Store, runs: DataFrame, cutoff: datetime) -> Backtest:
    """Train a failure risk model on runs logged before `cutoff`, then score runs that start later."""
    features = cut_lineage(
        failures.with_last_outcome(
            filter_succeeded_or_failed_runs(filter_model_runs(runs))
        )
    )
    train_runs = features.filter(col("logged_at") < timestamp_literal(cutoff))
    model = _stored(store, "failures", failures.fit(train_runs))
    test_runs = features.filter(col("start_time") >= timestamp_literal(cutoff))
    predictions = cut_lineage(failures.predict(model, test_runs))
    return Backtest(
        predictions, _record_metrics(store, "failures", failures.evaluate(predictions))
    )


def _get_artifact_path(store: Store, predictor: str, artifact: str) -> str:
    return store.location(f"predictors/{predictor}/{artifact}")


def _save_model(store: Store, predictor: str, model: PipelineModel | None) -> None:
    """Save a new model version. Running jobs keep using the previous one until the write completes."""
    if model is not None:
        version = f"model-{uuid.uuid4().hex}"
        model.save(_get_artifact_path(store, predictor, version))
        store.progress.update(**{f"{predictor}_model": version})


def _load_model(store: Store, predictor: str) -> PipelineModel | None:
    version = store.progress.read().get(f"{predictor}_model")
    return version and PipelineModel.load(_get_artifact_path(store, predictor, version))


def _stored(store: Store, predictor: str, model: DataFrame) -> DataFrame:
    location = _get_artifact_path(store, predictor, "model")
    model.write.mode("overwrite").parquet(location)
    return store.spark.read.schema(model.schema).parquet(location)


def _record_metrics(store: Store, predictor: str, metrics: dict) -> dict:
    """Log the evaluation metrics and write them next to the model as a single line of JSON."""
    metrics_json = json.dumps(metrics)
    _logger.info(
        "Quality of the %s predictor after the cutoff: %s", predictor, metrics_json
    )
    report = store.spark.range(1, numPartitions=1).select(lit(metrics_json))
    report.write.mode("overwrite").text(_get_artifact_path(store, predictor, "quality"))
    return metrics
