"""Queries that replay a stored log through a streaming job in micro-batches, with a restart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import marts, search
from runlens.plans.search_index import StoredIndex
from runlens.queries.inputs import AS_OF, Inputs
from runlens.session import new_work_dir
from runlens.streaming.monitors import FailureBurstsJob, HourlyLoadJob, ModelStatusJob
from runlens.streaming.refresh import (
    IncidentFeedJob,
    IncidentSearchJob,
    RefreshJob,
    StagedRunsJob,
)
from runlens.streaming.replay import replay_log
from runlens.streaming.runner import StreamJob


def streaming_refresh(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh staged runs, incidents and both marts; return model health with incident counts."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    health = _replay(inputs, RefreshJob(store, inputs.advisor(), as_of))
    return marts.with_incident_counts(health, store.incidents.read())


def stream_staged_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the query log stream, writing each run exactly once."""
    inputs = Inputs(spark, source_dir)
    return _replay(inputs, StagedRunsJob(inputs.new_store()))


def stream_incident_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish each incident exactly once on arrival, with its category and fix."""
    inputs = Inputs(spark, source_dir)
    return _replay(inputs, IncidentFeedJob(inputs.new_store(), inputs.advisor()))


def stream_hourly_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain hourly counts of runs, failures, slow runs, spills and queue waits per warehouse."""
    inputs = Inputs(spark, source_dir)
    return _replay(inputs, HourlyLoadJob(inputs.new_store()))


def stream_model_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track currently failing models, when they began failing and their consecutive failures."""
    inputs = Inputs(spark, source_dir)
    return _replay(inputs, ModelStatusJob(inputs.new_store()))


def stream_failure_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group incoming failures into bursts per warehouse, so one outage raises one alert."""
    inputs = Inputs(spark, source_dir)
    return _replay(inputs, FailureBurstsJob(inputs.new_store()))


def stream_incident_search(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally update the incident table and its search index, then run the saved searches."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    _replay(inputs, IncidentSearchJob(store, inputs.advisor(), as_of))
    return search.search_incidents(
        StoredIndex(store).read(), inputs.source("search_requests")
    )


def _replay(inputs: Inputs, job: StreamJob) -> DataFrame:
    replay_log(
        inputs.source("query_history"), job, new_work_dir(inputs.spark, "replay")
    )
    return job.result()
