"""Queries that stage the sources and build the marts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runlens import schemas
from runlens.operators import incidents, marts, relational, staging, workload
from runlens.plans import enrichment, loads, refresh, restatements
from runlens.queries.inputs import AS_OF, LOAD_TIMES, Inputs
from runlens.sources import event_log
from runlens.sources.catalog import register_temp_view


def stage_query_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every run in the query log with typed columns and derived flags."""
    return Inputs(spark, source_dir).staged_store().staged_runs.read()


def stage_first_load(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the initial load of the staging table from the last 30 days of the query log."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    loads.load_staged_runs(store, inputs.log(), as_of)
    return store.staged_runs.read()


def stage_incremental_load(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Load the staging table incrementally, reading only runs after its high-water mark."""
    return stage_overlap_load(spark, source_dir, load_times, overlap=timedelta(0))


def stage_overlap_load(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    overlap: timedelta = refresh.DEFAULT_OVERLAP,
) -> DataFrame:
    """Load the staging table incrementally, with an overlap window for late-arriving runs."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    for load_time in load_times:
        loads.load_staged_runs(store, inputs.log_at(load_time), load_time, overlap)
    return store.staged_runs.read()


def upsert_staged_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the restated log rows into the staging table."""
    inputs = Inputs(spark, source_dir)
    store = inputs.staged_store()
    batch = restatements.restated_runs(store, inputs.source("query_resends"))
    restatements.merge_staged_runs(store, batch)
    return store.staged_runs.read()


def run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the run-level mart: every run with its incident category, if any."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    enrichment.append_new_incidents(
        store, inputs.candidates(), incidents.rules_advisor, AS_OF
    )
    refresh.rebuild_run_metrics(store, inputs.runs(schemas.METRIC_RUNS.names))
    return store.run_metrics.read()


def model_health(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Materialize the health mart: metrics and a score per model, materialization and warehouse."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    refresh.rebuild_model_health(store, inputs.runs(marts.HEALTH_INPUTS), as_of)
    return store.model_health.read()


def build_all_models(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build all models for an initial deployment and return a build report."""
    inputs = Inputs(spark, source_dir)
    return refresh.build_all_models(inputs.new_store(), inputs.sources, as_of)


def stage_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the temp view `staged_franchise`: owners and their contact details."""
    franchise = Inputs(spark, source_dir).source("franchise")
    return register_temp_view(workload.stage_franchise(franchise), "staged_franchise")


def stage_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the temp view `staged_orders`: orders with a positive total, and their month."""
    orders = Inputs(spark, source_dir).source("order_header")
    return register_temp_view(workload.stage_order_header(orders), "staged_orders")


def filter_by_id(
    spark: SparkSession, source_dir: str, column: str = "truck_id", value: int = 1
) -> DataFrame:
    """Register the temp view `selected_orders`: staged orders where `column` equals `value`."""
    filtered_orders = relational.filter_by_id(
        stage_order_header(spark, source_dir), column, value
    )
    return register_temp_view(filtered_orders, "selected_orders")


def union_log_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the original and restated log rows into a single audit trail."""
    inputs = Inputs(spark, source_dir)
    source_dfs = [
        inputs.source(name).withColumn("source_table", lit(name))
        for name in ("query_history", "query_resends")
    ]
    return relational.union_all(*source_dfs)


def build_query_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the JSON query tag for each planned node run."""
    nodes = Inputs(spark, source_dir).source("node_runs")
    return staging.build_query_tag(nodes).select("node_run_id", "query_tag")


def history_from_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert Spark event logs to query history rows."""
    return event_log.build_query_history(
        Inputs(spark, source_dir).source("spark_event_lines")
    )


def event_log_model_health(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute health metrics for tagged Spark jobs directly from their event logs."""
    history = history_from_event_log(spark, source_dir)
    return marts.model_health(
        staging.stage_query_history(history, marts.HEALTH_INPUTS), as_of
    )
