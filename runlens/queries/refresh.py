"""Queries that replay refresh cycles over a stored query log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from runlens.functions.times import timestamp_literal
from runlens.learning.categories import description_classifier
from runlens.operators import backends, marts
from runlens.operators.relational import join_null_safe
from runlens.plans import enrichment, loads, refresh, restatements, training
from runlens.queries.inputs import AS_OF, LOAD_TIMES, Inputs
from runlens.session import as_work_table


def hourly_problem_refresh(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Run an initial load, then lightweight refreshes that stage only failed or slow runs."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()
    initial_load_time, *refresh_times = load_times
    loads.load_staged_runs(store, inputs.log_at(initial_load_time), initial_load_time)
    for load_time in refresh_times:
        refresh.problem_refresh(store, inputs.log_at(load_time), advisor, load_time)
    runs = store.staged_runs.read().select(
        "query_id", "start_time", "execution_status", "slow_run_flag"
    )
    incidents = store.incidents.read().select(
        "query_id",
        "failure_category",
        "fix_suggestion",
        "incident_summary",
        "enriched_at",
    )
    return runs.join(incidents, "query_id", "left")


def incremental_refresh(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Run a complete refresh cycle per load time and return the health mart with incident counts."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()
    for load_time in load_times:
        refresh.incremental_refresh(store, inputs.log_at(load_time), advisor, load_time)
    return marts.with_incident_counts(
        store.model_health.read(), store.run_metrics.read()
    )


def resume_interrupted_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt two refreshes between writes, rerun them, and return the run-level mart."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()
    for load_time, stop_after in zip(
        LOAD_TIMES, (None, "staging", "incidents"), strict=True
    ):
        history = inputs.log_at(load_time)
        if stop_after:
            refresh.incremental_refresh(
                store, history, advisor, load_time, stop_after=stop_after
            )
        refresh.incremental_refresh(store, history, advisor, load_time)
    incident_counts = store.incidents.read().groupBy("query_id").count()
    return (
        marts.with_incident_facts(store.run_metrics.read(), incident_counts)
        .withColumn("stored_incidents", zeroifnull("count"))
        .drop("count")
    )


def refresh_changed_model_health(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply restatements and update only the affected rows of the stored health mart."""
    inputs = Inputs(spark, source_dir)
    store = inputs.staged_store()
    refresh.rebuild_model_health(store, store.staged_runs.read(), as_of)
    restated_runs = restatements.restated_runs(store, inputs.source("query_resends"))
    affected_keys = restatements.restate_runs_and_health(store, restated_runs, as_of)
    refresh_flags = affected_keys.withColumn("was_refreshed", lit(True))
    health = join_null_safe(
        store.model_health.read(), refresh_flags, marts.HEALTH_KEYS, "left"
    )
    return health.fillna({"was_refreshed": False})


def restate_incidents(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert, re-enrich or delete stored incidents after restatements, preserving existing IDs."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()
    enrichment.append_new_incidents(store, inputs.candidates(), advisor, as_of)
    restated_runs = restatements.restated_runs(store, inputs.source("query_resends"))
    restatements.restate_incidents(store, restated_runs, advisor, as_of)
    return store.incidents.read()


def refresh_with_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply restatements between refreshes and return the run-level mart with incident ID history."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()

    def snapshot_incident_ids(alias: str) -> DataFrame:
        return as_work_table(
            store.incidents.read().selectExpr("query_id", f"incident_id {alias}")
        )

    *earlier_times, last_time = LOAD_TIMES
    for load_time in earlier_times:
        refresh.incremental_refresh(store, inputs.log_at(load_time), advisor, load_time)
    ids_before = snapshot_incident_ids("id_before")
    restatements.apply_restatements(
        store, inputs.source("query_resends"), advisor, earlier_times[-1]
    )
    ids_restated = snapshot_incident_ids("id_restated")
    refresh.incremental_refresh(store, inputs.log_at(last_time), advisor, last_time)

    mart = store.run_metrics.read()
    text_columns = ("fix_suggestion", "incident_summary")
    final_incidents = store.incidents.read().select(
        "query_id", *text_columns, "incident_id"
    )
    facts = ids_before.join(ids_restated, "query_id", "full").join(
        final_incidents, "query_id", "full"
    )
    return marts.with_incident_facts(mart, as_work_table(facts, "zstd")).select(
        *mart.columns, *text_columns, "id_before", "id_restated", "incident_id"
    )


def refresh_with_learned_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh using the rules, then again using a classifier trained on the first cycle's reviewed
    incidents. Return the incident table with each run's category from the run-level mart.
    """
    inputs = Inputs(spark, source_dir)
    store, (*_, first_time, second_time) = inputs.new_store(), LOAD_TIMES
    refresh.catch_up_refresh(
        store, inputs.log_at(first_time), inputs.advisor(), first_time
    )
    reviews = inputs.source("incident_reviews").filter(
        col("reviewed_at") <= timestamp_literal(second_time)
    )
    training.train_description_model(store, reviews)

    classifier = description_classifier(training.load_description_model(store))
    advisor = backends.classifier_advisor(classifier, inputs.source("fix_playbook"))
    refresh.catch_up_refresh(store, inputs.log_at(second_time), advisor, second_time)
    mart_categories = store.run_metrics.read().selectExpr(
        "query_id", "failure_category AS mart_category"
    )
    incidents = store.incidents.read()
    return incidents.join(mart_categories, "query_id", "left").select(
        *incidents.columns, "mart_category"
    )
