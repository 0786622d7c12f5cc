"""Apply restated log rows to the stored tables without a full rebuild.

A restatement may change any column, so the previous version can be in any partition. Changes are
stored as table revisions, and no partition is rewritten until `compact` runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from runlens.functions.times import timestamp_literal
from runlens.operators import incidents, marts, staging
from runlens.operators.incidents import Advisor
from runlens.operators.marts import HEALTH_KEYS
from runlens.operators.meaning import with_semantic_text
from runlens.operators.relational import join_null_safe
from runlens.plans.backlog import ALL_TIME, UNAGGREGATED_RUNS
from runlens.plans.enrichment import assign_incident_ids
from runlens.plans.search_index import get_existing_indexes
from runlens.session import as_work_table, cut_lineage
from runlens.sources.store import Store


def restated_runs(store: Store, restatements: DataFrame) -> DataFrame:
    """Return the latest version of each restated run, used as `batch` throughout this module."""
    return as_work_table(staging.stage_restatements(restatements, store.settings))


def apply_restatements(
    store: Store, restatements: DataFrame, advisor: Advisor, as_of: datetime
) -> None:
    """Apply restated log rows to every stored table and search index."""
    batch = restated_runs(store, restatements)
    upserted_incidents = restate_incidents(store, batch, advisor, as_of)
    for index in get_existing_indexes(store):
        index.refresh(batch, with_semantic_text(upserted_incidents))
    store.run_metrics.replace_rows(batch, marts.run_metrics(batch, upserted_incidents))
    UNAGGREGATED_RUNS.extend(store, ALL_TIME)
    restate_runs_and_health(store, batch, as_of)


def compact(store: Store) -> None:
    """Compact accumulated restatements into each table's partitions without changing results."""
    for table in (
        store.staged_runs,
        store.incidents,
        store.run_metrics,
        store.model_health,
    ):
        table.compact()
    for index in get_existing_indexes(store):
        index.compact()


def merge_staged_runs(store: Store, batch: DataFrame) -> None:
    """Upsert the batch into the staged table. Nulls in the batch overwrite existing values.

    Query IDs are recorded first so that later loads cannot restore a stale version from the log.
    """
    store.restated_ids.append_missing(batch, ["query_id"], store.restated_ids.read())
    store.staged_runs.replace_rows(batch, batch)


def restate_runs_and_health(
    store: Store, batch: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the batch, recompute only its old and new health groups, and return their keys.

    The staged table is updated last so that a retry after an interruption can still find the old
    versions' groups. `as_of` must match the value used to build the mart.
    """
    staged = store.staged_runs.read()
    versions = staged.join(batch, "query_id", "left_semi").unionByName(batch)
    affected_keys = as_work_table(
        staging.filter_model_runs(versions).select(*HEALTH_KEYS).distinct()
    )
    merged = staged.join(batch, "query_id", "left_anti").unionByName(batch)
    affected_runs = join_null_safe(merged, affected_keys, HEALTH_KEYS, "left_semi")
    recomputed_health = cut_lineage(
        marts.model_health(affected_runs, as_of, store.settings)
    )
    store.model_health.replace_rows(affected_keys, recomputed_health)
    merge_staged_runs(store, batch)
    return affected_keys


def restate_incidents(
    store: Store, batch: DataFrame, advisor: Advisor, as_of: datetime
) -> DataFrame:
    """Re-enrich, upsert and return the batch's incidents, deleting those that no longer qualify.

    A run that is still an incident keeps its incident ID.
    """
    existing = store.incidents.read()
    existing_ids = existing.join(batch, "query_id", "left_semi").select(
        "query_id", "incident_id"
    )
    candidates = cut_lineage(
        incidents.incident_candidates(batch).join(existing_ids, "query_id", "left")
    )
    new_incidents = assign_incident_ids(store, candidates.filter("incident_id IS NULL"))
    batch_incidents = candidates.filter("incident_id IS NOT NULL").unionByName(
        new_incidents
    )
    enriched = cut_lineage(
        incidents.enrich_incidents(batch_incidents, advisor).withColumn(
            "enriched_at", timestamp_literal(as_of)
        )
    )
    store.incidents.replace_rows(batch, enriched)
    return enriched
