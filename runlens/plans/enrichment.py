"""Incrementally enrich incidents and write them to the incident table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from runlens.functions.times import timestamp_literal
from runlens.operators import incidents
from runlens.operators.incidents import Advisor
from runlens.plans.backlog import UNENRICHED_RUNS, UNINDEXED_INCIDENTS
from runlens.sources.store import Store


def get_last_incident_id(store: Store) -> int:
    """Return the highest ID ever assigned, even if its incident was deleted, or 0 if none."""
    if (last_id := store.progress.read().get("last_incident_id")) is not None:
        return last_id
    if not store.incidents.partitions():
        return 0
    return store.incidents.read().agg(F.max("incident_id")).first()[0] or 0


def assign_incident_ids(store: Store, new_incidents: DataFrame) -> DataFrame:
    """Assign and immediately reserve IDs, so a crash can leave gaps but never duplicates."""
    with_ids = incidents.assign_incident_ids(
        new_incidents, after=get_last_incident_id(store)
    )
    last_id, min_start_time = with_ids.agg(
        F.max("incident_id"), F.min("start_time")
    ).first()
    if last_id is not None:
        store.progress.update(last_incident_id=last_id)
        UNINDEXED_INCIDENTS.extend(store, min_start_time)
    return with_ids


def enrich_pending_runs(
    store: Store, advisor: Advisor, as_of: datetime, summary: Column | None = None
) -> None:
    """Enrich runs staged since the last enrichment, without reading older partitions."""
    if since := UNENRICHED_RUNS.since(store):
        runs = store.staged_runs.read_since(since)
        existing = store.incidents.read_since(since)
        append_new_incidents(store, runs, advisor, as_of, summary, among=existing)
        UNENRICHED_RUNS.clear(store)


def append_new_incidents(
    store: Store,
    runs: DataFrame,
    advisor: Advisor,
    as_of: datetime,
    summary: Column | None = None,
    among: DataFrame | None = None,
) -> None:
    """Enrich and append the incidents in `runs` that are not yet stored.

    Existing incidents are excluded before calling the advisor to avoid paying for them twice.
    `among` limits which stored incidents are checked for duplicates.
    """
    existing = store.incidents.read() if among is None else among
    new_incidents = incidents.find_new_incidents(
        incidents.incident_candidates(runs), existing
    )
    enriched = incidents.enrich_incidents(
        assign_incident_ids(store, new_incidents), advisor, summary
    )
    store.incidents.append(enriched, defaults={"enriched_at": timestamp_literal(as_of)})


def finalise_summaries(store: Store) -> None:
    """Replace every non-null incident summary with the incident's search text."""
    store.incidents.update_where(
        isnotnull("incident_summary"),
        {"incident_summary": incidents.incident_summary()},
    )
