"""Streaming jobs that incrementally refresh staged runs, incidents, marts and the search index."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from runlens import schemas
from runlens.operators import incidents, marts
from runlens.operators.incidents import Advisor
from runlens.operators.staging import stage_log_rows, stage_query_history
from runlens.plans.enrichment import append_new_incidents
from runlens.plans.health_totals import update_model_health
from runlens.plans.loads import load_missing_runs, exclude_restated_runs
from runlens.plans.search_index import StoredIndex, index_pending_incidents
from runlens.sources.store import Store
from runlens.sources.tables import Table

INCIDENT_FEED = schemas.build_schema(
    schemas.select_fields(
        schemas.INCIDENTS,
        "query_id",
        "dbt_model_name",
        "warehouse_name",
        "start_time",
        "execution_status",
    ),
    incident_description=schemas.TEXT,
    failure_category=schemas.TEXT,
    fix_suggestion=schemas.TEXT,
)


@dataclass(frozen=True)
class StagedRunsJob:
    """Stores each run exactly once."""

    store: Store

    def apply(self, batch: DataFrame) -> None:
        load_missing_runs(self.store, batch)

    def result(self) -> DataFrame:
        return self.store.staged_runs.read()


@dataclass(frozen=True)
class RefreshJob:
    """Runs the refresh cycle on each batch, scoring health at `as_of` (default: current time).

    Only partitions affected by the batch are read and rewritten. Health is computed from stored
    daily totals plus the runs from the two days on which its rolling windows start.
    """

    store: Store
    advisor: Advisor
    as_of: datetime | None = None
    keeps_search_index: bool = False

    def apply(self, batch: DataFrame) -> None:
        store = self.store
        as_of = self.as_of or datetime.now(UTC)
        staged = store.staged_runs
        periods = store.staged_runs.partitions_of(batch)
        incoming = exclude_restated_runs(store, stage_log_rows(batch, store.settings))
        staged.upsert(incoming, staged.read(periods))
        runs = staged.read(periods)
        append_new_incidents(
            store, runs, self.advisor, as_of, among=store.incidents.read(periods)
        )
        mart = store.run_metrics
        metrics = marts.run_metrics(
            runs, store.incidents.read(periods), regroup=mart.gathered
        )
        mart.without_gathering().replace_partitions(metrics)
        update_model_health(store, periods, as_of)
        if self.keeps_search_index:
            index_pending_incidents(store)

    def result(self) -> DataFrame:
        return self.store.model_health.read()


@dataclass(frozen=True)
class IncidentFeedJob:
    """Appends each incident to the feed when first seen, with its category and suggested fix."""

    store: Store
    advisor: Advisor

    def apply(self, batch: DataFrame) -> None:
        published = self._feed.read(self._feed.partitions_of(batch))
        new_incidents = incidents.find_new_incidents(
            _get_incident_candidates(self.store, batch), published
        )
        self._feed.append(self.advisor(incidents.incident_description(new_incidents)))

    def result(self) -> DataFrame:
        return self._feed.read()

    @property
    def _feed(self) -> Table:
        return self.store.dated_table("incident_feed", INCIDENT_FEED)


@dataclass(frozen=True)
class IncidentSearchJob:
    """Adds each batch's incidents to the incident table and to the stored search index."""

    store: Store
    advisor: Advisor
    as_of: datetime | None = None

    def apply(self, batch: DataFrame) -> None:
        table = self.store.incidents
        as_of = self.as_of or datetime.now(UTC)
        periods = table.partitions_of(batch)
        candidates = exclude_restated_runs(
            self.store, _get_incident_candidates(self.store, batch)
        )
        append_new_incidents(
            self.store, candidates, self.advisor, as_of, among=table.read(periods)
        )
        StoredIndex(self.store).add(table.read(periods), periods)

    def result(self) -> DataFrame:
        return self.store.incidents.read()


def _get_incident_candidates(store: Store, batch: DataFrame) -> DataFrame:
    runs = stage_query_history(batch, schemas.INCIDENT_RUNS.names, store.settings)
    return incidents.incident_candidates(runs)
