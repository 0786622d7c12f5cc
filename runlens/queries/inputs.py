"""Inputs for the built-in queries: the sources in a directory and views over its query log."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runlens import schemas
from runlens.functions.times import timestamp_literal
from runlens.operators import incidents, marts, staging
from runlens.session import new_work_dir
from runlens.sources.catalog import (
    read_optional_source,
    read_query_history,
    read_source,
    sources_in,
)
from runlens.sources.store import Store

# Default reporting timestamp and default timestamps for replayed loads.
AS_OF = datetime(2024, 3, 28, 9)
LOAD_TIMES = (datetime(2024, 1, 1), datetime(2024, 3, 1), AS_OF)


class Inputs:
    """Reader for the sources in a directory. Derived views are lazy and are not persisted."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.sources = sources_in(source_dir)

    def source(self, name: str) -> DataFrame:
        """Read a declared source."""
        return read_source(self.spark, self.sources, name)

    def optional_source(self, name: str) -> DataFrame:
        """Read a declared source, or return an empty DataFrame if it is missing."""
        return read_optional_source(self.spark, self.sources, name)

    def log(self) -> DataFrame:
        """Read the full query log."""
        return read_query_history(self.spark, self.sources)

    def log_at(self, as_of: datetime) -> DataFrame:
        """Read the query log rows logged at or before `as_of`."""
        return self.source("query_history").filter(
            col("logged_at") <= timestamp_literal(as_of)
        )

    def staged_runs(self) -> DataFrame:
        """Return every run with all staged columns."""
        return staging.stage_query_history(self.log())

    def runs(self, columns: Iterable[str]) -> DataFrame:
        """Return each run's `query_id` and `columns` (staged columns, `logged_at` or `failure_category`)."""
        columns = list(columns)
        staged_rows = staging.stage_log_rows(self.source("query_history"))
        if "failure_category" in columns:
            staged_rows = incidents.categorise_runs(staged_rows)
        return staging.deduplicate_statements(staged_rows, columns)

    def candidates(self) -> DataFrame:
        """Return the runs that qualify as incidents."""
        return incidents.incident_candidates(self.runs(schemas.INCIDENT_RUNS.names))

    def advisor(self) -> incidents.Advisor:
        """Build a rule-based advisor from the `fix_playbook` source."""
        return incidents.playbook_advisor(self.source("fix_playbook"))

    def incidents(self) -> DataFrame:
        """Return every incident with its description, category, fix and summary."""
        return incidents.enrich_incidents(self.candidates(), self.advisor())

    def numbered_incidents(self, as_of: datetime = AS_OF) -> DataFrame:
        """Return the rows that an initial enrichment at `as_of` would write."""
        return self.as_stored(incidents.assign_incident_ids(self.candidates()), as_of)

    def as_stored(self, candidates_with_ids: DataFrame, as_of: datetime) -> DataFrame:
        """Enrich candidates that already have IDs and project them to the incident table schema."""
        enriched = incidents.enrich_incidents(candidates_with_ids, self.advisor())
        return enriched.withColumn("enriched_at", timestamp_literal(as_of)).select(
            schemas.INCIDENTS.names
        )

    def health(self, as_of: datetime) -> DataFrame:
        """Compute the health mart rows."""
        return marts.model_health(self.runs(marts.HEALTH_INPUTS), as_of)

    def health_scores(self, as_of: datetime) -> DataFrame:
        """Compute the health mart rows without the percentile column."""
        return marts.health_scores(self.runs(marts.HEALTH_INPUTS), as_of)

    def new_store(self) -> Store:
        """Create an empty table store in the shared directory."""
        return Store(self.spark, new_work_dir(self.spark, "store"))

    def staged_store(self) -> Store:
        """Create a table store with every run loaded into its staging table."""
        store = self.new_store()
        store.staged_runs.overwrite(staging.stage_log_rows(self.log()))
        return store
