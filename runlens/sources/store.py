"""Table definitions for a deployment."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from runlens import schemas
from runlens.settings import DEFAULTS, Settings
from runlens.sources.journal import MetadataLog
from runlens.sources.tables import HashPartitioning, TimePartitioning, Table

DEFAULT_GRAIN = "week"
DEFAULT_BUCKETS = 4

_RUN_KEY = ("query_id",)
_HEALTH_KEY = ("dbt_model_name", "dbt_materialization", "warehouse_name")


@dataclass(frozen=True)
class Store:
    """Table locations, partitioning and settings for a deployment.

    Time-partitioned tables have one partition per `grain`. Model tables are hash-partitioned into
    `buckets` partitions.
    """

    spark: SparkSession
    root: str
    grain: str = DEFAULT_GRAIN
    settings: Settings = DEFAULTS
    buckets: int = DEFAULT_BUCKETS

    @property
    def staged_runs(self) -> Table:
        return replace(
            self.run_table("staged_runs", schemas.STAGED_RUNS), drops_copies=True
        )

    @property
    def incidents(self) -> Table:
        return self.run_table("incidents", schemas.INCIDENTS)

    @property
    def run_metrics(self) -> Table:
        return self.run_table("run_metrics", schemas.RUN_METRICS)

    @property
    def model_health(self) -> Table:
        return replace(
            self.model_table("model_health", schemas.MODEL_HEALTH), key=_HEALTH_KEY
        )

    @property
    def restated_ids(self) -> Table:
        """IDs of all runs that have been restated, whose original log rows are therefore stale."""
        schema = schemas.select_fields(schemas.STAGED_RUNS, "query_id")
        partitioning = HashPartitioning("query_id", self.buckets)
        return Table(self.spark, self.location("restated_ids"), schema, partitioning)

    @property
    def progress(self) -> MetadataLog:
        """Job progress state: the high-water mark, the ID counter and any pending work."""
        return MetadataLog(self.spark, self.location("progress"))

    def run_table(
        self, name: str, schema: StructType, time_col: str = "start_time"
    ) -> Table:
        """Return a time-partitioned table with `query_id` as its upsert key."""
        return replace(self.dated_table(name, schema, time_col), key=_RUN_KEY)

    def dated_table(
        self, name: str, schema: StructType, time_col: str = "start_time"
    ) -> Table:
        """Return a table partitioned by `time_col`.

        A run maps to the same partition in all such tables.
        """
        return Table(
            self.spark,
            self.location(name),
            schema,
            TimePartitioning(time_col, self.grain),
        )

    def model_table(self, name: str, schema: StructType) -> Table:
        """Return a table hash-partitioned by model name."""
        partitioning = HashPartitioning("dbt_model_name", self.buckets)
        return Table(self.spark, self.location(name), schema, partitioning)

    def location(self, name: str) -> str:
        """Return the path of a table or other directory under the deployment root."""
        return f"{self.root.rstrip('/')}/{name}"
