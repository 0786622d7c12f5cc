"""Streaming jobs for live monitoring: warehouse load, failing models and failure bursts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from runlens.operators import outages, warehouses
from runlens.operators.relational import broadcast_if_small, join_null_safe
from runlens.operators.staging import stage_log_rows, stage_query_history
from runlens.schemas import (
    DOUBLE,
    FLAG,
    LONG,
    STAGED_RUNS,
    TEXT,
    TIME,
    build_schema,
    select_fields,
)
from runlens.session import cut_lineage
from runlens.sources.store import Store
from runlens.sources.tables import Table

HOURLY_LOAD = build_schema(
    warehouse_name=TEXT,
    run_hour=TIME,
    run_count=LONG,
    failure_count=LONG,
    slow_count=LONG,
    spill_count=LONG,
    queue_wait_count=LONG,
    elapsed_seconds=DOUBLE,
    gb_scanned=DOUBLE,
)
MODEL_STATUS = build_schema(
    dbt_model_name=TEXT,
    last_run_at=TIME,
    last_status=TEXT,
    last_success_at=TIME,
    open_failures=LONG,
    failing_since=TIME,
    is_alerting=FLAG,
)
FAILURE_BURSTS = build_schema(
    warehouse_name=TEXT,
    first_failure_at=TIME,
    last_failure_at=TIME,
    failure_count=LONG,
    model_count=LONG,
)

_COUNTED_RUNS = select_fields(STAGED_RUNS, "query_id", *warehouses.HOURLY_LOAD_INPUTS)
_OPEN_OUTCOMES = select_fields(STAGED_RUNS, *outages.OUTCOME_COLUMNS)
_FAILURES = select_fields(
    STAGED_RUNS, "query_id", "warehouse_name", "dbt_model_name", "start_time"
)


@dataclass(frozen=True)
class HourlyLoadJob:
    """Maintains hourly load metrics per warehouse.

    Runs are deduplicated against a narrow state table. Affected partitions are re-aggregated from
    that table, because incrementing the stored totals would double-count a replayed batch.
    """

    store: Store

    def apply(self, batch: DataFrame) -> None:
        state = self.store.dated_table("hourly_load_runs", _COUNTED_RUNS, "run_hour")
        periods = state.partitions_of(batch.select(col("start_time").alias("run_hour")))
        runs = stage_query_history(batch, _COUNTED_RUNS.names, self.store.settings)
        state.append_missing(runs, ["query_id"], state.read(periods))
        self._hours.replace_partitions(
            warehouses.hourly_warehouse_load(state.read(periods))
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    @property
    def _hours(self) -> Table:
        return self.store.dated_table("hourly_load", HOURLY_LOAD, "run_hour")


@dataclass(frozen=True)
class ModelStatusJob:
    """Tracks consecutive failures per model, storing its last success and subsequent failures."""

    store: Store
    alert_after: int = outages.ALERT_AFTER_FAILURES

    def apply(self, batch: DataFrame) -> None:
        state = self.store.model_table("model_open_outcomes", _OPEN_OUTCOMES)
        incoming = cut_lineage(
            outages.select_model_outcomes(stage_log_rows(batch, self.store.settings))
        )
        existing = state.read(state.partitions_of(incoming))
        outcomes = cut_lineage(
            outages.get_outcomes_since_last_success(existing.unionByName(incoming))
        )
        state.replace_partitions(outcomes)
        self._statuses.replace_partitions(
            outages.model_status(outcomes, self.alert_after)
        )

    def result(self) -> DataFrame:
        return self._statuses.read()

    @property
    def _statuses(self) -> Table:
        return self.store.model_table("model_status", MODEL_STATUS)


@dataclass(frozen=True)
class FailureBurstsJob:
    """Keeps the bursts of failures per warehouse. A late failure may extend or join old bursts."""

    store: Store
    gap: timedelta = outages.BURST_GAP

    def apply(self, batch: DataFrame) -> None:
        failures = self.store.dated_table("burst_failures", _FAILURES)
        runs = stage_query_history(
            batch, [*_FAILURES.names, "is_failure"], self.store.settings
        )
        incoming = cut_lineage(runs.filter("is_failure"))
        periods = failures.partitions_of(incoming)
        if not periods:
            return
        failures.append_missing(incoming, ["query_id"], failures.read(periods))

        cutoffs = cut_lineage(self._reopened_since(incoming))
        (earliest,) = cutoffs.agg(F.min("since")).first()
        cutoffs, affected = broadcast_if_small(cutoffs), self._bursts.partitions_since(
            earliest
        )

        def with_cutoff(df: DataFrame) -> DataFrame:
            return join_null_safe(df, cutoffs, ["warehouse_name"], "left")

        is_closed = expr("since IS NULL OR first_failure_at < since")
        closed = (
            with_cutoff(self._bursts.read(affected)).filter(is_closed).drop("since")
        )
        pending = with_cutoff(failures.read_since(earliest)).filter(
            "start_time >= since"
        )
        bursts = cut_lineage(
            outages.failure_bursts(pending, self.gap).unionByName(closed)
        )
        self._bursts.replace_partitions(
            bursts, set(affected) - self._bursts.partitions_of(bursts)
        )

    def result(self) -> DataFrame:
        return self._bursts.read()

    @property
    def _bursts(self) -> Table:
        return self.store.dated_table(
            "failure_bursts", FAILURE_BURSTS, "first_failure_at"
        )

    def _reopened_since(self, incoming: DataFrame) -> DataFrame:
        """Return the start of the earliest burst that `incoming` can affect, per warehouse."""
        earliest = incoming.groupBy("warehouse_name").agg(
            F.min("start_time").alias("arrival")
        )
        is_affected = col("last_failure_at") + lit(self.gap) >= col("arrival")
        since = least("arrival", when(is_affected, col("first_failure_at")))
        return (
            join_null_safe(earliest, self._bursts.read(), ["warehouse_name"], "left")
            .groupBy("warehouse_name")
            .agg(F.min(since).alias("since"))
        )
