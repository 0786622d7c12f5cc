"""Scheduler entry points for the initial build and recurring refreshes."""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runlens.operators import marts, workload
from runlens.operators.incidents import Advisor
from runlens.operators.quality import with_label_columns
from runlens.operators.relational import union_all
from runlens.plans.backlog import ALL_TIME, UNAGGREGATED_RUNS
from runlens.plans.enrichment import enrich_pending_runs
from runlens.plans.loads import load_missing_runs, load_staged_runs
from runlens.sources.catalog import (
    Sources,
    register_temp_view,
    read_query_history,
    read_source,
)
from runlens.sources.store import Store

DEFAULT_OVERLAP = timedelta(hours=24)

# Model name -> SQL expressions used to compute its min and max timestamps.
_TIME_RANGE_COLUMNS = {
    "staged_runs": ("start_time", "start_time"),
    "run_metrics": ("start_time", "start_time"),
    "model_health": ("first_run_at", "last_run_at"),
    "staged_franchise": ("NULL", "NULL"),
    "staged_orders": ("order_ts", "order_ts"),
}


def build_all_models(store: Store, sources: Sources, as_of: datetime) -> DataFrame:
    """Build all models in dependency order and return each one's row count and time range."""
    load_staged_runs(store, read_query_history(store.spark, sources), as_of)
    rebuild_marts(store, as_of)
    reports = []
    for name, df in publish_model_views(store, sources).items():
        min_time_col, max_time_col = _TIME_RANGE_COLUMNS[name]
        stats = df.selectExpr(
            "count(*) AS row_count",
            f"min({min_time_col}) AS oldest_time",
            f"max({max_time_col}) AS newest_time",
        )
        reports.append(with_label_columns(stats, table_name=name))
    return union_all(*reports)


def publish_model_views(store: Store, sources: Sources) -> dict[str, DataFrame]:
    """Register the three stored and two workload models as temp views and return them by name."""
    franchise = read_source(store.spark, sources, "franchise")
    orders = read_source(store.spark, sources, "order_header")
    models = {
        "staged_runs": store.staged_runs.read(),
        "run_metrics": store.run_metrics.read(),
        "model_health": store.model_health.read(),
        "staged_franchise": workload.stage_franchise(franchise),
        "staged_orders": workload.stage_order_header(orders),
    }
    return {name: register_temp_view(df, name) for name, df in models.items()}


def rebuild_marts(store: Store, as_of: datetime) -> None:
    """Overwrite both marts from the stored runs and incidents."""
    rebuild_run_metrics(store)
    rebuild_model_health(store, store.run_metrics.read(), as_of)


def rebuild_run_metrics(store: Store, runs: DataFrame | None = None) -> None:
    """Overwrite the run-level mart, adding categories from the incident table if it exists.

    `runs` defaults to the staged table, which is already partitioned by period.
    """
    UNAGGREGATED_RUNS.extend(store, ALL_TIME)
    mart = store.run_metrics
    incidents = store.incidents.read()
    if runs is None:
        metrics = marts.run_metrics(
            store.staged_runs.read(), incidents, regroup=mart.gathered
        )
        mart.without_gathering().overwrite(metrics)
    else:
        mart.overwrite(marts.run_metrics(runs, incidents))


def rebuild_model_health(store: Store, runs: DataFrame, as_of: datetime) -> None:
    """Overwrite the health mart from materialized `runs`, which are cheap to count."""
    store.model_health.overwrite(
        marts.model_health(runs, as_of, store.settings, runs.count())
    )


def incremental_refresh(
    store: Store,
    history: DataFrame,
    advisor: Advisor,
    as_of: datetime,
    overlap: timedelta = DEFAULT_OVERLAP,
    stop_after: Literal["staging", "incidents"] | None = None,
) -> None:
    """Stage new and late-arriving runs, enrich new incidents, then rebuild both marts.

    Each step reads its pending work from the store; no state is passed in memory. A refresh
    interrupted by `stop_after` or a crash can therefore be completed by rerunning it.
    """
    load_staged_runs(store, history, as_of, overlap)
    if stop_after == "staging":
        return
    enrich_pending_runs(store, advisor, as_of)
    if stop_after == "incidents":
        return
    rebuild_marts(store, as_of)


def catch_up_refresh(
    store: Store, history: DataFrame, advisor: Advisor, as_of: datetime
) -> None:
    """Refresh with no high-water mark or lookback, backfilling runs too late for any overlap."""
    load_missing_runs(store, history)
    enrich_pending_runs(store, advisor, as_of)
    rebuild_marts(store, as_of)


def problem_refresh(
    store: Store, history: DataFrame, advisor: Advisor, as_of: datetime
) -> None:
    """Run the lightweight hourly refresh: stage only failed or slow runs and enrich new incidents.

    The marts are not updated, and each incident's description is used as its summary.
    """
    load_staged_runs(store, history, as_of, problems_only=True)
    enrich_pending_runs(store, advisor, as_of, summary=col("incident_description"))
