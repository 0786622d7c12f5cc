"""Update the health mart from stored aggregates, without rescanning historical runs."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql.functions import col

from runlens.functions.times import period_start
from runlens.operators import marts
from runlens.operators.staging import filter_model_runs
from runlens.plans.backlog import UNAGGREGATED_RUNS
from runlens.sources.store import Store


def update_model_health(
    store: Store, partitions: Collection[str], as_of: datetime
) -> None:
    """Re-aggregate `partitions` of the run-level mart and rebuild health from all aggregates.

    Partitions changed by a batch job since the last update are also re-aggregated.
    """
    mart = store.run_metrics
    if since := UNAGGREGATED_RUNS.since(store):
        partitions = {*partitions, *mart.partitions_of(mart.read_since(since))}
    runs = filter_model_runs(mart.read(partitions))
    period = period_start(col("run_date"), store.grain).alias("run_date")
    durations = runs.groupBy(
        *marts.HEALTH_KEYS, period, "total_elapsed_seconds"
    ).count()
    aggregates = {
        "daily_totals": marts.aggregate_daily_totals(runs),
        "duration_counts": durations,
    }
    stored_aggs = []
    for name, df in aggregates.items():
        table = store.dated_table(f"health_{name}", df.schema.toNullable(), "run_date")
        stale_partitions = set(table.partitions_since(since)) if since else set()
        table.replace_partitions(
            df, stale_partitions and stale_partitions - table.partitions_of(df)
        )
        stored_aggs.append(table.read())
    UNAGGREGATED_RUNS.clear(store)
    boundary_runs = marts.filter_window_boundary_runs(
        mart.read_since(min(marts.get_window_starts(as_of))), as_of
    )
    store.model_health.overwrite(
        marts.build_health_from_totals(
            *stored_aggs, boundary_runs, as_of, store.settings
        )
    )
