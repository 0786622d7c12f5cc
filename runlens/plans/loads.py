"""Incrementally load runs from the query log into the staged table."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators import staging
from runlens.plans.backlog import UNENRICHED_RUNS
from runlens.sources.store import Store
from runlens.sources.tables import Table


def get_high_water_mark(
    staged_table: Table, ignoring: DataFrame | None = None
) -> datetime | None:
    """Return the max start time in the latest non-empty partition, excluding IDs in `ignoring`."""
    for partition in reversed(staged_table.partitions()):
        runs = staged_table.read([partition])
        runs = (
            runs if ignoring is None else runs.join(ignoring, "query_id", "left_anti")
        )
        (high_water_mark,) = runs.agg(F.max("start_time")).first()
        if high_water_mark is not None:
            return high_water_mark
    return None


def get_committed_high_water_mark(store: Store) -> datetime | None:
    """Return the last committed high-water mark, or the table's max start time before any load.

    Restatements and files left by a failed load do not affect it.
    """
    progress = store.progress.read()
    if "mark" not in progress:
        return get_high_water_mark(store.staged_runs)
    return progress["mark"] and datetime.fromisoformat(progress["mark"])


def exclude_restated_runs(store: Store, runs: DataFrame) -> DataFrame:
    """Exclude query log runs that already have a restated version in the store."""
    return runs.join(store.restated_ids.read(), "query_id", "left_anti")


def load_staged_runs(
    store: Store,
    history: DataFrame,
    as_of: datetime,
    overlap: timedelta = timedelta(0),
    problems_only: bool = False,
) -> None:
    """Stage runs that start after the high-water mark, or in the lookback window if none exists.

    Late-arriving runs can start before the high-water mark; `overlap` sets how far back to reread
    to recover them. With `problems_only`, healthy runs are permanently skipped, which lowers the
    success rates of any mart built from the table.
    """
    table = store.staged_runs
    high_water_mark = get_committed_high_water_mark(store)
    if high_water_mark is None:
        since = as_of - store.settings.lookback
        batch = staging.filter_initial_lookback(history, as_of, store.settings)
    else:
        since = high_water_mark - overlap
        batch = staging.filter_after_high_water_mark(history, high_water_mark, overlap)
    runs = staging.stage_log_rows(batch, store.settings)
    runs = staging.filter_problem_runs(runs) if problems_only else runs

    may_be_stored = overlap or store.progress.read().get("is_loading")
    existing_runs = (
        table.read_since(since) if may_be_stored else table.read(partitions=())
    )
    UNENRICHED_RUNS.extend(store, since)
    store.progress.update(
        mark=high_water_mark and high_water_mark.isoformat(), is_loading=True
    )
    table.upsert(exclude_restated_runs(store, runs), existing_runs)
    high_water_mark = max(
        filter(None, [high_water_mark, *_iter_latest_start_times(store, runs)]),
        default=None,
    )
    store.progress.update(
        mark=high_water_mark and high_water_mark.isoformat(), is_loading=False
    )


def load_missing_runs(store: Store, history: DataFrame) -> None:
    """Backfill all runs in `history` missing from the table, ignoring the high-water mark."""
    table = store.staged_runs
    if partitions := table.partitions_of(history):
        UNENRICHED_RUNS.extend(store, datetime.fromisoformat(min(partitions)))
        runs = exclude_restated_runs(
            store, staging.stage_log_rows(history, store.settings)
        )
        table.append_missing(runs, table.key, table.read(partitions))


def _iter_latest_start_times(
    store: Store, loaded_runs: DataFrame
) -> Iterator[datetime | None]:
    """Yield high-water mark candidates, using the original log start times for restated runs."""
    restated_ids = store.restated_ids.read()
    yield get_high_water_mark(store.staged_runs, ignoring=restated_ids)
    if store.restated_ids.partitions():
        yield loaded_runs.join(restated_ids, "query_id", "left_semi").agg(
            F.max("start_time")
        ).first()[0]
