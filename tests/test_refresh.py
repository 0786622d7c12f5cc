from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pytest

from runlens.operators.incidents import draft_incident_summary
from runlens.operators.marts import model_health
from runlens.plans import enrichment, loads, refresh, restatements
from runlens.plans.search_index import StoredIndex, index_pending_incidents
from runlens.queries.refresh import (
    refresh_with_learned_classifier,
    refresh_with_restatements,
)
from runlens.queries.sql import build_statement
from runlens.sources.tables import Table
from runlens.streaming.refresh import RefreshJob
from tests.builders import (
    NOW,
    ago,
    make_failed_run,
    collect_by_key,
    listed,
    log,
    run,
    make_staged_runs,
)

INITIAL_ROWS = [
    run("too old", start_time=ago(days=31)),
    make_failed_run("first", start_time=ago(days=3)),
    run("mark", start_time=ago(days=2)),
]
UPDATED_ROWS = [
    *INITIAL_ROWS,
    run("very late", start_time=ago(days=3)),
    make_failed_run("late", start_time=ago(days=2, hours=5)),
    run("tied", start_time=ago(days=2)),
    run("new", seconds=400, start_time=ago(hours=2)),
    run("spilled", bytes_spilled_to_local_storage=1),
]


def get_staged_ids(store):
    return set(collect_by_key(store.staged_runs.read(), "start_time"))


def collect_tables(store, exclude_columns=()):
    tables = (store.staged_runs, store.incidents, store.run_metrics, store.model_health)
    return [listed(table.read().drop(*exclude_columns)) for table in tables]


@pytest.mark.parametrize(("hours", "recovered"), [(0, set()), (24, {"late", "tied"})])
def test_late_arriving_runs_are_loaded_only_within_overlap_window(
    spark, store, hours, recovered
):
    for rows in (INITIAL_ROWS, UPDATED_ROWS, UPDATED_ROWS):
        loads.load_staged_runs(store, log(spark, rows), NOW, timedelta(hours=hours))
    assert get_staged_ids(store) == {"first", "mark", "new", "spilled"} | recovered


def test_load_treats_empty_table_as_missing(spark, store):
    for rows in ([], INITIAL_ROWS):
        loads.load_staged_runs(store, log(spark, rows), NOW)
    assert get_staged_ids(store) == {"first", "mark"}


def test_high_water_mark_skips_partition_emptied_by_restatement(spark, store):
    loads.load_staged_runs(store, log(spark, INITIAL_ROWS), NOW)
    restatements.merge_staged_runs(
        store, make_staged_runs(spark, [run("mark", start_time=ago(days=9))])
    )
    assert loads.get_high_water_mark(store.staged_runs) == ago(days=3)


def test_append_assigns_increasing_ids_and_preserves_existing_incidents(
    spark, store, advisor
):
    batches = [
        (ago(days=1), INITIAL_ROWS[1:]),
        (NOW, [*INITIAL_ROWS, make_failed_run("older", start_time=ago(days=9))]),
    ]
    for enriched_at, rows in [*batches, batches[-1]]:
        enrichment.append_new_incidents(
            store, make_staged_runs(spark, rows), advisor, enriched_at
        )
    actual = collect_by_key(store.incidents.read(), "incident_id", "enriched_at")
    assert actual == {"first": (1, ago(days=1)), "older": (2, NOW)}


def test_finalising_summaries_preserves_other_columns(spark, store, advisor):
    runs = make_staged_runs(
        spark, [make_failed_run("a"), make_failed_run("untimed", seconds=None)]
    )
    enrichment.append_new_incidents(store, runs, advisor, NOW, draft_incident_summary())
    before = listed(store.incidents.read().drop("incident_summary"))
    enrichment.finalise_summaries(store)
    summaries = collect_by_key(store.incidents.read(), "incident_summary")
    assert (summaries["a"][:14], summaries["untimed"]) == ("Model: orders.", None)
    assert listed(store.incidents.read().drop("incident_summary")) == before


def test_problem_refresh_skips_healthy_and_spill_only_runs(spark, store, advisor):
    loads.load_staged_runs(store, log(spark, INITIAL_ROWS), NOW)
    for _ in range(2):
        refresh.problem_refresh(store, log(spark, UPDATED_ROWS), advisor, NOW)
    assert get_staged_ids(store) == {"first", "mark", "new"}
    assert collect_by_key(store.incidents.read(), "incident_id") == {
        "first": 1,
        "new": 2,
    }


def test_incremental_refresh_is_resumable_and_idempotent(spark, store, advisor):
    history = log(spark, UPDATED_ROWS)
    interrupted_store = replace(store, root=f"{store.root}-interrupted")
    refresh.incremental_refresh(store, history, advisor, NOW)
    for stage in ("staging", "incidents", None, None):
        refresh.incremental_refresh(
            interrupted_store, history, advisor, NOW, stop_after=stage
        )
    assert collect_tables(interrupted_store) == collect_tables(store)


def test_restatements_match_full_rebuild(spark, store, advisor):
    unchanged_rows = [make_failed_run("kept", model="a"), run("healthy", "b")]
    original_rows = [
        make_failed_run("healed", model="gone", start_time=ago(days=5)),
        make_failed_run("reworded", model=None),
        run("broken", "b"),
    ]
    restated_rows = [
        run("healed", "b", start_time=ago(days=1)),
        make_failed_run("reworded", "timeout", model=None, start_time=ago(days=8)),
        make_failed_run("broken", model="b"),
        make_failed_run("brand new", model="c"),
    ]
    rebuilt_store = replace(store, root=f"{store.root}-fresh")
    for target, rows in ((store, original_rows), (rebuilt_store, restated_rows)):
        refresh.incremental_refresh(
            target, log(spark, unchanged_rows + rows), advisor, NOW
        )
        StoredIndex(target).build(target.incidents.read())
    old_ids = collect_by_key(store.incidents.read(), "incident_id")

    for _ in range(2):
        restatements.apply_restatements(store, log(spark, restated_rows), advisor, NOW)

    assert collect_tables(store, ["incident_id"]) == collect_tables(
        rebuilt_store, ["incident_id"]
    )
    index = StoredIndex(store).read()
    rebuilt_index = StoredIndex(rebuilt_store).read()
    assert listed(index.entries()) == listed(rebuilt_index.entries())
    assert listed(index.corpus_statistics) == listed(rebuilt_index.corpus_statistics)
    ids = collect_by_key(store.incidents.read(), "incident_id")
    assert (ids["kept"], ids["reworded"]) == (old_ids["kept"], old_ids["reworded"])
    assert min(ids["broken"], ids["brand new"]) > max(old_ids.values())


def test_restatements_persist_across_refreshes_and_compaction(spark, store, advisor):
    unchanged_rows = [run("kept", start_time=ago(hours=3))]
    original_rows = [
        run("broken"),
        run("moved back"),
        run("moved on"),
        make_failed_run("healed"),
    ]
    restated_rows = [
        make_failed_run("broken"),
        run("moved back", start_time=ago(days=9)),
        run("moved on", start_time=NOW + timedelta(days=3)),
        run("healed"),
    ]
    new_rows = [make_failed_run("later", start_time=ago(minutes=5))]
    refresh.incremental_refresh(
        store, log(spark, unchanged_rows + original_rows), advisor, NOW
    )
    files = set(Path(store.root).glob("*/*=*/*.parquet"))
    restatements.apply_restatements(store, log(spark, restated_rows), advisor, NOW)
    assert all(path.exists() for path in files)

    rebuilt_store = replace(store, root=f"{store.root}-fresh")
    refresh.incremental_refresh(
        rebuilt_store,
        log(spark, unchanged_rows + restated_rows + new_rows),
        advisor,
        NOW,
    )
    for _ in range(2):
        refresh.incremental_refresh(
            store, log(spark, unchanged_rows + original_rows + new_rows), advisor, NOW
        )
        assert collect_tables(store, ["incident_id"]) == collect_tables(
            rebuilt_store, ["incident_id"]
        )
        restatements.compact(store)


def test_streaming_health_matches_batch_after_refresh_and_restatements(
    spark, store, advisor
):
    job = RefreshJob(store, advisor, NOW)
    refresh.incremental_refresh(store, log(spark, INITIAL_ROWS), advisor, NOW)
    job.apply(
        log(spark, [run("streamed"), run("edge", seconds=7, start_time=ago(days=7))])
    )
    restated_rows = [
        run("first", "moved", 5, start_time=ago(days=7, hours=1)),
        make_failed_run("streamed"),
    ]
    restatements.apply_restatements(store, log(spark, restated_rows), advisor, NOW)
    job.apply(log(spark, [run("streamed"), run("next")]))
    runs = store.staged_runs.read()
    assert listed(runs.filter("is_failure"), "query_id") == [("streamed",)]
    assert listed(job.result()) == listed(model_health(runs, NOW))


def test_deleted_incident_id_is_not_reused(spark, store, advisor):
    enrichment.append_new_incidents(
        store,
        make_staged_runs(spark, [make_failed_run("a"), make_failed_run("b")]),
        advisor,
        NOW,
    )
    restatements.restate_incidents(
        store, make_staged_runs(spark, [run("b")]), advisor, NOW
    )
    enrichment.append_new_incidents(
        store, make_staged_runs(spark, [make_failed_run("c")]), advisor, NOW
    )
    assert collect_by_key(store.incidents.read(), "incident_id") == {"a": 1, "c": 3}


def test_retry_after_partial_commit_loads_all_runs(spark, store, monkeypatch):
    def commit_latest_then_fail(table, df, _):
        table.append(df.filter("query_id = 'mark'"))
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "upsert", commit_latest_then_fail)
        loads.load_staged_runs(store, log(spark, INITIAL_ROWS), NOW)
    loads.load_staged_runs(store, log(spark, INITIAL_ROWS), NOW)
    assert get_staged_ids(store) == {"first", "mark"}


def test_hourly_refresh_does_not_read_old_partitions(spark, store, advisor):
    refresh.problem_refresh(store, log(spark, UPDATED_ROWS), advisor, NOW)
    index_pending_incidents(store)
    old_files = list(Path(store.root).rglob(f"day={ago(days=3).date()}/*.parquet"))
    for path in old_files:
        path.write_text("Made unreadable on purpose.")
    latest_run = make_failed_run("newest", start_time=ago(minutes=1))
    refresh.problem_refresh(
        store, log(spark, [*UPDATED_ROWS, latest_run]), advisor, NOW
    )
    index_pending_incidents(store)
    assert old_files
    assert collect_by_key(store.incidents.read_since(ago(hours=1)), "incident_id") == {
        "newest": 4
    }


def test_restatements_between_refreshes_update_statuses_and_preserve_ids(
    spark, source_dir, duck
):
    def get_statuses(statement_name):
        return dict(
            duck.sql(build_statement(statement_name))
            .select("query_id, execution_status")
            .fetchall()
        )

    rows = refresh_with_restatements(spark, source_dir).collect()
    expected = get_statuses("stage_overlap_load") | get_statuses("restated_runs")
    assert len(rows) == len(expected)
    assert {row.query_id: row.execution_status for row in rows} == expected
    for row in rows:
        is_incident = bool(row.is_failure or row.slow_run_flag or row.has_spill)
        assert is_incident == bool(row.incident_id) == bool(row.failure_category)
    max_assigned_id = 0
    for old_id_col, new_id_col in (
        ("id_before", "id_restated"),
        ("id_restated", "incident_id"),
    ):
        max_assigned_id = max(max_assigned_id, *(row[old_id_col] or 0 for row in rows))
        id_pairs = [
            (row[old_id_col], row[new_id_col]) for row in rows if row[new_id_col]
        ]
        assert len({new_id for _, new_id in id_pairs}) == len(id_pairs)
        assert all(
            new_id == old_id if old_id else new_id > max_assigned_id
            for old_id, new_id in id_pairs
        )


def test_learned_classifier_predictions_are_persisted(spark, source_dir, duck):
    rows = refresh_with_learned_classifier(spark, source_dir).collect()
    rule_categories = dict(duck.sql(build_statement("classify_incidents")).fetchall())
    labels = dict(duck.sql(build_statement("reviewed_categories")).fetchall())
    assert sorted(row.query_id for row in rows) == sorted(rule_categories)
    assert all(row.mart_category == row.failure_category for row in rows)
    assert all(
        row.failure_category == rule_categories[row.query_id]
        for row in rows
        if row.enriched_at < NOW
    )
    predictions = [
        row for row in rows if row.enriched_at == NOW and row.query_id in labels
    ]
    assert (
        fmean(row.failure_category == labels[row.query_id] for row in predictions)
        >= 0.8
    )
