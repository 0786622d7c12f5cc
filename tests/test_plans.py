"""Test the physical plan properties that keep jobs efficient on a large query log."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id

from runlens.operators import marts, staging
from runlens.operators.search import build_search_index
from runlens.plans import loads, refresh
from runlens.queries import incidents, learning, reports, search
from runlens.queries.inputs import AS_OF, Inputs
from runlens.session import as_work_table, cut_lineage
from runlens.sources import intake
from runlens.streaming.refresh import RefreshJob
from tests.builders import (
    NOW,
    ago,
    make_failed_run,
    make_df,
    collect_by_key,
    listed,
    log,
    run,
    make_staged_runs,
)


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written_plans(spark, plan, monkeypatch):
    """Capture the physical plan of each written DataFrame, in write order."""
    captured_plans = []
    get_writer = type(spark.range(0)).write.fget
    write_spy = property(lambda df: captured_plans.append(plan(df)) or get_writer(df))
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    return captured_plans


def count_shuffles_with_column(column, plan_text):
    """Count the shuffle exchanges in a plan whose input includes `column`."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan_text))


def test_load_pushes_down_high_water_mark_filter(spark, source_dir, plan):
    incremental_df = staging.filter_after_high_water_mark(
        Inputs(spark, source_dir).log(), AS_OF
    )
    plan_text = plan(staging.stage_query_history(incremental_df))
    assert re.search(r"PushedFilters: .*GreaterThan\(start_time", plan_text)
    assert plan_text.count("+- Exchange") == 1


def test_staging_shuffles_wide_rows_once(spark, source_dir, store, plan, monkeypatch):
    written_dfs = []
    get_writer = type(spark.range(0)).write.fget
    write_spy = property(lambda df: written_dfs.append(df) or get_writer(df.limit(0)))
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    loads.load_staged_runs(store, Inputs(spark, source_dir).log(), AS_OF)
    (plan_text,) = map(plan, written_dfs)
    assert plan_text.count("+- Exchange") == 1 and "Aggregate" not in plan_text


def test_search_index_splits_skewed_term_across_tasks(plain_session, plan):
    documents_df = plain_session.range(0, 20_000, 1, 8).selectExpr(
        "string(id) AS query_id",
        "localtimestamp() AS start_time",
        "if(id % 100 = 0, string(id), 'model') AS incident_summary",
    )
    entries_df = build_search_index(documents_df).entries()
    assert len(entries_df.collect()) == 20_000
    assert "skew=true" in plan(entries_df)


@pytest.mark.parametrize("stored", [as_work_table, cut_lineage])
def test_skewed_join_key_is_split_before_aggregation_in_any_session(
    plain_session, stored
):
    skewed_df = plain_session.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, id, 1) AS key"
    )
    joined_df = skewed_df.join(plain_session.range(30_000).toDF("key"), "key")
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    totals_df = stored(
        grouped.agg(collect_set("task").alias("tasks"), F.sum("id").alias("total"))
    )
    hot_key_row = totals_df.filter("key = 1").first()
    assert len(hot_key_row.tasks) > 1
    assert hot_key_row.total == sum(i for i in range(30_000) if i % 100)
    assert (
        plain_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    )


def test_report_prunes_columns_and_pushes_down_filters(spark, source_dir, plan):
    plan_text = plan(reports.failures_last_7_days(spark, source_dir))
    columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1])
    )
    assert columns == {"query_id", "query_tag", "execution_status", "start_time"}
    assert re.search(r"PushedFilters: .*EqualTo\(execution_status,FAIL\)", plan_text)


def test_filters_on_tag_fields_do_not_reparse_query_tag(spark, source_dir, plan):
    plan_text = plan(reports.most_unreliable_models(spark, source_dir))
    assert (plan_text.count("regexp_replace("), plan_text.count("json_tuple(")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "query",
    [
        incidents.suggest_fixes,
        reports.run_level_metrics,
        reports.slowest_models,
        reports.unhealthiest_model_report,
        search.find_incidents,
        search.search_incidents_filtered,
    ],
)
def test_queries_use_only_equi_joins_and_no_python_udfs(spark, source_dir, plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", plan(query(spark, source_dir))
    )


def test_similar_failures_avoid_broadcasts(spark, source_dir, plan, written_plans):
    result_df = learning.similar_reviewed_failures(spark, source_dir)
    assert written_plans
    assert not any(
        "Broadcast" in plan_text for plan_text in [*written_plans, plan(result_df)]
    )


@pytest.mark.parametrize(("most_hashes", "is_sifted"), [(10, True), (0, False)])
def test_export_deduplication_uses_broadcast_anti_join_for_few_duplicates(
    spark, tmp_path, monkeypatch, written_plans, most_hashes, is_sifted
):
    monkeypatch.setattr(intake, "_MAX_BROADCAST_HASHES", most_hashes)
    rows = [
        run("single"),
        run("copy"),
        run("copy"),
        run("unlike"),
        run("unlike", seconds=2),
    ]
    log(spark, rows).write.json(str(tmp_path / "export"), compression="gzip")
    result = intake.load_log_export(
        spark, str(tmp_path / "export"), str(tmp_path / "loaded")
    )
    assert listed(result.accepted) == listed(
        log(spark, rows).drop("logged_at").distinct()
    )
    assert ("BroadcastHashJoin LeftAnti" in written_plans[-1]) == is_sifted


def test_catch_up_load_shuffles_wide_rows_once(plain_session, store, written_plans):
    store = replace(store, spark=plain_session)
    initial_rows = [run("old", start_time=ago(days=9)), run("recent")]
    all_rows = [
        *initial_rows,
        run("late", start_time=ago(days=20)),
        run("new"),
        run("new"),
    ]
    for rows in (initial_rows, all_rows, all_rows):
        loads.load_missing_runs(store, log(plain_session, rows))
    assert set(collect_by_key(store.staged_runs.read(), "start_time")) == {
        "old",
        "recent",
        "late",
        "new",
    }
    assert [
        count_shuffles_with_column("query_text", plan_text)
        for plan_text in written_plans
    ] == [1, 1]


def test_healthy_runs_are_written_to_mart_without_shuffle(
    spark, store, advisor, written_plans
):
    refresh.catch_up_refresh(
        store, log(spark, [run("a"), make_failed_run("b", "timeout")]), advisor, NOW
    )
    assert collect_by_key(store.run_metrics.read(), "failure_category") == {
        "a": None,
        "b": "timeout",
    }
    *_, mart_plan, _ = written_plans
    assert "Exchange" not in mart_plan[: mart_plan.index("Union")]


def test_micro_batch_shuffles_wide_rows_once(
    plain_session, store, advisor, written_plans
):
    job = RefreshJob(replace(store, spark=plain_session), advisor, NOW)
    loads.load_missing_runs(job.store, log(plain_session, [run("again"), run("moved")]))
    written_plans.clear()
    job.apply(
        log(
            plain_session,
            [run("again"), run("moved", start_time=ago(days=2)), run("new")],
        )
    )
    assert (
        sum(
            count_shuffles_with_column("_writer", plan_text)
            for plan_text in written_plans
        )
        == 1
    )
    assert count_shuffles_with_column("query_text", written_plans[0]) == 1
    expected_start_times = {
        "again": ago(hours=1),
        "moved": ago(days=2),
        "new": ago(hours=1),
    }
    assert (
        collect_by_key(store.run_metrics.read(), "start_time") == expected_start_times
    )


def test_incident_facts_join_does_not_shuffle_healthy_runs(spark, plan):
    rows = [run("healthy"), run("healed"), run("open", execution_status=None)]
    runs_df = as_work_table(
        make_staged_runs(
            spark, [*rows, make_failed_run("failed"), make_failed_run("unenriched")]
        )
    )
    fact_rows = [
        ("healed", 1),
        ("open", 2),
        ("failed", 3),
        ("failed", 4),
        ("gone", 5),
        (None, 6),
    ]
    facts_df = make_df(spark, "query_id string, incident_id long", fact_rows)
    joined_df = marts.with_incident_facts(runs_df, facts_df)
    assert count_shuffles_with_column("query_text", plan(joined_df)) == 1
    assert "BroadcastHashJoin LeftOuter" in plan(joined_df)
    assert listed(joined_df) == listed(runs_df.join(facts_df, "query_id", "left"))


def test_resumed_refresh_does_not_shuffle_runs_for_staging_or_health(
    plain_session, store, advisor, written_plans
):
    store = replace(store, spark=plain_session)
    history_df = log(plain_session, [run("a"), run("b")])
    refresh.incremental_refresh(store, history_df, advisor, NOW, stop_after="incidents")
    written_plans.clear()
    refresh.incremental_refresh(store, history_df, advisor, NOW)
    assert not any(
        count_shuffles_with_column("query_text", plan_text)
        for plan_text in written_plans
    )
    assert count_shuffles_with_column("total_elapsed_seconds", written_plans[-1]) == 0
    assert listed(store.model_health.read(), "total_runs", "p95_elapsed_seconds") == [
        (2, 1)
    ]
