import random
from datetime import date, datetime

import numpy as np
import pytest

from runlens import schemas
from runlens.operators import incident_reports, incidents, marts, reports
from runlens.operators.percentiles import exact_percentile
from runlens.operators.relational import create_empty_df
from tests.builders import (
    NOW,
    ago,
    make_failed_run,
    make_df,
    collect_by_key,
    listed,
    run,
    make_staged_runs,
)


def make_slowing_model_runs(**overrides):
    baseline_runs = [
        run(i, seconds=100, start_time=ago(days=20), **overrides) for i in range(3)
    ]
    spilled_run = run("s", seconds=400, bytes_spilled_to_local_storage=1, **overrides)
    return [*baseline_runs, make_failed_run("f", seconds=200), spilled_run]


def test_health_metrics_for_slowing_model(spark):
    health_df = marts.model_health(
        make_staged_runs(spark, make_slowing_model_runs()), NOW
    )
    assert health_df.schema.simpleString() == schemas.MODEL_HEALTH.simpleString()
    row = health_df.first()
    assert (row.total_runs, row.total_failures, row.success_rate_pct) == (5, 1, 80.0)
    assert (row.avg_elapsed_seconds, row.avg_elapsed_last_7d) == (180, 300)
    assert row.p95_elapsed_seconds == pytest.approx(360)
    assert (row.is_slowing_down, row.health_score) == (True, 65.0)
    assert reports.models_getting_slower(health_df).first().pct_slower == 66.7


def test_health_score_can_be_negative(spark):
    runs_df = make_staged_runs(spark, make_slowing_model_runs(execution_status="FAIL"))
    assert marts.health_scores(runs_df, NOW).first().health_score == -15.0


def test_slowdown_requires_ratio_strictly_above_threshold(spark):
    durations = {"at": (0.075, 0.125), "above": (0.074, 0.125), "idle": (0.075, None)}
    rows = []
    for model, (old_seconds, recent_seconds) in durations.items():
        rows += [
            run(f"{model}0", model, old_seconds, start_time=ago(days=20)),
            run(model, model, recent_seconds),
        ]
    health_df = marts.health_scores(make_staged_runs(spark, rows), NOW)
    expected = {"at": False, "above": True, "idle": False}
    assert collect_by_key(health_df, "is_slowing_down", by="dbt_model_name") == expected


def test_model_health_groups_null_keys_and_excludes_dbt_tests(spark):
    rows = [run(i, None, seconds=i, warehouse_name=None) for i in (1, 2)]
    rows += [
        run("untimed", seconds=None),
        make_failed_run("t", model="check", kind="test"),
    ]
    health_df = marts.model_health(make_staged_runs(spark, rows), NOW)
    assert collect_by_key(
        health_df, "total_runs", "p95_elapsed_seconds", by="dbt_model_name"
    ) == {
        None: (2, pytest.approx(1.95)),
        "orders": (1, None),
    }


@pytest.mark.parametrize("fraction", [0, 0.5, 0.95, 1])
def test_exact_percentile_equals_numpy(spark, many_partitions, fraction):
    rng = random.Random(7)
    groups = {
        "hot": [rng.lognormvariate(3, 2) for _ in range(3000)],
        "bracketed": [rng.lognormvariate(3, 2) for _ in range(25_000)],
        "bracketed ties": [float(rng.randrange(20)) for _ in range(10_000)],
        "bracketed gap": [float(i + (i >= 9500) * 10**6) for i in range(10_000)],
        "ties": [float(rng.choice([0, 0, 1, 5])) for _ in range(200)],
        "signs": [rng.uniform(-50, 50) for _ in range(41)],
        "far apart": [0.001, 9e6],
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = make_df(spark, "key string, x double", [*rows, ("no values", None)])
    actual = collect_by_key(
        exact_percentile(values_df, ["key"], "x", fraction, "p"), "p", by="key"
    )
    assert actual.pop("no values") is None
    assert actual == pytest.approx(
        {key: np.quantile(values, fraction) for key, values in groups.items()}
    )


def test_run_metrics_keep_all_runs_when_incident_table_is_empty(spark):
    runs_df = make_staged_runs(spark, [run("a"), make_failed_run("b")])
    metrics_df = marts.run_metrics(runs_df, create_empty_df(spark, schemas.INCIDENTS))
    assert collect_by_key(metrics_df, "failure_category") == {"a": None, "b": None}


def test_unreliable_models_require_at_least_five_runs(spark):
    rows = [
        make_failed_run(f"{run_count}-{i}", model=f"ran {run_count}")
        for run_count in (4, 5)
        for i in range(run_count)
    ]
    report_df = reports.most_unreliable_models(
        marts.health_scores(make_staged_runs(spark, rows), NOW)
    )
    assert listed(report_df) == [("ran 5", 0.0, 5, 5)]


def test_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    rows = [run(name, name) for name in (None, "b", "B", "ä")] + [
        make_failed_run("f", model="z")
    ]
    ranking_df = reports.overall_health_ranking(
        marts.health_scores(make_staged_runs(spark, rows), NOW)
    )
    expected = [(1, "z"), (2, "B"), (3, "b"), (4, "ä"), (5, None)]
    assert listed(ranking_df, "position", "dbt_model_name") == expected


def test_seven_day_window_starts_at_midnight(spark):
    rows = [
        make_failed_run("in", kind="test", start_time=datetime(2024, 3, 21)),
        make_failed_run("out", start_time=datetime(2024, 3, 20, 23, 59, 59)),
    ]
    runs_df = incidents.categorise_runs(make_staged_runs(spark, rows))
    assert listed(reports.failures_last_7_days(runs_df, NOW)) == [("orders", 1)]
    counts = dict(listed(reports.category_failure_count(runs_df, NOW)))
    assert (len(counts), sum(counts.values()), counts["logic_error"]) == (10, 1, 1)


def test_month_over_month_change_is_null_when_previous_month_is_missing(spark):
    rows = [run(i, seconds=10 * i, start_time=datetime(2024, i, 9)) for i in (1, 2, 4)]
    report_df = reports.month_over_month_slowdown(make_staged_runs(spark, rows))
    expected = {date(2024, 1, 1): None, date(2024, 2, 1): 100.0, date(2024, 4, 1): None}
    assert collect_by_key(report_df, "pct_change", by="run_month") == expected


def test_failure_is_resolved_only_by_strictly_later_success_of_same_node(
    spark, advisor
):
    earlier_start = ago(hours=5)
    later_start = ago(hours=4)
    rows = [
        make_failed_run("resolved", model=None, start_time=earlier_start),
        run("r", None, start_time=later_start, warehouse_name="OTHER"),
        make_failed_run("tied", model="b", start_time=earlier_start),
        run("t", "b", start_time=earlier_start),
        make_failed_run("other kind", model="c", start_time=earlier_start),
        run("k", "c", kind="test", start_time=later_start),
    ]
    runs_df = make_staged_runs(spark, rows)
    enriched_df = incidents.enrich_incidents(
        incidents.incident_candidates(runs_df), advisor
    )
    report_df = incident_reports.unresolved_failures(runs_df, enriched_df, NOW)
    assert listed(report_df, "query_id") == [("other kind",), ("tied",)]


def test_unhealthiest_model_is_reported_without_incidents(spark, advisor):
    runs_df = make_staged_runs(
        spark, [run("a", "odd", execution_status="INCIDENT"), run("b")]
    )
    enriched_df = incidents.enrich_incidents(
        incidents.incident_candidates(runs_df), advisor
    )
    report_df = incident_reports.unhealthiest_model_report(
        marts.health_scores(runs_df, NOW), enriched_df
    )
    assert listed(report_df, "dbt_model_name", "position", "query_id") == [
        ("odd", None, None)
    ]
