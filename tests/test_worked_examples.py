"""Test reports on small inputs against hand-computed results. Each case covers nulls and a tie."""

from datetime import date, datetime

import pytest

from runlens import schemas
from runlens.operators import (
    audits,
    builds,
    incident_reports,
    incidents,
    marts,
    reports,
    warehouses,
)
from tests.builders import (
    ago,
    make_failed_run,
    make_df,
    collect_by_key,
    listed,
    log,
    run,
    make_staged_runs,
)

SPILL = {"bytes_spilled_to_local_storage": 1}


@pytest.fixture
def enriched(spark, advisor):
    def enrich(rows):
        candidates = incidents.incident_candidates(make_staged_runs(spark, rows))
        return incidents.enrich_incidents(candidates, advisor)

    return enrich


def test_retry_outcomes(spark):
    rows = [
        make_failed_run(1, seconds=2, invocation="healed", start_time=ago(hours=2)),
        run(2, invocation="healed"),
        make_failed_run(3, seconds=None, invocation="tied"),
        run(4, invocation="tied"),
        make_failed_run(5, seconds=3, invocation="other kind", start_time=ago(hours=2)),
        run(6, invocation="other kind", query_type="SELECT"),
        make_failed_run(7, invocation=None),
        run(8, "never failed"),
    ]
    outcomes = builds.retry_outcomes(make_staged_runs(spark, rows))
    assert listed(outcomes) == [("orders", "model", 3, 1, 1 / 3, 5.0)]


def test_invocation_summary(spark):
    rows = [
        run("a", None, 10, start_time=ago(hours=3)),
        make_failed_run(
            "c", "timeout", model="second", seconds=None, bytes_scanned=None
        ),
        make_failed_run("b", "Socket closed", model="first", seconds=60),
        run("d", invocation="calm"),
        run("e", invocation=None),
    ]
    assert listed(
        builds.invocation_summary(
            incidents.categorise_runs(make_staged_runs(spark, rows))
        )
    ) == [
        (
            "build-1",
            3,
            2,
            2,
            ago(hours=3),
            ago(minutes=59),
            70,
            2,
            "first",
            "network_error",
        ),
        ("calm", 1, 0, 1, ago(hours=1), ago(seconds=3599), 1, 1, None, None),
    ]


def test_warehouse_efficiency(spark):
    rows = [
        run(1, seconds=10, partitions_scanned=1, partitions_total=4, **SPILL),
        run(2, seconds=10, partitions_scanned=9, queued_overload_time=30_000),
        run(3, seconds=30, partitions_total=9, queued_overload_time=31_000),
        run(4, seconds=None, bytes_scanned=None, bytes_spilled_to_local_storage=None),
        run(5, seconds=None, warehouse_size=None),
    ]
    assert listed(warehouses.warehouse_efficiency(make_staged_runs(spark, rows))) == [
        ("WH", None, 1, 0, 0, 0, 1, None, None),
        ("WH", "Small", 4, 0.25, 0.25, 61, 3, pytest.approx(28), 0.25),
    ]


def test_attribute_warehouse_time(spark):
    rows = [
        run("a", "night", 7200, start_time=datetime(2024, 3, 1, 23)),
        run("a", "night", 7200, start_time=datetime(2024, 3, 1, 23)),
        run("b", "short", 600, start_time=datetime(2024, 3, 2)),
        run("c", seconds=300, start_time=datetime(2024, 3, 2), query_tag=None),
        run("no time", seconds=0),
        run("nowhere", warehouse_name=None),
    ]
    attributed_time = warehouses.attribute_warehouse_time(log(spark, rows)).drop(
        "warehouse_name"
    )
    assert listed(attributed_time) == [
        (date(2024, 3, 1), "model", "night", 1, 3600, 3600),
        (date(2024, 3, 2), None, None, 1, 300, 100),
        (date(2024, 3, 2), "model", "night", 1, 3600, 3250),
        (date(2024, 3, 2), "model", "short", 1, 600, 250),
    ]


def test_daily_health_history(spark):
    rows = [
        run(1, seconds=10, start_time=ago(days=7)),
        make_failed_run(2, seconds=None, start_time=ago(days=7)),
        run(3, seconds=30, **SPILL),
        run(4, None, 3, start_time=ago(days=7)),
        run(5, None, 5),
    ]
    history = marts.daily_health_history(make_staged_runs(spark, rows))
    assert listed(history.drop("dbt_materialization", "warehouse_name")) == [
        (None, date(2024, 3, 21), 1, 100, 0, 3, 3, False, 100),
        (None, date(2024, 3, 28), 2, 100, 0, 5, 4, False, 100),
        ("orders", date(2024, 3, 21), 2, 50, 0, 10, 10, False, 50),
        ("orders", date(2024, 3, 28), 3, 66.7, 1, 30, 20, True, 51.7),
    ]


def test_unlogged_node_runs(spark):
    planned_runs = [
        (1, "build-1", "orders"),
        (2, "build-1", "orders"),
        (3, "build-2", "orders"),
    ]
    planned_runs += [
        (4, "build-1", "skipped"),
        (5, "build-1", "skipped"),
        (6, "build-2", None),
    ]
    nodes = [(*node, "model", ago(hours=1)) for node in planned_runs]
    nodes.append((7, "build-1", "hook", "operation", ago(hours=1)))
    unlogged_runs = audits.find_unlogged_node_runs(
        make_df(spark, schemas.NODE_RUNS, nodes), make_staged_runs(spark, [run(1)])
    )
    assert listed(unlogged_runs, "node_run_id") == [(3,), (4,), (5,), (6,)]


def test_run_metric_trend(spark):
    thursday = datetime(2024, 2, 29, 23, 59)
    friday = datetime(2024, 3, 1)
    rows = [
        run(1, seconds=1, start_time=thursday),
        run(2, seconds=2, start_time=thursday),
        run(3, seconds=9, start_time=friday, bytes_scanned=None),
        make_failed_run(4, seconds=None, start_time=friday, bytes_scanned=None),
    ]
    assert listed(reports.run_metric_trend(make_staged_runs(spark, rows))) == [
        ("day", date(2024, 2, 29), 2, 0, 1.5, 2),
        ("day", date(2024, 3, 1), 2, 1, 9, None),
        ("month", date(2024, 2, 1), 2, 0, 1.5, 2),
        ("month", date(2024, 3, 1), 2, 1, 9, None),
        ("week", date(2024, 2, 26), 4, 1, 4, 2),
    ]


def test_top_failing_model_incidents(enriched):
    rows = [
        make_failed_run(f"{model}{i}", model=model)
        for model in ("b", "a")
        for i in (2, 1)
    ]
    rows += [make_failed_run(f"unnamed{i}", model=None) for i in range(3)]
    rows += [make_failed_run("test", model="b", kind="test"), run("slow", "b", 400)]
    report = incident_reports.top_failing_model_incidents(enriched(rows))
    assert listed(report, *report.columns[:4]) == [("a", 2, 1, "a1"), ("a", 2, 2, "a2")]


def test_model_incident_digest(enriched):
    rows = [
        make_failed_run("old", "Out of memory", model=None, start_time=ago(days=2)),
        make_failed_run("b", "Out of memory again", model=None),
        run("a", None, **SPILL),
    ]
    time_range = (ago(days=2), ago(hours=1))
    suggested_fix = "Move unknown one size up."
    digest = incident_reports.model_incident_digest(enriched(rows))
    assert listed(digest) == [
        (None, "warehouse_too_small", 3, 2, *time_range, "a", None, suggested_fix)
    ]


def test_unreliable_spilling_models(spark, enriched):
    rows = [
        *[run(i, "at the limit", **SPILL) for i in range(9)],
        make_failed_run(9, model="at the limit"),
        make_failed_run("no spill", model="dry"),
        make_failed_run("no advice", "Socket closed", model="wet", **SPILL),
        *[run(f"twice{i}", None, **SPILL) for i in range(2)],
        make_failed_run("not listed", "timeout", model=None),
    ]
    health = marts.health_scores(make_staged_runs(spark, rows), ago())
    report = incident_reports.unreliable_spilling_models(health, enriched(rows))
    assert listed(report.drop("dbt_materialization", "warehouse_name")) == [
        (None, 66.7, 3, 2, ["Move unknown one size up."]),
        ("wet", 0, 1, 1, []),
    ]


def test_latest_incident_ids_match_global_numbering(spark):
    hours_ago = {"old": 9, "tie1": 5, "tie2": 5, "tie3": 5, "new1": 1, "new2": 1}
    candidates = make_staged_runs(
        spark,
        [
            make_failed_run(query_id, start_time=ago(hours=n))
            for query_id, n in hours_ago.items()
        ],
    )
    latest_incidents = incident_reports.get_latest_with_ids(candidates, k=3)
    assert collect_by_key(latest_incidents, "incident_id") == {
        "tie1": 2,
        "new1": 5,
        "new2": 6,
    }
