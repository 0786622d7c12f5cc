import pytest

from runlens.operators import trends
from tests.builders import (
    NOW,
    ago,
    make_failed_run,
    collect_by_key,
    run,
    make_staged_runs,
)


def make_daily_runs(model, seconds_by_age):
    return [
        run(f"{model}-{age}", model, seconds, start_time=ago(days=age))
        for age, seconds in seconds_by_age.items()
    ]


def test_slowdown_onset_requires_sustained_runtime_increase(spark):
    ages = range(1, 61)
    rows = [
        *make_daily_runs("stepped", {age: 20 if age <= 40 else 10 for age in ages}),
        *make_daily_runs("faster", {age: 10 if age <= 40 else 20 for age in ages}),
        *make_daily_runs("one spike", {age: 500 if age == 3 else 10 for age in ages}),
        *make_daily_runs("steady", dict.fromkeys(ages, 10)),
        *make_daily_runs("untimed", dict.fromkeys(ages)),
        make_failed_run(
            "slow failure", model="stepped", seconds=900, start_time=ago(days=50)
        ),
    ]
    onsets = trends.slowdown_onsets(make_staged_runs(spark, rows))
    actual = collect_by_key(
        onsets, "slower_since", "runs_before", "pct_slower", by="dbt_model_name"
    )
    assert actual == {"stepped": (ago(days=40).date(), 20, pytest.approx(100))}


def test_overdue_detection_uses_per_model_run_intervals(spark):
    rows = [
        *make_daily_runs("stopped", dict.fromkeys(range(3, 9), 1)),
        *make_daily_runs("weekly", dict.fromkeys(range(6, 50, 7), 1)),
        *make_daily_runs("due now", dict.fromkeys(range(1, 9), 1)),
        *make_daily_runs("too new", dict.fromkeys(range(10, 14), 1)),
        run("after the report", "stopped", start_time=ago(days=-1)),
    ]
    overdue = trends.overdue_models(make_staged_runs(spark, rows), NOW)
    actual = collect_by_key(
        overdue, "longest_pause_seconds", "silent_seconds", by="dbt_model_name"
    )
    assert actual == {"stopped": (86_400, 3 * 86_400)}
