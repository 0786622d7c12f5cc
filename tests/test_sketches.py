import math
import random
from collections import defaultdict
from datetime import date, timedelta

from runlens.operators import sketches
from runlens.queries import analysis
from runlens.queries.sql import build_statement
from tests.builders import make_df, listed, run, make_staged_runs


def is_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values, count = sorted(values), len(values)
    ranks = (
        math.floor((quantile - rank_error) * count),
        math.ceil((quantile + rank_error) * count) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in ranks)
    return low <= estimate <= high


def assert_rolling_p95(result, timed_runs):
    daily_durations = defaultdict(list)
    for warehouse, day, seconds in timed_runs:
        daily_durations[warehouse, day].append(seconds)
    actual = listed(result)
    assert {row[:2] for row in actual} == set(daily_durations)
    for warehouse, day, count, estimate in actual:
        window_durations = [
            x
            for lag in range(7)
            for x in daily_durations.get((warehouse, day - timedelta(lag)), [])
        ]
        assert count == len(window_durations)
        assert is_within_rank_error(estimate, window_durations, 0.95, 0.02)


def test_model_percentiles_are_within_one_percent_rank_error(spark, source_dir, duck):
    group_keys = "dbt_model_name, dbt_materialization, warehouse_name"
    runs = duck.sql(build_statement("runs")).filter("dbt_resource_type = 'model'")
    groups = runs.aggregate(f"{group_keys}, list(total_elapsed_seconds)").fetchall()
    durations = {row[:3]: [x for x in row[3] if x is not None] for row in groups}
    actual = listed(analysis.approx_model_percentiles(spark, source_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(xs) for key, xs in durations.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            values = durations[row[:3]]
            assert (
                is_within_rank_error(estimate, values, quantile, 0.01)
                if values
                else estimate is None
            )


def test_model_without_durations_has_null_percentiles(spark):
    result = sketches.approx_model_percentiles(
        make_staged_runs(spark, [run("a", None, seconds=None)])
    )
    assert listed(result) == [(None, None, "WH", 0, None, None, None)]


def test_rolling_p95_on_source_log_is_within_rank_error(spark, source_dir, duck):
    timed_runs = duck.sql(build_statement("runs")).filter("millis IS NOT NULL")
    runs = timed_runs.select(
        "warehouse_name, run_date, total_elapsed_seconds"
    ).fetchall()
    assert_rolling_p95(analysis.approx_rolling_p95(spark, source_dir), runs)


def test_high_volume_daily_sketches_stay_small_and_accurate(spark):
    rng = random.Random(1)
    runs_per_day = {1: 60_000, 2: 3, 7: 20_000, 8: 1, 20: 2}
    runs = [
        (None, date(2024, 3, day), rng.lognormvariate(day / 4, 2) - 1)
        for day, run_count in runs_per_day.items()
        for _ in range(run_count)
    ]
    schema = "warehouse_name string, run_date date, total_elapsed_seconds double"
    null_duration_run = (None, date(2024, 3, 9), None)
    daily_sketches = sketches.build_daily_duration_sketches(
        make_df(spark, schema, [*runs, null_duration_run])
    )
    assert max(len(row.durations) for row in daily_sketches.collect()) < 30_000
    assert_rolling_p95(sketches.rolling_p95(daily_sketches), runs)


def test_activity_counts_are_within_five_percent(spark, source_dir, duck):
    exact_rows = sorted(duck.sql(build_statement("exact_activity_counts")).fetchall())
    approx_rows = listed(analysis.approx_activity_counts(spark, source_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        for estimate, exact_count in zip(approx_row[3:], exact_row[3:], strict=True):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_activity_counts_include_empty_strings_and_exclude_nulls(spark):
    counts = sketches.approx_activity_counts(
        make_staged_runs(spark, [run("a", None, invocation="")])
    )
    assert {row[2:] for row in listed(counts)} == {(1, 1, 0, 0)}
