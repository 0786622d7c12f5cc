import random
from itertools import accumulate

import pytest

from runlens.operators import incidents, ordering, outages, warehouses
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

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows():
    rng = random.Random(11)
    keys = rng.choices(["hot", "cold", "rare", None], [20, 5, 1, 2], k=600)
    return [(key, index, rng.randint(-50, 50)) for index, key in enumerate(keys)]


ROWS = generate_skewed_rows()


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, place int, x long", reversed(ROWS))


def test_row_numbers_are_contiguous_across_partitions(rows):
    numbered_df = ordering.with_row_number(rows, ["place"], "position", start=10)
    assert listed(numbered_df, "place", "position") == [
        (i, i + 10) for i in range(len(ROWS))
    ]


def test_prefix_sums_and_maxima_span_partitions(rows):
    values = [x for *_, x in ROWS[:-1]]
    sums_df = ordering.with_prefix_sums(rows, ["place"], {"total": "x"})
    assert listed(sums_df, "place", "total") == list(
        enumerate(accumulate(values, initial=0))
    )
    maxima_df = ordering.with_prefix_maxima(rows, ["place"], {"most": "x"})
    assert listed(maxima_df, "place", "most") == list(
        enumerate([None, *accumulate(values, max)])
    )


def test_empty_input_returns_empty_output(rows):
    assert ordering.with_row_number(rows.limit(0), ["place"], "position").isEmpty()
    assert ordering.with_prefix_sums(rows.limit(0), ["place"], {"total": "x"}).isEmpty()


def test_preceding_values_span_blocks_but_not_keys(rows, monkeypatch):
    monkeypatch.setattr(ordering, "_BLOCK_ROWS", 7)
    result_df = ordering.with_preceding_values(
        rows, ["key"], ["place"], "x", 5, "before"
    )
    expected = {
        index: [x for other_key, _, x in ROWS[:index] if other_key == key][-5:]
        for key, index, _ in ROWS
    }
    assert collect_by_key(result_df, "before", by="place") == expected


@pytest.mark.parametrize("limit", [3, 5000])
def test_top_rows_per_group_with_small_and_large_limits(rows, limit):
    ranks = {
        index: sum(row[0] == key for row in ROWS[: index + 1]) for key, index, _ in ROWS
    }
    expected = {index: rank for index, rank in ranks.items() if rank <= limit}
    top_df = ordering.top_n_per_group(rows, ["key"], ["place"], limit)
    assert collect_by_key(top_df, "position", by="place") == expected


def test_episodes_span_first_failure_to_next_success(spark):
    statuses = ["FAIL", "SUCCESS", "SUCCESS", "FAIL", None, "FAIL", "SUCCESS", "FAIL"]
    rows = [
        run(i, None, execution_status=status, start_time=ago(minutes=60 - i))
        for i, status in enumerate(statuses)
    ]
    rows += [
        run("other model", "a"),
        make_failed_run("other kind", model=None, kind="test"),
    ]
    episodes_df = outages.failure_episodes(
        incidents.categorise_runs(make_staged_runs(spark, rows))
    )
    assert collect_by_key(
        episodes_df, "failure_count", "recovery_seconds", by="first_query_id"
    ) == {
        "0": (1, 60.0),
        "3": (2, 180.0),
        "7": (1, None),
        "other kind": (1, None),
    }


def test_contention_matches_brute_force_overlap_count(spark):
    rng = random.Random(2)
    rows = [
        run(
            i,
            seconds=rng.choice([-5, 0, 5, 10, 60]),
            start_time=ago(seconds=5 * rng.randrange(20)),
            warehouse_name=rng.choice(["A", "A", "B", None]),
            queued_overload_time=rng.choice([0, 40_000, None]),
            **rng.choice([{}, {}, {}, {"query_tag": None}, {"end_time": None}]),
        )
        for i in range(300)
    ]
    expected = {}
    for queued_run in (
        row for row in rows if row["query_tag"] and row["queued_overload_time"]
    ):
        active_rows = [
            row
            for row in rows
            if row is not queued_run and row["warehouse_name"] and row["end_time"]
            if row["warehouse_name"] == queued_run["warehouse_name"]
            if row["start_time"] <= queued_run["start_time"] < row["end_time"]
        ]
        expected[queued_run["query_id"]] = (
            len(active_rows),
            sum(not row["query_tag"] for row in active_rows),
        )
    contention_df = warehouses.queued_run_contention(log(spark, rows + rows[:50]))
    assert (
        collect_by_key(contention_df, "active_statements", "active_foreign") == expected
    )


def test_cost_spike_requires_five_prior_runs_and_over_three_times_median(spark):
    scan_sizes = [10, 10, 20, 20, 900, 60, 0, 61]
    rows = [
        run(i, bytes_scanned=size, start_time=ago(hours=9 - i))
        for i, size in enumerate(scan_sizes)
    ]
    spikes_df = warehouses.cost_spike_runs(make_staged_runs(spark, rows))
    assert collect_by_key(spikes_df, "baseline_bytes", "spike_ratio") == {
        "7": (20.0, 3.05)
    }
