import json
import random
from datetime import date, datetime, timedelta

from runlens import schemas
from runlens.functions.tags import TAG_COLUMNS
from runlens.operators import staging, workload
from runlens.settings import Settings
from tests.builders import (
    NOW,
    ago,
    make_df,
    collect_by_key,
    listed,
    log,
    run,
    make_staged_runs,
    make_query_tag,
)


def test_staged_runs_match_declared_schema(spark):
    assert (
        make_staged_runs(spark, [run("a")]).schema.simpleString()
        == schemas.STAGED_RUNS.simpleString()
    )


def test_staging_keeps_only_valid_tags_of_monitored_nodes(spark):
    # The malformed tags are synthetic test data.
    tags = {
        "plain": make_query_tag(),
        "multi-line": json.dumps(json.loads(make_query_tag(kind="seed")), indent=2),
        "padded": f" {make_query_tag(kind='snapshot')}\n",
        "escaped app": make_query_tag().replace("dbt", "\\u0064bt"),
        "null": None,
        "empty": "",
        "number": "42",
        "cut off": make_query_tag()[:-1],
        "single quotes": make_query_tag().replace('"', "'"),
        "repeated key": make_query_tag().replace("{", '{"app": "dbt", '),
        "trailing text": make_query_tag() + " and more}",
        "closes a list": make_query_tag() + "]{}",
        "raw line break": make_query_tag().replace("orders", "or\nders"),
        "last comma": make_query_tag()[:-1] + ",}",
        "two objects": f"{make_query_tag()},{make_query_tag()}",
        "in a list": f"[{make_query_tag()}]",
        "nested": f'{{"child": {make_query_tag()}}}',
        "other app": make_query_tag(app="DBT"),
        "hook": make_query_tag(kind="operation"),
    }
    runs = make_staged_runs(
        spark, [run(name, query_tag=tag) for name, tag in tags.items()]
    )
    assert set(collect_by_key(runs, "query_tag")) == {
        "plain",
        "multi-line",
        "padded",
        "escaped app",
    }


def test_tag_values_are_cast_and_missing_values_are_null(spark):
    rows = [
        run("bare"),
        run(
            "full",
            query_tag=make_query_tag('a "b"\\', target_name=2, full_refresh=True),
        ),
        run("quoted", query_tag=make_query_tag(None, full_refresh="false")),
        run("other", query_tag=make_query_tag(full_refresh=1)),
    ]
    assert collect_by_key(
        make_staged_runs(spark, rows), "dbt_model_name", "dbt_target", "is_full_refresh"
    ) == {
        "bare": ("orders", None, None),
        "full": ('a "b"\\', "2", True),
        "quoted": (None, None, False),
        "other": ("orders", None, None),
    }


def test_tag_parsing_is_independent_of_json_formatting(spark):
    rng = random.Random(3)
    values = ["orders", "a b.c-1", "", " ", "x,y", "größe", 'q"', "\\", "app", None]
    payloads = []
    for _ in range(300):
        choices = values[: rng.choice([2, len(values)])]
        keys = [key for key in TAG_COLUMNS if rng.random() < 0.8]
        if rng.random() < 0.2:
            rng.shuffle(keys)
        flags = {"full_refresh": [True, False]}
        payloads.append({key: rng.choice(flags.get(key, choices)) for key in keys})
    dump_options = [
        {},
        {"indent": 2},
        {"indent": "\t"},
        {"separators": ",:", "ensure_ascii": False},
    ]
    tags = [json.dumps(payload, **rng.choice(dump_options)) for payload in payloads]
    parsed = staging.parse_query_tag(
        make_df(spark, "n long, query_tag string", enumerate(tags))
    )
    expected = {
        n: tuple(map(payload.get, TAG_COLUMNS)) for n, payload in enumerate(payloads)
    }
    assert (
        collect_by_key(parsed.filter("is_tag_readable"), *TAG_COLUMNS.values(), by="n")
        == expected
    )


def test_slow_run_and_queue_thresholds_are_exclusive(spark):
    rows = [
        run("a", seconds=300, queued_overload_time=30_000),
        run("b", seconds=300.001, queued_overload_time=30_001),
        run("c", seconds=600),
        run("d", seconds=600.001),
        run("e", seconds=None, queued_overload_time=None),
    ]
    assert collect_by_key(
        make_staged_runs(spark, rows), "slow_run_flag", "had_queue_wait"
    ) == {
        "a": (None, False),
        "b": ("slow", True),
        "c": ("slow", False),
        "d": ("critical_slow", False),
        "e": (None, None),
    }


def test_staging_applies_custom_settings(spark):
    settings = Settings(app="loader", slow_seconds=1)
    rows = [run("a", seconds=2, query_tag=make_query_tag(app="loader")), run("b")]
    runs = staging.stage_query_history(log(spark, rows), settings=settings)
    assert collect_by_key(runs, "slow_run_flag") == {"a": "slow"}


def test_has_spill_uses_three_valued_logic(spark):
    spilled_bytes = {
        "none": (0, 0),
        "open": (None, 0),
        "remote": (None, 1),
        "local": (1, 0),
    }
    rows = [
        run(
            name,
            bytes_spilled_to_local_storage=local,
            bytes_spilled_to_remote_storage=remote,
        )
        for name, (local, remote) in spilled_bytes.items()
    ]
    expected = {"none": False, "open": None, "remote": True, "local": True}
    assert collect_by_key(make_staged_runs(spark, rows), "has_spill") == expected


def test_gb_scanned_rounds_half_away_from_zero(spark):
    rows = [
        run(size, bytes_scanned=size) for size in (2**27, 2**27 - 1, -(2**27), None)
    ]
    assert listed(make_staged_runs(spark, rows), "gb_scanned") == [
        (None,),
        (-0.13,),
        (0.12,),
        (0.13,),
    ]


def test_unknown_statuses_are_neither_failure_nor_success(spark):
    rows = [run(status, execution_status=status) for status in ("FAIL", "fail", None)]
    expected = {"FAIL": (True, False), "fail": (False, False), "None": (None, None)}
    assert (
        collect_by_key(make_staged_runs(spark, rows), "is_failure", "is_success")
        == expected
    )


def test_time_buckets_ignore_session_timezone_dst_gap(spark):
    runs = make_staged_runs(
        spark, [run("a", start_time=datetime(2024, 3, 10, 2, 30, 15))]
    )
    assert listed(runs, "run_date", "run_hour") == [
        (date(2024, 3, 10), datetime(2024, 3, 10, 2))
    ]


def test_staging_deduplicates_log_rows(spark):
    assert listed(
        make_staged_runs(spark, [run("a")] * 50 + [run("b")]), "query_id"
    ) == [("a",), ("b",)]


def test_lookback_is_inclusive_and_high_water_mark_is_exclusive(spark):
    cutoff = ago(days=30)
    microsecond = timedelta(microseconds=1)
    history = log(
        spark,
        [
            run(offset, start_time=cutoff + offset * microsecond)
            for offset in (-1, 0, 1)
        ],
    )
    assert listed(staging.filter_initial_lookback(history, NOW), "query_id") == [
        ("0",),
        ("1",),
    ]
    assert listed(
        staging.filter_after_high_water_mark(history, cutoff), "query_id"
    ) == [("1",)]


def test_restatement_uses_latest_valid_version(spark):
    versions = [
        run("a", seconds=1, logged_at=ago(hours=3)),
        run("a", seconds=2, logged_at=ago(hours=2)),
        run("a", seconds=2, logged_at=ago(hours=2)),
        run("a", seconds=3, logged_at=ago(hours=1), query_tag=None),
    ]
    batch = staging.stage_restatements(log(spark, versions))
    assert collect_by_key(batch, "total_elapsed_seconds") == {"a": 2.0}


def test_query_tags_are_compact_json_and_round_trip(spark):
    names = ['say "hi"', "back\\slash/", "größe 🧩 ", "line\nbreak\t", "", None]
    nodes = make_df(
        spark, schemas.NODE_RUNS, [(i, "b", n, "model") for i, n in enumerate(names)]
    )
    parsed = staging.parse_query_tag(staging.build_query_tag(nodes))
    for name, tag, parsed_name in listed(
        parsed, "node_name", "query_tag", "dbt_model_name"
    ):
        payload = json.loads(make_query_tag(name, invocation="b"))
        assert tag == json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
        assert parsed_name == name


def test_owner_name_is_null_if_either_part_is_null(spark):
    owners = make_df(
        spark, schemas.FRANCHISE, [(1, "Ada", "Vale"), (2, "Ada", None), (3, "", "V")]
    )
    names = collect_by_key(
        workload.stage_franchise(owners), "franchise_owner_name", by="franchise_id"
    )
    assert names == {1: "Ada Vale", 2: None, 3: " V"}


def test_only_orders_with_a_positive_total_are_staged(spark):
    rows = [
        {"order_total": total, "order_ts": NOW} for total in (None, -1.0, 0.0, 0.01)
    ]
    orders = workload.stage_order_header(make_df(spark, schemas.ORDER_HEADER, rows))
    assert listed(orders, "order_total", "order_month") == [
        (0.01, datetime(2024, 3, 1))
    ]
