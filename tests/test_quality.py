import json
from datetime import datetime

import pytest

from runlens import schemas
from runlens.operators import audits, quality, reviews
from runlens.operators.quality import DataTest
from runlens.operators.relational import filter_by_id
from runlens.sources import intake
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
    make_query_tag,
)


def test_data_tests_continue_after_failure(spark):
    ids_df = make_df(spark, "id int", [(1,), (None,), (None,), (2,), (2,), (2,)])
    models = {
        "all": ids_df,
        "one": filter_by_id(ids_df, "id", 1),
        "none": filter_by_id(ids_df, "id", 9),
    }
    tests = [
        DataTest(name, "id", test) for name in models for test in ("unique", "not_null")
    ]
    assert listed(quality.run_data_tests(models, tests).drop("column_name")) == [
        ("all", "not_null", 2, False),
        ("all", "unique", 1, False),
        ("none", "not_null", 0, True),
        ("none", "unique", 0, True),
        ("one", "not_null", 0, True),
        ("one", "unique", 0, True),
    ]
    with pytest.raises(ValueError, match="Unknown test"):
        quality.run_data_tests(models, [DataTest("all", "id", "positive")])


def test_key_checks_distinguish_nulls_from_duplicates(spark):
    df = make_df(
        spark, "a string, b int", [("x", 1), ("x", 1), ("x", 2), ("X", 1), (None, 1)]
    )
    assert listed(quality.check_unique(df, "a")) == [("x", 3)]
    assert listed(quality.check_primary_key(df, "a")) == [
        (None, "null", 1),
        ("x", "repeated", 3),
    ]
    violations_df = quality.check_primary_key(df, "a", "b")
    assert listed(violations_df, "problem", "row_count") == [
        ("null", 1),
        ("repeated", 2),
    ]


@pytest.mark.parametrize(
    ("newest", "lag", "is_stale"),
    [
        (ago(hours=2), 7200.0, False),
        (ago(hours=2, microseconds=1), 7200.000001, True),
        (ago(seconds=-1), -1.0, False),
        (None, None, True),
    ],
)
def test_freshness(spark, newest, lag, is_stale):
    df = make_df(spark, "at timestamp_ntz", [(newest,), (None,)])
    assert listed(quality.source_freshness(df, "at", NOW)) == [(newest, lag, is_stale)]


def test_every_statement_is_either_accepted_or_quarantined(spark, tmp_path):
    rows = [
        run("sound"),
        run("sound"),
        run("unknown totals", partitions_scanned=5, query_tag=None),
        run("backwards", seconds=-1, execution_status="fail"),
        run("overfull", seconds=None, partitions_scanned=2, partitions_total=1),
    ]
    result = intake.validate_query_history(log(spark, rows), str(tmp_path / "checked"))
    assert listed(result.accepted, "query_id") == [("sound",), ("unknown totals",)]
    assert collect_by_key(result.quarantined, "reasons") == {
        "backwards": ["bad_status", "ends_before_start", "negative_metric"],
        "overfull": ["no_duration", "too_many_partitions"],
    }


def test_invalid_schema_is_rejected_before_writing(spark, tmp_path):
    history_df = log(spark, [run("a")]).drop("role_name")
    history_df = history_df.withColumn("error_code", history_df.error_code.cast("int"))
    with pytest.raises(ValueError, match="role_name is missing.*error_code is int"):
        intake.validate_query_history(history_df, str(tmp_path / "checked"))
    assert not (tmp_path / "checked").exists()


def test_export_load_preserves_values_and_quarantines_raw_invalid_lines(
    spark, tmp_path
):
    start_time = "2024-03-10T02:30:00.000123"
    valid_record = {
        "query_id": "007",
        "start_time": start_time,
        "query_text": "a\n🧩",
        "query_tag": "",
    }
    valid_record["unknown_key"] = 1
    # These invalid lines are synthetic test data.
    invalid_lines = [
        '{"query_id":',
        "",
        "[1]",
        json.dumps({"query_id": "no start"}),
        json.dumps({"start_time": start_time}),
        json.dumps(
            {"query_id": "x", "start_time": start_time, "bytes_scanned": "many"}
        ),
    ]
    for day, lines in (
        ("one", [json.dumps(valid_record), *invalid_lines]),
        ("two", [json.dumps(valid_record)]),
    ):
        (tmp_path / "export" / day).mkdir(parents=True)
        (tmp_path / "export" / day / "log.json").write_text("\n".join(lines))
    result = intake.load_log_export(
        spark, str(tmp_path / "export"), str(tmp_path / "loaded")
    )
    assert result.accepted.schema == schemas.QUERY_LOG
    assert collect_by_key(
        result.accepted, "start_time", "query_text", "query_tag", "role_name"
    ) == {"007": (datetime.fromisoformat(start_time), "a\n🧩", "", None)}
    assert listed(result.quarantined, "raw_line") == sorted(
        (line,) for line in invalid_lines
    )


def test_tag_audit_assigns_first_matching_verdict_per_statement(spark):
    tags = [
        None,
        "",
        " ",
        "[1]",
        "{}",
        make_query_tag(app="bi"),
        '{"app": "dbt"}',
        make_query_tag(kind="Model"),
        make_query_tag(),
    ]
    rows = [run(i, query_tag=tag) for i, tag in enumerate(tags)]
    counts = collect_by_key(
        audits.audit_query_tags(log(spark, rows * 2)), "statement_count", by="verdict"
    )
    assert counts == {
        "untagged": 2,
        "unreadable": 2,
        "other_app": 2,
        "other_type": 2,
        "run": 1,
    }


def test_run_is_missed_only_at_or_before_prior_poll_high_water_mark(
    spark, many_partitions
):
    rows = [
        ("sets the mark", ago(hours=6), ago(hours=5)),
        ("same poll", ago(hours=8), ago(hours=5, minutes=59)),
        ("tied", ago(hours=6), ago(hours=4, minutes=59)),
        ("behind", ago(hours=7), ago(hours=1)),
        ("ahead", ago(hours=2), ago(hours=1)),
    ]
    runs_df = make_df(
        spark,
        "query_id string, start_time timestamp_ntz, logged_at timestamp_ntz",
        rows,
    )
    missed_runs = collect_by_key(
        audits.audit_missed_late_runs(runs_df), "poll_time", "seconds_behind"
    )
    assert missed_runs == {
        "tied": (ago(hours=4), 0.0),
        "behind": (ago(hours=1), 3600.0),
    }


def test_selects_latest_valid_review_label(spark):
    rows = [
        (1, "a", ago(days=3), "timeout"),
        (2, "a", ago(days=2), "logic_error"),
        (3, "a", ago(days=2), " COST_SPIKE "),
        (4, "a", ago(days=1), "unsure"),
        (5, "b", NOW, None),
    ]
    labels_df = reviews.reviewed_categories(
        make_df(spark, schemas.INCIDENT_REVIEWS, rows)
    )
    assert listed(labels_df) == [("a", "cost_spike")]


def test_reports_error_recurring_on_same_node_after_fix(spark):
    rows = [
        make_failed_run("fixed", "Key 1 is null", model=None, start_time=ago(days=9)),
        make_failed_run(
            "before the fix", "Key 2 is null", model=None, start_time=ago(days=6)
        ),
        make_failed_run("again", "KEY 33 is null", model=None),
        make_failed_run("other error", "timeout", model=None),
        make_failed_run("other node", "Key 4 is null"),
    ]
    reviews_df = make_df(
        spark, schemas.INCIDENT_REVIEWS, [(1, "fixed", ago(days=5), None, "Filtered")]
    )
    report_df = reviews.fixes_that_did_not_hold(
        make_staged_runs(spark, rows), reviews_df
    )
    recurred_at = ago(hours=1)
    assert listed(report_df) == [
        (None, "key # is null", ago(days=5), "Filtered", 1, recurred_at, recurred_at)
    ]
