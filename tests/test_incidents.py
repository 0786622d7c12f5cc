import re

import pytest
from pyspark.errors import PythonException

from runlens import schemas
from runlens.operators import backends, causes, fix_writing, incidents
from runlens.queries.incidents import generate_fix_suggestions
from runlens.queries.sql import build_statement
from tests.builders import (
    ago,
    make_failed_run,
    make_df,
    collect_by_key,
    listed,
    run,
    make_staged_runs,
)

SPILL = {"bytes_spilled_to_local_storage": 1}
QUEUED = {"queued_overload_time": 60_000}


def describe_incidents(spark, rows):
    return incidents.incident_description(
        incidents.incident_candidates(make_staged_runs(spark, rows))
    )


def test_describes_each_incident_type(spark):
    rows = [
        make_failed_run(
            "failed", "Boom", seconds=700.05, error_code="007", **SPILL, **QUEUED
        ),
        make_failed_run(
            "bare", None, model=None, warehouse_size=None, bytes_scanned=None
        ),
        make_failed_run("untimed", seconds=None),
        run("slow", seconds=1234.5, bytes_scanned=0),
        run("spilled", seconds=None, **SPILL),
        run("only queued", **QUEUED),
    ]
    assert collect_by_key(describe_incidents(spark, rows), "incident_description") == {
        "failed": "Model orders (unknown) failed on WH (Small) after 700.1 s. "
        "Code 007: Boom. Spilled. Queued. Scanned 1.00 GB.",
        "bare": "Model unknown (unknown) failed on WH (unknown) after 1.0 s. "
        "Code none: no message. Scanned 0 GB.",
        "untimed": None,
        "slow": "Model orders (unknown) was critical_slow: 1234.5 s on WH (Small). "
        "Scanned 0.00 GB.",
        "spilled": "Model orders ran unusually.",
    }


def test_long_error_is_truncated_by_code_points_in_description_only(spark):
    row = describe_incidents(spark, [make_failed_run("a", "🧩" * 450)]).first()
    assert (row.incident_description.count("🧩"), len(row.error_message)) == (400, 450)


def test_first_matching_rule_determines_category(spark):
    cases = [
        (
            "permission_denied",
            make_failed_run(1, "Table does not exist or NOT AUTHORIZED"),
        ),
        ("timeout", make_failed_run(2, "Connection timed out", **SPILL)),
        ("schema_drift", make_failed_run(3, "Unknown column: not found")),
        ("missing_object", make_failed_run(4, "Duplicate view not found")),
        ("data_quality_failure", make_failed_run(5, "NULL result")),
        ("network_error", make_failed_run(6, "Ambiguous socket")),
        ("warehouse_too_small", make_failed_run(7, "Out Of Memory", **QUEUED)),
        ("warehouse_too_small", make_failed_run(8, None, **SPILL)),
        ("warehouse_overloaded", make_failed_run(9, "?", **QUEUED)),
        ("logic_error", make_failed_run(10, "timed  out", model="network_stats")),
        ("logic_error", make_failed_run(11, "x" * 394 + "timeout")),
        ("cost_spike", run(12, seconds=301, bytes_spilled_to_local_storage=None)),
    ]
    classified_df = causes.classify_incidents(
        describe_incidents(spark, [row for _, row in cases])
    )
    expected = {row["query_id"]: category for category, row in cases}
    assert collect_by_key(classified_df, "failure_category") == expected


def test_playbook_placeholders_are_substituted_literally(spark):
    playbook_rows = [
        ("logic_error", "  Fix {model} on {warehouse}, then {model}.\n "),
        ("timeout", None),
    ]
    advisor = incidents.playbook_advisor(
        make_df(spark, schemas.FIX_PLAYBOOK, playbook_rows)
    )
    rows = [
        make_failed_run("odd", model="$1\\{warehouse}", warehouse_name="{model}"),
        make_failed_run("nameless", model=None, warehouse_name=None),
        make_failed_run("null advice", "timeout"),
        make_failed_run("no advice", "socket"),
    ]
    assert collect_by_key(
        advisor(describe_incidents(spark, rows)), "fix_suggestion"
    ) == {
        "odd": "Fix $1\\{warehouse} on {model}, then $1\\{warehouse}.\n",
        "nameless": "Fix unknown on unknown, then unknown.\n",
        "null advice": None,
        "no advice": None,
    }


def test_summary_reports_missing_fix_and_is_null_without_duration(spark, advisor):
    rows = [make_failed_run("a", "socket"), make_failed_run("b", seconds=None)]
    enriched_df = incidents.enrich_incidents(describe_incidents(spark, rows), advisor)
    assert collect_by_key(enriched_df, "incident_summary") == {
        "a": "Model: orders. Category: network_error. Warehouse: WH (Small). "
        "Duration: 1.0 seconds. Data scanned: 1.00 GB. Fix: no suggestion available",
        "b": None,
    }


def test_incident_ids_follow_start_time_order(spark, many_partitions):
    rows = [
        make_failed_run(f"{i:02}", start_time=ago(minutes=50 - i // 2))
        for i in range(40)
    ]
    numbered_df = incidents.assign_incident_ids(
        describe_incidents(spark, rows), after=100
    )
    assert collect_by_key(numbered_df, "incident_id") == {
        f"{i:02}": 101 + i for i in range(40)
    }


@pytest.mark.parametrize("batch_size", [1, 100])
def test_backend_responses_are_validated_and_trimmed(spark, batch_size):
    def writer(prompts):
        return [f" fix {None in prompts or len(prompts) > batch_size} "] * len(prompts)

    classifier = backends.keyword_classifier({"Boom": "timeout"}, otherwise="Timeout")
    advisor = backends.backend_advisor(classifier, writer, batch_size=batch_size)
    rows = [
        make_failed_run("a", "Boom"),
        make_failed_run("same", "Boom"),
        make_failed_run("b"),
        make_failed_run("c", seconds=None),
    ]
    result_df = advisor(describe_incidents(spark, rows))
    assert collect_by_key(result_df, "failure_category", "fix_suggestion") == {
        "a": ("timeout", "fix False"),
        "same": ("timeout", "fix False"),
        "b": (None, "fix False"),
        "c": (None, None),
    }


def test_backend_response_count_mismatch_raises(spark):
    classified_df = backends.classify_with(
        describe_incidents(spark, [make_failed_run("a")]), lambda *_: []
    )
    with pytest.raises(PythonException, match="0 answers to 1 texts"):
        classified_df.collect()


def test_classifier_receives_labels_and_task(spark):
    def classifier(texts, labels, task):
        return [labels[int(task)]] * len(texts)

    classified_df = backends.classify_with(
        describe_incidents(spark, [make_failed_run("a")]), classifier, ["x", "y"], "1"
    )
    assert collect_by_key(classified_df, "failure_category") == {"a": "y"}


def test_identifiers_in_error_do_not_affect_fix_selection(spark):
    rows = [
        make_failed_run("quoted", "invalid identifier 'session_timeout_s'"),
        make_failed_run(
            "bare", "Unknown column session_timeout_s in CORE.NETWORK_STATS"
        ),
    ]
    suggestions_df = fix_writing.specific_advisor()(describe_incidents(spark, rows))
    for category, fix in listed(suggestions_df, "failure_category", "fix_suggestion"):
        assert category == "schema_drift" and "with the columns that the inputs" in fix


def test_unknown_error_is_not_attributed_to_queueing(spark):
    rows = [
        make_failed_run(
            "a", "Relation 'RAW.TIPS' was retired", queued_overload_time=60_000
        )
    ]
    candidates_df = incidents.incident_candidates(make_staged_runs(spark, rows))
    fix = collect_by_key(
        fix_writing.specific_advisor()(candidates_df), "fix_suggestion"
    )["a"]
    assert fix.startswith(
        "Rerun orders on its own and follow its error, beginning with 'RAW.TIPS'"
    )
    assert "It also had to queue" in fix


def test_generated_fixes_include_incident_details(spark):
    cases = [
        ("'net_total'", make_failed_run(1, "Invalid identifier 'net_total'")),
        ("RAW.ORDERS", make_failed_run(2, "Relation RAW.ORDERS does not exist.")),
        (
            "relay-4.example.invalid",
            make_failed_run(3, "Connection to relay-4.example.invalid dropped"),
        ),
        ("error 042", make_failed_run(4, None, error_code="042")),
        ("on size Medium", run(5, **SPILL)),
        (
            "one warehouse size up",
            run(6, model=None, warehouse_size="Odd", seconds=None, **SPILL),
        ),
        ("08:00 UTC", run(7, seconds=400, **QUEUED)),
        ("It spilled as well", make_failed_run(8, "timeout", **SPILL)),
    ]
    suggestions_df = fix_writing.specific_advisor()(
        describe_incidents(spark, [row for _, row in cases])
    )
    fixes = collect_by_key(suggestions_df, "fix_suggestion")
    for phrase, row in cases:
        assert phrase in fixes[row["query_id"]]


def test_uses_writer_output_with_fallback_for_missing_responses(spark):
    def writer(prompts):
        return [" Defuse it. " if "Boom" in prompt else "" for prompt in prompts]

    rows = [
        make_failed_run("answered", "Boom"),
        make_failed_run("blank"),
        make_failed_run("no prompt", seconds=None),
    ]
    fixes = collect_by_key(
        fix_writing.specific_advisor(writer)(describe_incidents(spark, rows)),
        "fix_suggestion",
    )
    assert fixes["answered"] == "Defuse it."
    assert fixes["blank"] == fixes["no prompt"]
    assert fixes["blank"].startswith("Look at how the latest change to orders")


def test_every_incident_gets_model_specific_fix_of_two_or_three_sentences(
    spark, source_dir, duck
):
    fixes = collect_by_key(
        generate_fix_suggestions(spark, source_dir), "dbt_model_name", "fix_suggestion"
    )
    assert (
        fixes.keys()
        == dict(duck.sql(build_statement("classify_incidents")).fetchall()).keys()
    )
    for model, fix in fixes.values():
        assert (model or "the model") in fix
        assert len(re.findall(r"\.(?: [A-Z]|$)", fix)) in (2, 3)
    generic_fix_count = sum(
        "on its own and follow its error" in fix for _, fix in fixes.values()
    )
    assert generic_fix_count < 0.08 * len(
        duck.sql(build_statement("runs")).filter("is_failure")
    )
