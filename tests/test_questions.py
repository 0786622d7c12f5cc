import json
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit

from runlens import schemas
from runlens.functions.text import distinct_words
from runlens.functions.times import timestamp_literal
from runlens.operators import (
    incidents,
    marts,
    meaning,
    metrics,
    periods,
    questions,
    routing,
)
from runlens.operators.associations import SEED_PHRASES, stem_text
from runlens.queries.inputs import Inputs
from runlens.queries.search import answer_plain_questions, semantic_incident_search
from runlens.queries.sql import build_statement
from runlens.session import as_work_table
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

ROWS = [
    run("a1", "alpha", 10),
    run("a2", "alpha", 30),
    make_failed_run(
        "a3", "Insufficient privileges on the vault", model="alpha", seconds=20
    ),
    run("b1", "beta", 100, warehouse_name="BIG"),
    make_failed_run("c1", "Socket closed by peer", model="gamma", warehouse_name=None),
    make_failed_run("c2", "Statement timeout", model="gamma", warehouse_name=None),
    make_failed_run("c3", "Network path is down", model="gamma", warehouse_name=None),
]
FIELDS = [
    (1, "runs", "dimension", "warehouse_name", ["Engine"]),
    (2, "runs", "dimension", "run_date", None),
    (3, "runs", "measure", "failure_count", ["breakages", "trouble"]),
    (4, "runs", "measure", "gb_scanned", ["trouble"]),
    (5, "health", "measure", "total_runs", ["builds"]),
    (6, "runs", "measure", "not_computed", []),
]


@pytest.fixture
def runs(spark):
    return incidents.categorise_runs(make_staged_runs(spark, ROWS))


@pytest.fixture
def enriched(runs, advisor):
    return incidents.enrich_incidents(incidents.incident_candidates(runs), advisor)


def test_roll_up_resolves_synonyms(runs):
    health = marts.health_scores(runs, NOW)
    result = metrics.roll_up(
        health,
        metrics.HEALTH,
        [" Compute "],
        ["runs", "pass rate"],
        where="total_runs > 1",
    )
    assert listed(result) == [(None, 3, 0.0), ("WH", 3, 66.7)]
    with pytest.raises(ValueError, match="no dimension 'team'"):
        metrics.roll_up(health, metrics.HEALTH, ["team"], ["runs"])


def test_metric_requests_with_unresolved_fields_are_skipped(spark, runs):
    requests = [
        (1, "", "runs", [" ENGINE ", "warehouse_name"], ["breakages", "failure_count"]),
        (2, "", "runs", None, ["breakages"], "engine", "WH"),
        (3, "", "runs", [], ["breakages"], "run_date", "2024-03-28"),
        (4, "null filter value", "runs", [], ["breakages"], "engine", None),
        (5, "nothing left", "runs", [], ["breakages"], "engine", "wh"),
        (6, "ambiguous", "runs", [], ["trouble"]),
        (7, "null name", "runs", [None], ["breakages"]),
        (8, "other mart's field", "runs", [], ["builds"]),
        (9, "no measure", "runs", ["engine"], None),
        (10, "measure as filter", "runs", [], ["breakages"], "breakages", "1"),
        (11, "undefined measure", "runs", [], ["not_computed"]),
    ]
    fields = make_df(spark, schemas.SEMANTIC_FIELDS, FIELDS)
    answers = metrics.run_level_metrics(
        runs, make_df(spark, schemas.METRIC_REQUESTS, requests), fields
    )
    expected = [(1, None, 3), (1, "BIG", 0), (1, "WH", 1), (2, None, 1), (3, None, 4)]
    assert listed(answers, "request_id", "warehouse_name", "measure_value") == expected
    assert listed(answers.select("run_date").distinct()) == [(None,)]


def test_semantic_search_finds_incidents_without_keyword_overlap(spark, enriched):
    expected = {
        "forbidden credentials": "a3",
        "hanging forever": "c2",
        "closing sockets": "c1",
    }
    requests = [
        (i, json.dumps({"query": query, "limit": 2}))
        for i, query in enumerate(expected)
    ]
    hits = meaning.semantic_incident_search(
        enriched, make_df(spark, schemas.SEARCH_REQUESTS, requests)
    )
    actual = {
        (request_id, position): query_id
        for request_id, position, query_id, *_ in listed(hits)
    }
    summaries = collect_by_key(enriched, "incident_summary")
    for request_id, (query, query_id) in enumerate(expected.items()):
        assert actual[request_id, 1] == query_id
        assert not any(word in summaries[query_id].lower() for word in query.split())
    # The other network error contains none of the query terms, even in its error message.
    assert actual[2, 2] == "c3"


def test_saved_searches_return_expected_failure_category(spark, source_dir, duck):
    categories = {
        "raise the time limit": "timeout",
        "spills to disk": "warehouse_too_small",
        "missing grant for role": "permission_denied",
        "network socket closed": "network_error",
        "input table gone": "missing_object",
    }
    searches = duck.sql(build_statement("valid_searches")).select(
        "request_id, query_text, hit_limit"
    )
    hits = listed(
        semantic_incident_search(spark, source_dir), "request_id", "failure_category"
    )
    labelled_searches = [
        search for search in searches.fetchall() if search[1] in categories
    ]
    assert labelled_searches
    for request_id, query, limit in labelled_searches:
        assert hits.count((request_id, categories[query])) == limit


def test_semantic_index_learns_unseeded_terms_from_search_log(spark, source_dir):
    inputs = Inputs(spark, source_dir)
    is_training = col("asked_at") < timestamp_literal(datetime(2024, 3, 1))
    incidents_df = as_work_table(inputs.incidents())
    searches = inputs.source("search_log")
    seed_terms = distinct_words(stem_text(lit(" ".join(SEED_PHRASES.values()))))
    held_out = (
        searches.filter(
            ~is_training
            & ~arrays_overlap(distinct_words(stem_text(col("search_text"))), seed_terms)
        )
        .join(incidents_df, col("opened_query_id") == col("query_id"))
        .selectExpr(
            "search_id request_id",
            "search_text query",
            "1 hit_limit",
            "failure_category",
        )
    )
    hits = meaning.search_semantic_index(
        meaning.build_semantic_index(incidents_df, searches.filter(is_training)),
        held_out,
    )
    actual, expected = (
        collect_by_key(df, "failure_category", by="request_id")
        for df in (hits, held_out)
    )
    accuracy = fmean(
        actual.get(request_id) == category for request_id, category in expected.items()
    )
    assert len(expected) > 50 and accuracy >= 0.6


def get_answers(runs, advisor, question_texts):
    spark = runs.sparkSession
    return questions.answer_questions(
        make_df(spark, "request_id long, question string", enumerate(question_texts)),
        metrics.build_declared_fields(spark),
        marts.model_health(runs, NOW),
        runs,
        incidents.enrich_incidents(incidents.incident_candidates(runs), advisor),
        NOW,
    )


def test_questions_are_routed_and_answered(runs, advisor):
    question_texts = [
        "Which model has the lowest pass rate?",
        "Top 1 models by average duration",
        "Failures by category where warehouse is WH?",
        "What went wrong with alpha?",
        "Which model has the most failures and what went wrong?",
        "Timeout failures by team",
        None,
    ]
    answers = get_answers(runs, advisor, question_texts).filter(
        "position IS NULL OR position = 1"
    )
    assert listed(
        answers.select("request_id", "route", "source", "subject").distinct()
    ) == [
        (0, "metrics", "health", "dbt_model_name=gamma"),
        (1, "metrics", "health", "dbt_model_name=beta"),
        (2, "metrics", "runs", "failure_category=null"),
        (2, "metrics", "runs", "failure_category=permission_denied"),
        (3, "incidents", "incidents", "query_id=a3"),
        (4, "both", "top_failing_model_incidents", "dbt_model_name=gamma"),
        (4, "both", "top_failing_model_incidents", "query_id=c1"),
        (5, "unclear", None, None),
        (6, "unclear", None, None),
    ]


def test_answers_are_filtered_by_entity_category_and_time_range(spark, advisor):
    spill = {"bytes_spilled_to_local_storage": 1}
    rows = [
        make_failed_run("old", "Timeout", model="daily_runs", start_time=ago(days=9)),
        make_failed_run(
            "night", "Timeout", model="daily_runs", start_time=ago(hours=10)
        ),
        run("healed", "daily_runs", 40, warehouse_name="WH_BIG", **spill),
        make_failed_run(
            "drift", "Unknown column tip", model="stg_tips", start_time=ago(days=2)
        ),
        run("before", "dim_stall", 1, start_time=ago(days=20), bytes_scanned=2**33),
        run("after", "dim_stall", 9),
    ]
    daily, tips, stall = (
        f"dbt_model_name={m}" for m in ("daily_runs", "stg_tips", "dim_stall")
    )
    overnight_timeout, old_timeout, spilled_run, schema_drift = (
        (f"query_id={query_id}", None)
        for query_id in ("night", "old", "healed", "drift")
    )
    expected = {
        "Count the timeout failures of the past 7 days": [("overall", 1)],
        "Success rate of stg_tips": [("overall", 0)],
        "Health score of no_such_model": [(None, None)],
        "Total runs on WH_BIG": [("overall", 1)],
        "Which model is the most expensive?": [(stall, 4.5), (stall, 9), (stall, 2)],
        "List the models that are getting slower than last month.": [
            (stall, 5),
            (stall, 9),
            (stall, 80),
        ],
        "Models by lowest health score and runs": [
            *[(tips, 0), (tips, 1), (daily, 45), (daily, 3), (stall, 95), (stall, 2)]
        ],
        "The top 1 most common failure categories": [("failure_category=timeout", 2)],
        "Which kind of error was most common this week? Top 1": [
            ("failure_category=schema_drift", 1)
        ],
        "What failed overnight?": [overnight_timeout],
        "Were there schema drift errors?": [schema_drift],
        "Suggest fixes for the timeouts": [overnight_timeout, old_timeout],
        "What is still unresolved this week?": [schema_drift],
        "Fixes for the model with the most runs": [
            (daily, 3),
            spilled_run,
            overnight_timeout,
            old_timeout,
        ],
        "Why is a tip rejected?": [schema_drift],
        "Success rate yesterday": [(None, None)],
        "Failures of stg_tips and dim_stall": [(None, None)],
    }
    answers = get_answers(
        incidents.categorise_runs(make_staged_runs(spark, rows)), advisor, expected
    )
    actual = {question: [] for question in expected}
    columns = ("question", "source", "position", "measure_name", "subject", "value")
    for question, *_, subject, value in listed(answers, *columns):
        actual[question].append((subject, value))
    assert actual.pop("Why is a tip rejected?")[:1] == expected.pop(
        "Why is a tip rejected?"
    )
    assert actual == expected


def test_routing_assigns_intent_only_to_fully_parsed_questions(spark, runs):
    expected = {
        "Which model has the lowest success rate?": ("most_unreliable_models", 1),
        "What are the top 5 most expensive models by data scanned?": (
            "most_expensive_models",
            5,
        ),
        "What's the most expensive model in the pipeline right now?": (
            "most_expensive_models",
            1,
        ),
        "Models that are getting slower compared to last month.": (
            "models_getting_slower",
            None,
        ),
        "A health ranking of every model": ("overall_health_ranking", None),
        "Health score of stg_tips": ("model_health_lookup", None),
        "Why is the unhealthiest model so bad?": ("unhealthiest_model_report", 1),
        "Models with both low reliability and spill": (
            "unreliable_spilling_models",
            None,
        ),
        "Which failures were caused by the warehouse being too small?": ("list", None),
        "What went wrong with the stg_tips model?": ("list", None),
        "Which kinds of failure occur most often?": ("roll_up", None),
        "Show the most failures per warehouse": ("roll_up", None),
        "Which model has the most failures and what went wrong with the socket?": (
            None,
            1,
        ),
        "Which runs did not fail?": (None, None),
        "Why did it break over the weekend?": (None, None),
        "How many incidents were fixed?": (None, None),
        "How many models have failures?": (None, None),
        "List the timeouts and the network errors": (None, None),
    }
    questions_df = make_df(
        spark, "request_id long, question string", enumerate(expected)
    )
    routed_df = routing.route_questions(
        questions_df, metrics.build_declared_fields(spark), runs, NOW
    )
    assert collect_by_key(routed_df, "intent", "limit", by="question") == expected


def test_date_expressions_are_parsed_into_time_ranges(spark):
    expected = {
        "last Tuesday": ("2024-03-26", "2024-03-27"),
        "on thursday": ("2024-03-21", "2024-03-22"),
        "in January": ("2024-01-01", "2024-02-01"),
        "in May": ("2023-05-01", "2023-06-01"),
        "what may fail": (None, None),
        "December 2022": ("2022-12-01", "2023-01-01"),
        "on 12 March 2024": ("2024-03-12", "2024-03-13"),
        "on March 30th": ("2023-03-30", "2023-03-31"),
        "from 2024-02-05 to 2024-02-07": ("2024-02-05", "2024-02-08"),
        "since yesterday": ("2024-03-27", None),
        "before February": (None, "2024-02-01"),
        "the last 3 weeks": ("2024-03-07", None),
        "the past 33 hours": ("2024-03-27", None),
    }
    invalid_phrases = ["on 2024-02-30", "today or last Monday"]
    phrases_df = make_df(
        spark,
        "said string, wording string",
        [(phrase, phrase) for phrase in [*expected, *invalid_phrases]],
    )
    parsed_df = periods.with_period(phrases_df, NOW)
    assert listed(parsed_df.filter("has_odd_period"), "said") == [
        (phrase,) for phrase in invalid_phrases
    ]
    assert collect_by_key(
        parsed_df.filter("NOT has_odd_period"), "since_time", "until_time", by="said"
    ) == {
        phrase: tuple(day and datetime.fromisoformat(day) for day in bounds)
        for phrase, bounds in expected.items()
    }


# Maps each question to the report that provides its expected rows.
STANDARD_QUESTIONS = {
    "Which models have the lowest success rates?": "most_unreliable_models",
    "Which models take the longest to run on average?": "slowest_models",
    "Which models are slowing down recently?": "models_getting_slower",
    "How many failures happened in the last 7 days by model?": "failures_last_7_days",
    "What types of failures are most common?": "failures_by_category",
    "Which models scan the most data (highest cost)?": "most_expensive_models",
    "Show me a health ranking of all models": "overall_health_ranking",
    "Which dbt models are getting slower month-over-month?": "month_over_month_slowdown",
    "Show me models with both low success rates AND spill incidents": "unreliable_spilling_models",
}
FAILED = "execution_status = 'FAIL'"
# Maps each question to a SQL predicate selecting the incidents it counts or lists.
EXACT_QUESTIONS = {
    "How many failures happened in January?": f"{FAILED} AND month(start_time) = 1",
    "How many failures happened in the last 2 weeks?": f"{FAILED} AND start_time >= '2024-03-14'",
    "How many failures were not timeouts?": f"{FAILED} AND failure_category != 'timeout'",
    "How many incidents happened this week?": "start_time >= '2024-03-21'",
    "How many runs failed in October 2023?": "false",
    "Show me all failures from the last week": f"{FAILED} AND start_time >= '2024-03-21'",
    "what went wrong with fct_till_ticks last Tuesday?": (
        "dbt_model_name = 'fct_till_ticks' AND start_time::DATE = '2024-03-26'"
    ),
}
INCIDENT_REPORTS = {
    "show me the worst model and tell me what failed": "unhealthiest_model_report",
    "Which model has the most failures and what does it say went wrong?": (
        "top_failing_model_incidents"
    ),
    "Which failures this week have not been fixed?": "unresolved_failures",
}


@pytest.fixture(scope="module")
def log_answers(spark, source_dir):
    inputs = Inputs(spark, source_dir)
    question_texts = [*STANDARD_QUESTIONS, *EXACT_QUESTIONS, *INCIDENT_REPORTS]
    runs = as_work_table(incidents.categorise_runs(inputs.staged_runs()))
    rows = (
        get_answers(runs, inputs.advisor(), question_texts)
        .orderBy("position")
        .collect()
    )
    return {
        question: [row for row in rows if row.question == question]
        for question in question_texts
    }


def extract_query_ids(answer_rows):
    return [
        row.subject.removeprefix("query_id=")
        for row in answer_rows
        if row.position and not row.measure_name
    ]


@pytest.mark.parametrize(("question", "report"), STANDARD_QUESTIONS.items())
def test_standard_question_matches_report_metrics(log_answers, duck, question, report):
    rows = (
        duck.sql(build_statement(report))
        .select("COLUMNS(lambda name: name != 'position')")
        .fetchall()
    )
    expected = [
        (str(row[0]), value)
        for row in rows
        for value in row
        if isinstance(value, int | float)
    ]
    actual = [
        (row.subject.split("=", 1)[1].split(", ")[0].replace("null", "None"), row.value)
        for row in log_answers[question]
        if row.value is not None
    ]
    expected = sorted(
        (name.replace("null", "None"), float(value)) for name, value in expected
    )
    assert sorted(actual) == [(name, pytest.approx(value)) for name, value in expected]


@pytest.mark.parametrize(("question", "condition"), EXACT_QUESTIONS.items())
def test_exact_question_returns_all_matching_incidents(
    log_answers, duck, question, condition
):
    matches = (
        duck.sql(build_statement("enrich_incidents"))
        .filter(condition)
        .order("start_time DESC, query_id")
    )
    expected_ids = [query_id for (query_id,) in matches.select("query_id").fetchall()]
    answer_rows = log_answers[question]
    if question.startswith("How many"):
        assert [row.value for row in answer_rows] == [len(expected_ids)]
    else:
        assert (
            answer_rows[0].route == "incidents"
            and extract_query_ids(answer_rows) == expected_ids
        )


@pytest.mark.parametrize(("question", "report"), INCIDENT_REPORTS.items())
def test_mixed_question_matches_report_incidents(log_answers, duck, question, report):
    expected_ids = [
        query_id
        for (query_id,) in duck.sql(build_statement(report))
        .select("query_id")
        .fetchall()
    ]
    assert sorted(extract_query_ids(log_answers[question])) == sorted(expected_ids)


@pytest.fixture(scope="module")
def saved(spark, source_dir):
    return as_work_table(answer_plain_questions(spark, source_dir))


def test_only_unanswerable_saved_questions_are_routed_as_unclear(saved):
    unclear_df = saved.filter("asked_in = 'plain_questions' AND route = 'unclear'")
    assert {question for (question,) in listed(unclear_df, "question")} == {
        None,
        "",
        "?!",
        "What is for lunch? 🥙",
        "What went wrong with that one?",
        "Who owns the slowest model?",
        "Which models will fail next week?",
        "Which runs failed while I was on holiday?",
        "How many runs failed since the big migration?",
        "Show builds by team",
        "Show speed by build style",
    }


def test_question_text_alone_reproduces_saved_roll_ups(saved, duck):
    roll_ups = saved.filter("asked_in = 'metric_requests'")
    answers = roll_ups.groupBy("request_id", "source").sum("value")
    totals = {
        (request_id, source): total for request_id, source, total in answers.collect()
    }
    expected = {
        (request_id, mart): total
        for mart, name in (("health", "health_metrics"), ("runs", "run_level_metrics"))
        for request_id, total in duck.sql(build_statement(name))
        .aggregate("request_id, sum(measure_value)")
        .fetchall()
    }
    # A few questions match both marts equally well and may be routed to the other mart.
    common_keys = expected.keys() & totals.keys()
    assert len(common_keys) >= 0.9 * len(expected)
    assert all(totals[key] == pytest.approx(expected[key]) for key in common_keys)
