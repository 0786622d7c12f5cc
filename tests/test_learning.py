import json
import math
import random
import re
from datetime import datetime, timedelta
from itertools import combinations
from statistics import fmean
from string import ascii_lowercase

import pytest

from runlens import schemas
from runlens.learning import categories, failures
from runlens.operators import causes, incidents, precedents, staging
from runlens.plans import training
from runlens.queries import learning
from runlens.queries.sql import build_statement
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

CUTOFF = ago(days=5)
BEFORE = ago(days=10)


def test_category_model_outperforms_rules_on_holdout_labels(spark, source_dir, duck):
    rows = learning.learn_incident_categories(spark, source_dir).collect()
    rule_categories = dict(duck.sql(build_statement("classify_incidents")).fetchall())
    labels = dict(duck.sql(build_statement("reviewed_categories")).fetchall())
    assert {row.query_id: row.reviewed_category for row in rows} == {
        query_id: labels.get(query_id) for query_id in rule_categories
    }
    assert all(row.predicted_category in causes.CATEGORIES for row in rows)
    assert all(0 <= row.confidence <= 1 for row in rows)
    holdout_rows = [
        row for row in rows if row.reviewed_category and not row.is_training
    ]
    accuracy = fmean(
        row.predicted_category == row.reviewed_category for row in holdout_rows
    )
    assert accuracy >= 0.8
    assert accuracy > fmean(
        rule_categories[row.query_id] == row.reviewed_category for row in holdout_rows
    )


def test_saved_classifier_is_trained_only_on_runs_before_cutoff(spark, store):
    category_by_message = {
        "watchdog stopped it": "timeout",
        "relay refused": "network_error",
    }
    rows = [
        make_failed_run(text, text, start_time=BEFORE) for text in category_by_message
    ]
    labels = [
        (1, text, NOW, category) for text, category in category_by_message.items()
    ]
    rows += [make_failed_run(i, "Watchdog stopped step 4") for i in range(5)] + [
        make_failed_run("mute", None)
    ]
    labels += [(1, str(i), NOW, "cost_spike") for i in range(5)]
    candidates_df = incidents.incident_candidates(make_staged_runs(spark, rows))

    result = training.train_category_model(
        store, candidates_df, make_df(spark, schemas.INCIDENT_REVIEWS, labels), CUTOFF
    )

    predicted = collect_by_key(result.predictions, "predicted_category")
    assert (predicted["0"], predicted["mute"] in causes.CATEGORIES) == ("timeout", True)
    assert result.quality == {"labelled": 5, "accuracy": 0.0}
    report = (
        spark.read.text(store.location("predictors/categories/quality")).first().value
    )
    assert json.loads(report) == result.quality
    playbook_df = make_df(spark, schemas.FIX_PLAYBOOK, [])
    advisor = categories.learned_advisor(
        training.load_category_model(store), playbook_df
    )
    assert collect_by_key(advisor(candidates_df), "failure_category") == predicted


def test_falls_back_to_rules_without_labels(spark, store):
    candidates_df = incidents.incident_candidates(
        make_staged_runs(spark, [make_failed_run("a", "timeout")])
    )
    reviews_df = make_df(spark, schemas.INCIDENT_REVIEWS, [])
    result = training.train_category_model(store, candidates_df, reviews_df, CUTOFF)
    assert listed(result.predictions) == [("a", None, False, "timeout", 0.0)]


def test_duration_model_halves_constant_baseline_error(spark, source_dir, duck):
    predicate = "dbt_resource_type = 'model' AND is_success AND millis >= 0"
    runs = duck.sql(build_statement("runs")).filter(predicate)
    training_runs = runs.filter("start_time < '2024-03-01'")
    [(baseline,)] = training_runs.aggregate(
        "avg(ln(1 + total_elapsed_seconds))"
    ).fetchall()
    rows = learning.predict_run_duration(spark, source_dir).collect()
    assert len(rows) == len(runs.filter("start_time >= '2024-03-01'"))
    pairs = [
        (math.log1p(actual), math.log1p(predicted))
        for _, _, actual, predicted, _ in rows
    ]
    assert (
        fmean(abs(y - y_pred) for y, y_pred in pairs)
        <= fmean(abs(y - baseline) for y, _ in pairs) / 2
    )


def test_unseen_models_fall_back_to_duration_of_similar_runs(spark, store):
    rows = [run(i, "known", 100, start_time=BEFORE) for i in range(50)]
    rows += [
        run(f"c{i}", None, 0, query_type="COMMIT", start_time=BEFORE) for i in range(50)
    ]
    rows += [run("slow", "known", 400), run("unseen", "new", 250)]
    rows += [run("odd", None, query_type=None)]
    result = training.train_duration_model(store, make_staged_runs(spark, rows), CUTOFF)
    assert collect_by_key(
        result.predictions, "expected_seconds", "is_unusually_slow"
    ) == {
        "slow": (pytest.approx(100, rel=0.01), True),
        "unseen": (pytest.approx(100, rel=0.05), False),
        "odd": (pytest.approx(math.sqrt(101) - 1, rel=0.01), False),
    }


def test_failure_model_meets_holdout_auc_threshold_and_is_deterministic(
    spark, source_dir
):
    rows = listed(learning.predict_run_failure(spark, source_dir))
    assert all(0 <= risk <= 1 for *_, risk in rows)
    positive_scores = [risk for *_, is_failure, risk in rows if is_failure]
    negative_scores = [risk for *_, is_failure, risk in rows if not is_failure]
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.75
    )
    assert listed(learning.predict_run_failure(spark, source_dir)) == rows


def test_last_outcome_uses_only_rows_logged_before_run_start(spark):
    noon = datetime(2024, 3, 20, 12)
    rows = [
        make_failed_run(
            "first", model=None, start_time=noon - timedelta(hours=1), logged_at=noon
        ),
        run("at once", None, start_time=noon, logged_at=NOW),
        run(
            "just after",
            None,
            start_time=noon + timedelta(microseconds=1),
            logged_at=NOW,
        ),
        make_failed_run("logged early", model="b", start_time=noon, logged_at=BEFORE),
    ]
    features_df = failures.with_last_outcome(staging.stage_log_rows(log(spark, rows)))
    expected = {
        "first": None,
        "at once": None,
        "just after": True,
        "logged early": None,
    }
    assert collect_by_key(features_df, "last_failed") == expected


def assert_close_to_best(result_df, messages, notes, tolerance):
    token_pattern = re.compile(r"[^\W\d_]+")
    tokens = {
        key: set(token_pattern.findall((text or "").lower()))
        for key, text in messages.items()
    }
    reviewed_tokens = {key: tokens[key] for key in notes if tokens.get(key)}
    matches = collect_by_key(result_df, "match_query_id", "similarity", "fix_note")
    assert set(matches) == {key for key in tokens if tokens[key] and key not in notes}
    for key, (match_id, similarity, note) in matches.items():
        jaccard_scores = {
            other_id: len(tokens[key] & other_tokens) / len(tokens[key] | other_tokens)
            for other_id, other_tokens in reviewed_tokens.items()
        }
        if max(jaccard_scores.values()) < 0.5:
            assert (match_id, similarity, note) == (None, None, None)
        else:
            assert (similarity, note) == (jaccard_scores[match_id], notes[match_id])
            assert similarity >= max(
                0.5, max(jaccard_scores.values()) - tolerance - 1e-12
            )


@pytest.mark.parametrize(("bands", "tolerance"), [(128, 0), (32, 0.1)])
def test_similar_failures_match_brute_force_within_tolerance(spark, bands, tolerance):
    rng = random.Random(9)
    vocabulary = (
        "the of in key größe row lock view role disk host plan step name".split()
    )
    weights = range(len(vocabulary), 0, -1)
    samples = (
        rng.choices(vocabulary, weights, k=rng.randint(1, 9)) for _ in range(400)
    )
    messages = {str(i): "_1 ".join(words) for i, words in enumerate(samples)}
    messages |= {"0": "404", "null": None, "unlike any": "quite different"}
    notes = {str(i): f"note {i}" for i in range(80)}
    reviews = [(2, key, NOW, None, note) for key, note in notes.items()]
    reviews += [(1, "5", NOW, None, "older note"), (3, "5", NOW, None, None)]
    reviews += [(4, "99", NOW, "timeout", None)]
    result_df = precedents.similar_reviewed_failures(
        make_staged_runs(
            spark, [make_failed_run(key, text) for key, text in messages.items()]
        ),
        make_df(spark, schemas.INCIDENT_REVIEWS, reviews),
        bands=bands,
    )
    assert_close_to_best(result_df, messages, notes, tolerance)


def test_finds_best_match_among_shorter_reviewed_variants(spark):
    # Synthetic errors: the best match has the full template; each shorter variant omits one word.
    messages = {}
    for name, detail_count in (("close", 2), ("distant", 45)):
        words = [
            name + "".join(letters) for letters in combinations("abcdefghijklmn", 2)
        ]
        template, details = words[:45], words[45 : 45 + detail_count]
        messages |= {
            name: " ".join(template),
            f"{name} best": " ".join(template + details),
        }
        for omitted_word in template:
            messages[omitted_word] = " ".join(
                word for word in template + details if word != omitted_word
            )
    notes = {key: f"note {key}" for key in messages if key not in ("close", "distant")}
    reviews = [(1, key, NOW, None, note) for key, note in notes.items()]
    result_df = precedents.similar_reviewed_failures(
        make_staged_runs(
            spark, [make_failed_run(key, text) for key, text in messages.items()]
        ),
        make_df(spark, schemas.INCIDENT_REVIEWS, reviews),
    )
    assert collect_by_key(result_df, "match_query_id", "similarity", "fix_note") == {
        "close": ("close best", 45 / 47, "note close best"),
        "distant": ("distant best", 0.5, "note distant best"),
    }


def test_finds_all_best_matches_with_one_band_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(precedents, "_BLOCK_ROWS", 4)
    rng = random.Random(3)
    messages = {
        str(i): " ".join(rng.sample(ascii_lowercase[:16], 1 + i % 9))
        for i in range(600)
    }
    notes = {str(i): f"note {i}" for i in range(200)}
    result_df = precedents.similar_reviewed_failures(
        make_staged_runs(
            spark, [make_failed_run(key, text) for key, text in messages.items()]
        ),
        make_df(
            spark,
            schemas.INCIDENT_REVIEWS,
            [(1, key, NOW, None, notes[key]) for key in notes],
        ),
        bands=1,
    )
    assert_close_to_best(result_df, messages, notes, tolerance=0)


def test_similar_failures_on_query_log(spark, source_dir, duck):
    failed_runs = (
        duck.sql(build_statement("runs"))
        .filter("is_failure")
        .select("query_id, error_message")
    )
    notes = duck.sql(
        "SELECT query_id, fix_note FROM incident_reviews"
        " WHERE fix_note IS NOT NULL ORDER BY reviewed_at, review_id"
    )
    result_df = learning.similar_reviewed_failures(spark, source_dir)
    assert_close_to_best(
        result_df, dict(failed_runs.fetchall()), dict(notes.fetchall()), tolerance=0.1
    )
