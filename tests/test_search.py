import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from runlens import schemas
from runlens.operators import lookup, search
from runlens.plans.search_index import StoredIndex
from runlens.queries.search import search_preview
from runlens.queries.sql import build_statement
from runlens.sources.tables import Table
from tests.builders import NOW, ago, make_df, collect_by_key, listed


def make_incidents(spark, summaries, **columns):
    rows = [
        {"query_id": query_id, "incident_summary": text, "start_time": NOW, **columns}
        for query_id, text in summaries.items()
    ]
    return make_df(spark, schemas.INCIDENTS, rows)


def make_search_requests(spark, *bodies):
    payloads = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return make_df(spark, schemas.SEARCH_REQUESTS, enumerate(payloads))


def brute_force_ranking(summaries, query, limit):
    def tokenise(text):
        return re.findall(r"[^\W_]+", text.lower())

    documents = {
        doc_id: Counter(tokenise(text))
        for doc_id, text in summaries.items()
        if text is not None
    }
    avg_doc_length = sum(
        term_counts.total() for term_counts in documents.values()
    ) / len(documents)
    scores = Counter()
    for term in set(tokenise(query)):
        matching_docs = {
            doc_id: term_counts
            for doc_id, term_counts in documents.items()
            if term in term_counts
        }
        idf = math.log(
            1 + (len(documents) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for doc_id, term_counts in matching_docs.items():
            length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / avg_doc_length)
            scores[doc_id] += (
                idf * 2.2 * term_counts[term] / (term_counts[term] + length_norm)
            )
    ranked = sorted((-round(score, 6), doc_id) for doc_id, score in scores.items())[
        :limit
    ]
    return [
        (position, doc_id, -score) for position, (score, doc_id) in enumerate(ranked, 1)
    ]


@pytest.mark.parametrize(("limit", "broadcast_terms"), [(4, 5000), (10**12, 1)])
def test_bm25_ranking_matches_brute_force(
    spark, many_partitions, monkeypatch, limit, broadcast_terms
):
    monkeypatch.setattr(
        "runlens.operators.relational.MAX_BROADCAST_ROWS", broadcast_terms
    )
    rng = random.Random(5)
    words = ["Schema_drift", "12.5", "Größe", "売上", "timeout", "the", "the", "a-b"]
    summaries = {
        f"{i:02}": " ".join(rng.choices(words, k=rng.randint(1, 9))) for i in range(60)
    }
    summaries |= {"no terms": "?!", "no text": None}
    queries = ["drift, DRIFT größe", "the 5", "売上 b", "absent", ""]
    requests = make_search_requests(
        spark, *[{"query": query, "limit": limit} for query in queries]
    )
    hits = search.search_incidents(
        search.build_search_index(make_incidents(spark, summaries)), requests
    )
    assert listed(hits, "request_id", "position", "query_id", "score") == [
        (request_id, *hit)
        for request_id, query in enumerate(queries)
        for hit in brute_force_ranking(summaries, query, limit)
    ]


def test_invalid_requests_do_not_affect_valid_requests(spark):
    # The malformed requests are synthetic test data.
    valid = [
        {"query": "x"},
        {"query": "x", "limit": None, "columns": None},
        {"query": "x", "columns": []},
    ]
    invalid = [
        None,
        '{"query": "x"',
        '{"query": "x"} and more',
        '["x"]',
        {"query": 5},
        {"limit": 2},
        *[{"query": "x", "limit": limit} for limit in (0, -1, "3", 2.5, True, [1])],
        *[
            {"query": "x", "columns": columns}
            for columns in ("query_id", ["Query_id"], [None], [1], {})
        ],
    ]
    index = search.build_search_index(make_incidents(spark, {"a": "x"}))
    previews = listed(
        search.search_preview(index, make_search_requests(spark, *valid, *invalid))
    )
    valid_preview = (True, 1, '{"results":[{"incident_summary":"x"}]}')
    expected = [valid_preview] * len(valid) + [(False, None, None)] * len(invalid)
    assert [preview[1:] for preview in previews] == expected


def test_preview_deduplicates_selected_columns_and_preserves_types(spark):
    index = search.build_search_index(
        make_incidents(spark, {"a": '{x "y"}'}, gb_scanned=1.5)
    )
    columns = [
        "gb_scanned",
        "start_time",
        "fix_suggestion",
        "incident_summary",
        "gb_scanned",
    ]
    requests = make_search_requests(
        spark, {"query": "x", "columns": columns}, {"query": "nothing"}
    )
    responses = collect_by_key(
        search.search_preview(index, requests), "results_json", by="request_id"
    )
    (hit,) = json.loads(responses[0])["results"]
    assert datetime.fromisoformat(hit.pop("start_time")) == NOW
    assert hit == {
        "gb_scanned": 1.5,
        "fix_suggestion": None,
        "incident_summary": '{x "y"}',
    }
    assert json.loads(responses[1]) == {"results": []}


def test_saved_search_previews_contain_expected_hits(spark, source_dir, duck):
    enriched = duck.sql(build_statement("enrich_incidents"))
    incidents = {
        row[1]: dict(zip(enriched.columns, row, strict=True))
        for row in enriched.fetchall()
    }
    hits = duck.sql(build_statement("search_incidents")).order("position").fetchall()
    bodies = dict(
        duck.sql("SELECT request_id, request_json FROM search_requests").fetchall()
    )
    previews = search_preview(spark, source_dir).collect()
    assert {preview.request_id for preview in previews} == set(bodies)
    for preview in (preview for preview in previews if preview.is_valid):
        columns = json.loads(bodies[preview.request_id]).get("columns") or [
            "incident_summary"
        ]
        results = json.loads(preview.results_json)["results"]
        for result in (result for result in results if "start_time" in result):
            result["start_time"] = datetime.fromisoformat(result["start_time"])
        expected_incidents = [
            incidents[hit[2]] for hit in hits if hit[0] == preview.request_id
        ]
        assert results == [
            {column: incident[column] for column in columns}
            for incident in expected_incidents
        ]
        assert preview.hit_count == len(expected_incidents)


def test_filtered_search_pushes_down_date_predicate(spark, store, capsys):
    summaries = {"old": "x x y", "older": "x", "new": "x y y y", "other model": "x z"}
    start_times = [ago(days=10), ago(days=20), NOW, ago(days=5)]
    rows = [
        {
            "query_id": query_id,
            "dbt_model_name": query_id,
            "incident_summary": text,
            "start_time": start_time,
        }
        for (query_id, text), start_time in zip(
            summaries.items(), start_times, strict=True
        )
    ]
    stored_index = StoredIndex(store)
    stored_index.build(make_df(spark, schemas.INCIDENTS, rows))

    def search_with_filters(*filters):
        requests = [
            {
                "request_id": request_id,
                "request_json": '{"query": "x"}',
                **request_filters,
            }
            for request_id, request_filters in enumerate(filters)
        ]
        return search.search_incidents_filtered(
            stored_index.read(), make_df(spark, schemas.SEARCH_REQUESTS, requests)
        )

    hits = search_with_filters({"since_time": ago(days=1)}, {"dbt_model_name": "older"})
    hits.explain("formatted")
    pushdown_pattern = r"PushedFilters: .*In\(run_date, \[2024-03-08,2024-03-28\]"
    assert re.search(pushdown_pattern, capsys.readouterr().out)
    scores = {
        query_id: score for _, query_id, score in brute_force_ranking(summaries, "x", 4)
    }
    assert collect_by_key(hits, "request_id", "score") == {
        "new": (0, scores["new"]),
        "older": (1, scores["older"]),
    }
    assert search_with_filters({"dbt_model_name": "absent"}).isEmpty()


def test_empty_index_returns_no_hits(spark, store):
    index = StoredIndex(store).read()
    assert search.search_incidents(
        index, make_search_requests(spark, {"query": "x"})
    ).isEmpty()


def test_index_add_recovers_from_failure_after_writing_postings(
    spark, store, monkeypatch
):
    def fail(*_):
        raise RuntimeError("power cut")

    index = StoredIndex(store)
    incidents = make_incidents(spark, {"a": "x y x", "b": "y"})
    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace_partitions", fail)
        with pytest.raises(RuntimeError):
            index.add(incidents)
    index.add(incidents)
    expected = [("x", "a", 2, 3, 1), ("y", "a", 1, 3, 2), ("y", "b", 1, 1, 2)]
    assert listed(index.read().entries()) == expected


def test_lookup_applies_all_non_null_filters(spark):
    columns = ("query_id", "dbt_model_name", "warehouse_name", "start_time")
    values = [
        ("old", "a", "WH", ago(days=9)),
        ("edge", "a", None, ago(days=1)),
        ("new", None, "WH", NOW),
    ]
    rows = [dict(zip(columns, row, strict=True)) for row in values]
    expected_by_filters = [
        ({"old", "edge"}, {"dbt_model_name": "a"}),
        ({"old"}, {"dbt_model_name": "a", "warehouse_name": "WH"}),
        ({"edge", "new"}, {"since_time": ago(days=1)}),
        ({"old"}, {"until_time": ago(days=1)}),
        ({"new"}, {"warehouse_name": "WH", "since_time": ago(days=2)}),
        (set(), {"warehouse_name": "wh"}),
        (set(), {"since_time": NOW, "until_time": ago(days=5)}),
        (set(), {}),
    ]
    requests = [
        {"request_id": i, **filters}
        for i, (_, filters) in enumerate(expected_by_filters)
    ]
    matches = lookup.find_incidents(
        make_df(spark, schemas.INCIDENTS, rows),
        make_df(spark, schemas.SEARCH_REQUESTS, requests),
    )
    expected = [
        (i, query_id)
        for i, (query_ids, _) in enumerate(expected_by_filters)
        for query_id in sorted(query_ids)
    ]
    assert listed(matches, "request_id", "query_id") == expected
