"""Test that each registered query with a reference SQL statement returns identical results."""

import pytest

from runlens.queries.registry import all_queries
from runlens.queries.sql import build_statement, list_statement_names
from tests.comparison import assert_matches

# Queries whose reference SQL statement has a different name.
SHARED_STATEMENTS = {
    "inspect_run_flags": "stage_query_history",
    "stream_failure_bursts": "failure_bursts",
    "stream_hourly_warehouse_load": "hourly_warehouse_load",
    "stream_incident_feed": "incident_feed",
    "stream_incident_search": "search_incidents",
    "stream_model_status": "model_status",
    "stream_staged_runs": "stage_query_history",
    "streaming_refresh": "health_with_incident_counts",
}
ORDERED_QUERIES = {
    "failures_by_category",
    "failures_last_7_days",
    "latest_incidents",
    "models_getting_slower",
    "most_expensive_models",
    "most_unreliable_models",
    "overall_health_ranking",
    "recent_query_history",
    "slowest_models",
}
QUERIES_WITH_SQL = sorted(
    all_queries().keys() & {*list_statement_names(), *SHARED_STATEMENTS}
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, source_dir, duck, name):
    expected = duck.sql(build_statement(SHARED_STATEMENTS.get(name, name)))
    assert len(expected) > 0
    assert_matches(
        all_queries()[name](spark, source_dir),
        expected,
        ordered=name in ORDERED_QUERIES,
    )
