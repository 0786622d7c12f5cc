"""Queries for data quality checks and monitoring audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlens import schemas
from runlens.operators import audits, marts, quality, reviews, workload
from runlens.operators.quality import DECLARED_TESTS, DataTest, with_label_columns
from runlens.operators.relational import union_all
from runlens.queries.incidents import classify_incidents
from runlens.queries.inputs import AS_OF, Inputs
from runlens.session import new_work_dir
from runlens.sources import intake
from runlens.sources.catalog import read_raw_source

UNIQUE_SOURCE_COLUMNS = {
    "query_history": "query_id",
    "order_header": "order_id",
    "franchise": "franchise_id",
}
REQUIRED_RUN_COLUMNS = (
    "dbt_model_name",
    "warehouse_name",
    "execution_status",
    "total_elapsed_seconds",
)
FRESHNESS_COLUMNS = {"query_history": "start_time", "order_header": "order_ts"}


def run_data_tests(
    spark: SparkSession, source_dir: str, tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Run the declared unique and not-null tests on the models and report each result."""
    inputs = Inputs(spark, source_dir)
    tested_columns = [
        test.column_name for test in tests if test.table_name == "staged_runs"
    ]
    needs_percentile = any(test.column_name == "p95_elapsed_seconds" for test in tests)
    models = {
        "staged_runs": inputs.runs(tested_columns),
        "model_health": (
            inputs.health(AS_OF) if needs_percentile else inputs.health_scores(AS_OF)
        ),
        "staged_franchise": workload.stage_franchise(inputs.source("franchise")),
        "staged_orders": workload.stage_order_header(inputs.source("order_header")),
    }
    return quality.run_data_tests(models, tests)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate values in source columns that should be unique."""
    inputs = Inputs(spark, source_dir)
    violations = [
        with_label_columns(
            quality.check_unique(inputs.source(name), key),
            table_name=name,
            column_name=key,
        )
        for name, key in UNIQUE_SOURCE_COLUMNS.items()
    ]
    return union_all(*violations)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staged runs with nulls in columns required by the marts."""
    runs = Inputs(spark, source_dir).runs([*REQUIRED_RUN_COLUMNS, "start_time"])
    violations = quality.check_not_null(runs, REQUIRED_RUN_COLUMNS)
    return violations.select("column_name", "query_id", "start_time")


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null or duplicate primary keys in the incident table and both marts."""
    inputs = Inputs(spark, source_dir)
    incidents = inputs.numbered_incidents()
    runs = inputs.runs(schemas.METRIC_RUNS.names)
    keyed_tables = [
        ("incidents", "incident_id", incidents),
        ("run_metrics", "query_id", marts.run_metrics(runs, incidents)),
        ("model_health", "dbt_model_name", inputs.health_scores(AS_OF)),
    ]
    violations = [
        with_label_columns(
            quality.check_primary_key(df, key), table_name=name, key_column=key
        )
        for name, key, df in keyed_tables
    ]
    return union_all(*violations)


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each source's lag and whether it is stale."""
    inputs = Inputs(spark, source_dir)
    freshness_results = [
        with_label_columns(
            quality.source_freshness(inputs.source(name), column, as_of),
            source_name=name,
        )
        for name, column in FRESHNESS_COLUMNS.items()
    ]
    return union_all(*freshness_results)


def validate_query_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the log into accepted and quarantined statements, and return the quarantined ones."""
    history = read_raw_source(spark, Inputs(spark, source_dir).sources, "query_history")
    validation_result = intake.validate_query_history(
        history, new_work_dir(spark, "validated")
    )
    return validation_result.quarantined.select("query_id", "start_time", "reasons")


def audit_query_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of the query log is unmonitored and why, per day and warehouse."""
    return audits.audit_query_tags(Inputs(spark, source_dir).log())


def audit_missed_late_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving runs missed by an hourly load with no lookback, and the lookback each needs."""
    columns = ["dbt_model_name", "execution_status", "start_time", "logged_at"]
    return audits.audit_missed_late_runs(Inputs(spark, source_dir).runs(columns))


def unlogged_node_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find planned nodes with no logged run because they were skipped or their query tag is missing."""
    inputs = Inputs(spark, source_dir)
    runs = inputs.runs(
        ["dbt_invocation_id", "dbt_model_name", "dbt_resource_type", "is_failure"]
    )
    return audits.find_unlogged_node_runs(inputs.source("node_runs"), runs)


def rule_review_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare rule-based categories with engineers' review labels to find misclassifications."""
    labels = Inputs(spark, source_dir).source("incident_reviews")
    return reviews.rule_review_agreement(classify_incidents(spark, source_dir), labels)
