"""Schema definitions for the sources and stored tables. All timestamps are in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
TEXTS = ArrayType(TEXT)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    inherited = [field for schema in base_schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


_QUERY_FIELDS = build_schema(
    query_id=TEXT,
    query_text=TEXT,
    query_type=TEXT,
    query_tag=TEXT,
    database_name=TEXT,
    schema_name=TEXT,
    user_name=TEXT,
    role_name=TEXT,
    warehouse_name=TEXT,
    warehouse_size=TEXT,
    execution_status=TEXT,
    error_code=TEXT,
    error_message=TEXT,
    start_time=TIME,
    end_time=TIME,
)
DURATION_MS_FIELDS = build_schema(
    total_elapsed_time=LONG,
    compilation_time=LONG,
    execution_time=LONG,
    queued_overload_time=LONG,
)
DURATION_SECONDS_FIELDS = build_schema(
    total_elapsed_seconds=DOUBLE,
    compilation_seconds=DOUBLE,
    execution_seconds=DOUBLE,
    queued_overload_seconds=DOUBLE,
)
_VOLUME_FIELDS = build_schema(
    bytes_scanned=LONG,
    bytes_written=LONG,
    partitions_scanned=LONG,
    partitions_total=LONG,
    rows_produced=LONG,
    bytes_spilled_to_local_storage=LONG,
    bytes_spilled_to_remote_storage=LONG,
)

QUERY_LOG = build_schema(_QUERY_FIELDS, DURATION_MS_FIELDS, _VOLUME_FIELDS)
RAW_QUERY_LOG = build_schema(QUERY_LOG, logged_at=TIME)

STAGED_RUNS = build_schema(
    _QUERY_FIELDS,
    DURATION_SECONDS_FIELDS,
    _VOLUME_FIELDS,
    dbt_model_name=TEXT,
    dbt_node_id=TEXT,
    dbt_invocation_id=TEXT,
    dbt_resource_type=TEXT,
    dbt_materialization=TEXT,
    dbt_target=TEXT,
    dbt_project_name=TEXT,
    dbt_version=TEXT,
    is_full_refresh=FLAG,
    is_failure=FLAG,
    is_success=FLAG,
    slow_run_flag=TEXT,
    gb_scanned=DOUBLE,
    has_spill=FLAG,
    had_queue_wait=FLAG,
    run_date=DATE,
    run_hour=TIME,
)

INCIDENT_RUNS = select_fields(
    STAGED_RUNS,
    "query_id",
    "dbt_model_name",
    "dbt_resource_type",
    "dbt_materialization",
    "dbt_invocation_id",
    "warehouse_name",
    "warehouse_size",
    "start_time",
    "total_elapsed_seconds",
    "gb_scanned",
    "execution_status",
    "error_code",
    "error_message",
    "slow_run_flag",
    "has_spill",
    "had_queue_wait",
)
INCIDENTS = build_schema(
    build_schema(incident_id=LONG),
    INCIDENT_RUNS,
    failure_category=TEXT,
    fix_suggestion=TEXT,
    incident_summary=TEXT,
    enriched_at=TIME,
)

METRIC_RUNS = select_fields(
    STAGED_RUNS,
    "query_id",
    "dbt_model_name",
    "dbt_resource_type",
    "dbt_materialization",
    "dbt_invocation_id",
    "warehouse_name",
    "warehouse_size",
    "execution_status",
    "error_message",
    "start_time",
    "run_date",
    "total_elapsed_seconds",
    "compilation_seconds",
    "execution_seconds",
    "gb_scanned",
    "bytes_spilled_to_local_storage",
    "bytes_spilled_to_remote_storage",
    "slow_run_flag",
    "has_spill",
    "had_queue_wait",
    "is_failure",
    "is_success",
)
RUN_METRICS = build_schema(METRIC_RUNS, failure_category=TEXT)

MODEL_HEALTH = build_schema(
    dbt_model_name=TEXT,
    dbt_materialization=TEXT,
    warehouse_name=TEXT,
    total_runs=LONG,
    total_failures=LONG,
    total_successes=LONG,
    success_rate_pct=DOUBLE,
    avg_elapsed_seconds=DOUBLE,
    max_elapsed_seconds=DOUBLE,
    min_elapsed_seconds=DOUBLE,
    p95_elapsed_seconds=DOUBLE,
    avg_gb_scanned=DOUBLE,
    total_gb_scanned=DOUBLE,
    spill_run_count=LONG,
    queue_wait_count=LONG,
    last_run_at=TIME,
    first_run_at=TIME,
    avg_elapsed_last_7d=DOUBLE,
    avg_elapsed_last_30d=DOUBLE,
    is_slowing_down=FLAG,
    health_score=DOUBLE,
)

SEARCH_RESULTS = select_fields(
    INCIDENTS,
    "incident_id",
    "query_id",
    "dbt_model_name",
    "dbt_resource_type",
    "warehouse_name",
    "warehouse_size",
    "execution_status",
    "failure_category",
    "fix_suggestion",
    "incident_summary",
    "start_time",
    "total_elapsed_seconds",
    "gb_scanned",
)

NODE_RUNS = build_schema(
    node_run_id=LONG,
    invocation_id=TEXT,
    node_name=TEXT,
    resource_type=TEXT,
    planned_at=TIME,
)
MODEL_REFS = build_schema(model_name=TEXT, parent_name=TEXT)
EVENT_LINES = build_schema(app_id=TEXT, line_no=LONG, line_text=TEXT)
INCIDENT_REVIEWS = build_schema(
    review_id=LONG,
    query_id=TEXT,
    reviewed_at=TIME,
    reviewed_category=TEXT,
    fix_note=TEXT,
)
FIX_PLAYBOOK = build_schema(failure_category=TEXT, advice=TEXT)
SEARCH_REQUESTS = build_schema(
    request_id=LONG,
    request_json=TEXT,
    dbt_model_name=TEXT,
    failure_category=TEXT,
    warehouse_name=TEXT,
    warehouse_size=TEXT,
    execution_status=TEXT,
    since_time=TIME,
    until_time=TIME,
)
SEMANTIC_FIELDS = build_schema(
    field_id=LONG, mart=TEXT, field_kind=TEXT, field_name=TEXT, synonyms=TEXTS
)
METRIC_REQUESTS = build_schema(
    request_id=LONG,
    question=TEXT,
    mart=TEXT,
    dimension_names=TEXTS,
    measure_names=TEXTS,
    filter_name=TEXT,
    filter_value=TEXT,
)
NATURAL_LANGUAGE_QUESTIONS = build_schema(question_id=LONG, question=TEXT)
SEARCH_LOG = build_schema(
    search_id=LONG, asked_at=TIME, search_text=TEXT, opened_query_id=TEXT
)
FRANCHISE = build_schema(
    franchise_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    city=TEXT,
    country=TEXT,
    e_mail=TEXT,
)
ORDER_HEADER = build_schema(
    order_id=LONG,
    truck_id=LONG,
    location_id=LONG,
    customer_id=LONG,
    order_channel=TEXT,
    order_ts=TIME,
    order_amount=DOUBLE,
    order_total=DOUBLE,
)
