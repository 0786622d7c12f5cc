"""Catalog of the declared sources, read by logical name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlens import schemas
from runlens.operators.relational import create_empty_df
from runlens.sources.files import exists

# Logical name -> Parquet path, or `table:` followed by the name of a catalog table.
Sources = Mapping[str, str]

TABLE_PREFIX = "table:"

# Sources without a schema belong to the monitored workload; no job here relies on their columns.
SOURCE_SCHEMAS: Mapping[str, StructType | None] = {
    "query_history": schemas.RAW_QUERY_LOG,
    "query_resends": schemas.RAW_QUERY_LOG,
    "node_runs": schemas.NODE_RUNS,
    "model_refs": schemas.MODEL_REFS,
    "spark_event_lines": schemas.EVENT_LINES,
    "incident_reviews": schemas.INCIDENT_REVIEWS,
    "fix_playbook": schemas.FIX_PLAYBOOK,
    "search_requests": schemas.SEARCH_REQUESTS,
    "semantic_fields": schemas.SEMANTIC_FIELDS,
    "metric_requests": schemas.METRIC_REQUESTS,
    "plain_questions": schemas.NATURAL_LANGUAGE_QUESTIONS,
    "search_log": schemas.SEARCH_LOG,
    "franchise": schemas.FRANCHISE,
    "truck": None,
    "order_header": schemas.ORDER_HEADER,
    "order_detail": None,
    "menu": None,
    "location": None,
    "country": None,
}


def sources_in(folder: str) -> dict[str, str]:
    """Map each source name to its `<name>.parquet` path under `folder`."""
    return {name: f"{folder.rstrip('/')}/{name}.parquet" for name in SOURCE_SCHEMAS}


def read_source(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read a source, applying its declared schema if it has one."""
    location = _get_source_location(sources, name)
    schema = SOURCE_SCHEMAS[name]
    if schema is None:
        return read_raw_source(spark, sources, name)
    if location.startswith(TABLE_PREFIX):
        return read_raw_source(spark, sources, name).to(schema)
    return spark.read.schema(schema).parquet(location)


def read_optional_source(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read a source, or return an empty DataFrame if it is unconfigured or its path is missing."""
    location = sources.get(name)
    if location and (location.startswith(TABLE_PREFIX) or exists(spark, location)):
        return read_source(spark, sources, name)
    return create_empty_df(spark, SOURCE_SCHEMAS[name])


def read_raw_source(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read a source as stored, without applying its declared schema."""
    location = _get_source_location(sources, name)
    if location.startswith(TABLE_PREFIX):
        return spark.table(location.removeprefix(TABLE_PREFIX))
    return spark.read.parquet(location)


def read_query_history(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the query log, dropping the `logged_at` arrival timestamp."""
    return read_source(spark, sources, "query_history").drop("logged_at")


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` and return it, without materializing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _get_source_location(sources: Sources, name: str) -> str:
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"Unknown source {name!r}; choose from {sorted(SOURCE_SCHEMAS)}")
    if name not in sources:
        raise KeyError(f"No location is given for the source {name!r}")
    return sources[name]
