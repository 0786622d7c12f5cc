"""Builders for small test inputs. All names, statements and errors are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens import schemas
from runlens.operators.staging import stage_query_history

NOW = datetime(2024, 3, 28, 9)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_query_tag(
    model="orders", kind="model", invocation="build-1", **extra_fields
) -> str:
    fields = {
        "node_name": model,
        "node_resource_type": kind,
        "invocation_id": invocation,
    }
    return json.dumps({"app": "dbt", **fields, **extra_fields})


def run(
    query_id, model="orders", seconds=1.0, kind="model", invocation="build-1", **columns
) -> dict:
    """Build a log row for a successful run, with `columns` overriding the defaults."""
    start = columns.get("start_time", ago(hours=1))
    return {
        "query_id": str(query_id),
        "query_type": "MERGE",
        "query_tag": make_query_tag(model, kind, invocation),
        "warehouse_name": "WH",
        "warehouse_size": "Small",
        "execution_status": "SUCCESS",
        "start_time": start,
        "end_time": start + timedelta(seconds=seconds or 0),
        "total_elapsed_time": None if seconds is None else round(seconds * 1000),
        "queued_overload_time": 0,
        "bytes_scanned": 2**30,
        "bytes_spilled_to_local_storage": 0,
        "bytes_spilled_to_remote_storage": 0,
        "logged_at": start + timedelta(minutes=5),
        **columns,
    }


def make_failed_run(query_id, message="Division by zero", **columns) -> dict:
    return run(query_id, execution_status="FAIL", error_message=message, **columns)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples of leading columns. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def log(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.RAW_QUERY_LOG, rows)


def make_staged_runs(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_query_history(log(spark, rows))


def collect_by_key(df: DataFrame, *columns: str, by: str = "query_id") -> dict:
    """Map each `by` key to a column value, or a tuple of several. Assert that keys are unique."""
    rows = df.select(by, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
