"""Exact lookup of incidents by model, category, warehouse, size, status and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from runlens.operators.relational import broadcast_if_small

# Incident columns that support equality filters, most selective first.
ATTRIBUTES = (
    "dbt_model_name",
    "warehouse_name",
    "failure_category",
    "warehouse_size",
    "execution_status",
)
FILTERS = (*ATTRIBUTES, "since_time", "until_time")


def request_filters() -> Column:
    """Pack a request's filters into a `wanted` struct to avoid collisions with incident columns."""
    return struct(*FILTERS).alias("wanted")


def matches_filters() -> Column:
    """Return whether an incident matches all non-null `wanted` filters. `until_time` is exclusive."""
    predicates = {name: f"{name} = wanted.{name}" for name in ATTRIBUTES} | {
        "since_time": "start_time >= wanted.since_time",
        "until_time": "start_time < wanted.until_time",
    }
    clauses = (
        f"(wanted.{name} IS NULL OR {predicate})"
        for name, predicate in predicates.items()
    )
    return expr(" AND ".join(clauses))


def join_matching_requests(
    df: DataFrame, requests: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every request it matches, adding `request_id` and `passthrough_columns`.

    Requests without a filter match nothing. Optional filters would force a nested-loop join, so
    each request uses its most selective attribute as the join key. Time-only requests join on the
    dates where their range overlaps that of `df`. `df` is scanned twice, first for its date range.
    """
    start_date = col("start_time").cast("date")
    min_date, max_date = df.agg(F.min(start_date), F.max(start_date)).first()
    since = greatest(col("since_time").cast("date"), lit(min_date))
    until = least(col("until_time").cast("date"), lit(max_date))
    date_keys = when(since <= until, sequence(since, until)).cast("array<string>")

    attribute_keys = [concat(lit(f"{name}="), name) for name in ATTRIBUTES]
    join_key = coalesce(*attribute_keys)
    keyed_requests = requests.dropna(how="all", subset=FILTERS).select(
        "request_id",
        *passthrough_columns,
        request_filters(),
        explode(when(join_key.isNull(), date_keys).otherwise(array(join_key))).alias(
            "key"
        ),
    )
    return (
        df.withColumn("key", explode(array(*attribute_keys, start_date.cast("string"))))
        .join(broadcast_if_small(keyed_requests), "key")
        .filter(matches_filters())
        .drop("key", "wanted")
    )


def find_incidents(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the matching incidents for each request that sets at least one filter."""
    return join_matching_requests(incidents, requests).select(
        "request_id",
        "query_id",
        "dbt_model_name",
        "start_time",
        "execution_status",
        "failure_category",
        "error_message",
        "fix_suggestion",
    )
