"""Data quality tests. The `check_` functions return violations, so an empty result is a pass."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from runlens import schemas
from runlens.functions.times import timestamp_literal, seconds_between
from runlens.operators.relational import union_all

_LOG_METRICS = ", ".join(
    field.name for field in schemas.QUERY_LOG if field.dataType == schemas.LONG
)

# Quarantine reason -> SQL predicate that matches the invalid query log records.
LOG_RULES = {
    "bad_status": "execution_status IS NULL"
    " OR execution_status NOT IN ('SUCCESS', 'FAIL', 'INCIDENT')",
    "ends_before_start": "end_time < start_time",
    "negative_metric": f"least({_LOG_METRICS}) < 0",
    "no_duration": "total_elapsed_time IS NULL OR end_time IS NULL",
    "too_many_partitions": "partitions_scanned > partitions_total",
}


@dataclass(frozen=True)
class DataTest:
    """A `unique` or `not_null` test declared on a model column."""

    table_name: str
    column_name: str
    test_name: str


DECLARED_TESTS = tuple(
    DataTest(table, column, test)
    for table, column in (
        ("staged_runs", "query_id"),
        ("model_health", "dbt_model_name"),
        ("staged_franchise", "franchise_id"),
        ("staged_orders", "order_id"),
    )
    for test in ("unique", "not_null")
)

# Test name -> SQL that counts failures from the `row_count` of each distinct `value`.
_FAILURE_COUNT_EXPRS = {
    "unique": "count_if(value IS NOT NULL AND row_count > 1)",
    "not_null": "coalesce(sum(row_count) FILTER (WHERE value IS NULL), 0)",
}


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column` as `key_value`, with their `row_count`."""
    return check_primary_key(df.dropna(subset=[column]), column).drop("problem")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, naming the column in `column_name`."""
    null_columns = array(*[when(isnull(name), name) for name in columns])
    return (
        df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
        .select(explode(null_columns).alias("column_name"), "*")
        .filter("column_name IS NOT NULL")
    )


def check_primary_key(df: DataFrame, *columns: str) -> DataFrame:
    """Return keys with a null component (`null`) or duplicates (`repeated`), with `row_count`."""
    has_null = expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
    key = col(columns[0]) if len(columns) == 1 else struct(*columns)
    violation_type = when(has_null, "null").otherwise("repeated")
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .select(
            key.cast("string").alias("key_value"),
            violation_type.alias("problem"),
            "row_count",
        )
    )


def run_data_tests(
    models: Mapping[str, DataFrame], tests: Iterable[DataTest]
) -> DataFrame:
    """Run the tests and return one result row per test. Failed tests are reported, not raised.

    Tests on the same column share a single scan.
    """
    tests_by_column = defaultdict(list)
    for test in tests:
        if test.test_name not in _FAILURE_COUNT_EXPRS:
            raise ValueError(
                f"Unknown test {test.test_name!r}; use {list(_FAILURE_COUNT_EXPRS)}"
            )
        tests_by_column[test.table_name, test.column_name].append(test.test_name)

    result_dfs = []
    for (table, column), test_names in tests_by_column.items():
        value_counts_df = (
            models[table].groupBy(column).count().toDF("value", "row_count")
        )
        failure_counts_df = value_counts_df.selectExpr(
            *[f"{sql} AS `{name}`" for name, sql in _FAILURE_COUNT_EXPRS.items()]
        )
        column_results_df = failure_counts_df.unpivot(
            [], test_names, "test_name", "failures"
        )
        result_dfs.append(
            with_label_columns(column_results_df, table_name=table, column_name=column)
        )
    return union_all(*result_dfs).withColumn("passed", col("failures") == 0)


def source_freshness(
    df: DataFrame, column: str, as_of: datetime, max_lag: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return one row with the latest timestamp, its lag behind `as_of` and a staleness flag."""
    lag_seconds = seconds_between(col("newest_time"), timestamp_literal(as_of))
    return df.agg(F.max(column).alias("newest_time")).select(
        "newest_time",
        lag_seconds.alias("lag_seconds"),
        coalesce(lag_seconds > max_lag.total_seconds(), lit(True)).alias("is_stale"),
    )


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise if a column of `schema` is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("; ".join(mismatches))


def with_rule_violations(
    df: DataFrame, rules: Mapping[str, str] = LOG_RULES
) -> DataFrame:
    """Add `reasons`, the sorted names of violated rules. A null predicate is not a violation."""
    violations = [when(expr(rules[name]), name) for name in sorted(rules)]
    return df.withColumn("reasons", array_compact(array(*violations)))


def with_label_columns(results: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the table or column the results refer to."""
    return results.select(
        *[lit(value).alias(name) for name, value in labels.items()], "*"
    )
