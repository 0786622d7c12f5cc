"""General-purpose relational helpers for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, expr
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return with_missing_columns(spark.range(1).select(), schema).limit(0)


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of `schema` that are missing from `df`, filled with nulls."""
    existing_columns = set(df.columns)
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
        if field.name not in existing_columns
    ]
    return df.selectExpr("*", *null_exprs)


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    The optimizer inlines a plain projection into every filter that reads it, but never a generator.
    """
    return explode(array(expression))


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` is small. Counts the rows unless `at_most` gives an upper bound."""
    row_count = df.count() if at_most is None else at_most
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_by_id(df: DataFrame, column: str, value: int | str) -> DataFrame:
    """Return the rows where `column` equals `value`. Null IDs are excluded."""
    return df.filter(col(column) == value)


def move_to_front(df: DataFrame, *columns: str) -> DataFrame:
    """Reorder the columns so that `columns` come first, without duplicating any."""
    return df.select(list(dict.fromkeys([*columns, *df.columns])))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the join key columns from `left`."""
    right_key_aliases = {key: f"right_{key}" for key in join_keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_key_aliases), expr(condition), how
    )
    return joined_df.drop(*right_key_aliases.values())
