"""Skew-resistant ordered operations that never sort all rows of a key in a single task.

A window sends all rows of a key to a single task, and one model or warehouse may hold a large
share of the log. These operators range-partition on the full sort order instead, so a hot key
spreads over many partitions, and carry only one aggregate row per partition across boundaries.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from runlens.operators.relational import join_null_safe
from runlens.session import cut_lineage

Order = Sequence[Column | str]

_BLOCK_ROWS = 4096
_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_row_number(
    rows: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number, sorted by `order` and beginning at `start`."""
    partitioned_df = _sort_into_partitions(rows, order)
    partition_stats = _collect_partition_aggregates(
        partitioned_df, count("*").alias("size"), F.min("_row").alias("first_row")
    )
    start_numbers = accumulate(
        (stats["size"] for stats in partition_stats), initial=start
    )
    offsets = [
        start_number - stats["first_row"]
        for stats, start_number in zip(partition_stats, start_numbers, strict=False)
    ]
    return partitioned_df.withColumn(
        name, col("_row") + _lookup_by_partition(partition_stats, offsets)
    ).drop("_slice", "_row")


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. Scales to any group size."""
    numbered_df = with_row_number(rows, [*keys, *order], "position")
    group_starts_df = numbered_df.groupBy(*keys).agg(F.min("position").alias("_first"))
    return (
        join_null_safe(numbered_df, group_starts_df, keys)
        .withColumn("position", col("position") - col("_first") + 1)
        .drop("_first")
    )


def with_prefix_sums(
    rows: DataFrame, order: Order, sums: Mapping[str, str]
) -> DataFrame:
    """For each `name: column`, add the exclusive prefix sum of its integers, ignoring nulls."""
    return _prefix_scan(rows, order, sums, F.sum, operator.add, _add_null_safe)


def with_prefix_maxima(
    rows: DataFrame, order: Order, maxima: Mapping[str, str]
) -> DataFrame:
    """For each `name: column`, add the exclusive prefix maximum of its integers, ignoring nulls."""
    return _prefix_scan(rows, order, maxima, F.max, max, greatest)


def with_preceding_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    column: str,
    reach: int,
    name: str,
) -> DataFrame:
    """Add an array of the `column` values from up to `reach` preceding rows with the same key.

    The sorted rows are split into fixed-size blocks, and the last `reach` rows of each block are
    replicated into the next, so a window partition only ever covers one block.
    """
    block_size = max(_BLOCK_ROWS, reach)
    primary_block = expr(f"_position div {block_size}")
    target_blocks = sequence(
        primary_block, expr(f"(_position + {reach}) div {block_size}")
    )
    lookback_window = (
        Window.partitionBy("_block", *keys).orderBy("_position").rowsBetween(-reach, -1)
    )
    return (
        with_row_number(rows, [*keys, *order], "_position")
        .withColumn("_block", explode(target_blocks))
        .withColumn(name, collect_list(column).over(lookback_window))
        .filter(col("_block") == primary_block)
        .drop("_block", "_position")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `position`.

    Up to the window group limit threshold, Spark keeps only `limit` rows per group in each task
    before the shuffle. Above it, a window would shuffle whole groups, so a range sort is used.
    """
    if limit <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        group_window = Window.partitionBy(*keys).orderBy(*order)
        numbered_df = rows.withColumn("position", row_number().over(group_window))
    else:
        numbered_df = with_group_row_number(rows, keys, order)
    position = col("position")
    return numbered_df.filter(position <= limit).withColumn(
        "position", position.cast("int")
    )


def _sort_into_partitions(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the rows and add partition and row IDs. The checkpoint keeps both IDs stable."""
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    return cut_lineage(rows.orderBy(*order).withColumns(id_columns))


def _collect_partition_aggregates(
    partitioned_df: DataFrame, *aggregates: Column
) -> list[Row]:
    """Collect one row per partition, in order. Bounded by the number of shuffle partitions."""
    return sorted(partitioned_df.groupBy("_slice").agg(*aggregates).collect())


def _lookup_by_partition(
    partition_stats: Sequence[Row], values: Iterable[int | None]
) -> Column:
    """Look up the value for each row's partition, or null if the partition is not listed."""
    pairs = zip(partition_stats, values, strict=False)
    literals_by_partition = {
        stats["_slice"]: f"{value}L" for stats, value in pairs if value is not None
    }
    elements_sql = ", ".join(
        literals_by_partition.get(index, "NULL")
        for index in range(max(literals_by_partition, default=0) + 1)
    )
    return expr(f"CAST(get(array({elements_sql}), _slice) AS BIGINT)")


def _prefix_scan(
    rows: DataFrame,
    order: Order,
    columns: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine_totals: Callable[[int, int], int],
    combine_columns: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each partition's exclusive prefix scan with the aggregate of earlier partitions."""
    partitioned_df = _sort_into_partitions(rows, order)
    aggregates = [aggregate(column).alias(name) for name, column in columns.items()]
    partition_stats = _collect_partition_aggregates(partitioned_df, *aggregates)
    partition_window = Window.partitionBy("_slice").orderBy("_row")
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    scan_columns = {}
    for name, column in columns.items():
        running_totals = accumulate(
            (stats[name] for stats in partition_stats), _ignore_nulls(combine_totals)
        )
        prior_total = _lookup_by_partition(partition_stats[1:], running_totals)
        scan_columns[name] = combine_columns(
            aggregate(column).over(preceding_window), prior_total
        )
    return partitioned_df.withColumns(scan_columns).drop("_slice", "_row")


def _ignore_nulls(combine: Callable[[int, int], int]) -> Callable[..., int | None]:
    def combine_non_null(left: int | None, right: int | None) -> int | None:
        if left is None or right is None:
            return right if left is None else left
        return combine(left, right)

    return combine_non_null


def _add_null_safe(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
