"""Exact per-group percentiles without loading all values of a large group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile, percentile_approx, when

from runlens.operators.relational import broadcast_if_small, join_null_safe

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 2000
# Relative rank margin on each side of the target percentile: four times the maximum error.
_RANK_MARGIN = 0.002
# For groups at least this large, the margin safely covers both values used for interpolation.
_LARGE_GROUP_THRESHOLD = 10_000


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantile: float,
    name: str,
    along_with: Sequence[Column] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Compute the linearly interpolated percentile of `column` per group.

    Any aggregates in `along_with` are computed alongside it.

    Spark's `percentile` merges all distinct values of a group in one task. To limit them, a first
    pass bounds the result of each large group with a quantile sketch, and a second clamps values to
    those bounds. This preserves ranks within the bounds and leaves few distinct values.

    Adaptive query execution broadcasts the bounds if they are small and otherwise splits skewed
    groups, but only after shuffling the input. Passing `row_count` gives an upper limit on the size
    of the bounds table, so it can be broadcast without that shuffle.
    """
    bound_quantiles = [
        max(quantile - _RANK_MARGIN, 0.0),
        min(quantile + _RANK_MARGIN, 1.0),
    ]
    bounds = percentile_approx(column, bound_quantiles, _RANK_ACCURACY)
    bounds_df = (
        df.groupBy(*keys)
        .agg(
            bounds[0].alias("_low"),
            bounds[1].alias("_high"),
            count(column).alias("_size"),
        )
        .filter(col("_size") >= _LARGE_GROUP_THRESHOLD)
    )
    if row_count is not None:
        bounds_df = broadcast_if_small(
            bounds_df, at_most=row_count // _LARGE_GROUP_THRESHOLD
        )
    value, lower_bound, upper_bound = map(col, (column, "_low", "_high"))
    clamped = (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
    return (
        join_null_safe(df, bounds_df, keys, "left")
        .groupBy(*keys)
        .agg(*along_with, percentile(clamped, quantile).alias(name))
    )
