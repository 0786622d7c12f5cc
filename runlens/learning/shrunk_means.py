"""Hierarchical estimator that shrinks each group's mean towards its parent group's estimate."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from runlens.functions.numbers import FixedPoint
from runlens.operators.relational import broadcast_if_small, join_null_safe

_TARGET_FIXED_POINT = FixedPoint(10_000)


@dataclass(frozen=True)
class ShrunkMeans:
    """Hierarchical group means, where each entry in `levels` subdivides the previous level.

    Each group uses its parent's estimate as a prior with a pseudo-count of `prior_weight`. Large
    groups rely on their own history, small ones mostly on the prior, and unseen ones only on it.
    Fitting is a single fixed-point aggregation, so it is deterministic. The fitted model is a table
    that can grow with the number of groups.
    """

    levels: tuple[tuple[str, ...], ...]
    prior_weight: float

    def fit(self, df: DataFrame, target: str) -> DataFrame:
        """Return the model: the count and sum of the SQL expression `target` per leaf group."""
        *_, leaf_keys = self._keys()
        return df.groupBy(*leaf_keys).agg(
            expr(f"count({target}) AS rows_seen"),
            _TARGET_FIXED_POINT.total_units(target).alias("total_seen"),
        )

    def predict(self, model: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate as `output_col`. It is never null; an empty model predicts zero."""
        sum_exprs = [
            F.sum(column).alias(column) for column in ("rows_seen", "total_seen")
        ]
        count, total = model.agg(*sum_exprs).first()
        df = df.withColumn(
            output_col, lit(total / count / _TARGET_FIXED_POINT.scale if count else 0.0)
        )
        shrunk_mean = (
            col("total_seen") / _TARGET_FIXED_POINT.scale
            + self.prior_weight * col(output_col)
        ) / (col("rows_seen") + self.prior_weight)
        for keys in self._keys():
            # Coarse levels have low-cardinality keys, so a shuffle join would be skewed.
            group_stats = broadcast_if_small(model.groupBy(*keys).agg(*sum_exprs))
            df = (
                join_null_safe(df, group_stats, keys, "left")
                .withColumn(output_col, coalesce(shrunk_mean, output_col))
                .drop("rows_seen", "total_seen")
            )
        return df

    def _keys(self) -> Iterator[tuple[str, ...]]:
        keys = ()
        for level in self.levels:
            keys += level
            yield keys
