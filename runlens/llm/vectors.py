"""Input deduplication and validation for the vector operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, struct


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per non-null `vec_id`, keeping the row that sorts last on the other columns."""
    value_struct = struct(*df.drop("vec_id").columns)
    deduplicated_df = (
        df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max(value_struct).alias("row"))
    )
    return deduplicated_df.select(col("vec_id").cast("long"), "row.*")


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null with no null, infinite or NaN components. Never returns null."""
    return coalesce(forall(vector, lambda value: F.abs(value) < math.inf), lit(False))
