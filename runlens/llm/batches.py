"""Helpers for running NumPy code over Arrow batches whose size is independent of table size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlens.llm.arrays import lengths_to_offsets

SLICE_LENGTH = 2 << 20

BatchTransform = Callable[[pa.Array], Sequence[pa.Array]]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of 64 MB, for executors with little memory overhead."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch],
    column: int | str,
    target_size: int = SLICE_LENGTH,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about `target_size` bytes or list items in `column`."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
        split_points = np.linspace(
            0, offsets[-1], max(1, round(offsets[-1] / target_size)), endpoint=False
        )
        for start, end in pairwise(
            sorted({*np.searchsorted(offsets, split_points), len(batch)})
        ):
            yield batch.slice(start, end - start)


def with_batch_columns(
    rows: DataFrame,
    column: str,
    added_ddl: str,
    transform_factory: Callable[[], BatchTransform],
) -> DataFrame:
    """Add the columns declared in `added_ddl`, replacing existing columns of the same name.

    Each task calls `transform_factory` once and applies the transform to each slice of `column`.
    """
    passthrough = PassthroughColumns(rows, column, added_ddl)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in iter_batch_slices(batches, 0):
            yield to_record_batch(*batch.columns[1:], *transform(batch.column(0)))

    return passthrough.restore(
        passthrough.inputs.mapInArrow(append_columns, passthrough.schema)
    )


class PassthroughColumns:
    """Passes the caller's columns through a Python task by position to avoid name collisions.

    `inputs` holds the column to process, followed by the passthrough columns. A task returns the
    passthrough columns, then the added ones, matching `schema`; `restore` reapplies their names.
    """

    def __init__(self, rows: DataFrame, column: str, added_ddl: str) -> None:
        added_schema = StructType.fromDDL(added_ddl)
        self._names = [*rows.drop(*added_schema.names).columns, *added_schema.names]
        input_alias = unique_column_name(rows, "subject")
        self.inputs = _rename_by_position(
            rows.select(rows[column].alias(input_alias), "*").drop(*added_schema.names)
        )
        self.schema = StructType()
        for index, field in enumerate(
            [*self.inputs.schema.fields[1:], *added_schema.fields]
        ):
            self.schema.add(f"c{index}", field.dataType)

    def restore(self, result: DataFrame) -> DataFrame:
        """Rename the positional columns of `result` to the original and added column names."""
        return result.toDF(*self._names)


def to_record_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch for `mapInArrow`, which matches columns to its schema by position."""
    return pa.record_batch(
        {f"c{index}": column for index, column in enumerate(columns)}
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _rename_by_position(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
