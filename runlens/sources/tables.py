"""Partitioned Parquet tables that support append, upsert and update.

Parquet files are immutable. Updated rows and tombstones for deleted keys are stored in a small
*revision* next to the partitions and merged on read, so changes across many partitions take effect
immediately without rewriting existing files. `compact` merges the revision into the base files.

Whole partitions are rewritten with Spark's dynamic partition overwrite. The old files stay readable
until the job commits, so the job can read them and lost tasks can be retried. The commit is not
atomic across partitions: use one writer per table.
"""

import math
import secrets
from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    every,
    expr,
    isnotnull,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from runlens.functions.times import timestamp_literal, to_naive_utc, period_start
from runlens.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_null_safe,
    create_empty_df,
)
from runlens.session import cut_lineage
from runlens.sources.files import find_any_file, exists, list_names
from runlens.sources.journal import MetadataLog

# Maximum fraction of the session's shuffle tasks that write to a single table partition.
_WRITER_FRACTION = 0.25


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table by the day, week or month of a timestamp column."""

    column: str
    grain: str = "day"

    @property
    def name(self) -> str:
        return self.grain

    def value(self) -> Column:
        return period_start(col(self.column), self.grain).cast("string")


@dataclass(frozen=True)
class HashPartitioning:
    """Partitions a table with no natural time column into a fixed number of hash buckets."""

    column: str
    buckets: int

    @property
    def name(self) -> str:
        return f"bucket_of_{self.buckets}"

    def value(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.buckets)).cast("string")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema. A missing table reads as empty."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: TimePartitioning | HashPartitioning
    # Sort order within each file, which enables data skipping for filters on these columns.
    sorted_by: tuple[str, ...] = ()
    # Key columns used to replace rows, compared with null-safe equality.
    key: tuple[str, ...] = ()
    # Whether writes deduplicate rows by key and partition.
    drops_copies: bool = False
    # Whether writes shuffle rows to cluster them by table partition.
    gathers: bool = True

    def without_gathering(self) -> "Table":
        """Return a copy of this table that skips the rebalance on write.

        Use it for rows that are already clustered by partition, such as the output of `gathered`
        or rows read from a table with the same partitioning.
        """
        return replace(self, gathers=False)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that each table partition's rows are colocated in a few tasks."""
        name = self.partitioning.name
        return (
            df.withColumn(name, self.partitioning.value())
            .hint("rebalance", name)
            .drop(name)
        )

    def partitions(self) -> list[str]:
        """Return the existing partition values in ascending order."""
        prefix = f"{self.partitioning.name}="
        names = list_names(self.spark, self.path)
        if invalid := [name for name in names if not name.startswith(prefix)]:
            raise ValueError(
                f"{self.path} holds {invalid[0]}, but is declared with {prefix}..."
            )
        return [name.removeprefix(prefix) for name in names]

    def partitions_since(self, since: datetime) -> list[str]:
        """Return the existing partitions that can contain timestamps at or after `since`."""
        values = self.partitions()
        return values[
            max(bisect_right(values, to_naive_utc(since).date().isoformat()) - 1, 0) :
        ]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`: at most one per day or bucket."""
        return {
            value
            for (value,) in df.select(self.partitioning.value()).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        if partitions is None:
            return self._revised(self._files(self.partitions()), lit(True))
        return self._revised(
            self._files(partitions), self.partitioning.value().isin(*partitions)
        )

    def read_since(self, since: datetime) -> DataFrame:
        """Read the rows at or after `since`. Requires `TimePartitioning`."""
        is_recent = col(self.partitioning.column) >= timestamp_literal(since)
        return self._revised(
            self._files(self.partitions_since(since)).filter(is_recent), is_recent
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Old rows stay readable until the new ones are written."""
        old = {
            value: find_any_file(self.spark, self._folder(value))
            for value in self.partitions()
        }
        self.replace_partitions(df)
        # A partition whose old file still exists received no new rows, so truncate it.
        self._empty(
            [value for value, file in old.items() if file and exists(self.spark, file)]
        )
        self._drop_revision()

    def append(
        self, df: DataFrame, defaults: Mapping[str, Column] | None = None
    ) -> None:
        """Append rows without modifying existing files. `defaults` fills columns missing in `df`.

        Appending does not override an update or tombstone for the same key in the revision.
        """
        missing_cols = {
            name: defaults[name] for name in defaults or {} if name not in df.columns
        }
        self._append(self._writer(df.withColumns(missing_cols)))

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], existing: DataFrame
    ) -> None:
        """Append rows whose keys are not in `existing`, the stored rows that could match them."""
        if self.drops_copies and tuple(keys) == self.key:
            self._append_unmatched(df, self._matches(df, existing, lit(0)))
        else:
            self.append(df.join(existing, list(keys), "left_anti"))

    def upsert(self, batch: DataFrame, existing: DataFrame | None = None) -> None:
        """Update the stored rows whose key is in `batch` and insert the remaining batch rows.

        The batch must have one version per key and no null keys. `existing` limits which stored
        rows are checked for a match. Unchanged rows are not rewritten.
        """
        if not self.partitions() and self._revision() is None:
            self.append(batch)
            return
        existing = self.read() if existing is None else existing
        key_cols = list(self.key)
        matches = self._matches(batch, existing, self._fingerprint())
        changed = self._changed(batch, matches)
        if (revision := self._revision()) is not None:
            reinserted = batch.join(
                revision.filter("is_withdrawn"), key_cols, "left_semi"
            )
            changed = changed.union(reinserted.select(self.schema.names))
        self._append_unmatched(batch, matches)
        if not changed.isEmpty():
            changed = cut_lineage(changed.dropDuplicates(key_cols))
            self.replace_rows(changed, changed)

    def replace_rows(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching `keys` and insert `df`, whose keys must also be in `keys`.

        Writes only a new revision, containing these changes and those since the last compaction.
        """
        keys = keys.select(*self.key).distinct()
        df = self._conformed(df)
        deleted_keys = join_null_safe(keys, df, self.key, "left_anti")
        changes = df.withColumn("is_withdrawn", lit(False)).unionByName(
            deleted_keys.withColumn("is_withdrawn", lit(True)), allowMissingColumns=True
        )
        if (previous := self._revision()) is not None:
            changes = changes.unionByName(
                join_null_safe(previous, keys, self.key, "left_anti")
            )
        name = secrets.token_hex(16)
        changes.hint("rebalance").write.parquet(
            self._revision_folder(name), compression="zstd"
        )
        self._journal.update(revision=name)

    def compact(self) -> None:
        """Rewrite the partitions affected by the revision so that reads no longer merge it."""
        if (revision := self._revision()) is None:
            return
        outdated = join_null_safe(
            self._files(self.partitions()), revision, self.key, "left_semi"
        )
        affected_partitions = self.partitions_of(outdated) | self.partitions_of(
            revision.filter("NOT is_withdrawn")
        )
        current = self.read(affected_partitions)
        self.replace_partitions(
            current, affected_partitions - self.partitions_of(current)
        )
        self._drop_revision()

    def replace_partitions(
        self, df: DataFrame, to_truncate: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and truncate those in `to_truncate`."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        self._empty(to_truncate)

    def update_where(
        self, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update the rows matching `condition`, skipping partitions with no matching rows."""
        if self.partitioning.column in assignments:
            raise ValueError(
                f"{self.partitioning.column} decides the partition; use upsert"
            )
        self.compact()
        affected_partitions = self.partitions_of(self.read().filter(condition))
        updates = {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
        self.replace_partitions(self.read(affected_partitions).withColumns(updates))

    @property
    def _journal(self) -> MetadataLog:
        return MetadataLog(self.spark, f"{self.path}/_journal")

    def _files(self, partitions: Collection[str]) -> DataFrame:
        """Read the base files of `partitions` without applying the revision."""
        values = (
            [value for value in self.partitions() if value in partitions]
            if partitions
            else []
        )
        if not values:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, values))

    def _revised(self, df: DataFrame, predicate: Column) -> DataFrame:
        if (revision := self._revision()) is None:
            return df
        updated = (
            revision.filter("NOT is_withdrawn").filter(predicate).drop("is_withdrawn")
        )
        unchanged = join_null_safe(
            df, revision.select(*self.key), self.key, "left_anti"
        )
        return unchanged.union(updated)

    def _revision(self) -> DataFrame | None:
        if (name := self._journal.read().get("revision")) is None:
            return None
        schema = StructType([*self.schema]).add("is_withdrawn", "boolean")
        return self.spark.read.schema(schema).parquet(self._revision_folder(name))

    def _drop_revision(self) -> None:
        if self._journal.read():
            self._journal.update(revision=None)

    def _revision_folder(self, name: str) -> str:
        return f"{self.path}/_revisions/{name}"

    def _empty(self, partitions: Collection[str]) -> None:
        for value in partitions:
            self._files(()).write.mode("overwrite").parquet(self._folder(value))

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partitioning.name}={value}"

    def _fingerprint(self) -> Column:
        """Hash the whole row. `xxhash64` skips nulls, so include a null flag for each column."""
        hash_args = ", ".join(
            f"`{name}`, isnull(`{name}`)" for name in self.schema.names
        )
        return expr(f"xxhash64({hash_args})")

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _matches(
        self, batch: DataFrame, existing: DataFrame, version: Column
    ) -> DataFrame | None:
        """Compare `batch` with `existing` on key and `version` only.

        Returns a row per matched key, with `_is_stored` set and the batch's `_version` if it
        differs, plus a null-key row per partition with new keys. Returns None if `existing` is
        empty.
        """
        if not (existing_count := existing.count()):
            return None
        partition_col = self.partitioning.name
        is_stored = isnotnull("_stored")
        partition_value = self.partitioning.value().alias(partition_col)
        existing_versions = existing.select(*self.key, version.alias("_stored"))
        # Spark badly underestimates the size of a narrow projection of a wide, compressed table.
        join_strategy = "broadcast" if existing_count <= MAX_BROADCAST_ROWS else "merge"
        return cut_lineage(
            self._conformed(batch)
            .select(*self.key, partition_value, version.alias("_version"))
            .join(existing_versions.hint(join_strategy), list(self.key), "left")
            .select(
                *(when(is_stored, col(column)).alias(column) for column in self.key),
                partition_col,
                is_stored.alias("_is_stored"),
                expr("if(_version != _stored, _version, NULL) AS _version"),
            )
            .distinct()
        )

    def _changed(self, batch: DataFrame, matches: DataFrame | None) -> DataFrame:
        """Return the batch rows whose hash differs from that of a stored row with the same key."""
        versions = None if matches is None else matches.filter("_version IS NOT NULL")
        if versions is None or versions.isEmpty():
            return batch.select(self.schema.names).limit(0)
        return (
            self._conformed(batch)
            .withColumn("_version", self._fingerprint())
            .join(broadcast_if_small(versions), [*self.key, "_version"], "left_semi")
            .select(self.schema.names)
        )

    def _append_unmatched(self, batch: DataFrame, matches: DataFrame | None) -> None:
        """Append rows with new keys, filtering out partitions that have none before the shuffle."""
        if matches is None:
            self.append(batch)
            return
        partition_col = self.partitioning.name
        partitions = matches.groupBy(partition_col).agg(every("_is_stored")).collect()
        fully_matched = [value for value, all_matched in partitions if all_matched]
        if len(fully_matched) == len(partitions):
            return

        def has_new_keys(partition: Column) -> Column:
            return ~partition.isin(fully_matched).eqNullSafe(True)

        df = self._conformed(batch).filter(has_new_keys(self.partitioning.value()))
        existing = matches.filter(col("_is_stored") & has_new_keys(col(partition_col)))
        if self.drops_copies:
            self._append(
                self._writer(
                    df, existing.select(*self.key, partition_col, "_is_stored")
                )
            )
        else:
            self.append(df.join(existing, list(self.key), "left_anti"))

    def _append(self, writer: DataFrameWriter) -> None:
        # Appends with the same attempt ID share a staging directory. Use a random ID to avoid
        # committing completed task output left behind by a killed application.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.path)

    def _writer(
        self, df: DataFrame, existing: DataFrame | None = None
    ) -> DataFrameWriter:
        """Build a writer that uses one shuffle to limit small files and split skewed partitions."""
        self.partitions()  # Raises if the directory has unrelated content or a different layout.
        partition_col = self.partitioning.name
        df = self._conformed(df).withColumn(partition_col, self.partitioning.value())
        if self.drops_copies:
            df = self._once_per_key(df, existing)
        elif self.gathers:
            df = df.hint("rebalance", partition_col)
        sorted_df = df.sortWithinPartitions(partition_col, *self.sorted_by)
        return sorted_df.write.option("compression", "zstd").partitionBy(partition_col)

    def _once_per_key(self, df: DataFrame, existing: DataFrame | None) -> DataFrame:
        """Repartition by table partition and key hash, then deduplicate within each write task.

        Keys in `existing` go through the same shuffle and sort first, which avoids an anti join.
        """
        num_writers = math.ceil(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) * _WRITER_FRACTION
        )
        shuffle_cols = (self.partitioning.name, "_writer")
        dedup_window = Window.partitionBy(*shuffle_cols, *self.key).orderBy(
            desc("_is_stored")
        )
        df = df.withColumn("_is_stored", lit(False))
        df = (
            df
            if existing is None
            else df.unionByName(existing, allowMissingColumns=True)
        )
        return (
            df.withColumn("_writer", pmod(xxhash64(*self.key), lit(num_writers)))
            .repartition(*shuffle_cols)
            .withColumn("_is_copy", lag(lit(True)).over(dedup_window))
            .filter("_is_copy IS NULL AND NOT _is_stored")
            .drop("_writer", "_is_copy", "_is_stored")
        )
