"""Ingest external query logs, accepting valid rows and quarantining the rest."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    from_json,
    inline_outer,
    isnull,
    size,
    when,
    xxhash64,
)

from runlens import schemas
from runlens.functions.tags import STRICT_JSON
from runlens.operators.quality import require_schema, with_rule_violations
from runlens.operators.staging import deduplicate_statements
from runlens.session import as_work_table, configured

# At eight bytes per hash, this limits the broadcast to tens of megabytes.
_MAX_BROADCAST_HASHES = 1_000_000


class IngestionResult(NamedTuple):
    """The accepted and quarantined rows, read back from the target location."""

    accepted: DataFrame
    quarantined: DataFrame


def load_log_export(spark: SparkSession, folder: str, target: str) -> IngestionResult:
    """Load all JSON Lines files under `folder` with the query log schema, removing duplicates.

    A line that is malformed, or lacks `query_id` or `start_time`, is quarantined as `raw_line` with
    its `source_file`. Keys not in the schema are ignored. The files may be compressed.
    """
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "malformed"}
    parsed = from_json(
        "value",
        schemas.build_schema(schemas.QUERY_LOG, malformed=schemas.TEXT),
        options,
    )
    is_invalid = expr("malformed IS NOT NULL OR query_id IS NULL OR start_time IS NULL")
    lines = (
        spark.read.text(folder, recursiveFileLookup=True)
        .select("value", "_metadata.file_path", inline_outer(array(parsed)))
        .select(
            *schemas.QUERY_LOG.names,
            when(is_invalid, col("file_path")).alias("source_file"),
            when(is_invalid, col("value")).alias("raw_line"),
        )
    )
    deduplicated = _deduplicate(
        as_work_table(lines, "zstd"), xxhash64("query_id", "raw_line")
    )
    accepted, quarantined = _write_split(deduplicated, isnull("raw_line"), target)
    return IngestionResult(
        accepted.select(schemas.QUERY_LOG.names),
        quarantined.select("source_file", "raw_line"),
    )


def validate_query_history(history: DataFrame, target: str) -> IngestionResult:
    """Validate statements against `LOG_RULES` and quarantine invalid ones with their `reasons`.

    Raises `ValueError` before writing anything if a log column is missing or has the wrong type.
    """
    require_schema(history, schemas.QUERY_LOG)
    validated = with_rule_violations(
        deduplicate_statements(history, schemas.QUERY_LOG.names)
    )
    accepted, quarantined = _write_split(validated, size("reasons") == 0, target)
    return IngestionResult(accepted.drop("reasons"), quarantined)


def _deduplicate(rows: DataFrame, row_hash: Column) -> DataFrame:
    """Remove duplicate rows. When duplicates are rare, only rows that share a hash are shuffled."""
    hash_counts = rows.groupBy(row_hash.alias("shared_hash")).count()
    duplicate_hashes = as_work_table(
        hash_counts.filter("count > 1").select("shared_hash")
    )
    if duplicate_hashes.count() > _MAX_BROADCAST_HASHES:
        return rows.distinct()
    unique_rows, candidate_duplicates = (
        rows.join(
            broadcast(duplicate_hashes), row_hash == col("shared_hash"), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    return unique_rows.union(candidate_duplicates.distinct())


def _write_split(rows: DataFrame, is_accepted: Column, target: str) -> IngestionResult:
    """Write accepted and quarantined partitions in one pass to `target`, which must not exist."""
    labeled = rows.withColumn(
        "verdict", when(is_accepted, "accepted").otherwise("quarantined")
    )
    # Concurrent writers keep a file open per partition, so tasks need not sort by `verdict` first.
    with configured(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        labeled.write.partitionBy("verdict").parquet(target, compression="zstd")
    stored = rows.sparkSession.read.schema(labeled.schema).parquet(target)
    partitions = (
        stored.filter(col("verdict") == status).drop("verdict")
        for status in IngestionResult._fields
    )
    return IngestionResult(*partitions)
