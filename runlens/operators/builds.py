"""Analysis of dbt invocations and the dependencies between their models."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from runlens.functions.numbers import GIGABYTES, SECONDS
from runlens.operators.graphs import shortest_path_lengths
from runlens.operators.outages import find_failing_models
from runlens.operators.staging import filter_model_runs
from runlens.session import as_work_table, cut_lineage

_NODE_INPUTS = (
    "dbt_invocation_id",
    "dbt_model_name",
    "start_time",
    "total_elapsed_seconds",
)
SUMMARY_INPUTS = (
    *_NODE_INPUTS,
    "end_time",
    "gb_scanned",
    "is_failure",
    "failure_category",
)
CRITICAL_PATH_INPUTS = (*_NODE_INPUTS, "dbt_resource_type")
RETRY_INPUTS = (*CRITICAL_PATH_INPUTS, "query_type", "is_failure", "is_success")

# Maximum number of dependency edges per invocation to traverse in a single task.
_LINKS_PER_WALK = 100_000


def invocation_summary(runs: DataFrame) -> DataFrame:
    """Summarize each invocation's time range, run counts, resource usage and first failed node."""
    runs = runs.filter("dbt_invocation_id IS NOT NULL")
    failure = struct("start_time", "query_id", "dbt_model_name", "failure_category")
    first_failure = F.min(when(col("is_failure"), failure))
    return runs.groupBy("dbt_invocation_id").agg(
        count("*").alias("run_count"),
        count_if("is_failure").alias("failure_count"),
        count_distinct("dbt_model_name").alias("node_count"),
        F.min("start_time").alias("started_at"),
        F.max("end_time").alias("ended_at"),
        SECONDS.sum("total_elapsed_seconds").alias("elapsed_seconds"),
        GIGABYTES.sum("gb_scanned").alias("gb_scanned"),
        first_failure["dbt_model_name"].alias("first_failed_node"),
        first_failure["failure_category"].alias("first_failure_category"),
    )


def retry_outcomes(runs: DataFrame) -> DataFrame:
    """Count the invocations in which each node failed, and those in which it recovered on retry.

    A node recovered if the failed query type succeeded later in the same invocation. A high
    `recovery_share` indicates a flaky node; a low one means its retries mostly waste time.
    """
    node_keys = ("dbt_model_name", "dbt_resource_type")
    attempts = (
        runs.filter("dbt_invocation_id IS NOT NULL")
        .groupBy(*node_keys, "dbt_invocation_id", "query_type")
        .agg(
            expr("max(start_time) FILTER (WHERE is_failure) AS last_failure_at"),
            expr("max(start_time) FILTER (WHERE is_success) AS last_success_at"),
            SECONDS.sum("if(is_failure, total_elapsed_seconds, NULL)").alias(
                "failed_seconds"
            ),
        )
        .filter("last_failure_at IS NOT NULL")
    )
    failed_seconds = SECONDS.sum("failed_seconds").alias("failed_seconds")
    return (
        attempts.groupBy(*node_keys, "dbt_invocation_id")
        .agg(
            expr("every((last_success_at > last_failure_at) IS TRUE) AS healed"),
            failed_seconds,
        )
        .groupBy(*node_keys)
        .agg(
            count("*").alias("failed_invocations"),
            count_if("healed").alias("recovered_invocations"),
            expr("avg(int(healed)) AS recovery_share"),
            failed_seconds,
        )
    )


def failure_downstream_impact(runs: DataFrame, model_refs: DataFrame) -> DataFrame:
    """Return the direct and transitive downstream models of each currently failing model."""
    failing_models = as_work_table(find_failing_models(runs).toDF("origin"))
    edges = model_refs.selectExpr("parent_name AS source", "model_name AS target")
    return (
        shortest_path_lengths(edges, failing_models)
        .join(
            failing_models.selectExpr("origin AS node", "true AS fails"), "node", "left"
        )
        .selectExpr(
            "origin AS failing_model",
            "node AS downstream_model",
            "hops",
            "fails IS NOT NULL AS downstream_is_failing",
        )
    )


def invocation_critical_path(runs: DataFrame, model_refs: DataFrame) -> DataFrame:
    """Return the duration and last model of each invocation's critical path.

    A dependency counts only if the parent started strictly before its child, which rules out
    cycles.
    """
    elapsed_millis = SECONDS.total_units("greatest(total_elapsed_seconds, 0)")
    models = cut_lineage(
        filter_model_runs(runs)
        .dropna(subset=["dbt_invocation_id", "dbt_model_name"])
        .groupBy("dbt_invocation_id", col("dbt_model_name").alias("model"))
        .agg(
            F.min("start_time").alias("start"),
            elapsed_millis.cast("long").alias("weight"),
        )
    )
    dependency_paths = _find_longest_paths(
        as_work_table(_build_dependency_edges(models, model_refs))
    )
    single_node_paths = models.selectExpr(
        "dbt_invocation_id", "model", "weight AS chain", "true AS is_alone"
    )
    longest_path = F.min(struct((-col("chain")).alias("shortfall"), "model"))
    return (
        single_node_paths.unionByName(dependency_paths, allowMissingColumns=True)
        .groupBy("dbt_invocation_id")
        .agg(
            count("is_alone").alias("model_count"),
            (F.max("chain") / SECONDS.scale).alias("critical_path_seconds"),
            longest_path["model"].alias("last_model"),
        )
    )


def _build_dependency_edges(models: DataFrame, model_refs: DataFrame) -> DataFrame:
    """Return the dependency edges whose parent started before its child in the same invocation.

    A frequently built model may have many children or parents. To limit join fan-out, each edge is
    first joined to the invocations of its less frequently built endpoint, then to the other one.
    """
    build_counts = models.groupBy("model").count()
    endpoints = as_work_table(
        model_refs.distinct()
        .join(build_counts.toDF("model_name", "reader_builds"), "model_name")
        .join(build_counts.toDF("parent_name", "parent_builds"), "parent_name")
        .selectExpr(
            "reader_builds <= parent_builds AS rarer_reads",
            "if(rarer_reads, model_name, parent_name) AS rarer_name",
            "if(rarer_reads, parent_name, model_name) AS other_name",
        )
    )
    invocation_key = "dbt_invocation_id"
    model_builds = models.select(
        invocation_key, "model", struct("model", "start", "weight")
    )
    return (
        endpoints.join(
            model_builds.toDF(invocation_key, "rarer_name", "rarer"), "rarer_name"
        )
        .join(
            model_builds.toDF(invocation_key, "other_name", "other"),
            [invocation_key, "other_name"],
        )
        .withColumn("reader", expr("if(rarer_reads, rarer, other)"))
        .withColumn("source", expr("if(rarer_reads, other, rarer)"))
        .filter("source.start < reader.start")
        .selectExpr(
            invocation_key,
            "reader.model",
            "reader.start",
            "reader.weight",
            "source.model AS parent",
            "source.weight AS parent_weight",
        )
    )


def _find_longest_paths(links: DataFrame) -> DataFrame:
    """Return the lengths of candidate paths ending at each model, including the longest.

    Edges are shuffled once regardless of path depth. Only invocations too large for a single task
    fall back to iterative joins, which distribute the work.
    """
    invocation_key = "dbt_invocation_id"
    oversized = as_work_table(
        links.groupBy(invocation_key).count().filter(col("count") > _LINKS_PER_WALK)
    )
    if oversized.isEmpty():
        return _longest_paths_local(links)
    distributed_paths = _longest_paths_distributed(
        as_work_table(links.join(oversized, invocation_key, "left_semi"))
    )
    return _longest_paths_local(
        links.join(oversized, invocation_key, "left_anti")
    ).union(distributed_paths)


def _longest_paths_local(links: DataFrame) -> DataFrame:
    """Return the length of the longest path ending with each edge.

    Start time gives a topological order, so a parent's longest path is known before its children's.
    """

    def compute_path_lengths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_invocation, longest_by_model = None, {}
        for batch in batches:
            path_lengths = []
            rows = zip(*batch.to_pydict().values(), strict=True)
            for invocation, model, weight, parent, parent_weight in rows:
                if invocation != current_invocation:
                    current_invocation = invocation
                    longest_by_model = {}
                path_lengths.append(
                    longest_by_model.get(parent, parent_weight) + weight
                )
                longest_by_model[model] = max(
                    path_lengths[-1], longest_by_model.get(model, 0)
                )
            yield batch.select([0, 1]).append_column(
                "chain", pa.array(path_lengths, pa.int64())
            )

    return (
        links.repartition("dbt_invocation_id")
        .sortWithinPartitions("dbt_invocation_id", "start")
        .select("dbt_invocation_id", "model", "weight", "parent", "parent_weight")
        .mapInArrow(
            compute_path_lengths, "dbt_invocation_id string, model string, chain long"
        )
    )


def _longest_paths_distributed(links: DataFrame) -> DataFrame:
    """Return the lengths of candidate paths ending at each model, including the longest.

    Each iteration adds one edge, extending only paths that exceed their model's previous maximum.
    """
    model_keys = ["dbt_invocation_id", "model"]
    candidates = links.withColumn("chain", col("parent_weight"))
    paths = candidates.select(*model_keys, "chain").limit(0)
    while True:
        current_max = candidates.groupBy(model_keys).agg(
            expr("max(chain + weight) AS chain")
        )
        previous_max = paths.groupBy(model_keys).agg(F.max("chain").alias("known"))
        improved = as_work_table(
            current_max.join(previous_max, model_keys, "left")
            .filter("(chain <= known) IS NOT TRUE")
            .drop("known")
        )
        if improved.isEmpty():
            return paths
        paths = paths.union(improved)
        parents = improved.withColumnRenamed("model", "parent")
        candidates = links.join(parents, ["dbt_invocation_id", "parent"])
