"""Group recurring error messages by signature and cluster similar signatures into families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    size,
    split,
)

from runlens.functions.text import error_signature
from runlens.operators.graphs import connected_components
from runlens.session import as_work_table, cut_lineage

SIGNATURE_INPUTS = ("is_failure", "error_message", "dbt_model_name", "start_time")


def error_signatures(runs: DataFrame) -> DataFrame:
    """Return the failure count, model count, and first and last occurrence per error signature."""
    return (
        runs.filter("is_failure AND error_message IS NOT NULL")
        .groupBy(error_signature("error_message").alias("signature"))
        .agg(
            count("*").alias("failure_count"),
            count_distinct("dbt_model_name").alias("model_count"),
            F.min("start_time").alias("first_seen_at"),
            F.max("start_time").alias("last_seen_at"),
        )
        .filter("signature != ''")
    )


def error_families(signatures: DataFrame, min_words: int = 4) -> DataFrame:
    """Cluster signatures into families: connected components linked by one-word differences.

    A family is named after its minimum signature. Signatures under `min_words` words are singletons.
    """
    node_id = monotonically_increasing_id().alias("node")
    nodes = cut_lineage(signatures.select(node_id, "signature", "failure_count"))
    members = cut_lineage(
        nodes.join(
            connected_components(_build_one_word_diff_edges(nodes, min_words)),
            "node",
            "left",
        ).select(
            "signature",
            "failure_count",
            coalesce("component", "node").alias("component"),
        )
    )
    families = members.groupBy("component").agg(
        F.min("signature").alias("family"),
        count("*").alias("family_signatures"),
        F.sum("failure_count").alias("family_failures"),
    )
    # Materialize so that Spark can split skewed join partitions when one family is very large.
    return members.join(as_work_table(families), "component").drop(
        "component", "failure_count"
    )


def _build_one_word_diff_edges(nodes: DataFrame, min_words: int) -> DataFrame:
    """Build edges connecting signatures that differ only in the word at one position.

    A signature's 128-bit hash is the XOR of its (position, word) hashes, so masking one word takes
    a single extra XOR regardless of length. Signatures that share a masked hash are linked to the
    minimum node id in their group rather than pairwise.
    """
    word_hashes_sql = (
        "transform(words, (word, i) -> xxhash64({seed}, size(words), i, word))"
    )
    masked_hashes_sql = (
        "aggregate({hashes}, 0L, (whole, hash) -> whole ^ hash,"
        " whole -> transform({hashes}, hash -> whole ^ hash))"
    )
    masked_hashes = (
        nodes.select("node", split("signature", " ").alias("words"))
        .filter(size("words") >= min_words)
        .withColumns(
            {
                "high": expr(word_hashes_sql.format(seed=1)),
                "low": expr(word_hashes_sql.format(seed=2)),
            }
        )
        .withColumns(
            {
                half: expr(masked_hashes_sql.format(hashes=half))
                for half in ("high", "low")
            }
        )
        .selectExpr("node AS source", "inline(arrays_zip(high, low))")
    )
    representatives = as_work_table(
        masked_hashes.groupBy("high", "low")
        .agg(F.min("source").alias("target"), count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    return masked_hashes.join(representatives, ["high", "low"]).select(
        "source", "target"
    )
