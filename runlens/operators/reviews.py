"""Engineers' incident reviews: the failure category they assigned and the fix they applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, max_by, struct, trim

from runlens.functions.text import error_signature
from runlens.operators.causes import CATEGORIES
from runlens.operators.relational import join_null_safe


def reviewed_categories(reviews: DataFrame) -> DataFrame:
    """Return each query's latest review label that is a valid category after normalisation."""
    return (
        reviews.withColumn("label", lower(trim("reviewed_category")))
        .filter(col("label").isin(*CATEGORIES))
        .groupBy("query_id")
        .agg(
            max_by("label", struct("reviewed_at", "review_id")).alias(
                "reviewed_category"
            )
        )
    )


def get_latest_fix_notes(reviews: DataFrame) -> DataFrame:
    """Return each query's latest `fix_note`, with its review timestamp as `fixed_at`."""
    return (
        reviews.filter("fix_note IS NOT NULL")
        .groupBy("query_id")
        .agg(F.max(struct("reviewed_at", "review_id", "fix_note")).alias("latest"))
        .selectExpr("query_id", "latest.fix_note", "latest.reviewed_at AS fixed_at")
    )


def rule_review_agreement(
    classified_incidents: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the distribution of `failure_category` for each reviewer-assigned label."""
    pair_counts = (
        classified_incidents.join(reviewed_categories(reviews), "query_id")
        .groupBy("reviewed_category", "failure_category")
        .agg(count("*").alias("incident_count"))
    )
    label_total = F.sum("incident_count").over(Window.partitionBy("reviewed_category"))
    return pair_counts.withColumn(
        "share_of_reviewed", col("incident_count") / label_total
    )


def fixes_that_did_not_hold(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find failures that recurred after their latest fix, grouped by node and error signature."""
    failure_keys = ("dbt_model_name", "signature")
    failures = (
        runs.filter("is_failure")
        .withColumn("signature", error_signature("error_message"))
        .filter("signature != ''")
    )
    latest_fixes = (
        failures.join(get_latest_fix_notes(reviews), "query_id")
        .groupBy(*failure_keys)
        .agg(F.max(struct("fixed_at", "fix_note")).alias("fix"))
    )
    return (
        join_null_safe(
            failures, latest_fixes.select(*failure_keys, "fix.*"), failure_keys
        )
        .filter("start_time > fixed_at")
        .groupBy(*failure_keys, "fixed_at", "fix_note")
        .agg(
            count("*").alias("failures_since"),
            F.min("start_time").alias("came_back_at"),
            F.max("start_time").alias("last_failure_at"),
        )
    )
