"""Detect incidents (failed, slow or spilling runs) and add a description, category and fix."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat,
    expr,
    lit,
    replace,
    split,
    transform,
    trim,
    when,
)

from runlens import schemas
from runlens.functions.numbers import format_decimal
from runlens.functions.text import or_else, render_template
from runlens.operators.causes import CATEGORIES, classify_incidents, error_headline
from runlens.operators.ordering import with_row_number

# Adds `failure_category` and `fix_suggestion` to incidents that have an `incident_description`.
Advisor = Callable[[DataFrame], DataFrame]

# Templates for incident descriptions and summaries.
FAILED_TEMPLATE = (
    "Model {model} ({materialization}) failed on {warehouse} ({size}) after {seconds} s. "
    "Code {code}: {message}. {notes}Scanned {gb} GB."
)
SLOW_TEMPLATE = (
    "Model {model} ({materialization}) was {slowness}: {seconds} s on {warehouse} ({size}). "
    "{notes}Scanned {gb} GB."
)
UNUSUAL_TEMPLATE = "Model {model} ran unusually."
DRAFT_SUMMARY_TEMPLATE = "Incident for {model}. {description}"
SUMMARY_TEMPLATE = (
    "Model: {model}. Category: {category}. Warehouse: {warehouse} ({size}). "
    "Duration: {seconds} seconds. Data scanned: {gb} GB. Fix: {fix}"
)

LONG_INSTRUCTION = (
    "Suggest a fix in 2-3 sentences. Name the checks and changes needed, "
    "without restating the incident. Incident: "
)
SHORT_INSTRUCTION = "Suggest a fix in 2-3 sentences: "


def is_incident() -> Column:
    """Return whether a run failed, was slow or spilled. A queue wait alone is not an incident."""
    return expr("execution_status = 'FAIL' OR slow_run_flag IS NOT NULL OR has_spill")


def incident_candidates(staged_runs: DataFrame) -> DataFrame:
    """Filter staged runs to incidents and select the `INCIDENT_RUNS` columns."""
    return staged_runs.filter(is_incident()).select(schemas.INCIDENT_RUNS.names)


def find_new_incidents(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candidates that are not stored yet, which makes enrichment idempotent."""
    return candidates.filter("query_id IS NOT NULL").join(
        existing, "query_id", "left_anti"
    )


def incident_description(candidates: DataFrame) -> DataFrame:
    """Add `incident_description`. It is null for a failed run without a duration."""
    fields = _incident_template_fields()
    notes = concat(
        when(col("has_spill"), "Spilled. ").otherwise(""),
        when(col("had_queue_wait"), "Queued. ").otherwise(""),
    )
    failure_description = render_template(
        FAILED_TEMPLATE,
        code=or_else("error_code", "none"),
        message=or_else(error_headline(), "no message"),
        notes=notes,
        **fields,
    )
    slow_flag = col("slow_run_flag")
    description = (
        when(col("execution_status") == "FAIL", failure_description)
        .when(
            slow_flag.isNotNull(),
            render_template(SLOW_TEMPLATE, slowness=slow_flag, notes=notes, **fields),
        )
        .otherwise(render_template(UNUSUAL_TEMPLATE, **fields))
    )
    return candidates.withColumn("incident_description", description)


def suggest_fixes(classified: DataFrame, playbook: DataFrame) -> DataFrame:
    """Add `fix_suggestion`: the category's playbook advice with its placeholders substituted."""
    # The playbook has one row per category, so at most ten rows are broadcast.
    advice = playbook.filter(col("failure_category").isin(*CATEGORIES)).select(
        "failure_category", split("advice", r"\{model\}").alias("around_model")
    )
    # Split first so that a name that looks like a placeholder is not substituted again.
    warehouse = or_else("warehouse_name", "unknown")
    parts = transform(
        "around_model", lambda part: replace(part, lit("{warehouse}"), warehouse)
    )
    rendered_advice = call_function(
        "array_join", parts, or_else("dbt_model_name", "unknown")
    )
    return (
        classified.join(broadcast(advice), "failure_category", "left")
        .withColumn("fix_suggestion", trim(rendered_advice))
        .drop("around_model")
    )


def rules_advisor(incidents: DataFrame) -> DataFrame:
    """Classify incidents by rule with a null `fix_suggestion`, for deployments without a playbook."""
    return classify_incidents(incidents).withColumn(
        "fix_suggestion", lit(None).cast("string")
    )


def playbook_advisor(playbook: DataFrame) -> Advisor:
    """Build an advisor that applies ordered rules, then playbook advice, with no external service."""
    return lambda incidents: suggest_fixes(classify_incidents(incidents), playbook)


def fix_prompt(instruction: str = LONG_INSTRUCTION) -> Column:
    """Build the LLM prompt for an incident; null if the description is null."""
    return concat(lit(instruction), "incident_description")


def draft_incident_summary() -> Column:
    """Build a summary from the model name and description, without needing a category or fix."""
    return render_template(
        DRAFT_SUMMARY_TEMPLATE,
        model=or_else("dbt_model_name", "unknown"),
        description=col("incident_description"),
    )


def incident_summary() -> Column:
    """Build the search text for an incident; null if the duration is null."""
    return render_template(
        SUMMARY_TEMPLATE,
        category=or_else("failure_category", "uncategorised"),
        fix=or_else("fix_suggestion", "no suggestion available"),
        **_incident_template_fields(),
    )


def enrich_incidents(
    candidates: DataFrame, advisor: Advisor, summary: Column | None = None
) -> DataFrame:
    """Add description, category, fix and summary; by default the summary is the search text."""
    enriched = advisor(incident_description(candidates))
    return enriched.withColumn(
        "incident_summary", incident_summary() if summary is None else summary
    )


def assign_incident_ids(incidents: DataFrame, after: int = 0) -> DataFrame:
    """Add a sequential `incident_id` in `start_time` order, starting at `after + 1`."""
    return with_row_number(
        incidents, ["start_time", "query_id"], "incident_id", start=after + 1
    )


def categorise_runs(runs: DataFrame) -> DataFrame:
    """Add the rule-based `failure_category`, which is null for runs that are not incidents."""
    category = when(is_incident(), col("failure_category"))
    return classify_incidents(runs).withColumn("failure_category", category)


def _incident_template_fields() -> dict[str, Column]:
    return {
        "model": or_else("dbt_model_name", "unknown"),
        "materialization": or_else("dbt_materialization", "unknown"),
        "warehouse": or_else("warehouse_name", "unknown"),
        "size": or_else("warehouse_size", "unknown"),
        "seconds": format_decimal(col("total_elapsed_seconds"), 1),
        "gb": or_else(format_decimal(col("gb_scanned"), 2), "0"),
    }
