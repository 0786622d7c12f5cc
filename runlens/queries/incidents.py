"""Queries that describe, classify and store incidents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from runlens import schemas
from runlens.operators import backends, causes, fix_writing, incidents, staging
from runlens.operators.backends import Backend
from runlens.plans import enrichment
from runlens.queries.inputs import AS_OF, LOAD_TIMES, Inputs
from runlens.session import cut_lineage
from runlens.sources.catalog import register_temp_view

# Stub backends that exercise the full code path without calling a language model.
DRY_RUN_CLASSIFIER = backends.keyword_classifier(
    {
        "timeout": "timeout",
        "Spilled.": "warehouse_too_small",
        "Queued.": "warehouse_overloaded",
    },
    otherwise="unsure",
)
DRY_RUN_WRITER = backends.length_reporter(" Review {length} characters. ")


def incident_input_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the `incident_input` view, which describes each failed, slow or spilled run."""
    candidates = Inputs(spark, source_dir).candidates()
    return register_temp_view(
        incidents.incident_description(candidates), "incident_input"
    )


def classify_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each incident a root-cause category using ordered rules."""
    runs = Inputs(spark, source_dir).runs([*causes.RULE_INPUTS, "slow_run_flag"])
    classified = causes.classify_incidents(runs.filter(incidents.is_incident()))
    return classified.select("query_id", "failure_category")


def suggest_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each incident's suggested fix in the playbook by category."""
    enriched = Inputs(spark, source_dir).incidents()
    return enriched.select("query_id", "failure_category", "fix_suggestion")


def fix_prompts(
    spark: SparkSession,
    source_dir: str,
    long_instruction: str = incidents.LONG_INSTRUCTION,
    short_instruction: str = incidents.SHORT_INSTRUCTION,
) -> DataFrame:
    """Build the long and short LLM prompts that request a fix for each incident."""
    return incidents.incident_description(
        Inputs(spark, source_dir).candidates()
    ).select(
        "query_id",
        incidents.fix_prompt(long_instruction).alias("long_prompt"),
        incidents.fix_prompt(short_instruction).alias("short_prompt"),
    )


def generate_fix_suggestions(
    spark: SparkSession, source_dir: str, writer: Backend | None = None
) -> DataFrame:
    """Generate a specific fix per incident with the LLM `writer` if given, else from its evidence."""
    inputs = Inputs(spark, source_dir)
    enriched = _run_enrichment_pass(inputs, fix_writing.specific_advisor(writer), AS_OF)
    return enriched.select(
        "query_id", "dbt_model_name", "failure_category", "fix_suggestion"
    )


def enrich_incidents(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the incident table with an ID, category, fix and summary for each incident."""
    inputs = Inputs(spark, source_dir)
    return _run_enrichment_pass(inputs, inputs.advisor(), as_of)


def enrich_with_backend(
    spark: SparkSession,
    source_dir: str,
    classifier: Backend = DRY_RUN_CLASSIFIER,
    writer: Backend = DRY_RUN_WRITER,
) -> DataFrame:
    """Store incidents with categories and fixes from the `classifier` and `writer` batch functions."""
    advisor = backends.backend_advisor(classifier, writer)
    enriched = _run_enrichment_pass(Inputs(spark, source_dir), advisor, AS_OF)
    return enriched.select("query_id", "failure_category", "fix_suggestion")


def append_new_incidents(
    spark: SparkSession,
    source_dir: str,
    pass_times: Sequence[datetime] = LOAD_TIMES[1:],
) -> DataFrame:
    """Run incremental enrichment passes, each appending only incidents not yet in the table."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()
    for pass_time in pass_times:
        runs = staging.stage_query_history(
            inputs.log_at(pass_time), schemas.INCIDENT_RUNS.names
        )
        enrichment.append_new_incidents(store, runs, advisor, pass_time)
    return store.incidents.read()


def rewrite_incident_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store incidents with draft summaries, then update them in place with the final search text."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    draft_summary = incidents.draft_incident_summary()
    enrichment.append_new_incidents(
        store, inputs.candidates(), inputs.advisor(), AS_OF, draft_summary
    )
    drafts = cut_lineage(
        store.incidents.read().selectExpr(
            "query_id", "incident_summary AS draft_summary"
        )
    )
    enrichment.finalise_summaries(store)
    return drafts.join(store.incidents.read(), "query_id").select(
        *drafts.columns,
        "incident_summary",
        isnotnull("draft_summary").alias("was_updated")
    )


def _run_enrichment_pass(
    inputs: Inputs, advisor: incidents.Advisor, as_of: datetime
) -> DataFrame:
    store = inputs.new_store()
    enrichment.append_new_incidents(store, inputs.candidates(), advisor, as_of)
    return store.incidents.read()
