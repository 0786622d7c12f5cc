"""Queries that index incidents and answer the saved searches and questions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from runlens.operators import lookup, meaning, metrics, questions, search
from runlens.operators.embeddings import Embedder
from runlens.operators.quality import with_label_columns
from runlens.plans import enrichment, restatements
from runlens.plans.search_index import StoredIndex
from runlens.queries.inputs import AS_OF, Inputs
from runlens.session import as_work_table, cut_lineage


def build_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store a search index of the incident summaries and return its entries."""
    inputs = Inputs(spark, source_dir)
    index = StoredIndex(inputs.new_store())
    index.build(inputs.numbered_incidents())
    return index.read().entries()


def refresh_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply incident inserts, updates and deletes to a stored index and return its entries."""
    inputs = Inputs(spark, source_dir)
    store = inputs.new_store()
    advisor = inputs.advisor()
    enrichment.append_new_incidents(store, inputs.candidates(), advisor, AS_OF)
    index = StoredIndex(store)
    index.build(store.incidents.read())
    batch = restatements.restated_runs(store, inputs.source("query_resends"))
    index.refresh(batch, restatements.restate_incidents(store, batch, advisor, AS_OF))
    return index.read().entries()


def search_incidents(
    spark: SparkSession, source_dir: str, text: str = "incident_summary"
) -> DataFrame:
    """Return the incidents whose `text` column best matches each saved search, with their fixes."""
    inputs = Inputs(spark, source_dir)
    index = search.build_search_index(inputs.incidents(), text)
    return search.search_incidents(index, inputs.source("search_requests"))


def search_incident_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search incident descriptions, which include the error text omitted from the summaries."""
    return search_incidents(spark, source_dir, text="incident_description")


def search_incidents_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search with each request's model, category, warehouse, size, status or time range filters."""
    inputs = Inputs(spark, source_dir)
    index = search.build_search_index(inputs.incidents())
    return search.search_incidents_filtered(index, inputs.source("search_requests"))


def search_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run each JSON search request and return its hits as a JSON array."""
    inputs = Inputs(spark, source_dir)
    index = search.build_search_index(inputs.numbered_incidents())
    return search.search_preview(index, inputs.source("search_requests"))


def find_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every incident matching a saved request's filters, with its error and fix."""
    inputs = Inputs(spark, source_dir)
    return lookup.find_incidents(
        cut_lineage(inputs.incidents()), inputs.source("search_requests")
    )


def semantic_incident_search(
    spark: SparkSession, source_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Rank incidents by semantic similarity to each saved search, even without keyword overlap."""
    inputs = Inputs(spark, source_dir)
    requests = inputs.source("search_requests")
    search_log = inputs.optional_source("search_log")
    incidents = as_work_table(inputs.incidents())
    return meaning.semantic_incident_search(incidents, requests, embedder, search_log)


def answer_plain_questions(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Answer the saved natural-language questions using metrics, incidents or both.

    Only the question text is interpreted. `asked_in` is the question's source table, and
    `request_id` is its ID in that table.
    """
    inputs = Inputs(spark, source_dir)
    fields = metrics.build_declared_fields(spark).unionByName(
        inputs.source("semantic_fields").drop("field_id")
    )
    plain_questions = inputs.optional_source("plain_questions").toDF("id", "question")
    metric_questions = inputs.source("metric_requests").selectExpr(
        "request_id AS id", "question"
    )
    requests = with_label_columns(plain_questions, asked_in="plain_questions").union(
        with_label_columns(metric_questions, asked_in="metric_requests")
    )
    requests = as_work_table(
        requests.withColumn("request_id", monotonically_increasing_id())
    )
    incidents = as_work_table(inputs.incidents())
    search_log = inputs.optional_source("search_log")
    answers = questions.answer_questions(
        requests,
        fields,
        health=as_work_table(inputs.health(as_of)),
        runs=inputs.runs(questions.RUNS_INPUTS),
        incidents=incidents,
        as_of=as_of,
        meaning_index=lambda: meaning.build_semantic_index(incidents, search_log),
    )
    return answers.join(requests.drop("question"), "request_id").selectExpr(
        "asked_in", "id AS request_id", *answers.columns[1:]
    )
