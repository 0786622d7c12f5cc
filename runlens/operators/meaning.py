"""Semantic search trained on the deployment's own text, with no need for an embedding service.

Each query is matched in two ways. Its stemmed keywords are looked up in each incident's summary and
full error message. It is also expanded with a predicted failure category (see `associations`),
which is indexed as an extra term on every incident in that category. A query can therefore match
incidents that share none of its keywords. Within a category, incidents that do share keywords, such
as a model name, rank first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    least,
    lit,
    translate,
)

from runlens.operators import search
from runlens.operators.associations import (
    learn_associations,
    predict_causes,
    stem_text,
    extract_keywords,
)
from runlens.operators.embeddings import Embedder, search_by_embedding
from runlens.operators.search import SearchIndex
from runlens.session import cut_lineage

SEMANTIC_TEXT_COLUMN = "meaning"

# A predicted category that reaches the support threshold is weighted as this many query terms.
_CATEGORY_WEIGHT = 8.0
_SUPPORT_THRESHOLD = 0.25


@dataclass(frozen=True)
class SemanticIndex:
    """A search index over `with_semantic_text` output, plus term-to-category associations."""

    terms: SearchIndex
    associations: DataFrame


def with_semantic_text(incidents: DataFrame) -> DataFrame:
    """Add the text to index: the stemmed summary and full error message, plus the category term."""
    summary = coalesce(
        "incident_summary", concat_ws(" ", "dbt_model_name", "fix_suggestion")
    )
    stemmed = stem_text(concat_ws(" ", summary, "error_message"))
    return incidents.withColumn(
        SEMANTIC_TEXT_COLUMN, concat_ws(" ", stemmed, _category_term())
    )


def build_semantic_index(
    incidents: DataFrame, search_log: DataFrame | None = None
) -> SemanticIndex:
    """Build a session-scoped index. See `plans.search_index` for the persistent one."""
    term_index = search.build_search_index(
        with_semantic_text(incidents), SEMANTIC_TEXT_COLUMN
    )
    return SemanticIndex(term_index, learn_associations(incidents, search_log))


def search_semantic_index(
    index: SemanticIndex,
    queries: DataFrame,
    columns: tuple[str, ...] = search.HIT_COLUMNS,
) -> DataFrame:
    """Return the top `hit_limit` incidents for each `request_id` and `query`."""
    keywords = search.extract_query_terms(
        queries.withColumn("query", extract_keywords(col("query")))
    )
    weight = _CATEGORY_WEIGHT * least(col("support") / _SUPPORT_THRESHOLD, lit(1))
    categories = predict_causes(queries, index.associations)
    query_terms = cut_lineage(
        keywords.union(categories.select("request_id", _category_term(), weight))
    )
    hits = search.select_top_hits(
        search.score_documents(index.terms, query_terms), queries
    )
    return search.with_incident_columns(index.terms, hits, columns)


def semantic_incident_search(
    incidents: DataFrame,
    requests: DataFrame,
    embedder: Embedder | None = None,
    search_log: DataFrame | None = None,
) -> DataFrame:
    """Return the most similar incidents for each searchable request, using `embedder` if given."""
    queries = search.parse_requests(requests).filter("is_searchable")
    if embedder is not None:
        return search_by_embedding(incidents, queries, embedder)
    return search_semantic_index(build_semantic_index(incidents, search_log), queries)


def _category_term() -> Column:
    """Encode `failure_category` as a synthetic token that will not collide with natural text."""
    return concat(lit("0cause0"), translate("failure_category", "_", "0"))
